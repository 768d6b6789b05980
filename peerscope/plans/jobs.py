"""Batch jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet dataset per table (``provider_service_raw``,
``provider_service_legacy`` and the side tables).  Jobs use scope FL, GA and lenient
number parsing unless a keyword says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerscope.config import RuleConfig
from peerscope.operators import standardize as std
from peerscope.operators.benchmarks import BENCHMARK_COLUMNS
from peerscope.operators.scope import parse_scope
from peerscope.plans.core import ScopeModel
from peerscope.sources.extracts import CANONICAL_COLUMNS, read_resolved_extracts


# ---- ingest and cleaning -------------------------------------------------------------

def header_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Both extract layouts resolved to the fifteen canonical string columns."""
    return read_resolved_extracts(spark, root).select("source_table", *CANONICAL_COLUMNS)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """The ten text columns of every resolved row, trimmed, blanks NULL, state upper-cased."""
    return std.cleaned_text(read_resolved_extracts(spark, root))


def clean_numeric(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The five numeric columns of every resolved row parsed; malformed values NULL
    (or a failed job in strict mode)."""
    return std.parsed_numbers(read_resolved_extracts(spark, root), strict)


def state_scope(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Rows per cleaned state value and whether the scope keeps them."""
    return std.state_census(read_resolved_extracts(spark, root), parse_scope(scope))


def standardize(spark: SparkSession, root: str, scope: str | None = None,
                strict: bool = False) -> DataFrame:
    """Standardized service lines of a scope, the input of every later job."""
    return ScopeModel(spark, root, scope, strict).parsed


# ---- star schema ---------------------------------------------------------------------

def dim_providers(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Provider dimension: one deterministic attribute row per NPI."""
    return ScopeModel(spark, root, scope, read_once=True).providers


def dim_procedures(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Procedure dimension: one description per code."""
    return ScopeModel(spark, root, scope, read_once=True).procedures


def dim_geography(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Geography dimension: one state per ZIP."""
    return ScopeModel(spark, root, scope, read_once=True).geography


def fact_services(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Fact table: every line's nine fact columns with a surrogate id."""
    return ScopeModel(spark, root, scope, read_once=True).facts


# ---- benchmarks and rules ------------------------------------------------------------

def benchmarks_by_line(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Peer benchmarks keyed by each line's own specialty."""
    return ScopeModel(spark, root, scope, read_once=True).line_benchmarks.select(*BENCHMARK_COLUMNS)


def benchmarks_by_provider(spark: SparkSession, root: str,
                           scope: str | None = None) -> DataFrame:
    """Peer benchmarks keyed by the provider dimension's specialty."""
    return ScopeModel(spark, root, scope).benchmarks.select(*BENCHMARK_COLUMNS)


def markup_anomalies(spark: SparkSession, root: str, scope: str | None = None,
                     config: RuleConfig = RuleConfig()) -> DataFrame:
    """Lines marked up more than 20% above their peer baseline, in groups of ten or more."""
    return ScopeModel(spark, root, scope, config=config).markup


def peer_stats(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Unrounded peer means of allowed, payment and services with the line count."""
    return ScopeModel(spark, root, scope).peer_stats


def em_mix(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Per provider office-visit volume at level 5 and in total."""
    return ScopeModel(spark, root, scope, read_once=True).em_mix


def em_upcoding(spark: SparkSession, root: str, scope: str | None = None,
                config: RuleConfig = RuleConfig()) -> DataFrame:
    """Providers billing more than half of at least fifty visit services at level 5."""
    return ScopeModel(spark, root, scope, config=config).upcoding


def peer_variance(spark: SparkSession, root: str, scope: str | None = None,
                  config: RuleConfig = RuleConfig()) -> DataFrame:
    """Every line's allowed amount scored against its peer mean."""
    return ScopeModel(spark, root, scope, config=config).variance
