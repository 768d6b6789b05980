"""Profiling, drift and risk-summary jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.operators import benchmarks as bm
from peerscope.operators import profiling as pf
from peerscope.operators import reviews, rules, star
from peerscope.operators.scope import STATE_CODE
from peerscope.operators.standardize import (LINE_COLUMNS, STATE, cleaned, has_keys,
                                             malformed_in_row, rejected_rows as reject)
from peerscope.plans.core import ScopeModel
from peerscope.session import new_work_folder
from peerscope.sources.archives import member_selection
from peerscope.sources.extracts import read_table

BY_STATE = (STATE, star.NPI)


def conflicting_provider_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Providers whose lines disagree on name, credential or specialty."""
    return pf.conflicting_provider_attributes(ScopeModel(spark, root, read_once=True).lines)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Standardized lines delivered more than once with identical values."""
    return pf.duplicate_lines(ScopeModel(spark, root, read_once=True).lines)


def resent_lines(spark: SparkSession, root: str) -> DataFrame:
    """Provider-code-place lines delivered in several files, with the latest file."""
    return pf.resent_lines(ScopeModel(spark, root, read_once=True).lines, read_table(spark, root, "landing_files"))


def benchmark_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored benchmarks against freshly computed ones."""
    return pf.benchmark_drift(read_table(spark, root, "prior_benchmarks"),
                              ScopeModel(spark, root).benchmarks)


def benchmark_builder_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Peer groups where line-specialty and provider-specialty benchmarks differ."""
    model = ScopeModel(spark, root)
    return pf.builder_disagreement(model.line_benchmarks, model.benchmarks)


def unbenchmarked_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Fresh markup anomalies with no stored benchmark row for their peer group."""
    return pf.without_stored_benchmark(ScopeModel(spark, root).markup,
                                       read_table(spark, root, "prior_benchmarks"))


def lines_by_state(spark: SparkSession, root: str, states: tuple[str, ...] | None = None) -> DataFrame:
    """Standardized lines of every valid two-letter state (or of ``states``), each its own scope."""
    rows = cleaned(ScopeModel(spark, root).resolved)
    if states:
        rows = rows.where(F.col(STATE).isin(list(states)))
    return rows.where(F.col(STATE).rlike(rf"\A{STATE_CODE.pattern}\z") & has_keys()).select(*LINE_COLUMNS)


def _state_tables(spark: SparkSession, root: str, states: tuple[str, ...] | None = None):
    path = new_work_folder(spark, "lines-by-state")
    lines_by_state(spark, root, states).write.parquet(path)  # read three times
    lines = spark.read.parquet(path)
    providers = star.smallest_tuple(list(BY_STATE), star.PROVIDER_ATTRS, lines)
    bench = bm.benchmarks_by_provider(lines, providers, partition=(STATE,))
    return lines, providers, bench


def per_state_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Every single-state scope's peer benchmarks in one pass."""
    return _state_tables(spark, root)[2].select(STATE, *bm.BENCHMARK_COLUMNS)


def per_state_markup_anomalies(spark: SparkSession, root: str,
                               states: tuple[str, ...] | None = None) -> DataFrame:
    """Markup anomalies of every single-state scope (or of ``states``), each against its own peers."""
    lines, providers, bench = _state_tables(spark, root, states)
    return rules.markup_flags(lines, providers, bench, keys=BY_STATE)


def _scored(m: ScopeModel, extra: tuple[str, ...] = ()) -> DataFrame:
    return rules.scored_lines(m.lines, m.providers, m.benchmarks, m.peer_stats, m.config, extra)


def provider_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per provider hit by any rule, the rules' hits side by side."""
    m = ScopeModel(spark, root)
    return pf.provider_risk_profile(_scored(m), m.upcoding, m.providers, m.config)


def specialty_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per provider specialty: providers, lines and rule hits."""
    m = ScopeModel(spark, root)
    return pf.specialty_risk_summary(_scored(m), m.upcoding)


def state_risk_summary(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Per state of a multi-state scope: lines, providers and rule hits."""
    m = ScopeModel(spark, root, scope)
    return pf.state_risk_summary(_scored(m, (STATE,)), m.config)


def peer_group_size_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Peer groups too small for the markup rule, for the variance rule, or large enough."""
    return pf.peer_group_size_buckets(ScopeModel(spark, root).benchmarks)


def rejected_rows(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Quarantine of dropped or partly nulled raw rows, written to a new quarantine table."""
    m = ScopeModel(spark, root, scope)
    path = f"{new_work_folder(spark, 'quarantine')}/rejected_rows.parquet"
    reject(m.resolved, m.codes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def archive_member_selection(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, the CSV the load reads: the file, an archive member, or an error."""
    return member_selection(read_table(spark, root, "landing_files"))


def file_load_audit(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Per landed file: member chosen, rows read, kept, dropped by reason, malformed values."""
    m = ScopeModel(spark, root, scope)
    from peerscope.operators.standardize import rejection_reason
    reason = rejection_reason(m.codes)
    per_file = (m.resolved.select(F.col("src_file").alias("file_path"), reason.alias("reason"),
                                  malformed_in_row().alias("bad"))
                .groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("rows_read"),
                     F.count_if(F.col("reason").isNull()
                                | (F.col("reason") == "malformed_number")).alias("rows_kept"),
                     F.count_if(F.col("reason") == "out_of_scope").alias("out_of_scope"),
                     F.count_if(F.col("reason") == "missing_key").alias("missing_key"),
                     F.sum("bad").cast("bigint").alias("malformed_values")))
    files = member_selection(read_table(spark, root, "landing_files"))
    counts = ("rows_read", "rows_kept", "out_of_scope", "missing_key", "malformed_values")
    return files.join(per_file, on="file_path", how="left").select(
        "file_path", "outcome", "chosen_member",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def approx_peer_markup_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate markup percentiles per peer group."""
    m = ScopeModel(spark, root)
    return pf.approx_markup_quantiles(m.lines, m.providers)


def approx_distinct_providers_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Lines per code and an estimate of distinct providers billing it."""
    return pf.approx_distinct_providers(ScopeModel(spark, root, read_once=True).lines)


def provider_markup_trend(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Per provider and code, the mean markup of each delivered file in arrival order and
    its change from the previous delivery."""
    return pf.provider_markup_trend(ScopeModel(spark, root, scope, read_once=True).lines,
                                    read_table(spark, root, "landing_files"))


def place_aware_variance(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Every line's variance points beside those it gets among peers in its own place of
    service, showing which flags come from pooling office and facility."""
    m = ScopeModel(spark, root, scope)
    return reviews.place_aware_variance(m.variance, m.lines, m.providers, m.config)


def excess_allowed_by_provider(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Per provider, the dollars allowed above peer level on its variance-flagged lines."""
    m = ScopeModel(spark, root, scope)
    return reviews.excess_allowed(m.variance, m.lines)


def scope_comparison(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Markup flags of each (NPI, code) with peers pooled over the scope against flags with
    each state scored alone, showing which flags depend on pooling states."""
    m = ScopeModel(spark, root, scope)
    return pf.scope_comparison(m.markup, per_state_markup_anomalies(spark, root, tuple(m.codes)))
