"""Building blocks shared by the jobs: scoped lines and the derived tables of one scope."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from peerscope.config import RuleConfig
from peerscope.operators import benchmarks as bm
from peerscope.operators import rules, star
from peerscope.operators.scope import parse_scope
from peerscope.operators.standardize import standardize
from peerscope.session import new_work_folder
from peerscope.sources.extracts import read_resolved_extracts


@dataclass
class ScopeModel:
    """Lazily built tables of one scope, computed from the extracts under ``root``.

    Each property is a lazy DataFrame, but for ``lines``, which are written when first used.
    Jobs that read them only once set ``read_once``, and nothing is written.
    """

    spark: SparkSession
    root: str
    scope: str | tuple[str, ...] | None = None
    strict: bool = False
    config: RuleConfig = RuleConfig()
    read_once: bool = False

    @cached_property
    def codes(self) -> tuple[str, ...]:
        return parse_scope(self.scope)

    @cached_property
    def resolved(self) -> DataFrame:
        return read_resolved_extracts(self.spark, self.root)

    @cached_property
    def parsed(self) -> DataFrame:
        """Standardized lines, parsed from the extracts wherever they are used."""
        return standardize(self.resolved, self.codes, self.strict)

    @cached_property
    def lines(self) -> DataFrame:
        """Standardized lines, parsed and written once; the model's tables read that copy."""
        if self.read_once:
            return self.parsed
        path = new_work_folder(self.spark, "lines")
        self.parsed.write.parquet(path)
        return self.spark.read.schema(self.parsed.schema).parquet(path)

    @cached_property
    def providers(self) -> DataFrame:
        return star.dim_providers(self.lines)

    @cached_property
    def procedures(self) -> DataFrame:
        return star.dim_procedures(self.lines)

    @cached_property
    def geography(self) -> DataFrame:
        return star.dim_geography(self.lines)

    @cached_property
    def facts(self) -> DataFrame:
        return star.fact_services(self.lines)

    @cached_property
    def benchmarks(self) -> DataFrame:
        return bm.benchmarks_by_provider(self.lines, self.providers)

    @cached_property
    def line_benchmarks(self) -> DataFrame:
        return bm.benchmarks_by_line(self.lines)

    @cached_property
    def peer_stats(self) -> DataFrame:
        return bm.peer_stats(self.lines, self.providers)

    @cached_property
    def markup(self) -> DataFrame:
        return rules.markup_flags(self.lines, self.providers, self.benchmarks, self.config)

    @cached_property
    def em_mix(self) -> DataFrame:
        return rules.em_mix(self.lines)

    @cached_property
    def upcoding(self) -> DataFrame:
        return rules.em_upcoding(self.em_mix, self.providers, self.config)

    @cached_property
    def variance(self) -> DataFrame:
        return rules.peer_variance(self.lines, self.providers, self.procedures,
                                   self.peer_stats, self.config)
