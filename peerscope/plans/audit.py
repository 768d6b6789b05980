"""Audit jobs over a warehouse assembled from a data folder.

The audited warehouse holds the current scope's facts, procedures and ZIPs, and the
provider and benchmark tables as an earlier load stored them (``prior_providers`` and
``prior_benchmarks``), so the audit sees the drift between them.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from peerscope.config import RuleConfig
from peerscope.operators import quality as q
from peerscope.operators.standardize import malformed_counts
from peerscope.plans.core import ScopeModel
from peerscope.sources.extracts import read_table

STORED_PROVIDERS = "prior_providers"
STORED_BENCHMARKS = "prior_benchmarks"


def audited_warehouse(spark: SparkSession, root: str, scope: str | None = None, read_once: bool = False) -> q.Warehouse:
    """Current facts, procedures and ZIPs with the stored providers and benchmarks.

    ``read_once``: for checks that read the facts only, and those once."""
    model = ScopeModel(spark, root, scope, read_once=read_once)
    return q.Warehouse(
        facts=model.facts,
        providers=read_table(spark, root, STORED_PROVIDERS),
        procedures=model.procedures,
        geography=model.geography,
        benchmarks=read_table(spark, root, STORED_BENCHMARKS),
    )


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five warehouse tables, OK or EMPTY."""
    return q.table_census(audited_warehouse(spark, root))


def view_census(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three scoring views over the warehouse, OK or ZERO."""
    return q.view_census(audited_warehouse(spark, root))


def specialty_provider_counts(spark: SparkSession, root: str) -> DataFrame:
    """Providers per specialty in the stored provider dimension."""
    return q.specialty_provider_counts(read_table(spark, root, STORED_PROVIDERS))


def top_specialties(spark: SparkSession, root: str) -> DataFrame:
    """The ten specialties with most stored providers."""
    return q.top_specialties(read_table(spark, root, STORED_PROVIDERS))


def sample_fact(spark: SparkSession, root: str) -> DataFrame:
    """One fact row, chosen by key order, as name/value pairs."""
    return q.sample_fact(audited_warehouse(spark, root, read_once=True).facts)


def join_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Facts without a stored provider and their percentage."""
    return q.join_integrity(audited_warehouse(spark, root, read_once=True))


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts without a stored provider."""
    return q.orphan_facts(audited_warehouse(spark, root, read_once=True))


def benchmark_presence(spark: SparkSession, root: str) -> DataFrame:
    """Stored peer groups, with a warning at zero."""
    return q.benchmark_presence(read_table(spark, root, STORED_BENCHMARKS))


def peer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Eligible facts with and without a stored benchmark."""
    return q.peer_coverage(audited_warehouse(spark, root, read_once=True))


def fairness_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail of the peer-fairness check."""
    return q.fairness_verdict(audited_warehouse(spark, root))


def malformed_values(spark: SparkSession, root: str) -> DataFrame:
    """Unparseable raw numbers per table and numeric column."""
    return malformed_counts(ScopeModel(spark, root).resolved)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the warehouse's key, not-null, foreign-key and numeric constraints."""
    model = ScopeModel(spark, root)
    return q.constraint_audit(audited_warehouse(spark, root), malformed_counts(model.resolved))


DIAGNOSTIC_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()), T.StructField("subject", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("status", T.StringType())])


def _pct(v) -> str:
    return f"{float(v):.2f}"


def run_diagnostics(spark: SparkSession, w: q.Warehouse,
                    config: RuleConfig = RuleConfig()) -> DataFrame:
    """Every audit check as (check, subject, value, status) rows; read-only.

    Each check runs as its own small job, so one that fails yields an ERROR row and the
    rest still run.  Only the checks' bounded result rows reach the driver.
    """
    rows: list[tuple] = []

    def run(check: str, produce) -> None:
        try:
            rows.extend(produce())
        except Exception:
            logging.getLogger(__name__).exception("check %s failed", check)
            rows.append((check, "*", None, "ERROR"))

    run("table_rows", lambda: [("table_rows", r.table_name, str(r.row_count), r.status)
                               for r in q.table_census(w).collect()])
    run("view_rows", lambda: [("view_rows", r.view_name, str(r.row_count), r.status)
                              for r in q.view_census(w, config).collect()])
    run("top_specialty", lambda: [("top_specialty", r.rndrg_prvdr_type, str(r.cnt), "OK")
                                  for r in q.top_specialties(w.providers).collect()])

    def integrity():
        r = q.join_integrity(w).first()
        status = "WARN" if r.orphan_facts > 0 else "OK"
        return [("join_integrity", "total_facts", str(r.total_facts), status),
                ("join_integrity", "orphan_facts", str(r.orphan_facts), status),
                ("join_integrity", "orphan_pct", _pct(r.orphan_pct), status)]
    run("join_integrity", integrity)

    def presence():
        r = q.benchmark_presence(w.benchmarks).first()
        return [("benchmark_groups", "dim_benchmarks", str(r.benchmark_groups),
                 "WARN" if r.warn else "OK")]
    run("benchmark_groups", presence)

    def coverage():
        r = q.peer_coverage(w).first()
        return [("peer_coverage", "eligible", str(r.eligible), "OK"),
                ("peer_coverage", "matched", str(r.matched), "OK"),
                ("peer_coverage", "unmatched", str(r.unmatched), "OK"),
                ("peer_coverage", "coverage_pct", _pct(r.coverage_pct), "OK")]
    run("peer_coverage", coverage)

    def fairness():
        r = q.fairness_verdict(w, config).first()
        status = "OK" if r.passed else "WARN"
        return [("fairness", "anomalies_without_benchmark", str(r.anomalies_without_benchmark),
                 status),
                ("fairness", "verdict", "PASS" if r.passed else "FAIL", status)]
    run("fairness", fairness)
    return spark.createDataFrame(rows, DIAGNOSTIC_SCHEMA)


def diagnostics_run(spark: SparkSession, root: str) -> DataFrame:
    """One read-only audit run of the warehouse, as check rows.

    The tables derived from the extracts are cached for the run, so the checks share one
    standardization pass instead of repeating it; the cache is dropped afterwards.
    """
    w = audited_warehouse(spark, root)
    derived = [w.facts.persist(StorageLevel.MEMORY_AND_DISK),
               w.procedures.persist(StorageLevel.MEMORY_AND_DISK),
               w.geography.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        return run_diagnostics(spark, w)
    finally:
        for df in derived:
            df.unpersist()
