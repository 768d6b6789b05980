"""Report jobs: ranked anomalies, audit contexts, narratives, memo fields and memo files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.text import latin1_safe
from peerscope.operators import reports as rp
from peerscope.operators.scope import parse_scope
from peerscope.plans.core import ScopeModel
from peerscope.session import new_work_folder
from peerscope.sources.extracts import read_table
from peerscope.sources.memo_files import write_memo_files

NARRATIVES = "audit_narratives"
TOP_N = 10


def ranked_markup_anomalies(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Every markup anomaly numbered by rounded ratio, highest first."""
    return rp.ranked_anomalies(ScopeModel(spark, root, scope).markup)


def top_anomalies(spark: SparkSession, root: str, n: int = TOP_N,
                  scope: str | None = None) -> DataFrame:
    """The first n ranked anomalies with the count returned."""
    return rp.top_anomalies(ScopeModel(spark, root, scope).markup, n)


def audit_context(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Every ranked anomaly nested into its audit context."""
    return rp.audit_context(ranked_markup_anomalies(spark, root, scope))


def deterministic_narratives(spark: SparkSession, root: str,
                             scope: str | None = None) -> DataFrame:
    """The rule-based narrative of every ranked anomaly."""
    return rp.fallback_narrative(audit_context(spark, root, scope))


def _provenance(ranked: DataFrame, narratives: DataFrame, use_external: bool) -> DataFrame:
    fallback = rp.fallback_narrative(rp.audit_context(ranked))
    return rp.narrative_provenance(ranked, fallback, narratives, use_external)


def narrative_provenance(spark: SparkSession, root: str, use_external: bool = True,
                         scope: str | None = None) -> DataFrame:
    """The chosen narrative of every ranked anomaly and its provenance."""
    ranked = ranked_markup_anomalies(spark, root, scope)
    return _provenance(ranked, read_table(spark, root, NARRATIVES), use_external)


def anomaly_summaries(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """A plain-text summary per top anomaly."""
    return rp.anomaly_summaries(top_anomalies(spark, root, n))


def memo_documents(spark: SparkSession, root: str, n: int = TOP_N,
                   use_external: bool = True) -> DataFrame:
    """The labelled memo fields of each top anomaly, one row per field."""
    top = top_anomalies(spark, root, n)
    return rp.memo_fields(top, _provenance(top, read_table(spark, root, NARRATIVES),
                                           use_external))


def latin1_text(spark: SparkSession, root: str) -> DataFrame:
    """Every supplied narrative made printable in a Latin-1 font."""
    return read_table(spark, root, NARRATIVES).select(
        "narrative_id", latin1_safe(F.col("narrative")).alias("safe_text"))


def memo_ids(spark: SparkSession, root: str, n: int = TOP_N, scope: str | None = None,
             run_time: dt.datetime | None = None) -> DataFrame:
    """The memo identifier of each top anomaly."""
    when = run_time or dt.datetime.now()
    return rp.memo_ids(top_anomalies(spark, root, n, scope), parse_scope(scope), when)


def write_memo_batch(spark: SparkSession, root: str, out: str, n: int = TOP_N,
                     scope: str | None = None, run_time: dt.datetime | None = None,
                     use_external: bool = True) -> DataFrame:
    """Write one memo file per top anomaly under ``out`` and return the memos.

    The memo table is stored first (``out/memos.parquet``), so files and the returned rows
    come from the same materialization.  No anomalies give no rows and no files.
    """
    return store_memos(top_anomalies(spark, root, n, scope), read_table(spark, root, NARRATIVES), out,
                       scope, run_time, use_external)


def store_memos(top: DataFrame, narratives: DataFrame, out: str, scope: str | None = None,
                run_time: dt.datetime | None = None, use_external: bool = True) -> DataFrame:
    """Write a memo for each row of ``top`` (top anomalies) under ``out`` and return the memos."""
    when, codes, spark = run_time or dt.datetime.now(), parse_scope(scope), top.sparkSession
    # At most n rows; materialized once because four branches of the memo plan read them.
    top = top.checkpoint(eager=True)
    prov = _provenance(top, narratives, use_external)
    docs = rp.memo_documents(top, rp.memo_fields(top, prov), prov, rp.memo_ids(top, codes, when),
                             when)
    table = f"{out.rstrip('/')}/memos.parquet"
    docs.write.mode("overwrite").parquet(table)
    stored = spark.read.parquet(table)
    write_memo_files(stored, f"{out.rstrip('/')}/files").count()
    return stored


def narrative_requests(spark: SparkSession, root: str, scope: str | None = None, out: str | None = None) -> DataFrame:
    """Write a request, a JSON object a line, for each flagged provider and code that lacks a
    usable external narrative; returns the requests with what was tried so far."""
    out = out or new_work_folder(spark, "narrative-requests")
    found = rp.narrative_requests(audit_context(spark, root, scope), read_table(spark, root, NARRATIVES))
    found.write.parquet(f"{out}/requests.parquet")
    stored = spark.read.parquet(f"{out}/requests.parquet")
    stored.select("request").write.text(f"{out}/requests.jsonl")
    return stored


def memo_batch(spark: SparkSession, root: str, n: int = TOP_N,
               run_time: dt.datetime | None = None, use_external: bool = True) -> DataFrame:
    """Memo batch into a new folder under the shared checkpoint folder."""
    return write_memo_batch(spark, root, new_work_folder(spark, "memos"), n,
                            run_time=run_time, use_external=use_external)
