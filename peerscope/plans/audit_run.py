"""One run from delivered files to audit memos, which can be stopped and taken up again.

The stages ingest, load, score, check and memo each write to a new folder of the run and then record
that folder with their counts.  A run that is started again keeps every recorded stage and runs
the others; what a stopped stage has left has no record, so nothing reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.config import DEFAULT_SCOPE, RuleConfig
from peerscope.operators import quality, reports
from peerscope.plans.reporting import TOP_N, store_memos
from peerscope.plans.warehouse import load_warehouse
from peerscope.session import new_run_id, path_exists
from peerscope.sources import warehouse_store as store
from peerscope.sources.deliveries import FAILED, ingest_deliveries

STAGES = ("ingest", "load", "score", "check", "memo")
RECORD = "item string, row_count long, output string"
NO_NARRATIVES = ("narrative_id long, rndrg_npi string, hcpcs_cd string, status string, model string, reason string, "
                 "narrative string, created_at timestamp")


def _record_path(run: str, stage: str) -> str:
    return f"{run.rstrip('/')}/finished/{stage}"


def finished(spark: SparkSession, run: str, stage: str) -> DataFrame | None:
    """The counts and the output folder that ``stage`` has recorded, if it has finished."""
    path = _record_path(run, stage)
    return spark.read.schema(RECORD).parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else None


def _output(spark: SparkSession, run: str, stage: str) -> str:
    return finished(spark, run, stage).first()["output"]


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def ingest(deliveries: DataFrame, run: str, out: str) -> dict[str, int]:
    """Read the delivered files; those without a CSV member are reported in ``files`` and skipped."""
    found = ingest_deliveries(deliveries, f"{run.rstrip('/')}/extracts")
    files = _written(found.files, f"{out}/files")
    failed = files.where(F.col("action") == FAILED).count()
    return {"files_read": files.count() - failed, "files_failed": failed,
            "rows_read": _written(found.lines, f"{out}/lines").count()}


def load(spark: SparkSession, run: str, out: str, scope: str) -> dict[str, int]:
    """Load the lines that arrived into a new warehouse."""
    lines = spark.read.parquet(f"{_output(spark, run, 'ingest')}/lines")
    load_warehouse(spark, "", out, scope, resolved=lines)
    return {r.table_name: r.row_count for r in quality.table_census(store.read_warehouse(spark, out)).collect()}


def score(spark: SparkSession, run: str, out: str, config: RuleConfig) -> dict[str, int]:
    """Store the rows that each risk rule finds."""
    views = quality.scoring_views(store.read_warehouse(spark, _output(spark, run, "load")), config)
    return {name: _written(view, f"{out}/{name}").count() for name, view in views.items()}


def check(spark: SparkSession, run: str) -> dict[str, int]:
    """Facts without a provider, and eligible facts without a benchmark."""
    warehouse = store.read_warehouse(spark, _output(spark, run, "load"))
    return {"orphan_facts": quality.join_integrity(warehouse).first()["orphan_facts"],
            "unmatched": quality.peer_coverage(warehouse).first()["unmatched"]}


def memo(spark: SparkSession, run: str, out: str, scope: str, number: int) -> dict[str, int]:
    """Write a memo, with the rule-based narrative, for each top anomaly."""
    flagged = spark.read.parquet(f"{_output(spark, run, 'score')}/{quality.VIEW_NAMES['markup']}")
    memos = store_memos(reports.top_anomalies(flagged, number), spark.createDataFrame([], NO_NARRATIVES), out, scope,
                        use_external=False)
    return {"memos": memos.count()}


def perform(stage: str, deliveries: DataFrame, run: str, scope: str = DEFAULT_SCOPE, memos: int = TOP_N,
            config: RuleConfig = RuleConfig()) -> tuple[str, dict[str, int]]:
    """Do the work of one stage in a folder of its own; returns that folder and the counts."""
    spark, out = deliveries.sparkSession, f"{run.rstrip('/')}/{stage}/{new_run_id()}"
    counts = {"ingest": lambda: ingest(deliveries, run, out), "load": lambda: load(spark, run, out, scope),
              "score": lambda: score(spark, run, out, config), "check": lambda: check(spark, run),
              "memo": lambda: memo(spark, run, out, scope, memos)}[stage]()
    return out, counts


def run_audit(deliveries: DataFrame, run: str, scope: str = DEFAULT_SCOPE, memos: int = TOP_N,
              config: RuleConfig = RuleConfig(), until: str = STAGES[-1]) -> DataFrame:
    """Run, in the folder ``run``, all stages up to ``until`` that have not finished there.

    Returns stage, item, action ('kept' or 'run') and row_count.  ``deliveries`` are those of
    ``sources.deliveries.list_deliveries``; files that land after a finished ingest wait for the
    next run.
    """
    spark, rows = deliveries.sparkSession, []
    for stage in STAGES[:STAGES.index(until) + 1]:
        record, action = finished(spark, run, stage), "kept"
        if record is None:
            out, counts = perform(stage, deliveries, run, scope, memos, config)
            (spark.createDataFrame([(item, count, out) for item, count in counts.items()], RECORD)
             .coalesce(1).write.mode("overwrite").parquet(_record_path(run, stage)))
            record, action = finished(spark, run, stage), "run"
        rows += [(stage, r.item, action, r.row_count) for r in record.collect()]  # a few counts
    return spark.createDataFrame(rows, "stage string, item string, action string, row_count long")
