"""Parquet warehouse layout: one folder per scope, one sub-folder per load run.

``<target>/run=<run_id>/<table>.parquet`` holds the tables of one run and
``<target>/etl_metadata.parquet`` (partitioned by run) records finished runs.  A run's
metadata is written last, so readers only ever see runs whose tables are complete, a
rerun never overwrites files it is reading, and a failed run leaves no visible trace.
A run that adds to earlier ones, or only refreshes the benchmarks, names as ``base_run`` the runs
whose tables together hold its facts and dimensions.

Loads take turns: each ends by creating the next numbered file of ``turns/``, which only one can.
One that finds its number taken has worked on an outdated warehouse and is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.operators.quality import Warehouse
from peerscope.session import path_exists

METADATA = "etl_metadata"
SUMS = "peer_sums"
LOADED_FILES = "loaded_files"
BASE_RUN = "base_run"
BENCHMARKS = "dim_benchmarks"
TABLES = ("fact_provider_services", "dim_providers", "dim_procedures", "dim_geography",
          BENCHMARKS)


class ConcurrentLoadError(RuntimeError):
    """Another load of the same warehouse finished first."""


def run_folder(target: str, run_id: str) -> str:
    return f"{target.rstrip('/')}/run={run_id}"


def table_path(target: str, run_id: str, table: str) -> str:
    return f"{run_folder(target, run_id)}/{table}.parquet"


def metadata_path(target: str) -> str:
    return f"{target.rstrip('/')}/{METADATA}.parquet"


def read_metadata(spark: SparkSession, target: str) -> DataFrame | None:
    """All finished runs' metadata rows (key, value, run_id), or None for a new target."""
    if not path_exists(spark, metadata_path(target)):
        return None
    return spark.read.parquet(metadata_path(target))


def latest_run(spark: SparkSession, target: str) -> str | None:
    meta = read_metadata(spark, target)
    if meta is None:
        return None
    return meta.agg(F.max("run_id")).first()[0]


def current_metadata(spark: SparkSession, target: str) -> DataFrame | None:
    """Key/value rows of the newest finished run."""
    run = latest_run(spark, target)
    if run is None:
        return None
    return read_metadata(spark, target).where(F.col("run_id") == run).select("key", "value")


def write_table(df: DataFrame, target: str, run_id: str, table: str) -> DataFrame:
    path = table_path(target, run_id, table)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_metadata(spark: SparkSession, target: str, run_id: str,
                   entries: dict[str, str]) -> None:
    """Record a finished run; this is the commit point of a load."""
    rows = [(k, v, run_id) for k, v in entries.items()]
    (spark.createDataFrame(rows, "key string, value string, run_id string")
     .write.mode("append").partitionBy("run_id").parquet(metadata_path(target)))


def next_turn(spark: SparkSession, target: str) -> str:
    """The file that a load starting now must create to finish."""
    folder = f"{target.rstrip('/')}/turns"
    taken = 0
    if path_exists(spark, folder):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        taken = max((int(f.getPath().getName()) for f in files), default=0)
    return f"{folder}/{taken + 1:08d}"


def take_turn(spark: SparkSession, turn: str) -> None:
    """Create the file ``turn``; an error if another load has."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(turn)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(path):
        raise ConcurrentLoadError(f"another load finished first ({turn}); load again")


def read_parts(spark: SparkSession, target: str, runs: str, table: str) -> DataFrame:
    """The rows that ``table`` has in all of ``runs`` (as ``base_run`` gives them)."""
    return spark.read.parquet(*[table_path(target, run, table) for run in runs.split(",")])


def base_run(spark: SparkSession, target: str, run_id: str) -> str:
    """The runs that hold the facts and dimensions of ``run_id``, separated by commas."""
    named = read_metadata(spark, target).where((F.col("run_id") == run_id)
                                               & (F.col("key") == BASE_RUN)).first()
    return named["value"] if named else run_id


def unused_runs(spark: SparkSession, target: str, keep: int = 1) -> DataFrame:
    """run_id and reason of the runs whose folders no kept run reads, so they can be removed.

    Kept are the ``keep`` newest finished runs and those that hold tables of theirs.  The others
    are 'outdated', or 'interrupted' if they never finished.  Call it while no load is at work.
    """
    metadata = read_metadata(spark, target)
    finished = [] if metadata is None else sorted(r.run_id for r in metadata.select("run_id").distinct().collect())
    kept = finished[-keep:] if keep else []
    read = {part for run in kept for part in [run, *base_run(spark, target, run).split(",")]}
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    stored = sorted(name[len("run="):] for name in (f.getPath().getName() for f in files) if name.startswith("run="))
    rows = [(run, "outdated" if run in finished else "interrupted") for run in stored if run not in read]
    return spark.createDataFrame(rows, "run_id string, reason string")


def read_warehouse(spark: SparkSession, target: str, run_id: str | None = None) -> Warehouse:
    """The tables of a run (the newest finished one by default)."""
    run = run_id or latest_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no finished load under {target}")
    base = base_run(spark, target, run)
    read = {t: read_parts(spark, target, run if t == BENCHMARKS else base, t) for t in TABLES}
    return Warehouse(facts=read["fact_provider_services"], providers=read["dim_providers"],
                     procedures=read["dim_procedures"], geography=read["dim_geography"],
                     benchmarks=read["dim_benchmarks"])
