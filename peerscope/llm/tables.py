"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerscope.session import new_work_folder

# A word: characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet dataset of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once to the shared work folder and return it read back.

    Later stages then read files that outlive any executor, instead of computing
    the plan again for each use.  The shuffle files behind them are removed at once; otherwise
    they stay until Spark's driver collects its garbage, and an operator of several jobs takes the
    disk of all of them.
    """
    spark = frame.sparkSession
    path = new_work_folder(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def small_batches(frame: DataFrame) -> None:
    """Have Spark hand Python a few megabytes of ``frame`` at a time, for this session.

    A worker and its executor hold several copies of a batch, so with whole texts Spark's
    default of 64 MB takes more memory than all else.
    """
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def running_start(frame: DataFrame, group: str, order: list[str], amount: str, rows: int,
                  name: str = "start") -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows that precede a row in its group.

    ``group`` must not be null.  The order within a group is pseudorandom but fixed: rows
    are dealt to buckets by a hash of ``order`` and sorted by ``order`` inside them, so a
    group that holds most rows is still summed by many tasks.  With about sqrt(rows)
    buckets of sqrt(rows) rows, neither a bucket nor the table of bucket totals gets
    large.  ``rows`` (the row count) sets the bucket number, so results do not depend on
    the cluster's settings.
    """
    buckets = max(1, math.isqrt(rows))
    dealt = frame.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    totals = (dealt.groupBy(group, "_bucket").agg(F.sum(amount).alias("_total"))
              .withColumn("_base", F.sum("_total").over(
                  Window.partitionBy(group).orderBy("_bucket")) - F.col("_total"))
              .drop("_total"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (dealt.withColumn("_local", F.sum(amount).over(inside) - F.col(amount))
            .join(totals, [group, "_bucket"])
            .withColumn(name, F.col("_base") + F.col("_local"))
            .drop("_bucket", "_base", "_local"))


def group_key(column: str) -> Column:
    """A never-null text key that keeps null apart from every value."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))
