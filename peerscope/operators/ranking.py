"""Distributed dense numbering of a totally ordered DataFrame.

A window ``row_number()`` without a partition key moves every row into one task.  Here
the frame is range-partitioned and sorted by Spark, each row gets its position inside
its partition, and a table with one row per partition (bounded by the partition count)
supplies the offset of each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rows of ``df`` with ``name`` = 1, 2, 3 ... in ``order``, without gaps.

    The sorted frame is checkpointed to the shared checkpoint folder so the partition
    counts and the numbered rows come from one materialization, also after an executor
    is lost.  A seeded random last sort key spreads rows that are equal in ``order`` over
    several range partitions, so a large group of copies is not sorted by one task; such
    rows are interchangeable, so their relative order does not matter.
    """
    sorted_rows = (df.orderBy(*order, F.rand(seed=17))
                   .withColumn("_pos", F.monotonically_increasing_id())
                   .withColumn("_part", F.spark_partition_id()))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_pos").alias("_first"))
    # One row per partition: a window over it stays tiny.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), on="_part")
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return numbered.select(rank.alias(name), *df.columns)
