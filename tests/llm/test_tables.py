from pyspark.sql import functions as F

from peerscope.llm import tables


def shuffles_on_disk(spark):
    """How many shuffles the block managers hold files of."""
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return len({blocks.apply(i).name().split("_")[1] for i in range(blocks.size()) if blocks.apply(i).isShuffle()})


def test_stored_tables_leave_no_shuffle_files(spark):
    before, setting = shuffles_on_disk(spark), spark.conf.get(tables.SHUFFLE_CLEANUP)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    assert tables.stored(counts, "test").count() == 7
    assert shuffles_on_disk(spark) <= before + 1  # that of the last count
    for _ in range(5):
        found = tables.stored(counts, "test")
    assert shuffles_on_disk(spark) <= before + 1
    assert sorted(found.collect()) == sorted(counts.collect())
    assert spark.conf.get(tables.SHUFFLE_CLEANUP) == setting
