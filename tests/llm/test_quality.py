import random

from peerscope.llm import quality
from peerscope.llm.quality import F


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    rows = [(-1, None), (-2, ""), (-3, " \n"), (-3, " \n")]
    for i in range(1500):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(10, 90))]
        if i % 5 == 0:  # made-up junk: shouting, tables or one word over and over
            words = [[w.upper() + "!!" for w in words], [w + " |" for w in words], words[:1] * 40][i % 3]
        rows.append((i, " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(1000)] + [(1, None)], "doc_id long, quality int")
    found = quality.score_quality(frame, labels, F.col("doc_id") < 1000).select("doc_id", "_score").collect()
    assert len(found) == len(rows) and all(0 <= r._score <= 1 for r in found)
    right = [(r._score >= 0.5) == (r.doc_id % 5 != 0) for r in found if r.doc_id >= 1000]
    assert sum(right) >= 0.97 * len(right)
    unknown = quality.score_quality(frame, labels.limit(0), F.lit(True))
    assert unknown.where("abs(_score - 0.5) > 1e-9").count() == 0


def test_vocabulary_alone_tells_quality(spark):
    rng = random.Random(3)
    good, bad = (["".join(rng.choices("abcdefgh", k=6)) for _ in range(200)] for _ in range(2))
    rows = [(i, " ".join(rng.choices((bad, good)[i % 2], k=40))) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    found = quality.score_quality(frame, labels, F.lit(True)).where("doc_id >= 600").collect()
    right = [(r._score >= 0.5) == (r.doc_id % 2 == 1) for r in found]
    assert len(right) == 300 and sum(right) >= 0.97 * len(right)
