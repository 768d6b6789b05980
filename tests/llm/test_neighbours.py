import numpy as np

from peerscope.llm import neighbours
from peerscope.llm.neighbours import F


def brute_force(rows, k):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = {}
    for i, v in rows:
        if i % 20 == 0:
            score = (x * v).sum(axis=1)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            found[i] = [(int(ids[j]), float(score[j])) for j in order]
    return found


def search(spark, rows, k=20):
    frame = spark.createDataFrame([(i, None if v is None else [float(x) for x in v]) for i, v in rows],
                                  "vec_id long, embedding array<float>").withColumn("part", F.lit("clash"))
    found = {}
    for r in neighbours.nearest(frame.repartition(3), F.col("id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_small_tables_are_searched_exactly(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).astype(np.float32).astype(float)) for i in range(200)]
    rows += [(i, rows[7][1]) for i in range(200, 290)]  # copies
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [float("inf")] + [1.0] * 7), (1080, [1.0])]
    assert search(spark, rows + odd + rows[:5]) == brute_force(rows, 20)
    assert search(spark, rows[:6]) == brute_force(rows[:6], 20)
    assert search(spark, odd[:1]) == {}


def test_recall_with_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.6).astype(np.float32).astype(float)) for i in range(3000)]
    found, expected = search(spark, rows), brute_force(rows, 20)
    assert found.keys() == expected.keys() and all(len(f) == 20 for f in found.values())
    hits = sum(len(dict(found[q]).keys() & dict(expected[q]).keys()) for q in expected)
    assert hits >= 0.9 * 20 * len(expected)


def test_further_parts_give_only_rows_that_may_be_among_the_nearest():
    rng = np.random.default_rng(4)
    rows = neighbours.pd.DataFrame({"one": range(500), "vector": list(rng.normal(size=(500, 8)))})
    queries = rows[:5].assign(least=-np.inf)
    free = neighbours.nearest_in_block(queries, rows, 20)
    least = free.groupby("query")["score"].nth(4).to_numpy()  # the fifth best of each
    bound = neighbours.nearest_in_block(queries.assign(least=least), rows, 20)
    assert len(free) == 100 and len(bound) == 25
    assert bound["row"].tolist() == free.groupby("query").head(5)["row"].tolist()
