from pyspark.sql import functions as F

from peerscope.llm import mixing


def expected_targets(sizes, weights, share, most):
    """Deals the excess of full sources again until none is above."""
    total, full = share * sum(sizes), {}
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        left = total - sum(full.values())
        part = {i: left * weights[i] / sum(weights[j] for j in rest) for i in rest}
        over = [i for i in rest if part[i] > most * sizes[i]]
        if not over:
            return [full.get(i, part.get(i)) for i in range(len(sizes))]
        full |= {i: most * sizes[i] for i in over}


def rows():
    out = [(1, None, "a"), (2, "", "a"), (3, " \t ", None), (4, "one two", None), (4, "one two", None)]
    out += [(10 + i, "word " * (i * 37 % 300), "abcd"[i % 4 if i % 3 else 0]) for i in range(400)]
    return out + [(1000, "long word\n" * 20000, "d")]


def test_mix_takes_the_targets_and_repeats_no_word_too_often(spark):
    frame = spark.createDataFrame(rows(), "doc_id long, text string, source string") \
        .withColumn("target", F.lit("clash"))
    mix = mixing.mix_sources(frame.repartition(7), [3, 1, 2], block_words=16, keep=["doc_id"])
    found = mixing.taken_words(mix).toPandas()
    assert len(found) == len(rows())
    assert (found.taken <= 2 * found["_size"]).all()
    by_source = found.groupby("_source").agg({"taken": "sum", "source_size": "first", "target": "first"})
    names = ["=a", "=b", "=c", "=d", "null"]
    sizes = [int(by_source.source_size[n]) for n in names]
    for name, target in zip(names, expected_targets(sizes, [3, 1, 2, 3, 1], 1.5, 2)):
        assert abs(by_source.target[name] - target) < 1e-6 * target
        assert abs(by_source.taken[name] - target) <= 48
    again = mixing.taken_words(mixing.mix_sources(frame.repartition(3), [3, 1, 2], block_words=16,
                                                  keep=["doc_id"])).toPandas()
    order = ["doc_id", "_size", "taken"]
    assert found[order].sort_values(order).values.tolist() == again[order].sort_values(order).values.tolist()


def test_mixed_documents_hold_the_taken_words_in_order(spark):
    texts = {i: " ".join(f"{i}-{k}" for k in range(i * 13 % 90)) for i in range(60)}
    frame = spark.createDataFrame([(i, t, "xy"[i % 2], 5) for i, t in texts.items()],
                                  "doc_id long, text string, source string, words int")
    mix = mixing.mix_sources(frame, [1, 5], block_words=20)
    found = mixing.mixed_documents(mix, frame)
    assert found.columns == frame.columns
    pieces = found.collect()
    assert all(p.text.strip() in texts[p.doc_id] for p in pieces)
    taken = {r.doc_id: r.taken for r in mixing.taken_words(mix).collect()}
    words = {}
    for p in pieces:
        words[p.doc_id] = words.get(p.doc_id, 0) + len(p.text.split())
    assert words == {i: n for i, n in taken.items() if n}


def test_repeated_rows_share_a_text_and_are_mixed_each(spark):
    frame = spark.createDataFrame([(None, "a b c", "x", 1)] * 3 + [(1, "d e", "x", 2)],
                                  "doc_id long, text string, source string, extra int")
    pieces = mixing.mixed_documents(mixing.mix_sources(frame, [1], share=2, block_words=1), frame).collect()
    assert sum(len(p.text.split()) for p in pieces) == 22
    assert sum(len(p.text.split()) for p in pieces if p.doc_id == 1) == 4
    assert {(p.doc_id, p.source, p.extra) for p in pieces} == {(None, "x", 1), (1, "x", 2)}


def test_index_permutation_is_one_to_one(spark):
    for size in (1, 2, 7, 100, 1000):
        found = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit("k")).alias("x"))
        assert sorted(r.x for r in found.collect()) == list(range(size))


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string, source string")
    mix = mixing.mix_sources(frame, [1])
    assert mixing.taken_words(mix).count() == 0 and mixing.mixed_documents(mix, frame).count() == 0
