import hashlib
import random

import pytest

from peerscope.llm import repeats


def brute_force(texts, length):
    """Bytes left, removed and runs of each text, from a table of all windows."""
    datas, starts = [(t or "").encode() for t in texts], {}
    for d in datas:
        for i in range(len(d) - length + 1):
            starts[d[i:i + length]] = starts.get(d[i:i + length], 0) + 1
    out = []
    for d in datas:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if starts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        rest = bytes(c for c, g in zip(d, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((len(d), sum(gone), runs, hashlib.sha256(rest).hexdigest()))
    return out


@pytest.mark.parametrize("slice_starts", [1 << 19, 300])
def test_matches_brute_force(spark, monkeypatch, slice_starts):
    monkeypatch.setattr(repeats, "SLICE", slice_starts)
    rng = random.Random(slice_starts)
    words = ["alpha", "beta", "gämma", "δ", "epsilon", "zeta", "eta", "theta"] + [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(k) for k in (60, 75, 90, 150, 400)]
    texts = [None, "", "short", "a" * 399, "b" * 400, "c" * 401, "ab" * 700, passages[3], passages[3]]
    for i in range(60):
        texts.append(prose(rng.randint(0, 80)) + rng.choice(passages) + prose(rng.randint(0, 80)) +
                     (rng.choice(passages)[rng.randint(0, 200):] if i % 3 else ""))
    copy = texts[20].split(" ")
    for i in range(12):  # near copies
        texts.append(" ".join(copy[:9 * i] + ["edit"] + copy[9 * i + 1:]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string") \
        .withColumn("first", repeats.F.lit("clash"))
    found = repeats.remove_repeats(frame.repartition(5), 400, keep_text=False).orderBy("doc_id").collect()
    assert [(r._bytes, r._removed, r._runs, r._sha256) for r in found] == brute_force(texts, 400)


def test_short_lengths_match_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for length in (1, 7, 20):
        found = repeats.remove_repeats(frame, length, keep_text=False).orderBy("doc_id").collect()
        assert [(r._bytes, r._removed, r._runs, r._sha256) for r in found] == brute_force(texts, length)


def test_repeated_words_go_whatever_parts_them(spark):
    rng = random.Random(3)
    passages = [[f"é{i}x{k}" for k in range(n)] for i, n in enumerate((50, 51, 52, 90))]
    texts = [None, "", "word"]
    for i in range(60):
        own = lambda: [f"d{i}w{rng.random()}" for _ in range(rng.randint(0, 70))]
        texts.append("".join(w + rng.choice(["  ", " ", "\n"]) for w in own() + rng.choice(passages) + own()))
    split = [(t or "").split() for t in texts]
    starts = {}
    for words in split:
        for i in range(len(words) - 50):
            starts[tuple(words[i:i + 51])] = starts.get(tuple(words[i:i + 51]), 0) + 1
    left = []
    for words in split:
        gone = {i + k for i in range(len(words) - 50) if starts[tuple(words[i:i + 51])] > 1 for k in range(51)}
        left.append([w for i, w in enumerate(words) if i not in gone])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.remove_repeats(frame.repartition(3), 51, by_words=True).orderBy("doc_id").collect()
    assert [(r.text or "").split() for r in found] == left
    assert any(r._removed for r in found) and found[0].text is None


def test_text_that_remains(spark):
    shared = "".join(f"sentence number {i}. " for i in range(40))
    frame = spark.createDataFrame([(1, "é first " + shared), (2, shared + "second é"), (3, None), (4, "own")],
                                  "doc_id long, text string")
    found = {r.doc_id: r.text for r in repeats.remove_repeats(frame).collect()}
    assert found == {1: "é first ", 2: "second é", 3: None, 4: "own"}
    assert repeats.remove_repeats(frame.limit(0)).count() == 0
