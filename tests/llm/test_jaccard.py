import itertools
import random
import re

import pytest

from peerscope.llm import jaccard


def plain_groups(rows, percent, size):
    """Each row's set size and group, by comparing all pairs."""
    sets = []
    for _, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    least = {}
    for (key, _), r in zip(rows, root):
        least[r] = min(key, least.get(r, key))
    return sorted((key, len(s), least[r]) for (key, _), s, r in zip(rows, sets, root))


@pytest.mark.parametrize("percent, size", [(90, 3), (60, 2)])
def test_matches_comparison_of_all_pairs(spark, percent, size):
    rng = random.Random(percent)
    vocabulary = ["the", "of", "and"] * 30 + [f"w{i}" for i in range(300)] + ["É", "Ab", "aB"]
    passage = " ".join(rng.choices(vocabulary, k=40))  # in many texts that are not alike
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "one two"), (7, "one two")]
    for group in range(12):
        words = rng.choices(vocabulary, k=rng.choice([4, 30, 60, 200]))
        for _ in range(rng.randint(1, 9)):
            rows.append((1000 - len(rows), " ".join(words) + (" " + passage if group % 3 == 0 else "")))
            for _ in range(rng.randint(0, 3)):  # a chain of small edits
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", jaccard.F.lit("clash"))
    found = jaccard.similar_documents(frame.repartition(4), percent, size).collect()
    assert sorted(map(tuple, found)) == plain_groups(rows, percent, size)


def test_empty_table_and_rows_without_links(spark):
    frame = spark.createDataFrame([(1, "a b c d e f"), (2, "g h i j k l")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard.similar_documents(frame).collect())) == [(1, 2, 1), (2, 2, 2)]
    assert jaccard.similar_documents(frame.limit(0)).count() == 0


@pytest.mark.parametrize("length, changes", [(400, 5), (1500, 16)])
def test_near_copies_below_the_limit_are_ruled_out_unread(spark, monkeypatch, length, changes):
    rng, compared, verified = random.Random(1), [], jaccard.verified
    rows = []
    for copy in range(30):
        words = [f"w{i}" for i in range(length)]
        for place in rng.sample(range(0, length, 3), changes):
            words[place] = f"new{copy}x{place}"
        rows.append((copy, " ".join(words)))

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(jaccard, "verified", counted)
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 90, 3).collect()
    assert sorted(map(tuple, found)) == plain_groups(rows, 90, 3)
    assert sum(compared) <= len(rows)  # of 435 pairs
