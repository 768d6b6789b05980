import math
import random
from collections import Counter

import numpy as np
import pandas as pd

from peerscope.llm import toxicity
from peerscope.llm.toxicity import F


def test_rare_expressions_are_found_in_held_out_texts(spark):
    rng = random.Random(2)
    syllables = ["ra", "to", "mi", "len", "sor", "pa", "du", "ke"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    rows, labels = [(-1, None), (-2, ""), (-3, "!?"), (-3, "!?")], [(-1, 0), (1, None)]
    for i in range(2400):
        words = [word() for _ in range(rng.randint(5, 120))]
        if i % 8 == 0:  # made-up insult with varying endings
            words[rng.randrange(len(words))] = "Zgrux" + rng.choice(syllables)
        rows.append((i, " ".join(words)))
        if i < 1800:
            labels.append((i, int(i % 8 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("clash"))
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = toxicity.score_toxicity(frame, marks, F.col("doc_id") < 1800).select("doc_id", "_score").collect()
    assert len(found) == len(rows) and all(0 <= r._score <= 1 for r in found)
    right = [(r._score >= 0.7) == (r.doc_id % 8 == 0) for r in found if r.doc_id >= 1800]
    assert sum(right) >= 0.98 * len(right)
    one_class = toxicity.score_toxicity(frame, marks.where("toxic = 0"), F.lit(True))
    assert one_class.where("_score > 0.01").count() == 0


def test_expressions_seen_a_few_times_in_much_text_count(spark):
    rng = random.Random(4)
    # Made-up names, and insults that end in another letter; each is in about three labelled texts.
    letters, marks = "bcdfghjklmnpqrstvwxz", ([], [])
    for _ in range(350):
        stem = "".join(rng.choices(letters, k=6))
        for words, end in zip(marks, rng.sample(letters, 2)):
            words.append(stem + end)
    rows = [(i, marks[i % 2][i // 2 % 350]) for i in range(2600)]
    rows += [(i, "ra tomi lensor padu ke " * 20_000) for i in range(3000, 3024)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows if not 2200 <= i < 2600], "doc_id long, toxic int")
    found = toxicity.score_toxicity(frame, labels, F.lit(True)).where("doc_id between 2200 and 2599").collect()
    right = [(r._score >= 0.5) == (r.doc_id % 2 == 1) for r in found]
    assert len(right) == 400 and sum(right) >= 0.9 * len(right)


def test_an_insult_counts_wherever_it_stands():
    keys = np.concatenate(list(toxicity.sequences("zgrux")))
    index, values = pd.Index(keys), np.ones(len(keys))
    plain = "ra to mi " * 20
    most = [toxicity.text_evidence(text, index, values)[1]
            for text in ("zgrux", f"zgrux {plain}", f"{plain} zgrux {plain}", f"{plain} zgrux")]
    assert most == [len(keys) / toxicity.PASSAGE] * 4
    assert toxicity.text_evidence(None, index, values) == toxicity.text_evidence("", index, values) == (0, 0)


def test_evidence_equals_a_plain_kneser_ney_model():
    texts = [("ordinary", "abba cab bac abac"), ("toxic", "abbac abbac cabba"), ("ordinary", "")]
    seen = {kind: Counter(int(k) for of, text in texts if of == kind for s in toxicity.sequences(text) for k in s)
            for kind in ("ordinary", "toxic")}
    seen["both"] = seen["ordinary"] + seen["toxic"]
    keys = np.array(sorted(seen["both"]))
    tail = {k: k % 256 ** (toxicity.ORDER - 1) for k in seen["both"]}

    def likely(kind, key):
        """P(last letter | letters before), falling back from a class to both and to shorter sequences."""
        alike = {k: n for k, n in seen[kind].items() if k >> 8 == key >> 8}
        if kind == "both":
            same_start = [k for k in tail if tail[k] >> 8 == tail[key] >> 8]
            base = sum(tail[k] == tail[key] for k in same_start) / len(same_start)
        else:
            base = likely("both", key)
        if not alike:
            return base
        total = sum(alike.values())
        return max(alike.get(key, 0) - toxicity.DISCOUNT, 0) / total + toxicity.DISCOUNT * len(alike) / total * base

    counts = np.array([[seen["ordinary"][k], seen["toxic"][k]] for k in keys.tolist()], float)
    wanted = [math.log(likely("toxic", k) / likely("ordinary", k)) for k in keys.tolist()]
    assert np.allclose(toxicity.kneser_ney_evidence(keys, counts)[0], wanted)
