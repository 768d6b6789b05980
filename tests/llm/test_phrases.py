import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from peerscope.llm import phrases


def plain_phrases(rows, least, most):
    """The same by counting every phrase of every text in one table."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            run = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(run)
            for size in range(1, 5):
                for i in range(len(run) - size + 1):
                    found[lang or "und"][tuple(run[i:i + size])] += 1
    out = []
    for lang, count in found.items():
        ranked = []
        for words, a in count.items():
            if len(words) < 2 or a < least:
                continue
            score, _, l, r = min((2000000 * a // (count[words[:k]] + count[words[k:]]), k, count[words[:k]], count[words[k:]])
                                 for k in range(1, len(words)))
            inside = lambda longer: any(longer[i:i + len(words)] == words for i in range(len(longer) - len(words) + 1))
            if not any(len(x) > len(words) and n >= least and 100 * n >= 80 * a and inside(x) for x, n in count.items()):
                ranked.append((-score, -a, " ".join(words).encode(), l, r))
        out += [(lang, i + 1, w.decode(), -a, l, r, total[lang], -s) for i, (s, a, w, l, r) in enumerate(sorted(ranked)[:most])]
    return sorted(out)


def test_long_texts_are_cut_between_pieces_only(monkeypatch):
    texts = ["One two. three, four\n" * 40, "five six", None]
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "fr", "en"]), pa.array(texts)], names=["lang", "text"])
    whole = {lang: text.split() for lang, text in phrases._chunks(batch)}
    monkeypatch.setattr(phrases, "CHUNK", 50)
    parts = list(phrases._chunks(batch))
    assert len(parts) > 10 and all(len(text) < 90 for _, text in parts)
    assert whole == {lang: [w for x, t in parts if x == lang for w in t.split()] for lang in whole}


def test_matches_plain_counts(spark):
    rng = random.Random(5)
    vocabulary = ["New", "york", "city", "hall", "é", "Über", "a b", "x-y", "the", "of"] + [f"w{i}" for i in range(60)]
    ends = [" ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", "? "]
    rows = [(None, None), ("en", ""), ("en", " \t. "), ("de", "New York"), ("und", "the of the of")]
    for i in range(160):
        picked = []
        for _ in range(rng.randint(1, 60)):
            picked += rng.choice([["New", "York", "City", "hall"], ["the", "of"], [rng.choice(vocabulary)]])
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(w + rng.choice(ends[:1] * 12 + ends) for w in picked)))
    frame = spark.createDataFrame(rows, "lang string, text string").withColumn("size", phrases.F.lit("clash"))
    found = phrases.mine_phrases(frame.repartition(3), least=6, most=12)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 6, 12)


def test_counts_beyond_64_bits_when_multiplied(spark):
    big = 6 * 10 ** 18
    rows = [("en", 1, "", "a", big), ("en", 1, "", "b", big), ("en", 2, "a", "b", big - 1)]
    entries = spark.createDataFrame(rows, "lang string, size int, prefix string, next string, count long")
    assert phrases.scored_phrases(entries).first().score == 2000000 * (big - 1) // (2 * big)


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_stripes_hold_each_prefix_once():
    text = "a b a  c\té b a b".encode()
    first, last, _ = phrases.words(text, phrases.GAPS)
    found = phrases.words_of(text, first, last)
    assert found.to_pylist() == text.decode().split()
    stripes = phrases.stripes_of("en", 2, found, phrases.np.array([0, 2, 1, 4]), phrases.np.array([2, 1, 1, 1])).to_pylist()
    assert [(s["prefix"], s["next"], s["count"]) for s in stripes] == [
        ("a", ["b", "c"], [2, 1]), ("b", ["a"], [1]), ("é", ["b"], [1])]
