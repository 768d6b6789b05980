import re
from collections import Counter

from peerscope.llm import line_rules

WORDS = re.compile("[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORDS.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts, covered = Counter(triples), set()
    for i, t in enumerate(triples):
        if counts[t] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered), failed)


def test_measures_and_boilerplate(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    menu = "Home  About us Contact " + own("menu", 60)
    texts = [None, "", "\n \t\n", "a b", "a b c a b c", "x " * 200, "#|# <b> 100% 😀 é\n\n" * 40,
             own(1, 80) + "\r\n" + own(1, 80), own(2, 30000) + " end", own(3, 49), own(4, 50)]
    rows = [(i, t, "h1") for i, t in enumerate(texts)]
    rows += [(100 + i, f"{menu}\n{own(i, 10)}", "h1") for i in range(8)]  # mostly menu
    # The same menu, with lines that begin and end by other white space.
    rows += [(150 + i, f"\t{menu}\r\n{own(i, 10)}" if i % 2 else f"{menu}\n{own(i, 10)}", "h2") for i in range(8)]
    rows += [(200 + i, f"{menu.lower()} \n{own(i, 100)}", "h1") for i in range(8)]  # mostly own text
    rows += [(300 + i, f"{menu}\n{own(i, 10)}", None) for i in range(4)]  # rare on its host
    rows += [(400 + i, own("copy", 70), "h1") for i in range(30)] + [(400, own("copy", 70), "h1")] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = line_rules.judge(frame, keep=["doc_id"]).collect()
    assert len(found) == len(rows)
    by_id = {i: t for i, t, _ in rows}
    for r in found:
        assert (r._n_words, r._word_chars, r._n_symbols, r._n_dup_lines, r._n_repeat_words,
                r._base_failed) == plain(by_id[r.doc_id]), r.doc_id
        assert r._kept == (not r._base_failed and not 100 <= r.doc_id < 200), r.doc_id
    assert line_rules.judge(frame.limit(0)).count() == 0


def test_boilerplate_is_the_same_at_every_host_size(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    rows = [(size * 10 + i, f"{own('menu', 60)}\n{own(i, 10)}" if i % 10 == 0 else own(i, 70), f"h{size}")
            for size in (50, 500, 2000) for i in range(size)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {(r.source, r._kept, r["count"]) for r in line_rules.judge(frame).groupBy("source", "_kept").count().collect()}
    assert kept == {(f"h{size}", kept, size * part // 10) for size in (50, 500, 2000) for kept, part in ((True, 9), (False, 1))}
