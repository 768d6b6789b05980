import itertools

import numpy as np
import pytest
import xxhash

from peerscope.llm import components, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_by_brute_force(ids, bits, radius):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for (i, a), (j, b) in itertools.combinations(zip(ids, bits), 2):
            if (a ^ b).bit_count() <= radius and root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    return root


def test_fingerprint_matches_its_definition():
    texts = [None, "", " \t\n", "one", "One TWO", "É a b c\x0bd\x0ce a b", "x y z " * 500]
    for text in texts:
        assert simhash.fingerprint(text, 3) == plain_fingerprint(text)


def test_bit_sliced_comparison_finds_exactly_the_close_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    near = base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64))
    values = np.unique(np.concatenate([base, near, near ^ np.uint64(5), near ^ np.uint64(7)]))
    for radius in (0, 1, 2, 3):
        rows, columns = simhash.close_rows(values, values, radius, 0)
        expected = {(i, j) for i, j in itertools.combinations(range(len(values)), 2)
                    if (int(values[i]) ^ int(values[j])).bit_count() <= radius}
        assert set(zip(rows.tolist(), columns.tolist())) == expected


def test_groups_match_brute_force_also_when_buckets_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    words = [f"w{i}" for i in range(120)]
    rows = [(9, None), (4, ""), (4, ""), (77, "only two"), (78, "Only TWO")]
    for i in range(60):  # near copies: each replaces one word of the one before
        words[(i * 7) % 120] = f"v{i}"
        rows.append((100 + i, " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_group", simhash.F.lit(1))
    found = simhash.near_duplicates(frame.repartition(5), 3, 2).collect()
    assert len(found) == len(rows)
    bits = {i: plain_fingerprint(t) for i, t in rows}
    expected = groups_by_brute_force(list(bits), list(bits.values()), 2)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == \
        {i: (f"{bits[i]:016x}", expected[i]) for i in bits}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("few", [0, 20, 1000])  # links that one task may finish
def test_components_of_a_chain_and_a_star(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 130))]
