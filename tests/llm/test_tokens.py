import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from peerscope.llm import packing, token_counts, tokens

# Made-up strings that are hard to cut right.
ODD = ["a", "b", " ", "  ", "\n", "\t", "▁", "\x1c", "\x85", "　", "é", "é", "́", "<s>", "</s>",
       "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "1", "23", "#", "the", " the", "İ", "Σ", "ﬁ", "😀", "\x00",
       "\r\n", "\x0b", ".", "!!", ", ", "Word,", "WORD!! "]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return [None, "", " ", "x" * 5000] + ["".join(rng.choices(ODD, k=rng.randint(0, 25))) for _ in range(6000)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_match_the_library(texts, monkeypatch):
    monkeypatch.setattr(tokens, "SLICE", 60)
    monkeypatch.setattr(tokens, "MEMORY_PARTS", 500)
    library = tokenizers.Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert tokens.WordEncoder(path("word_bpe_49k.json")).encode(texts) == expected


def test_counts_match_the_library(spark, texts, monkeypatch):
    monkeypatch.setattr(tokens, "SLICE", 60)
    monkeypatch.setattr(tokens, "MEMORY_PARTS", 500)
    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    expected = [len(library.encode(t or "")) for t in texts]
    assert tokens.PieceCounter(path("piece_bpe_32k.model")).count(texts) == expected
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts[:400])],
                                  "doc_id long, text string, n_bytes string")
    found = token_counts.count_tokens(frame, path("piece_bpe_32k.model")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == \
        [(i, len((t or "").encode()), expected[i]) for i, t in enumerate(texts[:400])]


def fewest(lengths, capacity):
    """The least number of sequences, by trying every way to place each piece."""
    best = len(lengths)

    def search(at, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(lengths):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] >= lengths[at] and bins[i] not in bins[:i]:
                search(at + 1, bins[:i] + [bins[i] - lengths[at]] + bins[i + 1:])
        search(at + 1, [*bins, capacity - lengths[at]])

    search(0, [])
    return best


def test_fixed_sets_keep_an_optimal_packing_possible():
    rng = random.Random(8)
    for _ in range(300):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        rest = dict(Counter(lengths))
        fixed = sum(times for _, times in packing.dominating_sets(rest, 20))
        left = sorted(Counter(rest).elements(), reverse=True)
        assert fixed + fewest(left, 20) == fewest(lengths, 20)


def test_packing_is_an_exact_round_trip(spark, texts):
    rows = [(i % 5000, t) for i, t in enumerate(texts[:900])] + [(3, "again " * 700)] * 3
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", packing.F.lit("clash"))
    found = packing.pack_documents(frame.repartition(4), path("word_bpe_49k.json"), 256, 1).collect()
    encoder = tokens.WordEncoder(path("word_bpe_49k.json"))
    expected = Counter()
    for (name, _), ids in zip(rows, encoder.encode(t for _, t in rows)):
        ids += b"\1\0\0\0"
        for k in range(0, len(ids), 1024):
            part = ids[k:k + 1024]
            expected[name, k // 1024, k // 4, len(part) // 4, zlib.crc32(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 256 + 1


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(frame, path("word_bpe_49k.json")).count() == 0
