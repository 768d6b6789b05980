import os
import zlib

import numpy as np

from peerscope.llm import training_order
from peerscope.llm.tokens import WordEncoder
from peerscope.session import new_work_folder


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 5, 64, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(size), size, 9)) == list(range(size))
    assert (training_order.permuted(np.arange(1000), 1000, 1) != training_order.permuted(np.arange(1000), 1000, 2)).any()


def test_files_hold_every_document_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "same", "same"] + [f"document {i} " * (i % 90) for i in range(300)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    folder = new_work_folder(spark, "test-order")
    settings = {"length": 64, "per_file": 10}
    index = training_order.write_in_order(frame.repartition(4), folder, path, **settings).toPandas().sort_values("place")
    assert index["place"].tolist() == list(range(len(index)))
    found = training_order.read_in_order(folder, 0, len(index), **settings)
    assert [zlib.crc32(row.tobytes()) for row in found] == index["crc32"].tolist()
    assert (training_order.read_in_order(folder, 17, 25, **settings) == found[17:42]).all()
    kept = np.concatenate([row[:n] for row, n in zip(found, index["tokens"])])
    expected = b"".join(x + b"\1\0\0\0" for x in WordEncoder(path).encode(texts))
    assert sorted(kept.tolist()) == sorted(np.frombuffer(expected, "<u4").tolist())
    empty = training_order.write_in_order(frame.limit(0), new_work_folder(spark, "test-order"), path)
    assert empty.count() == 0
