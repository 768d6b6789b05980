import corpus_pipeline
from peerscope.llm.tables import read_table


def test_stages_keep_columns_and_survive_odd_rows(spark, data_root):
    root = f"{data_root}/sf0.001"
    documents = read_table(spark, root, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (None, None, None, None, None),
                                 (7, "", "en", None, 0), (7, "", "en", None, 0), (5000, "word " * 3000, None, "src1", 3)],
                                documents.schema)
    documents = documents.unionByName(odd).repartition(3)
    for name, stage in corpus_pipeline.STAGES:
        before, documents = documents, corpus_pipeline.stored(stage(spark, documents, root), "test-stage")
        assert name == "packing" or documents.columns == before.columns
        assert documents.count() > 20
    assert documents.where("offset + length > 4096").count() == 0
    empty = before.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0
