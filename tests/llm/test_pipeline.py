"""The pipeline's stages hand on the documents' columns and act on what came before."""

import corpus_pipeline


def test_stages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = first = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.dtypes == first.dtypes
    final = corpus_pipeline.run(spark, root)
    assert final.columns == ["doc_id", "lang", "source", "token_ids", "decoded"]
    assert final.where("decoded is null or size(split(decoded, ' ')) < size(token_ids)").count() == 0
    assert first.count() * 0.5 < final.count() < first.count()
