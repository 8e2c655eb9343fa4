"""The stages run after each other on odd rows and on nothing."""

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, documents, no_documents, tmp_path):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    spark.createDataFrame([(1, "amber birch cedar delta ember fjord grove heath inlet knoll")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows in (documents, no_documents):
        docs = rows.select(columns)
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            docs = stage(spark, docs, str(tmp_path)).checkpoint()
            assert docs.columns[:5] == columns and (number == 4 or len(docs.columns) == 5)
        assert (docs.count() > 0) == (rows is documents)
