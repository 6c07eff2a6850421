import corpus_pipeline
from tests.llm.texts import frame, prose


def test_each_stage_takes_effect(spark, tmp_path):
    notice = "This made-up line stands in three documents."
    leak = "A made-up question asks how many lanterns hang along the old harbour wall when every second one is taken down for repair"
    texts = [prose(1, 300), prose(1, 300), prose(2, 200) + "\n" + leak, *(prose(i, 200) + "\n" + notice for i in (3, 4, 5)), "too short", None]
    frame(spark, texts).selectExpr("*", "'en' AS lang", "'a' AS source", "length(text) + 0L AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {0, 3, 4, 5}
    assert [("made" in rows[i].decoded) for i in (3, 4, 5)] == [False, False, True]
    assert all(len(r.tokens) > 100 for r in rows.values())
