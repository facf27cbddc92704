"""Stages on documents whose ids are null or repeat. All texts are made up for the tests."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"
ONE, TWO, THREE = (" ".join(f"{name}{k}" for k in range(40)) for name in ("one", "two", "three"))


def kept(frame):
    return sorted(((r["doc_id"], r["text"]) for r in frame.collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    rows = [(5, ONE, "x"), (5, ONE, "x"), (7, ONE, "x"), (7, TWO, "x"), (None, TWO, "x"), (None, THREE, "x"), (None, THREE, "x")]
    found = corpus_pipeline.keep_one_of_group(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept(found) == sorted([(5, ONE), (7, TWO), (None, THREE)], key=str)


def test_filters_judge_each_row_whatever_its_id(spark, tmp_path):
    spark.createDataFrame([(1, ONE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(k, 1, int(k < 120)) for k in range(100, 140)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    texts = [(k, f"{'grobbel' if k < 120 else 'pleasant'} day", "x") for k in range(100, 140)]
    for stage, bad in (
        (corpus_pipeline.drop_benchmark_leaks, ONE),
        (corpus_pipeline.keep_known_languages, "12 !?"),
        (corpus_pipeline.drop_toxic, "grobbel"),
    ):
        rows = [(None, bad, None), (None, TWO, "x"), (3, bad, None), (3, TWO, "x")]
        found = stage(spark, spark.createDataFrame(rows + texts, DOCS), str(tmp_path)).where("doc_id is null or doc_id < 100")
        assert kept(found) == [(3, TWO), (None, TWO)], stage
