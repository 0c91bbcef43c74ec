import sys
from collections import Counter
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline


def test_stages_keep_good_documents_and_their_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    long = {r.doc_id for r in docs.collect() if len(r.text.split()) >= 50}  # shorter ones are rejected
    columns, seen = docs.schema, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), columns)
        ids = [r.doc_id for r in docs.collect()]
        assert max(Counter(ids).values()) == 1 and set(ids) <= seen
        if name in ("quality_rules", "quality_classifier"):
            assert not [k for k in seen & long - set(ids) if labels.get(k) == 1]
        seen = set(ids)
    assert not [k for k in seen if labels.get(k) == 0]
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, folder).collect()} == seen


def test_run_survives_odd_rows(spark, tmp_path):
    good = " ".join(f"word{k}" for k in range(80))
    rows = [(1, good, "en", None, None), (1, good, "en", None, None), (2, None, None, "a", 3), (None, good + " x", "en", "a", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [1]


def test_run_on_empty_tables(spark, tmp_path):
    for name, schema in [
        ("documents", "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", "doc_id long, quality int, toxic int"),
    ]:
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_repeated_passages_of_51_words_are_removed(spark):
    passage = " ".join(f"p{k:04}" for k in range(51))
    own = lambda k: " ".join(f"own{k}x{i}" for i in range(60))
    rows = [(k, f"{own(k)} {passage} {own(k + 100)}", "en", "a", 0) for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for r in corpus_pipeline.remove_repeated_strings(spark, docs, "").collect():
        assert not set(passage.split()) & set(r.text.split())
        assert len(r.text.split()) >= 118  # the words beside the passage may lose letters that recur
