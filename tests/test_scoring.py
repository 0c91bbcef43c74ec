"""Saved models score exactly like the freshly fitted ones, and never cross table folders."""

import math

import pytest

from tagsift.plans import classification, scoring


def test_saved_model_gives_the_fitted_predictions(spark, tiny_tables, tmp_path):
    model_dir = str(tmp_path / "model")
    summary = scoring.save_naive_bayes_model(spark, tiny_tables, model_dir).first()
    expected = math.log((summary.n_train - summary.n_train_bullying + 1) / (summary.n_train + 2))
    assert summary.log_prior_0 == pytest.approx(expected, rel=1e-12)
    loaded = scoring.load_scorer(model_dir)
    direct = {
        (r.comment_id, r.export_file): (r.prediction, round(r.p_bullying, 9))
        for r in classification.predict_naive_bayes(spark, tiny_tables).collect()
    }
    test_rows = spark.createDataFrame(
        [(cid, f, None) for (cid, f) in direct], "comment_id long, export_file string, _ string"
    )
    export = spark.read.parquet(f"{tiny_tables}/tagged_comments.parquet")
    texts = export.join(test_rows.select("comment_id", "export_file"), ["comment_id", "export_file"]).dropDuplicates(
        ["comment_id", "export_file"]
    )
    rescored = scoring.score_text(loaded, texts, "comments", ("comment_id", "export_file"), "p").collect()
    assert {(r.comment_id, r.export_file): (r.prediction, round(r.p, 9)) for r in rescored} == direct


def test_scores_follow_a_changed_table_and_half_saved_models_are_not_used(spark, tmp_path):
    from pyspark.sql import functions as F

    folder = str(tmp_path)
    rows = spark.createDataFrame([(k, f"{'bad' if k % 2 else 'fine'} words", str(k % 2)) for k in range(60)], "comment_id long, comments string, tagging string")
    export = rows.withColumn("export_file", F.lit("a.csv"))
    new = spark.createDataFrame([(100, "bad words")], "comment_id long, comments string")

    def score():
        model = scoring.ensure_model(spark, folder)
        return scoring.score_text(model, new, "comments", ("comment_id",), "p").first().prediction

    export.write.parquet(f"{folder}/tagged_comments.parquet")
    target = scoring.default_model_dir(spark, folder)
    spark.range(1).write.parquet(f"{target}/metadata")  # saved in part
    assert score() == 1
    flipped = export.withColumn("tagging", (1 - F.col("tagging").cast("int")).cast("string"))
    flipped.write.mode("overwrite").parquet(f"{folder}/tagged_comments.parquet")
    assert score() == 0


def test_equal_texts_get_equal_scores(spark, tiny_tables):
    from pyspark.sql import functions as F

    from tagsift.plans import documents

    _, pipeline, _ = documents.document_model(spark, tiny_tables)
    turns = spark.read.parquet(f"{tiny_tables}/conversations.parquet").where("text IS NOT NULL")
    doubled = turns.unionByName(turns)
    scored = scoring.score_text(pipeline, doubled, "text", ("text",), "p")
    spread = scored.groupBy("text").agg(F.count_distinct("p").alias("n"), F.count_distinct("prediction").alias("k"))
    assert spread.where("n > 1 OR k > 1").count() == 0
