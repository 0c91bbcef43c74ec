"""Properties of the pipeline: layout independence, training-only fitting, evaluator agreement."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tagsift.operators import evaluation, models
from tagsift.operators.splitting import assign_split
from tagsift.plans.training import featurise, prepare
from tagsift.sources.export import labelled_rows


@pytest.fixture(scope="module")
def export(spark, tiny_tables):
    return spark.read.parquet(f"{tiny_tables}/tagged_comments.parquet")


def _fit_state(export, partitions):
    labelled = labelled_rows(export.repartition(partitions))
    corpus = featurise(prepare(labelled), ("comment_id", "export_file"))
    fitted = models.fit_model(corpus.train, models.NAIVE_BAYES, "counts")
    preds = {
        (r.comment_id, r.export_file, r.label, r.prediction, round(r.p_positive, 9))
        for r in models.predict(fitted, corpus.test, ("comment_id", "export_file")).collect()
    }
    state = (corpus.featurizer.terms, corpus.featurizer.doc_freqs, corpus.n_train, fitted.pi.toArray().round(9).tolist())
    corpus.release()
    return state, preds


def test_results_do_not_depend_on_partitioning(export):
    assert _fit_state(export, 3) == _fit_state(export, 7)


def test_editing_test_rows_changes_no_fitted_state(spark, export):
    sides = assign_split(labelled_rows(export)).select("comment_id", "split").distinct()
    edited = export.join(sides, "comment_id", "left").withColumn(
        "comments",
        # Replaces the text of test rows with words made up for the test.
        F.when(F.col("split") == "test", F.lit("zzq zzq unseen words")).otherwise(F.col("comments")),
    ).drop("split")
    original, _ = _fit_state(export, 4)
    changed, _ = _fit_state(edited, 4)
    assert original == changed


def test_accuracy_equals_the_mllib_evaluator(spark, export):
    corpus = featurise(prepare(labelled_rows(export)), ("comment_id", "export_file"))
    fitted = models.fit_model(corpus.train, models.NAIVE_BAYES, "counts")
    scored = fitted.transform(corpus.test.withColumn("label", F.col("label").cast("double")))
    mllib = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    ours = evaluation.accuracy(models.predict(fitted, corpus.test, ("comment_id",))).first().accuracy
    corpus.release()
    assert ours == pytest.approx(mllib, abs=1e-12)


def test_counts_sum_to_in_vocabulary_tokens(spark, export):
    corpus = featurise(prepare(labelled_rows(export)), ("comment_id", "export_file"), keep_tokens=True)
    vocab = set(corpus.featurizer.terms)
    for r in corpus.rows.select("tokens", "counts").collect():
        assert sum(r.counts.values) == sum(t in vocab for t in r.tokens)
    corpus.release()


def test_random_split_mode_is_disjoint_and_complete(spark, export):
    labelled = labelled_rows(export).withColumn("row", F.monotonically_increasing_id()).cache()
    marked = assign_split(labelled, mode="random").cache()
    assert marked.count() == labelled.count()
    assert marked.select("row").distinct().count() == labelled.count()
    assert set(r.split for r in marked.select("split").distinct().collect()) == {"train", "test"}
    labelled.unpersist()
    marked.unpersist()
