"""A separable corpus on which every classifier should be perfect."""

import math

import pytest
from pyspark.sql import functions as F

from tagsift.functions import tokenize
from tagsift.operators import evaluation, models
from tagsift.operators.sampling import bounded_rows
from tagsift.plans.training import evaluate, featurise, fit, run_job


@pytest.fixture(scope="module")
def corpus(spark):
    rows = []
    for i in range(50):
        word = "fool" if i % 2 else "friend"
        rows.append((i, f"you are a {word} w{i % 5}", i % 2, "train" if i < 40 else "test"))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int, split string")
    prepared = df.withColumn("tokens", tokenize("text")).withColumn("n_tokens", F.size("tokens")).drop("text")
    c = featurise(prepared, keep=("doc_id",))
    yield c
    c.release()


@pytest.mark.parametrize("model", models.MODELS)
@pytest.mark.parametrize("featuriser", models.FEATURISERS)
def test_every_model_separates_the_classes(corpus, model, featuriser):
    overrides = {"regParam": 0.01, "maxIter": 50} if model == models.LOGISTIC_REGRESSION else None
    _, _, result = evaluate(corpus, model, featuriser, overrides)
    row = result.first()
    assert (row.n_test, row.n_correct, row.accuracy) == (10, 10, 1.0)
    assert row.n_train == 40


def test_decision_tree_needs_one_split(spark, corpus):
    fitted = models.fit_model(corpus.train, models.DECISION_TREE, "counts")
    assert fitted.depth == 1
    nodes = models.tree_nodes(spark, fitted, corpus.featurizer.terms).collect()
    assert nodes[0].term in ("fool", "friend") and len(nodes) == 3


def test_logistic_regression_keeps_the_two_class_words(spark, corpus):
    fitted = models.fit_model(corpus.train, models.LOGISTIC_REGRESSION, "counts")
    coef = {r.term: r.coefficient for r in models.linear_coefficients(spark, fitted, corpus.featurizer.terms, True).collect()}
    assert coef.pop(None) is not None  # the intercept row
    assert set(coef) == {"fool", "friend"}
    assert coef["fool"] > 0 > coef["friend"]


def test_confusion_and_precision_recall_laws(corpus):
    fitted = models.fit_model(corpus.train, models.NAIVE_BAYES, "counts")
    preds = models.predict(fitted, corpus.test, ("doc_id",))
    cells = evaluation.confusion_matrix(preds).collect()
    assert len(cells) == 4 and sum(c.n_rows for c in cells) == 10
    pr = evaluation.precision_recall(preds).first()
    assert (pr.tp, pr.fp, pr.fn, pr.tn) == (5, 0, 0, 5)
    assert pr.precision == pr.recall == pr.f1 == 1.0


def test_naive_bayes_gives_a_class_without_rows_its_smoothed_values(spark):
    rows = [(i, f"word{i % 3} other", 0, "train") for i in range(6)] + [(9, "word1", 0, "test")]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int, split string")
    prepared = df.withColumn("tokens", tokenize("text")).withColumn("n_tokens", F.size("tokens")).drop("text")
    c = featurise(prepared, keep=("doc_id",))
    fitted = models.fit_model(c.train, models.NAIVE_BAYES, "counts")
    assert fitted.pi.toArray() == pytest.approx([math.log(7 / 8), math.log(1 / 8)])
    assert fitted.theta.toArray()[1] == pytest.approx([math.log(1 / 4)] * 4)
    assert models.predict(fitted, c.test, ("doc_id",)).first().prediction == 0
    fitted = models.fit_model(c.train, models.DECISION_TREE, "counts")
    assert fitted.numClasses == 2
    c.release()


def test_an_empty_vocabulary_leaves_the_priors(spark):
    rows = [(i, f"only{i}", int(i < 2), "train") for i in range(6)] + [(9, "only1", 1, "test")]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int, split string")
    prepared = df.withColumn("tokens", tokenize("text")).withColumn("n_tokens", F.size("tokens"))
    c = featurise(prepared, keep=("doc_id",))
    assert c.vocabulary().count() == 0
    fitted = models.fit_model(c.train, models.NAIVE_BAYES, "counts")
    row = models.predict(fitted, c.test, ("doc_id",)).first()
    assert (row.prediction, row.p_positive) == (0, pytest.approx(3 / 8))
    c.release()


def test_the_forest_is_the_same_for_every_layout_of_the_export(spark, tiny_tables):
    export = spark.read.parquet(f"{tiny_tables}/tagged_comments.parquet")
    found = []
    for n in (1, 4, 8):
        report = run_job(export.repartition(n), models.RANDOM_FOREST, models.COUNT, {"numTrees": 4})
        found.append(report.fitted.featureImportances)
        report.corpus.release()
    assert found[0] == found[1] == found[2]


def test_a_job_stores_vectors_for_its_fit(spark, tiny_tables):
    report = run_job(spark.read.parquet(f"{tiny_tables}/tagged_comments.parquet"), models.LOGISTIC_REGRESSION, models.TFIDF)
    assert "counts" in report.corpus.cached.columns and "tokens" not in report.corpus.cached.columns
    report.corpus.release()


def test_tree_rows_are_bounded_the_same_for_every_layout(spark):
    df = spark.range(1000).select((F.col("id") % 900).alias("key"), "id")
    found = [sorted(r.id for r in bounded_rows(df.repartition(n), ("key",), 100).collect()) for n in (1, 7)]
    assert found[0] == found[1] and 95 <= len(found[0]) <= 100
    assert bounded_rows(df, ("key",), 1000).count() == 1000
    assert bounded_rows(df.limit(0), ("key",), 10).count() == 0


def test_a_bounded_tree_fit_sees_few_rows(corpus):
    fitted = fit(corpus, models.DECISION_TREE, models.COUNT, max_tree_rows=10)
    assert sum(fitted._call_java("rootNode").impurityStats().stats()) == 10
