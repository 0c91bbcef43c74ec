"""A hand-checkable corpus: vocabulary, IDF and naive Bayes values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from tagsift.functions import tokenize
from tagsift.operators import evaluation, models
from tagsift.operators.features import fit_featurizer, long_form, term_statistics
from tagsift.plans.training import featurise, prepare

ROWS = [
    (1, "you are a fool fool", 1, "train"),
    (2, "you fool", 1, "train"),
    (3, "you are kind", 0, "train"),
    (4, "you are kind kind kind kind", 0, "train"),
    (5, "thank you you", 0, "train"),
    (6, "You FOOL", 1, "test"),
    (7, "kind you", 0, "test"),
    (8, "unseen words", 0, "test"),
    (9, "fool!", 1, "test"),
]


@pytest.fixture(scope="module")
def prepared(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string, label int, split string")
    return df.withColumn("tokens", tokenize("text")).withColumn("n_tokens", F.size("tokens")).drop("text")


@pytest.fixture(scope="module")
def corpus(prepared):
    c = featurise(prepared, keep=("doc_id",))
    yield c
    c.release()


def test_vocabulary_ranks_by_count_then_term(prepared):
    fz = fit_featurizer(prepared.where("split = 'train'"))
    assert fz.terms == ["you", "kind", "are", "fool"]
    assert fz.term_counts == [6, 5, 3, 3]
    assert fz.doc_freqs == [5, 2, 3, 2]
    assert fz.n_train == 5
    expected_idf = [0.0, math.log(6 / 3), math.log(6 / 4), math.log(6 / 3)]
    assert fz.idf == pytest.approx(expected_idf)


def test_small_vocabulary_cap_keeps_the_most_frequent(prepared):
    fz = fit_featurizer(prepared.where("split = 'train'"), size=2)
    assert fz.terms == ["you", "kind"]


def test_vocabulary_is_empty_when_no_term_reaches_min_df(spark, prepared):
    featurizer = fit_featurizer(prepared, min_df=1000)
    assert featurizer.vocabulary(spark).count() == 0
    assert featurizer.transform(prepared).where("tfidf is null").count() == 0


def test_term_statistics_count_rows_with_a_marker(prepared):
    stats = {r.term: (r.term_count, r.doc_freq) for r in term_statistics(prepared).collect()}
    assert stats[None] == (0, 9)
    assert stats["you"] == (8, 7)


def test_counts_sum_to_in_vocabulary_tokens(spark, corpus):
    counts = long_form(corpus.rows, "counts", corpus.vocabulary(), ("doc_id",), "tf")
    per_doc = {r.doc_id: r.n for r in counts.groupBy("doc_id").agg(F.sum("tf").alias("n")).collect()}
    assert per_doc[1] == 4.0  # you, are, fool, fool ("a" is not in the vocabulary)
    assert 8 not in per_doc and 9 not in per_doc


def test_tfidf_keeps_zero_weights_of_terms_in_every_row(spark, corpus):
    weights = long_form(corpus.rows, "tfidf", corpus.vocabulary(), ("doc_id",), "w")
    you = [r.w for r in weights.where("term = 'you'").collect()]
    assert you and all(w == 0.0 for w in you)


@pytest.mark.parametrize(
    "featuriser, expected",
    [("count", {6: 0.801980, 7: 0.144385, 8: 0.428571, 9: 0.428571}),
     ("tfidf", {6: 0.659493, 7: 0.239426, 8: 0.428571, 9: 0.428571})],
)
def test_naive_bayes_probabilities(corpus, featuriser, expected):
    col = "counts" if featuriser == "count" else "tfidf"
    fitted = models.fit_model(corpus.train, models.NAIVE_BAYES, col)
    preds = {r.doc_id: r for r in models.predict(fitted, corpus.test, ("doc_id",)).collect()}
    assert {k: round(v.p_positive, 6) for k, v in preds.items()} == expected
    assert {k: v.prediction for k, v in preds.items()} == {6: 1, 7: 0, 8: 0, 9: 0}
    acc = evaluation.accuracy(models.predict(fitted, corpus.test, ("doc_id",))).first()
    assert (acc.n_test, acc.n_correct, acc.accuracy) == (4, 3, 0.75)


def test_naive_bayes_weights_are_normalised(spark, corpus):
    fitted = models.fit_model(corpus.train, models.NAIVE_BAYES, "counts")
    table = models.naive_bayes_weights(spark, fitted, corpus.featurizer.terms)
    priors = {r["class"]: r.log_weight for r in table.where("term IS NULL").collect()}
    assert priors[0] == pytest.approx(math.log(4 / 7))
    assert priors[1] == pytest.approx(math.log(3 / 7))
    for c in (0, 1):
        total = sum(math.exp(r.log_weight) for r in table.where(f"term IS NOT NULL AND class = {c}").collect())
        assert total == pytest.approx(1.0)


def test_empty_test_side_gives_null_accuracy(spark, corpus):
    fitted = models.fit_model(corpus.train, models.NAIVE_BAYES, "counts")
    empty = models.predict(fitted, corpus.test.where("false"), ("doc_id",))
    row = evaluation.accuracy(empty).first()
    assert (row.n_test, row.n_correct, row.accuracy) == (0, 0, None)


def test_only_counts_are_cached_for_a_fit(spark):
    """Tokens take several times the room, which one task reads back for each of its partitions."""
    rows = spark.createDataFrame([(i, "a b" if i % 2 else "b c c", i % 2) for i in range(20)], "comment_id long, text string, label int")
    corpus = featurise(prepare(rows), keep=("comment_id",))
    assert "counts" in corpus.cached.columns and "tokens" not in corpus.cached.columns
    assert corpus.cached.is_cached
    corpus.release()
    assert not corpus.cached.is_cached
