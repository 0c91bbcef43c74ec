"""One featurisation for all models gives what each job gives on its own."""

from threading import Barrier

import pytest

from tagsift.plans import classification


@pytest.fixture(scope="module")
def compared(spark, tiny_tables):
    return {(r.model, r.featuriser): r for r in classification.compare_models(spark, tiny_tables).collect()}


@pytest.mark.parametrize(
    "job, key",
    [
        (classification.naive_bayes_count, ("naive_bayes", "count")),
        (classification.naive_bayes_tfidf, ("naive_bayes", "tfidf")),
        (classification.decision_tree_count, ("decision_tree", "count")),
        (classification.linear_svc_tfidf, ("linear_svc", "tfidf")),
    ],
)
def test_comparison_rows_equal_their_jobs(spark, tiny_tables, compared, job, key):
    assert job(spark, tiny_tables).first() == compared[key]


def test_comparison_has_ten_rows_on_one_split(compared):
    assert len(compared) == 10
    assert len({(r.n_train, r.n_test) for r in compared.values()}) == 1


def test_precision_recall_table_agrees_with_the_naive_bayes_report(spark, tiny_tables):
    table = {(r.model, r.featuriser): r for r in classification.compare_models_precision_recall(spark, tiny_tables).collect()}
    single = classification.precision_recall(spark, tiny_tables).first()
    nb = table[("naive_bayes", "count")]
    assert (nb.tp, nb.fp, nb.fn, nb.tn, nb.precision, nb.recall, nb.f1) == tuple(single)
    for r in table.values():
        assert r.tp + r.fp + r.fn + r.tn == single.tp + single.fp + single.fn + single.tn


def test_models_are_fitted_at_the_same_time_and_returned_in_order():
    """Each fit waits for another one, so fits that run one after another would fail here."""
    another = Barrier(2)

    def fit(model, featuriser):
        another.wait(timeout=10)
        return model, featuriser

    assert classification.for_all_models(fit) == [(m, f) for m in classification.MODELS for f in ("count", "tfidf")]
