"""Models fitted from sums, ranks over tasks, and the jobs built on them (all rows made up for the test)."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tagsift.operators import models, quality
from tagsift.operators.ranking import rank_within
from tagsift.operators.refits import fit_on_groups, term_sums
from tagsift.plans import retraining, scoring
from tagsift.plans.training import featurise


@pytest.mark.parametrize("labels", ["0110100", "0000000", "0000001"])
def test_a_model_from_sums_equals_one_from_rows(spark, labels):
    texts = ["a b b", "b c", "a", "c c c a", "", "b a", "d"]
    rows = spark.createDataFrame(
        [(i, i % 3, t.split(), int(y)) for i, (t, y) in enumerate(zip(texts, labels))],
        "comment_id long, part int, tokens array<string>, label int",
    )
    model, n_train = fit_on_groups(term_sums(rows, "part"), F.col("part") != 2)
    side = F.when(F.col("part") != 2, "train").otherwise("test")
    corpus = featurise(rows.withColumn("split", side).withColumn("n_tokens", F.size("tokens")), ("comment_id",), cache=False)
    direct = models.fit_model(corpus.train, models.NAIVE_BAYES, "counts")
    assert n_train == corpus.n_train == 5
    assert model.stages[0].vocabulary == corpus.featurizer.terms
    assert model.stages[1].pi.toArray() == pytest.approx(direct.pi.toArray())
    assert model.stages[1].theta.toArray().ravel() == pytest.approx(direct.theta.toArray().ravel())


def test_ranks_of_groups_that_span_tasks(spark, tmp_path):
    rows = [("hot", float(i % 50), i) for i in range(400)] + [("one", 1.0, 900), (None, 2.0, 901), (None, 3.0, 902)]
    df = spark.createDataFrame(rows, "name string, score double, id long").repartition(7)
    ranked = rank_within(df, "name", [F.desc("score"), F.asc("id")], "place", str(tmp_path / "sorted")).collect()
    for name in ("hot", "one", None):
        mine = sorted((r.place, r.id) for r in ranked if r.name == name)
        expected = [i for _, i in sorted((-s, i) for n, s, i in rows if n == name)]
        assert mine == list(enumerate(expected, 1))


def test_backtest_trains_on_earlier_months_only(spark, tmp_path):
    def export(month, n, bad):
        return [(f"{bad if k % 2 else 'nice'} day", str(k % 2), datetime(2025, month, 1 + k)) for k in range(n)]

    rows = export(1, 20, "grr") + export(3, 10, "grr") + export(4, 8, "nice") + [(None, "1", datetime(2025, 5, 1))]
    df = spark.createDataFrame(rows, "comments string, tagging string, exported_at timestamp")
    df.write.parquet(str(tmp_path / "tagged_comments.parquet"))
    result = [tuple(r) for r in retraining.monthly_retraining_backtest(spark, str(tmp_path)).orderBy("month").collect()]
    assert result == [
        (date(2025, 3, 1), 20, 10, 5, 0, 0, 5, 1.0),
        (date(2025, 4, 1), 30, 8, 0, 0, 4, 4, 0.5),
    ]


def test_copies_and_unusable_tags_do_not_change_decisions(spark):
    days = [datetime(2025, 1, d) for d in range(1, 5)]
    rows = [(1, days[0], "0"), (1, days[1], "1"), (1, days[1], "1"), (1, days[1], "0"), (1, days[2], "yes"), (1, days[3], None)]
    rows += [(2, days[2], " 1.0"), (3, days[0], "2")]
    df = spark.createDataFrame(rows, "comment_id long, exported_at timestamp, tagging string")
    result = {tuple(r) for r in quality.current_labels(df).collect()}
    assert result == {(1, 1, days[1], 0, 1), (2, 1, days[2], 1, 0)}


def test_tuning_reports_the_best_setting(spark, tiny_tables):
    rows = retraining.tune_logistic_regression(spark, tiny_tables, (0.03, 0.3), (0.0,)).collect()
    best = [r for r in rows if r.chosen]
    assert len(rows) == 2 and len(best) == 1
    assert best[0].cv_accuracy == max(r.cv_accuracy for r in rows) and 0.5 < best[0].test_accuracy <= 1
    assert all(r.test_accuracy is None for r in rows if not r.chosen)


def test_queue_holds_the_comments_flagged_by_the_scoring_job(spark, tiny_tables):
    queue = scoring.moderation_queue(spark, tiny_tables).collect()
    flagged = scoring.score_comment_stream(spark, tiny_tables).where("prediction = 1").collect()
    assert sorted(r.comment_id for r in queue) == sorted(r.comment_id for r in flagged)
    assert all(r.log_odds > 0 and len(r.reasons) <= 5 for r in queue)
    for channel in {r.channel_id for r in queue}:
        mine = sorted((r.queue_rank, -r.log_odds) for r in queue if r.channel_id == channel)
        assert [rank for rank, _ in mine] == list(range(1, len(mine) + 1))
        assert [odds for _, odds in mine] == sorted(odds for _, odds in mine)
