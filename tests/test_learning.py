import pytest
from pyspark.sql import functions as F

from tagsift.functions.splits import TEST
from tagsift.operators import evaluation, models
from tagsift.plans import authors, learning
from tagsift.plans.classification import export_table, naive_bayes_count
from tagsift.plans.scoring import scoring_pipeline
from tagsift.plans.selection import score_with_best_model
from tagsift.plans.training import evaluate, featurise, fit, prepare
from tagsift.sources.export import labelled_rows

COUNTS = ["tp", "fp", "fn", "tn"]


def fitted_directly(rows, chosen):
    """Outcomes on all test rows of naive Bayes fitted on the chosen training rows alone."""
    corpus = featurise(prepare(rows).where((F.col("split") == TEST) | chosen), ("comment_id", "channel_id"))
    _, predictions, _ = evaluate(corpus, models.NAIVE_BAYES, models.COUNT)
    return corpus.n_train, corpus.featurizer.size, predictions


def test_each_part_gives_the_model_of_a_direct_fit(spark, tiny_tables):
    curve = {r.train_share: r for r in learning.learning_curve(spark, tiny_tables).collect()}
    assert sorted(curve) == list(learning.TRAIN_SHARES)
    rows = labelled_rows(export_table(spark, tiny_tables), keep=("comment_id", "channel_id"))
    part = learning.smallest_part(F.col("comment_id"), learning.TRAIN_SHARES)
    n_train, size, predictions = fitted_directly(rows, part <= 2)
    assert (curve[0.25].n_train, curve[0.25].vocabulary_size) == (n_train, size)
    expected = evaluation.precision_recall(predictions).first()
    assert [curve[0.25][c] for c in COUNTS] == [expected[c] for c in COUNTS]

    whole = naive_bayes_count(spark, tiny_tables).first()
    assert (curve[1.0].n_train, curve[1.0].accuracy) == (whole.n_train, whole.accuracy)


def test_a_key_outside_all_parts_has_none(spark):
    keys = spark.range(4000).select(learning.smallest_part(F.col("id"), (0.25, 0.5)).alias("part"))
    n = {r.part: r["count"] for r in keys.groupBy("part").count().collect()}
    assert n == {0: pytest.approx(1000, abs=110), 1: pytest.approx(1000, abs=110), None: pytest.approx(2000, abs=130)}


def test_a_platform_learns_from_its_own_comments_only(spark, tiny_tables):
    rows = learning.platform_transfer(spark, tiny_tables).collect()
    platforms = {r.test_platform for r in rows}
    for platform in platforms:
        assert len({(r.tp + r.fn, r.fp + r.tn) for r in rows if r.test_platform == platform}) == 1

    channels = spark.read.parquet(f"{tiny_tables}/channels.parquet").select("channel_id", "platform")
    chat = [r.channel_id for r in channels.where("platform = 'chat'").collect()]
    labelled = labelled_rows(export_table(spark, tiny_tables), keep=("comment_id", "channel_id"))
    n_train, _, predictions = fitted_directly(labelled, F.col("channel_id").isin(chat))
    right = predictions.where("label = prediction").join(channels, "channel_id").groupBy("platform").agg(F.count("*").alias("n"))
    for r in right.collect():
        found = next(x for x in rows if (x.train_platform, x.test_platform) == ("chat", r.platform))
        assert (found.n_train, found.tp + found.tn) == (n_train, r.n)


def test_saved_weights_score_like_the_fitted_model(spark, tiny_tables):
    corpus = featurise(prepare(labelled_rows(export_table(spark, tiny_tables))), keep_tokens=True)
    fitted = fit(corpus, models.LINEAR_SVC, models.TFIDF)
    expected = models.predict(fitted, corpus.test, ("comment_id",)).groupBy("prediction").count().collect()
    scorer = scoring_pipeline(corpus, fitted, models.TFIDF)
    scored = scorer.transform(corpus.test.select("tokens")).groupBy(F.col("prediction").cast("int").alias("prediction")).count()
    assert sorted(scored.collect()) == sorted(expected)
    corpus.release()


def test_every_comment_is_scored_once_by_the_best_model(spark, tiny_tables):
    scored = score_with_best_model(spark, tiny_tables)
    folder = scored.inputFiles()[0].rsplit("/scored/", 1)[0]
    candidates = spark.read.parquet(f"{folder}/candidates").collect()
    best = max(candidates, key=lambda r: r.f1)
    assert len(candidates) == 10
    used = scored.select("model", "featuriser").distinct().collect()
    assert [r.f1 for r in candidates if (r.model, r.featuriser) == tuple(used[0])] == [best.f1]
    feed = spark.read.parquet(f"{tiny_tables}/comment_stream.parquet").where("comments is not null")
    assert scored.count() == scored.select("comment_id").distinct().count() == feed.select("comment_id").distinct().count()


def test_a_record_holds_only_earlier_exports_of_other_comments(spark):
    # author, comment, posted, exported, label
    rows = [
        (1, 10, 5, 10, 1),
        (1, 10, 5, 10, 1),
        (1, 10, 5, 20, 0),
        (1, 11, 10, 30, 1),
        (1, 12, 11, 30, 0),
        (1, 13, 20, 7300, 1),
        (1, 14, 21, 7300, 1),
        (1, 15, 7301, 9000, 0),
        (1, 10, 50, 9000, 0),
        (None, 16, 50, 60, 1),
        (1, 17, None, 60, 1),
        (2, 10, 100, 200, 1),
    ]
    df = spark.createDataFrame(rows, "author_id long, comment_id long, posted_at long, exported_at long, label int")
    times = {c: F.timestamp_seconds(c) for c in ("posted_at", "exported_at")}
    found = authors.known_records(df.withColumns(times)).withColumn("posted_at", F.unix_seconds("posted_at"))
    expected = {}
    for author, comment, posted, _, _ in rows:
        if author is not None and posted is not None:
            known = {}
            for a, c, _, exported, label in sorted(rows, key=lambda r: r[3:]):
                if a == author and c != comment and exported < posted:
                    known[c] = label
            expected[author, comment, posted] = (len(known), sum(known.values()))
    got = {(r.author_id, r.comment_id, r.posted_at): (r.n_known, r.n_known_bullying) for r in found.collect()}
    assert got == expected
