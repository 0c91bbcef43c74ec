"""Choose the best classifier, train it on all that is known, and score new comments with it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.splits import TRAIN
from tagsift.operators import models
from tagsift.operators.evaluation import OUTCOMES, compared_counts
from tagsift.plans.classification import KEEP, export_table, labelled_corpus
from tagsift.plans.scoring import load_scorer, save_scorer, score_feed, scoring_pipeline
from tagsift.plans.training import featurise, fit, prepare
from tagsift.sources.export import labelled_rows
from tagsift.sources.storage import shared_path
from tagsift.sources.tables import COMMENT_STREAM, read_table


def compare_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of bullying on the test side for all ten model and featuriser pairs; 0 where undefined."""
    corpus = labelled_corpus(spark, data_dir)
    pairs = {f"{m}-{f}": (m, f) for m in models.MODELS for f in models.FEATURISERS}
    judged = corpus.test
    for name, pair in pairs.items():
        judged = models.add_prediction(fit(corpus, *pair), judged, name)
    found = compared_counts(judged, list(pairs)).collect()
    corpus.release()
    rows = [(*pairs[r.name], *(r[c] for c in OUTCOMES), 2 * r.tp / max(2 * r.tp + r.fp + r.fn, 1)) for r in found]
    return spark.createDataFrame(
        rows, "model string, featuriser string, tp bigint, fp bigint, fn bigint, tn bigint, f1 double"
    )


def fit_on_all(spark: SparkSession, data_dir: str, model: str, featuriser: str, target: str) -> None:
    """Fit vocabulary, weights and classifier on every labelled comment and save them as one model."""
    labelled = prepare(labelled_rows(export_table(spark, data_dir))).withColumn("split", F.lit(TRAIN))
    corpus = featurise(labelled, KEEP)
    save_scorer(spark, scoring_pipeline(corpus, fit(corpus, model, featuriser), featuriser), target)
    corpus.release()


def score_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment of the feed with the pair that finds bullying best on the test side.

    The comparison (``candidates``), the winner fitted on all labelled comments
    (``model``) and the scored comments (``scored``) are kept in one folder below the
    shared folder.
    """
    folder = shared_path(spark, "best-model", uuid.uuid4().hex)
    compare_f1(spark, data_dir).coalesce(1).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    best = candidates.orderBy(F.desc("f1"), "model", "featuriser").first()
    fit_on_all(spark, data_dir, best.model, best.featuriser, f"{folder}/model")

    feed = read_table(spark, data_dir, COMMENT_STREAM)
    feed = feed.select("comment_id", "arrival_time", "channel_id", "event_time", "comments")
    scored = score_feed(load_scorer(f"{folder}/model"), feed)
    names = [F.lit(best[c]).alias(c) for c in ("model", "featuriser")]
    scored.select("comment_id", "channel_id", "event_time", *names, "prediction").write.parquet(f"{folder}/scored")
    return spark.read.parquet(f"{folder}/scored")
