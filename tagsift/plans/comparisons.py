"""Comparisons of models beyond one number: how sure a lead is, and other features."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.splits import TEST, TRAIN
from tagsift.functions.text import tokenize
from tagsift.operators import evaluation, intervals, models
from tagsift.operators.hashed import HASHED_WIDTH, write_hashed_ngrams
from tagsift.operators.layout import persist, small_result
from tagsift.operators.splitting import assign_split
from tagsift.plans.classification import export_table, labelled_corpus
from tagsift.plans.training import evaluate, fit
from tagsift.sources.export import labelled_rows
from tagsift.sources.storage import shared_path


def accuracy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of all ten model and featuriser pairs and their lead over naive Bayes on counts.

    Both come with 95 % intervals from redrawing the test comments, each with all its
    rows.  A lead whose interval holds 0 may be chance.
    """
    corpus = labelled_corpus(spark, data_dir)
    pairs = {f"{m}-{f}": (m, f) for m in models.MODELS for f in models.FEATURISERS}
    judged = corpus.test
    for name, (model, featuriser) in pairs.items():
        judged = models.add_prediction(fit(corpus, model, featuriser), judged, name)
    cases = judged.groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("n_test"), *[F.count_if(F.col(name) == F.col("label")).alias(name) for name in pairs]
    )
    cases = persist(cases.drop("comment_id"))
    found = intervals.accuracy_intervals(cases, list(pairs))
    parts = F.split("name", "-")
    columns = [c for c in found.columns if c != "name"]
    result = small_result(found.select(parts[0].alias("model"), parts[1].alias("featuriser"), *columns))
    cases.unpersist()
    corpus.release()
    return result


def hashed_ngram_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A linear SVM on hashed words and word pairs next to the one on vocabulary counts.

    Hashed features need no pass over the comments to learn a vocabulary, and no term is
    too rare to count.
    """
    corpus = labelled_corpus(spark, data_dir)
    _, predictions, _ = evaluate(corpus, models.LINEAR_SVC, models.COUNT)
    counted = small_result(_judged(predictions, models.COUNT, corpus.featurizer.size))
    corpus.release()

    tokens = assign_split(labelled_rows(export_table(spark, data_dir))).select("label", "split", tokenize("text").alias("tokens"))
    rows = write_hashed_ngrams(tokens, shared_path(spark, "hashed-ngrams", uuid.uuid4().hex))
    fitted = models.fit_model(rows.where(F.col("split") == TRAIN), models.LINEAR_SVC, "hashed")
    predictions = models.predict(fitted, rows.where(F.col("split") == TEST), ())
    hashed = small_result(_judged(predictions, "hashed_ngrams", HASHED_WIDTH))
    return counted.unionByName(hashed)


def _judged(predictions: DataFrame, featuriser: str, n_features: int) -> DataFrame:
    counts = evaluation.precision_recall(predictions)
    n_test = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return counts.select(
        F.lit(featuriser).alias("featuriser"),
        F.lit(n_features).cast("int").alias("n_features"),
        *("tp", "fp", "fn", "tn"),
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), n_test.cast("double")).alias("accuracy"),
    )
