"""Train once, save, and score new text with the naive Bayes count model.

``save_naive_bayes_model`` fits the vocabulary and naive Bayes on the
training side of the labelled export and saves both as one ``PipelineModel``
(count vectoriser, then classifier) in a folder.  Scoring jobs load that
folder once and apply it to any text column: the tokenizer runs as a SQL
expression, the loaded stages run inside the same scan stage, and nothing
is refitted.  Scoring is a per-row projection, so it needs no shuffle and
rows with equal text always get equal scores.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.text import tokenize
from tagsift.operators import models
from tagsift.operators.features import vector_entries
from tagsift.operators.layout import small_result
from tagsift.operators.ranking import rank_within
from tagsift.plans import sql_parts
from tagsift.plans.classification import labelled_corpus
from tagsift.plans.training import FeaturisedCorpus, feature_column
from tagsift.sources.storage import create_file, file_states, path_exists, shared_path
from tagsift.functions.time import utc_month_start
from tagsift.sources.export import labelled_rows
from tagsift.sources.tables import ACCOUNTS, CHANNELS, COMMENT_STREAM, TAGGED_COMMENTS, read_table, table_path

NAIVE_BAYES_COUNT_MODEL = "naive_bayes_count"
#: Written into a model folder last: what lacks it was saved in part.
SAVED = "_SAVED"


def default_model_dir(spark: SparkSession, data_dir: str, name: str = NAIVE_BAYES_COUNT_MODEL) -> str:
    """Model folder below the shared folder, one per state of the training table.

    The folder is named after the table's files with their sizes and times, so a
    model never scores for other tables, nor after its own table has changed.
    """
    files = file_states(spark, table_path(data_dir, TAGGED_COMMENTS))
    tag = hashlib.sha256(repr(files).encode("utf-8")).hexdigest()[:16]
    return shared_path(spark, "models", f"{name}-{tag}")


def scoring_pipeline(corpus: FeaturisedCorpus, fitted, featuriser: str = models.COUNT) -> PipelineModel:
    """Vocabulary, term weights if need be, and a classifier as one model."""
    weights = [corpus.featurizer.idf_model()] if featuriser == models.TFIDF else []
    fitted = fitted.setFeaturesCol(feature_column(featuriser))
    return PipelineModel(stages=[corpus.featurizer.count_model(), *weights, fitted])


def save_scorer(spark: SparkSession, pipeline: PipelineModel, target: str) -> None:
    """Save a scoring pipeline; the folder counts as complete once all of it is there."""
    pipeline.write().overwrite().save(target)
    create_file(spark, f"{target}/{SAVED}")


def fit_naive_bayes_pipeline(spark: SparkSession, data_dir: str):
    """Vocabulary and naive Bayes fitted on the training side of the export.

    Returns (pipeline, summary row DataFrame).
    """
    corpus = labelled_corpus(spark, data_dir)
    fitted = models.fit_model(corpus.train, models.NAIVE_BAYES, "counts")
    pipeline = scoring_pipeline(corpus, fitted)
    n_bullying = corpus.train.where(F.col("label") == 1).count()
    pi = fitted.pi.toArray()
    summary = spark.createDataFrame(
        [(corpus.featurizer.size, corpus.n_train, n_bullying, float(pi[0]), float(pi[1]))],
        "vocabulary_size int, n_train bigint, n_train_bullying bigint, log_prior_0 double, log_prior_1 double",
    )
    corpus.release()
    return pipeline, summary


def save_naive_bayes_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the naive Bayes count model and save vocabulary and model to a folder.

    Returns one row: vocabulary size, training rows, bullying training rows
    and the two log priors.
    """
    target = model_dir or default_model_dir(spark, data_dir)
    pipeline, summary = fit_naive_bayes_pipeline(spark, data_dir)
    save_scorer(spark, pipeline, target)
    return small_result(summary)


def load_scorer(model_dir: str) -> PipelineModel:
    """Load a saved scoring pipeline (vocabulary and classifier)."""
    return PipelineModel.load(model_dir)


def ensure_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> PipelineModel:
    """Load the saved model, fitting and saving it first unless it was saved to the end."""
    target = model_dir or default_model_dir(spark, data_dir)
    if not path_exists(spark, f"{target}/{SAVED}"):
        save_naive_bayes_model(spark, data_dir, target)
    return load_scorer(target)


def score_text(scorer: PipelineModel, df: DataFrame, text_col: str, keep: tuple[str, ...], p_name: str) -> DataFrame:
    """Apply a loaded model to a text column: keep columns, prediction and P(class 1)."""
    tokens = df.withColumn("tokens", tokenize(text_col))
    scored = scorer.transform(tokens)
    return scored.select(
        *keep,
        F.col("prediction").cast("int").alias("prediction"),
        F.get(vector_to_array("probability"), 1).alias(p_name),
    )


def score_deliveries(scorer: PipelineModel, feed: DataFrame) -> DataFrame:
    """Deliveries with ``prediction`` and ``p_bullying``, both null where there is no text.

    Models without probabilities (the linear SVM) leave ``p_bullying`` null.
    """
    scored = scorer.transform(feed.withColumn("tokens", tokenize(F.coalesce("comments", F.lit("")))))
    has_text = F.col("comments").isNotNull()
    known = "probability" in scored.columns
    p_bullying = F.get(vector_to_array("probability"), 1) if known else F.lit(None).cast("double")
    return scored.select(
        *feed.columns,
        F.when(has_text, F.col("prediction").cast("int")).alias("prediction"),
        F.when(has_text, p_bullying).alias("p_bullying"),
    )


def first_scores(scored: DataFrame) -> DataFrame:
    """Per comment, the scores of its earliest delivery as struct ``first``.

    Works on batches and streams.  Only numbers and times are grouped, so the
    text stays in the stage that reads it.
    """
    first = F.struct("arrival_time", "channel_id", "event_time", "prediction", "p_bullying")
    return scored.groupBy("comment_id").agg(F.min(first).alias("first"))


SCORE_COLUMNS = ("first.channel_id", "first.event_time", "first.prediction", "first.p_bullying")


def score_feed(scorer: PipelineModel, feed: DataFrame) -> DataFrame:
    """Each comment of the feed whose earliest delivery has text, scored once."""
    first = first_scores(score_deliveries(scorer, feed)).where("first.prediction is not null")
    return first.select("comment_id", *SCORE_COLUMNS)


def score_comment_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every comment of the feed once, from its earliest delivery; written below the shared folder."""
    scorer = ensure_model(spark, data_dir, model_dir)
    feed = read_table(spark, data_dir, COMMENT_STREAM).select(
        "comment_id", "arrival_time", "channel_id", "event_time", "comments"
    )
    path = shared_path(spark, "scored-comments", uuid.uuid4().hex)
    score_feed(scorer, feed).write.parquet(path)
    return spark.read.parquet(path)


def flagged_deliveries(scorer: PipelineModel, feed: DataFrame, n_reasons: int = 5) -> DataFrame:
    """Deliveries predicted as bullying, with ``log_odds`` and the terms that speak most for it.

    A term's part in the log odds is its count times the difference of its class
    weights.  The vocabulary, bounded by its size, is a constant of the query.
    """
    vocabulary, bayes = scorer.stages
    weights = bayes.theta.toArray()
    parts = ElementwiseProduct(scalingVec=Vectors.dense(weights[1] - weights[0]), inputCol="counts", outputCol="parts")
    scored = parts.transform(scorer.transform(feed.where("comments is not null").withColumn("tokens", tokenize("comments"))))
    raw = vector_to_array("rawPrediction")
    terms = F.split(F.lit("\n".join(vocabulary.vocabulary)), "\n")
    helpful = F.filter(vector_entries("parts"), lambda e: e["value"] > 0)
    largest = F.slice(F.sort_array(F.transform(helpful, lambda e: F.struct(e["value"], e["index"])), asc=False), 1, n_reasons)
    return scored.where("prediction = 1").select(
        *feed.columns,
        (F.get(raw, 1) - F.get(raw, 0)).alias("log_odds"),
        F.transform(largest, lambda e: F.get(terms, e["index"])).alias("reasons"),
    )


def moderation_queue(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Comments of the feed predicted as bullying, most certain first in each channel, with reasons.

    A comment is judged by its earliest delivery.  Only flagged texts are shuffled.
    The queue is written below the shared folder.
    """
    scorer = ensure_model(spark, data_dir, model_dir)
    feed = read_table(spark, data_dir, COMMENT_STREAM)
    earliest = feed.groupBy("comment_id").agg(F.min("arrival_time").alias("arrival_time"))
    columns = ("comment_id", "arrival_time", "channel_id", "author_id", "event_time", "comments")
    flagged = flagged_deliveries(scorer, feed.select(*columns))
    flagged = flagged.join(earliest, ["comment_id", "arrival_time"]).dropDuplicates(["comment_id"])
    folder = shared_path(spark, "moderation-queue", uuid.uuid4().hex)
    ranked = rank_within(flagged, "channel_id", [F.desc("log_odds"), F.asc("comment_id")], "queue_rank", f"{folder}/sorted")
    channels = read_table(spark, data_dir, CHANNELS).select("channel_id", "channel_name")
    authors = read_table(spark, data_dir, ACCOUNTS).select(F.col("account_id").alias("author_id"), "handle")
    queue = ranked.join(channels, "channel_id", "left").join(authors, "author_id", "left").select(
        "channel_id", "queue_rank", "comment_id", "channel_name", "author_id", "handle", "event_time", "comments", "log_odds", "reasons"
    )
    queue.write.parquet(f"{folder}/queue")
    return spark.read.parquet(f"{folder}/queue")


# Summary of the saved naive Bayes count model.
SAVE_NAIVE_BAYES_MODEL_SQL = sql_parts.labelled_nb_sql(
    """SELECT (SELECT count(*) FROM vocab)::INTEGER AS vocabulary_size, (SELECT n FROM n_train) AS n_train,
       (SELECT count(*) FROM lab WHERE split = 'train' AND label = 1) AS n_train_bullying,
       (SELECT p FROM prior WHERE c = 0) AS log_prior_0, (SELECT p FROM prior WHERE c = 1) AS log_prior_1"""
)

# Every comment of the feed scored once, from its earliest delivery.
SCORE_COMMENT_STREAM_SQL = sql_parts.comment_stream_scores_sql()


def channel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and UTC month: labelled bullying share next to the model's flag rate on the feed.

    The naive Bayes count model is fitted on the training side of the export
    and scores every feed comment once (earliest delivery, text present).  A
    channel whose flag rate moves away from its labelled share is where the
    model, or the channel, has drifted.  Both sides are aggregated per
    (channel, month) before the full outer join, so no hot channel reaches
    the join with more than one row.
    """
    pipeline, _ = fit_naive_bayes_pipeline(spark, data_dir)
    labelled = labelled_rows(read_table(spark, data_dir, TAGGED_COMMENTS), keep=("comment_id", "channel_id", "posted_at"))
    tagged = labelled.groupBy(
        "channel_id", utc_month_start(F.col("posted_at"), spark).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.avg(F.col("label").cast("double")).alias("labelled_bullying_share"),
    )
    feed = read_table(spark, data_dir, COMMENT_STREAM).select(
        "comment_id", "arrival_time", "channel_id", "event_time", "comments"
    )
    scored = score_feed(pipeline, feed)
    flagged = scored.groupBy(
        "channel_id", utc_month_start(F.col("event_time"), spark).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.col("prediction").cast("double")).alias("flagged_share"),
    )
    t, f = tagged.alias("t"), flagged.alias("f")
    joined = t.join(
        f,
        F.col("t.channel_id").eqNullSafe(F.col("f.channel_id")) & F.col("t.month").eqNullSafe(F.col("f.month")),
        "full_outer",
    )
    return joined.select(
        F.coalesce("t.channel_id", "f.channel_id").alias("channel_id"),
        F.coalesce("t.month", "f.month").alias("month"),
        F.coalesce("n_labelled", F.lit(0)).cast("bigint").alias("n_labelled"),
        "labelled_bullying_share",
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        "flagged_share",
        (F.col("flagged_share") - F.col("labelled_bullying_share")).alias("share_gap"),
    )


# Labelled share and model flag rate per channel and month.
CHANNEL_DRIFT_SQL = sql_parts.labelled_nb_sql(
    "SELECT 1", extra="channel_id, posted_at"
).replace(
    "\nSELECT 1",
    sql_parts.scoring_ctes(
        f"SELECT comment_id, channel_id, event_time, comments AS text FROM ({sql_parts.FIRST_DELIVERIES_SQL}) "
        "WHERE comments IS NOT NULL"
    )
    + """,
tagged AS (
  SELECT channel_id, date_trunc('month', timezone('UTC', posted_at)) AS month, count(*) AS n_labelled,
         avg(label::DOUBLE) AS labelled_bullying_share
  FROM lab GROUP BY 1, 2),
flagged AS (
  SELECT n.channel_id, date_trunc('month', timezone('UTC', n.event_time)) AS month, count(*) AS n_scored,
         avg(p.prediction::DOUBLE) AS flagged_share
  FROM new_rows n JOIN new_pred p USING (nid) GROUP BY 1, 2)
SELECT coalesce(t.channel_id, f.channel_id) AS channel_id, coalesce(t.month, f.month) AS month,
       coalesce(t.n_labelled, 0) AS n_labelled, t.labelled_bullying_share,
       coalesce(f.n_scored, 0) AS n_scored, f.flagged_share,
       f.flagged_share - t.labelled_bullying_share AS share_gap
FROM tagged t FULL OUTER JOIN flagged f
  ON t.channel_id IS NOT DISTINCT FROM f.channel_id AND t.month IS NOT DISTINCT FROM f.month""",
    1,
)
