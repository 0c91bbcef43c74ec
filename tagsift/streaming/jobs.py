"""Streaming jobs over the comment feed.

Every job has one stateful operator, a keyed aggregation, and runs in
``update`` mode into an idempotent changelog (see :mod:`tagsift.streaming.sinks`).
Checkpoints record source offsets and operator state, so a stopped job
resumes where it left off without losing or repeating a delivery.

* ``dedupe_comments``: one row per comment with its earliest delivery and
  its number of deliveries.  The state is one entry per comment and is kept
  for good, because a redelivery may come at any time and must be counted.
* ``score_comments``: the earliest delivery of each comment, scored with a
  saved model.
* ``comment_counts_by_window`` / ``flagged_counts_by_window``: distinct
  comments per channel and hour of event time.  The watermark (two hours)
  lets Spark drop the state of closed hours; later deliveries are ignored.
  State is kept per (channel, hour, comment), which counts a redelivered
  comment once and stays small for a hot channel: one entry per comment.
* ``author_alerts``: flagged comments per author in 24-hour windows that
  start every hour, with a six-hour allowance for late deliveries.
* ``late_drops`` (:mod:`tagsift.streaming.lateness`): deliveries too late for the
  hourly windows.  It needs no operator state, only two times from the batch before.

A loaded scoring model is applied inside the stream: it is a stateless
projection (tokenize, count vector, naive Bayes) loaded once per query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagsift.plans import sql_parts
from tagsift.plans.scoring import SCORE_COLUMNS, first_scores, score_deliveries
from tagsift.streaming.sinks import changelog_writer, read_changelog, read_latest

DELIVERY_FIELDS = ("channel_id", "author_id", "event_time", "comments", "lang", "edited")

# Columns of each job's changelog rows, for reading a table no batch has written to yet.
DEDUPED_SCHEMA = (
    "comment_id bigint, channel_id bigint, author_id bigint, event_time timestamp, "
    "arrival_time timestamp, comments string, lang string, edited boolean, n_deliveries bigint"
)
SCORED_SCHEMA = "comment_id bigint, channel_id bigint, event_time timestamp, prediction int, p_bullying double"
WINDOW_SCHEMA = "channel_id bigint, window_start timestamp, window_end timestamp, comment_id bigint"
FLAG_SCHEMA = "channel_id bigint, window_start timestamp, comment_id bigint, prediction int"
AUTHOR_SCHEMA = "author_id bigint, window_start timestamp, comment_id bigint"


@dataclass
class StreamJob:
    """A running or finished streaming job and the table it maintains."""

    query: StreamingQuery
    table: str
    keys: tuple[str, ...]

    def wait(self) -> None:
        self.query.awaitTermination()


def start_job(
    stream: DataFrame, checkpoint: str, table: str, keys: tuple[str, ...], transform=None, once: bool = True
) -> StreamJob:
    """Run a keyed aggregation into a changelog table; ``once`` stops after what has arrived."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(table, transform))
    )
    writer = writer.trigger(availableNow=True) if once else writer
    return StreamJob(writer.start(), table, keys)


def dedupe_comments(stream: DataFrame) -> DataFrame:
    """Per comment_id: earliest delivery (least arrival_time) and number of deliveries."""
    return stream.groupBy("comment_id").agg(
        F.min(F.struct("arrival_time", *DELIVERY_FIELDS)).alias("first"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )


def flatten_first(batch: DataFrame) -> DataFrame:
    """Changelog rows of :func:`dedupe_comments`: the earliest delivery's columns."""
    return batch.select(
        "comment_id",
        *[F.col(f"first.{c}").alias(c) for c in ("channel_id", "author_id", "event_time", "arrival_time", "comments", "lang", "edited")],
        "n_deliveries",
    )


def run_dedupe_comments(stream: DataFrame, checkpoint: str, table: str, once: bool = True) -> StreamJob:
    return start_job(dedupe_comments(stream), checkpoint, table, ("comment_id",), flatten_first, once)


def _score_rows(batch: DataFrame) -> DataFrame:
    """An earliest delivery without text has no prediction; its row replaces any older one."""
    return batch.select("comment_id", *SCORE_COLUMNS)


def run_score_comments(
    stream: DataFrame, scorer: PipelineModel, checkpoint: str, table: str, once: bool = True
) -> StreamJob:
    first = first_scores(score_deliveries(scorer, stream))
    return start_job(first, checkpoint, table, ("comment_id",), _score_rows, once)


def _hourly(stream: DataFrame, lateness: str) -> DataFrame:
    return stream.withWatermark("event_time", lateness).withColumn(
        "window", F.window("event_time", "1 hour")
    )


def comment_counts_by_window(stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Per (channel, hour, comment): one state entry, so a comment counts once."""
    hourly = _hourly(stream, lateness)
    return hourly.groupBy("channel_id", "window", "comment_id").agg(F.count(F.lit(1)).alias("n"))


def _window_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        "channel_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "comment_id",
    )


def run_comment_counts_by_window(stream: DataFrame, checkpoint: str, table: str, once: bool = True) -> StreamJob:
    keys = ("channel_id", "window_start", "comment_id")
    return start_job(comment_counts_by_window(stream), checkpoint, table, keys, _window_rows, once)


def read_comment_counts(spark: SparkSession, table: str) -> DataFrame:
    """Distinct comments per channel and hour from the job's table."""
    rows = read_changelog(spark, table, WINDOW_SCHEMA).select(
        "channel_id", "window_start", "window_end", "comment_id"
    ).distinct()
    return rows.groupBy("channel_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n_comments"))


def flagged_by_window(stream: DataFrame, scorer: PipelineModel, lateness: str = "2 hours") -> DataFrame:
    """Per (channel, hour, comment): the earliest delivery's prediction."""
    scored = score_deliveries(scorer, stream).where("prediction is not null")
    hourly = _hourly(scored, lateness)
    return hourly.groupBy("channel_id", "window", "comment_id").agg(
        F.min(F.struct("arrival_time", "prediction")).alias("first")
    )


def _flag_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        "channel_id", F.col("window.start").alias("window_start"), "comment_id", F.col("first.prediction").alias("prediction")
    )


def run_flagged_counts_by_window(
    stream: DataFrame, scorer: PipelineModel, checkpoint: str, table: str, once: bool = True
) -> StreamJob:
    keys = ("channel_id", "window_start", "comment_id")
    return start_job(flagged_by_window(stream, scorer), checkpoint, table, keys, _flag_rows, once)


def read_flagged_counts(spark: SparkSession, table: str) -> DataFrame:
    """Scored and flagged distinct comments per channel and hour."""
    rows = read_latest(spark, table, ("channel_id", "window_start", "comment_id"), FLAG_SCHEMA)
    return rows.groupBy("channel_id", "window_start").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("prediction") == 1).alias("n_flagged"),
    )


def author_windows(stream: DataFrame, scorer: PipelineModel, lateness: str = "6 hours") -> DataFrame:
    """Flagged comments per author and 24-hour window starting each hour, each comment once."""
    known = score_deliveries(scorer, stream.where(F.col("author_id").isNotNull()))
    windows = known.where("prediction = 1").withWatermark("event_time", lateness).withColumn(
        "window", F.window("event_time", "24 hours", "1 hour")
    )
    return windows.groupBy("author_id", "window", "comment_id").agg(F.count(F.lit(1)).alias("n"))


def _author_rows(batch: DataFrame) -> DataFrame:
    return batch.select("author_id", F.col("window.start").alias("window_start"), "comment_id")


def run_author_alerts(
    stream: DataFrame, scorer: PipelineModel, checkpoint: str, table: str, once: bool = True
) -> StreamJob:
    keys = ("author_id", "window_start", "comment_id")
    return start_job(author_windows(stream, scorer), checkpoint, table, keys, _author_rows, once)


def write_author_alerts(spark: SparkSession, table: str, alerts: str, threshold: int = 5) -> DataFrame:
    """Write the (author, window) pairs with at least ``threshold`` flagged comments to ``alerts``."""
    rows = read_changelog(spark, table, AUTHOR_SCHEMA)
    counts = rows.select("author_id", "window_start", "comment_id").distinct().groupBy(
        "author_id", "window_start"
    ).agg(F.count(F.lit(1)).alias("n_flagged"))
    counts.where(F.col("n_flagged") >= threshold).write.parquet(alerts)
    return spark.read.parquet(alerts)


def read_scored_comments(spark: SparkSession, table: str) -> DataFrame:
    """One row per comment whose earliest delivery carries text."""
    return read_latest(spark, table, ("comment_id",), SCORED_SCHEMA).where(F.col("prediction").isNotNull())


def read_deduped_comments(spark: SparkSession, table: str) -> DataFrame:
    """One row per comment: its earliest delivery and its number of deliveries."""
    return read_latest(spark, table, ("comment_id",), DEDUPED_SCHEMA)


# The exactly-once comment table: earliest delivery plus number of deliveries.
STREAM_DEDUPE_COMMENTS_SQL = f"""SELECT f.comment_id, f.channel_id, f.author_id, f.event_time, f.arrival_time,
       f.comments, f.lang, f.edited, c.n AS n_deliveries
FROM ({sql_parts.FIRST_DELIVERIES_SQL}) f
JOIN (SELECT comment_id, count(*) AS n FROM comment_stream GROUP BY comment_id) c USING (comment_id)"""

# Streamed scores equal the batch scores of every comment's earliest delivery.
STREAM_SCORE_COMMENTS_SQL = sql_parts.comment_stream_scores_sql()
