"""Bursts in the live feed, in which an author posts comment after comment.

The stream keeps each comment's earliest delivery, without its text, for good: a late
one may still extend a burst or join two.  Bursts are then put together from what is
known.  An author's comments of one hour always belong together, so hours are added
up first, and only these sums are put in order by author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsift.plans import sql_parts
from tagsift.streaming.jobs import StreamJob, start_job
from tagsift.streaming.sinks import read_latest

POST_SCHEMA = "comment_id bigint, author_id bigint, channel_id bigint, event_time timestamp, text binary"
HOUR_MICROS = 3_600_000_000


def earliest_posts(stream: DataFrame) -> DataFrame:
    """Per comment: author, channel, time and text digest of its earliest delivery."""
    text = F.unhex(F.sha2("comments", 256)).alias("text")
    first = F.min(F.struct("arrival_time", "author_id", "channel_id", "event_time", text)).alias("first")
    return stream.groupBy("comment_id").agg(first)


def _post_rows(batch: DataFrame) -> DataFrame:
    return batch.select("comment_id", "first.author_id", "first.channel_id", "first.event_time", "first.text")


def run_author_posts(stream: DataFrame, checkpoint: str, table: str, once: bool = True) -> StreamJob:
    return start_job(earliest_posts(stream), checkpoint, table, ("comment_id",), _post_rows, once)


def author_bursts(posts: DataFrame, min_comments: int = 2) -> DataFrame:
    """Runs of an author's comments that follow one another within an hour.

    One row for each run of at least ``min_comments``: its first and last time, and its
    numbers of comments, channels and different texts.
    """
    hour = F.floor(F.unix_micros("event_time") / HOUR_MICROS)
    known = posts.withColumn("hour", hour).where("author_id is not null and hour is not null")
    # Both uses below need all columns of these sums, so Spark computes them once.
    kinds = known.groupBy("author_id", "hour", "channel_id", "text").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count(F.lit(1)).alias("n")
    )
    hours = kinds.groupBy("author_id", "hour").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")
    )
    order = Window.partitionBy("author_id").orderBy("hour")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order))
    begins = hours.withColumn("begins", F.when(pause <= HOUR_MICROS, 0).otherwise(1))
    placed = begins.withColumn("burst", F.sum("begins").over(order))
    size = F.sum("n").over(Window.partitionBy("author_id", "burst"))
    found = placed.withColumn("size", size).where(F.col("size") >= min_comments)
    bursts = (
        kinds.join(found.select("author_id", "hour", "burst"), ["author_id", "hour"])
        .groupBy("author_id", "burst")
        .agg(
            F.min("start").alias("burst_start"),
            F.max("end").alias("burst_end"),
            F.sum("n").alias("n_comments"),
            F.count_distinct("channel_id").alias("n_channels"),
            F.count_distinct("text").alias("n_texts"),
        )
    )
    return bursts.drop("burst")


def write_author_bursts(spark: SparkSession, table: str, bursts: str) -> DataFrame:
    """Write the bursts among all comments that have arrived so far to the new table ``bursts``.

    Late comments change earlier bursts, so each writing replaces the ones before.
    """
    author_bursts(read_latest(spark, table, ("comment_id",), POST_SCHEMA)).write.parquet(bursts)
    return spark.read.parquet(bursts)


# Bursts of the whole feed, from each comment's pause after the author's previous one.
AUTHOR_BURSTS_SQL = f"""WITH posts AS (
  SELECT *, event_time - lag(event_time) OVER w <= INTERVAL 1 HOUR AS goes_on
  FROM ({sql_parts.FIRST_DELIVERIES_SQL}) WHERE author_id IS NOT NULL
  WINDOW w AS (PARTITION BY author_id ORDER BY event_time, comment_id)),
placed AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (
    PARTITION BY author_id ORDER BY event_time, comment_id ROWS UNBOUNDED PRECEDING) AS burst FROM posts)
SELECT author_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS n_comments,
       count(DISTINCT channel_id) AS n_channels, count(DISTINCT comments) AS n_texts
FROM placed GROUP BY author_id, burst HAVING count(*) >= 2"""
