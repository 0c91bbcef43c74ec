"""Deliveries of the feed that come too late for the hourly windows.

A window is closed for a delivery once it ends two hours or more before the
latest event time among all deliveries that arrived earlier.  This rule looks at
arrival times alone, so the counts are the same however the feed was cut into
batches.  The feed must land in order of arrival.

Each batch leaves its counts per channel and comment, and one row of ``progress``:
the last arrival time and the latest event times at and before it.  The next
batch starts from that row; a batch that is run again replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsift.operators.layout import persist
from tagsift.streaming.jobs import StreamJob
from tagsift.streaming.sinks import BATCH_COL, read_changelog

COUNTS_SCHEMA = "channel_id bigint, comment_id bigint, n_deliveries bigint, n_dropped bigint"
PROGRESS_SCHEMA = "last_arrival bigint, latest_at bigint, latest_before bigint"
MINUTE, HOUR = 60_000_000, 3_600_000_000


def with_latest_before(feed: DataFrame) -> DataFrame:
    """Append ``latest``: the greatest ``event`` among the rows with a smaller ``arrival``.

    Both are times in microseconds.  Each minute of arrival is reduced to one row, and
    only those are put in a single order; rows are compared one by one within their minute.
    """
    timed = feed.withColumn("_minute", F.floor(F.col("arrival") / MINUTE))
    minutes = timed.groupBy("_minute").agg(F.max("event").alias("_latest"))
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("_minute", F.max("_latest").over(earlier).alias("_before"))
    same_minute = Window.partitionBy("_minute").orderBy("arrival").rangeBetween(Window.unboundedPreceding, -1)
    timed = timed.withColumn("_within", F.max("event").over(same_minute))
    return timed.join(minutes, "_minute").select(*feed.columns, F.greatest("_within", "_before").alias("latest"))


def _write_batch(table: str, allowance_hours: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        progress = read_changelog(batch.sparkSession, f"{table}/progress", PROGRESS_SCHEMA)
        last = progress.where(F.col(BATCH_COL) < batch_id).orderBy(F.desc(BATCH_COL)).first()
        last_arrival, latest_at, latest_before = (
            F.lit(last[c] if last else None).cast("bigint") for c in ("last_arrival", "latest_at", "latest_before")
        )
        times = [F.unix_micros("arrival_time").alias("arrival"), F.unix_micros("event_time").alias("event")]
        rows = with_latest_before(batch.select("channel_id", "comment_id", *times))
        before_batch = F.greatest(latest_before, F.when(F.col("arrival") > last_arrival, latest_at))
        rows = persist(rows.withColumn("latest", F.greatest("latest", before_batch)))

        window_end = (F.floor(F.col("event") / HOUR) + 1) * HOUR
        dropped = window_end <= F.col("latest") - allowance_hours * HOUR
        counts = rows.groupBy("channel_id", "comment_id").agg(
            F.count(F.lit(1)).alias("n_deliveries"), F.count_if(dropped).alias("n_dropped")
        )
        counts.write.mode("overwrite").parquet(f"{table}/counts/{BATCH_COL}={batch_id}")

        newest = rows.agg(F.max(F.struct("arrival", "event")).alias("at"), F.max_by("latest", "arrival").alias("latest_before"))
        same_time = F.when(F.col("at.arrival") == last_arrival, latest_at)
        state = newest.where("at is not null").select(
            F.col("at.arrival").alias("last_arrival"), F.greatest("at.event", same_time).alias("latest_at"), "latest_before"
        )
        state.write.mode("overwrite").parquet(f"{table}/progress/{BATCH_COL}={batch_id}")
        rows.unpersist()

    return write


def run_late_drops(
    stream: DataFrame, checkpoint: str, table: str, once: bool = True, allowance_hours: int = 2
) -> StreamJob:
    """Count late deliveries as the feed comes in; resumes from its checkpoint."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_write_batch(table, allowance_hours))
    writer = writer.trigger(availableNow=True) if once else writer
    return StreamJob(writer.start(), table, ("channel_id", "comment_id"))


def read_late_drops(spark: SparkSession, table: str) -> DataFrame:
    """Per channel: deliveries, those dropped, and comments of which every delivery was dropped."""
    counts = read_changelog(spark, f"{table}/counts", COUNTS_SCHEMA)
    sums = [F.sum(c).alias(c) for c in ("n_deliveries", "n_dropped")]
    comments = counts.groupBy("channel_id", "comment_id").agg(*sums)
    return comments.groupBy("channel_id").agg(
        *sums, F.count_if(F.col("n_dropped") == F.col("n_deliveries")).alias("n_lost_comments")
    )


# Late deliveries and lost comments per channel, from the whole feed at once.
LATE_DROPS_SQL = """WITH deliveries AS (
  SELECT channel_id, comment_id,
         coalesce(date_trunc('hour', timezone('UTC', event_time)) + INTERVAL 1 HOUR
                  <= timezone('UTC', max(event_time) OVER earlier) - INTERVAL 2 HOUR, false) AS dropped
  FROM comment_stream
  WINDOW earlier AS (ORDER BY arrival_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)),
comments AS (
  SELECT channel_id, comment_id, count(*) AS n, count(*) FILTER (WHERE dropped) AS late FROM deliveries GROUP BY 1, 2)
SELECT channel_id, sum(n)::BIGINT AS n_deliveries, sum(late)::BIGINT AS n_dropped,
       count(*) FILTER (WHERE n = late) AS n_lost_comments
FROM comments GROUP BY channel_id"""
