"""The comment feed as a stream.

New comments arrive as Parquet files in a landing folder, in delivery order.
Delivery is at least once: a comment may come again later, and rows can be
hours or days late in event time.  ``read_feed`` turns the folder into a
streaming DataFrame; ``max_files_per_trigger`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("comments", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("edited", T.BooleanType()),
    ]
)


def read_feed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed deliveries from the Parquet files of a landing folder."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
