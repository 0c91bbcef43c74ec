"""Access to the moderation tables stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of part files).
Reading goes through ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TAGGED_COMMENTS = "tagged_comments"
COMMENT_STREAM = "comment_stream"
ACCOUNTS = "accounts"
CHANNELS = "channels"
DOCUMENTS = "documents"
LABELS = "labels"
CONVERSATIONS = "conversations"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))
