"""Exactly-once result tables for streaming queries.

Stateful queries run in ``update`` mode: each micro-batch emits the keys it
touched with their new state.  ``changelog_writer`` writes batch ``N`` to
``<table>/batch_id=N`` in overwrite mode, so when a query restarts and
Spark replays the last uncommitted batch (same id, same input, recorded in
the checkpoint) the folder is replaced, never appended to twice.
``read_latest`` then gives the table's current state: the row of the latest
batch for every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def changelog_writer(
    table: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch (optionally transformed) idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{table}/{BATCH_COL}={batch_id}")

    return write


def read_changelog(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All rows written so far, with their ``batch_id``.

    Batches that emitted nothing leave folders without data files; when no
    batch has written a row yet, ``schema`` (the rows' columns) gives the
    empty table its columns.
    """
    if schema is not None and not _has_data_files(spark, table):
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} int")
    return spark.read.parquet(table)


def _has_data_files(spark: SparkSession, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return False
    files = fs.listFiles(path, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def read_latest(spark: SparkSession, table: str, keys: tuple[str, ...], schema: str | None = None) -> DataFrame:
    """Current state: for every key, the row written by the latest batch."""
    log = read_changelog(spark, table, schema)
    values = [c for c in log.columns if c not in (*keys, BATCH_COL)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
