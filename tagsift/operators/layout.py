"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel


def spread(df: DataFrame, *keys: str, partitions: int) -> DataFrame:
    """Deal rows out by key into ``partitions`` tasks, sorted by key within each.

    The layout then depends on the rows and the number alone, not on the files they
    came from, so models that draw random samples per task are the same for every
    layout of the input.
    """
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused intermediate result in memory, spilling to disk.

    Lost blocks are recomputed from the lineage, which starts at the source
    files, so losing an executor only costs time.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def small_result(df: DataFrame) -> DataFrame:
    """Compute a result whose size is bounded by design and hold it on the driver.

    Use only for summaries (one row, one row per class or model), so the
    caches behind them can be released as soon as the result exists.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
