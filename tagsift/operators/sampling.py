"""Samples of bounded size that don't depend on how rows are spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_rows(df: DataFrame, keys: tuple[str, ...], most: int) -> DataFrame:
    """All rows if there are at most ``most``, else those with the smallest hashed keys.

    Every task finds its own smallest hashes, and these are merged; only hashes
    travel.  Rows with equal keys are chosen together, so a few less than ``most``
    may be left, never more.
    """
    rank = F.xxhash64(*keys)
    smallest = df.select(rank.alias("rank")).orderBy("rank").limit(most + 1)
    found = smallest.agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("last")).first()
    return df if found["n"] <= most else df.where(rank < found["last"])
