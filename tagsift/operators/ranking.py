"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: str, order: list[Column], rank: str, folder: str) -> DataFrame:
    """Number the rows of each group 1, 2, 3 and so on in the given order.

    A window over the group would sort all its rows in one task.  Here the rows
    are sorted across all tasks and written to ``folder`` with their positions.
    A row's rank is then its distance from the group's first row in the same
    part, plus the group's rows in the parts before.
    """
    placed = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    placed = df.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_place", 33))
    runs = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_run")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = F.sum("_n").over(Window.partitionBy("_group").orderBy("_run")) - F.col("_n")
    starts = runs.select("_group", "_run", (F.col("_first") - before).alias("_start"))
    same_run = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_run"))
    ranked = placed.join(starts, same_run)
    return ranked.select(*df.columns, (F.col("_place") - F.col("_start") + 1).alias(rank))
