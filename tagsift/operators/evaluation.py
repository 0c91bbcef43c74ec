"""Held-out evaluation of predictions: accuracy, confusion counts, precision and recall.

All metrics are single-pass global or grouped aggregations over the scored
rows, so they run as partial aggregates per task plus one tiny merge.
Ratios use ``try_divide`` so an empty test side gives null, not an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label and predicted class of each outcome, class 1 being positive.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _correct() -> Column:
    return F.when(F.col("prediction") == F.col("label"), 1).otherwise(0)


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: n_test, n_correct, accuracy (null when there are no rows)."""
    counts = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.coalesce(F.sum(_correct()), F.lit(0)).cast("bigint").alias("n_correct"),
    )
    return counts.select("n_test", "n_correct", _ratio(F.col("n_correct"), F.col("n_test")).alias("accuracy"))


def grouped_accuracy(predictions: DataFrame, *groups: Column | str) -> DataFrame:
    """n_test, n_correct and accuracy per group; a null key forms its own group."""
    return (
        predictions.groupBy(*groups)
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sum(_correct()).cast("bigint").alias("n_correct"),
            F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("_n_positive"),
        )
        .withColumn("accuracy", _ratio(F.col("n_correct"), F.col("n_test")))
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Four rows, (label, prediction) in {0,1}x{0,1}, with their row counts."""
    c = predictions.agg(
        *[
            F.sum(F.when((F.col("label") == a) & (F.col("prediction") == b), 1).otherwise(0))
            .cast("bigint")
            .alias(f"n_{a}_{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.coalesce(F.col(f"n_{a}_{b}"), F.lit(0)).cast("bigint").alias("n_rows"))
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    return c.select(F.inline(cells))


def precision_recall(predictions: DataFrame, positive: int = 1) -> DataFrame:
    """tp, fp, fn, tn, precision, recall and F1 for the positive class."""
    lab = F.col("label") == positive
    pred = F.col("prediction") == positive

    def count_if(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    c = predictions.agg(
        count_if(lab & pred).alias("tp"),
        count_if(~lab & pred).alias("fp"),
        count_if(lab & ~pred).alias("fn"),
        count_if(~lab & ~pred).alias("tn"),
    )
    c = c.withColumn("precision", _ratio(F.col("tp"), F.col("tp") + F.col("fp"))).withColumn(
        "recall", _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    )
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return c.withColumn("f1", f1)


def compared_counts(judged: DataFrame, names: Sequence[str], *groups: str) -> DataFrame:
    """tp, fp, fn and tn of several models from one pass over rows that they all judged.

    Each of ``names`` is a column of predicted classes.  The result has a row per group
    and name.
    """
    if not names:
        return judged.select(*groups, F.lit("").alias("name"), *[F.lit(0).cast("bigint").alias(c) for c in OUTCOMES]).limit(0)
    outcome = lambda name, label, predicted: F.count_if((F.col("label") == label) & (F.col(name) == predicted))
    counts = [F.struct(*[outcome(n, *pair).alias(c) for c, pair in OUTCOMES.items()]).alias(n) for n in names]
    rows = F.array(*[F.struct(F.lit(n).alias("name"), *[F.col(n)[c].alias(c) for c in OUTCOMES]) for n in names])
    return judged.groupBy(*groups).agg(*counts).select(*groups, F.inline(rows))
