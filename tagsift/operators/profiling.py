"""Looking at the data before training: raw preview and a typed column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.functions.labels import PLAIN_DECIMAL, cast_label, is_trainable


def preview(df: DataFrame, n: int = 20, order_by: str | tuple[str, ...] | None = "comment_id") -> DataFrame:
    """The first ``n`` rows, all columns untouched.

    With ``order_by`` the rows with the smallest keys are taken (a top-k per
    task and one small merge), so the preview does not depend on file order.
    """
    keys = (order_by,) if isinstance(order_by, str) else order_by
    ordered = df.orderBy(*keys) if keys else df
    return ordered.limit(n)


def describe(
    export: DataFrame, text_col: str = "comments", tag_col: str = "tagging", count_invalid: bool = False
) -> DataFrame:
    """Count, mean, sample stddev, min and max of the text and the cast label.

    One row per column ("comments", "label").  For the text, mean and stddev
    cover only values that are decimal numbers once trimmed; min and max are
    the least and greatest texts in code-point order.  Computed in one pass;
    with ``count_invalid`` the same pass also counts the rows that cannot
    train a model (column ``n_invalid``).
    """
    text = F.col(text_col)
    numeric_text = F.when(F.trim(text).rlike(PLAIN_DECIMAL), F.trim(text).try_cast("double"))
    label = cast_label(tag_col)
    s = export.agg(
        F.count(text).alias("t_n"),
        F.avg(numeric_text).alias("t_mean"),
        F.stddev_samp(numeric_text).alias("t_sd"),
        F.min(text).alias("t_min"),
        F.max(text).alias("t_max"),
        F.count(label).alias("l_n"),
        F.avg(label).alias("l_mean"),
        F.stddev_samp(label).alias("l_sd"),
        F.min(label).cast("string").alias("l_min"),
        F.max(label).cast("string").alias("l_max"),
        F.count_if(~is_trainable(text, label)).alias("n_invalid"),
    )
    rows = F.array(
        F.struct(
            F.lit(text_col).alias("column"),
            F.col("t_n").alias("n_non_null"),
            F.col("t_mean").alias("mean"),
            F.col("t_sd").alias("stddev"),
            F.col("t_min").alias("min"),
            F.col("t_max").alias("max"),
        ),
        F.struct(
            F.lit("label").alias("column"),
            F.col("l_n").alias("n_non_null"),
            F.col("l_mean").alias("mean"),
            F.col("l_sd").alias("stddev"),
            F.col("l_min").alias("min"),
            F.col("l_max").alias("max"),
        ),
    )
    extra = ["n_invalid"] if count_invalid else []
    return s.select(F.inline(rows), *extra)
