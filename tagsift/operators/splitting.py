"""Train/test assignment of labelled rows.

Two modes:

* ``"hash"`` (default): a row's side is a function of its key and the seed
  (see :mod:`tagsift.functions.splits`), so reruns on any cluster, with any
  partitioning, give the same split.  Copies of a row share their key and so
  their side.
* ``"random"``: Spark's ``randomSplit`` with the same weights and seed; it is
  only reproducible for the same input partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.functions.splits import DEFAULT_SEED, TEST, TRAIN, fold_of, group_key, split_side


def assign_split(
    df: DataFrame,
    key: str = "comment_id",
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    mode: str = "hash",
    out_col: str = "split",
) -> DataFrame:
    """Append ``split`` ("train" or "test") to every row."""
    if mode == "hash":
        return df.withColumn(out_col, split_side(F.col(key), test_fraction, seed))
    if mode == "random":
        train, test = df.randomSplit([1.0 - test_fraction, test_fraction], seed)
        return train.withColumn(out_col, F.lit(TRAIN)).unionByName(
            test.withColumn(out_col, F.lit(TEST))
        )
    raise ValueError(f"unknown split mode {mode!r}; use 'hash' or 'random'")


def assign_group_split(
    df: DataFrame,
    group: str,
    row_key: str = "comment_id",
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
    out_col: str = "split",
) -> DataFrame:
    """Append ``split`` so that every non-null group lies wholly on one side.

    Rows with a null group are each their own group.
    """
    key = group_key(F.col(group), F.col(row_key))
    return df.withColumn(out_col, split_side(key, test_fraction, seed))


def assign_fold(
    df: DataFrame, key: str = "comment_id", k: int = 5, seed: int = DEFAULT_SEED, out_col: str = "fold"
) -> DataFrame:
    """Append ``fold`` (0..k-1), each holding about 1/k of the keys."""
    return df.withColumn(out_col, fold_of(F.col(key), k, seed))


def train_test_split(df: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame]:
    """The two sides of :func:`assign_split` as separate DataFrames."""
    marked = assign_split(df, **kwargs)
    col = kwargs.get("out_col", "split")
    return (
        marked.where(F.col(col) == TRAIN).drop(col),
        marked.where(F.col(col) == TEST).drop(col),
    )
