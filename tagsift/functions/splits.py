"""Reproducible row assignment: train/test splits, folds and grouped splits.

``DataFrame.randomSplit`` depends on how the input happens to be partitioned,
so the same seed gives different test sets on different clusters.  Here a row's
side is a pure function of its key and the seed: the first 32 bits of
``md5("<seed>:<key>")`` taken modulo 100 give a bucket 0..99.  The same bucket
serves the 80/20 split (buckets 80..99 are test) and the five folds (bucket
div 20), so fold 4 is exactly the test side of the default split.  The rule is
plain SQL, so any engine with md5 can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
BUCKETS = 100
TRAIN = "train"
TEST = "test"


def hash_bucket(key: Column, seed: int = DEFAULT_SEED, buckets: int = BUCKETS) -> Column:
    """Bucket 0..buckets-1 of a key, stable across runs and partitionings."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (value % F.lit(buckets)).cast("int")


def split_side(key: Column, test_fraction: float = 0.2, seed: int = DEFAULT_SEED) -> Column:
    """"train" or "test" for a key; about ``test_fraction`` of keys are test."""
    cut = int(round((1.0 - test_fraction) * BUCKETS))
    return F.when(hash_bucket(key, seed) < cut, F.lit(TRAIN)).otherwise(F.lit(TEST))


def fold_of(key: Column, k: int = 5, seed: int = DEFAULT_SEED) -> Column:
    """Fold 0..k-1 of a key; folds are contiguous bucket ranges."""
    if BUCKETS % k:
        raise ValueError(f"k must divide {BUCKETS}, got {k}")
    return (hash_bucket(key, seed) / F.lit(BUCKETS // k)).cast("int")


def group_key(group: Column, row_key: Column) -> Column:
    """Key for a grouped split: the group when known, else the row itself.

    Rows whose group is null each form a group of their own.
    """
    return F.when(
        group.isNotNull(), F.concat(F.lit("g:"), group.cast("string"))
    ).otherwise(F.concat(F.lit("r:"), row_key.cast("string")))
