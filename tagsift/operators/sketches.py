"""Approximate statistics of labelled comments, computed with mergeable sketches.

Each sketch is built per task and merged, so none of these shuffles the
tokens themselves: distinct terms use HyperLogLog++, length quantiles use
Spark's percentile sketch, and heavy hitters use the frequent-items summary
followed by an exact count of the few candidates it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 2^13 registers,
# about 3.5% error at three sigma.  The next finer setting (2^14 registers)
# costs over twice the time per row, its register array no longer fitting
# the CPU cache.
DISTINCT_RSD = 0.015
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_terms(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Approximate distinct terms overall and per label: scope, approx_terms."""
    # Outer generators throughout: no inferred filter re-runs the tokenizer.
    terms = tokens.select("label", F.explode_outer(tokens_col).alias("term"))
    s = terms.agg(
        F.approx_count_distinct("term", DISTINCT_RSD).alias("all"),
        F.approx_count_distinct(F.when(F.col("label") == 0, F.col("term")), DISTINCT_RSD).alias("label_0"),
        F.approx_count_distinct(F.when(F.col("label") == 1, F.col("term")), DISTINCT_RSD).alias("label_1"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("scope"), F.col(name).cast("double").alias("approx_terms"))
            for name in ("all", "label_0", "label_1")
        ]
    )
    return s.select(F.inline(rows))


def approx_length_quantiles(
    lengths: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of ``n_tokens`` per label: label, q, n_tokens."""
    per_label = lengths.groupBy("label").agg(
        F.percentile_approx("n_tokens", list(quantiles), QUANTILE_ACCURACY).alias("_v")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return per_label.select(
        F.col("label").cast("int"),
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("n_tokens"))),
    ).select("label", "q", F.col("n_tokens").cast("int"))


def approx_frequent_terms(
    tokens: DataFrame, min_share: float = 0.005, tokens_col: str = "tokens"
) -> DataFrame:
    """Terms holding at least ``min_share`` of all tokens, with their counts.

    The frequent-items summary (support 0.8 x ``min_share``) returns at most a
    few hundred candidates that include every term above the support.  A
    second pass counts only those candidates, exactly, together with the total
    token count, so the reported counts carry no sketch error.
    """
    terms = tokens.select(F.posexplode_outer(tokens_col).alias("_pos", "term")).where(
        F.col("_pos").isNotNull()
    ).select("term")
    support = 0.8 * min_share
    candidates = terms.freqItems(["term"], support).first()[0] or []
    if not candidates:
        return tokens.sparkSession.createDataFrame([], "term string, approx_count double")
    bucket = F.when(F.col("term").isin(*candidates), F.col("term"))
    counts = terms.groupBy(bucket.alias("term")).agg(F.count(F.lit(1)).alias("n"))
    # At most one row per candidate plus one, so a single window partition is bounded.
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("term").isNotNull() & (F.col("n") >= F.col("_total") * min_share))
        .select("term", F.col("n").cast("double").alias("approx_count"))
    )
