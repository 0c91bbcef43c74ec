"""Descriptive analytics of labelled comments: lengths, terms, channels, authors, months.

Group-level questions are answered by aggregating the comments first and
joining dimension tables (channels, accounts) afterwards, so a hot key (one
troll account writes a tenth of all comments) is collapsed by partial
aggregation before any shuffle join sees it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsift.functions.time import utc_month_start


def _share(num: str | Column, den: str | Column) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def _both_labels(df: DataFrame, per_label: DataFrame) -> DataFrame:
    labels = df.sparkSession.createDataFrame([(0,), (1,)], "label int")
    return labels.join(per_label, "label", "left")


def comment_length_profile(labelled: DataFrame) -> DataFrame:
    """Token and character length statistics of labelled comments, per label.

    Expects ``label``, ``text`` and ``n_tokens`` columns.
    """
    per_label = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("n_tokens").alias("mean_tokens"),
        F.stddev_samp("n_tokens").alias("stddev_tokens"),
        F.min("n_tokens").cast("int").alias("min_tokens"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
        F.avg(F.char_length("text")).alias("mean_chars"),
    )
    out = _both_labels(labelled, per_label)
    return out.withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))


def term_document_frequency(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Every distinct term: occurrences, rows holding it, and bullying rows holding it.

    One generator emits each row's tokens and then its distinct tokens; the
    position tells occurrences from holding rows, so one aggregation yields
    all three counts.
    """
    arr = F.col(tokens_col)
    entries = tokens.select(
        "label",
        F.size(arr).alias("_n"),
        F.posexplode_outer(F.concat(arr, F.array_distinct(arr))).alias("_pos", "term"),
    ).where(F.col("_pos").isNotNull())
    holding = F.col("_pos") >= F.col("_n")
    return entries.groupBy("term").agg(
        F.count_if(~holding).alias("term_count"),
        F.count_if(holding).alias("doc_freq"),
        F.count_if(holding & (F.col("label") == 1)).alias("doc_freq_bullying"),
    )


def top_terms_by_class(tokens: DataFrame, k: int = 20, tokens_col: str = "tokens") -> DataFrame:
    """The ``k`` most frequent terms of each label, ranked 1..k.

    Each label's top-k is a per-task top-k plus one small merge, so no task
    ever sorts all distinct terms of a class.
    """
    terms = tokens.select("label", F.posexplode_outer(tokens_col).alias("_pos", "term"))
    counts = terms.where(F.col("_pos").isNotNull()).groupBy("label", "term").agg(
        F.count(F.lit(1)).alias("term_count")
    )
    parts = []
    for label in (0, 1):
        top = counts.where(F.col("label") == label).orderBy(F.desc("term_count"), "term").limit(k)
        parts.append(top.select(F.lit(label).alias("label"), "term", "term_count"))
    best = parts[0].unionByName(parts[1])
    # At most 2k rows remain; rank them within their label.
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("term_count"), "term"))
    return best.select("label", rank.cast("int").alias("rank"), "term", "term_count")


def toxicity_rate_by_channel(labelled: DataFrame, channels: DataFrame) -> DataFrame:
    """Bullying share of labelled comments per channel, with platform and audience."""
    per_channel = labelled.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.col("label") == 1).alias("n_bullying"),
    )
    dims = channels.select("channel_id", "platform", "audience")
    return per_channel.join(dims, "channel_id", "left").select(
        "channel_id",
        "platform",
        "audience",
        "n_labelled",
        "n_bullying",
        _share("n_bullying", "n_labelled").alias("bullying_share"),
    )


def per_author_counts(labelled: DataFrame) -> DataFrame:
    """Labelled and bullying rows per author (null author_id forms one group)."""
    return labelled.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.col("label") == 1).alias("n_bullying"),
    )


def top_bullying_authors(labelled: DataFrame, accounts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most bullying comments, with handle and status.

    Accounts are first cut down to those of the ``k`` authors, who are few
    enough to be broadcast.
    """
    per_author = per_author_counts(labelled.where(F.col("author_id").isNotNull()))
    top = per_author.where(F.col("n_bullying") > 0).orderBy(F.desc("n_bullying"), "author_id").limit(k)
    # At most k rows remain, so one window partition is bounded.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_bullying"), "author_id")).cast("int")
    )
    acc = accounts.select(F.col("account_id").alias("author_id"), "handle", "status")
    own = acc.join(F.broadcast(ranked.select("author_id")), "author_id", "left_semi")
    return ranked.join(own, "author_id", "left").select(
        "author_id",
        "handle",
        "status",
        "n_bullying",
        "n_labelled",
        _share("n_bullying", "n_labelled").alias("bullying_share"),
        "rank",
    ).orderBy("rank")


def toxicity_by_account_status(labelled: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bullying share by the author's account status and verification."""
    per_author = per_author_counts(labelled)
    acc = accounts.select(F.col("account_id").alias("author_id"), "status", "verified")
    joined = per_author.join(acc, "author_id", "left")
    return joined.groupBy("status", "verified").agg(
        F.sum("n_labelled").cast("bigint").alias("n_labelled"),
        F.count("author_id").alias("n_authors"),
        F.sum("n_bullying").cast("bigint").alias("n_bullying"),
    ).withColumn("bullying_share", _share("n_bullying", "n_labelled")).select(
        "status", "verified", "n_labelled", "n_authors", "n_bullying", "bullying_share"
    )


def toxicity_rate_by_month(labelled: DataFrame) -> DataFrame:
    """Monthly labelled volume, bullying share and distinct authors by UTC posting month."""
    month = utc_month_start(F.col("posted_at"), labelled.sparkSession)
    return (
        labelled.withColumn("month", month)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_labelled"),
            F.count_if(F.col("label") == 1).alias("n_bullying"),
            F.count_distinct("author_id").alias("n_authors"),
        )
        .select(
            "month",
            "n_labelled",
            "n_bullying",
            _share("n_bullying", "n_labelled").alias("bullying_share"),
            "n_authors",
        )
    )


def late_arrival_report(stream: DataFrame, late_after_seconds: float = 7200.0) -> DataFrame:
    """Per channel: deliveries, distinct comments, redeliveries, late deliveries and worst lag."""
    lag = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        stream.withColumn("_lag", lag)
        .groupBy("channel_id")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.count_distinct("comment_id").alias("n_comments"),
            F.count_if(F.col("_lag") > late_after_seconds).alias("n_late"),
            F.max("_lag").alias("max_lag_seconds"),
        )
        .select(
            "channel_id",
            "n_deliveries",
            "n_comments",
            (F.col("n_deliveries") - F.col("n_comments")).alias("n_redeliveries"),
            "n_late",
            "max_lag_seconds",
        )
    )
