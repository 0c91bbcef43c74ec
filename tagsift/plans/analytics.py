"""Descriptive reports over labelled comments and the comment feed in a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.text import tokenize
from tagsift.operators import analytics, sketches
from tagsift.plans import sql_parts
from tagsift.plans.classification import export_table
from tagsift.sources.export import labelled_rows
from tagsift.sources.tables import ACCOUNTS, CHANNELS, COMMENT_STREAM, read_table


def _labelled(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return labelled_rows(export_table(spark, data_dir), keep=("comment_id", "export_file", *extra))


def _labelled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labelled(spark, data_dir)
    return rows.select("label", tokenize("text").alias("tokens"))


def comment_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and character lengths of bullying and other labelled comments."""
    rows = _labelled(spark, data_dir).withColumn("n_tokens", F.size(tokenize("text")))
    return analytics.comment_length_profile(rows)


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences, holding rows and bullying holding rows of every distinct labelled term."""
    return analytics.term_document_frequency(_labelled_tokens(spark, data_dir))


def top_terms_by_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent terms in bullying and in other labelled comments."""
    return analytics.top_terms_by_class(_labelled_tokens(spark, data_dir), k)


def toxicity_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullying share of labelled comments per channel, with platform and audience."""
    rows = _labelled(spark, data_dir, "channel_id")
    return analytics.toxicity_rate_by_channel(rows, read_table(spark, data_dir, CHANNELS))


def top_bullying_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most bullying comments, with their account details."""
    rows = _labelled(spark, data_dir, "author_id")
    return analytics.top_bullying_authors(rows, read_table(spark, data_dir, ACCOUNTS), k)


def toxicity_by_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullying share by author account status and verification."""
    rows = _labelled(spark, data_dir, "author_id")
    return analytics.toxicity_by_account_status(rows, read_table(spark, data_dir, ACCOUNTS))


def toxicity_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume and bullying share of labelled comments by posting month."""
    return analytics.toxicity_rate_by_month(_labelled(spark, data_dir, "author_id", "posted_at"))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct terms in labelled comments, overall and per label."""
    return sketches.approx_distinct_terms(_labelled_tokens(spark, data_dir))


def approx_comment_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of token counts per label."""
    rows = _labelled(spark, data_dir).select("label", F.size(tokenize("text")).alias("n_tokens"))
    return sketches.approx_length_quantiles(rows)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms holding at least half a percent of all labelled tokens, with counts."""
    return sketches.approx_frequent_terms(_labelled_tokens(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: feed deliveries, redeliveries, late deliveries and the worst delay."""
    return analytics.late_arrival_report(read_table(spark, data_dir, COMMENT_STREAM))


_LAB = f"WITH lab AS MATERIALIZED ({sql_parts.labelled_comments_sql('channel_id, author_id, posted_at')})"

# Token and character lengths per label.
COMMENT_LENGTH_PROFILE_SQL = f"""{_LAB}
SELECT k.c AS label, count(l.rid) AS n_rows, avg(len(l.tokens)) AS mean_tokens,
       stddev_samp(len(l.tokens)) AS stddev_tokens, min(len(l.tokens))::INTEGER AS min_tokens,
       max(len(l.tokens))::INTEGER AS max_tokens, avg(length(l.text)) AS mean_chars
FROM (VALUES (0), (1)) k(c) LEFT JOIN lab l ON l.label = k.c GROUP BY k.c"""

_TERMS = "terms AS (SELECT rid, label, unnest(tokens) AS term FROM lab)"

# Occurrences, holding rows and bullying holding rows of every labelled term.
TERM_DOCUMENT_FREQUENCY_SQL = f"""{_LAB}, {_TERMS}
SELECT term, count(*) AS term_count, count(DISTINCT rid) AS doc_freq,
       count(DISTINCT rid) FILTER (WHERE label = 1) AS doc_freq_bullying
FROM terms GROUP BY term"""

# The 20 most frequent terms of each label.
TOP_TERMS_BY_CLASS_SQL = f"""{_LAB}, {_TERMS}
SELECT label, rank::INTEGER AS rank, term, term_count FROM (
  SELECT label, term, count(*) AS term_count,
         row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, term) AS rank
  FROM terms GROUP BY label, term) WHERE rank <= 20"""

# Bullying share of labelled rows per channel, with platform and audience.
TOXICITY_RATE_BY_CHANNEL_SQL = f"""{_LAB}
SELECT l.channel_id, c.platform, c.audience, count(*) AS n_labelled,
       count(*) FILTER (WHERE l.label = 1) AS n_bullying,
       (count(*) FILTER (WHERE l.label = 1))::DOUBLE / count(*) AS bullying_share
FROM lab l LEFT JOIN channels c ON c.channel_id = l.channel_id
GROUP BY l.channel_id, c.platform, c.audience"""

# The 20 authors with the most bullying rows.
TOP_BULLYING_AUTHORS_SQL = f"""{_LAB}
SELECT a.author_id, acc.handle, acc.status, a.n_bullying, a.n_labelled,
       a.n_bullying::DOUBLE / a.n_labelled AS bullying_share, a.rank::INTEGER AS rank
FROM (
  SELECT author_id, count(*) FILTER (WHERE label = 1) AS n_bullying, count(*) AS n_labelled,
         row_number() OVER (ORDER BY count(*) FILTER (WHERE label = 1) DESC, author_id) AS rank
  FROM lab WHERE author_id IS NOT NULL GROUP BY author_id
  HAVING count(*) FILTER (WHERE label = 1) > 0) a
LEFT JOIN accounts acc ON acc.account_id = a.author_id
WHERE a.rank <= 20"""

# Bullying share by author account status and verification.
TOXICITY_BY_ACCOUNT_STATUS_SQL = f"""{_LAB}
SELECT acc.status, acc.verified, count(*) AS n_labelled, count(DISTINCT l.author_id) AS n_authors,
       count(*) FILTER (WHERE l.label = 1) AS n_bullying,
       (count(*) FILTER (WHERE l.label = 1))::DOUBLE / count(*) AS bullying_share
FROM lab l LEFT JOIN accounts acc ON acc.account_id = l.author_id
GROUP BY acc.status, acc.verified"""

# Monthly labelled volume, bullying share and authors by UTC posting month.
TOXICITY_RATE_BY_MONTH_SQL = f"""{_LAB}
SELECT date_trunc('month', timezone('UTC', posted_at)) AS month, count(*) AS n_labelled,
       count(*) FILTER (WHERE label = 1) AS n_bullying,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS bullying_share,
       count(DISTINCT author_id) AS n_authors
FROM lab GROUP BY 1"""

# Terms holding at least half a percent of all labelled tokens, with exact counts.
APPROX_FREQUENT_TERMS_SQL = f"""{_LAB}, {_TERMS}
SELECT term, count(*)::DOUBLE AS approx_count FROM terms GROUP BY term
HAVING count(*) >= 0.005 * (SELECT count(*) FROM terms)"""

# Per channel: deliveries, distinct comments, redeliveries, late deliveries, worst lag.
LATE_ARRIVAL_REPORT_SQL = """SELECT channel_id, count(*) AS n_deliveries, count(DISTINCT comment_id) AS n_comments,
       count(*) - count(DISTINCT comment_id) AS n_redeliveries,
       count(*) FILTER (WHERE (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 > 7200) AS n_late,
       max((epoch_us(arrival_time) - epoch_us(event_time)) / 1e6) AS max_lag_seconds
FROM comment_stream GROUP BY channel_id"""
