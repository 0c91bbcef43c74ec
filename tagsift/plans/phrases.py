"""Word pairs that belong together in bullying comments."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.text import tokenize
from tagsift.plans import sql_parts
from tagsift.plans.classification import export_table
from tagsift.sources.export import labelled_rows
from tagsift.sources.storage import shared_path

MIN_COUNT = 5
#: Exceeded by chance for one pair in twenty (chi-squared, one degree of freedom).
MIN_LLR = 3.84


def word_pairs(labelled: DataFrame) -> DataFrame:
    """first, second, and their occurrences side by side in bullying and in other texts.

    Equal texts count once, and as bullying if any copy is tagged so.
    """
    texts = labelled.groupBy("text").agg((F.max("label") == 1).alias("bullying"))
    words = F.filter(tokenize("text"), lambda t: t != "")
    split = texts.select("bullying", words.alias("w")).where(F.size("w") > 1)
    n = F.size("w") - 1
    pairs = F.arrays_zip(F.slice("w", 1, n).alias("first"), F.slice("w", 2, n).alias("second"))
    each = split.select("bullying", F.explode_outer(pairs).alias("pair"))
    return each.groupBy("pair.first", "pair.second").agg(
        F.count_if("bullying").alias("n_bullying"), F.count_if(~F.col("bullying")).alias("n_other")
    )


def log_likelihood_ratio(n: Column, a: Column, b: Column, total: Column) -> Column:
    """How much better two words' common occurrences fit a pair than two independent words.

    ``n`` pairs hold both words, ``a`` start with the first and ``b`` end with the second.
    """
    def part(k: Column, row: Column, column: Column) -> Column:
        return F.when(k > 0, k * F.log(k * total / (row.cast("double") * column))).otherwise(0.0)

    cells = [(n, a, b), (a - n, a, total - b), (b - n, total - a, b), (total - a - b + n, total - a, total - b)]
    return 2 * sum((part(*cell) for cell in cells), F.lit(0.0))


def bullying_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs found together in bullying texts more often than their single words explain.

    The pair counts are written below the shared folder.  Only pairs that occur often
    enough meet their words' totals.
    """
    path = shared_path(spark, "word-pairs", uuid.uuid4().hex)
    word_pairs(labelled_rows(export_table(spark, data_dir), keep=())).write.parquet(path)
    pairs = spark.read.parquet(path)
    starts = pairs.groupBy("first").agg(F.sum("n_bullying").alias("a"))
    ends = pairs.groupBy("second").agg(F.sum("n_bullying").alias("b"))
    total = F.lit(pairs.agg(F.sum("n_bullying")).first()[0] or 0).cast("long")
    frequent = pairs.where(F.col("n_bullying") >= MIN_COUNT).join(starts, "first").join(ends, "second")
    n, a, b = (F.col(c) for c in ("n_bullying", "a", "b"))
    together = frequent.where(n.cast("double") * total > a.cast("double") * b)
    found = together.withColumn("llr", log_likelihood_ratio(n, a, b, total)).where(F.col("llr") >= MIN_LLR)
    return found.select("first", "second", "n_bullying", "n_other", "llr")


# The same pairs, with the four cells of each one's table written out.
BULLYING_PHRASES_SQL = f"""WITH texts AS (
  SELECT text, max(label) AS label, list_filter(any_value(tokens), lambda w: w <> '') AS w
  FROM ({sql_parts.labelled_comments_sql()}) GROUP BY text),
pairs AS (
  SELECT w[i] AS first, w[i + 1] AS second, count(*) FILTER (WHERE label = 1) AS n, count(*) FILTER (WHERE label = 0) AS o
  FROM (SELECT label, w, unnest(range(1, len(w))) AS i FROM texts) GROUP BY ALL),
sums AS (
  SELECT *, sum(n) OVER (PARTITION BY first)::DOUBLE AS a, sum(n) OVER (PARTITION BY second)::DOUBLE AS b,
         sum(n) OVER ()::DOUBLE AS t FROM pairs),
cells AS (
  SELECT *, unnest([n, a - n, b - n, t - a - b + n]) AS k, unnest([a, a, t - a, t - a]) AS r,
         unnest([b, t - b, b, t - b]) AS c FROM sums WHERE n >= {MIN_COUNT} AND n * t > a * b)
SELECT first, second, n AS n_bullying, o AS n_other, 2 * sum(CASE WHEN k > 0 THEN k * ln(k * t / (r * c)) ELSE 0 END) AS llr
FROM cells GROUP BY ALL HAVING llr >= {MIN_LLR}"""
