"""A naive Bayes model that is kept up to date month by month.

The model needs only sums: rows and term counts of each class.  They are kept in a
table, and a month's exports are added to those of the month before, so no comment is
read twice.  A month's folder holds the totals up to its end and the model fitted on
them.  It counts once it is complete: a run that was cut off is done anew in a folder
of its own, and adding a complete month again changes nothing.
"""

from __future__ import annotations

import uuid
from calendar import timegm
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.text import tokenize
from tagsift.operators.refits import add_up, fit_on_totals, term_sums
from tagsift.plans import sql_parts
from tagsift.plans.classification import export_table
from tagsift.plans.scoring import SAVED, save_scorer
from tagsift.sources.export import labelled_rows
from tagsift.sources.storage import finished_run, shared_path

#: The file that a month's run writes last.
DONE = f"model/{SAVED}"
SUMMARY = (
    "month date, n_new bigint, n_rows bigint, n_bullying bigint, vocabulary_size int, vocabulary_tokens bigint"
)


def exported_in(month: date) -> Column:
    """Rows exported in a UTC calendar month, as a range that the files' statistics can answer."""
    after = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    start, end = (F.timestamp_seconds(F.lit(timegm(m.timetuple()))) for m in (month, after))
    return (F.col("exported_at") >= start) & (F.col("exported_at") < end)


def add_month(labelled: DataFrame, month: date, folder: str, before: date | None = None) -> str:
    """Add the labelled rows of one month to the totals of the month ``before``; returns its folder.

    The folder holds ``totals``, a ``summary`` row and the fitted ``model``.
    """
    spark = labelled.sparkSession
    known = finished_run(spark, f"{folder}/{month}", DONE)
    if known:
        return known
    target = f"{folder}/{month}/{uuid.uuid4().hex}"
    rows = labelled.select(F.lit(0).alias("part"), "label", tokenize("text").alias("tokens"))
    new = term_sums(rows, "part").drop("part")
    if before:
        earlier = finished_run(spark, f"{folder}/{before}", DONE)
        if earlier is None:
            raise ValueError(f"{before} has to be added before {month}")
        past = spark.read.parquet(f"{earlier}/totals")
        new = new.unionByName(past)
    add_up(new).write.parquet(f"{target}/totals")
    totals = spark.read.parquet(f"{target}/totals")
    featurizer, model = fit_on_totals(totals)
    n_rows = totals.where("term is null").select("n0", "n1").first() or (0, 0)
    n_past = past.where("term is null").select(F.col("n0") + F.col("n1")).first()[0] if before else 0
    summary = (month, sum(n_rows) - n_past, sum(n_rows), n_rows[1], featurizer.size, sum(featurizer.term_counts))
    spark.createDataFrame([summary], SUMMARY).coalesce(1).write.parquet(f"{target}/summary")
    save_scorer(spark, model, f"{target}/model")
    return target


def incremental_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each month's exports to the model in turn; one row for each state of the model."""
    labelled = labelled_rows(export_table(spark, data_dir), keep=("exported_at",))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("exported_at") / 86400).cast("int"))
    months = [r.month for r in labelled.select(F.trunc(day, "month").alias("month")).distinct().orderBy("month").collect()]
    folder = shared_path(spark, "monthly-models", uuid.uuid4().hex)
    done = [
        add_month(labelled.where(exported_in(month)), month, folder, before)
        for before, month in zip([None, *months], months)
    ]
    if not done:
        return spark.createDataFrame([], SUMMARY)
    return spark.read.schema(SUMMARY).parquet(*[f"{target}/summary" for target in done])


# The same numbers from all comments exported up to each month's end.
INCREMENTAL_NAIVE_BAYES_SQL = f"""WITH lab AS MATERIALIZED (
  SELECT rid, label, tokens, date_trunc('month', timezone('UTC', exported_at))::DATE AS exported
  FROM ({sql_parts.labelled_comments_sql("exported_at")})),
months AS (SELECT DISTINCT exported AS month FROM lab),
terms AS MATERIALIZED (
  SELECT exported, term, count(*) AS n, count(DISTINCT rid) AS df
  FROM (SELECT rid, exported, unnest(tokens) AS term FROM lab) GROUP BY ALL),
known AS (
  SELECT month, term, sum(n) AS n FROM months JOIN terms ON exported <= month
  GROUP BY month, term HAVING sum(df) >= 2
  QUALIFY row_number() OVER (PARTITION BY month ORDER BY sum(n) DESC) <= 20000),
vocab AS (SELECT month, count(*) AS size, sum(n) AS tokens FROM known GROUP BY month)
SELECT m.month, count(*) FILTER (WHERE l.exported = m.month) AS n_new, count(*) AS n_rows,
       count(*) FILTER (WHERE l.label = 1) AS n_bullying, coalesce(any_value(v.size), 0)::INTEGER AS vocabulary_size,
       coalesce(any_value(v.tokens), 0)::BIGINT AS vocabulary_tokens
FROM months m JOIN lab l ON l.exported <= m.month LEFT JOIN vocab v ON v.month = m.month GROUP BY m.month"""
