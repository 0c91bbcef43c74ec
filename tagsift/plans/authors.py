"""What was known of an author when a comment was posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsift.functions.labels import CLASSES, cast_label
from tagsift.plans import sql_parts
from tagsift.plans.classification import export_table
from tagsift.sources.storage import stored

KEY = ("author_id", "comment_id", "posted_at")


def known_records(decisions: DataFrame) -> DataFrame:
    """n_known and n_known_bullying for every author, comment and posting time of the decisions.

    A decision is known from its export on.  Per comment, only changes of what is known
    count, and those of one export are added up per author.  Running totals are taken
    within an hour and over the hours, so an author with very many comments is spread
    over many tasks.
    """
    asked = decisions.select("author_id", "comment_id", F.col("posted_at").alias("at")).dropna().distinct()
    exported = decisions.where("author_id is not null").groupBy("author_id", "comment_id", F.col("exported_at").alias("at"))
    told = exported.agg(F.max("label").alias("label"))

    # At equal times the question comes first: it may only see earlier exports.
    both = told.withColumn("told", F.lit(True)).unionByName(
        asked.select("*", F.lit(None).cast("int").alias("label"), F.lit(False).alias("told"))
    )
    before = Window.partitionBy("author_id", "comment_id").orderBy("at", "told").rowsBetween(Window.unboundedPreceding, -1)
    own = stored(both.withColumn("earlier", F.last("label", ignorenulls=True).over(before)))
    change = own.where("told").groupBy("author_id", "at").agg(
        F.count_if(F.col("earlier").isNull()).alias("known"),
        F.sum(F.col("label") - F.coalesce("earlier", F.lit(0))).alias("bullying"),
    )
    nothing = F.lit(0).cast("bigint")
    steps = change.select("*", F.lit(True).alias("told"), F.lit(None).cast("bigint").alias("comment_id"), F.lit(None).cast("int").alias("earlier"))
    steps = steps.unionByName(
        own.where("not told").select("author_id", "at", "told", "comment_id", "earlier", nothing.alias("known"), nothing.alias("bullying"))
    ).withColumn("hour", F.floor(F.unix_seconds("at") / 3600))

    hours = steps.groupBy("author_id", "hour").agg(F.sum("known").alias("known"), F.sum("bullying").alias("bullying"))
    past = Window.partitionBy("author_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("author_id", "hour", *[F.coalesce(F.sum(c).over(past), nothing).alias(f"{c}_before") for c in ("known", "bullying")])
    within = Window.partitionBy("author_id", "hour").orderBy("at", "told").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select("*", *[F.sum(c).over(within).alias(f"{c}_within") for c in ("known", "bullying")])
    return running.where("not told").join(hours, ["author_id", "hour"]).select(
        "author_id",
        "comment_id",
        F.col("at").alias("posted_at"),
        (F.col("known_before") + F.col("known_within") - F.col("earlier").isNotNull().cast("int")).alias("n_known"),
        (F.col("bullying_before") + F.col("bullying_within") - F.coalesce("earlier", F.lit(0))).alias("n_known_bullying"),
    )


def author_record_at_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tagged comment with its author's other comments, and the bullying ones, known when it was posted.

    The record uses only decisions exported before the comment was posted, so a model can
    learn from it without hindsight.  Every row of the export with a usable tag is kept.
    """
    label = cast_label("tagging")
    rows = export_table(spark, data_dir).select(*KEY, "export_file", "exported_at", label.alias("label"))
    decisions = rows.where(F.col("label").isin(*CLASSES))
    records = stored(known_records(decisions))
    return decisions.join(records, list(KEY), "left").select(
        "comment_id",
        "export_file",
        "label",
        "n_known",
        "n_known_bullying",
        F.try_divide(F.col("n_known_bullying").cast("double"), F.col("n_known").cast("double")).alias("known_share"),
    )


# The same records by comparing each decision with all others of its author.
AUTHOR_RECORD_AT_POSTING_SQL = f"""WITH d AS MATERIALIZED (
  SELECT * FROM (SELECT row_number() OVER () AS rid, comment_id, export_file, author_id, posted_at, exported_at,
                        {sql_parts.label_sql("tagging")} AS label FROM tagged_comments) WHERE label IN (0, 1)),
known AS (
  SELECT q.rid, k.comment_id, last(k.label ORDER BY k.exported_at, k.label) AS label
  FROM d q JOIN d k ON k.author_id = q.author_id AND k.comment_id <> q.comment_id AND k.exported_at < q.posted_at
  GROUP BY q.rid, k.comment_id),
record AS (SELECT rid, count(*) AS n, count(*) FILTER (WHERE label = 1) AS bullying FROM known GROUP BY rid)
SELECT d.comment_id, d.export_file, d.label,
       CASE WHEN author_id IS NOT NULL AND posted_at IS NOT NULL THEN coalesce(r.n, 0) END AS n_known,
       CASE WHEN author_id IS NOT NULL AND posted_at IS NOT NULL THEN coalesce(r.bullying, 0) END AS n_known_bullying,
       r.bullying::DOUBLE / r.n AS known_share
FROM d LEFT JOIN record r USING (rid)"""
