"""Bullying shares and author numbers for every combination of platform, audience and month."""

from __future__ import annotations

import uuid
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.time import utc_month_start
from tagsift.plans import sql_parts
from tagsift.sources.export import labelled_rows
from tagsift.sources.storage import shared_path
from tagsift.sources.tables import CHANNELS, TAGGED_COMMENTS, read_table

DIMENSIONS = ("platform", "audience", "month")
#: 2**13 registers in each author sketch: a standard error of about 1.2 %.
SKETCH_BITS = 13


def finest_cells(labelled: DataFrame, channels: DataFrame) -> DataFrame:
    """Counts and an author sketch for each platform, audience and month.

    Comments are counted by channel first, so a channel's details meet a few rows of it.
    """
    month = utc_month_start(F.col("posted_at"), labelled.sparkSession).cast("date")
    per_channel = labelled.groupBy("channel_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.col("label") == 1).alias("n_bullying"),
        F.hll_sketch_agg("author_id", F.lit(SKETCH_BITS)).alias("authors"),
    )
    known = per_channel.join(channels.select("channel_id", "platform", "audience"), "channel_id", "left")
    return merge_cells(known)


def merge_cells(cells: DataFrame) -> DataFrame:
    """One row for each combination of the dimensions; cells of several exports can be merged so."""
    return cells.groupBy(*DIMENSIONS).agg(
        F.sum("n_labelled").alias("n_labelled"),
        F.sum("n_bullying").alias("n_bullying"),
        F.hll_union_agg("authors").alias("authors"),
    )


def roll_up(cells: DataFrame) -> DataFrame:
    """The cells summed up over every subset of the dimensions, subtotals and grand total included.

    Dimensions outside a row's subset are null; ``grouped_by`` names those inside, which
    tells them from unknown values.
    """
    subsets = [s for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)]
    views = F.array(
        *[
            F.struct(
                F.lit(",".join(subset)).alias("grouped_by"),
                *[(F.col(d) if d in subset else F.lit(None).cast(cells.schema[d].dataType)).alias(d) for d in DIMENSIONS],
            )
            for subset in subsets
        ]
    )
    spread = cells.select(F.explode(views).alias("view"), "n_labelled", "n_bullying", "authors")
    summed = spread.select("view.*", "n_labelled", "n_bullying", "authors").groupBy("grouped_by", *DIMENSIONS).agg(
        F.sum("n_labelled").alias("n_labelled"),
        F.sum("n_bullying").alias("n_bullying"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("n_authors"),
    )
    share = (F.col("n_bullying") / F.col("n_labelled")).alias("bullying_share")
    return summed.select("grouped_by", *DIMENSIONS, "n_labelled", "n_bullying", share, "n_authors")


def toxicity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullying share and number of authors by platform, audience and month, with all subtotals.

    The finest cells are written below the shared folder with their author sketches, so
    later exports can be merged into them without reading earlier comments again.
    """
    keep = ("channel_id", "author_id", "posted_at")
    labelled = labelled_rows(read_table(spark, data_dir, TAGGED_COMMENTS), keep=keep).drop("text")
    path = shared_path(spark, "toxicity-cells", uuid.uuid4().hex)
    finest_cells(labelled, read_table(spark, data_dir, CHANNELS)).write.parquet(path)
    return roll_up(spark.read.parquet(path))


# The same cube from grouping sets, with exact numbers of authors.
TOXICITY_CUBE_SQL = f"""WITH lab AS ({sql_parts.labelled_comments_sql("channel_id, author_id, posted_at")}),
cells AS (
  SELECT platform, audience, date_trunc('month', timezone('UTC', posted_at))::DATE AS month, label, author_id
  FROM lab LEFT JOIN channels USING (channel_id))
SELECT concat_ws(',', CASE WHEN grouping(platform) = 0 THEN 'platform' END,
                 CASE WHEN grouping(audience) = 0 THEN 'audience' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
       platform, audience, month, count(*) AS n_labelled, count(*) FILTER (WHERE label = 1) AS n_bullying,
       count(*) FILTER (WHERE label = 1) / count(*) AS bullying_share,
       count(DISTINCT author_id)::DOUBLE AS n_authors
FROM cells GROUP BY CUBE (platform, audience, month)"""
