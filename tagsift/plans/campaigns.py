"""Groups of accounts that spread the same copied texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.text import tokenize
from tagsift.operators.components import connected_components
from tagsift.operators.layout import persist
from tagsift.plans import sql_parts
from tagsift.sources.tables import COMMENT_STREAM, TAGGED_COMMENTS, read_table

#: A shorter text may be the same by chance.
MIN_TOKENS = 5
MIN_COMMENTS = 3
#: Groups over which the comments of one text are dealt out when they meet its row.
SALTS = 32


def text_uses(comments: DataFrame, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """author_id, comment_id and a digest of the text, once each; case and white space don't matter."""
    words = F.filter(tokenize("comments"), lambda t: t != "")
    known = comments.where("author_id is not null and comments is not null").select(
        "author_id", "comment_id", words.alias("words")
    )
    digest = F.unhex(F.sha2(F.array_join("words", " "), 256)).alias("text")
    return known.where(F.size("words") >= min_tokens).select("author_id", "comment_id", digest).distinct()


def copied_text_groups(uses: DataFrame, min_comments: int = MIN_COMMENTS) -> DataFrame:
    """Authors who used copied texts, with the group that shared texts connect them to.

    All authors of a text are linked to its first author, so a much copied text adds one
    link for each author and no pairs.
    """
    texts = uses.groupBy("text").agg(F.count_distinct("comment_id").alias("n"), F.min("author_id").alias("first"))
    copied = texts.where(F.col("n") >= min_comments).select(
        "text", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    salt = F.pmod(F.xxhash64("comment_id"), F.lit(SALTS)).cast("int")
    copies = persist(uses.withColumn("salt", salt).join(copied, ["text", "salt"]).drop("salt"))
    links = copies.where("author_id != first").select(F.col("author_id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("author_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_authors"))
    authors = copies.groupBy("author_id").agg(
        F.count_distinct("text").alias("n_texts"), F.count_distinct("comment_id").alias("n_comments")
    )
    return authors.join(groups.join(sizes, "group_id"), "author_id", "left").select(
        "author_id",
        F.coalesce("group_id", "author_id").alias("group_id"),
        F.coalesce("group_authors", F.lit(1)).cast("long").alias("group_authors"),
        "n_texts",
        "n_comments",
    )


def copy_paste_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that spread the same copied texts, over tagged and new comments alike."""
    columns = ["author_id", "comment_id", "comments"]
    tagged, new = (read_table(spark, data_dir, t).select(*columns) for t in (TAGGED_COMMENTS, COMMENT_STREAM))
    return copied_text_groups(text_uses(tagged.unionByName(new)))


# The same groups by following shared texts from author to author.
COPY_PASTE_CAMPAIGNS_SQL = f"""WITH RECURSIVE uses AS MATERIALIZED (
  SELECT DISTINCT author_id, comment_id, array_to_string(words, ' ') AS text
  FROM (SELECT author_id, comment_id, list_filter({sql_parts.tokens_sql('comments')}, lambda w: w <> '') AS words
        FROM (SELECT author_id, comment_id, comments FROM tagged_comments
              UNION ALL SELECT author_id, comment_id, comments FROM comment_stream)
        WHERE author_id IS NOT NULL AND comments IS NOT NULL)
  WHERE len(words) >= {MIN_TOKENS}),
copies AS MATERIALIZED (
  SELECT * FROM uses WHERE text IN (SELECT text FROM uses GROUP BY text HAVING count(DISTINCT comment_id) >= {MIN_COMMENTS})),
hubs AS MATERIALIZED (SELECT text, min(author_id) AS hub FROM copies GROUP BY text),
links AS MATERIALIZED (
  SELECT DISTINCT author_id AS a, hub AS b FROM copies JOIN hubs USING (text)
  UNION SELECT DISTINCT hub, author_id FROM copies JOIN hubs USING (text)),
reached(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
groups AS (SELECT a AS author_id, min(b) AS group_id, count(*) AS group_authors FROM reached GROUP BY a)
SELECT author_id, any_value(group_id) AS group_id, any_value(group_authors) AS group_authors,
       count(DISTINCT text) AS n_texts, count(DISTINCT comment_id) AS n_comments
FROM copies JOIN groups USING (author_id) GROUP BY author_id"""
