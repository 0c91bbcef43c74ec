"""Export validation: tag values, verbatim repeats, contradicting tags, per-file audit.

These run before training so that bad files and bad rows are found, counted
and set aside rather than silently skewing a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsift.functions.labels import CLASSES, cast_label, is_trainable

# Rows of an export equal in these columns are copies of one another.
ROW_KEY = ("comment_id", "export_file")


def tag_values(export: DataFrame, tag_col: str = "tagging") -> DataFrame:
    """Each distinct raw tag (null included), its row count and the label it casts to.

    The cast runs after the aggregation, once per distinct value.
    """
    counts = export.groupBy(tag_col).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(tag_col, "n_rows", cast_label(tag_col).alias("label"))


def duplicate_rows(export: DataFrame, key: tuple[str, ...] = ROW_KEY) -> DataFrame:
    """Rows that occur more than once verbatim, with their number of copies.

    Export rows equal in (comment_id, export_file) are copies of each other,
    so grouping by that key finds verbatim repeats while shuffling only the
    key, never the comment text.
    """
    copies = export.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1).select("comment_id", "export_file", "copies")


def conflicting_labels(export: DataFrame) -> DataFrame:
    """Comments that carry both label 0 and label 1 across their exported rows."""
    label = cast_label("tagging")
    tagged = export.select("comment_id", "exported_at", label.alias("label")).where(
        F.col("label").isin(*CLASSES)
    )
    per_comment = tagged.groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 0).alias("n_label_0"),
        F.count_if(F.col("label") == 1).alias("n_label_1"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
    )
    return per_comment.where((F.col("n_label_0") > 0) & (F.col("n_label_1") > 0))


def current_labels(export: DataFrame) -> DataFrame:
    """The last decision on each comment over all exports, and how often it changed.

    Rows with a usable tag are decisions, with or without text, in the order of
    ``exported_at``; at the same time label 0 comes first.  Copies of a row follow
    each other in that order, so they change nothing.
    """
    decisions = export.select("comment_id", "exported_at", cast_label("tagging").alias("label")).where(
        F.col("label").isin(*CLASSES)
    )
    before = F.lag("label").over(Window.partitionBy("comment_id").orderBy("exported_at", "label"))
    moment = F.struct("exported_at", "label")
    merged = decisions.withColumn("changed", F.coalesce(before != F.col("label"), F.lit(False))).groupBy("comment_id").agg(
        F.max(moment).alias("last"), F.min(moment).alias("first"), F.count_if("changed").alias("n_changes")
    )
    return merged.select(
        "comment_id",
        F.col("last.label").alias("label"),
        F.col("last.exported_at").alias("decided_at"),
        F.col("first.label").alias("first_label"),
        "n_changes",
    )


def export_file_audit(export: DataFrame) -> DataFrame:
    """Per export file: rows, verbatim repeats, rows without text, unusable tags, usable and bullying rows.

    Each row is reduced to small flags first; rows are then collapsed per
    (export_file, comment_id) -- copies within a file share that key -- and
    summed per file, so both shuffles carry a few numbers per row.
    """
    label = cast_label("tagging")
    no_text = F.col("comments").isNull()
    valid = is_trainable("comments", label)
    flags = export.select(
        "export_file",
        "comment_id",
        "exported_at",
        no_text.cast("int").alias("no_text"),
        (~no_text & ~valid).cast("int").alias("bad_label"),
        valid.cast("int").alias("valid"),
        (valid & (label == 1)).cast("int").alias("bullying"),
    )
    per_row = flags.groupBy("export_file", "comment_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("no_text").alias("no_text"),
        F.sum("bad_label").alias("bad_label"),
        F.sum("valid").alias("valid"),
        F.sum("bullying").alias("bullying"),
        F.min("exported_at").alias("exported_at"),
    )
    return per_row.groupBy("export_file").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.sum("no_text").cast("bigint").alias("n_no_text"),
        F.sum("bad_label").cast("bigint").alias("n_bad_label"),
        F.sum("valid").cast("bigint").alias("n_valid"),
        F.sum("bullying").cast("bigint").alias("n_bullying"),
        F.min("exported_at").alias("first_export"),
    )
