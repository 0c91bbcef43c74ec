"""Labelled comment exports: CSV in and out, and the training projection.

Moderators deliver exports as CSV files with a header.  ``read_csv_export``
reads them by header name with every column as text, in multi-line mode so a
quoted comment that holds line breaks, commas or doubled quotes stays one
record.  Multi-line CSV files cannot be split inside a file, so large exports
should arrive as many files; each file is then one task.

``labelled_rows`` is the projection every training job starts from: text,
integer label and a validity flag, keeping the row's identity columns so
results can be traced back to the export.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.functions.labels import cast_label, invalid_reason, is_trainable

# The export's columns in file order.
EXPORT_COLUMNS = (
    "comment_id",
    "channel_id",
    "author_id",
    "posted_at",
    "comments",
    "tagging",
    "lang",
    "export_file",
    "exported_at",
)

# Reader options that keep quoted multi-line comments whole and keep white space.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "nullValue": "\u0000",  # a field without quotes and text is null, a quoted empty one is not
}

# Writer options that quote where needed, double embedded quotes and keep white
# space, so the reader above gets every field back unchanged.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an export as CSV part files with a header row."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def as_text(export: DataFrame) -> DataFrame:
    """The export with every column as text, as its CSV files deliver it."""
    return export.select(*[F.col(c).cast("string").alias(c) for c in export.columns])


def file_headers(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Each CSV file's ``file`` path and ``header``, the fields of its first record.

    One job reads all files.  A session of its own gives each file a task to itself,
    which ends after the first lines, so the files' size doesn't matter.
    """
    single = spark.newSession()
    single.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 50))
    single.conf.set("spark.sql.files.openCostInBytes", str(1 << 50))
    single.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")

    def first_record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: list[str] = []

        def lines() -> Iterator[str]:
            for batch in batches:
                files.append(unquote(batch.column(0)[0].as_py()))
                yield from (f"{line}\n" for line in batch.column(1).to_pylist())

        header = next((fields for fields in csv.reader(lines(), delimiter=sep) if fields), None)
        if header is not None:
            yield pa.RecordBatch.from_pydict({"file": files[:1], "header": [header]})

    lines = single.read.text(path).select("_metadata.file_path", "value")
    return lines.mapInArrow(first_record, "file string, header array<string>")


def read_csv_export(
    spark: SparkSession, path: str, columns: tuple[str, ...] | None = EXPORT_COLUMNS, **options: str
) -> DataFrame:
    """Read CSV export files by header name, every column as a string.

    Files may differ in their header: those with the same one are read
    together, and columns are matched by name.  No schema is inferred.

    With ``columns`` (the export's columns by
    default) the result has exactly those columns in that order: one the
    header lacks comes back null, and header columns not listed are
    dropped.  Pass ``columns=None`` to keep the header as it is.
    """
    opts = dict(CSV_READ_OPTIONS)
    opts.update(options)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for row in file_headers(spark, path, opts.get("sep", ",")).collect():
        by_header.setdefault(tuple(row["header"]), []).append(row["file"])
    if not by_header:  # files without a single line, or none
        by_header[()] = [path]
    parts = [spark.read.options(**opts).csv(files) for files in by_header.values()]
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if columns is None:
        return raw
    present = set(raw.columns)
    return raw.select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    )


def labelled_rows(
    export: DataFrame,
    keep: tuple[str, ...] = ("comment_id", "export_file"),
    text_col: str = "comments",
    tag_col: str = "tagging",
) -> DataFrame:
    """Rows that can train a model: non-null text and a label of 0 or 1.

    Output columns: ``keep`` + ``text`` + ``label``.  Repeated rows are kept,
    each counting once per occurrence.
    """
    projected = export.select(
        *keep,
        F.col(text_col).alias("text"),
        cast_label(tag_col).alias("label"),
    )
    return projected.where(is_trainable("text", "label"))


def load_labelled_comments(export: DataFrame) -> DataFrame:
    """Every export row projected to text and integer label, with a validity flag.

    ``valid`` is true for rows that can train a model; ``reason`` says why the
    others cannot ("no_text" or "bad_label").
    """
    label = cast_label("tagging")
    return export.select(
        "comment_id",
        "export_file",
        "comments",
        label.alias("label"),
        is_trainable("comments", label).alias("valid"),
        invalid_reason("comments", label).alias("reason"),
    )


def quarantine(export: DataFrame) -> DataFrame:
    """Export rows that cannot train a model, unchanged, plus their ``reason``."""
    label = cast_label("tagging")
    return export.where(~is_trainable("comments", label)).withColumn(
        "reason", invalid_reason("comments", label)
    )


def split_valid_and_quarantined(
    export: DataFrame, clean_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> None:
    """Write clean ``(comments, label)`` rows and quarantined rows to separate tables."""
    loaded = load_labelled_comments(export)
    loaded.where("valid").select("comment_id", "export_file", "comments", "label").write.mode(
        mode
    ).parquet(clean_path)
    quarantine(export).write.mode(mode).parquet(quarantine_path)
