"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept, and the table folder; all but the last return documents
with their original columns.  ``run`` writes every step's result as Parquet below
the session's shared folder and reads it again for the next one, so a lost
executor never sets the work back by more than a step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.llm import line_quality, packing, quality_model, repeats, similar
from tagsift.llm.queries import byte_tokenizer
from tagsift.sources.storage import shared_path
from tagsift.sources.tables import DOCUMENTS, LABELS, read_table

#: Documents with a lower probability of good quality are left out.
MIN_QUALITY = 0.3
#: Repeated strings of so many bytes are removed: 99 in 100 passages of 51 words are as long.
MIN_REPEATED_BYTES = 250


def with_text(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The documents' columns, with another text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return docs.select(*((new[c] if c in new else F.col("row")[c]).alias(c) for c in columns))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Documents as struct ``row``, with the key by which operators name their rows."""
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    return docs.select(key.alias("row_key"), F.struct("*").alias("row"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject poor documents; remove lines that too many texts of a source share."""
    kept = line_quality.judge_documents(docs).where("kept")
    return with_text(kept, docs.columns, "clean_text")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that look like those labelled as poor."""
    scored = quality_model.score_documents(docs, read_table(spark, data_dir, LABELS))
    return scored.where(F.col("score") >= MIN_QUALITY).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of copies and near copies."""
    first = similar.similar_documents(docs).where("first").select("row_key").distinct()
    return with_row_key(docs).join(first, "row_key").dropDuplicates(["row_key"]).select("row.*")


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of more than about 50 words that occur more than once from the texts."""
    cleaned = repeats.remove_repeats(
        docs, min_bytes=MIN_REPEATED_BYTES, whole_characters=True, keep_columns=True
    )
    return with_text(cleaned, docs.columns, "kept")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, byte_tokenizer())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("similar_documents", keep_one_of_similar),
    ("repeated_strings", remove_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of a table folder; returns the packed pieces."""
    docs, folder = read_table(spark, data_dir, DOCUMENTS), shared_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
