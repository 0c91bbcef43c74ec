"""Corpus jobs over a table folder: whole tables in, one row per document or piece out.

Each job runs an operator of this package with production settings and sums up
its results in digests, by which runs can be compared.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsift.llm import bpe, language, lattice, line_quality, packing, quality_model, repeats, similar, token_files
from tagsift.sources.storage import shared_path
from tagsift.sources.tables import DOCUMENTS, LABELS, read_table


def byte_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return packing.pack_documents(docs, byte_tokenizer()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return bpe.encode_texts(docs, byte_tokenizer(), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files below the shared folder; positions and checksums read back."""
    path = shared_path(spark, "token-files", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, DOCUMENTS)
    token_files.write_token_files(docs, path, byte_tokenizer(), end_id=2)
    rows = token_files.document_positions(spark, path).select("doc_id", "start", "n_tokens", "ids")
    return token_files.token_checksums(rows)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return line_quality.judge_documents(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, LABELS).where(~held_out)
    scored = quality_model.score_documents(read_table(spark, data_dir, DOCUMENTS), labels)
    return scored.select("row.doc_id", "score").select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from nine tenths of them."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 10 == 0, F.lit(False))
    return lattice.score_texts(docs, ~held_out, byte_tokenizer()).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document; links are word 5-gram similarities from 0.8."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return similar.similar_documents(docs).select("doc_id", "class_id", "n_links")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return repeats.remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the texts of three quarters of them."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
