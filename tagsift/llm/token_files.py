"""Token ids of a corpus as Parquet list columns, in document order.

Files hold one row per document.  Ids lie in a dictionary-encoded list column;
document ids, counts and positions are delta-encoded.  Row groups and pages are
kept small and carry page indexes, so a reader can take the counts alone, or
the tokens of a few documents, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.llm.tokens import to_bytes, word_tokenizer

FILE_LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where there is no dictionary
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_at_once: int = 512,
) -> None:
    """Encode every text, close it with ``end_id`` and write all ids in ascending document order.

    Columns: ``doc_id``, ``part`` (the file's place in the order), ``part_start``
    (ids before the document in its part), ``n_tokens`` and ``ids``.  Null texts
    count as empty; null document ids come first; repeated rows are written once
    each; other columns are ignored; an empty table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        part, written, end = TaskContext.get().partitionId(), 0, to_bytes([end_id])
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                rows = batch.slice(at, rows_at_once)
                ids = [i + end for i in tokenizer.encode(rows.column(1).to_pylist())]
                counts = np.array([len(i) // 4 for i in ids], np.int64)
                ends = np.cumsum(counts)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, ends], pa.int32()),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")),
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(written + ends - counts),
                        pa.array(counts),
                        lists,
                    ],
                    schema.names,
                )
                written += int(ends[-1])

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[id_col].dataType),
            T.StructField("part", T.IntegerType()),
            T.StructField("part_start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, schema).write.options(**FILE_LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files; filters on ``doc_id`` skip pages, unused columns aren't read."""
    return spark.read.parquet(path)


def document_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids start among all ids: the columns of the files plus ``start``.

    Only the totals of the parts, one row per file, are summed up in order.
    """
    rows = read_tokens(spark, path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").withColumn("start", F.col("part_start") + F.col("base"))


def token_checksums(rows: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Replace a list column of ids by ``ids_crc32``, the CRC-32 of its little-endian integers."""
    kept = [name for name in rows.columns if name != ids_col]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(kept))
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                batch.columns[: len(kept)] + [pa.array(sums, pa.int64())], [*kept, "ids_crc32"]
            )

    schema = T.StructType([rows.schema[k] for k in kept] + [T.StructField("ids_crc32", T.LongType())])
    return rows.select(*kept, ids_col).mapInArrow(digest, schema)
