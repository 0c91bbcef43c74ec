"""Signed hashed counts of words and word pairs: text features without a vocabulary.

Every word, and every two neighbouring words, has a fixed place and sign that its hash
decides.  Terms that meet in a place cancel out on average, since their signs differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASHED_WIDTH = 1 << 18
#: How MLlib stores a sparse vector.
SPARSE = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def ngram_hashes(tokens: Column) -> Column:
    """Hashes of all tokens and of all pairs of neighbours, repeats included."""
    n = F.size(tokens)
    words = F.transform(tokens, lambda t: F.xxhash64(t))
    pairs = F.zip_with(F.slice(tokens, 1, n - 1), F.slice(tokens, 2, n - 1), lambda a, b: F.xxhash64(a, b))
    return F.when(n > 1, F.concat(words, pairs)).otherwise(words)


def sum_by_place(hashes: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and summed signs of all lists, and where each list's part begins and ends."""
    codes = hashes.flatten().to_numpy()
    sizes = np.diff(hashes.offsets.to_numpy())
    keys = np.repeat(np.arange(len(sizes)), sizes) * width + codes % width
    found, which = np.unique(keys, return_inverse=True)
    sums = np.bincount(which, np.where(codes < 0, -1.0, 1.0), len(found))
    found, sums = found[sums != 0], sums[sums != 0]
    return found % width, sums, np.searchsorted(found, np.arange(len(sizes) + 1) * width)


def write_hashed_ngrams(rows: DataFrame, path: str, tokens_col: str = "tokens", width: int = HASHED_WIDTH) -> DataFrame:
    """Write ``rows`` to ``path`` with the vector ``hashed`` in place of their tokens, and read them again.

    Models pass over the vectors many times.  Parquet holds a vector as its parts, which
    are what is written; reading them as vectors needs no conversion by row.
    """
    others = [c for c in rows.columns if c != tokens_col]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, sums, ends = sum_by_place(batch.column(0), width)
            n, ends = batch.num_rows, pa.array(ends, pa.int32())
            parts = {
                "type": pa.array(np.zeros(n), pa.int8()),
                "size": pa.array(np.full(n, width), pa.int32()),
                "indices": pa.ListArray.from_arrays(ends, pa.array(places, pa.int32())),
                "values": pa.ListArray.from_arrays(ends, pa.array(sums, pa.float64())),
            }
            vectors = pa.StructArray.from_arrays(list(parts.values()), list(parts))
            yield pa.RecordBatch.from_arrays([vectors, *batch.columns[1:]], ["hashed", *others])

    schema = T.StructType([T.StructField("hashed", T.DataType.fromDDL(SPARSE)), *[rows.schema[c] for c in others]])
    rows.select(ngram_hashes(F.col(tokens_col)), *others).mapInArrow(add_up, schema).write.parquet(path)
    vectors = T.StructType([T.StructField("hashed", VectorUDT()), *[rows.schema[c] for c in others]])
    return rows.sparkSession.read.schema(vectors).parquet(path)
