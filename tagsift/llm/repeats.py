"""Removal of long byte strings that occur more than once in a corpus.

The corpus is parsed into phrases.  A rolling hash of 8 bytes triggers the
cuts: every window of ``min_bytes`` belongs to the lowest hash among its first
``REACH`` places, so equal windows are cut alike wherever they stand.  A phrase
takes the windows of one trigger.

Suffixes of the corpus are then put in order by two ranks, as in a suffix array
built from a prefix-free parse: what follows the trigger (the parse), and the
phrase itself (the dictionary).  Ranks are hashes, because only suffixes that
agree in their first ``min_bytes`` bytes need to be neighbours:

* what follows a trigger occurs once: no window of the phrase is repeated;
* the whole phrase occurs again in the same place: all its windows are;
* only what follows occurs again: the windows of these phrases, and of one
  example of each repeated phrase beside them, are ranked one by one.

Highly repetitive text thus costs a row per phrase, not one per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.llm.hashing import SubstringHashes
from tagsift.sources.storage import stored

REACH = 128
TRIGGER_BYTES = 8
BATCH_BYTES = 2 << 20


def lowest_in_reach(values: np.ndarray) -> np.ndarray:
    """For each place, the lowest value among it and the next ``REACH - 1`` places."""
    step = 1
    while step < REACH:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def parse(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """Phrases of texts of at least ``min_bytes``: text, first and last window, and both ranks."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    hashes = SubstringHashes(data)
    places = np.arange(len(data) - TRIGGER_BYTES + 1)
    order = hashes(places, places + TRIGGER_BYTES) >> np.uint64(32) << np.uint64(32)
    lowest = lowest_in_reach(order | places.astype(np.uint64))

    windows = np.concatenate([np.arange(e - n, e - min_bytes + 1) for e, n in zip(ends, sizes)])
    triggers = (lowest[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.r_[True, (np.diff(triggers) != 0) | (np.diff(windows) != 1)]
    first, last, trigger = windows[new], windows[np.r_[new[1:], True]], triggers[new]
    owner = np.searchsorted(ends, first, side="right")
    start = (ends - sizes)[owner]
    follows = hashes(trigger, trigger + min_bytes - REACH + 1)
    whole = hashes(first, last + min_bytes)
    return owner, first - start, last - start, follows.view(np.int64), whole.view(np.int64)


def slices(batch: pa.RecordBatch, text_column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a batch of about ``BATCH_BYTES`` of text each, with the texts' bytes."""
    sizes = pc.binary_length(batch.column(text_column)).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES)) + 1
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
        if b > a:
            part = batch.slice(a, b - a)
            yield part, [t.as_buffer().to_pybytes() for t in part.column(text_column)]


def repeated_phrases(texts: DataFrame, min_bytes: int) -> DataFrame:
    """row_key, first, last, whole, single: phrases with windows that are or may be repeated.

    ``whole``: all windows are repeated.  ``single``: windows must be ranked one by one.
    """

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data in slices(batch, 1):
                owner, first, last, follows, whole = parse(data, min_bytes)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(owner)),
                        pa.array(first, pa.int32()),
                        pa.array(last, pa.int32()),
                        pa.array(follows),
                        pa.array(whole),
                    ],
                    ["row_key", "first", "last", "follows", "phrase"],
                )

    long = texts.where(F.octet_length("text") >= min_bytes).select("row_key", "text")
    found = long.mapInArrow(phrases, "row_key long, first int, last int, follows long, phrase long")
    again = stored(found.groupBy("follows").agg(F.count("*").alias("n")).where("n > 1").select("follows"))
    met = stored(found.join(again, "follows"))

    ranked = met.groupBy("follows", "phrase").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "first")).alias("example")
    )
    mixed = ranked.groupBy("follows").agg((F.count("*") > 1).alias("mixed"))
    return (
        met.join(stored(ranked.join(mixed, "follows")), ["follows", "phrase"])
        .select(
            "row_key",
            "first",
            "last",
            (F.col("n") > 1).alias("whole"),
            (F.col("mixed") & (F.struct("row_key", "first") == F.col("example"))).alias("single"),
        )
        .where("whole or single")
    )


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 400,
    whole_characters: bool = False,
    keep_columns: bool = False,
) -> DataFrame:
    """Each document without the bytes of strings of ``min_bytes`` that start anywhere else too.

    Columns: the id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept,
    the remaining bytes.  Cuts may fall inside a character; with
    ``whole_characters``, ``kept`` is a string without the rests of such
    characters.  With ``keep_columns``, the input row comes as struct ``row`` in
    place of the id.  Texts are compared as UTF-8; strings never cross
    documents; both places of a repeated string lose it.

    Null texts count as empty; null ids and repeated rows are documents like
    others, so repeated rows lose all their long strings; an empty table gives no
    rows; other columns are ignored.
    """
    others = [docs[c] for c in docs.columns if c != text_col] if keep_columns else []
    texts = docs.select(
        docs[id_col].alias("id"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
        F.struct(*others).alias("row") if others else docs[id_col].alias("row"),
    ).withColumn("row_key", F.xxhash64("id", "text")).drop("id")
    phrases = stored(repeated_phrases(texts, min_bytes))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(batch.column(2)[row].as_buffer(), np.uint8)
                places = np.concatenate(
                    [np.arange(p["first"], p["last"] + 1) for p in batch.column(3)[row].as_py()]
                )
                hashes = SubstringHashes(data)(places, places + min_bytes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.array(np.full(len(places), batch.column(1)[row].as_py())),
                        pa.array(places, pa.int32()),
                    ],
                    ["window", "row_key", "place"],
                )

    span = F.struct("first", "last")
    single = phrases.where("single").groupBy("row_key").agg(F.collect_set(span).alias("phrases"))
    ranked = (
        texts.join(single, "row_key")  # all columns, so that the texts are dealt out only once
        .select("row", "row_key", "text", "phrases")
        .mapInArrow(windows, "window long, row_key long, place int")
    )
    again = stored(ranked.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"))
    by_window = ranked.join(again, "window").select(
        "row_key", F.col("place").alias("first"), F.col("place").alias("last")
    )
    whole = phrases.where("whole").select("row_key", "first", "last")
    removed = whole.unionByName(by_window).groupBy("row_key").agg(F.collect_set(span).alias("removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data in slices(batch, 2):
                out = []
                for text, spans in zip(data, part.column(3)):
                    if not spans.is_valid:
                        out.append((len(text), 0, 0, text))
                        continue
                    fields = spans.values
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, fields.field("first").to_numpy(), 1)
                    np.add.at(change, fields.field("last").to_numpy() + min_bytes, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    out.append((len(text), int(gone.sum()), runs, kept))
                sizes, lost, runs, kept = zip(*out)
                if whole_characters:
                    kept = [k.decode("utf-8", "ignore") for k in kept]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        *(pa.array(c, pa.int64()) for c in (sizes, lost, runs)),
                        pa.array(kept, pa.string() if whole_characters else pa.binary()),
                    ],
                    schema.names,
                )

    schema = T.StructType(
        [
            T.StructField("row" if others else id_col, texts.schema["row"].dataType),
            *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
            T.StructField("kept", T.StringType() if whole_characters else T.BinaryType()),
        ]
    )
    rows = texts.join(removed, "row_key", "left").select("row", "row_key", "text", "removed")
    return rows.mapInArrow(cut, schema)
