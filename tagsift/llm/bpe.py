"""Byte-pair encoding and decoding of whole texts in numpy.

The merge table of a public byte-level tokenizer is kept as sorted pair keys.
The new words of many texts lie in one flat array of symbols; in each round a
binary search gives every neighbouring pair its rank, and each word merges its
lowest-ranked pair everywhere it occurs.  Words without a known pair are done.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.llm.tokens import WordMemo, byte_alphabet

#: The pieces within which byte-level vocabularies of this family merge symbols.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NO_PAIR = np.iinfo(np.int64).max


class ByteBPE(WordMemo):
    """Encoder and decoder read from a byte-level tokenizer's JSON file."""

    def __init__(self, path: str, limit: int = 800_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        byte_of = {character: byte for byte, character in byte_alphabet().items()}

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right = (np.array([vocab[m[side]] for m in merges], np.int64) for side in (0, 1))
        keys = left << 32 | right
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.symbol_of_byte = np.empty(256, np.int64)
        for character, byte in byte_of.items():
            self.symbol_of_byte[byte] = vocab[character]

        self.added = added
        self.added_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")"
        ) if added else None
        texts = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, k in vocab.items():
            texts[k] = bytes(byte_of[c] for c in token) if token not in added else token.encode()
        for token, k in added.items():
            texts[k] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.token_ends = np.cumsum([len(text) for text in texts])
        self.token_sizes = np.array([len(text) for text in texts], np.int64)
        super().__init__(self._encode_many, lambda text: self._encode_many([text])[0], limit)

    def merge_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Symbol ids of each word after all merges."""
        sizes = np.array([len(word) for word in words], np.int64)
        symbols = self.symbol_of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_owner = [], []
        while len(symbols):
            ranks = np.full(len(symbols), NO_PAIR)
            inside = np.flatnonzero(owner[1:] == owner[:-1])
            keys = symbols[inside] << 32 | symbols[inside + 1]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            known = self.pair_keys[at] == keys
            ranks[inside[known]] = self.pair_ranks[at[known]]

            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.r_[first, len(owner)]))
            finished = lowest == NO_PAIR
            done_symbols.append(symbols[finished])
            done_owner.append(owner[finished])

            hit = ranks == lowest
            hit &= ~finished
            places = np.flatnonzero(hit)
            # Pairs of one symbol with itself overlap in a run: every other one merges, from the left.
            run_start = np.r_[True, np.diff(places) > 1][: len(places)]
            run_first = np.maximum.accumulate(np.where(run_start, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run_first) % 2 == 0]
            symbols[places] = self.merged[ranks[places]]
            keep = ~finished
            keep[places + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        if not words:
            return []
        owner = np.concatenate(done_owner) if done_owner else np.empty(0, np.int64)
        symbols = np.concatenate(done_symbols) if done_symbols else owner
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(words)))
        return np.split(symbols[order].astype("<u4"), ends[:-1])

    def _encode_many(self, texts: list[str]) -> list[bytes]:
        plan: list[list[bytes | int]] = []
        for text in texts:
            parts = self.added_split.split(text) if self.added_split else [text]
            plan.append(
                [
                    piece
                    for part in parts
                    for piece in (
                        [self.added[part]]
                        if part in self.added
                        else [p.encode() for p in PIECES.findall(part)]
                    )
                ]
            )
        words = list({piece for pieces in plan for piece in pieces if isinstance(piece, bytes)})
        ids = {w: merged.tobytes() for w, merged in zip(words, self.merge_words(words))}
        return [
            b"".join(
                ids[p] if isinstance(p, bytes) else np.array([p], "<u4").tobytes() for p in pieces
            )
            for pieces in plan
        ]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """The text of each sequence of ids; bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        sizes = self.token_sizes[ids]
        ends = np.cumsum(sizes)
        source = np.repeat(self.token_ends[ids] - ends, sizes) + np.arange(ends[-1] if len(ends) else 0)
        flat = self.token_bytes[source].tobytes()
        cuts = np.r_[0, ends][np.cumsum([0] + [len(e) // 4 for e in encoded])]
        return [flat[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBPE:
    """This Python worker's encoder; its memo serves all tasks that the worker runs."""
    return ByteBPE(path)


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    decode: bool = False,
    rows_at_once: int = 512,
) -> DataFrame:
    """Token ids of every text: id, n_tokens, ids and, with ``decode``, the text decoded from them.

    ``ids`` are little-endian unsigned 32-bit integers.  Null texts count as
    empty and have no ids; null ids, repeated rows and empty tables pass
    through; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(at, rows_at_once)
                ids = bpe.encode(part.column(1).to_pylist())
                columns = [
                    part.column(0),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                if decode:
                    columns.append(pa.array(bpe.decode(ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    fields = [
        docs.schema[id_col],
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
    schema = T.StructType(fields + [T.StructField("decoded", T.StringType())] * decode)
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(encode, schema)
