"""Language-model scores from a lattice of subwords.

A word can be put together from the pieces of an existing vocabulary in many
ways.  The lattice of a word holds them all; a forward recursion in log space
adds up their probabilities, so a text's score doesn't hang on one
segmentation.  Pieces get their unigram scores from the distinct words of the
training texts, which says most about words that weren't seen.  Words that were
seen are arcs of their own, from the start of the word to its end, with the
word's share in texts of the same language and in all texts.  Arcs through pieces
get the share of words that occur only once, the usual guess at unseen words.

Counting covers all training texts.  For scoring, texts are dealt out in blocks
of bounded size; each block meets the counts of its own words, so no table of
all words is ever held in one place.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.llm.hashing import SubstringHashes
from tagsift.llm.tokens import byte_alphabet, load_tokenizer
from tagsift.sources.storage import shared_path

#: How far a seen word's arc trusts the counts of its own language over those of all texts.
BY_LANGUAGE = 0.95
LN10 = math.log(10)


def log_sum(terms: list[float]) -> float:
    top = max(terms)
    return top + math.log(sum(math.exp(t - top) for t in terms))


def word_log_probability(word: bytes, scores: dict[bytes, float], lengths: list[int] | None = None) -> float:
    """Natural log of the summed probability of all segmentations of a word.

    ``scores`` has the log probability of each piece, and of every single byte;
    ``lengths``, if given, the lengths of its pieces.
    """
    lengths = lengths or sorted({len(piece) for piece in scores})
    word = b" " + word
    forward = [0.0]
    for end in range(1, len(word) + 1):
        arcs = []
        for length in lengths:
            if length > end:
                break
            score = scores.get(word[end - length : end])
            if score is not None:
                arcs.append(forward[end - length] + score)
        forward.append(arcs[0] if len(arcs) == 1 else log_sum(arcs))
    return forward[-1]


class PieceLattice:
    """Log probabilities of many words at once, by the same recursion over words of one length."""

    def __init__(self, scores: dict[bytes, float], longest_word: int = 64):
        self.scores = scores
        self.longest_word = longest_word
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.lengths = sorted({len(piece) for piece in scores})
        for length in self.lengths:
            pieces = [piece for piece in scores if len(piece) == length]
            starts = np.arange(len(pieces)) * length
            hashes = SubstringHashes(np.frombuffer(b"".join(pieces), np.uint8))(starts, starts + length)
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], np.array([scores[p] for p in pieces])[order]

    def same_length(self, words: list[bytes]) -> np.ndarray:
        size = len(words[0]) + 1
        substrings = SubstringHashes(np.frombuffer(b" " + b" ".join(words), np.uint8))
        first = np.arange(len(words)) * size
        forward = np.zeros((size + 1, len(words)))
        for end in range(1, size + 1):
            total = np.full(len(words), -np.inf)
            for length in self.lengths:
                if length > end:
                    break
                hashes, scores = self.by_length[length]
                own = substrings(first + end - length, first + end)
                at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                known = np.flatnonzero(hashes[at] == own)
                arcs = forward[end - length][known] + scores[at[known]]
                total[known] = np.logaddexp(total[known], arcs)
            forward[end] = total
        return forward[size]

    def __call__(self, words: list[bytes]) -> np.ndarray:
        sizes = np.array([len(word) for word in words], np.int64)
        out = np.empty(len(words))
        for size in np.unique(sizes):
            places = np.flatnonzero(sizes == size)
            own = [words[k] for k in places]
            if size > self.longest_word:
                out[places] = [word_log_probability(word, self.scores, self.lengths) for word in own]
            else:
                out[places] = self.same_length(own)
        return out


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """word, lang, n: how often each word occurs in the training texts of a language, or 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for text, lang, train in zip(*(c.to_pylist() for c in batch.columns)):
                own = counts.setdefault(lang, Counter())
                own.update(words_of(text) if train else dict.fromkeys(words_of(text), 0))
            for lang, own in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own.keys(), pa.binary()),
                        pa.array([lang] * len(own), pa.string()),
                        pa.array(own.values(), pa.int64()),
                    ],
                    ["word", "lang", "n"],
                )

    rows = texts.select("text", "lang", "train").mapInArrow(count, "word binary, lang string, n long")
    return rows.groupBy("word", "lang").agg(F.sum("n").alias("n"))


def piece_scores(words: DataFrame, tokenizer_path: str) -> dict[bytes, float]:
    """Log probability of each piece of the vocabulary, from the distinct words' own segmentation.

    One count per piece reaches the driver, at most the size of the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, alphabet = load_tokenizer(tokenizer_path).model, byte_alphabet()
        for batch in batches:
            pieces = Counter(
                token.id
                for word in batch.column(0).to_pylist()
                for token in model.tokenize((b" " + word).decode("latin-1").translate(alphabet))
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(pieces.keys(), pa.int32()), pa.array(pieces.values(), pa.int64())], ["piece", "n"]
            )

    found = words.select("word").mapInArrow(count, "piece int, n long").groupBy("piece").agg(F.sum("n"))
    counts = dict(found.collect())
    byte_of = {character: byte for byte, character in byte_alphabet().items()}
    vocabulary = {
        bytes(byte_of[c] for c in token): k
        for token, k in load_tokenizer(tokenizer_path).get_vocab(with_added_tokens=False).items()
        if all(c in byte_of for c in token)
    }
    total = sum(counts.values()) + 0.1 * len(vocabulary)
    return {piece: math.log((counts.get(k, 0) + 0.1) / total) for piece, k in vocabulary.items()}


def score_texts(
    docs: DataFrame,
    train: Column,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    chars_per_block: int = 40_000_000,
) -> DataFrame:
    """Log10 probability of every text under a model learned from those where ``train`` is true.

    Columns: the id, train, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (a plain unigram model with 0.1 added to
    each count, for comparison) and score.

    Null and empty texts consist of the end alone; null languages form one of
    their own; null ids and repeated rows are scored like others; without
    training texts all words are scored by pieces; an empty table gives no rows;
    other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        docs[id_col].alias("id"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
        F.coalesce(docs[lang_col].cast("string"), F.lit("")).alias("lang"),
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    path = shared_path(spark, "word-counts", uuid.uuid4().hex)
    count_words(texts).write.option("compression", "zstd").parquet(path)
    by_language = spark.read.parquet(path)
    words = by_language.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"),
    )

    size = texts.agg(F.sum(F.length("text")), F.count_if("train")).first()
    n_blocks, n_texts = (size[0] or 0) // chars_per_block + 1, size[1]
    in_language = {r[0]: r[1] for r in by_language.groupBy("lang").agg(F.sum("n")).collect()}
    n_words = sum(in_language.values())
    n_distinct, n_once = words.agg(F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    unseen = (n_once + 1) / (n_words + 2)
    scores = piece_scores(words.where("n > 0"), tokenizer_path)
    n_tokens = n_words + n_texts
    smoothed = n_tokens + 0.1 * (n_distinct + (n_texts > 0) + 1)
    end = (n_texts + 1) / (n_tokens + 2)

    lattice = PieceLattice(scores)

    @F.arrow_udf(T.DoubleType())
    def by_pieces(column: pa.Array) -> pa.Array:
        return pa.array(lattice(column.to_pylist()), pa.float64())

    blocked = texts.withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)).cast("int")
    )

    def distinct_words(rows: pa.Table) -> pa.Table:
        found = set()
        for batch in rows.to_batches(256):
            found.update(word for text in batch.column("text").to_pylist() for word in words_of(text))
        return pa.table(
            {
                "lang": pa.array([rows["lang"][0].as_py()] * len(found), pa.string()),
                "block": pa.array([rows["block"][0].as_py()] * len(found), pa.int32()),
                "word": pa.array(found, pa.binary()),
            }
        )

    needed = blocked.groupBy("lang", "block").applyInArrow(distinct_words, "lang string, block int, word binary")
    known = needed.join(words.withColumn("pieces", by_pieces("word")), "word").select(
        "lang", "block", "word", "n", F.coalesce(F.col("by_lang")[F.col("lang")], F.lit(0)).alias("own"), "pieces"
    )

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        lang = rows["lang"][0].as_py()
        n_own = max(in_language.get(lang, 0), 1)
        n, own, pieces = (counts[c].to_numpy() for c in ("n", "own", "pieces"))
        seen = BY_LANGUAGE * own / n_own + (1 - BY_LANGUAGE) * n / max(n_words, 1)
        with np.errstate(divide="ignore"):
            by_word = np.logaddexp(np.log(seen * (1 - unseen)), pieces + math.log(unseen)) / LN10
        by_word += math.log10(1 - end)
        base = np.log10((n + 0.1) / smoothed)
        place = {}
        for batch in counts.select(["word"]).to_batches(10_000):
            place.update(zip(batch.column(0).to_pylist(), range(len(place), len(n))))
        end_base = math.log10((n_texts + 0.1) / smoothed)
        out = []
        for batch in rows.select(["text"]).to_batches(256):
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                at = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
                out.append(
                    (
                        len(words) + 1,
                        int((n[at] > 0).sum()) + (n_texts > 0),
                        float(base[at].sum()) + end_base,
                        float(by_word[at].sum()) + math.log10(end),
                    )
                )
        tokens, known_tokens, base_score, text_score = zip(*out) if out else ((), (), (), ())
        return pa.table(
            {
                id_col: rows["id"],
                "train": rows["train"],
                "n_tokens": pa.array(tokens, pa.int64()),
                "n_known": pa.array(known_tokens, pa.int64()),
                "train_tokens": pa.array([n_tokens] * len(out), pa.int64()),
                "base_score": pa.array(base_score, pa.float64()),
                "score": pa.array(text_score, pa.float64()),
            }
        )

    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("train", T.BooleanType()),
            *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")),
            *(T.StructField(c, T.DoubleType()) for c in ("base_score", "score")),
        ]
    )
    return (
        blocked.groupBy("lang", "block").cogroup(known.groupBy("lang", "block")).applyInArrow(score, schema)
    )
