import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagsift.llm import queries
from tagsift.llm.lattice import BY_LANGUAGE, PieceLattice, piece_scores, score_texts, word_log_probability


def test_forward_recursion_sums_all_segmentations():
    scores = {p: math.log(q) for p, q in {b" ": 0.1, b"a": 0.2, b"b": 0.1, b" a": 0.05, b"ab": 0.3, b" ab": 0.2}.items()}
    ways = [[b" ", b"a", b"b"], [b" a", b"b"], [b" ", b"ab"], [b" ab"]]
    expected = math.log(sum(math.exp(sum(scores[p] for p in way)) for way in ways))
    assert word_log_probability(b"ab", scores) == pytest.approx(expected)
    words = [b"ab", b"a", b"ba", b"abba", b"aab" * 30, b"b"]
    assert PieceLattice(scores)(words).tolist() == pytest.approx([word_log_probability(w, scores) for w in words])


def test_long_pieces_are_part_of_the_lattice():
    letters = b"responsibilities"
    scores = {bytes([c]): math.log(0.01) for c in b" " + letters} | {b" " + letters: math.log(0.5)}
    expected = math.log(0.5 + 0.01**17)
    assert word_log_probability(letters, scores) == pytest.approx(expected)
    assert PieceLattice(scores)([letters]).tolist() == pytest.approx([expected])


def test_scores_of_the_job(spark, tiny_tables):
    docs = spark.read.parquet(f"{tiny_tables}/documents.parquet").collect()
    tokens = {}
    for d in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), d.text or "")
        tokens[d.doc_id] = re.findall(r"[^\x20\x09-\x0D]+", text) + [None]
    held_out = {k for k in tokens if zlib.crc32(str(k).encode()) % 10 == 0}
    counts = Counter(t for k, own in tokens.items() if k not in held_out for t in own)
    n, v = sum(counts.values()), len(counts)
    rows = queries.language_model_scores(spark, tiny_tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(tokens)
    for r in rows:
        own = tokens[r.doc_id]
        assert r.held_out == (r.doc_id in held_out)
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert r.train_tokens == n
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0


def test_odd_rows_are_scored(spark):
    texts = [None, "", " ", "a", "a", "A b", "x" * 50_000, "é b c"]
    df = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(texts)], "doc_id long, text string, lang string, n int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for train in (F.lit(True), F.lit(False), F.col("doc_id") > 3):
        rows = {r.doc_id: r for r in score_texts(df, train, path).collect()}
        assert len(rows) == len(texts)
        assert all(math.isfinite(r.score) and r.score < 0 for r in rows.values())
        assert rows[3].score == rows[4].score
    assert score_texts(df.limit(0), F.lit(True), path).count() == 0


def test_scores_equal_a_plain_restatement(spark):
    # Made-up texts: id, text, language and whether the model learns from it.
    rows = [
        (1, "the cat sat on the mat", "en", True),
        (2, "The dog sat", "en", True),
        (3, "die katze sat", "de", True),
        (4, None, None, True),
        (5, "the bird sat", "en", False),
        (6, "le chat the", "fr", False),
        (7, "die the Katze", "de", False),
    ]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words = {k: (text or "").lower().encode().split() for k, text, _, _ in rows}
    by_lang = {}
    for k, _, lang, train in rows:
        by_lang.setdefault(lang, Counter()).update(words[k] if train else [])
    counts = sum(by_lang.values(), Counter())
    pieces = piece_scores(spark.createDataFrame([(bytearray(w),) for w in counts], "word binary"), path)

    def all_ways(rest):
        firsts = [rest[:k] for k in range(1, len(rest) + 1) if rest[:k] in pieces]
        return sum(math.exp(pieces[p]) * all_ways(rest[len(p) :]) for p in firsts) if rest else 1

    n, n_texts = sum(counts.values()), sum(train for *_, train in rows)
    unseen = (sum(c == 1 for c in counts.values()) + 1) / (n + 2)
    end = (n_texts + 1) / (n + n_texts + 2)

    def probability(word, own):
        seen = BY_LANGUAGE * own[word] / max(sum(own.values()), 1) + (1 - BY_LANGUAGE) * counts[word] / n
        return (1 - end) * (seen * (1 - unseen) + unseen * all_ways(b" " + word))

    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, train boolean")
    found = {r.doc_id: r.score for r in score_texts(df, F.col("train"), path, chars_per_block=40).collect()}
    for k, _, lang, _ in rows:
        expected = math.log10(end) + sum(math.log10(probability(w, by_lang[lang])) for w in words[k])
        assert found[k] == pytest.approx(expected)
