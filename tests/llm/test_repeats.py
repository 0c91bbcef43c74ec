import random
from collections import Counter

import pytest

from tagsift.llm.repeats import remove_repeats


def brute_force(texts, size):
    data = [(text or "").encode() for text in texts]
    counts = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - size + 1):
            if counts[d[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def check(spark, texts, size=400):
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = sorted(remove_repeats(df, min_bytes=size).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r, expected in zip(rows, brute_force(texts, size)):
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected, r.doc_id


def prose(rng, n, letters="abcdefgh éü"):
    return "".join(rng.choice(letters) for _ in range(n))


@pytest.mark.parametrize("seed", range(3))
def test_removal_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    passages = [prose(rng, n) for n in (330, 360, 400, 450, 500, 700, 1500)]
    texts = [None, "", "short", passages[3], passages[3]]
    for _ in range(25):
        parts = [prose(rng, rng.randrange(300)) for _ in range(4)]
        for k in range(3):
            p = rng.choice(passages)
            a = rng.randrange(60)
            parts[k] += p[a : len(p) - rng.randrange(60)]
        texts.append("".join(parts))
    check(spark, texts)


def test_low_variety_texts(spark):
    rng = random.Random(9)
    texts = ["a" * 399, "a" * 400, "ab" * 300, "b" + "a" * 402 + "c", " " * 2000, prose(rng, 900, "ab"), "abc" * 150]
    check(spark, texts)


def test_documents_of_the_table(spark, tiny_tables):
    check(spark, [r.text for r in spark.read.parquet(f"{tiny_tables}/documents.parquet").collect()])


def test_repeated_rows_null_ids_and_empty_table(spark):
    rng = random.Random(4)
    text = prose(rng, 500)
    df = spark.createDataFrame([(1, text), (1, text), (None, "x" + text[:450])], "doc_id long, text string")
    assert sorted(len(r.kept) for r in remove_repeats(df).collect()) == [0, 0, 1]
    assert remove_repeats(df.limit(0)).count() == 0
