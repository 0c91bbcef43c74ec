import random
import re

import pytest

from tagsift.llm.similar import VALUE_BITS, forest_candidates, prefix_length, similar_documents


def brute_force(docs, threshold=0.8, n=5):
    """Class members and links of each document, by comparing all pairs."""
    sets = {}
    for k, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        size = min(n, len(words)) or 1
        sets[k] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
    linked = {k: set() for k in docs}
    for a in docs:
        for b in docs:
            x, y = sets[a], sets[b]
            if a < b and (x == y or x and y and len(x & y) >= threshold * len(x | y)):
                linked[a].add(b)
                linked[b].add(a)
    group = {}
    for k in docs:
        if k not in group:
            todo = [k]
            while todo:
                at = todo.pop()
                if at not in group:
                    group[at] = k
                    todo += linked[at]
    return group, {k: len(v) for k, v in linked.items()}


def check(spark, docs, **options):
    df = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, id string")
    rows = {r.doc_id: r for r in similar_documents(df, **options).collect()}
    assert sorted(rows) == sorted(docs)
    group, links = brute_force(docs)
    for k in docs:
        assert rows[k].n_links == links[k]
        assert rows[k].class_id == rows[group[k]].class_id
        assert rows[k].first == (group[k] == k)
    assert len({r.class_id for r in rows.values()}) == len(set(group.values()))


def near_copies(size, n, name="w"):
    """A text and copies that each change one word or more."""
    words = [f"{name}{i}" for i in range(size)]
    return [" ".join(words[:k] + [f"new{name}{k}"] + words[k + 1 :]) for k in range(0, n)]


@pytest.mark.parametrize("block_sets", [2000, 7])
def test_classes_and_links_equal_brute_force(spark, block_sets):
    texts = [None, "", " \n", "a", "a", "a b", "a b c d e", "a  b c\nd e", "a b c d e f", "z" * 100_000]
    texts += near_copies(60, 40) + near_copies(60, 40)[:5] + near_copies(30, 12, "v") + ["x y " * 50, "x y " * 80]
    check(spark, dict(enumerate(texts)), block_sets=block_sets)


def test_documents_of_the_table(spark, tiny_tables):
    docs = spark.read.parquet(f"{tiny_tables}/documents.parquet").collect()
    check(spark, {r.doc_id: r.text for r in docs})


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(None, "some words here"), (1, "some words here"), (1, "some words here"), (2, "other")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.n_links for r in similar_documents(df).collect()) == [0, 2, 2, 2]
    assert similar_documents(df.limit(0)).count() == 0


def test_prefix_is_shortened_until_the_recall():
    assert prefix_length(0.8, trees=50, depth=12, recall=0.995) == 10
    assert prefix_length(0.8, trees=50, depth=12, recall=0.999) == 9
    assert prefix_length(0.8, trees=50, depth=12, recall=0.7) == 12


def test_tries_connect_all_sets_below_a_prefix(spark):
    rng = random.Random(5)
    digits = {k: [[rng.randrange(3) for _ in range(12)] for _ in range(2)] for k in range(400)}
    label = lambda values: sum(v << VALUE_BITS * (11 - k) for k, v in enumerate(values))
    rows = [(k, [label(values) for values in trees]) for k, trees in digits.items()]
    df = spark.createDataFrame(rows, "set long, labels array<long>")
    found = {(r.a, r.b) for r in forest_candidates(df, depth=12, length=5, shorter=4).collect()}

    shared = lambda a, b, n: any(x[:n] == y[:n] for x, y in zip(digits[a], digits[b]))
    assert all(shared(a, b, 4) for a, b in found)
    group = {k: k for k in digits}
    for a, b in found:
        old, new = group[a], group[b]
        group = {k: new if g == old else g for k, g in group.items()}
    close = {k: [x for x in digits if x != k and shared(k, x, 5)] for k in digits}
    assert all(group[k] == group[x] for k in digits for x in close[k])
    lonely = [k for k in digits if not close[k] and any(x != k and shared(k, x, 4) for x in digits)]
    assert lonely and all(any(k in pair for pair in found) for k in lonely)
