import math
import random
import uuid
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tagsift.operators.hashed import write_hashed_ngrams
from tagsift.operators.intervals import accuracy_intervals
from tagsift.plans import classification, comparisons
from tagsift.sources.storage import shared_path


def test_interval_ends_follow_the_spread_of_cases(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(3000):
        n = rng.choice([1, 1, 1, 2, 3])
        a, b = (sum(rng.random() < p for _ in range(n)) for p in (0.8, 0.83))
        rows.append((n, a, b))
    df = spark.createDataFrame(rows, "n_test int, a int, b int")
    found = {r.name: r for r in accuracy_intervals(df.repartition(3), ["a", "b"]).collect()}
    assert found == {r.name: r for r in accuracy_intervals(df.repartition(8), ["a", "b"]).collect()}
    total = sum(n for n, *_ in rows)
    for name, values, low, high, at in [
        ("b", [(n, b) for n, _, b in rows], "accuracy_low", "accuracy_high", "accuracy"),
        ("b", [(n, b - a) for n, a, b in rows], "lead_low", "lead_high", "lead"),
    ]:
        mean = sum(x for _, x in values) / total
        error = math.sqrt(sum((x - mean * n) ** 2 for n, x in values)) / total
        assert found[name][at] == mean
        assert abs(found[name][low] - (mean - 1.96 * error)) < 0.3 * error
        assert abs(found[name][high] - (mean + 1.96 * error)) < 0.3 * error
    assert (found["a"].lead, found["a"].lead_low, found["a"].lead_high) == (0, 0, 0)


def test_intervals_hold_the_true_accuracy_about_as_often_as_they_say(spark):
    rng = np.random.default_rng(1)
    rows = [(k, 1, int(x)) for k in range(60) for x in rng.random(400) < 0.7]
    df = spark.createDataFrame(rows, "trial int, n_test int, a int").cache()
    held = 0
    for k in range(0, 60, 3):
        r = accuracy_intervals(df.where(F.col("trial") == k), ["a"], draws=500).first()
        held += r.accuracy_low <= 0.7 <= r.accuracy_high
    df.unpersist()
    assert held >= 16


def test_no_cases_give_nulls(spark):
    r = accuracy_intervals(spark.createDataFrame([], "n_test int, a int"), ["a"]).first()
    assert tuple(r) == ("a", 0, None, None, None, None, None, None)


def test_hashed_vectors_hold_signed_counts_of_words_and_pairs(spark):
    texts = [["a", "b", "a", "b"], [], [""], ["a"], ["b", "a"]]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, tokens array<string>")
    terms = {(w,) for t in texts for w in t} | {p for t in texts for p in zip(t, t[1:])}
    code = {t: spark.range(1).select(F.xxhash64(*map(F.lit, t))).first()[0] for t in terms}
    for r in write_hashed_ngrams(df, shared_path(spark, "hashed", uuid.uuid4().hex), width=1000).collect():
        expected = Counter()
        for term in [(w,) for w in texts[r.id]] + list(zip(texts[r.id], texts[r.id][1:])):
            expected[code[term] % 1000] += -1 if code[term] < 0 else 1
        assert dict(zip(r.hashed.indices.tolist(), r.hashed.values.tolist())) == {k: v for k, v in expected.items() if v}
        assert r.hashed.size == 1000


def test_comparisons_agree_with_the_single_jobs(spark, tiny_tables):
    single = {(r.model, r.featuriser): r for r in classification.compare_models(spark, tiny_tables).collect()}
    rows = comparisons.accuracy_intervals(spark, tiny_tables).collect()
    assert len(rows) == 10
    for r in rows:
        assert (r.n_test, r.accuracy) == (single[r.model, r.featuriser].n_test, single[r.model, r.featuriser].accuracy)
        assert r.accuracy_low <= r.accuracy <= r.accuracy_high and r.lead_low <= r.lead <= r.lead_high
    counted, hashed = comparisons.hashed_ngram_features(spark, tiny_tables).orderBy("featuriser").collect()
    assert counted.accuracy == single["linear_svc", "count"].accuracy
    assert (counted.tp + counted.fn, counted.fp + counted.tn) == (hashed.tp + hashed.fn, hashed.fp + hashed.tn)
    assert hashed.n_features == 1 << 18 and hashed.accuracy > 0.5
