import itertools

import numpy as np

from tagsift.llm import queries
from tagsift.llm.quality_model import isotonic, score_documents


def test_isotonic_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(20):
        y, w = rng.integers(0, 5, 6).astype(float), rng.integers(1, 4, 6).astype(float)
        fits = []
        for cuts in itertools.product([0, 1], repeat=5):  # every way to pool neighbours
            groups = np.cumsum([0, *cuts])
            means = np.array([np.average(y[groups == g], weights=w[groups == g]) for g in groups])
            if (np.diff(means) >= 0).all():
                fits.append((float((w * (y - means) ** 2).sum()), means.tolist()))
        assert np.allclose(isotonic(y, w), min(fits)[1])


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = queries.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean() > 0.95
    assert sum(r.predicted == r.quality for r in rows) > 0.95 * len(rows)


def test_odd_rows_are_scored(spark):
    docs = [(k, t, k) for k, t in enumerate([None, "", "a", "good words here", "$$$ $$$", "x" * 99_999])]
    docs += [(None, "good words here", 1), (3, "good words here", 3)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score long")
    labels = spark.createDataFrame([(3, 1), (4, 0), (2, None)], "doc_id long, quality int")
    rows = score_documents(df, labels).collect()
    assert len(rows) == len(docs)
    assert all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.row.text == "good words here"}) == 1
    assert {r.score for r in score_documents(df, labels.limit(0)).collect()} == {0.5}
    assert score_documents(df.limit(0), labels).count() == 0
