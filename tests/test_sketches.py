"""Approximate statistics stay inside their stated error against exact counts."""

import duckdb
import pytest

from tagsift.plans import analytics, classification, sql_parts

LAB = f"WITH lab AS MATERIALIZED ({sql_parts.labelled_comments_sql()})"


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tagged_comments AS SELECT * FROM read_parquet('{data_root}/sf0.01/tagged_comments.parquet')")
    return con


def test_distinct_terms_within_five_percent(spark, data_root, duck):
    got = {r.scope: r.approx_terms for r in analytics.approx_distinct_terms(spark, f"{data_root}/sf0.01").collect()}
    exact = dict(
        duck.sql(
            f"""{LAB}, t AS (SELECT label, unnest(tokens) AS term FROM lab)
            SELECT 'all', count(DISTINCT term) FROM t
            UNION ALL SELECT 'label_' || label, count(DISTINCT term) FROM t GROUP BY label"""
        ).fetchall()
    )
    assert set(got) == set(exact) == {"all", "label_0", "label_1"}
    for scope, n in exact.items():
        assert abs(got[scope] - n) <= 0.05 * n


def test_length_quantiles_respect_rank_bounds(spark, data_root, duck):
    lengths = {}
    for label, n in duck.sql(f"{LAB} SELECT label, len(tokens) FROM lab").fetchall():
        lengths.setdefault(label, []).append(n)
    rows = analytics.approx_comment_length_quantiles(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 6
    for r in rows:
        values = lengths[r.label]
        n = len(values)
        assert r.n_tokens in values
        assert sum(v < r.n_tokens for v in values) <= (r.q + 0.01) * n
        assert sum(v <= r.n_tokens for v in values) >= (r.q - 0.01) * n


def test_kfold_laws(spark, tiny_tables, duck):
    rows = classification.naive_bayes_kfold_accuracy(spark, tiny_tables).collect()
    labelled = classification.class_balance(spark, tiny_tables).collect()
    total = sum(r.n_rows for r in labelled)
    assert [r.fold for r in rows] == [0, 1, 2, 3, 4]
    assert sum(r.n_test for r in rows) == total
    assert all(r.n_train + r.n_test == total for r in rows)
