"""Queries against their DuckDB restatement on the smallest table folder."""

import math

import duckdb
import pytest

from tagsift.plans import (
    authors,
    breakdowns,
    classification,
    documents,
    features,
    scoring,
)
from tagsift.streaming import bursts

TABLES = ["tagged_comments", "comment_stream", "accounts", "channels", "documents", "labels", "conversations"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(tiny_tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tiny_tables}/{t}.parquet')")
    return con


def test_bursts_match_sql(spark, duck, tiny_tables):
    feed = bursts.earliest_posts(spark.read.parquet(f"{tiny_tables}/comment_stream.parquet"))
    posts = feed.select("comment_id", "first.author_id", "first.channel_id", "first.event_time", "first.text")
    assert _rows(bursts.author_bursts(posts).collect()) == _rows(duck.sql(bursts.AUTHOR_BURSTS_SQL).fetchall())


def test_cube_matches_sql_but_for_estimated_authors(spark, duck, tiny_tables):
    columns = ["grouped_by", "platform", "audience", "month", "n_labelled", "n_bullying", "bullying_share", "n_authors"]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in breakdowns.toxicity_cube(spark, tiny_tables).select(*columns).collect()}
    expected = {r[:4]: r[4:] for r in duck.sql(breakdowns.TOXICITY_CUBE_SQL).fetchall()}
    assert got.keys() == expected.keys()
    for key, (*numbers, authors) in expected.items():
        assert got[key][:3] == pytest.approx(numbers)
        assert abs(got[key][3] - authors) <= 0.05 * authors
