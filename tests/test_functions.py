from pyspark.sql import functions as F

from tagsift.functions import cast_label, fold_of, group_key, hash_bucket, split_side, tokenize


def test_cast_label_follows_the_lenient_integer_cast(spark):
    cases = {
        "1": 1, " 1 ": 1, "+1": 1, "1.0": 1, "1.9": 1, "1.": 1, "-1": -1, ".5": 0, "-0": 0, "00": 0,
        "-.5": 0, "yes": None, "": None, "1e0": None, "0,1": None, "99999999999": None, ".": None,
        "+": None, "١": None, None: None, "1\n": None, "1\r\n": None, "0\u2028": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.l for r in df.select("t", cast_label("t").alias("l")).collect()}
    assert got == cases


def test_tokenize_splits_on_single_ascii_whitespace(spark):
    cases = {
        "Hello, WORLD!": ["hello,", "world!"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "   ": [],
        "a\tb\nc": ["a", "b", "c"],
        "a\r\nb": ["a", "", "b"],
        "a\xa0b": ["a\xa0b"],
        "a\u200bb": ["a\u200bb"],
        "ÉTÉ Straße": ["été", "straße"],
        "x\x0by\x0cz": ["x", "y", "z"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.k for r in df.select("t", tokenize("t").alias("k")).collect()}
    assert got == cases


def test_tokenize_keeps_null_text_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(tokenize("t").alias("k")).first().k is None


def test_split_is_stable_across_partitionings(spark):
    df = spark.range(2000).withColumnRenamed("id", "comment_id")
    a = {r.comment_id: r.s for r in df.select("comment_id", split_side(F.col("comment_id")).alias("s")).collect()}
    shuffled = df.repartition(7).select("comment_id", split_side(F.col("comment_id")).alias("s"))
    b = {r.comment_id: r.s for r in shuffled.collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) < 0.005 + 3 * (0.16 / len(a)) ** 0.5


def test_hash_bucket_matches_its_sql_rule(spark):
    # md5("42:1") begins with a hexadecimal number whose value mod 100 is 68.
    row = spark.range(1, 2).select(hash_bucket(F.col("id")).alias("b")).first()
    assert row.b == 68


def test_folds_are_bucket_ranges_and_fold_four_is_the_test_side(spark):
    df = spark.range(3000).select(
        hash_bucket(F.col("id")).alias("b"), fold_of(F.col("id")).alias("f"), split_side(F.col("id")).alias("s")
    )
    for r in df.collect():
        assert r.f == r.b // 20
        assert (r.f == 4) == (r.s == "test")


def test_group_key_keeps_groups_together_and_null_groups_apart(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, None)], "row long, grp long")
    keys = {r.row: r.k for r in df.select("row", group_key(F.col("grp"), F.col("row")).alias("k")).collect()}
    assert keys[1] == keys[2]
    assert keys[3] != keys[4]


def test_utc_month_start_ignores_the_session_time_zone(spark):
    from datetime import datetime, timezone

    from tagsift.functions.time import utc_month_start

    # 2025-02-01 02:00 UTC is still January in New York.
    instant = datetime(2025, 2, 1, 2, 0, tzinfo=timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = df.select(F.unix_micros(utc_month_start(F.col("ts"), spark)).alias("m")).first().m
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        plain = df.select(F.unix_micros(utc_month_start(F.col("ts"), spark)).alias("m")).first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = int(datetime(2025, 2, 1, tzinfo=timezone.utc).timestamp() * 1_000_000)
    assert shifted == plain == expected
