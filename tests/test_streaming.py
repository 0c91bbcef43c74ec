"""Streaming jobs survive a restart and end in the same state as one pass (feed made up for the test)."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tagsift.streaming import bursts, jobs, lateness
from tagsift.streaming.feed import FEED_SCHEMA, read_feed

T = datetime(2025, 3, 1, 10, 0, 0)


def _feed_rows():
    rows = []
    for i in range(12):
        event = T + timedelta(minutes=20 * i)
        rows.append((i, 7, 40 + i % 2, event, event + timedelta(seconds=5), f"text {i}", "en", False))
    # Redeliveries, one of them in a later file, and an exact repeat.
    rows.append((3, 7, 41, T + timedelta(minutes=60), T + timedelta(hours=5), "text 3", "en", False))
    rows.append((5, 7, 41, T + timedelta(minutes=100), T + timedelta(minutes=100, seconds=5), "text 5", "en", False))
    # A comment whose first delivery has no text.
    rows.append((99, 8, None, T, T + timedelta(seconds=1), None, None, True))
    return rows


def _land(spark, rows, landing, index):
    df = spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1)
    part = f"{landing}-staging-{index}"
    df.write.parquet(part)
    name = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    target = f"{landing}/feed-{index:03d}.parquet"
    os.link(f"{part}/{name}", target)
    os.utime(target, (1_700_000_000 + index, 1_700_000_000 + index))


@pytest.fixture()
def two_files(spark, tmp_path):
    rows = sorted(_feed_rows(), key=lambda r: r[4])
    landing = str(tmp_path / "landing")
    return rows, landing, lambda idx, part: _land(spark, part, landing, idx)


def test_dedupe_survives_restart(spark, tmp_path, two_files):
    rows, landing, land = two_files
    half = len(rows) // 2
    checkpoint, table = str(tmp_path / "ckpt"), str(tmp_path / "table")
    land(0, rows[:half])
    jobs.run_dedupe_comments(read_feed(spark, landing, 1), checkpoint, table).wait()
    land(1, rows[half:])
    jobs.run_dedupe_comments(read_feed(spark, landing, 1), checkpoint, table).wait()
    result = {r.comment_id: r for r in jobs.read_deduped_comments(spark, table).collect()}
    assert sorted(result) == list(range(12)) + [99]
    assert result[3].n_deliveries == 2 and result[5].n_deliveries == 2 and result[0].n_deliveries == 1
    assert result[3].arrival_time == T + timedelta(minutes=60, seconds=5)
    assert result[99].comments is None


def test_hourly_counts_count_each_comment_once(spark, tmp_path, two_files):
    rows, landing, land = two_files
    land(0, rows)
    table = str(tmp_path / "table")
    jobs.run_comment_counts_by_window(read_feed(spark, landing, 1), str(tmp_path / "ckpt"), table).wait()
    counts = {(r.channel_id, r.window_start): r.n_comments for r in jobs.read_comment_counts(spark, table).collect()}
    assert counts[(7, T)] == 3 and counts[(7, T + timedelta(hours=1))] == 3
    assert sum(v for (ch, _), v in counts.items() if ch == 7) == 12


@pytest.mark.parametrize("cuts", [(), (4,), (2, 5)])
def test_late_drops_do_not_depend_on_batches(spark, tmp_path, cuts):
    def delivery(comment, channel, event_hours, arrival_minutes):
        times = (T + timedelta(hours=event_hours), T + timedelta(minutes=arrival_minutes))
        return (comment, channel, 1, *times, "made up", "en", False)

    rows = [
        delivery(1, 7, 0, 0),
        delivery(1, 7, 0, 1),  # a redelivery in time
        delivery(2, 7, 3, 180),
        delivery(3, 7, 0, 180),  # arrives with the one above, so nothing closed its window yet
        delivery(3, 7, 0, 180),  # an exact repeat, also across a cut
        delivery(4, 8, 0, 181),  # its hour ended two hours before comment 2
        delivery(1, 7, 0, 182),  # late, but the comment was counted before
        delivery(5, 8, 0.99, 182),
        delivery(6, 8, 1, 183),
    ]
    bounds = [0, *cuts, len(rows)]
    checkpoint, table = str(tmp_path / "ckpt"), str(tmp_path / "table")
    for index, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        _land(spark, rows[low:high], str(tmp_path / "landing"), index)
        lateness.run_late_drops(read_feed(spark, str(tmp_path / "landing"), 1), checkpoint, table).wait()
    result = {tuple(r) for r in lateness.read_late_drops(spark, table).collect()}
    assert result == {(7, 6, 1, 0), (8, 3, 2, 2)}


def test_reading_a_table_no_batch_has_written(spark, tmp_path):
    empty = jobs.read_deduped_comments(spark, str(tmp_path / "nothing"))
    assert empty.count() == 0 and "n_deliveries" in empty.columns
    assert jobs.write_author_alerts(spark, str(tmp_path / "nothing"), str(tmp_path / "alerts")).count() == 0


@pytest.mark.parametrize("cuts", [(), (3, 6)])
def test_bursts_are_corrected_by_late_comments(spark, tmp_path, cuts):
    def delivery(comment, author, minutes, arrival, channel=1, text="made up"):
        times = (T + timedelta(minutes=minutes), T + timedelta(minutes=arrival))
        return (comment, channel, author, *times, text, "en", False)

    rows = [
        delivery(1, 5, 0, 0),
        delivery(2, 5, 50, 50, channel=2),
        delivery(3, 5, 170, 170, text=None),
        delivery(1, 5, 0, 171, text="redelivered"),
        delivery(4, None, 100, 172),
        delivery(5, 6, 10, 173),
        delivery(6, 5, 110, 400, text="late"),  # an hour after one and before the next: joins them
        delivery(7, 6, 70.5, 401),  # half a minute too late for a burst
    ]
    bounds = [0, *cuts, len(rows)]
    checkpoint, table = str(tmp_path / "ckpt"), str(tmp_path / "table")
    for index, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        _land(spark, rows[low:high], str(tmp_path / "landing"), index)
        bursts.run_author_posts(read_feed(spark, str(tmp_path / "landing"), 1), checkpoint, table).wait()
    found = [tuple(r) for r in bursts.write_author_bursts(spark, table, str(tmp_path / "bursts")).collect()]
    assert found == [(5, T, T + timedelta(minutes=170), 4, 2, 2)]


def test_bursts_come_from_one_pass_over_the_posts(spark):
    # Made-up posts, some without author, channel, time or text, and one that comes twice.
    rows = [
        (1, 1, 7, "2025-03-01 10:00:00", b"a"),
        (2, 1, 7, "2025-03-01 10:59:00", b"a"),
        (3, 1, None, "2025-03-01 11:59:00", None),
        (3, 1, None, "2025-03-01 11:59:00", None),
        (4, 1, 8, "2025-03-01 13:00:00", b"b"),
        (5, 1, 8, None, b"b"),
        (6, 1, 8, None, b"c"),
        (7, None, 7, "2025-03-01 10:00:00", b"a"),
        (8, None, 7, "2025-03-01 10:01:00", b"a"),
        (9, 2, None, "2025-03-01 10:00:00", None),
        (10, 2, None, "2025-03-01 10:01:00", None),
    ]
    schema = "comment_id long, author_id long, channel_id long, event_time string, text binary"
    posts = spark.createDataFrame(rows, schema).withColumn("event_time", F.to_timestamp("event_time"))
    found = bursts.author_bursts(posts)
    times = [F.date_format(c, "HH:mm") for c in ("burst_start", "burst_end")]
    assert sorted(tuple(r) for r in found.select("author_id", *times, "n_comments", "n_channels", "n_texts").collect()) == [
        (1, "10:00", "11:59", 4, 1, 1),
        (2, "10:00", "10:01", 2, 0, 0),
    ]
    assert bursts.author_bursts(posts.limit(0)).collect() == []
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Scan ExistingRDD") == 1
