"""Export validation on a small export with odd rows (all rows made up for the test)."""

from datetime import datetime

import pytest

from tagsift.operators import analytics, profiling, quality
from tagsift.sources.export import load_labelled_comments, quarantine

SCHEMA = (
    "comment_id long, channel_id long, author_id long, posted_at timestamp, comments string, "
    "tagging string, lang string, export_file string, exported_at timestamp"
)
T0 = datetime(2025, 1, 1, 12, 0, 0)
T1 = datetime(2025, 2, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def export(spark):
    rows = [
        (1, 10, 100, T0, "hello there", "1", "en", "f1.csv", T0),
        (1, 10, 100, T0, "hello there", "1", "en", "f1.csv", T0),  # the file was sent twice
        (1, 10, 100, T0, "hello there", " 0 ", "en", "f2.csv", T1),  # re-exported with another tag
        (2, None, None, None, None, "0", None, "f1.csv", T0),  # no text
        (3, 11, 101, T0, "   ", "yes", "EN", "f1.csv", T0),  # unusable tag
        (4, 11, 101, T0, "", "0.", "en-US", "f2.csv", T1),  # empty text is valid text
        (5, 12, None, T1, "YOU fool", None, "und", "f2.csv", T1),  # null tag
        (6, 12, 102, T1, "you  fool!", "+1", "en", "f2.csv", T1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_quarantine_reasons_and_law(export):
    q = {(r.comment_id, r.export_file): r.reason for r in quarantine(export).collect()}
    assert q == {(2, "f1.csv"): "no_text", (3, "f1.csv"): "bad_label", (5, "f2.csv"): "bad_label"}
    loaded = load_labelled_comments(export)
    assert loaded.where("valid").count() + quarantine(export).count() == export.count()


def test_duplicates_conflicts_and_tags(export):
    dups = [(r.comment_id, r.export_file, r.copies) for r in quality.duplicate_rows(export).collect()]
    assert dups == [(1, "f1.csv", 2)]
    conflicts = quality.conflicting_labels(export).collect()
    assert [(r.comment_id, r.n_rows, r.n_label_0, r.n_label_1) for r in conflicts] == [(1, 3, 1, 2)]
    assert (conflicts[0].first_export, conflicts[0].last_export) == (T0, T1)
    tags = {r.tagging: (r.n_rows, r.label) for r in quality.tag_values(export).collect()}
    assert tags["1"] == (2, 1) and tags[" 0 "] == (1, 0) and tags["yes"] == (1, None) and tags[None] == (1, None)


def test_export_file_audit_law(export):
    audit = {r.export_file: r for r in quality.export_file_audit(export).collect()}
    f1, f2 = audit["f1.csv"], audit["f2.csv"]
    assert (f1.n_rows, f1.n_repeats, f1.n_no_text, f1.n_bad_label, f1.n_valid, f1.n_bullying) == (4, 1, 1, 1, 2, 2)
    assert (f2.n_rows, f2.n_repeats, f2.n_no_text, f2.n_bad_label, f2.n_valid, f2.n_bullying) == (4, 0, 0, 1, 3, 1)
    for r in audit.values():
        assert r.n_no_text + r.n_bad_label + r.n_valid == r.n_rows


def test_describe_profiles_text_and_label(export):
    rows = {r.column: r for r in profiling.describe(export).collect()}
    assert rows["comments"].n_non_null == 7 and rows["comments"].mean is None
    assert rows["comments"].min == "" and rows["comments"].max == "you  fool!"
    assert rows["label"].n_non_null == 6 and (rows["label"].min, rows["label"].max) == ("0", "1")


def test_preview_takes_smallest_ids(export):
    ids = [r.comment_id for r in profiling.preview(export, 3, ("comment_id", "export_file")).collect()]
    assert ids == [1, 1, 1]


def test_group_reports_collapse_hot_keys_before_joining(spark, export):
    accounts = spark.createDataFrame(
        [(100, "user_a", T0, "de", 5, "active", False), (101, "user_b", T0, None, None, "suspended", True)],
        "account_id long, handle string, created_at timestamp, country string, followers long, status string, verified boolean",
    )
    from tagsift.sources.export import labelled_rows

    labelled = labelled_rows(export, keep=("comment_id", "export_file", "author_id"))
    top = analytics.top_bullying_authors(labelled, accounts, k=20).collect()
    assert [(r.author_id, r.handle, r.n_bullying, r.n_labelled, r.rank) for r in top] == [
        (100, "user_a", 2, 3, 1), (102, None, 1, 1, 2)
    ]
    status = {(r.status, r.verified): (r.n_labelled, r.n_authors) for r in analytics.toxicity_by_account_status(labelled, accounts).collect()}
    assert status == {("active", False): (3, 1), ("suspended", True): (1, 1), (None, None): (1, 1)}


def test_clean_and_quarantined_rows_are_written_apart(spark, export, tmp_path):
    from tagsift.sources.export import split_valid_and_quarantined

    clean, held = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    split_valid_and_quarantined(export, clean, held)
    assert spark.read.parquet(clean).count() == 5
    reasons = sorted(r.reason for r in spark.read.parquet(held).collect())
    assert reasons == ["bad_label", "bad_label", "no_text"]
