"""CSV exports: quoted, multi-line and short rows (contents made up for the test)."""

from tagsift.plans.training import run_job
from tagsift.sources.export import file_headers, read_csv_export, write_csv_export

CSV = 'id,comments,tagging\n1,"hi, there",0\n2,"say ""no"", ok",1\n3,"two\nlines",1\n4,,0\n5,short\n6,x,1,extra\n7,"",0\n'


def test_multiline_reader_keeps_records_whole(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(CSV)
    rows = {r.id: (r.comments, r.tagging) for r in read_csv_export(spark, str(path), columns=None).collect()}
    assert rows["1"] == ("hi, there", "0")
    assert rows["2"] == ('say "no", ok', "1")
    assert rows["3"] == ("two\nlines", "1")
    assert rows["4"][0] is None and rows["5"] == ("short", None) and rows["6"] == ("x", "1")
    assert rows["7"][0] in ("", None)
    assert len(rows) == 7


def test_round_trip_keeps_text_unchanged(spark, tmp_path):
    texts = ["plain", " padded ", 'quote " inside', "comma, inside", "line\nbreak", "crlf\r\nbreak", "tab\there", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "comment_id long, comments string")
    out = str(tmp_path / "out")
    write_csv_export(df, out)
    back = {int(r.comment_id): r.comments for r in read_csv_export(spark, out).collect()}
    assert back == dict(enumerate(texts))


def test_export_columns_are_conformed(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text("comment_id,comments,extra\n1,hello,x\n")
    df = read_csv_export(spark, str(path))
    assert df.columns[:6] == ["comment_id", "channel_id", "author_id", "posted_at", "comments", "tagging"]
    assert len(df.columns) == 9 and "extra" not in df.columns
    row = df.first()
    assert (row.comment_id, row.comments, row.tagging, row.lang) == ("1", "hello", None, None)


def test_files_with_another_column_order_are_read_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("comment_id,comments,tagging\n1,hello,0\n")
    (tmp_path / "b.csv").write_text("tagging,comment_id,comments\n1,2,bye\n")
    rows = {r.comment_id: (r.comments, r.tagging) for r in read_csv_export(spark, str(tmp_path)).collect()}
    assert rows == {"1": ("hello", "0"), "2": ("bye", "1")}


def test_a_job_from_csv_files_gives_the_tables_result(spark, tiny_tables, tmp_path):
    export = spark.read.parquet(f"{tiny_tables}/tagged_comments.parquet")
    first = export.where("comment_id % 2 = 0")
    write_csv_export(first, str(tmp_path / "csv"))
    other = export.where("comment_id % 2 != 0")
    write_csv_export(other.select(*reversed(other.columns)), str(tmp_path / "csv"), mode="append")
    results = []
    for k, source in enumerate((export, read_csv_export(spark, str(tmp_path / "csv")))):
        report = run_job(source, "naive_bayes", "count")
        report.write(str(tmp_path / f"out{k}"))
        report.corpus.release()
        results.append(spark.read.parquet(str(tmp_path / f"out{k}/result")).first())
    assert results[0] == results[1]
    assert spark.read.parquet(str(tmp_path / "out1/quarantined")).count() > 0


def test_headers_of_many_files_take_one_job(spark, tmp_path):
    for k in range(12):
        names = "comment_id,tagging" if k % 2 else 'tagging,"two\nlines",comment_id'
        (tmp_path / f"{k:02}, part.csv").write_text(names + "\n" + ("1,0,0\n" * 5000 if k == 4 else "1,0,0\n"))
    (tmp_path / "empty.csv").write_text("")
    spark.sparkContext.setJobGroup("headers", "headers of all files")
    found = file_headers(spark, str(tmp_path)).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    spark.sparkContext.setJobGroup("other", "other")
    assert len(jobs) == 1
    assert sorted(len(r.header) for r in found) == [2] * 6 + [3] * 6
    assert len({r.file for r in found}) == 12
    assert read_csv_export(spark, str(tmp_path)).count() == 12 + 4999


def test_an_export_of_empty_files_has_no_rows(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert read_csv_export(spark, str(tmp_path)).count() == 0
