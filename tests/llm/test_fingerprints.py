import re

from pyspark.sql import functions as F

from tagsift.llm.fingerprints import changed_sections, fingerprint, likeness, sections

TEXTS = [None, "", "a", "a ", "a\nb", "a b", "a. b", "a.  b", "\n", "One. Two! Three?\nFour", "x" * 100_000]


def test_equal_texts_and_only_they_have_equal_fingerprints(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS + TEXTS], "text string")
    prints = {}
    for r in df.select("text", fingerprint(F.col("text")).alias("p")).collect():
        assert prints.setdefault(r.text or "", r.p) == r.p
    assert len(set(prints.values())) == len(prints)


def test_an_edit_changes_only_its_own_sections(spark):
    paragraphs = [f"paragraph {k} with some words of its own.\n" for k in range(400)]
    old = "".join(paragraphs)
    new = "".join(paragraphs[:200] + ["something new here.\n"] + paragraphs[200:])
    r = (
        spark.createDataFrame([(old, new, "all other words.")], "old string, new string, other string")
        .select(*(fingerprint(F.col(c)).alias(c) for c in ("old", "new", "other")))
        .select(
            likeness(F.col("old"), F.col("new")).alias("near"),
            likeness(F.col("old"), F.col("old")).alias("same"),
            likeness(F.col("old"), F.col("other")).alias("far"),
            changed_sections(F.col("old"), F.col("new")).alias("changed"),
            F.size(sections(F.col("new"))).alias("n"),
        )
        .first()
    )
    assert (r.same, r.far) == (1, 0)
    assert 0.99 < r.near < 1
    assert 1 <= len(r.changed) <= 2 < 20 < r.n


def test_long_texts_without_sentence_ends_keep_what_an_edit_leaves_alone(spark):
    # Made-up texts: a list, characters of a script without spaces, one with pairs of code units, one letter.
    listed = " ".join(f"item{k * k}" for k in range(400))
    signs = "".join(chr(0x4E00 + k * k % 5003) for k in range(3000))
    rare = "".join(chr(0x1F300 + k * k % 509) for k in range(3000))
    texts = [listed, signs, rare, "x" * 3000]
    rows = [(k, t, t[: len(t) // 2] + "!" + t[len(t) // 2 :]) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "k int, old string, new string")
    near = df.select("k", likeness(fingerprint(F.col("old")), fingerprint(F.col("new"))).alias("near"))
    found = dict(near.collect())
    assert all(0.9 < found[k] < 1 for k in range(3))
    assert 0 < found[3] < 1


def test_fingerprints_are_much_shorter_than_texts(spark):
    text = "".join(f"Sentence {k} has a few words, {k * k} of them or so. " for k in range(500))
    size = spark.createDataFrame([(text,)], "text string").select(F.length(fingerprint(F.col("text")))).first()[0]
    assert size < len(text) / 4


def test_an_empty_table_has_no_fingerprints(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(likeness(fingerprint(F.col("text")), fingerprint(F.col("text")))).count() == 0


def test_paragraphs_end_after_line_breaks_and_marks_with_a_space(spark):
    odd = [" a", "\n\n a.\n", ". . .", "a.b! c?  d… e。 f", "a .\tb. \n", " \n \n", "end. "]
    texts = [t or "" for t in TEXTS if len(t or "") < 200] + odd
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprint(F.col("text")).alias("p"))
    for r in df.collect():
        parts = [p for section in r.p.split(";")[1:] for p in section.split(":")[1].split(",")]
        assert len(parts) == len(re.split(r"(?<=\n)|(?<=[.!?…。！？] )", r.text)), r.text


def test_likeness_counts_paragraphs_but_not_sections(spark):
    lines = [f"line {k}\n" for k in range(60)]
    rows = [("".join(lines), "".join(lines[:20] + lines[40:])), ("a", None), (None, None), ("", "a\n"), ("a\na\n", "a\n")]
    prints = spark.createDataFrame(rows, "one string, other string").select(
        *(F.when(F.col(c).isNotNull(), fingerprint(F.col(c))).alias(c) for c in ("one", "other"))
    )
    near = prints.cache().select(likeness(F.col("one"), F.col("other")))
    # Both texts end in an empty paragraph.
    assert [r[0] for r in near.collect()] == [2 * 41 / (61 + 41), None, None, 2 / 3, 1]
    # One pattern takes a fingerprint apart; nothing is replaced in it first.
    assert "regexp_replace" not in near._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    prints.unpersist()
