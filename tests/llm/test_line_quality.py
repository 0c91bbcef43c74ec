import re
from collections import Counter

from pyspark.sql import functions as F

from tagsift.llm import line_quality
from tagsift.llm.line_quality import judge_documents, repeated_words, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(inside),
    )


def statistics(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words


def test_statistics_equal_brute_force(spark, tiny_tables):
    # Made-up texts with repeats, odd white space and other scripts.
    odd = [None, "", " \n ", "a", "a b", "a b c a b c a b", "x x x x x", "a b\tc\rd", "é\n\né\n é\n#*$%&|<>", "日本 語 " * 9]
    docs = [(-1 - k, text, None) for k, text in enumerate(odd)] + [
        (r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{tiny_tables}/documents.parquet").collect()
    ]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = judge_documents(df).collect()
    assert len(rows) == len(docs)
    texts = {doc_id: text for doc_id, text, _ in docs}
    for r in rows:
        assert statistics(r) == brute_force(texts[r.row.doc_id]), texts[r.row.doc_id]
        n, repeated = r.n_words, r.n_repeat_words
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (r.base_failed and r.kept)


def test_lines_of_many_texts_are_removed_and_depleted_documents_rejected(spark):
    own = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    notice = " ".join(f"notice{i}" for i in range(100))
    docs = [(k, f"{notice}\n{own(k)}\nend {k}", "a", "extra") for k in range(6)]
    docs += [(10, f"{notice.upper()} \n\n{own(10)[:40]}", "a", None)]  # little of its own
    docs += [(11, f"{notice}\n{own(11)[:40]}", "b", None)]  # rare on its host
    docs += [(20 + k, own(99), "a", None) for k in range(9)]  # copies of one good text
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, n_words string")
    rows = {r.row.doc_id: r for r in judge_documents(df, max_texts_per_line=4).collect()}
    assert len(rows) == len(docs)
    assert [k for k, r in rows.items() if not r.kept] == [10]
    assert rows[3].clean_text == f"{own(3)}\nend 3"
    assert rows[11].clean_text == rows[11].row.text
    assert rows[3].row.n_words == "extra"
    assert judge_documents(df.limit(0)).count() == 0


def test_windows_that_agree_in_40_bits_of_their_hash_are_not_repeats(spark):
    # Made-up words: among three million windows, some pairs share the lowest 40 bits.
    word = F.concat(F.lit("w"), F.col("id").cast("string"))
    low = F.xxhash64(F.lit("a"), F.lit("b"), word).bitwiseAND((1 << 40) - 1)
    groups = spark.range(3_000_000).groupBy(low).agg(F.min(word).alias("one"), F.max(word).alias("other"))
    pair = groups.where("one != other").first()
    text = f"a b {pair.one} then a b {pair.other}"
    found = spark.createDataFrame([(text,), (f"{text} so a b {pair.one}",)], "text string")
    assert [r[0] for r in found.select(repeated_words(words(F.col("text")))).collect()] == [0, 6]


def test_line_limit_is_a_share_of_the_texts_of_a_source(spark):
    own = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    docs = [(k, f"shared line\n{own(k)}" if k < 60 else own(k), "small") for k in range(500)]
    docs += [(k, f"shared line\n{own(k)}" if k < 1120 else own(k), "large") for k in range(1000, 4000)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    cut = judge_documents(df).where("clean_text != row.text").select("row.doc_id").collect()
    assert sorted(r.doc_id for r in cut) == list(range(60))


def test_near_copies_keep_their_lines_and_menus_lose_all_of_theirs(spark):
    def near_copy(k, n_lines):
        lines = [[f"line{n_lines}x{i}word{j}" for j in range(60 // n_lines)] for i in range(n_lines)]
        lines[k % n_lines][k // n_lines % (60 // n_lines)] = f"edit{k}"
        return "\n".join(map(" ".join, lines))

    texts = {(n, k): near_copy(k, n) for n in (2, 3, 5, 10) for k in range(300)}
    menu = "home of all pages\nabout the pages\ncontact for pages"
    page = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    texts |= {(0, k): f"{menu}\n{page(k)}" for k in range(300)}
    docs = [(n, k, text, "a") for (n, k), text in texts.items()]
    rows = judge_documents(spark.createDataFrame(docs, "n int, k int, text string, source string")).collect()
    assert len(rows) == len(docs) and all(r.kept for r in rows)
    for r in rows:
        assert r.clean_text == (r.row.text if r.row.n else page(r.row.k))


def test_pages_made_mostly_of_one_menu_lose_it(spark):
    menu = "\n".join(" ".join(f"item{i}x{j}" for j in range(12)) for i in range(10))
    page = lambda n, k: " ".join(f"w{n}x{k}x{i}" for i in range(n))
    docs = [(n, k, f"{menu}\n{page(n, k)}", f"host{n}") for n in (10, 25, 40) for k in range(400)]
    rows = judge_documents(spark.createDataFrame(docs, "n int, k int, text string, source string")).collect()
    assert all(r.clean_text == page(r.row.n, r.row.k) for r in rows)
    kept = {r.row.n for r in rows if r.kept}
    assert 10 not in kept and 40 in kept


def test_texts_are_not_shuffled_to_meet_the_frequent_lines_of_their_host(spark, monkeypatch):
    plans = []

    def noted(keep):
        def kept(df):
            plans.append(df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
            return keep(df)

        return kept

    for name in ("stored", "checkpointed"):
        monkeypatch.setattr(line_quality, name, noted(getattr(line_quality, name)))
    page = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    # Null texts and hosts, copies and a text that is nothing but the shared line.
    docs = [(k, f"Shared  line\n{page(k // 2)}\nshared line", None if k % 3 else "a") for k in range(120)]
    docs += [(200, None, "a"), (201, "", None), (202, "shared line", "a"), (202, "shared line", "a")]
    rows = judge_documents(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        k = r.row.doc_id
        assert r.clean_text == (page(k // 2) if k < 200 else "")
        assert r.kept == (k < 200)
    shuffled = [found for plan in plans for found in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]
    assert shuffled and not any("text#" in columns for columns in shuffled)
