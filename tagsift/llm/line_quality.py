"""Document quality rules on word statistics and on lines that many documents share.

Rules on one document look at its length and at repeated word windows.  Across
documents, every line is normalised and hashed, and the distinct texts of a
host that contain it are counted.  Lines in a large share of the host's texts
(menus, notices, footers) are removed, and documents of which too little is left
are rejected.

Copies and near copies of a good document don't turn its lines into boilerplate.
Equal texts count once.  Where a line passes the limit, the texts around it are
compared by what they have besides such lines: ``n`` texts with mostly the same
word windows there count as one.  So do the copies of a text in which a word was
changed here or there, since the changed line's other windows are those of the line
that the copies share.

Everything runs as SQL expressions.  Text is never shuffled to count lines:
each line travels as a hash and a length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsift.sources.storage import checkpointed, stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in the windows by which texts are compared.
PAIR, RUN = 2, 4


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often lambdas inside refer to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), lambda w: w != "")


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def window_hashes(found: Column, window: int) -> Column:
    """Hash of each run of ``window`` words, in order."""
    return F.when(F.size(found) < window, F.array().cast("array<bigint>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.size(found) - window),
            lambda i: F.xxhash64(*(found[i + k] for k in range(window))),
        )
    )


def repeated_words(found: Column, window: int = 3) -> Column:
    """Number of words inside word windows that occur at least twice, the first time included."""

    def covered(places: Column) -> Column:
        new = F.transform(
            places,
            lambda p, k: F.when(k == 0, window).otherwise(F.least(F.lit(window), p - places[k - 1])),
        )
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeats(keys: Column) -> Column:
        same = F.filter(
            keys,
            lambda x, k: F.coalesce(x["hash"] == F.get(keys, k + 1)["hash"], F.lit(False))
            | F.coalesce(x["hash"] == F.get(keys, k - 1)["hash"], F.lit(False)),
        )
        return let(F.sort_array(F.transform(same, lambda x: x["place"])), covered)

    def windows(hashes: Column) -> Column:
        keys = F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("place")))
        # Most texts repeat no window and need no sorting.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(keys), repeats)
        )

    return let(let(found, lambda w: window_hashes(w, window)), windows)


def line_key(line: Column) -> Column:
    """Hash of a line in lower case with single spaces."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: without(line, SPACES) != "")


def line_statistics(lines: Column) -> Column:
    """Repeated lines, and characters in distinct lines."""
    distinct = F.array_distinct(lines)
    return F.struct(
        (F.size(lines) - F.size(distinct)).cast("long").alias("repeated"),
        F.aggregate(distinct, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("chars"),
    )


def sample_of(lines: Column, window: int, size: int = 8) -> Column:
    """The lowest hashes of the lines' word windows; nearly equal texts have most of them in common."""

    def lowest(found: Column) -> Column:
        hashes = window_hashes(found, window)
        return F.when(F.size(found) < window, F.array(F.xxhash64(found))).otherwise(
            F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)
        )

    return let(words(F.array_join(lines, " ")), lowest)


def lines_of(texts: DataFrame, *columns: str) -> DataFrame:
    """The given columns with the key and the length of each line that has words."""
    return texts.select(*columns, F.explode(lines_with_words(F.col("text"))).alias("found")).select(
        *columns, line_key(F.col("found")).alias("line"), F.length("found").alias("size")
    )


def texts_with_lines(rows: DataFrame, known: DataFrame) -> DataFrame:
    """host, content, text, limit, frequent: texts that have some of their host's ``known`` lines, with these.

    ``known`` has one row per host, so it is usually small enough to go to the texts.
    """
    frequent = F.array_intersect(F.transform(lines_with_words(F.col("text")), line_key), "known")
    found = rows.join(known, "host").select("host", "content", "text", "limit", frequent.alias("frequent"))
    return found.where(F.size("frequent") > 0)


def compared_windows(texts: DataFrame, carried: DataFrame) -> DataFrame:
    """host, content, length, window, shared: hashed word windows by which texts are compared.

    A text gives a sample of the windows in its other lines; ``shared`` is null there.
    One text for each frequent line gives that line's word pairs, with the number of
    texts that have the line.
    """
    examples = carried.groupBy("host", "line").agg(F.count("*").alias("shared"), F.min("content").alias("content"))
    # Stored, since a join with a table known to be small doesn't shuffle the texts.
    examples = stored(examples.groupBy("content").agg(F.collect_list(F.struct("line", "shared")).alias("examples")))
    own = F.filter(
        F.array_distinct(lines_with_words(F.col("text"))),
        lambda x: ~F.array_contains(F.col("frequent"), line_key(x)),
    )

    def part(length: int, windows: Column, shared: Column) -> Column:
        return F.struct(F.lit(length).alias("length"), windows.alias("windows"), shared.cast("long").alias("shared"))

    def of_example(example: Column) -> Column:
        line = F.filter(F.split("text", "\n"), lambda x: line_key(x) == example["line"])[0]
        return part(PAIR, let(words(line), lambda w: window_hashes(w, PAIR)), example["shared"])

    samples = F.array(*[part(n, sample_of(F.col("own"), n), F.lit(None)) for n in (PAIR, RUN)])
    none = F.filter(samples, lambda x: F.lit(False))
    return (
        texts.join(examples, "content", "left")
        .withColumn("own", own)
        .select(
            "host",
            "content",
            F.inline(
                F.concat(
                    F.when(F.size("own") > 0, samples).otherwise(none),
                    F.when(F.col("examples").isNull(), none).otherwise(F.transform("examples", of_example)),
                )
            ),
        )
        .select("host", "content", "length", F.explode("windows").alias("window"), "shared")
        .distinct()
    )


def weigh_texts(texts: DataFrame, carried: DataFrame) -> DataFrame:
    """content, weight: 1 for a text unlike all others of its host, 1/n for each of n near copies.

    ``carried`` has the frequent lines of each text, which are left out of the
    comparison.  What is left is compared with that of other texts by longer windows,
    and with the frequent lines by word pairs.  Texts without any other line are missing.
    """
    compared = stored(compared_windows(texts, carried))
    windows = compared.where("shared is null").drop("shared")
    keys = ["host", "length", "window"]
    of_lines = compared.where("shared is not null").groupBy(*keys).agg(F.max("shared").alias("shared"))
    own_texts = F.when(F.col("length") == RUN, F.col("own")).otherwise(1)
    texts = (
        windows.groupBy(*keys)
        .agg(F.count("*").alias("own"))
        .join(of_lines, keys, "left")
        .select(*keys, F.greatest(own_texts, "shared").alias("n"))
    )

    def common(length: int, part: float) -> Column:
        """The number of texts that share a window, for one of the more common windows."""
        found = F.sort_array(F.collect_list(F.when(F.col("length") == length, F.col("n"))), asc=False)
        return F.get(found, F.floor(F.size(found) * part).cast("int"))

    # An edit changes a few windows, so a text doesn't go by its rarest ones.
    return windows.join(texts, keys).groupBy("content").agg(
        (1 / F.greatest(common(RUN, 0.25), common(PAIR, 0.5))).alias("weight")
    )


def judge_documents(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    max_texts_per_line: int = 20,
    max_share: float = 0.05,
    min_left: float = 0.2,
    min_words: int = 50,
    max_repeated: float = 0.5,
) -> DataFrame:
    """Each input row as struct ``row``, with its statistics, verdict and cleaned text.

    Columns besides ``row``: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too few words, or too many in repeated
    windows), kept, and clean_text, the text without the lines that more than the
    share ``max_share`` of the host's distinct texts contain, and more than
    ``max_texts_per_line`` of them; near copies count as one text.  ``kept`` is false
    where base_failed is true or less than ``min_left`` of the characters in
    distinct lines is left.

    Null texts count as empty and fail; a null host is a host of its own;
    repeated rows get the same verdict; an empty table gives no rows; other
    columns, whatever their names, stay inside ``row``.
    """
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
        F.coalesce(docs[host_col].cast("string"), F.lit("")).alias("host"),
    ).withColumn("content", F.xxhash64("host", "text"))

    hosts = rows.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    limit = F.greatest(F.lit(max_texts_per_line), F.lit(max_share) * F.col("texts"))
    known = stored(
        lines_of(rows, "host", "content")
        .groupBy("host", "line")
        .agg(F.countDistinct("content").alias("n"))
        .where(F.col("n") > max_texts_per_line)
        .join(hosts, "host")
        .where(F.col("n") > limit)
        .groupBy("host")
        .agg(F.collect_list("line").alias("known"), F.first(limit).alias("limit"))
    )
    texts = stored(texts_with_lines(rows, known))
    # One row per distinct text and frequent line; copies collapse here.
    carried = checkpointed(
        lines_of(texts, "host", "content", "limit", "frequent")
        .where(F.array_contains("frequent", F.col("line")))
        .groupBy("host", "content", "line")
        .agg(F.max("size").alias("size"), F.first("limit").alias("limit"))
    )
    removed = (
        carried.join(weigh_texts(texts, carried), "content")
        .groupBy("host", "line")
        .agg(F.sum("weight").alias("texts"), F.first("limit").alias("limit"))
        .where(F.col("texts") > F.col("limit"))
        .select("host", "line")
    )
    lost = (
        carried.join(removed, ["host", "line"], "left_semi")
        .groupBy("content")
        .agg(F.collect_list("line").alias("lost"), F.sum("size").alias("lost_chars"))
    )

    text, found = F.col("text"), words(F.col("text"))
    judged = rows.select(
        "row",
        "text",
        "content",
        F.size(found).cast("long").alias("n_words"),
        F.length(without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines_with_words(text), line_statistics).alias("lines"),
        repeated_words(found).cast("long").alias("n_repeat_words"),
    ).join(lost, "content", "left")
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") > F.lit(max_repeated) * F.col("n_words")
    )
    left = F.col("lines.chars") - F.coalesce("lost_chars", F.lit(0))
    cleaned = F.array_join(
        F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(F.col("lost"), line_key(x))), "\n"
    )
    return judged.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        F.col("lines.repeated").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (left >= F.lit(min_left) * F.col("lines.chars"))).alias("kept"),
        F.when(F.col("lost").isNull(), text).otherwise(cleaned).alias("clean_text"),
    )
