"""Training samples from conversations, within a token budget.

Turns are marked with control strings, and control strings inside texts are
escaped reversibly.  Prefix sums of turn sizes cut a conversation at turns into
spans of about the same size.  Each span becomes a sample: the system turn in
force first, then a limited part of the turns before the span, then its own turns.
Only assistant texts of a sample's own turns count for the loss, so each is
learned once, however often it is repeated as context.

Everything runs as SQL expressions.  Sums over long conversations are taken in
blocks of turns, so no step holds a whole conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"
MARK_TOKENS = 2


def escape(text: Column) -> Column:
    """Put a backslash before each bar that ``<`` and any backslashes precede."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def token_estimate(text: Column) -> Column:
    """Words, numbers and other signs, a fair guess at a text's tokens."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]"))


def positions(turns: DataFrame, block: int) -> DataFrame:
    """Add ``place``, the turn's rank in its conversation, ``before``, the tokens before it,
    and ``system``, the place of the latest system turn before it.

    Blocks of turns are summed up on their own, then the blocks' totals in order.
    """
    blocks = turns.withColumn("block", F.floor(F.coalesce("turn", F.lit(0)) / block))
    own = Window.partitionBy("conv", "block").orderBy("turn", "role", "text")
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    system = F.when(F.col("role") == "system", F.col("place"))
    inside = blocks.withColumn("place", F.row_number().over(own) - 1).withColumns(
        {"before": F.coalesce(F.sum("tokens").over(earlier), F.lit(0)), "system": F.max(system).over(earlier)}
    )
    order = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        inside.groupBy("conv", "block")
        .agg(F.count("*").alias("n"), F.sum("tokens").alias("sum"), F.max(system).alias("last"))
        .withColumn("n_before", F.coalesce(F.sum("n").over(order), F.lit(0)))
        .select(
            F.col("conv").alias("c"),
            F.col("block").alias("b"),
            "n_before",
            F.max(F.col("n_before") + F.col("last")).over(order).alias("system_before"),
            F.coalesce(F.sum("sum").over(order), F.lit(0)).alias("sum_before"),
        )
    )
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b"))
    return inside.join(totals, same).select(
        "conv",
        "role",
        "text",
        "tokens",
        (F.col("place") + F.col("n_before")).alias("place"),
        (F.col("before") + F.col("sum_before")).alias("before"),
        F.coalesce(F.col("system") + F.col("n_before"), "system_before").alias("system"),
    )


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    budget: int = 1024,
    history: int = 256,
    block: int = 1024,
) -> DataFrame:
    """Samples of one row each: conv, span, text and segments.

    ``text`` is the formatted sample.  ``segments`` says for each of its turns
    where its mark and its escaped text start, how long the text is, whether it is
    ``new`` here or repeated, its ``place`` in the conversation, and whether it is
    a ``target`` of the loss.  A sample holds new turns that start within
    ``budget - history`` estimated tokens of each other, at most ``history``
    tokens' worth of turns before them, and the latest system turn before them.  Only
    that turn or a single long one can exceed the budget.

    Null texts and roles count as empty; null conversation ids form one
    conversation; rows with equal turn numbers are ordered by role and text and
    all kept; an empty table gives no samples; other columns are ignored.
    """
    size = budget - history
    known = turns.select(
        turns[conv_col].alias("conv"),
        turns[turn_col].alias("turn"),
        F.coalesce(turns[role_col].cast("string"), F.lit("")).alias("role"),
        F.coalesce(turns[text_col].cast("string"), F.lit("")).alias("text"),
    ).withColumn("tokens", token_estimate(F.col("text")) + MARK_TOKENS)
    placed = positions(known, block).withColumn("span", F.floor(F.col("before") / size))

    first = placed.groupBy("conv", "span").agg(F.min_by("system", "place").alias("at"))
    first = first.select(F.col("conv").alias("c"), F.col("span").alias("to"), "at")
    system = placed.where("role = 'system'").join(
        first, F.col("conv").eqNullSafe(F.col("c")) & (F.col("place") == F.col("at"))
    )
    past = placed.where("role != 'system'").withColumn(
        "to", F.floor((F.col("before") + history) / size)
    ).where("to > span")
    columns = ["conv", "place", "role", "text"]
    rows = (
        placed.select(*columns, F.col("span"), F.lit(True).alias("new"))
        .unionByName(system.select(*columns, F.col("to").alias("span"), F.lit(False).alias("new")))
        .unionByName(past.select(*columns, F.col("to").alias("span"), F.lit(False).alias("new")))
    )
    return build_samples(rows)


def build_samples(rows: DataFrame) -> DataFrame:
    """Put the turns of each conversation and span together; spans without new turns are dropped."""
    turn = F.struct(
        (F.col("role") != "system").alias("later"),
        "place",
        "new",
        (F.col("new") & (F.col("role") == "assistant")).alias("target"),
        F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>")).alias("mark"),
        escape(F.col("text")).alias("body"),
    )
    samples = rows.groupBy("conv", "span").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.max("new").alias("any_new")
    )
    turns = F.col("turns")
    sizes = F.transform(turns, lambda t: F.length(t["mark"]) + F.length(t["body"]) + len(END))
    ends = F.aggregate(
        sizes,
        F.array(F.lit(0)),
        lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)),
    )
    segments = F.transform(
        F.arrays_zip(turns.alias("t"), F.slice(F.col("ends"), 1, F.size(turns)).alias("at")),
        lambda x: F.struct(
            x["at"].alias("mark"),
            (x["at"] + F.length(x["t"]["mark"])).alias("start"),
            F.length(x["t"]["body"]).alias("length"),
            x["t"]["place"].alias("place"),
            x["t"]["new"].alias("new"),
            x["t"]["target"].alias("target"),
        ),
    )
    text = F.array_join(F.transform(turns, lambda t: F.concat(t["mark"], t["body"], F.lit(END))), "")
    return (
        samples.where("any_new")
        .withColumn("ends", ends)
        .select("conv", "span", text.alias("text"), segments.alias("segments"))
    )


def read_turns(samples: DataFrame) -> DataFrame:
    """The new turns of formatted samples: conv, place, role, text, target.

    ``sample_chars`` is the length of the whole sample at its first new turn, else 0.
    """
    new = F.filter("segments", lambda s: s["new"])
    cut = samples.select("conv", "text", F.posexplode(new).alias("k", "s"))
    part = lambda start, length: unescape(F.substring(F.col("text"), start + 1, length))
    return cut.select(
        "conv",
        "s.place",
        part(F.col("s.mark") + 2, F.col("s.start") - F.col("s.mark") - 4).alias("role"),
        part(F.col("s.start"), F.col("s.length")).alias("text"),
        "s.target",
        F.when(F.col("k") == 0, F.length("text")).otherwise(0).alias("sample_chars"),
    )


def conversation_digests(samples: DataFrame) -> DataFrame:
    """What the samples of each conversation hold, read back from their text.

    All turns once and in order, and the texts under the loss mask, as digests.
    A digest needs a conversation's whole text in one place; nothing else does.
    """
    turns = F.array_sort(F.collect_list(F.struct("place", "role", "text", "target")))
    read = read_turns(samples).groupBy("conv").agg(
        turns.alias("turns"), F.sum("sample_chars").alias("formatted_chars")
    )
    every = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["target"]), lambda t: t["text"]), "")
    return read.withColumn("loss", loss).select(
        F.col("conv").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
