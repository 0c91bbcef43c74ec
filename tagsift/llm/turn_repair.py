"""Repair of conversations whose turns were lost, repeated, cut off or mislabelled.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  :func:`plan_repairs` finds for each conversation the
cheapest edits that make it sound; :func:`repaired_turns` carries them out.

The edits are a shortest path.  Its nodes are the places between turns, each with
what the next turn has to be.  A path's weight is one integer: the cost in its
high digits, then the edits' letters in places of fixed width, the first edit
highest and zeros after the last.  The smallest integer is the cheapest path, and
of several the one whose letters come first in the alphabet.

Only one letter and a mark for each turn are gathered by conversation; texts are
not.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.operators.ranking import rank_within

SPACES = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: Letters as digits, in alphabetical order; zero ends the letters.
DIGIT = {DELETE: 1, INSERT: 2, KEEP: 3, REROLE: 4}
LETTER = {digit: letter for letter, digit in DIGIT.items()}
BITS = 3

#: What is there so far: nothing, a system turn, an open question, whole pairs.
START, SYSTEM, ASKED, ANSWERED = range(4)
#: From each state, the state after a turn with that initial.
NEXT = ({"s": SYSTEM, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED})
#: The only turn that an edit can put there, by its initial.
NEEDED = ("u", "u", "a", "u")
NEW_ROLE = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
#: Turns whose letters fit one weight.
WINDOW = 256


def window_weights(initials: str, faults: str, after: list[int]) -> tuple[list[int], int]:
    """Weights of the cheapest paths from each state before a window of turns.

    ``after`` has the costs from each state behind the window.  Paths of equal cost
    from one node differ in their first letter, so the letters behind the window
    don't matter.  Also returns the number of digits.
    """
    digits = 3 * len(initials) + 2
    cost_at = BITS * digits
    top = BITS * (digits - 1)
    letters = (1 << cost_at) - 1

    def before(letter: str, cost: int, weight: int) -> int:
        """The weight with one more edit in front."""
        return (((weight >> cost_at) + cost) << cost_at) | (DIGIT[letter] << top) | ((weight & letters) >> BITS)

    def with_inserts(weights: list[int]) -> list[int]:
        for _ in range(2):  # two new turns are a whole pair; more are never cheaper
            weights = [
                min(w, before(INSERT, COST[INSERT], weights[NEXT[state][NEEDED[state]]]))
                for state, w in enumerate(weights)
            ]
        return weights

    weights = [cost << cost_at for cost in after]
    if not initials:
        return with_inserts(weights), digits
    for initial, fault in zip(reversed(initials), reversed(faults)):
        options = [before(DELETE, COST[DELETE], w) for w in weights]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for state in range(4):
                edited = weights[NEXT[state][NEEDED[state]]]
                options[state] = min(options[state], before(REROLE, COST[REROLE] + extra, edited))
                if initial in NEXT[state]:
                    kept = weights[NEXT[state][initial]]
                    options[state] = min(options[state], before(KEEP, COST[KEEP] + extra, kept))
        weights = with_inserts(options)
    return weights, digits


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the edits that make a conversation sound."""
    never = COST[DELETE] * len(initials) + 10
    starts = range(0, len(initials), WINDOW)
    weights, digits = window_weights("", "", [0, never, never, 0])
    windows = [(weights, digits)]
    for start in reversed(starts):
        after = [w >> (BITS * digits) for w in weights]
        end = start + WINDOW
        weights, digits = window_weights(initials[start:end], faults[start:end], after)
        windows.append((weights, digits))
    cost = weights[START] >> (BITS * digits)

    state, place, edits = START, 0, []
    for weights, digits in reversed(windows):
        weight = weights[state]
        for k in range(digits - 1, -1, -1):
            digit = (weight >> (BITS * k)) & ((1 << BITS) - 1)
            if not digit:
                break
            letter = LETTER[digit]
            edits.append(letter)
            if letter == KEEP:
                state = NEXT[state][initials[place]]
            elif letter != DELETE:
                state = NEXT[state][NEEDED[state]]
            place += letter != INSERT
    return cost, "".join(edits)


def planned_turns(initials: str, edits: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn of the result: its place before, null if it is new, and its role if it gets one."""
    state, place, places, roles = START, 0, [], []
    for letter in edits:
        if letter != DELETE:
            initial = initials[place] if letter == KEEP else NEEDED[state]
            places.append(None if letter == INSERT else place)
            roles.append(None if letter == KEEP else NEW_ROLE[initial])
            state = NEXT[state][initial]
        place += letter != INSERT
    return places, roles


def text_fault(text: Column) -> Column:
    """Whether a text is blank or, having no end mark, cut off."""
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    return F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)


def ordered_turns(
    turns: DataFrame,
    folder: str,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """conv, turn, role, text, ``place`` in the conversation from 0, and ``fault``.

    The first fault of a turn counts: its text is blank; an earlier turn has the same
    role and text; its text doesn't end in a full stop, exclamation or question mark.

    Turns are ordered by number, null first, then by role and text.  Null roles and
    texts count as empty; null conversation ids form one conversation; repeated rows
    are duplicates; an empty table gives no rows; other columns are ignored.
    """
    known = turns.select(
        turns[conv_col].alias("conv"),
        turns[turn_col].alias("turn"),
        F.coalesce(turns[role_col].cast("string"), F.lit("")).alias("role"),
        F.coalesce(turns[text_col].cast("string"), F.lit("")).alias("text"),
    )
    known = known.withColumn("said", F.xxhash64("role", "text")).withColumn("fault", text_fault(F.col("text")))
    order = [F.col("turn"), F.col("role"), F.col("text")]
    placed = rank_within(known, "conv", order, "rank", folder).withColumn("place", F.col("rank") - 1)
    first = placed.groupBy(F.col("conv").alias("c"), "said").agg(F.min("place").alias("p"))
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("place") == F.col("p"))
    repeated = F.col("p").isNull() & (F.col("fault") != BLANK)
    return placed.join(first.select("c", "p"), same, "left").select(
        "conv", "turn", "role", "text", "place", F.when(repeated, DUPLICATE).otherwise(F.col("fault")).alias("fault")
    )


def plan_repairs(turns: DataFrame, block: int = 4096) -> DataFrame:
    """One row for each conversation of :func:`ordered_turns`, with its faults and their repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the
    turns with that fault; ``illegal`` the neighbours whose roles don't fit.  ``cost``
    and ``audit`` are the repair's cost and its edits' letters, ``initials`` the turns'
    roles in short.
    """
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.col("fault"))
    in_order = lambda parts: F.array_join(F.transform(F.array_sort(parts), lambda p: p["code"]), "")
    blocks = turns.groupBy("conv", F.floor(F.col("place") / block).alias("at")).agg(
        in_order(F.collect_list(F.struct("place", code.alias("code")))).alias("code")
    )
    codes = blocks.groupBy("conv").agg(in_order(F.collect_list(F.struct("at", "code"))).alias("code"))
    gaps = turns.groupBy(F.col("conv").alias("c")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    coded = codes.join(gaps, F.col("conv").eqNullSafe(F.col("c"))).select("conv", "gaps", "code")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for code in batch.column(2).to_pylist():
                initials, faults = code[::2], code[1::2]
                illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
                counts = [faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
                rows.append((*counts, illegal, *cheapest_edits(initials, faults), initials))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), PLAN)] if rows else [pa.array([], f.type) for f in PLAN]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["conv", "gaps", *(f.name for f in PLAN)])

    schema = T.StructType([coded.schema["conv"], coded.schema["gaps"]])
    for field in PLAN:
        schema = schema.add(field.name, "string" if field.type == pa.string() else "long")
    return coded.mapInArrow(plan, schema)


PLAN = [pa.field(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")] + [
    pa.field(c, pa.string()) for c in ("audit", "initials")
]


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """conv, place, role and text of the turns after repair; new turns have empty texts."""
    def carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (initials, audit) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                places, roles = planned_turns(initials, audit)
                conv = batch.column(0).take(pa.array([k] * len(places), pa.int32()))
                columns = [conv, pa.array(range(len(places)), pa.int64()), pa.array(places, pa.int64()), pa.array(roles, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["c", "new_place", "old_place", "new_role"])

    schema = T.StructType([T.StructField("c", plans.schema["conv"].dataType)])
    schema = schema.add("new_place", "long").add("old_place", "long").add("new_role", "string")
    planned = plans.select("conv", "initials", "audit").mapInArrow(carry_out, schema)
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("place") == F.col("old_place"))
    return planned.join(turns.select("conv", "place", "role", "text"), same, "left").select(
        F.col("c").alias("conv"),
        F.col("new_place").alias("place"),
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
