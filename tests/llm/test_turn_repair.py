import heapq
import random
import re
import uuid

from tagsift.llm import turn_repair
from tagsift.llm.turn_repair import cheapest_edits, ordered_turns, plan_repairs, planned_turns, repaired_turns
from tagsift.sources.storage import shared_path

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault string"


def searched(initials: str, faults: str) -> tuple[int, str]:
    """The least pair of cost and letters, by trying edits in that order."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, k, roles = heapq.heappop(heap)
        state = (k, "s" in roles, roles[-1:])
        if state in seen:
            continue
        seen.add(state)
        if k == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        steps = [(2, "I", k, roles + r) for r in "ua"]
        if k < len(initials):
            steps.append((3, "D", k + 1, roles))
            if faults[k] not in "bd":
                extra = faults[k] == "t"
                steps.append((extra, "K", k + 1, roles + initials[k]))
                steps += [(2 + extra, "R", k + 1, roles + r) for r in "ua"]
        for more, letter, at, then in steps:
            if re.fullmatch("s?(ua)*u?", then):
                heapq.heappush(heap, (cost + more, audit + letter, at, then))
    raise AssertionError("no way through")


def test_edits_equal_a_search_through_all(monkeypatch):
    rng = random.Random(5)
    cases = [("".join(rng.choices("suauaua-", k=n)), "".join(rng.choices("---tbd", k=n))) for n in list(range(9)) * 60]
    expected = [searched(*case) for case in cases]
    for window in (1, 3, 256):
        monkeypatch.setattr(turn_repair, "WINDOW", window)
        assert [cheapest_edits(*case) for case in cases] == expected
    for initials, faults in cases:
        _, audit = cheapest_edits(initials, faults)
        places, roles = planned_turns(initials, audit)
        result = "".join(role[0] if role else initials[place] for place, role in zip(places, roles))
        assert re.fullmatch("(s?(ua)+)?", result)


def test_a_very_long_conversation():
    cost, audit = cheapest_edits("ua" * 20_000 + "a", "-" * 40_001)
    assert (cost, len(audit), audit[-1]) == (2, 40_002, "K")


def test_faults_and_repaired_turns(spark):
    # Made-up chat turns with every kind of fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"),
        (2, 0, "user", " \n"), (2, 1, None, None), (3, None, "user", "Why? "), (3, 2, "user", "Because."),
        (None, None, "assistant", "Alone."), (None, None, "assistant", "Alone."),
    ]
    df = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    turns = ordered_turns(df, shared_path(spark, "turn-repair", uuid.uuid4().hex))
    plans = plan_repairs(turns, block=2)
    found = {r.conv: tuple(r)[1:8] for r in plans.collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDK"),
        2: (0, 2, 0, 0, 1, 6, "DD"),
        3: (0, 0, 0, 0, 1, 2, "KR"),
        None: (0, 0, 1, 0, 1, 5, "IKD"),
    }
    repaired = {}
    for r in repaired_turns(turns, plans).orderBy("place").collect():
        repaired.setdefault(r.conv, []).append((r.role, r.text))
    assert repaired == {
        1: [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello")],
        3: [("user", "Why? "), ("assistant", "Because.")],
        None: [("user", ""), ("assistant", "Alone.")],
    }


def test_empty_table(spark):
    turns = ordered_turns(spark.createDataFrame([], SCHEMA), shared_path(spark, "turn-repair", uuid.uuid4().hex))
    plans = plan_repairs(turns)
    assert plans.count() == repaired_turns(turns, plans).count() == 0
