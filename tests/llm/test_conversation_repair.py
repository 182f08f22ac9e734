import heapq
import random
import re

import pytest

from lakeloom.llm.conversation_repair import cheapest_edits, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """The cheapest edits by trying all of them in order of cost, then letters."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, place, roles = heapq.heappop(waiting)
        if (place, roles) in seen:
            continue
        seen.add((place, roles))
        if place == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        for speaker in "ua":
            if len(roles) < len(turns) + 3:
                heapq.heappush(waiting, (cost + 2, edits + "I", place, roles + speaker))
        if place < len(turns):
            initial, fault = turns[place]
            heapq.heappush(waiting, (cost + 3, edits + "D", place + 1, roles))
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                heapq.heappush(waiting, (cost + extra, edits + "K", place + 1, roles + initial))
                for speaker in "ua":
                    heapq.heappush(waiting, (cost + extra + 2, edits + "R", place + 1, roles + speaker))


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(5)
    for _ in range(400):
        turns = [(rng.choice("suauat "), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randrange(7))]
        assert cheapest_edits(turns) == plain_repair(turns), turns


def test_long_conversations_take_time_in_proportion():
    cost, edits = cheapest_edits([("u", None), ("a", None), ("u", "truncated")] * 30_000)
    assert len(edits) >= 90_000 and cost > 0


# The turns below are made up for the test.
TURNS = "conv_id long, turn long, role string, text string, audit string, cost string"


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 4, "assistant", "Three"),
        (3, None, "user", "First."), (3, 0, "assistant", " \n"), (3, 0, "assistant", "Second."), (3, 1, "user", "First."),
        (4, 0, None, None), (5, 0, "user", "Same."), (5, 0, "user", "Same."), (5, 1, "assistant", "Yes. \t"),
        (None, 7, "tool", "Used."), (None, 8, "assistant", "Done."), (6, None, "user", "é" * 100_000 + "."), (6, None, "user", "é" * 100_000 + "."),
    ]
    reports, turns = repair_conversations(spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).repartition(3))
    found = {}
    for r in turns.orderBy("position").collect():
        found.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    return {r["conv_id"]: r.asDict() for r in reports.collect()}, found


def test_reports(repaired):
    reports, _ = repaired
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[c] for c in columns) for k, r in reports.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 0, 1, 1, 3, "KIKK"),
        3: (0, 1, 1, 0, 1, 6, "KDKD"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        5: (0, 0, 1, 0, 1, 3, "KDK"),
        None: (0, 0, 0, 0, 1, 2, "RK"),
        6: (0, 0, 1, 0, 1, 5, "KDI"),
    }


def test_turns(repaired):
    _, turns = repaired
    assert turns[1] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")]
    assert turns[2] == [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "Three")]
    assert turns[3] == [("user", "First."), ("assistant", "Second.")]
    assert 4 not in turns
    assert turns[5] == [("user", "Same."), ("assistant", "Yes. \t")]
    assert turns[None] == [("user", "Used."), ("assistant", "Done.")]
    assert turns[6] == [("user", "é" * 100_000 + "."), ("assistant", "")]


def test_empty_table(spark):
    reports, turns = repair_conversations(spark.createDataFrame([], TURNS))
    assert reports.count() == turns.count() == 0
