"""Cheapest edits of conversations against a search through all edits, on turns made for the tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from plazalytics.llm import repair

SOUND = re.compile("(s?(ua)+)?")


def cheapest_by_search(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The first complete and sound result when edits are tried by cost, then letters."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, letters, at, roles = heapq.heappop(waiting)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, letters
        if (letters, at, roles) in done or letters.endswith("III") or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((letters, at, roles))
        for role in "ua":
            heapq.heappush(waiting, (cost + 2, letters + "I", at, roles + role))
        if at < len(turns):
            role, must_go, cut = turns[at]
            heapq.heappush(waiting, (cost + 3, letters + "D", at + 1, roles))
            if not must_go:
                heapq.heappush(waiting, (cost + cut, letters + "K", at + 1, roles + (role[:1] or "-")))
                for new in "ua":
                    heapq.heappush(waiting, (cost + cut + 2, letters + "R", at + 1, roles + new))
    raise AssertionError("no repair")


def test_edits_equal_a_search_through_all():
    rng = random.Random(11)
    for _ in range(300):
        turns = [(rng.choice(["user", "assistant", "assistant", "system", "tool", ""]), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(0, 6))]
        assert repair.cheapest_edits(turns) == cheapest_by_search(turns), turns


@pytest.mark.parametrize("at_once", [1, 3])
def test_edits_do_not_depend_on_how_many_turns_are_looked_at_together(monkeypatch, at_once):
    rng = random.Random(12)
    cases = [[(rng.choice("uuaas"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(1, 40))] for _ in range(100)]
    whole = [repair.cheapest_edits(turns) for turns in cases]
    monkeypatch.setattr(repair, "TURNS_AT_ONCE", at_once)
    assert [repair.cheapest_edits(turns) for turns in cases] == whole


def test_a_very_long_conversation():
    turns = [("user" if k % 2 == 0 else "assistant", k % 1000 == 7, False) for k in range(100_000)]
    cost, letters = repair.cheapest_edits(turns)
    assert cost == 100 * 5 and len(letters) == 100_100  # each turn that goes is replaced


def test_faults_and_repaired_turns(spark):
    # Made up for the test.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "and"), (1, None, "system", " \t"),
        (2, 5, "assistant", "Only me!"), (3, None, None, None), (4, 0, "user", "Q?"), (4, 1, "assistant", "A."),
    ]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, cost int, id string")
    found = {r.conv_id: r for r in repair.repair_conversations(table).collect()}
    told = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.turns]) for k, r in found.items()}
    pair = [("user", "Hi."), ("assistant", "Yes.")]
    assert told == {
        1: (2, 1, 1, 1, 1, 9, "DKKDD", pair),
        2: (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "Only me!")]),
        3: (0, 1, 0, 0, 0, 3, "D", []),
        4: (0, 0, 0, 0, 0, 0, "KK", [("user", "Q?"), ("assistant", "A.")]),
    }


def test_no_conversations(spark):
    assert repair.repair_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
