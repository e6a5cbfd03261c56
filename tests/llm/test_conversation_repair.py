"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from tillwright.llm.conversation_repair import cheapest_edits, conversation_digests, plan_repairs, repair_turns

TURNS = "conv_id long, turn long, role string, text string, audit string, kind string, place int"


def every_edit(roles: str, faults: list[str]) -> tuple[int, str]:
    """The best of all edits with at most two insertions in a row, tried one by one."""

    @cache
    def rest(at: int, result: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(roles) and re.fullmatch("(s?(ua)+)?", result) else []

        def add(cost: int, letter: str, *after) -> None:
            if re.fullmatch("s?(ua)*u?", after[1]):
                more, letters = rest(*after)
                found.append((cost + more, letter + letters))

        if inserted < 2:
            for role in "ua":
                add(5, "I", at, result + role, inserted + 1)
        if at < len(roles):
            add(2, "D", at + 1, result, 0)
            if faults[at] not in ("blank", "duplicate"):
                late = 5 if faults[at] == "truncated" else 0
                add(late, "K", at + 1, result + roles[at], 0)
                for role in "ua":
                    add(late + 1, "R", at + 1, result + role, 0)
        return min(found, default=(10**6, "~"))

    return rest(0, "", 0)


def test_search_equals_all_edits():
    draw = random.Random(5)
    for _ in range(1500):
        roles = "".join(draw.choice("ssuuuaaax ") for _ in range(draw.randrange(7)))
        faults = [draw.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in roles]
        assert cheapest_edits(list(roles), faults) == every_edit(roles, faults), (roles, faults)


@pytest.mark.parametrize("kinds", ["u", "ua", "s", "suaa"])
def test_long_conversations_take_linear_time(kinds):
    draw = random.Random(1)
    cost, audit = cheapest_edits([draw.choice(kinds) for _ in range(50_000)], [""] * 50_000)
    assert cost > 0 and len(audit) >= 50_000


def repaired(spark, rows):
    turns = spark.createDataFrame([(*row, "x", "y", 1) for row in rows], TURNS)
    plans = plan_repairs(turns)
    out = {}
    for conv_id, place, role, text in sorted(repair_turns(turns, plans).collect(), key=lambda row: (row[0] is not None, row)):
        assert place == len(out.setdefault(conv_id, []))
        out[conv_id].append((role, text))
    return {row["conv_id"]: row for row in plans.collect()}, out, dict(conversation_digests(repair_turns(turns, plans)).collect())


def test_worked_conversations(spark):
    long_text = "Well. " * 50_000
    plans, out, digests = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 4, "assistant", " \n"), (2, 5, "assistant", "Three."),
        (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", long_text), (3, 2, "user", "and then"),
        (4, 5, "system", "Alone."), (5, None, None, None), (5, None, "user", "Late?"), (None, 1, "user", "Whose?"), (None, 2, "assistant", "Nobody's."),
    ])
    assert tuple(plans[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(plans[2])[1:] == (2, 1, 0, 0, 2, 4, "DKDK")
    assert out[2] == [("user", "Two."), ("assistant", "Three.")]
    assert tuple(plans[3])[1:] == (0, 0, 1, 1, 1, 4, "KDKD")
    assert out[3] == [("user", "Same."), ("assistant", long_text)]
    assert tuple(plans[4])[1:] == (0, 0, 0, 0, 0, 2, "D") and 4 not in out
    assert plans[5]["gaps"] == 0 and plans[5]["blank"] == 1 and plans[5]["audit"] == "DD"
    assert out[None] == [("user", "Whose?"), ("assistant", "Nobody's.")]
    assert digests == {key: sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest() for key, turns in out.items()}


def test_random_conversations_end_well_formed(spark):
    draw = random.Random(2)
    rows = [(c, t, draw.choice(["user", "assistant", "system"]), draw.choice(["Yes.", "No!", "", "maybe", f"Turn {t}."])) for c in range(200) for t in range(draw.randrange(1, 12))]
    plans, out, _ = repaired(spark, rows)
    assert set(plans) == {row[0] for row in rows}
    for conv_id, plan in plans.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in out.get(conv_id, [])))
        assert len(out.get(conv_id, [])) == len(plan["audit"]) - plan["audit"].count("D")


def test_empty_table(spark):
    turns = spark.createDataFrame([], TURNS)
    assert plan_repairs(turns).count() == 0
    assert repair_turns(turns, plan_repairs(turns)).count() == 0
