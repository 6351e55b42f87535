"""Conversation repair against trying out all edits. All turns are made up for the test."""

import random
import re
from itertools import groupby

from tracklake.llm import dialogue_repair as R

SOUND = re.compile(r"(s?(ua)+)?\Z")


def all_repairs(turns, budget, roles="", edits="", cost=0):
    """Every way to edit turns ``(initial, fault)`` into a sound conversation within the budget."""
    if cost > budget or not re.match(r"s?(ua)*u?\Z", roles):
        return
    if not turns and SOUND.match(roles):
        yield cost, edits
    for role in "ua":
        yield from all_repairs(turns, budget, roles + role, edits + "I", cost + 3)
    if turns:
        (initial, fault), rest = turns[0], turns[1:]
        yield from all_repairs(rest, budget, roles, edits + "D", cost + 4)
        if fault not in ("blank", "duplicate"):
            more = 3 if fault == "truncated" else 0
            yield from all_repairs(rest, budget, roles + initial, edits + "K", cost + more)
            for role in "ua":
                yield from all_repairs(rest, budget, roles + role, edits + "R", cost + 3 + more)


def test_cheapest_repair_matches_all_edits():
    rng = random.Random(3)
    for _ in range(300):
        turns = tuple((rng.choice("suuaaax"), rng.choice(["", "", "", "truncated", "blank"])) for _ in range(rng.randint(0, 5)))
        assert R.cheapest_repair(turns) == min(all_repairs(turns, 4 * len(turns))), turns


def test_long_conversation():
    turns = tuple(("ua"[i % 2], "") for i in range(3001))
    assert R.cheapest_repair(turns) == (3, "K" * 3001 + "I")


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "and so"),
        (2, None, None, "lost"), (2, 3, "user", "Why?"), (2, 4, "assistant", None),
        (None, 0, "assistant", "Alone."),
        (3, None, "tool", " "),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, rows string")
    names = spark.createDataFrame([(1,), (1,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in R.repair_conversations(turns, names).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()} == {
        1: (2, 0, 1, 1, 1, 8, "KKDD"),
        2: (0, 1, 0, 1, 1, 11, "DKDI"),
        None: (0, 0, 0, 0, 0, 3, "IK"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        9: (0, 0, 0, 0, 0, 0, ""),
    }
    assert [tuple(t) for t in got[1].repaired] == [("user", "Hi."), ("assistant", "Yes?")]
    digests = R.digest(R.repair_conversations(turns, names)).where("conv_id = 9").collect()
    assert digests[0].repaired_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert R.repair_conversations(turns.where("false")).count() == 0


def test_repaired_roles_alternate(spark):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "No", "", f"{t}!"])) for c in range(60) for t in range(rng.randint(1, 12))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = R.repair_conversations(turns).collect()
    assert len(found) == len(list(groupby(rows, lambda r: r[0])))
    assert all(SOUND.match("".join(t.role[0] for t in r.repaired)) for r in found)
