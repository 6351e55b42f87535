"""Repairs the structure of conversations at the least cost, by parsing spans of turns.

A sound conversation is empty, or has user and assistant turns in alternation, from a user turn to
an assistant turn, perhaps after one system turn. Turns can be kept, given another role, deleted
or inserted, each at a cost.

The repair grammar is in Chomsky normal form. Its symbols are the moves between four states of a
conversation; a move derives two moves that follow each other, or one edited turn. For a span of
turns, the table of symbols holds the cheapest repair each, with the edits' initials to settle
ties. Inserted turns cost the same anywhere, so the cheapest insertions between all states are
found once and added around every single turn. Spans are then joined bottom-up, each with its
neighbour of the same length. One way to split a span suffices: as moves join at any turn alike,
all splits give the same table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3  # costs
SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
START, PROMPTED, ASKED, ANSWERED = range(4)
# Where each role's initial leads from each state.
MOVES = {(START, "s"): PROMPTED, (START, "u"): ASKED, (PROMPTED, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
SOUND_ENDS = (START, ANSWERED)

Table = dict[tuple[int, int], tuple[int, str]]


def _cheapest(moves) -> Table:
    table: Table = {}
    for move, repair in moves:
        if move not in table or repair < table[move]:
            table[move] = repair
    return table


def joined(left: Table, right: Table) -> Table:
    """The cheapest repairs of two neighbouring spans together."""
    return _cheapest(
        ((p, q), (cost + more, edits + further))
        for (p, r), (cost, edits) in left.items()
        for (s, q), (more, further) in right.items()
        if r == s
    )


def _insertions() -> Table:
    """The cheapest way to get from each state to each other one by inserted turns alone."""
    table = _cheapest([((p, p), (0, "")) for p in range(4)] + [((p, q), (INSERT, "I")) for (p, role), q in MOVES.items() if role in ROLES])
    while (longer := joined(table, table)) != table:
        table = longer
    return table


INSERTIONS = _insertions()


@lru_cache(maxsize=1024)
def turn_table(initial: str, fault: str) -> Table:
    """The cheapest repairs of a single turn, with insertions around it.

    ``initial`` is the first letter of its role.
    """
    edits = [((p, p), (DELETE, "D")) for p in range(4)]
    if fault not in ("blank", "duplicate"):
        cost = UNFINISHED if fault == "truncated" else 0
        edits += [((p, q), (KEEP + cost, "K")) for (p, role), q in MOVES.items() if role == initial]
        edits += [((p, q), (REROLE + cost, "R")) for (p, role), q in MOVES.items() if role in ROLES]
    return joined(joined(INSERTIONS, _cheapest(edits)), INSERTIONS)


@lru_cache(maxsize=65536)
def cheapest_repair(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of turns given as ``(initial, fault)``.

    The edits are K (keep), R (another role), D (delete) and I (insert) in order. Of equally cheap
    repairs, the one whose edits come first in the alphabet counts.
    """
    spans = [turn_table(*t) for t in turns] or [INSERTIONS]
    while len(spans) > 1:
        pairs = [joined(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[2 * len(pairs) :]
    return min(repair for (p, q), repair in spans[0].items() if p == START and q in SOUND_ENDS)


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn ``(role, text)``: ``blank``, ``duplicate`` of an earlier one,
    ``truncated`` if its last character ends no sentence, or none."""
    seen, faults = set(), []
    for turn in turns:
        end = turn[1].rstrip(SPACES)[-1:]
        faults.append("blank" if not end else "duplicate" if turn in seen else "" if end in ".!?" else "truncated")
        seen.add(turn)
    return faults


def repaired_turns(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits. Each state allows only one role to be inserted or given."""
    state, left, result = START, iter(turns), []
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = next(ROLES[r] for (p, r) in MOVES if p == state and r in ROLES)
        result.append((role, text))
        state = MOVES[state, role[0]]
    return result


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired`` for each
    conversation of ``turns`` (``conv_id, turn, role, text``).

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles cannot follow
    each other, and ``audit`` holds the initials of the edits that give ``repaired``, an array of
    ``(role, text)``. Turns are ordered by number (null first), role and text. A null role or text
    counts as empty, so such a turn is blank or needs a role. Repeated rows are duplicates.
    ``conversations`` (``conv_id``) may name conversations that have to appear even if no turn is
    left of them; they need no repair. Other columns are ignored. One conversation is put
    together in one place, as its repaired form is one row.
    """
    rows = turns.select("conv_id", F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {c: [] for c in [*counts, "audit", "repaired"]}
            for rows in batch.column("rows"):
                rows = rows.as_py()
                turns = [(r["role"], r["text"]) for r in rows]
                numbers = {r["turn"] for r in rows} - {None}
                faults = find_faults(turns)
                initials = [role[:1] for role, _ in turns]
                cost, edits = cheapest_repair(tuple(zip(initials, faults)))
                found["gaps"].append(max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
                for fault in counts[1:4]:
                    found[fault].append(faults.count(fault))
                found["illegal"].append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
                found["cost"].append(cost)
                found["audit"].append(edits)
                found["repaired"].append([{"role": role, "text": text} for role, text in repaired_turns(turns, edits)])
            kinds = [pa.int64()] * len(counts) + [pa.string(), pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))]
            columns = [pa.array(values, kind) for values, kind in zip(found.values(), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", *found])

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired array<struct<role: string, text: string>>"
    return whole.mapInArrow(repair, schema)


def digest(repaired: DataFrame) -> DataFrame:
    """The result with the repaired turns, one ``role:text`` a line, as a SHA-256 digest."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
