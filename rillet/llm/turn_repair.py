"""Repairs the order of roles in conversations with as few edits as possible.

A sound conversation is empty, or may begin with a system turn and then alternates
between user and assistant, ending with the assistant. Rows that are blank or repeated
must go. What is best for the rest of a conversation depends only on the roles and
faults of the rows still to come and on the turns allowed next. So conversations with
the same ending share it: sorted by their endings, they form an automaton in which each
ending is one node, and the cheapest edits from a node are worked out once for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.ordered import in_order, map_groups
from rillet.llm.work import saved

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# Marks of rows in a signature: the initial of a sound row's role, the same in upper
# case for a truncated row, OTHER for other roles, GONE for rows that must go.
GONE, OTHER = "-", "o"

WHITE = " \t\n\x0b\f\r"

# What may follow: at the start, after the system turn, after a user turn and after an
# assistant turn. For each the next state by role; a conversation may end in ENDS.
START = 0
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}


class Node(NamedTuple):
    """One ending: per state the cost to reach the end and the first of the best edits.

    ``rest`` is the ending without its first row; the edits after the first are those
    of the node and state it leads to.
    """

    mark: str
    costs: tuple[int, ...]
    edits: tuple[str, ...]
    rest: Node | None


def _turn(state: int) -> str:
    """The role, as its initial, that an added or changed turn takes here: user or assistant."""
    return next(r for r in NEXT[state] if r in ROLES)


def _node(mark: str, rest: Node | None) -> Node:
    """The node of an ending that begins with ``mark``; equal costs go by the letter of the edit."""
    best: list[tuple[float, str]] = []
    for state, follow in enumerate(NEXT):
        if rest is None:
            best.append((0, "") if state in ENDS else (float("inf"), ""))
            continue
        options = [(DELETE_COST + rest.costs[state], DELETE)]
        if mark != GONE:
            extra = TRUNCATED_COST if mark.isupper() else 0
            options.append((REROLE_COST + extra + rest.costs[follow[_turn(state)]], REROLE))
            if mark.lower() in follow:
                options.append((extra + rest.costs[follow[mark.lower()]], KEEP))
        best.append(min(options))
    # Two turns in a row are the most that can be worth adding; a third begins the circle anew.
    for _ in range(2):
        best = [
            min(now, (INSERT_COST + best[NEXT[state][_turn(state)]][0], INSERT)) for state, now in enumerate(best)
        ]
    costs, edits = zip(*best)
    return Node(mark, costs, edits, rest)


def cheapest_edits(signatures: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """``(signature, cost, edits)`` for each signature; they come sorted by their reversed text.

    Neighbours share their longest common ending, whose nodes are kept from one to
    the next, so a task holds no more than one signature's nodes.
    """
    path = [_node("", None)]
    for signature in signatures:
        marks = signature[::-1]
        shared = 0
        while shared < min(len(marks), len(path) - 1) and path[shared + 1].mark == marks[shared]:
            shared += 1
        del path[shared + 1 :]
        for mark in marks[shared:]:
            path.append(_node(mark, path[-1]))
        node, state, edits = path[-1], START, []
        while edit := node.edits[state]:
            edits.append(edit)
            if edit == KEEP:
                state = NEXT[state][node.mark.lower()]
            elif edit != DELETE:
                state = NEXT[state][_turn(state)]
            if edit != INSERT:
                node = node.rest
        yield signature, int(path[-1].costs[START]), "".join(edits)


def _order() -> list[Column]:
    return [F.asc_nulls_first("turn"), F.col("role"), F.col("digest")]


def find_faults(turns: DataFrame) -> DataFrame:
    """Each row with its first ``fault``: blank, duplicate, truncated or null.

    A row is blank if it has only white space, a duplicate if an earlier row of the
    conversation has the same role and text, truncated if its last character other
    than white space is none of ``.!?``. Rows go by turn, those without one first;
    rows of the same turn by role, then by the digest of their text, so that
    copies stay side by side. Null roles and texts count as empty.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("digest", F.md5(F.col("text").cast("binary")))
    rows = rows.withColumn("last", F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))).drop("text")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    return rows.withColumn(
        "fault",
        F.when(F.col("last") == "", "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated"),
    ).drop("last")


def _summary(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Counts and signature of one conversation."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    marks, first, turn, turns, illegal, before = [], None, None, 0, 0, None
    for _, at, initial, fault in rows:
        if at is not None and at != turn:
            turn, turns, first = at, turns + 1, at if first is None else first
        if before is not None and before + initial not in ("su", "ua", "au"):
            illegal += 1
        before = initial
        mark = initial if initial in ("s", "u", "a") else OTHER
        if fault:
            faults[fault] += 1
            mark = mark.upper() if fault == "truncated" else GONE
        marks.append(mark)
    gaps = turn - first + 1 - turns if turns else 0
    yield conv_id, gaps, *faults.values(), illegal, "".join(marks)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that mend it.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``:
    numbers missing between the first and the last turn; rows by their first fault
    (see ``find_faults``); neighbours whose roles don't follow each other; and the
    edits in order, one letter each: K keeps a row (at a cost of 1 if it is
    truncated), R gives it the role user or assistant (2 more), D deletes it (3),
    I inserts a user or assistant turn without text (2). Among equally cheap edits
    the first in the alphabet win. Rows without a conv_id form one conversation.
    Other columns are ignored.
    """
    found = find_faults(turns)
    narrow = in_order(found, "conv_id", *_order()).select(
        "conv_id", F.col("turn").cast("long"), F.left("role", F.lit(1)), "fault"
    )
    counted = saved(
        map_groups(
            narrow,
            _summary,
            "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string",
        ),
        "conversations",
    )
    ending = F.reverse("signature")
    different = counted.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending)
    planned = map_groups(
        # One group: endings are shared between all signatures of a task.
        different.select(F.lit(0), "signature"),
        lambda _, rows: cheapest_edits(signature for _, signature in rows),
        "signature string, cost long, audit string",
    )
    return counted.join(saved(planned, "edits"), "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )


def _repaired(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that are left of one conversation; its first row carries the edits."""
    _, edits, *_ = next(rows)
    state, place = START, 0
    for edit in edits or "":
        turn, role, text = (None, None, "") if edit == INSERT else next(rows)[2:]
        if edit == DELETE:
            continue
        role = role if edit == KEEP else ROLES[_turn(state)]
        state = NEXT[state][role[0]]
        yield conv_id, place, edit, turn, role, text
        place += 1


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, edit, turn, role, text``.

    ``plans`` comes from ``plan_repairs`` on the same turns. Rows come in order within
    each conversation, which stays in one partition. Inserted turns have no turn
    number and an empty text. Conversations of which nothing is left have no rows.
    """
    rows = turns.select(
        "conv_id",
        F.lit(None).cast("string").alias("audit"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("digest", F.md5(F.col("text").cast("binary")))
    both = plans.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
    ordered = in_order(both, "conv_id", F.desc_nulls_last("audit"), *_order())
    return map_groups(
        ordered.select("conv_id", "audit", "turn", "role", "text"),
        _repaired,
        "conv_id long, place long, edit string, turn long, role string, text string",
    )
