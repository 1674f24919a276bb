"""Conversation repair against an exhaustive search, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import product

import pytest

from rillet.llm import turn_repair
from rillet.llm.ordered import digests

WHITE = " \t\n\x0b\f\r"
SOUND = re.compile(r"(s?(ua)+)?\Z")


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        last = text.rstrip(WHITE)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def search(roles, faults):
    """The cheapest edits, found by trying all of them in order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, done = heapq.heappop(heap)
        if (i, done[-1:]) in seen:
            continue
        seen.add((i, done[-1:]))
        if i == len(roles) and SOUND.match(done):
            return cost, audit
        nexts = [(2, "I", i, r) for r in "ua"]
        if i < len(roles):
            nexts.append((3, "D", i + 1, ""))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                nexts += [(2 + extra, "R", i + 1, r) for r in "ua"] + [(extra, "K", i + 1, roles[i][:1] or "?")]
        for more, edit, at, role in nexts:
            if any(SOUND.match(done + role + rest) for rest in ("", "a", "ua")):
                heapq.heappush(heap, (cost + more, audit + edit, at, done + role))


def test_cheapest_edits_of_all_short_signatures():
    fault = {"-": "blank"} | dict.fromkeys("SUAO", "truncated")
    signatures = ["".join(s) for n in range(5) for s in product("suaoSU-", repeat=n)]
    signatures.sort(key=lambda s: s[::-1])
    for signature, cost, audit in turn_repair.cheapest_edits(iter(signatures)):
        assert (cost, audit) == search(signature.lower(), [fault.get(m) for m in signature]), signature


def test_shared_endings_are_worked_out_once(monkeypatch):
    made, node = [], turn_repair._node
    monkeypatch.setattr(turn_repair, "_node", lambda mark, rest: made.append(mark) or node(mark, rest))
    list(turn_repair.cheapest_edits(iter(["ua" * 50, "s" + "ua" * 50, "a" + "ua" * 50])))
    assert len(made) == 103  # the end, 100 rows in common, and one row each


def conversations():
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why", "", " \n", "Well?  ", "So. And", None, "é "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "", "unit"]
    rows = [(c, rng.choice([t, t, t, None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.7 else f"Made up {t}.") for c in range(60) for t in range(0, rng.randint(1, 9) * 2, rng.choice([1, 2]))]
    return rows + [(100, None, None, None), (None, 3, "user", "Hi."), (None, 4, "assistant", "Hi."), (-5, 0, "user", "x" * 100_000)] + [(101, 7, "user", "Same.")] * 3


@pytest.mark.parametrize("parts", [1, 6])
def test_repairs(spark, parts):
    rows = conversations()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, place int, audit string")
    plans = turn_repair.plan_repairs(table.repartition(parts))
    repaired = turn_repair.apply_repairs(table, plans)
    turns = {}
    for r in repaired.collect():
        turns.setdefault(r.conv_id, []).append(r)
    found = {r.conv_id: r for r in plans.collect()}
    assert set(found) == {r[0] for r in rows}

    for conv_id, got in found.items():
        own = [(t, role or "", text or "") for c, t, role, text in rows if c == conv_id]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
        faults, roles = faults_of(own), [r[1] for r in own]
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got.illegal == sum((a[:1] + b[:1]) not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        numbers = {r[0] for r in own if r[0] is not None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (got.cost, got.audit) == search(roles, faults)

        left, want = iter(own), []
        for edit in got.audit:
            turn, role, text = (None, None, "") if edit == "I" else next(left)
            if edit != "D":
                want.append((len(want), edit, turn, role, text))
        now = turns.get(conv_id, [])
        assert [(r.place, r.edit, r.turn, r.text) for r in now] == [(*w[:3], w[4]) for w in want]
        assert all(r.role == w[3] if w[1] == "K" else r.role in ("user", "assistant") for r, w in zip(now, want))
        assert SOUND.match("".join(r.role[0] for r in now))


def test_digests_follow_the_order(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hello."), (1, 1, "assistant", "Hello."), (2, 0, "user", "")], "conv_id long, turn long, role string, text string")
    repaired = turn_repair.apply_repairs(table, turn_repair.plan_repairs(table))
    got = {r.conv_id: r.role for r in digests(repaired, "conv_id", ["role", "text"]).collect()}
    assert got == {1: hashlib.sha256(b"userassistant").hexdigest()}


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = turn_repair.plan_repairs(none)
    assert plans.count() == 0 and turn_repair.apply_repairs(none, plans).count() == 0
