"""Repair of conversations against a search over all edits."""

from __future__ import annotations

import heapq
import random

from attendflow.llm.conversations import ALLOWED, plan_repairs, repaired_turns

FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, audit and result of the cheapest edits of (role, text, fault), by trying them in order of cost."""
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, result = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(result)
        if (at, last) in done:
            continue
        done.add((at, last))
        new = FOLLOWING[last]
        heapq.heappush(waiting, (cost + 2, audit + "I", at, new, (*result, (NAMES[new], ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, last, result))
            if fault in (None, "truncated"):
                cost += fault == "truncated"
                if role[0] == new or (role[0] == "s" and not last):
                    heapq.heappush(waiting, (cost, audit + "K", at + 1, role[0], (*result, (role, text))))
                if role[0] != new:
                    heapq.heappush(waiting, (cost + 2, audit + "R", at + 1, new, (*result, (NAMES[new], text))))


def faults(turns):
    seen = set()
    for role, text in turns:
        words = text.split()
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1][-1] in ".!?" else "truncated"
        seen.add((role, text))
        yield role, text, fault


def test_equals_search_over_all_edits(spark):
    # Conversations made up for the test: roles out of order, blank, repeated and cut turns.
    r = random.Random(8)
    texts = ["Yes.", "No!", "and then", "", " \n", "Why?\n", "Ünï. "]
    chats = {i: [(r.choice(["system", "user", "user", "assistant", "assistant", "tool"]), r.choice(texts) + str(r.random())[: r.choice([0, 0, 9])] + r.choice(["", "."])) for _ in range(r.randint(1, 9))] for i in range(300)}
    chats[300] = [("user" if i % 3 else "assistant", f"Turn {i}.") for i in range(3000)]
    rows = [(i, 2 * n, role, text, "x", 1) for i, chat in chats.items() for n, (role, text) in enumerate(chat)]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, letter string, cost int")
    plans = plan_repairs(table)
    repaired = {}
    for row in repaired_turns(table, plans).collect():
        repaired.setdefault(row.conv_id, []).append((row.place, row.role, row.text))
    for row in plans.collect():
        turns = list(faults(chats[row.conv_id]))
        cost, audit, result = cheapest(turns)
        assert (row.cost, row.audit) == (cost, audit)
        assert repaired.get(row.conv_id, []) == [(n, *turn) for n, turn in enumerate(result, 1)]
        found = [sum(fault == name for *_, fault in turns) for name in ("blank", "duplicate", "truncated")]
        assert [row.blank, row.duplicate, row.truncated] == found
        assert row.illegal == sum(a[0][0] + b[0][0] not in ALLOWED for a, b in zip(turns, turns[1:]))
        assert row.gaps == len(turns) - 1


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 5, "user", "Hi."), (1, 5, "user", "Hi."), (1, 8, "assistant", "Ho."), (None, 1, "", "x"), (2, None, "system", "Be kind.")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    plans = {r.conv_id: tuple(r)[1:] for r in plan_repairs(table).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert plans == {1: (2, 1, 1, 0, 2, 6, "DKDK"), None: (0, 0, 0, 1, 0, 3, "D"), 2: (0, 0, 0, 0, 0, 3, "D")}
    assert [r.text for r in repaired_turns(table, plan_repairs(table)).orderBy("place").collect()] == ["Hi.", "Ho."]
    assert plan_repairs(table.limit(0)).count() == 0
    assert repaired_turns(table.limit(0), plan_repairs(table.limit(0))).count() == 0
