"""Repair the order of turns in conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns are kept, given another role, deleted or
inserted. Each turn is reduced to one letter for its role and fault, so a
conversation becomes a short signature.

Signatures are sorted by their ends. A node of the automaton is a signature's
end, shared by all signatures that end alike; neighbours in this order share
the most nodes, so each node's cheapest way on, for every state of the grammar,
is computed once and a task holds no more than the nodes of one signature. Texts
are shuffled once, to apply the edits in the order of turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendflow.llm.text import WORD, stored

ROLES = "sua?"  # initials of system, user and assistant, and all others
FAULTS = ["none", "blank", "duplicate", "truncated"]
ALLOWED = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {"u": "user", "a": "assistant"}


def letter(role: Column, fault: Column) -> Column:
    """One letter from A to P for a turn's role and fault."""
    kind = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    return F.char(65 + kind * len(FAULTS) + fault)


def read_letter(symbol: str) -> tuple[str, str]:
    role, fault = divmod(ord(symbol) - 65, len(FAULTS))
    return ROLES[role], FAULTS[fault]


class Endings:
    """The nodes along one signature, from its end, with the cheapest way on for each state.

    ``ways[n][state]`` is the least cost of a signature's last n turns, the
    first edit of the least audit with that cost, and the state after it. The
    edits of a state all differ in their first letter, so ties are decided there.
    """

    def __init__(self) -> None:
        self.signature = ""
        self.ways = [self.node(None, [(0 if state in (START, ASSISTANT) else float("inf"), "", state) for state in range(4)])]

    def node(self, symbol: str | None, following: list[tuple]) -> list[tuple]:
        options: list[list[tuple]] = [[] for _ in range(4)]
        if symbol is None:
            options = [[way] for way in following]
        else:
            role, fault = read_letter(symbol)
            extra = TRUNCATED if fault == "truncated" else 0
            for state in range(4):
                options[state].append((DELETE + following[state][0], "D", state))
                if fault in ("none", "truncated"):
                    wanted = NEXT_ROLE[state]
                    if role == wanted or (role == "s" and state == START):
                        options[state].append((KEEP + extra + following[AFTER[role]][0], "K", AFTER[role]))
                    if role != wanted:
                        options[state].append((REROLE + extra + following[AFTER[wanted]][0], "R", AFTER[wanted]))
        ways = [min(found) for found in options]
        # Insertions lead to another state of the same node; after two of them nothing gets cheaper.
        for _ in range(2):
            ways = [min(way, (INSERT + ways[AFTER[NEXT_ROLE[s]]][0], "I", AFTER[NEXT_ROLE[s]])) for s, way in enumerate(ways)]
        return ways

    def repair(self, signature: str) -> tuple[int, str]:
        """Least cost and audit of a whole signature, given from its end."""
        shared = 0
        for a, b in zip(signature, self.signature):
            if a != b:
                break
            shared += 1
        del self.ways[shared + 1 :]
        for symbol in signature[shared:]:
            self.ways.append(self.node(symbol, self.ways[-1]))
        self.signature = signature
        left, state, audit = len(signature), START, []
        while True:
            _, edit, following = self.ways[left][state]
            if not edit:
                return int(self.ways[-1][START][0]), "".join(audit)
            audit.append(edit)
            state, left = following, left - (edit != "I")


def summary(signature: str) -> tuple[int, int, int, int]:
    """Turns that are blank, duplicate and truncated, and neighbours whose roles may not meet."""
    turns = [read_letter(symbol) for symbol in reversed(signature)]
    faults = [sum(fault == name for _, fault in turns) for name in FAULTS[1:]]
    return *faults, sum(a + b not in ALLOWED for (a, _), (b, _) in zip(turns, turns[1:]))


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted turns: signature from the end, and missing turn numbers."""
    names = ["conv_id", "signature", "gaps"]
    open_id, letters, numbers, least, most, started = None, [], 0, None, None, False

    def closed() -> tuple:
        return open_id, "".join(letters)[::-1], 0 if least is None else most - least + 1 - numbers

    for batch in batches:
        rows = []
        for conv_id, turn, symbol in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "letter"))):
            if not started or conv_id != open_id:
                if started:
                    rows.append(closed())
                open_id, letters, numbers, least, most, started = conv_id, [], 0, None, None, True
            letters.append(symbol)
            if turn is not None:
                numbers += turn != most
                least, most = turn if least is None else least, turn
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
    if started:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in closed()], names)


# The order of turns: by number, then by role and text.
TURN_ORDER = ["turn", "role", "digest"]

COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, cost and audit of every conversation, in the order of the ends of their signatures."""
    endings, last, found = Endings(), None, None
    for batch in batches:
        rows = []
        for signature in batch["signature"].to_pylist():
            if signature != last:
                cost, audit = endings.repair(signature)
                last, found = signature, (*summary(signature), cost, audit)
            rows.append(found)
        columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5 + [pa.array([], pa.string())]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["gaps"], *columns], ["conv_id", "gaps", *COUNTS, "audit"])


def _turns(conversations: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest")
    )


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation: gaps in its turn numbers, faults, and the cheapest edits.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each
    turn counts for its first fault: ``blank``, ``duplicate`` (role and text
    of an earlier turn) or ``truncated`` (its last character does not end a
    sentence); ``illegal`` counts neighbours whose roles may not meet.
    ``audit`` has one letter per edit: K keep, R other role, D delete, I
    insert; among equally cheap ones it is the first in ASCII order. A NULL
    role or text counts as one space, NULL turns come first, and turns of one
    number are ordered by role and digest of the text. NULL ids form a
    conversation; an empty table gives an empty result.
    """
    turns = _turns(conversations)
    last = F.right(F.regexp_replace("text", "[\\x20\\x09-\\x0D]+$", ""), F.lit(1))
    turns = turns.select("conv_id", "turn", "role", "digest", F.rlike("text", F.lit(WORD)).alias("filled"), last.isin(".", "!", "?").alias("ended"))
    # Texts stay behind: only digests and marks are shuffled here.
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    turns = turns.repartition("conv_id").withColumn("earlier", F.row_number().over(same) > 1)
    fault = F.when(~F.col("filled"), 1).when(F.col("earlier"), 2).when(~F.col("ended"), 3).otherwise(0)
    ordered = turns.withColumn("letter", letter(F.col("role"), fault)).sortWithinPartitions("conv_id", *TURN_ORDER, "earlier")
    ordered = ordered.select("conv_id", "turn", "letter")
    signatures = stored(ordered.mapInArrow(_signatures, "conv_id bigint, signature string, gaps bigint"), "signatures")
    by_end = signatures.repartitionByRange("signature", "conv_id").sortWithinPartitions("signature", "conv_id")
    schema = "conv_id bigint, gaps bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string"
    return by_end.mapInArrow(_repairs, schema)


def _apply_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns from rows in order: the audit of each conversation, then its turns."""
    names = ["conv_id", "place", "role", "text"]
    open_id, audit, at, state, place = None, "", 0, START, 0
    rows: list[tuple] = []

    def add(role: str, text: str) -> None:
        nonlocal state, place
        state, place = AFTER[role[0]], place + 1
        rows.append((open_id, place, role, text))

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            at += 1
            add(NAMES[NEXT_ROLE[state]], "")

    def taken() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
        rows.clear()
        return found

    for batch in batches:
        for conv_id, is_turn, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "is_turn", "role", "text"))):
            if not is_turn:
                insert()
                open_id, audit, at, state, place = conv_id, text, 0, START, 0
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                add(role if edit == "K" else NAMES[NEXT_ROLE[state]], text)
        if rows:
            yield taken()
    insert()
    if rows:
        yield taken()


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``role`` and ``text`` of every turn after the edits.

    ``plans`` comes from ``plan_repairs`` for the same rows. The turns of a
    conversation follow each other in order within a partition. They pass
    through their task one by one, so a conversation of any length fits.
    Conversations that lose all turns have no rows.
    """
    turns = _turns(conversations).withColumn("is_turn", F.lit(True))
    audits = plans.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    both = turns.unionByName(audits, allowMissingColumns=True).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", "is_turn", *TURN_ORDER).select("conv_id", "is_turn", "role", "text")
    return ordered.mapInArrow(_apply_edits, "conv_id bigint, place bigint, role string, text string")
