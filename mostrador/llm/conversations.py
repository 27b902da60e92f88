"""Repair conversations whose turns break the order of roles.

A conversation is in order when it is empty or an optional system turn followed by pairs of a user and an
assistant turn. A generalised LR parser reads the turns and tries every edit of each: keep it, give it another
role, delete it, or insert an empty turn before it. Its stacks form a graph, in which readings share what lies
below their tops. Where two readings reach the same top, nothing that follows can tell them apart, so only the
cheaper stays (of equally cheap ones that whose edits sort first). At most one reading for each state is left
after every turn, however long the conversation is.

Turns stream through the parser in order, one conversation to a task. As soon as all readings agree on the first edits, those turns are
final and leave memory.
"""

from __future__ import annotations

import hashlib
import io
import os
from collections import deque
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# LR table of the grammar, in which s, u and a are the initials of the roles:
#   conversation = nothing | pairs | s pairs        pairs = pair | pairs pair        pair = u a
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (5, "u"): 2, (2, "a"): 6}
GOTO = {(0, "pairs"): 3, (1, "pairs"): 5, (0, "pair"): 4, (1, "pair"): 4, (3, "pair"): 7, (5, "pair"): 7}
REDUCE = {6: ("pair", 2), 4: ("pairs", 1), 7: ("pairs", 2)}
ACCEPT = {0, 3, 5}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
SPACE = "\x20\t\n\x0b\x0c\r"
# Turns between two looks at what all readings agree on.
SETTLE = 256

EDITS = ("conv_id long, place long, edit string, fault string, turn long, old_role string, role string, text string, cost long")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class Reading(NamedTuple):
    """Top of a stack: its state, the reading below it, and the cheapest edits that lead here."""
    cost: int
    audit: str
    state: int
    below: "Reading | None"
    # Roles given by the edits, one letter each; a deleted turn has "-".
    roles: str


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


def shifted(top: Reading, role: str, edit: str, cost: int) -> Reading | None:
    """The reading after one more turn of this role, with all finished rules reduced; None where it can't follow."""
    state = SHIFT.get((top.state, role))
    if state is None:
        return None
    cost, audit, roles, below = top.cost + cost, top.audit + edit, top.roles + role, top
    while state in REDUCE:
        rule, length = REDUCE[state]
        for _ in range(length - 1):
            below = below.below
        state = GOTO[below.state, rule]
    return Reading(cost, audit, state, below, roles)


def merge(readings: dict[int, Reading], new: Reading | None) -> bool:
    """Keep the lesser of two readings with the same top."""
    if new is None or new.state in readings and readings[new.state][:2] <= new[:2]:
        return False
    readings[new.state] = new
    return True


def with_inserts(readings: dict[int, Reading]) -> dict[int, Reading]:
    """Add what empty turns inserted here lead to."""
    fresh = list(readings.values())
    while fresh:
        new = (shifted(top, role, INSERT, COST[INSERT]) for top in fresh for role in ROLES)
        fresh = [r for r in new if merge(readings, r)]
    return readings


def advance(readings: dict[int, Reading], turn: Turn) -> dict[int, Reading]:
    """All readings after one more turn of the conversation."""
    out: dict[int, Reading] = {}
    stays = TRUNCATED_COST if turn.fault == "truncated" else 0
    for top in readings.values():
        merge(out, top._replace(cost=top.cost + COST[DELETE], audit=top.audit + DELETE, roles=top.roles + "-"))
        if turn.fault not in ("blank", "duplicate"):
            merge(out, shifted(top, turn.role[:1], KEEP, stays))
            for role in ROLES:
                merge(out, shifted(top, role, REROLE, COST[REROLE] + stays))
    out = with_inserts(out)
    # The cheapest reading can follow any other one after an inserted answer and a deleted turn, so what costs
    # more than that can never win.
    most = min(out.values())[0] + COST[INSERT] + COST[DELETE]
    return {state: top for state, top in out.items() if top.cost <= most}


class Parser:
    """Reads one conversation and gives back its edited turns, each as a row of ``EDITS`` without the id."""

    def __init__(self):
        self.readings = with_inserts({0: Reading(0, "", 0, None, "")})
        self.waiting: deque[Turn] = deque()
        self.place = 0

    def read(self, turn: Turn) -> Iterator[tuple]:
        self.readings = advance(self.readings, turn)
        self.waiting.append(turn)
        if len(self.waiting) >= SETTLE and len(self.waiting) % SETTLE == 0:
            yield from self._settle(len(os.path.commonprefix([r.audit for r in self.readings.values()])))

    def close(self) -> Iterator[tuple]:
        best = min(r for state, r in self.readings.items() if state in ACCEPT)
        self.readings = {best.state: best}
        yield from self._settle(len(best.audit))

    def _settle(self, n: int) -> Iterator[tuple]:
        """Give out the first ``n`` edits, which all readings share, and forget them."""
        one = next(iter(self.readings.values()))
        for edit, role in zip(one.audit[:n], one.roles[:n]):
            cost, place, self.place = COST[edit], self.place, self.place + 1
            if edit == INSERT:
                yield place, edit, None, None, None, ROLES[role], "", cost
                continue
            turn = self.waiting.popleft()
            given = None if edit == DELETE else turn.role if edit == KEEP else ROLES[role]
            cost += TRUNCATED_COST if turn.fault == "truncated" and edit != DELETE else 0
            yield place, edit, turn.fault, turn.turn, turn.role, given, turn.text, cost
        # What lies below a top only needs its state from here on.
        self.readings = {s: r._replace(audit=r.audit[n:], roles=r.roles[n:], below=_states(r.below)) for s, r in self.readings.items()}


def _states(top: Reading | None) -> Reading | None:
    return None if top is None else Reading(0, "", top.state, _states(top.below), "")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns by conversation and turn (nulls first, then by role and text), each with its first fault.

    A turn is ``blank`` without anything but ASCII white space, ``duplicate`` when the same role and text came
    earlier, and ``truncated`` when its last character that isn't white space doesn't end a sentence. Null roles
    and texts count as one space. Repeated texts are found by grouping, not by remembering a conversation.
    """
    space = F.lit(" ")
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", space).alias("role"),
                                 F.coalesce("text", space).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    same = ["conv_id", "role", "digest"]
    # Copies within one turn stand side by side and are told apart while reading.
    first = (turns.groupBy(*same).agg(F.min(F.struct("turn")).alias("first"), F.max(F.struct("turn")).alias("last"))
             .where("first != last").select(*(F.col(c).alias(f"_{c}") for c in same), "first"))
    joined = turns.join(first, [turns[c].eqNullSafe(first[f"_{c}"]) for c in same], "left")
    seen = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    last = F.substring(F.rtrim(F.col("text"), F.lit(SPACE)), -1, 1)
    fault = F.when(last == "", "blank").when(seen, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return (joined.select("conv_id", "turn", "role", "text", fault.alias("fault")).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Turn]]:
    """Rows of ``ordered_turns`` one by one; a copy of the turn before it is a duplicate."""
    before = None
    for batch in batches:
        for conv, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            now = (conv, turn, role, text)
            yield conv, Turn(turn, role, text, "duplicate" if now == before and fault != "blank" else fault)
            before = now


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edited turns of all conversations in order, each led by its conversation."""
    for conv, turns in groupby(_turns(batches), key=lambda row: row[0]):
        parser = Parser()
        for _, turn in turns:
            yield from ((conv, *row) for row in parser.read(turn))
        yield from ((conv, *row) for row in parser.close())


def _batches(rows: Iterator[tuple], columns: str, size: int = 4096) -> Iterator[pa.RecordBatch]:
    kinds = [(c.split()[0], pa.int64() if c.endswith(" long") else pa.string()) for c in columns.split(", ")]
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*part), kinds)],
                                         [name for name, _ in kinds])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Turns of ``conversations(conv_id, turn, role, text)`` with the cheapest edits that put the roles in order.

    Keeping a turn is free, another role costs 1, deleting 2 and inserting an empty turn 5. Blank and duplicate
    turns must go, and a truncated turn that stays costs 5 more. Returns ``conv_id, place, edit, fault, turn,
    old_role, role, text, cost``: inserted turns have no ``turn`` and deleted ones no ``role``. The repaired
    conversation is the rows with a role, by ``place``. Null ids are one conversation; an empty table gives no
    rows; further columns are left out.
    """
    return ordered_turns(conversations).mapInArrow(lambda batches: _batches(_edited(batches), EDITS), EDITS)


class Report:
    """Sums up the edited turns of one conversation as they pass."""

    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit, self.digest, self.joint = io.StringIO(), hashlib.sha256(), ""
        self.role = self.first = self.last = None
        self.distinct = 0

    def add(self, place, edit, fault, turn, old_role, role, text, cost) -> None:
        self.audit.write(edit)
        self.counts["cost"] += cost
        if fault:
            self.counts[fault] += 1
        if edit != INSERT:
            self.counts["illegal"] += self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role
            if turn is not None:
                self.distinct += turn != self.last
                self.first, self.last = turn if self.first is None else self.first, turn
        if role is not None:
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return gaps, *self.counts.values(), self.audit.getvalue(), self.digest.hexdigest()


def _reports(edits: Iterator[tuple]) -> Iterator[tuple]:
    for conv, rows in groupby(edits, key=lambda row: row[0]):
        report = Report()
        for _, *row in rows:
            report.add(*row)
        yield conv, *report.row()


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it and what its repair did.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault, and ``illegal`` the neighbours whose roles can't follow each other.
    ``cost`` and ``audit`` are the sum and the initials of the edits, and ``repaired_sha256`` is the hash of the
    repaired turns as ``role:text`` lines. The turns are repaired and summed up in one pass.
    """
    return ordered_turns(conversations).mapInArrow(lambda batches: _batches(_reports(_edited(batches)), REPORT), REPORT)
