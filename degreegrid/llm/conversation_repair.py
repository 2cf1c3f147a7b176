"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. The cheapest edits that give one are found by dynamic programming
over the turns, streamed through two passes of sorted partitions:

* The first pass reads each conversation from its last turn to its first and carries the
  cost of finishing from each of four states. It leaves one byte at every turn, which
  holds the best edit for each state.
* Spark sorts the turns the other way round, on disk where they are many. The second pass
  reads them from the first turn on and follows those bytes.

Neither pass holds more than one Arrow batch, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"

# Edits in the order that decides between equally cheap repairs.
EDITS = "DIKR"
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
FINISHED = (0, 2 * INSERT, INSERT, 0)

PLAN_SCHEMA = "conv string, back long, turn string, role string, text string, fault string, choices int"
EDIT_SCHEMA = "conv string, step long, edit string, turn string, given_role string, role string, text string, fault string"
REPORT_SCHEMA = (
    "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def _fault() -> Column:
    """The first fault of a turn: blank, duplicate (seen earlier in its conversation), truncated, or none."""
    end = F.rtrim("text", F.lit(BLANKS))
    return (
        F.when(end == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )


@cache
def choose(after: tuple[int, ...], initial: str, fault: str) -> tuple[int, tuple[int, ...], int]:
    """Best edits at a turn: their code, the costs of finishing from before it, and what was taken off these.

    ``after`` has the cost of finishing from each state behind the turn. The code holds two
    bits a state. Costs are kept relative to the smallest, so that only few cases arise.
    """
    extra = CUT_OFF if fault == "truncated" else 0
    options = []
    for state in range(4):
        costs = {"D": DELETE + after[state]}
        if fault not in ("blank", "duplicate"):
            costs["R"] = REROLE + extra + after[NEXT[state]]
            if initial == ROLES[NEXT[state]][0]:
                costs["K"] = extra + after[NEXT[state]]
            elif initial == "s" and state == EMPTY:
                costs["K"] = extra + after[SYSTEM]
        options.append(costs)
    best = [min(costs.values()) for costs in options]
    for _ in range(3):
        for state in range(4):
            best[state] = min(best[state], INSERT + best[NEXT[state]])
    code = 0
    for state, costs in enumerate(options):
        costs["I"] = INSERT + best[NEXT[state]]
        code |= EDITS.index(min(e for e in costs if costs[e] == best[state])) << 2 * state
    least = min(best)
    return code, tuple(b - least for b in best), least


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns from last to first, each with its code of best edits and its place from the end."""
    conversation, costs, back = None, FINISHED, 0
    for batch in batches:
        places, codes = [], []
        for conv, role, fault in zip(batch["conv"], batch["role"], batch["fault"]):
            if conv != conversation:
                conversation, costs, back = conv, FINISHED, 0
            code, costs, _ = choose(costs, role[:1], fault)
            places.append(back)
            codes.append(code)
            back += 1
        yield batch.assign(back=places, choices=codes)[[f.split()[0] for f in PLAN_SCHEMA.split(", ")]]


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns from first to last as edits, with the inserted turns between them."""
    conversation, state, step = None, EMPTY, 0
    names = [f.split()[0] for f in EDIT_SCHEMA.split(", ")]
    rows: list[tuple] = []

    def add(edit: str, turn: str = "", given: str = "", role: str = "", text: str = "", fault: str = "") -> None:
        nonlocal step
        rows.append((conversation, step, edit, turn, given, role, text, fault))
        step += 1

    def insert() -> None:
        nonlocal state
        state = NEXT[state]
        add("I", role=ROLES[state])

    for batch in batches:
        turns = zip(*(batch[c] for c in ("conv", "turn", "role", "text", "fault", "choices")))
        for conv, turn, role, text, fault, choices in turns:
            if conv != conversation:
                while state in (SYSTEM, USER):
                    insert()
                conversation, state, step = conv, EMPTY, 0
            while (edit := EDITS[choices >> 2 * state & 3]) == "I":
                insert()
            if edit == "D":
                add(edit, turn, role, role, text, fault)
                continue
            state = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[state]
            add(edit, turn, role, role if edit == "K" else ROLES[state], text, fault)
        yield pd.DataFrame(rows, columns=names)
        rows.clear()
    while state in (SYSTEM, USER):
        insert()
    yield pd.DataFrame(rows, columns=names)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """``(conv_id, step, edit, turn, given_role, role, text, fault)``: the cheapest repair of every conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken by ``turn``, nulls first, ties by role, then text. ``edit`` is K (kept),
    R (given another role), D (deleted) or I (inserted, with empty text); rows other than D,
    by ``step``, are the repaired conversation. Keeping is free, a new role and an insertion
    cost 2 each, a deletion 3, and a cut-off text that stays 1. Blank turns and repeats of an
    earlier turn are always deleted. Of equally cheap repairs the one whose edits come first
    in the alphabet is taken.

    A null role or text counts as empty. Turns without a conversation id form one
    conversation. An empty table gives no rows.
    """
    kind = messages.schema["conv_id"].dataType
    turns = messages.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        F.col("turn").cast("long").alias("at"),
        F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    same = Window.partitionBy("conv", "role", F.sha2("text", 256)).orderBy("at")
    turns = turns.withColumn("copy", F.row_number().over(same)).withColumn("fault", _fault())
    last_first = turns.repartition("conv").sortWithinPartitions(
        "conv", F.col("at").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("copy")
    )
    planned = last_first.drop("at", "copy").mapInPandas(_plan, PLAN_SCHEMA)
    edits = planned.sortWithinPartitions("conv", F.desc("back")).drop("back").mapInPandas(_apply, EDIT_SCHEMA)
    return edits.select(
        F.nullif("conv", F.lit("")).cast(kind).alias("conv_id"), "step", "edit",
        F.nullif("turn", F.lit("")).cast("long").alias("turn"), "given_role", "role", "text",
        F.nullif("fault", F.lit("")).alias("fault"),
    )


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conv: str):
        self.conv, self.faults, self.illegal, self.cost = conv, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.first = self.turn = self.initial = None
        self.turns, self.audit, self.digest, self.joint = 0, [], hashlib.sha256(), ""

    def add(self, edit: str, turn: str, given: str, role: str, text: str, fault: str) -> None:
        self.audit.append(edit)
        self.cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if fault == "truncated" and edit != "D":
                self.cost += CUT_OFF
            if self.initial is not None and self.initial + given[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = given[:1]
            if turn and turn != self.turn:
                self.first = self.first or turn
                self.turn, self.turns = turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{self.joint}{role}:{text}".encode("utf-8", "replace"))
            self.joint = "\n"

    def row(self) -> tuple:
        gaps = int(self.turn) - int(self.first) + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.split()[0] for f in REPORT_SCHEMA.split(", ")]
    current = None
    for batch in batches:
        done = []
        for conv, *edit in zip(*(batch[c] for c in ("conv", "edit", "turn", "given_role", "role", "text", "fault"))):
            if current is None or conv != current.conv:
                done += [current.row()] if current else []
                current = _Report(conv)
            current.add(*edit)
        yield pd.DataFrame(done, columns=names)
    if current:
        yield pd.DataFrame([current.row()], columns=names)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, the repair's cost and edits, and a digest.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose roles do not
    follow each other; both, like the faults, describe the conversation as it was given.
    ``repaired_sha256`` is the digest of the repaired turns as lines ``role:text``.
    """
    kind = edits.schema["conv_id"].dataType
    lines = edits.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), "step", "edit",
        F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("turn"), "given_role", "role", "text",
        F.coalesce("fault", F.lit("")).alias("fault"),
    )
    rows = lines.repartition("conv").sortWithinPartitions("conv", "step").drop("step").mapInPandas(_reports, REPORT_SCHEMA)
    return rows.select(F.nullif("conv", F.lit("")).cast(kind).alias("conv_id"), *rows.columns[1:])
