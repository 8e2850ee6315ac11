"""Repair of damaged conversations by a generalised LR parse of their roles.

A sound conversation has the roles ``(system? (user assistant)+)?``. Rows that break
this are mended by weighted edits: keep, give another role, delete, insert. The parser
reads a conversation row by row and follows every edit at once on a graph-structured
stack. For this grammar a stack is known by its top, so stacks with equal tops merge
into the one of minimum (cost, audit), where the audit is the string of the edits'
initials. As soon as all stacks agree on the first edits, these are carried out and
forgotten, so that a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
import os
from collections import deque
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: Stack tops: nothing yet, a system turn, a user turn that waits for its answer, a complete pair.
EMPTY, SYSTEM, USER, PAIR = range(4)
#: The top after a turn with this role initial is pushed (and a complete pair reduced).
SHIFT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (PAIR, "u"): USER, (USER, "a"): PAIR}
#: What a stack can cost more than another, at most, and still win: whatever follows,
#: the other top reaches the same end for this much.
SLACK = {(EMPTY, PAIR): DELETE_COST, (SYSTEM, PAIR): 0, (USER, PAIR): INSERT_COST, (PAIR, EMPTY): 0, (USER, EMPTY): INSERT_COST}

SOUND_NEIGHBOURS = {"su", "ua", "au"}
ENDINGS = (".", "!", "?")
BLANKS = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}

Stacks = dict[int, tuple[int, str]]


def merge(stacks: Stacks, top: int, cost: int, audit: str) -> bool:
    """Add a stack; of two with the same top the one of minimum (cost, audit) remains."""
    if top in stacks and stacks[top] <= (cost, audit):
        return False
    stacks[top] = (cost, audit)
    return True


def with_inserts(stacks: Stacks) -> Stacks:
    """The stacks and those that inserted turns lead to."""
    waiting = list(stacks)
    while waiting:
        top = waiting.pop()
        cost, audit = stacks[top]
        for role in NAMES:
            after = SHIFT.get((top, role))
            if after is not None and merge(stacks, after, cost + INSERT_COST, audit + INSERT):
                waiting.append(after)
    return stacks


def read_row(stacks: Stacks, initial: str, must_go: bool, truncated: bool) -> Stacks:
    """All stacks after one more row."""
    after: Stacks = {}
    extra = TRUNCATED_COST if truncated else 0
    for top, (cost, audit) in stacks.items():
        merge(after, top, cost + DELETE_COST, audit + DELETE)
        if must_go:
            continue
        if (top, initial) in SHIFT:
            merge(after, SHIFT[top, initial], cost + extra, audit + KEEP)
        for role in NAMES:
            if role != initial and (top, role) in SHIFT:
                merge(after, SHIFT[top, role], cost + REROLE_COST + extra, audit + REROLE)
    with_inserts(after)
    for (top, other), slack in SLACK.items():
        if top in after and other in after and after[top][0] > after[other][0] + slack:
            del after[top]
    return after


class Conversation:
    """One conversation, read row by row; ``emit(role, text)`` gets each turn of the repaired one."""

    def __init__(self, emit: Callable[[str, str], None]) -> None:
        self.emit = emit
        self.stacks = with_inserts({EMPTY: (0, "")})
        self.waiting: deque[tuple[str, str]] = deque()
        self.top = EMPTY
        self.audit: list[str] = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.last_initial: str | None = None
        self.turns = [None, None, 0]  # first, last and number of distinct turn numbers

    def read(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        initial = role[:1]
        if self.last_initial is not None and self.last_initial + initial not in SOUND_NEIGHBOURS:
            self.faults["illegal"] += 1
        self.last_initial = initial
        body = text.rstrip(BLANKS)
        fault = "blank" if not body else "duplicate" if seen else None if body.endswith(ENDINGS) else "truncated"
        if fault:
            self.faults[fault] += 1
        must_go = fault in ("blank", "duplicate")
        self.waiting.append(("", "") if must_go else (role, text))
        self.stacks = read_row(self.stacks, initial, must_go, fault == "truncated")
        self.settle(os.path.commonprefix([audit for _, audit in self.stacks.values()]))

    def settle(self, edits: str) -> None:
        """Carry out the edits that all stacks begin with."""
        if not edits:
            return
        for edit in edits:
            role, text = ("", "") if edit == INSERT else self.waiting.popleft()
            if edit == DELETE:
                continue
            initial = role[:1] if edit == KEEP else "a" if self.top == USER else "u"
            self.top = SHIFT[self.top, initial]
            self.emit(role if edit == KEEP else NAMES[initial], text)
        self.audit.append(edits)
        self.stacks = {top: (cost, audit[len(edits) :]) for top, (cost, audit) in self.stacks.items()}

    def finish(self) -> tuple[int, str]:
        """Cost and audit of the cheapest repair."""
        cost, edits = min(self.stacks[top] for top in (EMPTY, PAIR) if top in self.stacks)
        self.settle(edits)
        return cost, "".join(self.audit)

    def gaps(self) -> int:
        first, last, distinct = self.turns
        return 0 if first is None else last - first + 1 - distinct


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's rows in one task, by turn; ``seen`` marks those whose role and text came before.

    Repeats are found in a step of their own, spread by text, so that no task has to
    remember a conversation's texts.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.withColumn("seen", F.row_number().over(same) > 1)
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen")


REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for each conversation.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts count as one
    space. Rows are read by turn, those without one first, ties by role and text.
    ``gaps`` counts missing turn numbers. A row's first fault counts: blank, duplicate
    (role and text came before) or truncated (no full stop, question or exclamation mark
    at the end). ``illegal`` counts neighbours whose roles cannot follow each other.
    ``repaired_sha256`` is that of the lines ``role:text``.
    """

    def run(conv_id, rows):
        digest = hashlib.sha256()
        lines = 0

        def emit(role, text):
            nonlocal lines
            digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
            lines += 1

        conversation = Conversation(emit)
        for row in rows:
            conversation.read(*row)
        cost, audit = conversation.finish()
        yield (conv_id, conversation.gaps(), *conversation.faults.values(), cost, audit, digest.hexdigest())

    return _per_conversation(turns, run, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations as rows ``conv_id, turn, role, text``, turns numbered from 1.

    Rows are read as in :func:`repair_report`. Inserted turns have an empty text. A
    conversation of which nothing can be kept has no rows.
    """

    def run(conv_id, rows):
        ready: deque[tuple[str, str]] = deque()
        conversation = Conversation(lambda role, text: ready.append((role, text)))
        number = 0
        for row in rows:
            conversation.read(*row)
            while ready:
                number += 1
                yield conv_id, number, *ready.popleft()
        conversation.finish()
        for number, turn in enumerate(ready, number + 1):
            yield conv_id, number, *turn

    return _per_conversation(turns, run, "turn long, role string, text string")


def _per_conversation(turns: DataFrame, run: Callable, schema: str) -> DataFrame:
    """The rows that ``run(conv_id, rows)`` yields for each conversation, whose rows stream past it."""
    ordered = _in_order(turns)
    out_schema = turns.select("conv_id").schema
    for field in turns.sparkSession.createDataFrame([], schema).schema:
        out_schema = out_schema.add(field)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(out_schema)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple] = []

        def taken() -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [()] * len(arrow)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)]
            found.clear()
            return pa.RecordBatch.from_arrays(arrays, schema=arrow)

        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            for out in run(conv_id, (row[1:] for row in own)):
                found.append(out)
                if len(found) >= 1_000:
                    yield taken()
        yield taken()

    return ordered.mapInArrow(of_task, out_schema)


def report_all(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`repair_report` with a row for every ``conv_id`` of ``conversations``.

    One without turns has no faults, an empty audit and the digest of an empty text.
    """
    ids = conversations.select("conv_id").distinct()
    report = repair_report(turns).withColumnRenamed("conv_id", "id")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    counts = {c: 0 for c in report.columns if c not in ("id", *empty)}
    return ids.join(report, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id").fillna(counts | empty)
