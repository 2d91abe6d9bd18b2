"""Conversations with the cheapest edits that make user and assistant take turns.

A whole conversation is an optional system message and then pairs of a user and an
assistant message; an empty one is whole too.  Edits and their costs:

- K, keep a message as it is: 0
- R, give it to the user or the assistant: 1
- D, delete it: 2.  Blank messages and repeats of earlier ones are always deleted.
- I, insert an empty message of the user or the assistant: 5

A message without an end (no ``.``, ``!`` or ``?``) costs 5 more unless it is deleted.
Of equally cheap edits, those whose letters come first in ASCII order are taken.

A conversation may be of any length, so none is held in memory.  Its rows are dealt to
one task by id and pass in two sorted streams.  The first goes from the last message to
the first and carries the cheapest cost of all that follows, for each kind of message
that may stand before.  For each row it leaves one byte that tells the best edit in each
case; Spark's sort keeps these with the rows and spills them where they don't fit.  The
second stream goes forward and makes the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.tables import SPACES

# What stands before a place: nothing yet, or a message of the system, the user or the assistant.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
# Who has to speak next in each case, and what each role's initial leads to.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {(_NOTHING, "s"): _SYSTEM} | {(before, "ua"[_NEXT[before] - _USER]): _NEXT[before] for before in range(4)}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_LETTERS = "DIKR"
_COST = {"D": 2, "I": 5, "K": 0, "R": 1}
_NO_END = 5
_NEVER = 1 << 40

LOST, MUST_GO = 0, 1
# Further kinds of rows: two for each initial, the second without an end.
_INITIALS = "sua-"


def _with_inserts(costs: list[int], edits: list[str]) -> tuple[tuple[int, ...], list[str]]:
    """Costs and edits where inserting a message first is allowed too."""
    for _ in range(3):
        for before in range(4):
            inserted = _COST["I"] + costs[_NEXT[before]]
            if inserted < costs[before] or (inserted == costs[before] and "I" < edits[before]):
                costs[before], edits[before] = inserted, "I"
    return tuple(costs), edits


# After the last message: nothing is needed if the conversation is empty or the assistant spoke last.
_END, _END_EDITS = _with_inserts([0, _NEVER, _NEVER, 0], [""] * 4)


@lru_cache(maxsize=100_000)
def _before_row(after: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], int]:
    """From the costs of all that follows a row: the costs from the row on, less the smallest
    of them, and the best edit for each case in two bits each."""
    if kind == LOST:
        return after, 0
    costs, edits = [], []
    for before in range(4):
        choices = [(_COST["D"] + after[before], "D")]
        if kind != MUST_GO:
            initial, no_end = _INITIALS[(kind - 2) // 2], _NO_END * (kind % 2)
            kept = _KEPT.get((before, initial))
            if kept is not None:
                choices.append((no_end + after[kept], "K"))
            choices.append((_COST["R"] + no_end + after[_NEXT[before]], "R"))
        cost, edit = min(choices)
        costs.append(cost)
        edits.append(edit)
    found, edits = _with_inserts(costs, edits)
    least = min(found)
    return tuple(c - least for c in found), sum(_LETTERS.index(e) << 2 * b for b, e in enumerate(edits))


@lru_cache(maxsize=100_000)
def _edits_at(before: int, moves: int, kind: int, last: bool) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """Edits at one row as ``(letter, new role)`` and what stands before the next row."""
    made = []
    while kind != LOST:
        letter = _LETTERS[moves >> 2 * before & 3]
        if letter == "K":
            before = _KEPT[before, _INITIALS[(kind - 2) // 2]]
        elif letter != "D":
            before = _NEXT[before]
        made.append((letter, _ROLES[before] if letter in "IR" else None))
        if letter != "I":
            break
    while last and _END_EDITS[before]:
        before = _NEXT[before]
        made.append(("I", _ROLES[before]))
    return tuple(made), before


def _backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``moves`` and ``last`` to rows that come from each conversation's last to its first."""
    current, costs = None, _END
    for batch in batches:
        moves, lasts = [], []
        for key, kind in zip(batch["key"].to_pylist(), batch["kind"].to_pylist()):
            last = key != current
            if last:
                current, costs = key, _END
            costs, best = _before_row(costs, kind)
            moves.append(best)
            lasts.append(last)
        yield batch.append_column("moves", pa.array(moves, pa.int16())).append_column("last", pa.array(lasts))


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make the edits on rows that come in the conversations' own order."""
    before = _NOTHING
    for batch in batches:
        rows, sources, letters, roles = [], [], [], []
        columns = (batch[c].to_pylist() for c in ("moves", "kind", "last"))
        for row, (moves, kind, last) in enumerate(zip(*columns)):
            made, before = _edits_at(before, moves, kind, last)
            if kind == LOST:
                rows.append(row)
                sources.append(None)
                letters.append(None)
                roles.append(None)
            for letter, role in made:
                rows.append(row)
                sources.append(None if letter == "I" else row)
                letters.append(letter)
                roles.append(role)
            if last:
                before = _NOTHING
        sources = pa.array(sources, pa.int32())
        was = batch["role"].take(sources)
        yield pa.RecordBatch.from_arrays(
            [
                batch["conv_id"].take(pa.array(rows, pa.int32())), batch["turn"].take(sources), pa.array(letters, pa.string()),
                batch["fault"].take(sources), was, pa.array(roles, pa.string()).fill_null(was) if len(was) else was,
                batch["text"].take(sources).fill_null(""),
            ],
            names=["conv_id", "turn", "edit", "fault", "old_role", "role", "text"],
        )


def edited_messages(messages: DataFrame, lost: Column | None = None) -> DataFrame:
    """Every message with its ``edit`` (D, I, K or R), and those inserted.

    Columns: ``conv_id, turn, edit, fault, old_role, role, text``.  ``fault`` is the first that
    holds: ``blank`` (only white space), ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (does not end with ``.``, ``!`` or ``?``).  An inserted message
    has neither ``turn`` nor ``old_role``.  The repaired conversation is every row whose edit is
    not D.  All rows of a conversation are in one partition, one after the other, in order.

    Messages are ordered by turn, null first, then role and text.  A null role or text counts
    as one space, and null ids are one conversation.  Where ``lost`` is true, a row only tells that
    its conversation exists; it is returned without an edit.  Other columns are ignored.
    """
    space = F.lit(" ")
    gone = F.lit(False) if lost is None else F.coalesce(lost, F.lit(False))
    rows = messages.select(
        messages["conv_id"].cast("long").alias("conv_id"), messages["turn"].cast("long").alias("turn"),
        F.coalesce(messages["role"], space).alias("role"), F.coalesce(messages["text"], space).alias("text"), gone.alias("lost"),
    )
    rows = rows.withColumn("key", F.coalesce(F.col("conv_id").cast("string"), F.lit(""))).repartition("key")
    # The rows already lie together by key, so this only sorts them.
    same = Window.partitionBy("key", "lost", "role", F.sha2(F.col("text").cast("binary"), 256)).orderBy(F.col("turn").asc_nulls_first())
    trimmed = F.rtrim(F.col("text"), F.lit(SPACES))
    no_end = ~F.substring(trimmed, -1, 1).isin(".", "!", "?")
    fault = (
        F.when(F.length(trimmed) == 0, F.lit("blank"))
        .when(F.col("copy") > 1, F.lit("duplicate"))
        .when(no_end, F.lit("truncated"))
    )
    place = F.expr(f"instr('{_INITIALS[:3]}', substring(role, 1, 1))")
    initial = F.when((F.length("role") == 0) | (place == 0), F.lit(4)).otherwise(place)
    kind = (
        F.when(F.col("lost"), F.lit(LOST))
        .when(F.col("fault").isin("blank", "duplicate"), F.lit(MUST_GO))
        .otherwise(2 * initial + F.when(F.col("fault") == "truncated", F.lit(1)).otherwise(F.lit(0)))
    )
    order = ["key", "turn", "role", "text", "copy"]
    rows = rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).withColumn("kind", kind.cast("int"))
    rows = rows.select("key", "conv_id", "turn", "role", "text", "copy", "fault", "kind")
    backward = rows.sortWithinPartitions(*[F.col(c).desc_nulls_last() for c in order])
    schema = "key string, conv_id long, turn long, role string, text string, copy int, fault string, kind int"
    forward = backward.mapInArrow(_backward, f"{schema}, moves short, last boolean").sortWithinPartitions(
        *[F.col(c).asc_nulls_first() for c in order]
    )
    return forward.mapInArrow(
        _forward, "conv_id long, turn long, edit string, fault string, old_role string, role string, text string"
    )


class _Report:
    """Figures of one conversation, from its edited messages in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit = bytearray()
        self.text, self.empty = hashlib.sha256(), True

    def add(self, turn: int | None, edit: str | None, fault: str | None, old_role: str | None, role: str, text: str) -> None:
        if edit is None:
            return
        self.audit += edit.encode()
        self.cost += _COST[edit] + (_NO_END if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = old_role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.text.hexdigest())


_REPORT_SCHEMA = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [(c, pa.string()) for c in ("audit", "repaired_sha256")]
)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def closed(reports: list[_Report]) -> pa.RecordBatch:
        columns = zip(*(r.row() for r in reports))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _REPORT_SCHEMA)], schema=_REPORT_SCHEMA)

    current = None
    for batch in batches:
        done = []
        for conv_id, *message in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                done += [current] if current else []
                current = _Report(conv_id)
            current.add(*message)
        if done:
            yield closed(done)
    if current:
        yield closed([current])


def repair_report(edited: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`edited_messages`, whose order it relies on.

    ``gaps`` counts the turns missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count messages by first fault; ``illegal`` counts neighbours whose roles may not
    follow each other.  ``cost`` and ``audit`` are the edits' cost and letters, and ``repaired_sha256``
    is the digest of the repaired conversation, one ``role:text`` a line.
    """
    schema = (
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string"
    )
    return edited.mapInArrow(_reports, schema)
