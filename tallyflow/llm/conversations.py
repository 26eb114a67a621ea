"""Repair of the structure of conversations.

A well-formed conversation has an optional system turn, then user and assistant turns in alternation,
the assistant last; an empty one is well-formed, too. A conversation is made so by the cheapest edits:

* ``K`` keep a turn (0), ``R`` give it the role user or assistant (1), ``D`` delete it (2), ``I`` insert
  an empty turn of user or assistant (5);
* blank and repeated turns must be deleted; a truncated turn that is not deleted costs 5 more.

The search is Knuth's lightest derivation. An item (turns read, last role) stands for all ways to edit
the turns before it, an edit derives one item from another, and an agenda gives up the items in order of
(cost, edits). No edit makes a derivation cheaper, so an item's first derivation from the agenda is its
lightest one, and the search ends when the goal leaves the agenda.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns and characters that are repaired in one search. Longer conversations are read in several.
BLOCK_TURNS, BLOCK_CHARACTERS = 256, 4_000_000

#: The roles that may follow the last one, by their initials; nothing comes before the first turn.
_FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
_COMPLETE = ("", "a")
_NAMES = {"u": "user", "a": "assistant"}
_FAULT_COSTS = {"-": 0, "t": 5}

_REPAIRED = ("conv_id bigint, cost bigint, audit string, repaired_sha256 string, illegal bigint, blank bigint, "
             "duplicate bigint, truncated bigint")


@lru_cache(maxsize=100_000)
def lightest_repairs(turns: str, starts: tuple[tuple[int, str, str], ...] = ((0, "", ""),),
                     last: bool = True) -> dict[str, tuple[int, str, str, str]]:
    """The cheapest edits of ``turns``, two characters a turn: the initial of its role and its fault
    (``-`` none, ``t`` truncated, ``x`` to be deleted).

    ``starts`` are (cost, edits, last role) of what came before. The result has (cost, edits, role at the
    start, roles given in order) for each role that the turns can end with, or with ``last`` for the best
    complete conversation only.
    """
    agenda = [(cost, audit, 0, role, role, "") for cost, audit, role in starts]
    heapq.heapify(agenda)
    final: set[tuple[int, str]] = set()
    goals: dict[str, tuple[int, str, str, str]] = {}
    end = len(turns) // 2
    while agenda and len(goals) < len(_FOLLOWERS):
        cost, audit, at, role, start, given = heapq.heappop(agenda)
        if (at, role) in final:
            continue
        final.add((at, role))
        if at == end and (not last or role in _COMPLETE):
            goals[role] = (cost, audit, start, given)
            if last:
                break
        follower = _FOLLOWERS[role][-1]
        heapq.heappush(agenda, (cost + 5, audit + "I", at, follower, start, given + follower))
        if at < end:
            initial, fault = turns[2 * at], turns[2 * at + 1]
            heapq.heappush(agenda, (cost + 2, audit + "D", at + 1, role, start, given))
            if fault != "x":
                cost += _FAULT_COSTS[fault]
                heapq.heappush(agenda, (cost + 1, audit + "R", at + 1, follower, start, given + follower))
                if initial in _FOLLOWERS[role]:
                    heapq.heappush(agenda, (cost, audit + "K", at + 1, initial, start, given + initial))
    return goals


class _Conversation:
    """One conversation, read turn by turn. Between blocks it keeps the lightest edits for each last role,
    apart from what they have in common, and the digest of the turns that they lead to."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self._settled: list[str] = []
        self._open = {"": (0, "", hashlib.sha256(), True)}
        self._turns: list[tuple[str, str, str]] = []
        self._characters = 0
        self._before = None
        self._counts = dict.fromkeys(("illegal", "blank", "duplicate", "truncated"), 0)

    def add(self, role: str, text: str, fault: str | None) -> None:
        if len(self._turns) >= BLOCK_TURNS or self._characters >= BLOCK_CHARACTERS:
            self._repair(last=False)
        if self._before is not None and self._before + role[:1] not in ("su", "ua", "au"):
            self._counts["illegal"] += 1
        self._before = role[:1]
        if fault:
            self._counts[fault] += 1
        self._turns.append((role, text, {None: "-", "truncated": "t"}.get(fault, "x")))
        self._characters += len(text)

    def _repair(self, last: bool) -> None:
        turns = "".join((role[:1] or " ") + fault for role, _, fault in self._turns)
        starts = tuple((cost, audit, role) for role, (cost, audit, _, _) in self._open.items())
        repaired = {}
        for role, (cost, audit, start, given) in lightest_repairs(turns, starts, last).items():
            before, digest, empty = self._open[start][1:]
            digest, roles, rows = digest.copy(), iter(given), iter(self._turns)
            for edit in audit[len(before):]:
                own_role, text, _ = ("", "", "") if edit == "I" else next(rows)
                if edit == "D":
                    continue
                initial = next(roles)
                line = f"{own_role if edit == 'K' else _NAMES[initial]}:{text}"
                digest.update((line if empty else "\n" + line).encode())
                empty = False
            repaired[role] = (cost, audit, digest, empty)
        common = commonprefix([audit for _, audit, _, _ in repaired.values()])
        self._settled.append(common)
        self._open = {role: (cost, audit[len(common):], digest, empty)
                      for role, (cost, audit, digest, empty) in repaired.items()}
        self._turns, self._characters = [], 0

    def result(self) -> tuple:
        self._repair(last=True)
        (cost, audit, digest, _), = self._open.values()
        return (self.conv_id, cost, "".join(self._settled) + audit, digest.hexdigest(), *self._counts.values())


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read turns in order; a conversation ends where the next one begins."""
    names = [field.split()[0] for field in _REPAIRED.split(", ")]
    types = [pa.string() if "string" in field else pa.int64() for field in _REPAIRED.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    current = None
    for batch in batches:
        done = []
        for conv_id, role, text, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.result())
                current = _Conversation(conv_id)
            current.add(role, text, fault)
        yield batch_of(done)
    if current is not None:
        yield batch_of([current.result()])


def turn_faults(text: str | Column, repeated: str | Column) -> Column:
    """The first fault of a turn, or null: ``blank`` (white space only), ``duplicate``, or ``truncated``
    (its last character other than white space does not end a sentence)."""
    text, repeated = (F.col(c) if isinstance(c, str) else c for c in (text, repeated))
    end = F.substring(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    return (F.when(end == "", "blank").when(repeated, "duplicate").when(~end.isin(".", "!", "?"), "truncated"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, nulls first; equal numbers are ordered by role and text. A null
    role or text counts as one space. Turns without a ``conv_id`` belong to no conversation and are left
    out; other columns are ignored. The result has a row for each conversation: conv_id; gaps (missing turn
    numbers); how many turns are blank, duplicate (role and text came before) and truncated; illegal
    (neighbours whose roles can't follow each other); cost and audit of the cheapest edits, and of equally
    cheap ones the first in ASCII order; and the SHA-256 of the repaired turns, as lines ``role:text``.

    A conversation is read by one task, as its digest needs, but in blocks, so its length is not bounded
    by memory.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("fault", turn_faults("text", F.row_number().over(same) > 1))
    # Of equal turns with one number, the duplicate comes second.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault").eqNullSafe("duplicate")]
    repaired = (rows.repartition("conv_id").sortWithinPartitions(*order)
                .select("conv_id", "role", "text", "fault").mapInArrow(_repaired, _REPAIRED))
    numbers = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return repaired.join(numbers, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
