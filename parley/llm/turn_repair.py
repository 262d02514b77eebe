"""Repairing the order of roles in conversations, at the least cost.

A chat model is trained on conversations of the form: perhaps a system turn,
then pairs of a user and an assistant turn. Logged ones break it: turns are
lost, blank, repeated, cut off or carry a wrong role. ``repair_turns`` finds
for each conversation the cheapest edits that restore the form:

====  =========================================  ====
K     keep the turn                              0
R     keep it as a user's or an assistant's      2
D     delete it                                  3
I     insert an empty user or assistant turn     2
====  =========================================  ====

A blank or repeated turn must go. A turn that stays though it breaks off costs
1 more. Of several cheapest ways the one whose letters come first in ASCII
order is taken.

Each conversation streams through one task in order. The search keeps the best
cost of four states and, for each turn, one number that says where those came
from. Both these numbers and the turns go to a file of the task once a
conversation is long, so memory does not grow with it.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.runs import RowSpool, RowWriter, runs

WHITE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

# What the turns kept so far end with, and the state after one more turn of a role.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_INSERTS = 2  # a longer insertion between two turns never pays

EDITS = (
    "conv_id long, step long, edit string, fault string, turn long, old_role string, role string, text string, cost int"
)


def wanted_role(state: int) -> str:
    """The user or assistant turn that may follow."""
    return "assistant" if state == USER else "user"


def _inserted(state: int) -> Iterator[tuple[int, int]]:
    """(number of inserted turns, state after them)."""
    for n in range(_INSERTS + 1):
        yield n, state
        state = _NEXT[state, wanted_role(state)[0]]


@cache
def _advance(costs: tuple, ranks: tuple, initial: str, fault: str) -> tuple[tuple, tuple, int, tuple]:
    """One turn further: costs of the states above the lowest, the order of
    their edits so far, the lowest cost added, and for each state its origin
    (state before, turns inserted, edit).

    Costs differ by a few units only, so few arguments ever occur and nearly
    every turn is a look-up.
    """
    best: dict[int, tuple] = {}
    for before, cost in enumerate(costs):
        if cost is None:
            continue
        for n, state in _inserted(before):
            ways = [(3, DELETE, state)]
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                ways.append((2 + more, REROLE, _NEXT[state, wanted_role(state)[0]]))
                if (state, initial) in _NEXT:
                    ways.append((more, KEEP, _NEXT[state, initial]))
            for price, edit, after in ways:
                found = (cost + 2 * n + price, ranks[before], INSERT * n + edit, before)
                best[after] = min(best.get(after, found), found)
    low = min(found[0] for found in best.values())
    order = sorted(best, key=lambda state: best[state][1:3])
    return (
        tuple(best[s][0] - low if s in best else None for s in range(4)),
        tuple(order.index(s) if s in best else None for s in range(4)),
        low,
        tuple((best[s][3], len(best[s][2]) - 1, best[s][2][-1]) if s in best else None for s in range(4)),
    )


def _finish(costs: tuple, ranks: tuple) -> tuple[int, int]:
    """(last state, turns inserted after it) of the cheapest complete way."""
    ends = [
        (cost + 2 * n, ranks[state], INSERT * n, state, n)
        for state, cost in enumerate(costs) if cost is not None
        for n, after in _inserted(state) if after == ASSISTANT or after == state == START
    ]
    return min(ends)[3:]


class _Origins:
    """One small number for each turn; in a file of the task beyond ``limit`` turns."""

    def __init__(self, limit: int = 1 << 20):
        self.limit, self.recent, self.file, self.length = limit, [], None, 0

    def add(self, number: int) -> None:
        self.recent.append(number)
        self.length += 1
        if len(self.recent) >= self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.write(np.array(self.recent, np.uint16).tobytes())
            self.recent = []

    def all(self) -> list[int] | np.ndarray:
        """The numbers, to be read and overwritten in place."""
        if self.file is None:
            return self.recent
        self.file.write(np.array(self.recent, np.uint16).tobytes())
        self.file.flush()
        return np.memmap(self.file, np.uint16, "r+", shape=(self.length,))


class EditSearch:
    """The cheapest edits of one conversation after another."""

    def __init__(self):
        self.origins: dict[tuple, int] = {}
        self.tables: list[tuple] = []

    def edits(self, turns: Iterator[tuple[str, str]]) -> Iterator[str]:
        """For turns given as (role, fault) the letters before and of each turn,
        such as ``K`` or ``IR``, and last those after all turns."""
        costs, ranks, seen = (0, None, None, None), (0, None, None, None), _Origins()
        for role, fault in turns:
            initial = role[:1] if role[:1] in ("s", "u", "a") else ""
            costs, ranks, _, origin = _advance(costs, ranks, initial, fault)
            if origin not in self.origins:
                self.origins[origin] = len(self.tables)
                self.tables.append(origin)
            seen.add(self.origins[origin])
        state, after = _finish(costs, ranks)
        chosen = seen.all()
        for i in range(len(chosen) - 1, -1, -1):
            state, inserted, edit = self.tables[chosen[i]][state]
            chosen[i] = inserted * 128 + ord(edit)
        for i in range(len(chosen)):
            yield INSERT * int(chosen[i] // 128) + chr(chosen[i] % 128)
        yield INSERT * after


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row for each edit of each conversation, in order.

    ``turns`` has conv_id, turn, role and text. A null role or text counts as
    empty, a null conv_id as one conversation. A conversation is read by turn,
    nulls first, equal ones by role and text. The result has conv_id, ``step``
    (from 0), ``edit`` (a letter), ``fault`` (``blank``, ``duplicate``,
    ``truncated`` or null: the first that applies), turn, ``old_role``,
    ``role`` (null where deleted), text and cost; an inserted turn has neither
    turn nor old role. The rows without edit D are the repaired conversations.
    Each conversation's rows come out together and in order.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    visible = F.rtrim("text", F.lit(WHITE))
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("copy", F.row_number().over(same))
    fault = (
        F.when(visible == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    rows = rows.withColumn("fault", fault).sortWithinPartitions(*order)
    return rows.mapInArrow(_repaired, EDITS)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search, out = EditSearch(), RowWriter(EDITS)
    for conv_id, parts in runs(batches, "conv_id"):
        kept = RowSpool()

        def classes():
            for part in parts:
                kept.add(part)
                yield from zip(part.column("role").to_pylist(), part.column("fault").to_pylist())

        edits, step, state = search.edits(classes()), 0, START
        rows = (row for part in kept for row in zip(*(part.column(c).to_pylist() for c in ("turn", "role", "text", "fault"))))
        first = next(edits)  # the search has then read all turns into ``kept``
        while first is not None:
            turn, role, text, fault = next(rows, (None, None, None, None))
            for edit in first:
                if edit == INSERT:
                    row = (INSERT, None, None, None, wanted_role(state), "", 2)
                elif edit == DELETE:
                    row = (DELETE, fault, turn, role, None, text, 3)
                else:
                    now = role if edit == KEEP else wanted_role(state)
                    row = (edit, fault, turn, role, now, text, 2 * (edit == REROLE) + (fault == "truncated"))
                if row[4] is not None:
                    state = _NEXT[state, row[4][0]]
                yield from out.add((conv_id, step, *row), len(row[5]))
                step += 1
            first = next(edits, None)
    yield from out.flush()


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_turns``' result, which must be
    passed on as it is, without sorting or repartitioning.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbouring turns whose roles may not follow one another before
    the repair; ``blank``, ``duplicate`` and ``truncated`` count faults. ``cost``
    and ``audit`` (the letters) tell the edits. ``repaired_sha256`` is the digest
    of the repaired turns, each ``role:text``, joined by line ends.
    """
    return edits.mapInArrow(_summaries, SUMMARY)


SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = RowWriter(SUMMARY)
    for conv_id, parts in runs(batches, "conv_id"):
        faults, digest, letters = dict.fromkeys(("blank", "duplicate", "truncated"), 0), hashlib.sha256(), []
        first = last = role_before = None
        numbers = illegal = cost = kept = 0
        for part in parts:
            letters.append("".join(part.column("edit").to_pylist()))
            columns = (part.column(c).to_pylist() for c in ("fault", "turn", "old_role", "role", "text", "cost"))
            for fault, turn, old_role, role, text, price in zip(*columns):
                cost += price
                if fault:
                    faults[fault] += 1
                if turn is not None:
                    first = turn if first is None else first
                    numbers += turn != last
                    last = turn
                if old_role is not None:
                    if role_before is not None:
                        illegal += role_before[:1] + old_role[:1] not in ("su", "ua", "au")
                    role_before = old_role
                if role is not None:
                    digest.update((("\n" if kept else "") + role + ":" + text).encode())
                    kept += 1
        gaps = 0 if first is None else last - first + 1 - numbers
        row = (conv_id, gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest())
        yield from out.add(row, len(row[-2]))
    yield from out.flush()
