"""Repairs conversations whose turns are missing, doubled, empty, cut off or under the wrong role.

A repaired conversation is empty or alternates between user and assistant, beginning with the user and ending with the
assistant, after a system turn if there is one. Edits are keeping a turn (K, free), giving it the role of user or assistant
(R, 3), deleting it (D, 4) and inserting an empty one (I, 3). Blank turns and repeated ones have to go; one that is cut off
costs 3 more if it stays. Of the cheapest repairs, the one whose initials come first in ASCII order is taken.

To the search, a turn is a symbol: the initial of its role, and its fault. Equal ones in a row are a run. Reading one turn is a
min-plus matrix over four states; the run takes the matrix to the power of its length, from squares that are remembered for
each symbol. So the costs to the end are known before and after each run, and its edits are then read off from both halves of
it, down to short stretches. Symbols are all that is held of a conversation: texts are streamed past their edits.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: States: nothing said yet, after the system, after the user, after the assistant. The turn that may come next, and where it leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
NEVER = 1 << 60
#: Turns whose edits are read off one by one.
STRETCH = 64
SPACE = " \t\n\x0b\f\r"

Costs = tuple[int, ...]
#: The initial of a role, and whether the turn is blank, duplicate, truncated or neither.
Symbol = tuple[str, str]


def moves(state: int, symbol: Symbol) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) for reading a turn, in the order of the edits' initials."""
    initial, fault = symbol
    yield "D", DELETE, state
    if fault not in ("blank", "duplicate"):
        more = CUT_OFF if fault == "truncated" else 0
        if state == START and initial == "s":
            yield "K", more, SYSTEM
        elif initial == INITIALS[NEXT[state]]:
            yield "K", more, NEXT[state]
        yield "R", REROLE + more, NEXT[state]


def with_inserts(costs: list[int]) -> Costs:
    """Costs to the end where turns may be inserted first; more than two in a row never help."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def times(left: tuple[Costs, ...], costs: Costs) -> Costs:
    return tuple(min(a + b for a, b in zip(row, costs, strict=True)) for row in left)


@cache
def power_of_two(symbol: Symbol, exponent: int) -> tuple[Costs, ...]:
    """The matrix of 2 ** exponent turns: the least cost from each state to each."""
    if exponent:
        half = power_of_two(symbol, exponent - 1)
        columns = [times(half, column) for column in zip(*half, strict=True)]
    else:
        columns = [with_inserts([min((cost for _, cost, to in moves(state, symbol) if to == end), default=NEVER) for state in range(4)]) for end in range(4)]
    return tuple(zip(*columns, strict=True))


def before_run(symbol: Symbol, length: int, after: Costs) -> Costs:
    """Costs to the end before `length` equal turns, from those after them."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = times(power_of_two(symbol, exponent), after)
    return after


def edits_of_run(state: int, symbol: Symbol, length: int, after: Costs) -> tuple[int, str]:
    """The state after a run and the edits that lead there."""
    if length > STRETCH:
        half = length // 2
        state, first = edits_of_run(state, symbol, half, before_run(symbol, length - half, after))
        state, second = edits_of_run(state, symbol, length - half, after)
        return state, first + second
    costs = [after]
    for _ in range(length):
        costs.append(times(power_of_two(symbol, 0), costs[-1]))
    edits = []
    while len(costs) > 1:
        here, then = costs[-1], costs[-2]
        choices = [(edit, cost + then[to], to) for edit, cost, to in moves(state, symbol)] + [("I", INSERT + here[NEXT[state]], NEXT[state])]
        edit, _, state = min(choice for choice in choices if choice[1] == here[state])
        edits.append(edit)
        if edit != "I":
            costs.pop()
    return state, "".join(edits)


def cheapest_edits(runs: list[tuple[Symbol, int]]) -> tuple[int, str]:
    """Cost and edits of the best repair."""
    costs = [with_inserts([0, NEVER, NEVER, 0])]
    for symbol, length in reversed(runs):
        costs.append(before_run(symbol, length, costs[-1]))
    total, state, audit = costs.pop()[START], START, []
    for symbol, length in runs:
        state, edits = edits_of_run(state, symbol, length, costs.pop())
        audit.append(edits)
    while state not in (START, ASSISTANT):
        audit.append("I")
        state = NEXT[state]
    return total, "".join(audit)


@dataclass
class Audit:
    """What is known of a conversation while its turns are read."""

    conv_id: int | None
    runs: list = field(default_factory=list)
    faults: Counter = field(default_factory=Counter)
    first: int | None = None
    last: int | None = None
    turns: int = 0
    initial: str | None = None

    def read(self, turn: int | None, initial: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.initial = initial
        self.faults[fault] += 1
        if self.runs and self.runs[-1][0] == (initial, fault):
            self.runs[-1] = self.runs[-1][0], self.runs[-1][1] + 1
        else:
            self.runs.append(((initial, fault), 1))

    def row(self) -> list:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return [self.conv_id, gaps, *map(self.faults.__getitem__, ("blank", "duplicate", "truncated", "illegal")), *cheapest_edits(self.runs)]


AUDIT = pa.schema([*((name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
TURN = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
DIGEST = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'long' if field.type == pa.int64() else 'string'}" for field in schema)


def _batches(rows: Iterator[list], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield _batch(waiting, schema)
            waiting = []
    if waiting:
        yield _batch(waiting, schema)


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, own.type) for column, own in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def audited() -> Iterator[list]:
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            audit = Audit(conv_id)
            for _, turn, initial, fault in turns:
                audit.read(turn, initial, fault)
            yield audit.row()

    return _batches(audited(), AUDIT)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def repaired() -> Iterator[list]:
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            edits, place, state = iter(next(turns)[3]), 0, START
            for edit in edits:
                _, role, text, _ = (None, None, "", None) if edit == "I" else next(turns)
                if edit == "D":
                    continue
                state = SYSTEM if edit == "K" and state == START and role[:1] == "s" else NEXT[state]
                yield [conv_id, place, role if edit == "K" else ROLES[state], text, edit]
                place += 1

    return _batches(repaired(), TURN)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digested() -> Iterator[list]:
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, place, role, text, _ in turns:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield [conv_id, digest.hexdigest()]

    return _batches(digested(), DIGEST)


def _whole(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def fault(text: Column, is_repeated: Column) -> Column:
    said = F.rtrim(text, F.lit(SPACE))
    return F.when(said == "", "blank").when(is_repeated, "duplicate").when(~F.right(said, F.lit(1)).isin(*".!?"), "truncated").otherwise("")


def audit_turns(turns: DataFrame) -> DataFrame:
    """Faults and best repair of each conversation, from rows (conv_id, turn, role, text).

    `gaps` counts the turn numbers missing between the first and the last; `blank`, `duplicate` and `truncated` turns are
    counted by their first fault, and `illegal` has the neighbours whose roles may not follow each other. `audit` spells the
    edits. Turns are in the order of their numbers, null ones first; those of equal number, by role, then by a digest of their
    texts. Null roles and texts are empty, and repeated rows are turns. An empty table gives an empty one.
    """
    rows = _whole(turns)
    # By text, so that a conversation with very many turns is not in one task.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    symbols = rows.withColumn("fault", fault(F.col("text"), F.lit(False))).drop("text").withColumn("seen", seen)
    first = F.when((F.col("fault") != "blank") & F.col("seen"), "duplicate").otherwise(F.col("fault"))
    symbols = symbols.withColumn("fault", first).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "seen")
    return symbols.select("conv_id", "turn", F.left("role", F.lit(1)), "fault").mapInArrow(_audits, _ddl(AUDIT))


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place, role, text, edit), by the audits that `audit_turns` gives for the same rows.

    The turns of a conversation come one after the other, in one partition. A conversation of which nothing is left has none.
    """
    rows = _whole(turns).withColumn("audit", F.lit(None).cast("string"))
    # The audit of a conversation is sorted before its turns.
    heads = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("digest"), "audit")
    ordered = rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(_repaired, _ddl(TURN))


def repair_digests(turns: DataFrame) -> DataFrame:
    """The audit of each conversation with a digest of its repaired turns, written `role:text` in lines."""
    audits = audit_turns(turns)
    digests = repair_turns(turns, audits).mapInArrow(_digests, _ddl(DIGEST))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return audits.join(digests.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left").select(*AUDIT.names, F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
