"""Repairs the structure of conversations with the cheapest edits.

A well-formed conversation is an optional system turn and then pairs of a user's
and an assistant's turn.  Keeping a turn is free; giving it another role, deleting
it, inserting an empty turn and leaving a truncated one each have a price, and
blank and repeated turns must go.

What the rest of a conversation costs depends only on what came last: nothing, a
system, a user's or an assistant's turn.  These four costs, less the smallest, take
few different values, so the change that any block of turns makes to them is worked
out once, for all blocks of :data:`BLOCK` turns.  A conversation is then read from
its end, block by block, by looking up; each block is expanded afterwards to choose
its edits, of equally cheap ones the first in the order of their initials.

The same tables say what a stretch of a conversation does whatever follows it and
whatever came before.  So Spark sorts all turns into partitions without regard to
conversations, and one that spans several partitions is put together from a few
numbers for each, however long it is.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

BLOCK = 4
#: Rows per Arrow batch of results, at least.
ROWS = 4096
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# What came last: nothing, a system, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: After which of these a turn of a role may stand, and which role an edit can put there.
MAY_FOLLOW = {SYSTEM: (NOTHING,), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
NEXT = (USER, USER, ASSISTANT, USER)

# Turns as symbols: none, one that must go, then two for each role, whole and truncated.
NONE, MUST_GO, FIRST_ROLE = 0, 1, 2
SYMBOLS = FIRST_ROLE + 2 * 4


def steps(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """``(edit, price, state after it)`` for each way to deal with a turn, in the order of the initials."""
    role, truncated = divmod(symbol - FIRST_ROLE, 2)
    found = [("D", DELETE, state)]
    if symbol >= FIRST_ROLE:
        if state in MAY_FOLLOW.get(role, ()):
            found.append(("K", TRUNCATED * truncated, role))
        found.append(("R", RELABEL + TRUNCATED * truncated, NEXT[state]))
    return found


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def before(symbol: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """The costs of what remains before a turn, from those after it."""
    if symbol == NONE:
        return costs
    return with_inserts([min(price + costs[after] for _, price, after in steps(symbol, state)) for state in range(4)])


def edits(symbol: int, state: int, costs: tuple[int, ...], after: tuple[int, ...]) -> tuple[str, int]:
    """The edits at a turn and the state after them, given the costs before and after it."""
    chosen = ""
    while symbol != NONE:
        rest = costs[state]
        delete, *others = steps(symbol, state)
        if delete[1] + after[state] == rest:
            return chosen + "D", state
        if INSERT + costs[NEXT[state]] == rest:
            chosen, state = chosen + "I", NEXT[state]
            continue
        return next((chosen + edit, then) for edit, price, then in others if price + after[then] == rest)
    return chosen, state


#: The costs after the last turn: a conversation may end before any turn or after an assistant's.
END = with_inserts([0, 99, 99, 0])


class Tables:
    """What turns and whole blocks of turns do to the normalised costs and to the state.

    If the costs after a block have number ``v``, those before it have number
    ``change[v, block]``, and the cheapest edits lead from a state before the block
    to ``leads[v, block, state]`` after it.
    """

    def __init__(self):
        costs, number = [END], {END: 0}
        change, self.choices = [], []
        for after in costs:
            rows = [before(symbol, after) for symbol in range(SYMBOLS)]
            for row in rows:
                normal = tuple(c - min(row) for c in row)
                if normal not in number:
                    number[normal] = len(costs)
                    costs.append(normal)
            change.append([number[tuple(c - min(row) for c in row)] for row in rows])
            self.choices.append([[edits(symbol, state, row, after) for state in range(4)] for symbol, row in enumerate(rows)])
        self.turn_change = change
        one = np.array(change)
        lead = np.array([[[state for _, state in states] for states in rows] for rows in self.choices])
        self.change, self.leads = one, lead
        for _ in range(BLOCK - 1):
            # Another turn in front of the block, as its highest digit.
            front = [np.take_along_axis(self.leads, lead[self.change, symbol], 2) for symbol in range(SYMBOLS)]
            self.leads = np.concatenate(front, 1)
            self.change = np.concatenate([one[self.change, symbol] for symbol in range(SYMBOLS)], 1)

    def blocks(self, symbols: np.ndarray) -> list[int]:
        padded = np.zeros(-(-len(symbols) // BLOCK) * BLOCK, np.int64)
        padded[: len(symbols)] = symbols
        return (padded.reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()

    def stretch(self, symbols: np.ndarray) -> tuple[list[int], list[list[int]]]:
        """For any costs after a stretch of turns: the number of those before it, and where each state leads."""
        number, leads = np.arange(len(self.change)), np.tile(np.arange(4), (len(self.change), 1))
        for block in reversed(self.blocks(symbols)):
            leads = np.take_along_axis(leads, self.leads[number, block], 1)
            number = self.change[number, block]
        return number.tolist(), leads.tolist()

    def trace(self, symbols: np.ndarray, number: int, state: int) -> Iterator[tuple[str, int]]:
        """The edits at every turn of a stretch and the state after them, from the costs after it and the state before it."""
        blocks = self.blocks(symbols)
        after = [number]
        for block in reversed(blocks):
            after.append(int(self.change[after[-1], block]))
        for i in range(len(blocks)):
            inside = symbols[i * BLOCK : (i + 1) * BLOCK].tolist()
            costs = [after[-2 - i]]
            for symbol in reversed(inside):
                costs.append(self.turn_change[costs[-1]][symbol])
            for symbol, then in zip(inside, costs[-2::-1]):
                chosen, state = self.choices[then][symbol][state]
                yield chosen, state


def faults(turns: DataFrame) -> DataFrame:
    """Adds each turn's first ``fault``, if any, and its ``symbol``; ``copy`` numbers turns alike in all but their time."""
    alike = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.substring(F.regexp_replace("text", r"[ \t-\r]+\z", ""), -1, 1)
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(FIRST_ROLE + 2 * role + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    return turns.withColumn("copy", F.row_number().over(alike)).withColumn("fault", fault).withColumn("kind", role).withColumn("symbol", symbol)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """The batches cut between conversations, and whether each part starts a new one."""
    current, started = None, False
    for batch in batches:
        if len(batch):
            codes = batch.column("conversation").dictionary_encode(null_encoding="encode").indices.to_numpy()
            bounds = [0, *np.flatnonzero(codes[1:] != codes[:-1]) + 1, len(codes)]
            for start, end in zip(bounds, bounds[1:]):
                name = batch.column("conversation")[start].as_py()
                yield not started or name != current, batch.slice(start, end - start)
                current, started = name, True


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The turns of one conversation after the other, as far as they lie in the partition."""
    held = []
    for new, part in parts(batches):
        if new and held:
            yield pa.Table.from_batches(held)
            held = []
        held.append(part)
    if held:
        yield pa.Table.from_batches(held)


class Border(NamedTuple):
    """What a stretch has to know of its conversation's other ones: the costs after it, and the turn and state before it."""

    number: int = 0
    state: int = NOTHING
    previous: int = -1
    last: bool = True


def outer_stretches(tables: Tables, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describes a partition's first and last stretch; only these may go on in other partitions."""
    outer, place = [], -1
    for place, stretch in enumerate(stretches(batches)):
        outer[1:] = [(place, stretch)]
    for place, stretch in outer:
        number, leads = tables.stretch(stretch.column("symbol").to_numpy())
        names = stretch.column("conversation").combine_chunks()[:1]
        row = [TaskContext.get().partitionId()], [place], [stretch.column("kind")[-1].as_py()], [number], [leads]
        yield pa.RecordBatch.from_arrays([names, *map(pa.array, row)], ["conversation", "part", "place", "kind", "number", "leads"])


def join_borders(outer: list[Row]) -> dict[tuple[int, int], Border]:
    """Borders of the stretches whose conversations lie in several partitions, by partition and place."""
    found = {}
    for _, group in groupby(sorted(outer, key=lambda r: (r.part, r.place)), key=lambda r: r.conversation):
        group = list(group)
        numbers = [0]
        for r in reversed(group[1:]):
            numbers.append(r.number[numbers[-1]])
        state, previous = NOTHING, -1
        for r in group:
            number = numbers.pop()
            found[r.part, r.place] = Border(number, state, previous, not numbers)
            state, previous = r.leads[number][state], r.kind
    return found


#: Which kinds of turns may follow each other.
LEGAL = np.zeros((5, 4), bool)
LEGAL[SYSTEM, USER] = LEGAL[USER, ASSISTANT] = LEGAL[ASSISTANT, USER] = True
LEGAL[-1] = True


def edited(turns: pa.Table, tables: Tables, border: Border, first_step: int) -> pa.Table:
    """The edits of one stretch, one row each."""
    kinds, symbols = turns.column("kind").to_numpy(), turns.column("symbol").to_numpy()
    illegal = ~LEGAL[np.concatenate([[border.previous], kinds[:-1]]), kinds]
    truncated = (symbols >= FIRST_ROLE) & (symbols % 2 == 1)
    rows, state = [], border.state
    for i, (chosen, after) in enumerate(tables.trace(symbols, border.number, border.state)):
        for edit in chosen:
            if edit in "IR":
                state = NEXT[state]
            inserted = edit == "I"
            price = {"I": INSERT, "D": DELETE, "R": RELABEL, "K": 0}[edit] + TRUNCATED * bool(edit in "KR" and truncated[i])
            rows.append((None if inserted else i, edit, ROLES[state] if edit in "IR" else None, not inserted and bool(illegal[i]), price))
        state = after
    while border.last and END[state]:
        state = NEXT[state]
        rows.append((None, "I", ROLES[state], False, INSERT))
    source, edit, role, wrong, price = map(pa.array, zip(*rows))
    taken = turns.take(source.cast(pa.int64()))
    names = pa.repeat(turns.column("conversation")[0], len(rows))
    columns = {
        "conversation": names,
        "step": pa.array(range(first_step, first_step + len(rows))),
        "edit": edit,
        "turn": taken.column("turn"),
        "role": pc.coalesce(role.cast(pa.string()), taken.column("role")),
        "text": pc.fill_null(taken.column("text"), ""),
        "fault": taken.column("fault"),
        "illegal": wrong,
        "cost": price,
    }
    return pa.table(columns)


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that make every conversation well-formed at the least cost, one row per edit.

    Returns ``conversation``, ``step`` (rising along a conversation), ``edit`` (``K``
    keep, ``R`` give another role, ``D`` delete, ``I`` insert), ``turn``, ``role``,
    ``text``, ``fault`` (``blank``, ``duplicate``, ``truncated`` or null), ``illegal``
    (stands after a turn it may not follow; false for the first) and ``cost``.  The
    repaired conversation is the rows that aren't deleted.

    Turns are taken in order of ``turn``, nulls first; ties by role, then by a hash of
    the text, so copies stand together.  A role counts by its first letter; turns of
    other roles need a new one.  A null role or text is a single space, null
    conversation ids are one conversation, and other columns are left out.  No rows
    give none.
    """
    named = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    order: list[Column] = [F.col("conversation"), F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text"), F.col("copy")]
    marked = faults(named).repartitionByRange(*order).sortWithinPartitions(*order).drop("copy").checkpoint()
    tables = turns.sparkSession.sparkContext.broadcast(Tables())
    types = {name: marked.schema[name].dataType.simpleString() for name in ("conversation", "turn")}
    outer = marked.select("conversation", "symbol", "kind").mapInArrow(
        lambda batches: outer_stretches(tables.value, batches),
        f"conversation {types['conversation']}, part long, place long, kind long, number array<long>, leads array<array<long>>",
    )
    borders = join_borders(outer.collect())

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        ready, step, written = [], part << 33, part << 33
        for place, stretch in enumerate(stretches(batches)):
            ready.append(edited(stretch, tables.value, borders.get((part, place), Border()), step))
            step += len(ready[-1])
            if step - written >= ROWS:
                yield from pa.concat_tables(ready).combine_chunks().to_batches()
                ready, written = [], step
        if ready:
            yield from pa.concat_tables(ready).combine_chunks().to_batches()

    return marked.mapInArrow(
        edit,
        f"conversation {types['conversation']}, step long, edit string, turn {types['turn']}, "
        "role string, text string, fault string, illegal boolean, cost long",
    )


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation of what :func:`repair` returns.

    Gives ``gaps`` (turn numbers missing between the first and the last), the counts of
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` turns, the ``cost``, the edits'
    initials (``audit``) and a digest of the repaired conversation's lines
    ``role:text``.  A conversation is read in order, a batch at a time.
    """
    kind = edits.schema["conversation"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for new, part in parts(batches):
            if new:
                if summary:
                    yield summary.row()
                summary = Summary(part.column("conversation")[:1])
            summary.add(part)
        if summary:
            yield summary.row()

    ordered = edits.repartition("conversation").sortWithinPartitions("conversation", "step")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return ordered.mapInArrow(run, f"conversation {kind}, {counts}, audit string, repaired_sha256 string")


class Summary:
    def __init__(self, name: pa.Array):
        self.name, self.audit, self.digest, self.lines = name, [], hashlib.sha256(), 0
        self.counts: Counter[str] = Counter()
        self.first = self.last = None

    def add(self, part: pa.RecordBatch) -> None:
        self.audit.append("".join(part.column("edit").to_pylist()))
        self.counts.update(part.column("fault").drop_null().to_pylist())
        self.counts["illegal"] += pc.sum(part.column("illegal")).as_py()
        self.counts["cost"] += pc.sum(part.column("cost")).as_py()
        for turn in part.column("turn").drop_null().to_pylist():
            self.first = turn if self.first is None else self.first
            self.counts["turns"] += turn != self.last
            self.last = turn
        kept = part.filter(pc.not_equal(part.column("edit"), "D"))
        for role, text in zip(kept.column("role").to_pylist(), kept.column("text").to_pylist()):
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> pa.RecordBatch:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.counts["turns"]
        names = ("blank", "duplicate", "truncated", "illegal", "cost")
        columns = {"gaps": gaps} | {n: self.counts[n] for n in names} | {"audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}
        return pa.RecordBatch.from_arrays([self.name, *(pa.array([v]) for v in columns.values())], ["conversation", *columns])
