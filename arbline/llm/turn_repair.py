"""Repair the structure of conversations with the fewest edits.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with the assistant; an empty one is sound too. Turns can
be kept, given another role, deleted, or inserted with an empty text. Blank
turns and repeats must go, and a cut-off turn costs extra to keep.

What has been read of a conversation matters only through the role that came
last, so there are four states. The cheapest edits are found by divide and
conquer: the costs of reaching each state from the start and of going on from
it to the end meet in the middle of a conversation, the best crossing is fixed,
and both halves are solved alone. No table of all turns and states is kept. Of
equally cheap edits, those whose letters come first in ASCII win. A conversation
may span partitions; its crossings at their borders are fixed first.

Odd input: a null role or text counts as empty; a null conv_id is one
conversation; null turns come first; rows that share a turn are ordered by role
and by a hash of their text; a repeated row is a repeat; texts of any length are
kept whole; an empty table gives no rows. Other columns are left out.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbline.llm.ordered import groups, in_order
from arbline.llm.tables import written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5

#: States: nothing yet, or the last role was system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The only user or assistant turn that can follow in each state, and states in which a turn's own role can be kept.
NEXT = [USER, USER, ASSISTANT, USER]
FITS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
FAR = 1 << 60

#: Turns fall into kinds: the role's first letter, and whether it is sound, cut off, or must go.
INITIALS, SOUND, CUT_OFF, GONE = "sua?", 0, 1, 2


@cache
def steps(kind: int) -> list[list[tuple[int, str] | None]]:
    """The cheapest edits that lead over a turn from each state to each other: cost and letters."""
    initial, fault = INITIALS[kind // 3], kind % 3
    best: list[list[tuple[int, str] | None]] = [[None] * 4 for _ in STATES]
    for start in STATES:
        state, letters = start, ""
        for _ in range(3):  # more insertions in a row would only repeat a state
            ways = [(DELETE, state)]
            if fault != GONE:
                ways += [(REROLE, NEXT[state])]
                ways += [(KEEP, FITS[initial][state])] if state in FITS.get(initial, {}) else []
            for letter, end in ways:
                cost = COSTS[letter] + COSTS[INSERT] * len(letters) + (CUT_OFF_COST if fault == CUT_OFF and letter != DELETE else 0)
                found = cost, letters + letter
                if best[start][end] is None or found < best[start][end]:
                    best[start][end] = found
            state, letters = NEXT[state], letters + INSERT
    return best


class Front(tuple):
    """For each state, the cost of the cheapest edits that lead there and their place in ASCII order.

    Edits up to a turn never continue each other, so later letters cannot change their order.
    """


def front(state: int) -> Front:
    return Front((0 if s == state else FAR, 0) for s in STATES)


def _ranked(found: list[tuple]) -> tuple[int, Front]:
    """The least cost, and a front relative to it, from (cost, order) pairs whose orders can be compared."""
    least = min(cost for cost, _ in found)
    orders = sorted({order for cost, order in found if cost < FAR})
    return least, Front((cost - least, orders.index(order)) if cost < FAR else (FAR, 0) for cost, order in found)


@cache
def forward(before: Front, kind: int) -> tuple[int, Front]:
    """The front after one more turn, less its least cost. Few fronts exist, so each is worked out once."""
    table = steps(kind)
    return _ranked([min(((before[s][0] + table[s][end][0], (before[s][1], table[s][end][1]))
                         for s in STATES if before[s][0] < FAR and table[s][end]), default=(FAR, ())) for end in STATES])


@cache
def backward(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """From each state, the cost of one turn and all after it, less the least."""
    table = steps(kind)
    costs = [min((table[s][end][0] + after[end] for end in STATES if table[s][end] and after[end] < FAR), default=FAR) for s in STATES]
    return tuple(c - min(costs) if c < FAR else FAR for c in costs)


def reach(kinds: bytes, state: int) -> tuple[int, Front]:
    """The front after all turns of ``kinds``, from one state."""
    total, now = 0, front(state)
    for kind in kinds:
        cost, now = forward(now, kind)
        total += cost
    return total, now


def cheapest_edits(kinds: bytes, start: int, end: int) -> list[str]:
    """The letters of the cheapest edits for each turn, from one state to another."""
    found, halves = [], [(0, len(kinds), start, end)]
    while halves:
        first, last, start, end = halves.pop()
        if last - first == 1:
            found.append(steps(kinds[first])[start][end][1])
        elif last > first:
            middle = (first + last) // 2
            ahead, behind = reach(kinds[first:middle], start)[1], tuple(0 if s == end else FAR for s in STATES)
            for kind in reversed(kinds[middle:last]):
                behind = backward(behind, kind)
            crossing = min((s for s in STATES if ahead[s][0] < FAR and behind[s] < FAR),
                           key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
            halves += [(middle, last, crossing, end), (first, middle, start, crossing)]
    return found


def closing(state: int) -> str:
    """Insertions that end a conversation soundly."""
    return {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}[state]


def crossings(parts: list[list[tuple[int, Front]]]) -> list[int]:
    """States at the borders of a conversation's parts, the end included.

    Each part has its front from every state.
    """
    now, ways = front(START), []
    for part in parts:
        found, best = [], []
        for end in STATES:
            options = [(now[s][0] + part[s][0] + part[s][1][end][0], (now[s][1], part[s][1][end][1]), s) for s in STATES
                       if now[s][0] < FAR and part[s][1][end][0] < FAR]
            cost, order, state = min(options, default=(FAR, (), 0))
            found.append((cost, order))
            best.append(state)
        ways.append(best)
        now = _ranked(found)[1]
    state = min(STATES, key=lambda s: (now[s][0] + COSTS[INSERT] * len(closing(s)), now[s][1]))
    states = [state]
    for best in reversed(ways):
        states.append(best[states[-1]])
    return states[::-1]


def faults(text: Column, repeated: Column) -> Column:
    """A turn's first fault: blank, duplicate or truncated; null for none."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(repeated, "duplicate")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def sorted_turns(turns: DataFrame) -> DataFrame:
    """All turns with their faults, in order over all partitions."""
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), empty("role"), empty("text"))
    turns = written(turns.select("*", F.xxhash64("role", "text").alias("said"), F.xxhash64("text", "role").alias("said_too"),
                                 F.monotonically_increasing_id().alias("row")), "turns")
    # Only what is said more than once is joined, and no key of the join holds its rows together.
    place, said = F.struct("turn", "row"), ["conv_id", "said", "said_too"]
    first = written(turns.groupBy(*said).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeats")
    first = first.select(*[F.col(name).alias(f"_{name}") for name in said], "first")
    same = F.lit(True)
    for name in said:
        same &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    flagged = turns.join(first, same, "left").withColumn("fault", faults(F.col("text"), F.coalesce(place > F.col("first"), F.lit(False))))
    return in_order(flagged.select("conv_id", "turn", "role", "text", "fault", "said", "said_too", "row"),
                    "conv_id", "turn", "role", "said", "said_too", "row").drop("said", "said_too", "row")


class Part(NamedTuple):
    """What a partition knows of the rest of a conversation: states at its borders, and the turn before it."""

    start: int = START
    end: int | None = None  # None until it is worked out, which needs no other part
    last: bool = True
    kind: int | None = None
    turn: int | None = None


def kinds_of(rows: pa.Table) -> bytes:
    initial = pc.index_in(pc.utf8_slice_codeunits(rows["role"], 0, 1), pa.array(list("sua"))).fill_null(3).to_numpy()
    level = pc.index_in(rows["fault"], pa.array([None, "truncated"])).fill_null(GONE).to_numpy()
    return (initial * 3 + level).astype(np.uint8).tobytes()


def edited(rows: pa.Table, part: Part) -> pa.RecordBatch:
    """The edits of a conversation's rows in one partition."""
    kinds, conv = kinds_of(rows), rows["conv_id"][0]
    end = crossings([[reach(kinds, part.start)]])[1] if part.end is None else part.end
    places, edits, roles, state = [], [], [], part.start
    letters = cheapest_edits(kinds, part.start, end) + [closing(end) if part.last else ""]
    for place, letter in ((place, letter) for place, some in enumerate(letters) for letter in some):
        if letter == KEEP:
            state = FITS[INITIALS[kinds[place] // 3]][state]
        elif letter != DELETE:
            state = NEXT[state]
        places.append(None if letter == INSERT else place)
        edits.append(letter)
        roles.append(ROLES[state] if letter in (REROLE, INSERT) else None)
    initials = [k // 3 for k in kinds]
    before = [None if part.kind is None else part.kind // 3, *initials[:-1]]
    turns = rows["turn"].to_pylist()
    illegal = [a is not None and INITIALS[a] + INITIALS[b] not in ("su", "ua", "au") for a, b in zip(before, initials)]
    gaps = [0 if a is None or b is None else max(0, b - a - 1) for a, b in zip([part.turn, *turns[:-1]], turns)]
    places = pa.array(places, pa.int64())
    kept = rows.combine_chunks().take(places)
    return pa.record_batch({
        "conv_id": pa.array([conv.as_py()] * len(edits), pa.int64()), "turn": kept["turn"].combine_chunks(), "edit": pa.array(edits, pa.string()),
        "role": pc.coalesce(pa.array(roles, pa.string()), kept["role"].combine_chunks()), "text": kept["text"].combine_chunks().fill_null(""),
        "fault": kept["fault"].combine_chunks(), "illegal": pa.array(illegal, pa.bool_()).take(places), "gap": pa.array(gaps, pa.int64()).take(places)})


def border_parts(ends: list[list[tuple]]) -> dict[tuple[int, bool], Part]:
    """Parts of the conversations that span partitions, by partition and whether it is the first there.

    ``ends`` has, for each partition, its number and (conversation, fronts, last kind, last turn)
    of its first and last conversation, which may be the same.
    """
    found, chain = {}, []

    def close() -> None:
        if len(chain) > 1:
            states, before = crossings([fronts for _, _, (_, fronts, _, _) in chain]), (None, None)
            for i, (part, first, (_, _, kind, turn)) in enumerate(chain):
                found[part, first] = Part(states[i], states[i + 1], i == len(chain) - 1, *before)
                before = kind, turn
        chain.clear()

    for part, held in sorted(ends, key=lambda end: end[0]):
        for i, one in enumerate(held):
            if i or (chain and chain[-1][2][0] != one[0]):
                close()
            chain.append((part, i == 0, one))
    close()
    return found


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair ``turns`` (conv_id, turn, role, text), one row each.

    ``place`` orders them. ``edit`` is K for a turn kept, R for one with a new role,
    D for one deleted and I for one inserted; without the deleted ones the rows are the
    repaired conversations. ``fault`` is the turn's own, ``illegal`` says that its
    original role cannot follow the one before, and ``gap`` counts the turn
    numbers missing before it; inserted turns have none of the three.
    """
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for group in groups(batch.drop_columns(["text"]) for batch in batches):
            first, last = first or group, group
        if first:
            held = []
            for group in [first] if first is last else [first, last]:
                kinds = kinds_of(group)
                held.append((group["conv_id"][0].as_py(), [reach(kinds, s) for s in STATES], kinds[-1], group["turn"][-1].as_py()))
            yield pa.record_batch({"ends": pa.array([pickle.dumps((TaskContext.get().partitionId(), held))])})

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting, first = TaskContext.get().partitionId(), None, True
        for group in groups(batches):
            if waiting:
                yield edited(waiting, parts.get((here, True), Part()) if first else Part())
                first = False
            waiting = group
        if waiting:
            yield edited(waiting, parts.get((here, first), Part()))

    rows = sorted_turns(turns)
    # One row for each partition, whatever the conversations hold.
    parts = border_parts([pickle.loads(row.ends) for row in rows.mapInArrow(ends, "ends binary").collect()])
    edits = rows.mapInArrow(repair, "conv_id bigint, turn bigint, edit string, role string, text string, fault string, illegal boolean, gap bigint")
    return edits.withColumn("place", F.monotonically_increasing_id())


def repair_report(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation and the edits that mend it, from ``repair_turns``."""
    cost = F.lit(0)
    for letter, price in COSTS.items():
        cost += F.when(F.col("edit") == letter, price).otherwise(0)
    cost += F.when((F.col("edit") != DELETE) & (F.col("fault") == "truncated"), CUT_OFF_COST).otherwise(0)
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    letters = F.array_sort(F.collect_list(F.struct("place", "edit")))
    return edits.groupBy("conv_id").agg(
        F.coalesce(F.sum("gap"), F.lit(0)).alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
        F.count_if("illegal").alias("illegal"), F.sum(cost).alias("cost"), F.array_join(F.transform(letters, lambda x: x["edit"]), "").alias("audit"))
