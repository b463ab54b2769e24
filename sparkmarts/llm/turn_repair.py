"""Repair of damaged conversations by a generalised LR parse over their roles.

A sound conversation is an optional system turn and then user and assistant turns
in pairs, each ending with the assistant; an empty one is sound too. Each turn is
kept, given another role, or deleted, and empty turns may be inserted. All repairs
are followed at once on a graph-structured stack: equal stack tops merge into the
cheapest edits so far, ties going to the edits whose initials sort first. Where all
tops rest on one edit, everything up to it is final and leaves the memory.

Blank and repeated turns have to go. A turn that doesn't end in ``.``, ``!`` or
``?`` may stay at a price.

Defined cases: turns are ordered by number, nulls first, then by role and text. Null
roles and texts are empty; any role but one starting with s, u or a needs another
role. Rows with a null conversation id are one conversation. Extra columns aren't
read. An empty table gives no rows. One conversation is read in order by one task,
as each repair depends on the turns before it, but it isn't held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
UNFINISHED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
#: Stack tops after each role: nothing yet, a system turn, a user turn, a whole exchange.
EMPTY, SYSTEM, USER, EXCHANGE = range(4)
SHIFTS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (EXCHANGE, "u"): USER, (USER, "a"): EXCHANGE}
SOUND = (EMPTY, EXCHANGE)
#: Whatever may follow one top can follow any other for at most a deleted system turn and an inserted turn.
DETOUR = COSTS[DELETE] + COSTS[INSERT]
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
PENDING_TURNS = 2000
OUT_ROWS = 5000

#: One way to get a turn onto the stack: (cost, edits, roles of the turns they leave, top).
Step = tuple[int, str, str, int]


@cache
def inserted(top: int) -> list[Step]:
    """What up to two inserted turns make of a stack top."""
    steps = [(0, "", "", top)]
    for size in (1, 2):
        for roles in product(ROLES, repeat=size):
            end: int | None = top
            for role in roles:
                end = SHIFTS.get((end, role))
            if end is not None:
                steps.append((size * COSTS[INSERT], INSERT * size, "".join(roles), end))
    return steps


@cache
def steps(top: int, initial: str, fault: str | None) -> list[Step]:
    """The best way from a stack top over the next turn to each top that can follow."""
    found = [(COSTS[DELETE], DELETE, "", top)]
    if fault not in (BLANK, DUPLICATE):
        extra = UNFINISHED_COST if fault == TRUNCATED else 0
        for cost, edits, roles, middle in inserted(top):
            for role in "sua":
                edit = KEEP if role == initial else REROLE
                if (middle, role) in SHIFTS and (edit == KEEP or role in ROLES):
                    found.append((cost + COSTS[edit] + extra, edits + edit, roles + role, SHIFTS[middle, role]))
    return [min(s for s in found if s[3] == end) for end in {s[3] for s in found}]


@cache
def advance(tops: tuple, initial: str, fault: str | None) -> tuple[tuple, dict]:
    """Move every stack top over one turn and merge equal ones.

    ``tops`` are (top, cost above the cheapest, rank of its edits so far). No top's edits
    begin with those of another, so ranks settle how any continuations compare. Tops that
    can't catch up with the cheapest are left. Returns the new tops, and per new top its
    (top before, edits, roles).
    """
    best: dict[int, tuple] = {}
    for top, cost, rank in tops:
        for more, edits, roles, end in steps(top, initial, fault):
            best[end] = min(best.get(end, (float("inf"),)), (cost + more, rank, edits, roles, top))
    least = min(b[0] for b in best.values())
    best = {end: b for end, b in best.items() if b[0] <= least + DETOUR}
    order = sorted(best, key=lambda end: best[end][1:3])
    return (tuple((end, best[end][0] - least, order.index(end)) for end in sorted(best)),
            {end: (b[4], b[2], b[3]) for end, b in best.items()})


class Repair:
    """The stack of one conversation, and the turns whose edits aren't final yet."""

    def __init__(self):
        self.tops: tuple = ((EMPTY, 0, 0),)
        self.links: list[dict] = []
        self.turns: list[tuple] = []

    def add(self, turn: tuple, initial: str, fault: str | None) -> None:
        self.tops, links = advance(self.tops, initial, fault)
        self.links.append(links)
        self.turns.append(turn)

    def settled(self) -> Iterator[tuple[tuple | None, str, str]]:
        """(turn, edit, role) of the edits that all stack tops share, which are then forgotten."""
        live, low = {top for top, _, _ in self.tops}, len(self.links)
        while len(live) > 1 and low:
            low -= 1
            live = {self.links[low][top][0] for top in live}
        if len(live) == 1:
            yield from self.edits(live.pop(), low)
            self.links, self.turns = self.links[low:], self.turns[low:]

    def edits(self, top: int, count: int) -> list[tuple[tuple | None, str, str]]:
        """The edits that lead over the first ``count`` turns to a stack top."""
        back = []
        for k in reversed(range(count)):
            top, edits, roles = self.links[k][top]
            back.append([(None if e == INSERT else self.turns[k], e, r) for e, r in zip(edits, roles.ljust(len(edits)))])
        return [edit for some in reversed(back) for edit in some]

    def finish(self) -> Iterator[tuple[tuple | None, str, str]]:
        """The remaining edits of the cheapest repair."""
        cost, _, edits, roles, top = min((cost + more, rank, edits, roles, top) for top, cost, rank in self.tops
                                         for more, edits, roles, end in inserted(top) if end in SOUND)
        yield from self.edits(top, len(self.links))
        yield from ((None, e, r) for e, r in zip(edits, roles))


def repair_sorted(schema: pa.Schema):
    """Turns sorted by conversation and order -> one row per edit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        conversation, repair, number, before = None, None, 0, ""

        def write(edits: Iterator[tuple[tuple | None, str, str]]) -> None:
            nonlocal number
            for turn, edit, role in edits:
                number += 1
                old_role, text, at, fault, illegal = turn or ("", "", None, None, False)
                rows.append((conversation, number, edit, ROLES[role] if edit in (REROLE, INSERT) else old_role, text, at, fault, illegal))

        def batch() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows.clear()
            return out

        for some in batches:
            for conv_id, role, text, at, fault in zip(*(c.to_pylist() for c in some.columns)):
                if repair is None or conv_id != conversation:
                    if repair is not None:
                        write(repair.finish())
                    conversation, repair, number, before = conv_id, Repair(), 0, None
                initial = role[:1]
                illegal = before is not None and before + initial not in ("su", "ua", "au")
                repair.add((role, text, at, fault, illegal), initial, fault)
                before = initial
                if len(repair.turns) % PENDING_TURNS == 0:
                    write(repair.settled())
                if len(rows) >= OUT_ROWS:
                    yield batch()
        if repair is not None:
            write(repair.finish())
        if rows:
            yield batch()
    return run


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) -> one row per edit of each conversation's cheapest repair.

    conv_id, step (from 1), edit (K kept, R given another role, D deleted, I inserted),
    role and text after the edit, turn, fault (blank, duplicate, truncated or null) and
    illegal (the turn couldn't follow the one before it). The repaired conversation is its
    rows other than D, by step.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.col("turn").cast("long").alias("turn"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    rows = rows.withColumn("fault", F.when(last == "", BLANK).when(seen, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED))
    kind = turns.schema["conv_id"].dataType
    result = T.StructType([T.StructField("conv_id", kind)]).add("step", "long").add("edit", "string").add("role", "string").add(
        "text", "string").add("turn", "long").add("fault", "string").add("illegal", "boolean")
    schema = pa.schema([("conv_id", arrow_type(kind)), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string()), ("turn", pa.int64()), ("fault", pa.string()), ("illegal", pa.bool_())])
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(repair_sorted(schema), result))


def arrow_type(kind: T.DataType) -> pa.DataType:
    return {T.StringType(): pa.string(), T.IntegerType(): pa.int32()}.get(kind, pa.int64())


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation id of ``conversations``: what was wrong with its turns and what its repair takes.

    gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours that can't
    follow each other), cost, audit (initials of the edits in order) and the SHA-256 of the
    repaired ``role:text`` lines. A conversation without turns has zeros and an empty repair.
    """
    price = F.when(F.col("edit") != DELETE, F.when(F.col("fault") == TRUNCATED, UNFINISHED_COST).otherwise(0)).otherwise(0)
    for edit, cost in COSTS.items():
        price += F.when(F.col("edit") == edit, cost).otherwise(0)
    counted = [F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    said = F.sort_array(F.collect_list(F.struct("step", "edit", "turn", F.concat_ws(":", "role", "text").alias("line"))))
    found = repaired_turns(turns).groupBy("conv_id").agg(*counted, F.count_if("illegal").alias("illegal"), F.sum(price).alias("cost"), said.alias("said"))
    numbers = F.array_distinct(F.filter("said.turn", lambda t: t.isNotNull()))
    lines = F.transform(F.filter("said", lambda s: s["edit"] != DELETE), lambda s: s["line"])
    found = found.select(F.col("conv_id").alias("found_id"), (F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)).alias("gaps"),
                         BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", F.array_join("said.edit", "").alias("audit"),
                         F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
    return (conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
            .select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
