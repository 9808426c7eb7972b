"""Repair of the structure of conversations at the least cost.

A well-formed conversation is empty, or a system turn, if any, and then turns of
user and assistant in alternation.  Every turn is kept, given another role or
deleted, and turns without text can be inserted; turns that are blank or repeat
an earlier one must go.  Among the cheapest repairs that with the least string of
edits counts.

The repair is found by divide and conquer.  From both ends, a vector with the cost
of each state (nothing yet, system, user, assistant) runs to the middle of the
conversation; the best state to cross there splits the work in two halves.  Only
two vectors are held at a time, whatever the length.

Turns are taken by turn number, nulls first, then by role and text.  A role counts
by its first letter; one that is null, empty or of another letter can't be kept.  A
null text is blank.  Repeated rows are repeated turns, and rows without a
conv_id are a conversation of their own.  Conversations without turns do not appear.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.tables import stored

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: A turn of one of these roles may follow a turn of each of the states.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = list(FOLLOWS)
ROLES = {"u": "user", "a": "assistant"}
#: No state that costs so much more than another is on a cheapest way.
DOMINATED = 8
ROWS = 1 << 14
# A turn is a letter: s, u, a or another for its role, in upper case if truncated; x if it must go.
GONE = "x"


@lru_cache(maxsize=None)
def _moves(turn: str) -> list[tuple[int, int, int, str]]:
    """(from state, to state, cost, edits) for passing one turn, with up to two insertions before it."""
    found = []
    for state in STATES:
        at = state
        for inserted in range(3):
            spent, edits = INSERT * inserted, "I" * inserted
            found.append((state, at, spent + DELETE, edits + "D"))
            added = "au"[at != "u"]
            if turn != GONE:
                extra = TRUNCATED if turn.isupper() else 0
                if turn.lower() in FOLLOWS[at]:
                    found.append((state, turn.lower(), spent + extra, edits + "K"))
                found.append((state, added, spent + REROLE + extra, edits + "R"))
            at = added
    return [(STATES.index(a), STATES.index(b), cost, edits) for a, b, cost, edits in found]


@lru_cache(maxsize=1 << 16)
def _forward(vector: tuple, turn: str) -> tuple:
    """The vector behind a turn: per state the cost above the least one, and the order of its edits so far."""
    best: dict[int, tuple] = {}
    for a, b, cost, edits in _moves(turn):
        if vector[a] is not None:
            way = (vector[a][0] + cost, vector[a][1], edits)
            best[b] = min(best.get(b, way), way)
    least = min(way[0] for way in best.values())
    order = sorted(way[1:] for way in best.values())
    return tuple((best[q][0] - least, order.index(best[q][1:])) if q in best and best[q][0] - least < DOMINATED
                 else None for q in range(4))


@lru_cache(maxsize=1 << 16)
def _backward(vector: tuple, turn: str) -> tuple:
    """The vector in front of a turn: per state the cost of the way to the end, above the least one."""
    best: dict[int, int] = {}
    for a, b, cost, _ in _moves(turn):
        if vector[b] is not None:
            best[a] = min(best.get(a, vector[b] + cost), vector[b] + cost)
    return tuple(best[q] - min(best.values()) if q in best else None for q in range(4))


def _between(turns: str, first: int, last: int) -> str:
    """The cheapest edits that lead from one state to another over all ``turns``."""
    if len(turns) == 1:
        return min((cost, edits) for a, b, cost, edits in _moves(turns) if (a, b) == (first, last))[1]
    half = len(turns) // 2
    left = tuple((0, 0) if q == first else None for q in range(4))
    for turn in turns[:half]:
        left = _forward(left, turn)
    right = tuple(0 if q == last else None for q in range(4))
    for turn in reversed(turns[half:]):
        right = _backward(right, turn)
    _, _, crossing = min((left[q][0] + right[q], left[q][1], q) for q in range(4)
                         if left[q] is not None and right[q] is not None)
    return _between(turns[:half], first, crossing) + _between(turns[half:], crossing, last)


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> str:
    """The edits (K keep, R new role, D delete, I insert) that mend a conversation, given a letter per turn."""
    vector = tuple((0, 0) if not state else None for state in STATES)
    for turn in turns:
        vector = _forward(vector, turn)
    # A system turn lacks both others at the end, a user turn the answer.
    lacking = {"s": "II", "u": "I"}
    _, _, last = min((vector[q][0] + INSERT * len(lacking.get(STATES[q], "")), vector[q][1], q)
                     for q in range(4) if vector[q] is not None)
    return (_between(turns, 0, last) if turns else "") + lacking.get(STATES[last], "")


def check(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their place ``at`` and first fault, if any.

    ``fault`` is blank, duplicate or truncated (the last visible character ends no
    sentence); ``letter`` sums the turn up for the repair; ``new_turn`` and
    ``illegal`` compare it with the one before.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    row = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    blank = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    before = F.lag(initial).over(row)
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .withColumn("copy", F.row_number().over(same))
            .withColumns({
                "at": F.row_number().over(row),
                "fault": F.when(blank, "blank").when(F.col("copy") > 1, "duplicate")
                .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"),
                "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(row)),
                "illegal": before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")})
            .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), GONE)
                        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
            .drop("copy"))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of conversations whose turns come in a row, in one or more batches."""
    names = ["conv_id", "at", "step", "edit", "new_role"]
    conv, letters, out = None, [], []

    def mended() -> None:
        at, role = 0, ""
        turns = "".join(letters)
        for step, edit in enumerate(cheapest_edits(turns)):
            at += edit != "I"
            if edit == "K":
                role = turns[at - 1].lower()
            elif edit != "D":
                role = "au"[role != "u"]
            out.append((conv, at if edit != "I" else None, step, edit, ROLES[role] if edit in "RI" else None))

    types = None
    for batch in batches:
        types = batch.schema.field("conv_id").type
        for name, letter in zip(batch.column("conv_id").to_pylist(), batch.column("letter").to_pylist(), strict=True):
            if letters and name != conv:
                mended()
                letters = []
            conv = name
            letters.append(letter)
            if len(out) >= ROWS:
                yield _batch(out, types, names)
                out = []
    if letters:
        mended()
        for k in range(0, len(out), ROWS):
            yield _batch(out[k:k + ROWS], types, names)


def _batch(rows: list[tuple], conv_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [conv_type, pa.int32(), pa.int32(), pa.string(), pa.string()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def repair(checked: DataFrame) -> DataFrame:
    """All edits of each conversation in order (``step``), with the turns that they lead to.

    ``checked`` comes from ``check``.  Deleted turns keep their row, with edit D;
    inserted ones have no turn number and empty text.
    """
    conv = checked.schema["conv_id"].dataType.simpleString()
    edits = (checked.select("conv_id", "at", "letter").repartition("conv_id").sortWithinPartitions("conv_id", "at")
             .mapInArrow(_edits, f"conv_id {conv}, at int, step int, edit string, new_role string"))
    turns = checked.select(F.col("conv_id").alias("_conv"), F.col("at").alias("_at"), "turn", "role", "text", "fault")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("at") == F.col("_at"))
    return edits.join(turns, same, "left").select(
        "conv_id", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "fault")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits, and the digest of the lines that are left, of conversations whose edits come in a row."""
    conv, audit, digest, lines, schema = None, [], hashlib.sha256(), 0, None

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([conv], schema), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])],
                               ["conv_id", "audit", "repaired_sha256"])
    for batch in batches:
        schema = batch.schema.field("conv_id").type
        done = []
        for name, edit, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "edit", "role", "text")], strict=True):
            if audit and name != conv:
                done.append(row())
                audit, digest, lines = [], hashlib.sha256(), 0
            conv = name
            audit.append(edit)
            if edit != "D":
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
    if audit:
        yield row()


def report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and a digest of the result.

    gaps are missing turn numbers, illegal the neighbours whose roles can't follow
    each other; the digest is that of the repaired ``role:text`` lines.
    """
    checked = stored(check(turns), "conversations")
    conv = checked.schema["conv_id"].dataType.simpleString()
    edits = stored(repair(checked), "conversations")
    digests = edits.select("conv_id", "step", "edit", "role", "text").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "step").mapInArrow(_digests, f"conv_id {conv}, audit string, repaired_sha256 string")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    faults = checked.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    spent = F.when(F.col("edit") == "D", DELETE).otherwise(
        F.when(F.col("edit") != "K", REROLE).otherwise(0) + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0))
    costs = edits.groupBy("conv_id").agg(F.sum(spent).alias("cost"))
    keyed = [d.withColumnRenamed("conv_id", f"_{k}") for k, d in enumerate((costs, digests))]
    return (faults.join(keyed[0], F.col("conv_id").eqNullSafe(F.col("_0"))).join(keyed[1], F.col("conv_id").eqNullSafe(F.col("_1")))
            .drop("_0", "_1"))
