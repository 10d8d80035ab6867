"""Repairing conversations so that an assistant's turn answers every user's turn.

A sound conversation is empty, or turns of user and assistant in alternation,
user first and assistant last, perhaps after one turn of the system. The
cheapest edits that lead there are found from the last turn to the first. What
the rest of a conversation costs depends on the turn before it, so it is a
vector of four costs. Less their minimum, few such vectors exist, and the step
over any block of turns is looked up in a table made once. The blocks are then
opened from the first to the last to read off the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
BLOCK_TURNS = 4
SPACE = " \t\n\x0b\x0c\r"
NULL_TEXT = " "

# What a turn can follow: nothing, the system, the user or the assistant.
_FOLLOWS = range(4)
_ROLES = "sua?"  # initials of roles; ? stands for any other
_KEPT = [[1, 2, None, None], [None, 2, None, None], [None, None, 3, None], [None, 2, None, None]]
_NEW = [2, 2, 3, 2]  # an inserted turn, or one with a new role, is the user's, or the assistant's after the user's
# A turn's kind: its role, plus 4 if it is truncated; or that it has to go.
_DELETED = 8
_KINDS = 9
_FAULTS = ("blank", "duplicate", "truncated")
# Starts of texts that travel with turns when these are sorted without their texts.
_HEAD = 40


class Tables(NamedTuple):
    """Steps backward over turns, by number of the cost vector after them."""

    end: int  # the vector at the end of a conversation
    vector: np.ndarray  # the vector before a turn, by kind of turn
    cost: np.ndarray  # and what its minimum adds
    edits: list  # by vector after a turn, kind and what it follows: the edits' letters, and what comes next
    block_vector: np.ndarray  # the vector before a block, by its kinds as digits
    block_cost: np.ndarray  # and what its minimum adds
    costs: list  # the vectors


_END_EDITS = ["", "II", "I", ""]


def _step(after: tuple[int, ...], kind: int) -> tuple[list[int], list[tuple[str, int]]]:
    """Costs before a turn, and the first edits to take there, for everything that it can follow."""
    options = []
    for before in _FOLLOWS:
        ways = [(DELETE + after[before], "D", before)]
        if kind != _DELETED:
            extra = TRUNCATED * (kind >> 2)
            ways.append((REROLE + extra + after[_NEW[before]], "R", _NEW[before]))
            if (kept := _KEPT[before][kind & 3]) is not None:
                ways.append((extra + after[kept], "K", kept))
        options.append(min(ways))
    costs = [cost for cost, *_ in options]
    for _ in _FOLLOWS:
        costs = [min(cost, INSERT + costs[_NEW[before]]) for before, cost in enumerate(costs)]

    def edits(before: int) -> tuple[str, int]:
        cost, letter, following = options[before]
        # Of equal costs, the letter that comes first in the alphabet counts.
        if costs[before] == INSERT + costs[_NEW[before]] and (cost > costs[before] or letter > "I"):
            letters, following = edits(_NEW[before])
            return "I" + letters, following
        return letter, following

    return costs, [edits(before) for before in _FOLLOWS]


@cache
def tables() -> Tables:
    """All vectors that can occur, and the steps from each over every turn and every block."""
    costs = [(0, 2 * INSERT, INSERT, 0)]
    number, vector, added, edits = {costs[0]: 0}, [], [], []
    for after in costs:  # grows as vectors are found
        steps = [_step(after, kind) for kind in range(_KINDS)]
        row = []
        for before, _ in steps:
            least = tuple(cost - min(before) for cost in before)
            if least not in number:
                number[least] = len(costs)
                costs.append(least)
            row.append(number[least])
        vector.append(row)
        added.append([min(before) for before, _ in steps])
        edits.append([ways for _, ways in steps])
    one, cost = np.array(vector), np.array(added)
    block, total = one, cost
    for _ in range(BLOCK_TURNS - 1):
        # A turn in front of the block becomes its highest digit.
        total = np.concatenate([total + cost[block, kind] for kind in range(_KINDS)], 1)
        block = np.concatenate([one[block, kind] for kind in range(_KINDS)], 1)
    return Tables(0, one, cost, edits, block, total, costs)


def cheapest_edits(kinds: np.ndarray) -> tuple[int, str]:
    """The least cost of repairing turns of these kinds, and the edits' letters, the first in the alphabet of equals.

    D deletes a turn, I inserts one, K keeps one and R gives one a new role.
    """
    steps = tables()
    rest = len(kinds) % BLOCK_TURNS
    whole, tail = kinds[: len(kinds) - rest].reshape(-1, BLOCK_TURNS), kinds[len(kinds) - rest:]
    codes = whole.astype(np.int64) @ _KINDS ** np.arange(BLOCK_TURNS - 1, -1, -1)
    at, cost = steps.end, 0
    for kind in tail[::-1].tolist():
        cost += steps.cost[at, kind]
        at = steps.vector[at, kind]
    after = np.empty(len(codes), np.int64)  # the vector behind each block
    for i in range(len(codes) - 1, -1, -1):
        after[i] = at
        cost += steps.block_cost[at, codes[i]]
        at = steps.block_vector[at, codes[i]]
    cost += steps.costs[at][0]
    letters, follows = [], 0
    for turns, end in [*zip(whole, after.tolist()), (tail, steps.end)]:
        turns, behind = turns.tolist(), [end]
        for kind in turns[:0:-1]:
            behind.append(int(steps.vector[behind[-1], kind]))
        for kind, vector in zip(turns, reversed(behind)):
            some, follows = steps.edits[vector][kind][follows]
            letters.append(some)
    return int(cost), "".join(letters) + _END_EDITS[follows]


def _order(text: Column) -> list[Column]:
    return [F.asc_nulls_first("turn"), F.asc("role"), F.substring(text, 1, _HEAD).asc(), F.md5(text).asc()]


def _filled(conversations: DataFrame) -> DataFrame:
    fill = lambda name: F.coalesce(name, F.lit(NULL_TEXT)).alias(name)
    return conversations.select("conv_id", "turn", fill("role"), fill("text"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest way to repair it.

    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``. A turn
    counts for its first fault: blank (no text), duplicate (role and text of an
    earlier turn) or truncated (it doesn't end in ``.``, ``!`` or ``?``). gaps
    are missing turn numbers; illegal counts neighbours whose roles can't follow
    each other. Deleting a turn costs 4 and must happen to blank and duplicate
    ones; a new role or a new turn costs 3, and so does leaving a truncated
    turn. audit has the edits' letters (see ``cheapest_edits``).

    Turns are taken by number, nulls first, then by role and text. A null role
    or text reads as one space, so such a turn is of no known role, or blank.
    A null conv_id is a conversation. Columns other than conv_id, turn, role
    and text are ignored. Texts stay where they are: only their ends, starts
    and digests travel, and a task keeps one byte for each turn of the
    conversation that it works on.
    """
    end = F.rtrim("text", F.lit(SPACE))
    turns = _filled(conversations).select(
        "conv_id", "turn", "role", F.substring("text", 1, _HEAD).alias("head"), F.md5("text").alias("digest"),
        (end == "").alias("blank"), (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )
    order = [F.asc_nulls_first("turn"), "role", "head", "digest"]
    whole, same = Window.partitionBy("conv_id").orderBy(*order), Window.partitionBy("conv_id", "role", "digest").orderBy(*order)
    fault = F.when(F.col("blank"), 1).when(F.row_number().over(same) > 1, 2).when(F.col("truncated"), 3).otherwise(0)
    skipped = F.coalesce(F.greatest(F.col("turn") - F.lag("turn").over(whole) - 1, F.lit(0)), F.lit(0)).cast("long")
    role = F.instr(F.lit(_ROLES[:3]), F.substring("role", 1, 1))
    ordered = turns.repartition("conv_id").select("*", fault.alias("fault")).select(
        "*", skipped.alias("skipped"), (F.row_number().over(whole) == 1).alias("first")
    ).sortWithinPartitions("conv_id", *order)
    narrow = ordered.select(
        "conv_id", "first", "skipped", "fault", F.when((role > 0) & (F.col("role") != ""), role - 1).otherwise(3).alias("role")
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, gaps, roles, faults = None, 0, bytearray(), bytearray()

        def row() -> dict:
            role, fault = np.frombuffer(bytes(roles), np.uint8), np.frombuffer(bytes(faults), np.uint8)
            kinds = np.where((fault == 1) | (fault == 2), _DELETED, role + 4 * (fault == 3))
            cost, audit = cheapest_edits(kinds)
            initials = roles.translate(_INITIALS)
            legal = sum(map(initials.count, (b"su", b"ua", b"au")))
            counts = {name: faults.count(i) for i, name in enumerate(_FAULTS, 1)}
            return {"conv_id": conv_id, "gaps": gaps, **counts, "illegal": len(roles) - 1 - legal, "cost": cost, "audit": audit}

        for batch in batches:
            firsts = np.flatnonzero(batch.column("first").to_numpy(zero_copy_only=False))
            bounds = [0, *firsts.tolist(), batch.num_rows]
            role, fault = (batch.column(c).to_numpy().astype(np.uint8) for c in ("role", "fault"))
            skipped, done = batch.column("skipped").to_numpy(), []
            for i, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
                if i:
                    if roles:
                        done.append(row())
                    conv_id, gaps, roles, faults = batch.column("conv_id")[start], 0, bytearray(), bytearray()
                gaps += int(skipped[start:stop].sum())
                roles += role[start:stop].tobytes()
                faults += fault[start:stop].tobytes()
            yield _rows(done, batch.schema.field("conv_id").type)
        if roles:
            yield _rows([row()], conv_id.type)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return narrow.mapInArrow(plan, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


_INITIALS = bytes(_ROLES.encode()[min(i, 3)] for i in range(256))


def _rows(rows: list[dict], key: pa.DataType) -> pa.RecordBatch:
    keys = pa.array([r["conv_id"].as_py() for r in rows], key)
    numbers = ["gaps", *_FAULTS, "illegal", "cost"]
    columns = [keys, *[pa.array([r[c] for r in rows], pa.int64()) for c in numbers], pa.array([r["audit"] for r in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", *numbers, "audit"])


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of ``plan_repairs``: ``conv_id, place, role, text``.

    place counts from 0. New turns have an empty text. Every plan travels to its
    conversation's turns and is read in step with them, so a task holds one plan
    and a batch of turns. Turns of a conversation come in order from one task.
    """
    turns = _filled(conversations).select("*", F.lit(None).cast("string").alias("audit"))
    heads = plans.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    ordered = turns.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order(F.col("text")))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, place, last = None, "", 0, 0, ""
        for batch in batches:
            out: list[tuple] = []

            def put(role: str, text: str) -> None:
                nonlocal place, last
                out.append((conv_id, place, role, text))
                place, last = place + 1, role[:1]

            def insert() -> None:
                nonlocal at
                while audit[at: at + 1] == "I":
                    put(_next_role(last), "")
                    at += 1

            for key, role, text, plan in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit")]):
                if plan is not None:
                    insert()
                    conv_id, audit, at, place, last = key, plan, 0, 0, ""
                    continue
                insert()
                if audit[at] != "D":
                    put(role if audit[at] == "K" else _next_role(last), text)
                at += 1
            if out:
                yield _turns(out, batch.schema.field("conv_id").type)
        end = []
        for _ in audit[at:]:
            end.append((conv_id, place, _next_role(last), ""))
            place, last = place + 1, end[-1][2][:1]
        if end:
            yield _turns(end, batch.schema.field("conv_id").type)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(edit, f"conv_id {kind}, place long, role string, text string")


def _next_role(last: str) -> str:
    return "assistant" if last == "u" else "user"


def _turns(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    types = [key, pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", "place", "role", "text"])


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines; ``turns`` come straight from ``repaired_turns``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, conv_id = None, None
        for batch in batches:
            done = []
            for key, place, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text")]):
                if place == 0:
                    if state:
                        done.append((conv_id, state.hexdigest()))
                    state, conv_id = hashlib.sha256(), key
                state.update((("\n" if place else "") + f"{role}:{text}").encode())
            if done:
                yield _digests(done, batch.schema.field("conv_id").type)
        if state:
            yield _digests([(conv_id, state.hexdigest())], batch.schema.field("conv_id").type)

    return turns.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _digests(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (key, pa.string()))], ["conv_id", "sha256"])


def repair_report(conversations: DataFrame) -> DataFrame:
    """The rows of ``plan_repairs`` with ``repaired_sha256``, the digest of each repaired conversation."""
    plans = write_table(plan_repairs(conversations), new_run_dir(conversations.sparkSession, "conversation-repairs"))
    digests = turn_digests(repaired_turns(conversations, plans)).withColumnRenamed("conv_id", "repaired")
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left")
    return joined.select(*plans.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
