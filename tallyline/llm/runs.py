"""Finding links between entries that share a key, inside one task.

Entries travel packed: one row per receiving task with an array per column, so
shuffling many small entries costs little more than their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def pack(rows: np.ndarray, tasks: int, kind: int = 0, kinds: int = 1) -> pa.RecordBatch:
    """Entries (columns of ``rows``, the first row being the key) dealt to tasks by key; each kind has its own tasks."""
    task = (rows[0].view(np.uint64) % np.uint64(tasks)).astype(np.int64)
    order = np.argsort(task, kind="stable")
    bounds = pa.array(np.searchsorted(task[order], np.arange(tasks + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in rows]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(tasks) * kinds + kind), *lists], ["task", *"abcdefgh"[: len(rows)]])


def packed_schema(columns: int) -> str:
    return "task long, " + ", ".join(f"{c} array<long>" for c in "abcdefgh"[:columns])


def unpack(packed: pa.Table) -> np.ndarray:
    """All entries that one task has received."""
    return np.stack([packed[c].combine_chunks().flatten().to_numpy() for c in packed.column_names if c != "task"])


def links_within_runs(keys: np.ndarray, names: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray], last: np.ndarray | None = None) -> np.ndarray:
    """Pairs of names that connect all near entries of equal keys.

    ``keys`` are sorted. ``near`` judges entries at two arrays of positions.
    ``last`` has the last position in its run that each entry can be near to, if
    that is known.
    Pairs that other pairs already connect are left out, so a run of n like
    entries gives about n pairs.
    """
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    start = np.flatnonzero(new)[np.cumsum(new) - 1]
    group, found = np.arange(len(keys)), [np.zeros((0, 2), np.int64)]
    live, active, step = np.arange(len(keys)), np.arange(len(keys)), 1
    while len(active):
        if last is None:
            active = active[active + step < len(keys)]
            active = active[start[active] == start[active + step]]
        else:
            active = active[active + step <= last[active]]
        apart = active[group[active] != group[active + step]]
        a = apart[near(apart, apart + step)]
        if len(a):
            b = a + step
            found.append(np.stack((names[a], names[b]), 1))
            np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
            while (group[group[live]] != group[live]).any():
                group[live] = group[group[live]]
        if not step & (step - 1):
            # Runs that are connected throughout are done.
            loose = np.zeros(len(keys), bool)
            loose[start[live[group[live] != start[live]]]] = True
            live, active = live[loose[start[live]]], active[loose[start[active]]]
        step += 1
    return np.unique(np.concatenate(found), axis=0)
