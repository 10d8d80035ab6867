"""Repairs of conversations against a search through all sequences of edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from tallyline.llm import conversation_repair as repair


def _cheapest(turns):
    """Cost, letters and resulting turns; each turn is (role, text, fault)."""
    heap, best = [(0, "", 0, ())], None
    while heap:
        cost, letters, at, out = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in out)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, letters, out
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + extra, letters + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + extra, letters + "R", at + 1, (*out, (new, text))))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, letters + "I", at, (*out, (new, ""))))
    return best


def test_edits_of_every_short_conversation():
    roles = ["system", "user", "assistant", "tool"]
    rng = random.Random(8)
    for length in [0, 1, 1, 2, 3, 4, 5, 6, 7] * 25:
        kinds = [rng.choice([0, 1, 2, 1, 2, 3, 4, 5, 6, 7, 8]) for _ in range(length)]
        turns = [(roles[k & 3], "", "blank") if k == 8 else (roles[k & 3], "", "truncated" if k > 3 else None) for k in kinds]
        assert repair.cheapest_edits(np.array(kinds, np.int64)) == _cheapest(turns)[:2], kinds


def _report(rows):
    """The expected row of one conversation."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        end = text.rstrip(repair.SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, text, fault))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = _cheapest(turns)
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"


@pytest.fixture(scope="module")
def made():
    """Made-up conversations with missing, repeated, blank and cut turns, unknown roles and nulls."""
    rng = random.Random(2)
    texts = ["Yes.", "No!", "é?", "cut", "", None, " \n", "Why? \n", "x" * 50 + "a.", "x" * 50 + "b."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = {}
    for conv_id in [None, *range(150)]:
        rows[conv_id] = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 7))]
        rows[conv_id] += rows[conv_id][:1] * rng.randint(0, 1)
    rows[200] = [(i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(25_000)]  # more than one batch
    return rows


def test_reports(spark, made):
    rows = [(c, *r, "clash", 0) for c, turns in made.items() for r in turns]
    random.Random(1).shuffle(rows)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    long = made.pop(200)
    assert got.pop(200) == (0, 0, 0, 0, 0, 0, "K" * 25_000, hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in long).encode()).hexdigest())
    assert got.keys() == made.keys()
    for conv_id, turns in made.items():
        assert got[conv_id] == _report(turns), turns


def test_no_conversations(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
