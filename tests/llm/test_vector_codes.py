"""Vector codes against a plain-Python version that compares every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, part int"


def _plain(rows, parts, entries, rounds):
    """Codes and errors by vec_id, and the codebooks."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows)
    width = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * width: (p + 1) * width]) for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v)[p] for _, v in kept[:entries]] for p in range(parts)]
    find = lambda p, part: min(range(len(books[p])), key=lambda e: (away(part, books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for _, v in kept:
                members.setdefault(find(p, cut(v)[p]), []).append(cut(v)[p])
            for e, found in members.items():
                books[p][e] = tuple(sum(x) // len(found) for x in zip(*found))
    codes = {}
    for i, v in kept:
        chosen = [find(p, part) for p, part in enumerate(cut(v))]
        codes[i] = ("".join(f"{e:02x}" for e in chosen), sum(away(part, books[p][e]) for p, (part, e) in enumerate(zip(cut(v), chosen))))
    return codes, books


@pytest.fixture(scope="module")
def made():
    """Made-up vectors, many of whose parts begin alike or are equal."""
    rng = np.random.default_rng(4)
    vectors = np.round(rng.standard_normal((300, 12)) / 3, 1)
    vectors[::7] = vectors[0]
    return [(i, v.tolist(), None if i % 4 == 0 else i % 3, "clash", 0) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("nodes", [1, 3, 4096])
def test_nearest_entries(monkeypatch, nodes):
    monkeypatch.setattr(vector_codes, "NODES", nodes)
    rng = np.random.default_rng(1)
    parts, book = np.unique(rng.integers(-3, 4, (200, 3)), axis=0), rng.integers(-3, 4, (9, 3))
    away = ((parts[:, None] - book) ** 2).sum(2)
    entry, distance = vector_codes.nearest_entries(parts, book)
    assert (entry == away.argmin(1)).all() and (distance == away.min(1)).all()


def test_codes_match_plain_search(spark, made):
    odd = [None, [], [1.0], [None] + [0.0] * 11, [float("nan")] + [0.0] * 11, [float("-inf")] + [0.0] * 11, [1e30] * 12]
    rows = [(-1 - i, v, 1, "clash", 0) for i, v in enumerate(odd)] + made
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got, books = vector_codes.compress_vectors(table, parts=4, entries=8)
    codes, expected = _plain(made, 4, 8, 2)
    assert books.tolist() == [[list(e) for e in book] for book in expected]
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got.collect()} == codes
    assert {r["vec_id"]: r["label"] for r in got.collect()} == {i: label for i, _, label, *_ in made}
    near = {r["vec_id"]: r["embedding"] for r in vector_codes.decode_vectors(got, books).collect()}
    away = {i: sum((math.floor(256 * x) - 256 * y) ** 2 for x, y in zip(v, near[i])) for i, v, *_ in made}
    assert away == {i: error for i, (_, error) in codes.items()}


def test_few_or_no_vectors(spark, made):
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "", 0)], SCHEMA))[0].count() == 0
    few, books = vector_codes.compress_vectors(spark.createDataFrame([*made[:3], made[2], (None, made[1][1], None, "", 0)], SCHEMA), parts=5)
    assert books.shape == (5, 5, 3) and [r["error"] for r in few.collect()] == [0] * 5
