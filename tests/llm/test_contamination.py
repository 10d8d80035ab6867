"""Benchmark passages found in documents, against a plain search."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyline.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _windows(items, size):
    found = {}
    for item_id, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            found.setdefault(tuple(words[i: i + size]), set()).add(str(item_id))
    return found


@pytest.fixture(scope="module")
def items():
    """Made-up benchmark items: long, short, of one word, repeated, without words, null."""
    rng = random.Random(3)
    long = [" ".join(rng.choice("the of a to in".split() + [f"k{rng.randint(0, 90)}"]) for _ in range(rng.randint(10, 25))) for _ in range(12)]
    return [*enumerate(long), (20, "The, of THE"), (21, "É-k7"), (22, long[0]), (23, "?! \x00"), (24, None), (25, "never seen anywhere else"), (None, "k3 the k3")]


@pytest.fixture(scope="module")
def texts(items):
    """Made-up documents with whole, cut, spread and repeated passages, and odd rows."""
    rng = random.Random(4)
    noise = lambda n: " ".join(rng.choice("the of a to in".split() + [f"k{rng.randint(0, 90)}"]) for _ in range(n))
    found = [noise(20) + " \n" + items[i % 12][1].upper() + "! " + noise(rng.randint(0, 9)) for i in range(40)]
    found += [" ".join(items[i][1].split()[2:]) + ", x" for i in range(12)] + [items[1][1] * 2, noise(4000) + items[2][1]]
    found += [None, "", "é k7; É/k7", "the of the of the of the", "k1"]
    return [*enumerate(found), (3, found[3]), (4, "other text, the of the"), (None, "No id: the of the")]


@pytest.mark.parametrize("size", [10, 4])
def test_documents_match_plain_search(spark, items, texts, size):
    windows = _windows(items, size)
    expected = Counter()
    for doc_id, text in texts:
        words, hit, held = _words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if of := windows.get(tuple(words[i: i + length])):
                    hit |= set(range(i, i + length))
                    held |= of - {"None"}
        expected[doc_id, len(words), len(hit), tuple(sorted(held))] += 1
    docs = spark.createDataFrame([(*t, 0, "clash") for t in texts], "doc_id long, text string, position int, word string").repartition(3)
    benchmark = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, phrase int")
    index = contamination.build_index(docs, benchmark, size)
    got = contamination.document_matches(index, docs).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got) == expected


def test_near_matches(spark):
    benchmark = spark.createDataFrame([(1, "red green blue"), (2, "one")], "item_id long, text string")
    spread = "blue x x green x red"
    docs = spark.createDataFrame([(1, spread), (2, "red x x x x x x green blue"), (3, "one red"), (4, "green one blue blue")], "doc_id long, text string")
    index = contamination.build_index(docs, benchmark)
    near = contamination.near_matches(index, within=5).join(index.phrases, "phrase").select("doc_key", F.array_join("words", " "), "position")
    # Red is the rarest word with green; green comes first of the two.
    assert sorted(map(tuple, near.collect())) == [(1, "red green blue", 3), (3, "one", 0), (4, "one", 1)]
    assert contamination.phrase_matches(index, docs).count() == 2


def test_empty_tables(spark, items, texts):
    docs, none = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, item_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert contamination.document_matches(contamination.build_index(none, benchmark), none).count() == 0
    assert contamination.document_matches(contamination.build_index(docs, none), docs).where("n_hit = 0").count() == len(texts)
