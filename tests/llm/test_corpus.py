"""Corpus operators against plain-Python versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyline.llm import (
    language, language_model, mixing, near_copies, packing, personal_data, quality, repeated_lines, similar_vectors, token_files, tokens,
)
from tallyline.llm import words as words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, name string"


def _sentence(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "to", "in"] + [f"w{rng.randint(0, 400)}" for _ in range(6)]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared lines, nulls, empty and long texts, repeated rows and ids."""
    rng = random.Random(5)
    texts = ["\n".join(_sentence(rng, rng.randint(1, 30)) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    for text in texts[:12]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts += [text, " ".join(words), texts[20] + "\n" + text]
    texts += [None, "", " \n\t", "word", _sentence(rng, 9000), "The same line of some words here\n" * 3, "é—中😀 \u00a0 x  y\r\n"]
    made = [(i, t, "en" if i % 3 else None, ["a", "b", None][i % 3], 0, "clash", "clash") for i, t in enumerate(texts)]
    return made + [made[3], (7, "another text under a known id", "en", "a", 0, "", ""), (None, "no id at all here", None, "b", 0, "", "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _ids(text):
    tokenizer = Tokenizer.from_str(tokens.read_vocabulary())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [tokens.END_ID]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def _groups(n, linked):
    """Smallest index that each of n items reaches by links."""
    group = list(range(n))
    for i, j in combinations(range(n), 2):
        if group[i] != group[j] and linked(i, j):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    return group


def test_token_files_keep_every_id(spark, docs, empty, rows, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/tokens")
    files = token_files.read_token_files(spark, f"{tmp_path}/tokens")
    read = [(r["doc_id"], r["ids"]) for r in files.orderBy("position").collect()]
    assert Counter((i, tuple(t)) for i, t in read) == Counter((r[0], tuple(_ids(r[1]))) for r in rows)
    assert [i for i, _ in read] == sorted((i for i, _ in read), key=lambda i: (i is not None, i))
    starts = np.cumsum([0] + [len(t) for _, t in read])
    spans = [tuple(r) for r in token_files.token_spans(files).orderBy("start").collect()]
    assert spans == [(i, s, len(t), _crc(t)) for (i, t), s in zip(read, starts.tolist())]
    assert files.where("doc_id = 5").count() == 1
    token_files.write_token_files(empty, f"{tmp_path}/none")
    assert token_files.token_spans(token_files.read_token_files(spark, f"{tmp_path}/none")).count() == 0


def test_special_tokens_keep_their_ids():
    special = "<|endoftext|>"
    texts = [f"{special} a", f"a {special} b", f"end  {special}", f"x{special}{special}y's", f"a\n{special}\nb <|endof text|>", "<|endof", "text|> c", special, f" \t{special} (\u00e9)"]
    ids, bounds = tokens.TextEncoder(tokens.read_vocabulary()).encode(pa.array(texts * 2))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [_ids(t) for t in texts] * 2


def test_packing_places_every_id_once(docs, empty, rows):
    pieces = packing.pack_documents(docs, 64).collect()
    filled = {}
    for p in pieces:
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 64
    expected = Counter()
    for row in rows:
        ids = _ids(row[1])
        expected.update((row[0], s, len(ids[s: s + 64]), _crc(ids[s: s + 64]), len(ids)) for s in range(0, len(ids), 64))
    assert Counter((p["doc_id"], p["start"], p["length"], p["ids_crc32"], p["doc_tokens"]) for p in pieces) == expected
    assert packing.pack_documents(empty).count() == 0


def test_first_fit_decreasing():
    lengths = np.array(random.Random(1).choices(range(1, 101), k=300))
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    used = []
    for item in np.argsort(-lengths, kind="stable"):
        at = next((b for b, u in enumerate(used) if u + lengths[item] <= 100), len(used))
        used += [0] * (at == len(used))
        assert (bins[item], offsets[item]) == (at, used[at])
        used[at] += lengths[item]


def test_mix_fills_targets(docs, empty, rows):
    sizes = mixing.document_sizes(docs)
    plan = mixing.mixing_plan(sizes)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in mixing.source_targets(sizes).collect()}
    total = Counter()
    for row in rows:
        total[row[3]] += len(WORD.findall(row[1] or ""))
    names, weights = sorted(total, key=lambda s: (s is None, s)), {}
    for place, name in enumerate(names):
        weights[name] = mixing.WEIGHTS[place % 3]
    expected, open_ = {}, set(names)
    while True:
        left = 1.5 * sum(total.values()) - sum(expected.values())
        level = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if weights[s] * level > 2 * total[s]}
        if not above:
            break
        expected |= {s: 2.0 * total[s] for s in above}
        open_ -= above
    expected |= {s: weights[s] * level for s in open_}
    assert all(targets[s][0] == total[s] and math.isclose(targets[s][1], expected[s]) for s in names)
    words = mixing.mixed_words(sizes, plan).collect()
    assert len(words) == len(rows) and all(w["taken"] in (0, w["size"], 2 * w["size"]) for w in words)
    mixed = mixing.mix_documents(docs, plan)
    assert mixed.columns == docs.columns
    assert mixing.document_sizes(mixed).agg(F.sum("size")).first()[0] == sum(w["taken"] for w in words)
    assert mixing.mixing_plan(mixing.document_sizes(empty)).count() == 0


def test_mix_is_a_pareto_sample(spark):
    rng = random.Random(9)
    made = [(i, ["a", "b", None][i % 7 % 3], int(2 ** rng.uniform(0, 12))) for i in range(3000)] + [(3000, "a", 0), (3001, "empty", 0)]
    sizes = spark.createDataFrame(made, "doc_id long, source string, size long")
    draws = sizes.select("doc_id", (F.pmod(F.xxhash64("doc_id", "source", F.lit(mixing._SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52))
    random_of = dict(map(tuple, draws.collect()))
    got = {r["doc_id"]: r for r in mixing.mixed_words(sizes, mixing.mixing_plan(sizes)).collect()}
    assert len(got) == len(made)
    several = 0
    for source in ("a", "b", None):
        docs = [(i, n) for i, s, n in made if s == source and n]
        target = got[docs[0][0]]["target"]
        # By bisection: the factor at which the expected copies, two at most, fill the target.
        low, high = 0.0, 100.0
        for _ in range(200):
            factor = (low + high) / 2
            copies = {i: min(2.0, factor * 1.2 ** n.bit_length()) for i, n in docs}
            low, high = (factor, high) if sum(copies[i] * n for i, n in docs) < target else (low, factor)
        copies = {i: round(c, 9) for i, c in copies.items()}
        taken = {i: int(copies[i]) for i, _ in docs}
        left = target - sum(taken[i] * n for i, n in docs)
        odds = lambda p: p / (1 - p)
        ranked = sorted((odds(random_of[i]) / odds(copies[i] % 1), i, n) for i, n in docs if copies[i] % 1)
        for _, i, n in ranked:
            if n / 2 >= left:
                break
            taken[i] += 1
            left -= n
        wrong = sum(got[i]["taken"] != taken[i] * n for i, n in docs)
        assert wrong <= 2  # ranks are counted in steps, so the last few may differ
        assert abs(sum(got[i]["taken"] for i, _ in docs) - target) <= 2 * 4096
        several += len(set(copies.values())) > 3
    assert several


def test_quality_of_other_scripts(spark):
    english = "the cat and the dog went to the river, and it was a good day for the two of them in the sun. "
    words = "кошка собака река город вечер утром большой дом пошли вместе домой через старый мост потом снова".split()
    rng = random.Random(4)
    russian = ". ".join(" ".join(rng.choices(words, k=8)).capitalize() for _ in range(12)) + "."
    noise = " ".join(rng.choice(words) + "#%|<>$&*123" * 2 for _ in range(80))
    filler = [(i, english + " ".join(rng.choices(english.split(), k=60)) + ".", "en") for i in range(10)]
    docs = spark.createDataFrame([*filler, (100, russian, "ru"), (101, russian, None), (102, noise, "ru")], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in quality.assess(docs, "doc_id").collect()}
    assert got[100]["kept"] and got[101]["kept"] and not got[102]["kept"] and got[100]["word_distance"] is None
    assert not got[102]["base_failed"] and got[0]["word_distance"] is not None


def test_quality_counts(docs, empty, rows):
    def counts(text):
        words, found, lines, repeated = WORD.findall(text or ""), {}, set(), 0
        for i in range(len(words) - 7):
            found.setdefault(tuple(words[i: i + 8]), []).append(i)
        again = {k for at in found.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        for line in (text or "").split("\n"):
            if WORD.search(line):
                repeated += line in lines
                lines.add(line)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(again)

    got = quality.assess(docs, "doc_id").collect()
    assert Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in got) == Counter(
        (r[0], *counts(r[1])) for r in rows
    )
    assert all(r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"]) for r in got)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.assess(empty, "doc_id").count() == 0


def test_personal_data(spark, empty):
    # Addresses and numbers made up for the test.
    text = "é call +1 (743) 555-3824 or (743) 555-3824; ann@mail.org 10.0.0.1 300.1.1.1, 4111 1111 1111 1111"
    filler = [(i, f"mail a{i}@b.com, call +1 (743) 555-{1000 + i}, page {i}, ip 10.0.0.{i}", None) for i in range(2, 60)]
    docs = spark.createDataFrame([(1, text, None), (None, None, None), *filler], "doc_id long, text string, spans string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    base = "email:44:56,ip:57:65,card:77:96,phone:7:24"
    assert tuple(got[1])[1:5] == (1, 1, 1, 1) and got[1]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert got[1]["spans"] == base + ",phone:28:42"
    assert got[None]["spans"] == "" and personal_data.find_personal_data(empty).count() == 0


def test_long_runs_take_no_longer():
    # Made up for the test: a million characters that could start a number or an address anywhere.
    for text in ("7" * 1_000_000, "aGk5" * 250_000, "1." * 500_000, "+1 " * 300_000, "a@" * 500_000):
        started = time.process_time()
        personal_data.mentions(text, personal_data.pattern_spans(text))
        assert time.process_time() - started < 10


def test_patterns_equal_the_plain_ones():
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices("0012.. .a", k=30))
        spans = [(1, *m.span()) for m in plain.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [s for s in personal_data.pattern_spans(text) if s[0] == 1] == spans


def test_phrases_are_the_longest_known():
    rng = random.Random(8)
    training = {"aa": "".join(rng.choices("abc ", k=300)), "bb": "".join(rng.choices("abd ", k=400))}
    texts = ["".join(rng.choices("abcd ", k=n)) for n in (1, 40, 300)]

    def phrases(text, known):
        count, start = 1, 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in known:
                count, start = count + 1, end - 1 if text[end - 1] in known else end
        return count

    parser = language.CrossParser(training)
    data, offsets = words_of.text_bytes(pa.array(texts))
    bits = [[phrases(t, training[name]) * math.log2(len(training[name]) + 2) for t in texts] for name in ("aa", "bb")]
    assert parser.costs(data, offsets) == pytest.approx(np.array(bits))


def test_whole_texts_are_learned(spark):
    rows = [(i, "x" * n, lang) for i, (n, lang) in enumerate([(60, "aa"), (30, "aa"), (30, "aa"), (101, "aa"), (101, "bb"), (5, None), (50, "cc"), (0, "cc")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.training_text(docs, characters=100)
    assert sorted(learned) == ["aa", "cc"] and learned["cc"] == "x" * 50
    assert {len(t) for t in learned["aa"].split()} <= {60, 30} and 60 <= len(learned["aa"]) <= 101
    assert len(language.training_text(docs, documents=1, characters=100)["aa"].split()) == 1


def test_language_of_held_out_text(spark, empty):
    rng = random.Random(3)
    stock = {"aa": ["mora", "tilen", "sava", "oru", "kelta"], "bb": ["zwij", "krumpf", "doth", "xeb", "vun"]}
    made = [(i, " ".join(rng.choice(stock[lang]) for _ in range(20)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame([*made, (100, None, "aa"), (101, "12 34 !", None), (102, "", None)], "doc_id long, text string, lang string")
    training = language.training_text(docs.where("doc_id < 40"))
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict_language(docs, training).collect()}
    assert all(got[i][0] == lang and 0 < got[i][1] <= 1 for i, _, lang in made)
    assert {got[i] for i in (100, 101, 102)} == {("und", 0.0)}
    assert language.predict_language(empty, language.training_text(empty)).count() == 0


def test_document_scores(docs, empty, rows):
    held = F.col("doc_id") % 10 == 0
    got = language_model.score_documents(docs, held).collect()
    split = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [""]
    known = Counter(w for r in rows if r[0] is None or r[0] % 10 for w in split(r[1]))
    total = sum(known.values())
    expected = Counter()
    for r in rows:
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (len(known) + 1))) for w in split(r[1]))
        expected[r[0], len(split(r[1])), sum(known[w] > 0 for w in split(r[1])), total, round(base, 6)] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got) == expected
    assert all(-1e9 < r["score"] < 0 for r in got) and language_model.score_documents(empty, held).count() == 0


def test_lattice_adds_up_all_segmentations():
    pieces = [b" a", b"b", b"ab", b" ab", b"a", b" "]
    chances = np.log(np.array([0.2, 0.1, 0.1, 0.3, 0.2, 0.1]))
    got = np.exp(language_model.PieceLattice(pieces, chances).score(pa.array(["ab", "b"])))
    assert got == pytest.approx([0.3 + 0.2 * 0.1 + 0.1 * 0.1 + 0.1 * 0.2 * 0.1, 0.1 * 0.1], rel=1e-4)


def test_long_pieces_count():
    names, chances = language_model.read_pieces()
    word = "населения"
    piece = f" {word}".encode()
    assert language_model.PieceLattice(names, chances).score(pa.array([word]))[0] >= chances[names.index(piece)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_copies(docs, empty, rows, size, percent):
    by_id = [r for r in rows if r[0] is not None][: -2]  # each doc_id once
    grams = []
    for r in by_id:
        words = [w.lower() for w in WORD.findall(r[1] or "")]
        grams.append({tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    alike = lambda i, j: bool(grams[i]) and 100 * len(grams[i] & grams[j]) >= percent * len(grams[i] | grams[j])
    group = _groups(len(by_id), alike)
    once = docs.where("doc_id is not null and text is distinct from 'another text under a known id'").dropDuplicates(["doc_id"])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(once, size, percent).collect()}
    assert got == {r[0]: (len(grams[i]), group[i]) for i, r in enumerate(by_id)}
    assert near_copies.near_copies(docs, size, percent).count() == len(rows) and near_copies.near_copies(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_no_pair_at_the_threshold_is_lost(percent):
    rng = np.random.default_rng(11)
    for size in [20, 90, 150, 400, 1000, 3000] * 25:
        differing = size * 2 * (100 - percent) // (100 + percent)  # of two sets of equal size, together
        common = rng.integers(0, 1 << 63, size - differing // 2, np.uint64) * np.uint64(2)
        own = rng.integers(0, 1 << 63, (2, differing // 2), np.uint64) * np.uint64(2) + np.uint64(1)
        if size % 3:  # differences side by side instead of scattered
            own >>= np.uint64(2)
        sets = [np.unique(np.concatenate((common, x))) for x in own]
        both = len(np.intersect1d(*sets))
        assert 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both)
        entries = np.concatenate([np.insert(near_copies.tile_entries(s, percent), 1, i, axis=0) for i, s in enumerate(sets)], 1)
        assert near_copies.tile_links(entries, percent).tolist() == [[0, 1]]


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "a"), (2, long + " more", "b"), (3, "other text", "c"), (3, "other text", "c"), (3, "third text", "c"), (4, None, None), (4, None, None), (None, long, "d")]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, count string").repartition(3))
    assert kept.columns == ["doc_id", "text", "count"]
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[2], rows[4], rows[5], rows[7]])


def test_pipeline_keeps_columns(spark, docs, tmp_path):
    stages = dict(corpus_pipeline.STAGES)
    named = docs.withColumn("removed_lines", F.lit("mine"))
    assert stages["repeated lines"](spark, named, "").columns == named.columns
    assert repeated_lines.remove_repeated_lines(named).columns == named.columns
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed.columns and {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= {r["doc_id"] for r in docs.collect()}


def test_repeated_lines(docs, empty, rows):
    once = docs.where("doc_id is not null and text is distinct from 'another text under a known id'").dropDuplicates(["doc_id"])
    earlier, expected = [], {}
    for doc_id, text, *_ in rows[:-3]:
        expected[doc_id] = []
        for n, line in enumerate((text or "").split("\n")):
            words = {w.lower() for w in WORD.findall(line)}
            if words:
                if any(100 * len(words & e) >= 80 * len(words | e) for e in earlier):
                    expected[doc_id].append(n)
                earlier.append(words)
    result = repeated_lines.remove_repeated_lines(once)
    assert result.columns == [*docs.columns, "removed_lines"]
    for r in result.collect():
        assert r["removed_lines"] == expected[r["doc_id"]]
        kept = [x for n, x in enumerate((rows[r["doc_id"]][1] or "").split("\n")) if n not in expected[r["doc_id"]]]
        assert (r["text"] or "") == "\n".join(kept)
    assert repeated_lines.remove_repeated_lines(docs).count() == len(rows) and repeated_lines.remove_repeated_lines(empty).count() == 0


def test_short_lines_repeat_too(spark):
    texts = ["All rights reserved.\nLes.\n\none two three four", "les.\n\nall rights\nall rights reserved.\none two three four five", "Les.\none two three\nall rights"]
    result = repeated_lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in result.collect()} == {
        0: (texts[0], []), 1: ("\nall rights", [0, 3, 4]), 2: ("one two three", [0, 2]),
    }


def test_long_lines_repeat_too(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "BLOCK_LINES", 5)  # clusters of several blocks
    rng = random.Random(7)
    lines = []
    for size in (100, 150, 400) * 6:
        words = rng.sample(range(3000), size)
        lines.append(words)
        for changed in (size // 20, size // 10, size // 9, size // 8, size // 5):  # similar up to a ninth
            lines.append(words[changed:] + rng.sample(range(3000, 9000), changed))
    rng.shuffle(lines)
    sets, expected = [set(x) for x in lines], []
    for i, words in enumerate(sets):
        expected.append([0] if any(100 * len(words & e) >= 80 * len(words | e) for e in sets[:i]) else [])
    docs = spark.createDataFrame([(i, " ".join(map(str, words))) for i, words in enumerate(lines)], "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["removed_lines"] for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert [got[i] for i in range(len(lines))] == expected and sum(map(len, expected)) > 30


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK_VECTORS", 7)  # clusters of several blocks
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    made = [(i, (centres[i % 12] + 0.22 * rng.standard_normal(16)).tolist(), int(i % 12 % 3)) for i in range(200)]
    made += [(200 + i, made[i][1], made[i][2]) for i in range(10)]
    odd = [(300, None, 1), (301, [0.0] * 16, 1), (302, [None] + [1.0] * 15, 1), (303, [float("nan")] * 16, 1), (304, made[0][1], None), (305, [], 1)]
    got = {r["vec_id"]: tuple(r)[1:] for r in similar_vectors.similar_vectors(spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([v for _, v, _ in made])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for *_, x in made])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = _groups(len(made), lambda i, j: linked[i, j])
    assert linked.sum() > 200
    assert got == {r[0]: (int(linked[i].sum()), made[group[i]][0], group[i] == i) for i, r in enumerate(made)} | {r[0]: (0, r[0], True) for r in odd}
