"""Removing lines that repeat earlier lines of the corpus, exactly or nearly.

Lines are compared as sets of words by an exact similarity join. The words of
a line are ordered from rare to frequent; two lines can only reach the
threshold if they share one of their first, rarest words, at places that leave
enough words to share, and if their sizes are near enough. Lines that pass
these filters are compared in full, and each line with a match before it goes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.runs import links_within_runs, pack, packed_schema, unpack
from tallyline.llm.words import mix64, pieces, text_bytes, word_hashes
from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir

PERCENT = 80
# Words are counted in this many classes by hash, however many there are.
RARITY_CLASSES = 1 << 20
ONCE = 0  # the rarity of words that occur once in the whole corpus
# Signatures have this many bits, in numbers of 64. Those of unrelated lines differ clearly up to some 200 words.
SIGNATURE_BITS = 128
ENTRIES_PER_TASK = 2_000_000
BLOCK_LINES = 20_000
# So few lines are compared pair by pair.
FEW_LINES = 16
BROADCAST_ROWS = 1_000_000
COLUMNS = 3 + SIGNATURE_BITS // 64  # of entries
_NO_ID = -(1 << 63)  # stands for a null doc_id


class Lines(NamedTuple):
    """Lines with at least one word, and their distinct words from rare to frequent."""

    text: np.ndarray  # index of the line's text
    number: np.ndarray  # its place in the text, from 0
    name: np.ndarray  # 64-bit name of its set of words
    first: np.ndarray  # index of its first word; one more entry at the end
    words: np.ndarray


def _word_order(line: np.ndarray, rarity: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of words by line, rarity and hash; the same order for the same words in every line."""
    if not len(line):
        return line
    if line[-1] >> 20:
        return np.lexsort((hashes, rarity, line))
    # One number holds all of it but for the end of the hash, which seldom matters.
    key = (line.astype(np.uint64) << np.uint64(44)) | (rarity.astype(np.uint64) << np.uint64(36)) | (hashes >> np.uint64(28))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    if (hashes[order[1:]] != hashes[order[:-1]])[same].any():
        return np.lexsort((hashes, rarity, line))
    return order


def read_lines(column: pa.Array, rarity: np.ndarray) -> Iterator[Lines]:
    """Lines of a text column, ended by line feeds, for a stretch of texts at a time."""
    data, offsets = text_bytes(column)
    for a, b in pieces(offsets):
        part, bounds = data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
        feeds = np.flatnonzero(part == 0x0A) + 1
        starts = np.unique(np.concatenate((bounds, feeds)))
        hashes, first = word_hashes(part, starts)
        line = np.repeat(np.arange(len(starts) - 1), np.diff(first))
        order = _word_order(line, rarity[hashes % np.uint64(len(rarity))], hashes)
        line, hashes = line[order], hashes[order]
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
        line, hashes = line[new], hashes[new]
        size = np.bincount(line, minlength=len(starts) - 1)
        at = np.flatnonzero(size)
        first = np.concatenate(([0], np.cumsum(size[at])))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64(hashes), dtype=np.uint64)))
        name = mix64(total[first[1:]] - total[first[:-1]] + size[at].astype(np.uint64))
        text = np.searchsorted(bounds, starts[:-1], "right") - 1
        number = np.arange(len(text)) - np.searchsorted(text, text)
        yield Lines(text[at] + a, number[at], name.view(np.int64), first, hashes)


def signatures(lines: Lines) -> np.ndarray:
    """Per line, the parity of its words in each class of their hashes: sets differ in at least the bits that differ."""
    place = (lines.words >> np.uint64(40)) % np.uint64(SIGNATURE_BITS)
    parts = []
    for part in range(SIGNATURE_BITS // 64):
        bit = np.where(place >> np.uint64(6) == part, np.uint64(1) << (place & np.uint64(63)), np.uint64(0))
        parts.append(np.bitwise_xor.reduceat(bit, lines.first[:-1]) if len(lines.name) else bit)
    return np.stack(parts)


def differing(signature: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many words the lines at ``a`` and ``b`` differ at least."""
    return sum(np.bitwise_count((part[a] ^ part[b]).view(np.uint64)).astype(np.int64) for part in signature)


def entries(lines: Lines, percent: int, rarity: np.ndarray | None = None) -> np.ndarray:
    """A column for each of the first words by which a line can be found: word, place and size, name, signature.

    With ``rarity``, words that no other line has are left out.
    """
    size = np.diff(lines.first)
    reach = size - (size * percent + 99) // 100 + 1
    line = np.repeat(np.arange(len(size)), reach)
    place = np.arange(len(line)) - np.repeat(np.cumsum(reach) - reach, reach)
    word = lines.words[lines.first[line] + place]
    if rarity is not None:
        shared = rarity[word % np.uint64(len(rarity))] != ONCE
        line, place, word = line[shared], place[shared], word[shared]
    rows = np.empty((COLUMNS, len(line)), np.int64)
    rows[0] = word.view(np.int64)
    rows[1] = (np.minimum(place, (1 << 30)) << 32) | size[line]
    rows[2] = lines.name[line]
    rows[3:] = signatures(lines).view(np.int64)[:, line]
    return rows


def candidates(rows: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of names that pass all filters, without those that other pairs already connect."""
    rows = rows[:, np.lexsort((rows[2], rows[1] & 0xFFFFFFFF, rows[0]))]
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[2, 1:] != rows[2, :-1])
    word, placed, name, *signature = rows[:, new]
    place, size = placed >> 32, placed & 0xFFFFFFFF
    run = np.cumsum(np.concatenate(([0], word[1:] != word[:-1])))[: len(word)] << 32
    last = np.searchsorted(run + size, run + size * 100 // percent, "right") - 1

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = size[a] + size[b]
        common = -(-percent * both // (100 + percent))  # so many words similar lines share at least
        passed = np.flatnonzero(np.minimum(size[a] - place[a], size[b] - place[b]) >= common)
        left = (both - 2 * common)[passed]
        for part in signature:
            left = left - np.bitwise_count((part[a[passed]] ^ part[b[passed]]).view(np.uint64))
            passed, left = passed[left >= 0], left[left >= 0]
        result = np.zeros(len(a), bool)
        result[passed] = True
        return result

    return links_within_runs(word, name, near, last)


def later_matches(lines: list[np.ndarray], percent: int) -> list[int]:
    """Indexes of the lines that are similar to one before them; their words run from rare to frequent."""

    def similar(a: set[int], b: set[int]) -> bool:
        common = len(a & b)
        return 100 * common >= percent * (len(a) + len(b) - common)

    if len(lines) <= FEW_LINES:
        few = [set(x.tolist()) for x in lines]
        return [j for j in range(1, len(few)) if any(similar(few[i], few[j]) for i in range(j))]
    size = np.array([len(x) for x in lines])
    first, words = np.concatenate(([0], np.cumsum(size))), np.concatenate(lines)
    every = Lines(size, size, np.arange(len(lines)), first, words)
    word, _, line, *signature = entries(every, percent)
    order = np.lexsort((line, word))
    word, line, signature = word[order], line[order], [part[order] for part in signature]
    sets: dict[int, set[int]] = {}
    matched = np.zeros(len(lines), bool)
    active, step = np.arange(len(word)), 1
    while len(active):
        active = active[active + step < len(word)]
        active = active[word[active] == word[active + step]]
        a = active[~matched[line[active + step]]]
        b = a + step
        both = size[line[a]] + size[line[b]]
        most = (both - differing(signature, a, b)) // 2
        near = 100 * np.minimum(most, np.minimum(size[line[a]], size[line[b]])) >= percent * (both - most)
        for i, j in zip(line[a[near]].tolist(), line[b[near]].tolist()):
            if not matched[j]:
                for k in (i, j):
                    if k not in sets:
                        sets[k] = set(lines[k].tolist())
                matched[j] = similar(sets[i], sets[j])
        step += 1
    return np.flatnonzero(matched).tolist()


def kept_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_key and ``names``: for every document, the names of the lines that first occur there and stay."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated-lines")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_key"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_CLASSES, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in pieces(offsets):
                hashes, _ = word_hashes(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                np.add.at(total, (hashes % np.uint64(RARITY_CLASSES)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["class", "n"])

    # At most RARITY_CLASSES numbers come to the driver. Logarithms of counts are enough to order words.
    counts = texts.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    number = counts["n"].to_numpy().astype(float)
    rarity = np.zeros(RARITY_CLASSES, np.uint8)
    rarity[counts["class"].to_numpy()] = np.where(number > 1, np.minimum(np.log2(number) * 5 + 1, 255), ONCE)
    tasks = max(1, math.ceil(number.sum() * 1.2 * (1 - percent / 100) / ENTRIES_PER_TASK))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries packed by the task that pairs them, and where each name first occurs, by the task that has its names."""
        seen = np.zeros(0, np.int64)
        for batch in batches:
            rows, firsts = [np.zeros((COLUMNS, 0), np.int64)], [np.zeros((COLUMNS, 0), np.int64)]
            keys = batch.column("doc_key").to_numpy()
            for lines in read_lines(batch.column("text"), rarity):
                place = np.lexsort((lines.number, keys[lines.text], lines.name))
                one = place[np.unique(lines.name[place], return_index=True)[1]]
                firsts.append(np.stack((lines.name[one], keys[lines.text[one]], lines.number[one], *[one * 0] * (COLUMNS - 3))))
                fresh = np.zeros(len(lines.name), bool)
                # A set too small to lose or gain a word is similar only to its copies, which share its name.
                size = np.diff(lines.first)[one]
                fresh[one[(100 * size >= percent * (size + 1)) & ~np.isin(lines.name[one], seen)]] = True
                new = entries(lines, percent, rarity)
                rows.append(new[:, np.isin(new[2], lines.name[fresh])])
                seen = np.concatenate((seen, lines.name[fresh]))
            for kind, part in ((0, np.concatenate(firsts, 1)), (1, np.concatenate(rows, 1))):
                yield pack(part, tasks, kind, 2)

    def meet(packed: pa.Table) -> pa.Table:
        rows = unpack(packed)
        if packed["task"][0].as_py() % 2:
            pairs = candidates(rows, percent)
            return pa.table({"name": pairs[:, 0], "other": pairs[:, 1], "doc_key": pa.nulls(len(pairs), pa.int64()), "number": pa.nulls(len(pairs), pa.int64())})
        rows = rows[:, np.lexsort((rows[2], rows[1], rows[0]))]
        name, key, number = rows[:3, np.unique(rows[0], return_index=True)[1]]
        return pa.table({"name": name, "other": pa.nulls(len(name), pa.int64()), "doc_key": key, "number": number})

    met = write_table(
        texts.mapInArrow(spread, packed_schema(COLUMNS)).groupBy("task").applyInArrow(meet, "name long, other long, doc_key long, number long"),
        f"{folder}/met",
    )
    firsts = met.where("other is null").select("name", "doc_key", "number")
    clusters = connected_components(met.where("other is not null").select(F.col("name").alias("a"), F.col("other").alias("b")), f"{folder}/clusters")
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_LINES).cast("int").alias("blocks"))
    wanted = write_table(
        clusters.withColumnRenamed("node", "name").join(sizes, "component").join(firsts, "name")
        .groupBy("doc_key").agg(F.collect_list(F.struct("name", "component", "blocks")).alias("wanted")),
        f"{folder}/wanted",
    )
    small = wanted.agg(F.sum(F.size("wanted"))).first()[0] or 0

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = [{w["name"]: w for w in row} for row in batch.column("wanted").to_pylist()]
            keys = batch.column("doc_key").to_pylist()
            found = []
            for lines in read_lines(batch.column("text"), rarity):
                for i, (text, name) in enumerate(zip(lines.text.tolist(), lines.name.tolist())):
                    if w := wanted[text].pop(name, None):
                        words = lines.words[lines.first[i]: lines.first[i + 1]].view(np.int64)
                        found.append(w | {"doc_key": keys[text], "number": int(lines.number[i]), "words": words})
            yield pa.RecordBatch.from_pylist(found, schema=_FETCHED)

    own = F.pmod(F.col("name"), F.col("blocks").cast("long")).cast("int")
    blocks = texts.join(F.broadcast(wanted) if small <= BROADCAST_ROWS else wanted, "doc_key").mapInArrow(
        fetch, "name long, component long, blocks int, doc_key long, number long, words array<long>"
    ).select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))

    def compare(rows: pa.Table) -> pa.Table:
        order = np.lexsort([rows[c].to_numpy() for c in ("name", "number", "doc_key")])
        names = rows["name"].to_numpy()[order]
        order = order[np.sort(np.unique(names, return_index=True)[1])]
        sets = [rows["words"][i].values.to_numpy().view(np.uint64) for i in order.tolist()]
        return pa.table({"name": rows["name"].to_numpy()[order][later_matches(sets, percent)]})

    # Small clusters are compared many at once; lines of different clusters never match.
    shared = F.pmod(F.col("component"), F.lit(small // BLOCK_LINES + 1))
    cluster = F.when(F.col("blocks") == 1, shared).otherwise(F.col("component")).alias("cluster")
    pairs = blocks.groupBy(cluster, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    repeated = pairs.applyInArrow(compare, "name long").distinct()
    return firsts.join(repeated, "name", "left_anti").groupBy("doc_key").agg(F.collect_list("name").alias("names"))


_FETCHED = pa.schema([
    ("name", pa.int64()), ("component", pa.int64()), ("blocks", pa.int32()), ("doc_key", pa.int64()), ("number", pa.int64()),
    ("words", pa.list_(pa.int64())),
])


def remove_repeated_lines(docs: DataFrame, percent: int = PERCENT, places: bool = True) -> DataFrame:
    """Every document without its repeated lines: the columns of ``docs``, then removed_lines if ``places`` are wanted.

    A line goes if ``percent`` of its and an earlier line's words are shared
    (Jaccard similarity of the sets; A-Z lower-cased), earlier by doc_id, then
    place. removed_lines lists the places of such lines, from 0, and takes the
    place of a column of that name. Lines without
    words stay. A null text stays null; a null doc_id comes first. Rows that
    share a doc_id count as one document, so equal rows stay equal. Steps are
    written to the session's shared folder.
    """
    columns = docs.columns
    kept = kept_lines(docs, percent)
    key = F.coalesce(docs["doc_id"].cast("long"), F.lit(_NO_ID)).alias("doc_key")
    held = docs.select(key, "text", F.struct(*[docs[c] for c in columns if c != "text"]).alias("rest")).join(kept, "doc_key", "left")
    even = np.zeros(1, np.int64)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            names = [set(x or ()) for x in batch.column("names").to_pylist()]
            removed: list[list[int]] = [[] for _ in names]
            for lines in read_lines(texts, even):
                for text, number, name in zip(lines.text.tolist(), lines.number.tolist(), lines.name.tolist()):
                    if name in names[text]:
                        names[text].discard(name)  # its first occurrence
                    else:
                        removed[text].append(number)
            pruned = texts.to_pylist()
            for i, numbers in enumerate(removed):
                if numbers:
                    gone = set(numbers)
                    pruned[i] = "\n".join(line for n, line in enumerate(pruned[i].split("\n")) if n not in gone)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pruned, pa.string()), pa.array(removed, pa.list_(pa.int32())), batch.column("rest")], ["text", "removed_lines", "rest"]
            )

    rest = held.schema["rest"].dataType.simpleString()
    result = held.mapInArrow(prune, f"text string, removed_lines array<int>, rest {rest}")
    others = [c for c in columns if not (places and c == "removed_lines")]
    return result.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in others], *["removed_lines"] * places)
