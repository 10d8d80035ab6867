"""Exact similarity join of documents on sets of word n-grams.

Two documents are linked if the Jaccard similarity of their n-gram sets
reaches a threshold. Such sets differ in few elements, so if each is cut into
more ranges than that, some range is equal in both. Sets are therefore put
into tiles by band of size and content of a range; documents that meet in no
tile cannot be linked. Those that do are first compared by small bitmaps of a
part of each set, which keeps apart documents that only share a phrase. The
groups left are compared in blocks: the differing bits of hashed bitmaps bound
the overlap from above, and what may still reach the threshold is intersected
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.runs import links_within_runs, pack, packed_schema, unpack
from tallyline.llm.words import mix64, pieces, shingle_set, text_bytes, word_hashes
from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir

SHINGLE_WORDS = 5
PERCENT = 80
# Tile entries handled by one task, and documents compared at once, about.
ENTRIES_PER_TASK = 1_500_000
BLOCK_DOCUMENTS = 1000
BITMAP_BITS = 2048
# Bits of the small bitmap in a tile, and the differences that a window's share of all of them comes to, about.
PARITY_BITS = 112
WINDOW_DIFFERING = 16
# Tables of up to this many doc_ids (16 bytes each) are sent to all executors.
BROADCAST_ROWS = 1_000_000
_BAND_TOPS = (2 ** (np.arange(100) / 2)).astype(np.int64)
_MOST_COUNTED = (1 << 15) - 1


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Sorted n-gram hashes of every text of a batch."""
    data, offsets = text_bytes(batch.column("text"))
    for a, b in pieces(offsets):
        words, first = word_hashes(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
        for i in range(b - a):
            yield shingle_set(words[first[i]: first[i + 1]], size)


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mix64(mix64(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def tile_entries(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's tiles, each with a small bitmap: sets that reach ``percent`` similarity share at least one tile.

    The bitmap (two rows) holds the parity of the elements in a window of the
    ranges that follow, then a number and whether the window is only a part of
    the set. For the whole set, the number is its size. For a part, it bounds
    what similar sets can differ by: the window's share of all differences.
    Going around the ranges from window to window, each starting at an equal
    range, they can't all hold more than their share, so similar sets share a
    tile that keeps the bound. Ranges that are empty in both sets don't count.
    """
    n, t, found = len(shingles), percent / 100, []
    bit = (shingles & np.uint64(0xFFFF)) % np.uint64(PARITY_BITS)
    one = np.uint64(1) << (bit & np.uint64(63))
    halves = [np.where(bit < 64, one, np.uint64(0)), np.where(bit < 64, np.uint64(0), one)]
    # Running totals over the set twice in a row, since windows go on at the start.
    parity = [np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.concatenate((h, h))))) for h in halves]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64(shingles), dtype=np.uint64)))
    own, last_band = np.searchsorted(_BAND_TOPS, (n, n * 100 // percent)).tolist()
    for band in range(own, last_band + 1):
        differing = math.floor(int(_BAND_TOPS[band]) * 2 * (1 - t) / (1 + t) + 1e-9)
        ranges = differing + 1 + differing // 4
        edges = np.arange(ranges, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // ranges)
        at = np.append(np.searchsorted(shingles, edges), n)
        content = total[at[1:]] - total[at[:-1]]
        key = mix64(content + mix64(np.arange(ranges, dtype=np.uint64) + np.uint64(band << 32)))
        window = min(ranges, WINDOW_DIFFERING * ranges // max(1, differing))
        first = at[:-1]
        last = np.concatenate((first, first + n, [2 * n]))[np.arange(ranges) + window]
        filled = at[1:] > at[:-1]
        number = window * differing // max(1, int(filled.sum())) if window < ranges else n
        number = np.uint64(min(number, _MOST_COUNTED) | (window < ranges) << 15)
        rows = np.stack((key, parity[0][last] ^ parity[0][first], (parity[1][last] ^ parity[1][first]) | (number << np.uint64(48))))
        # Empty ranges say nothing, unless so many are empty that no other need be equal.
        found.append(rows[:, filled] if filled.sum() > differing else rows)
    return np.concatenate(found, 1).view(np.int64)


def tile_links(entries: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of sets that share a tile and whose bitmaps there may belong to similar sets; columns: key, name, bitmap."""
    entries = entries[:, np.lexsort((entries[1], entries[0]))]
    new = np.ones(entries.shape[1], bool)
    new[1:] = (entries[:2, 1:] != entries[:2, :-1]).any(0)
    key, name, low, high = entries[:, new]
    low, high = low.view(np.uint64), high.view(np.uint64)
    number, part = (high >> np.uint64(48)).astype(np.int64) & _MOST_COUNTED, high >> np.uint64(63) == 1
    high = high & np.uint64((1 << 48) - 1)

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differing = np.bitwise_count(low[a] ^ low[b]).astype(np.int64) + np.bitwise_count(high[a] ^ high[b])
        most = (number[a] + number[b]) * (100 - percent) / (100 + percent)
        return differing <= np.where(part[a], np.minimum(number[a], number[b]), most + 1e-9)

    return links_within_runs(key, name, near)


def linked_sets(names: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of ``percent`` similarity or more; those already connected are skipped."""
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    bits = np.zeros((len(sets), BITMAP_BITS), np.uint8)
    for row, i in zip(bits, order):
        # Parity of the elements per bit: two bitmaps differ in no more bits than the sets in elements.
        row[:] = np.bincount((sets[i] % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS) & 1
    bits = np.packbits(bits, axis=1).view(np.uint64)
    size, group, found = size[order], np.arange(len(sets)), []
    for i in range(len(sets)):
        last = np.searchsorted(size, size[i] * 100 // percent, "right")
        rest = np.arange(i + 1, last)
        rest = rest[group[rest] != group[i]]
        differing = np.bitwise_count(bits[rest] ^ bits[i]).sum(1, dtype=np.int64)
        both = size[rest] + size[i]
        overlap = (both - differing) // 2
        for j in rest[100 * overlap >= percent * (both - overlap)].tolist():
            if group[j] == group[i]:
                continue
            common = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            if 100 * common >= percent * (size[i] + size[j] - common):
                found.append((int(names[order[i]]), int(names[order[j]])))
                group[group == group[j]] = group[i]
    return found


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by ``percent`` similarity: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id reachable by links, the document's own
    included. Words are lower-cased (A-Z); a text of fewer words than an n-gram
    is one n-gram; a null text or one without words is linked with nothing.
    Rows that repeat give equal rows; other columns of ``docs`` are ignored.
    Steps are written to the session's shared folder.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-copies")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [(len(s), set_name(s)) for s in _sets(batch, shingle_words)]
            columns = [pa.array([x[i] for x in named], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "name"])

    named = write_table(texts.mapInArrow(name, "doc_id long, n_shingles long, name long"), f"{folder}/named")
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(1, math.ceil(total * 2.5 * (1 - percent / 100) / ENTRIES_PER_TASK))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tile entries of each distinct set of this task, packed by the task that will pair them."""
        seen: set[int] = set()
        for batch in batches:
            rows = [np.zeros((4, 0), np.int64)]
            for s in _sets(batch, shingle_words):
                if len(s) and (own := set_name(s)) not in seen:
                    seen.add(own)
                    rows.append(np.insert(tile_entries(s, percent), 1, own, axis=0))
            yield pack(np.concatenate(rows, 1), tasks)

    def meet(entries: pa.Table) -> pa.Table:
        pairs = tile_links(unpack(entries), percent)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    tiles = texts.mapInArrow(spread, packed_schema(4)).groupBy("task")
    clusters = connected_components(tiles.applyInArrow(meet, "a long, b long"), f"{folder}/clusters")
    classes = named.where("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("first_id"))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    wanted = write_table(
        clusters.join(sizes, "component").join(classes, F.col("node") == F.col("name")).select(
            F.col("first_id").alias("doc_id"), "name", "component", "blocks"
        ),
        f"{folder}/wanted",
    )
    small = wanted.count() <= BROADCAST_ROWS
    chosen = texts.join(F.broadcast(wanted) if small else wanted, "doc_id")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch, shingle_words))
            bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
            column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("name", "component", "blocks")] + [column], ["name", "component", "blocks", "shingles"])

    # Every pair of blocks of a large cluster meets in one group.
    own = F.pmod(F.col("name"), F.col("blocks").cast("long")).cast("int")
    blocks = chosen.mapInArrow(compute, "name long, component long, blocks int, shingles array<long>").select(
        "name", "component", "shingles", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )

    def compare(rows: pa.Table) -> pa.Table:
        names, where = np.unique(rows["name"].to_numpy(), return_index=True)
        sets = [rows["shingles"][i].values.to_numpy().view(np.uint64) for i in where.tolist()]
        found = np.array(linked_sets(names, sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    pairs = blocks.groupBy("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    linked = connected_components(pairs.applyInArrow(compare, "a long, b long"), f"{folder}/linked")
    members = linked.join(classes, F.col("node") == F.col("name"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = classes.join(members.select("name", "component"), "name", "left").join(smallest, "component", "left").select(
        "name", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return named.join(groups, "name", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each group of near copies, columns unchanged.

    Of rows with the same doc_id and text, one stays. Rows without a doc_id all stay.
    """
    copies = near_copies(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    firsts = docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
    # Repeated rows are few, so only they are brought together.
    repeated = docs.groupBy(docs["doc_id"].alias("copy_id")).count().where("count > 1 and copy_id is not null").select("copy_id")
    again = firsts["doc_id"] == repeated["copy_id"]
    return firsts.join(repeated, again, "left_anti").union(firsts.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
