"""Compressing vectors: sixteen one-byte codes in place of all components.

Components become whole numbers. A vector is cut into equal parts, and each
part is replaced by the number of the nearest entry in the codebook of its
place. Codebooks start from the first vectors and are refined over all of them.

The distinct parts that a batch holds at one place form a trie of their
components. A depth-first walk carries, for each node, its distances to all
entries, so parts that begin alike share the sums of what they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Beyond this, squared distances would leave the range of 64-bit integers.
LARGEST = float(1 << 20)
# Nodes whose distances are held at once, per level of the trie.
NODES = 4096


def usable(dimension: int, embedding: str = "embedding") -> Column:
    """Whether a vector has ``dimension`` components, all of them finite numbers below 2^20 in size."""
    sound = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(embedding) == dimension) & sound, F.lit(False))


def usual_dimension(vectors: DataFrame) -> int | None:
    """The most frequent number of components, the greater one of equals; None without any."""
    sizes = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else None


def whole_parts(column: pa.Array, dimension: int, parts: int) -> np.ndarray:
    """The vectors' components as integers floor(256 x), by part, vector and place in the part.

    Where the parts can't be equal, zeros fill up the last ones.
    """
    width = -(-dimension // parts)
    numbers = np.zeros((len(column), parts * width), np.int64)
    numbers[:, :dimension] = np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension).astype(float) * SCALE)
    return numbers.reshape(-1, parts, width).transpose(1, 0, 2)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the lower one of equals, and its squared distance.

    The parts are distinct and in lexicographic order, so every node of their
    trie is a range of them.
    """
    width = parts.shape[1]
    opens = np.ones(parts.shape, bool)  # whether a part begins a node of each level
    opens[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    entry, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)

    def descend(first: int, last: int, level: int, above: np.ndarray) -> None:
        """Visit the nodes of a level in a range of parts; ``above`` has the distances of their parents."""
        parent = np.cumsum(opens[first:last, level - 1]) - 1 if level else np.zeros(last - first, np.int64)
        nodes = first + np.flatnonzero(opens[first:last, level])
        for i in range(0, len(nodes), NODES):
            some = nodes[i: i + NODES]
            sums = above[parent[some - first]] + (parts[some, level, None] - book[:, level]) ** 2
            if level + 1 == width:
                entry[some], distance[some] = sums.argmin(1), sums.min(1)
            else:
                descend(some[0], nodes[i + NODES] if i + NODES < len(nodes) else last, level + 1, sums)

    descend(0, len(parts), 0, np.zeros((1, len(book)), np.int64))
    return entry, distance


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct parts in lexicographic order, and the place of every given part among them."""
    order = np.lexsort(parts.T[::-1])
    new = np.ones(len(parts), bool)
    new[1:] = (parts[order[1:]] != parts[order[:-1]]).any(1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return parts[order[new]], place


def learn_codebooks(vectors: DataFrame, dimension: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and place, learned from all of ``vectors``, which must be ``usable``.

    They start as the parts of the vectors with the smallest vec_id. In each
    round all parts go to their nearest entry, which becomes their mean,
    rounded down. An entry without parts stays. Only sums per entry leave the
    tasks; they and the codebooks have a fixed size.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()["embedding"]
    books = whole_parts(first.combine_chunks(), dimension, parts)
    for _ in range(rounds if len(first) else 0):
        totals = vectors.select("embedding").mapInArrow(_sums(books, dimension), "part int, entry int, place int, total long, n long")
        means = totals.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        part, entry, place, total, n = (means[c].to_numpy() for c in means.column_names)
        books = books.copy()
        books[part, entry, place] = total // n
    return books


def _sums(books: np.ndarray, dimension: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for i, part in enumerate(whole_parts(batch.column("embedding"), dimension, len(books))):
                distinct, place = _distinct(part)
                times = np.bincount(place, minlength=len(distinct))
                entry, _ = nearest_entries(distinct, books[i])
                np.add.at(count[i], entry, times)
                np.add.at(totals[i], entry, distinct * times[:, None])
        part, entry, place = np.nonzero(np.broadcast_to(count[:, :, None], totals.shape))
        columns = [part.astype(np.int32), entry.astype(np.int32), place.astype(np.int32), totals[part, entry, place], count[part, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "place", "total", "n"])

    return add_up


def encode_vectors(vectors: DataFrame, books: np.ndarray, dimension: int) -> DataFrame:
    """vec_id, label, code and error of ``usable`` vectors.

    code has the entry of every part as two hexadecimal digits; error is the
    squared distance between the vector and what its code stands for.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.empty((batch.num_rows, len(books)), np.uint8)
            error = np.zeros(batch.num_rows, np.int64)
            for i, part in enumerate(whole_parts(batch.column("embedding"), dimension, len(books))):
                distinct, place = _distinct(part)
                entry, distance = nearest_entries(distinct, books[i])
                codes[:, i] = entry[place]
                error += distance[place]
            text = pa.array([row.tobytes().hex() for row in codes], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), text, pa.array(error)], ["vec_id", "label", "code", "error"])

    schema = vectors.schema
    types = {c: schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, as from ``encode_vectors``, and the codebooks to read them with.

    Columns vec_id, embedding and label are read, others ignored. Rows whose
    vector is null or empty, holds null, NaN, infinite or huge components (2^20
    or more), or has another length than most are left out. Equal rows get
    equal codes; a null label or vec_id stays null. No vectors, no codes. The
    codes are written to the session's shared folder.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits tell at most 256 entries apart")
    dimension = usual_dimension(vectors) or parts
    sound = vectors.where(usable(dimension))
    books = learn_codebooks(sound, dimension, parts, entries, rounds)
    return write_table(encode_vectors(sound, books, dimension), new_run_dir(vectors.sparkSession, "vector-codes")), books


def decode_vectors(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``codes`` with ``embedding``: the vector, with any filling zeros, that each code stands for."""
    entries = F.array(*[F.array(*[F.array(*[F.lit(int(x) / SCALE) for x in entry]) for entry in book]) for book in books])
    number = lambda i: F.conv(F.substring("code", 2 * i + 1, 2), 16, 10).cast("int")
    return codes.withColumn("embedding", F.concat(*[F.get(F.get(entries, F.lit(i)), number(i)) for i in range(len(books))]))
