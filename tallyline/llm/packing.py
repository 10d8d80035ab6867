"""Packing tokenised documents into training sequences of fixed length.

Documents are encoded and cut into pieces of at most one sequence. Pieces are
dealt at random into groups, and each group fills its own sequences by
first-fit decreasing: longest piece first, each into the first sequence with
room, which a tournament tree of the sequences' free space finds in
logarithmic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm import tokens

SEQUENCE_TOKENS = 1024
# Documents per group on average: enough for well-filled sequences, few enough for any task.
GROUP_DOCUMENTS = 5000

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset within it of every item; no item may be longer than ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int((lengths == capacity).sum())
    bins[order[:full]] = np.arange(full)
    leaves = 1 << max(0, len(lengths) - full - 1).bit_length()
    free = [capacity] * (2 * leaves)  # free[i] is the larger of free[2i] and free[2i + 1]
    for item in order[full:].tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[item], offsets[item] = full + node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_documents(
    docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, vocabulary: str | None = None
) -> DataFrame:
    """Where each piece of each document lies: one row per piece.

    Columns: doc_id, start (the document's ids before the piece), length,
    ids_crc32, doc_tokens (with the end id), sequence_id, offset (in the
    sequence, without gaps). A null or empty text is one piece holding the end
    id. Rows that share a doc_id are packed each on its own; other columns of
    ``docs`` are ignored; an empty table gives no rows.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokens.read_vocabulary(vocabulary))
    groups = max(1, math.ceil(docs.count() / GROUP_DOCUMENTS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(shipped.value)
        for batch in batches:
            ids, offsets = encoder.encode(batch.column("text"))
            sizes = np.diff(offsets)
            pieces = -(-sizes // sequence_tokens)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence_tokens
            length = np.minimum(sizes[doc] - start, sequence_tokens)
            first = (offsets[doc] + start).tolist()
            sums = [tokens.checksum(ids[a: a + n]) for a, n in zip(first, length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (start, length)), pa.array(sums, pa.int64()), pa.array(sizes[doc])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    def pack(pieces: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), sequence_tokens)
        bins += pieces["pack_group"].to_numpy() << 32
        kept = pieces.drop_columns(["pack_group"])
        return kept.append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offsets))

    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).alias("pack_group")
    return pieces.select("*", group).groupBy("pack_group").applyInArrow(pack, _PIECES + ", sequence_id long, offset long")
