"""Scoring documents with a subword lattice model.

A word's probability is the sum over all ways to cut it into pieces of an
existing vocabulary, each piece with its own probability; a forward recursion
in logarithms adds them up. The vocabulary file's scores give the pieces their
first probabilities, which one expectation step over all words of the training
documents then fits to the corpus. A plain count of whole words is the
baseline beside it.

Documents are read once, in blocks: each is written as indexes into its
block's own list of distinct words. Only those lists are shuffled to count and
score every distinct word once, and the results go back to their blocks.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import span_hashes, text_bytes, word_spans
from tallyline.plans.outputs import write_table
from tallyline.plans.workspace import new_run_dir

PIECES_FILE = "piece_bpe_32k.model"
# Text of one block, and distinct words of all blocks counted in one task, about.
BLOCK_BYTES = 32 << 20
WORDS_PER_TASK = 1_000_000
SMOOTHING = 0.1
# Probability of any single byte that no piece covers.
BYTE_LOG = math.log(1e-7)

_BASE = np.uint64(0x9E3779B97F4A7C15)


class PieceLattice:
    """All segmentations of words into pieces, many words at a time."""

    def __init__(self, pieces: list[bytes], log_chances: np.ndarray):
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self._keys, self._piece = keys[order], order
        self._longest = max(map(len, pieces))
        self.log_chances = log_chances

    @staticmethod
    def _key(piece: bytes) -> int:
        key = 1
        for c in piece:
            key = (key * int(_BASE) + c) & 0xFFFFFFFFFFFFFFFF
        return key

    def _steps(self, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, words and pieces of every piece found in equally long words (rows)."""
        width = letters.shape[1]
        for start in range(width):
            key = np.ones(len(letters), np.uint64)
            for end in range(start + 1, min(width, start + self._longest) + 1):
                key = key * _BASE + letters[:, end - 1]
                at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
                found = np.flatnonzero(self._keys[at] == key)
                if len(found):
                    yield start, end, found, self._piece[at[found]]

    def log_probability(self, letters: np.ndarray, counts: np.ndarray | None = None, expected: np.ndarray | None = None) -> np.ndarray:
        """Natural log of each word's probability; with ``expected``, adds ``counts`` times each piece's expected uses to it."""
        n, width = letters.shape
        forward = np.full((width + 1, n), -np.inf)
        forward[0] = 0
        steps = list(self._steps(letters))
        done = 0
        for start in range(width):
            forward[start + 1] = np.logaddexp(forward[start + 1], forward[start] + BYTE_LOG)
            while done < len(steps) and steps[done][0] == start:
                _, end, words, pieces = steps[done]
                forward[end, words] = np.logaddexp(forward[end, words], forward[start, words] + self.log_chances[pieces])
                done += 1
        if expected is not None:
            backward = np.full((width + 1, n), -np.inf)
            backward[width] = 0
            for start in range(width - 1, -1, -1):
                backward[start] = np.logaddexp(backward[start], backward[start + 1] + BYTE_LOG)
                while done and steps[done - 1][0] == start:
                    done -= 1
                    _, end, words, pieces = steps[done]
                    through = backward[end, words] + self.log_chances[pieces]
                    uses = np.exp(forward[start, words] + through - forward[width, words]) * counts[words]
                    expected += np.bincount(pieces, uses, len(expected))
                    backward[start, words] = np.logaddexp(backward[start, words], through)
        return forward[width]

    def score(self, column: pa.Array, counts: np.ndarray | None = None, expected: np.ndarray | None = None) -> np.ndarray:
        """log_probability of every word of an Arrow column; words are taken with the space before them."""
        data, offsets = text_bytes(column)
        length = np.diff(offsets)
        scores = np.zeros(len(length))
        for width in np.unique(length[length > 0]).tolist():
            same = np.flatnonzero(length == width)
            step = max(1, (1 << 20) // width)
            for part in (same[i: i + step] for i in range(0, len(same), step)):
                letters = np.full((len(part), width + 1), 0x20, np.uint64)
                letters[:, 1:] = data[offsets[part][:, None] + np.arange(width)]
                scores[part] = self.log_probability(letters, None if counts is None else counts[part], expected)
        return scores


def read_pieces(path: str | None = None) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a vocabulary file, lower-cased duplicates kept once, and first probabilities from their scores.

    The scores of such a file fall by one from piece to piece, in order of
    frequency, so a piece's chance is taken as one over its place.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    best: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("\u2581", " ").encode()
            best[piece] = max(best.get(piece, -math.inf), model.get_score(i))
    chances = 1 / (10.0 - np.array(list(best.values())))
    return list(best), np.log(chances / chances.sum())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as indexes of their block's words, then those words with their training counts."""
    from pyspark import TaskContext

    task = TaskContext.get().partitionId() << 24
    for block, table in enumerate(_blocks(batches)):
        data, offsets = text_bytes(table["text"].combine_chunks())
        upper = (data >= ord("A")) & (data <= ord("Z"))
        data = data + upper * np.uint8(32)
        starts, ends, first = word_spans(data, offsets)
        # The end of each document is an empty word.
        starts, ends = np.insert(starts, first[1:], 0), np.insert(ends, first[1:], 0)
        bounds = first + np.arange(len(first))
        _, where, index = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        learned = np.repeat(~table["held_out"].to_numpy(zero_copy_only=False).astype(bool), np.diff(bounds))
        counts = np.bincount(index, learned, len(where)).astype(np.int64)
        lengths = (ends - starts)[where]
        ends_out = np.concatenate(([0], np.cumsum(lengths)))
        letters = data[np.repeat(starts[where] - ends_out[:-1], lengths) + np.arange(ends_out[-1])]
        words = pa.StringArray.from_buffers(len(where), pa.py_buffer(ends_out.astype(np.int32)), pa.py_buffer(letters))
        ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(index, pa.int32()))
        for part, size in (({"doc_id": table["doc_id"].combine_chunks(), "held_out": table["held_out"].combine_chunks(), "ids": ids}, len(ids)),
                           ({"word": words, "at": pa.array(np.arange(len(where)), pa.int32()), "n": pa.array(counts)}, len(where))):
            part["block"] = pa.array(np.full(size, task + block))
            yield pa.RecordBatch.from_arrays(
                [part.get(f.name, pa.nulls(size, f.type)).cast(f.type) for f in _ENCODED], schema=_ENCODED
            )


_ENCODED = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("ids", pa.list_(pa.int32())),
    ("word", pa.string()), ("at", pa.int32()), ("n", pa.int64()),
])
_ENCODED_SQL = "block long, doc_id long, held_out boolean, ids array<int>, word string, at int, n long"


def _count(words: pa.Table) -> pa.Table:
    """Each distinct word once: its count, and its place in every block that has it."""
    grouped = words.group_by("word").aggregate([("n", "sum"), ("block", "list"), ("at", "list")])
    return grouped.select(["word", "n_sum", "block_list", "at_list"]).rename_columns(["word", "n", "blocks", "places"])


def score_documents(docs: DataFrame, held_out, pieces: str | None = None) -> DataFrame:
    """Log10 probability of every whole document under the lattice model and under plain word counts.

    ``held_out`` is a condition on doc_id; documents where it is true are
    scored but not learned from. Columns: doc_id, held_out, n_tokens (words and
    one end), n_known, train_tokens, base_score, score. A null text is an empty
    one, which has only its end. Rows that repeat count and are scored each on
    their own; a null doc_id is learned from; other columns of ``docs`` are
    ignored. Results of the steps are written to the session's shared folder.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    flagged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    encoded = write_table(flagged.mapInArrow(_encode, _ENCODED_SQL), f"{folder}/encoded")

    listed = encoded.where("word is not null")
    tasks = max(1, math.ceil(listed.count() / WORDS_PER_TASK))
    spread = listed.select("word", "n", "block", "at", F.pmod(F.xxhash64("word"), F.lit(tasks)).alias("task")).groupBy("task")
    words = write_table(
        spread.applyInArrow(_count, "word string, n long, blocks array<long>, places array<int>"), f"{folder}/words"
    )
    sums = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    tokens, distinct = sums["n"] or 0, sums["distinct"]
    lattice, end_log = _fitted(words, pieces)
    shipped = spark.sparkContext.broadcast(lattice)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shipped.value.score(batch.column("word"))
            scores[np.array(batch.column("word").to_pylist(), object) == ""] = end_log
            columns = [batch.column(c) for c in ("n", "blocks", "places")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores / math.log(10))], ["n", "blocks", "places", "score"])

    weighed = words.mapInArrow(weigh, "n long, blocks array<long>, places array<int>, score double").select(
        "n", "score", F.inline(F.arrays_zip("blocks", "places")).alias("block", "at")
    )
    unseen = math.log10(tokens + SMOOTHING * (distinct + 1))

    def total(_key, texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["at"].to_numpy())
        n, score = known["n"].to_numpy()[order], known["score"].to_numpy()[order]
        lists = texts["ids"].combine_chunks()
        ids, bounds = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        # Every document has its end, so no range is empty.
        add = lambda values: np.add.reduceat(values[ids], bounds[:-1])
        size = np.diff(bounds)
        base = add(np.log10(n + SMOOTHING)) - size * unseen
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": size, "n_known": add((n > 0).astype(np.int64)),
            "train_tokens": np.full(len(size), tokens), "base_score": base, "score": add(score),
        })

    texts = encoded.where("ids is not null").select("block", "doc_id", "held_out", "ids")
    return texts.groupBy("block").cogroup(weighed.groupBy("block")).applyInArrow(
        total, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def _fitted(words: DataFrame, pieces: str | None) -> tuple[PieceLattice, float]:
    """The lattice with piece probabilities from all training words, and the log probability of a document's end.

    One number per piece of the vocabulary comes to the driver.
    """
    names, first = read_pieces(pieces)
    shipped = words.sparkSession.sparkContext.broadcast(PieceLattice(names, first))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(names))
        for batch in batches:
            shipped.value.score(batch.column("word"), batch.column("n").to_numpy(), uses)
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["piece", "uses"])

    learned = words.where("n > 0")
    uses = np.full(len(names), SMOOTHING)
    for row in learned.select("word", "n").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect():
        uses[row["piece"]] += row["uses"]
    ends = (learned.where("word = ''").agg(F.sum("n")).first()[0] or 0) + SMOOTHING
    whole = uses.sum() + ends
    return PieceLattice(names, np.log(uses / whole)), math.log(ends / whole)
