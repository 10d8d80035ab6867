"""Language of documents by cross-parsing.

For each language a suffix automaton recognises every substring of some
labelled documents. A document is cut greedily into the longest phrases that the
automaton knows; text of the same language needs few, long phrases. The
language with the fewest phrases, weighted by what pointing into its text
costs, wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.words import pieces, text_bytes

# Whole labelled documents per language: so many at most, and so many characters in all.
TRAINING_DOCUMENTS = 100
TRAINING_CHARACTERS = 20_000
UNKNOWN = "und"
# Documents are parsed in parallel lanes of at most this many bytes.
LANE_BYTES = 512

# Symbols: lower-case letters and the bytes of other scripts; all else is one separator.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[ord("a"): ord("z") + 1] = _SYMBOL[ord("A"): ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
_SYMBOLS = 155


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that knows all substrings; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Counts phrases of texts for several languages at once."""

    def __init__(self, training: dict[str, str]):
        self.languages = sorted(training)
        coded = {name: _SYMBOL[np.frombuffer(training[name].encode(), np.uint8)] for name in self.languages}
        # Only symbols that occur in the training text need a column; column 0 is for the rest.
        used = np.unique(np.concatenate(list(coded.values())))
        column = np.zeros(_SYMBOLS, np.int32)
        column[used] = np.arange(len(used)) + 1
        self._column, width = column[_SYMBOL], len(used) + 1
        tables, self._start, before = [], [], 0
        for name in self.languages:
            moves = suffix_automaton(column[coded[name]].tolist())
            # Where no phrase goes on, a new one starts: marked by the lowest bit.
            table = np.ones((len(moves), width), np.int64)
            for c, to in moves[0].items():
                table[:, c] = to * width * 2 + 1
            for state, known in enumerate(moves):
                for c, to in known.items():
                    table[state, c] = to * width * 2
            tables.append((table + before * 2).astype(np.int32).ravel())
            self._start.append(before)
            before += table.size
        self._table = np.concatenate(tables)
        self._cost = np.log2([len(coded[name]) + 2 for name in self.languages])

    def costs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits per language (rows) that the phrases of each text (columns) take."""
        lanes = -(-np.diff(offsets) // LANE_BYTES)
        text = np.repeat(np.arange(len(lanes)), lanes)
        start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE_BYTES
        length = np.minimum(offsets[text + 1] - start, LANE_BYTES)
        order = np.argsort(-length, kind="stable")
        text, start, length = text[order], start[order], length[order]
        running = np.searchsorted(-length, -np.arange(LANE_BYTES), "left")  # lanes longer than each step
        columns = self._column[data]
        state = np.repeat(np.array(self._start, np.int32)[:, None], len(text), 1)
        phrases = np.ones(state.shape, np.int32)
        for step in range(LANE_BYTES):
            n = running[step]
            if not n:
                break
            to = self._table[state[:, :n] + columns[start[:n] + step]]
            phrases[:, :n] += to & 1
            state[:, :n] = to >> 1
        return np.array([np.bincount(text, p, len(lanes)) for p in phrases]) * self._cost[:, None]


def training_text(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, characters: int = TRAINING_CHARACTERS) -> dict[str, str]:
    """For each value of lang, the whole texts of some of its documents.

    At most ``documents`` per language, with at most ``characters`` in all;
    longer documents are not learned from. They are drawn by a hash. Only
    hashes and lengths are ranked, and few per task, so no text is shuffled
    but the chosen ones, which come to the driver.
    """
    hashed = F.xxhash64("text", F.lit(7))
    labelled = docs.where("lang is not null").select("lang", "text", hashed.alias("drawn"), F.char_length("text").alias("size"))
    labelled = labelled.where(F.col("size").between(1, characters))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn"))
    ranked = labelled.select("lang", "drawn", "size").withColumn("place", place).where(F.col("place") <= documents)
    room: dict[str, int] = {}
    chosen = set()
    for lang, drawn, size, _ in sorted(ranked.collect()):
        if (lang, drawn) not in chosen and size <= room.setdefault(lang, characters):
            room[lang] -= size
            chosen.add((lang, drawn))
    texts = labelled.where(F.col("drawn").isin([drawn for _, drawn in chosen])).select("lang", "drawn", "text").dropDuplicates(["lang", "drawn"])
    found: dict[str, list[str]] = {}
    for lang, drawn, text in sorted(texts.collect()):
        if (lang, drawn) in chosen:
            found.setdefault(lang, []).append(text)
    return {lang: " ".join(texts) for lang, texts in found.items()}


def predict_language(docs: DataFrame, training: dict[str, str]) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score.

    ``score`` (0 to 1) is how much fewer bits the winner takes than the next
    language. A null text, one without letters, or no training text at all
    gives UNKNOWN and 0; equal costs go to the name that sorts first. Columns
    other than doc_id and text are ignored; rows that repeat give equal rows.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(CrossParser(training) if training else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = shipped.value
        for batch in batches:
            text = batch.column("text").fill_null("")
            names, scores = [UNKNOWN] * len(text), np.zeros(len(text))
            known = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False) & (parser is not None)
            data, offsets = text_bytes(text)
            for a, b in pieces(offsets) if parser else ():
                costs = parser.costs(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                ranked = np.sort(costs, 0)
                best = costs.argmin(0)
                gap = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(ranked) > 1 else np.ones(b - a)
                for i in np.flatnonzero(known[a:b]).tolist():
                    names[a + i], scores[a + i] = parser.languages[best[i]], gap[i]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
