"""Vectorised word hashing of Arrow text columns.

Words are runs of bytes other than space and the ASCII controls tab to
carriage return. A batch of texts is hashed with a few numpy passes over its
bytes instead of one Python call per word: each word gets a 64-bit hash of its
bytes and length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in pieces of about this many bytes, which bounds the scratch
# arrays; a longer text is hashed in one piece of its own.
PIECE_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_LOW_BYTES = np.array([(1 << (8 * i)) - 1 for i in range(8)] + [(1 << 64) - 1], np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n+1 offsets of its texts; null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about PIECE_BYTES bytes each."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every span, read eight at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = ends - starts
    hashes = mix64(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    part, at, left = np.arange(len(starts)), starts, length
    while len(part):
        chunk = eight[at] & _LOW_BYTES[np.minimum(left, 8)]
        if len(part) == len(hashes):
            hashes = mix64(hashes + chunk)
        else:
            hashes[part] = mix64(hashes[part] + chunk)
        more = np.flatnonzero(left > 8)
        part, at, left = part[more], at[more] + 8, left[more] - 8
    return hashes


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (n+1 entries)."""
    space = np.ones(len(data) + 2, bool)
    np.take(IS_SPACE, data, out=space[1:-1])
    begin = space[:-1] & ~space[1:]
    end = ~space[:-1] & space[1:]
    joints = offsets[1:-1]
    touching = joints[~space[joints] & ~space[joints + 1]] if len(joints) else joints
    begin[touching] = True
    end[touching] = True
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (n+1 entries)."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(_LOWER[data] if lower else data, starts, ends), first


def shingle_hashes(words: np.ndarray, run: int) -> np.ndarray:
    """Hash of every run of ``run`` words in a row."""
    mixed = np.full(len(words) - run + 1, run, np.uint64)
    for i in range(run):
        mixed = mixed * np.uint64(0x9FB21C651E98DF25) + words[i: len(words) - run + 1 + i]
    return mix64(mixed)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text of fewer words is one run of all its words; no words, an empty set.
    """
    if not len(words):
        return words
    return np.unique(shingle_hashes(words, min(size, len(words))))
