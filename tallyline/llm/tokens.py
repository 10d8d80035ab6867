"""Token ids of whole texts from a byte-level BPE vocabulary file.

The vocabulary's splitting rule never lets a token cross certain places, such
as the start of the white space after a word. Texts are cut there, each
distinct piece is encoded once by the tokenizers library and remembered by its
hash, and a text's ids are those of its pieces in a row. The vocabulary's
special tokens keep their own ids where a text holds them, as in the library,
so texts are never cut inside of one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tallyline.llm.words import IS_SPACE, span_hashes, text_bytes

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0
# Distinct pieces whose ids a worker remembers before it starts afresh (some 40 bytes each).
CACHED_PIECES = 4_000_000
# Texts are encoded in stretches of about this many bytes; a longer text by itself.
STRETCH_BYTES = 1 << 21
# Space-led pieces encoded in one call.
JOINED_PIECES = 1000

_BYTES = np.arange(256)
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_LETTER = np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_MARK = _VISIBLE & ~_LETTER & ~np.isin(_BYTES, list(b"0123456789'"))
# Lead bytes of two-byte characters, none of which is white space.
_LEAD = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)
_encoders: dict[str, TextEncoder] = {}


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def piece_starts(data: np.ndarray, offsets: np.ndarray, uncut: Sequence[bytes] = ()) -> np.ndarray:
    """Places where texts can be cut without changing their tokens, text starts included.

    These are: white space after a visible character; a visible character
    after a single line feed; a punctuation mark after a letter. None lies
    inside an occurrence of ``uncut``.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    before = np.concatenate((np.zeros(2, np.uint8), data))
    last, second = before[1:-1], before[:-2]
    two_byte = (last >= 0x80) & _LEAD[second]
    cut = IS_SPACE[data] & (_VISIBLE[last] | two_byte)
    after_feed = np.zeros(n, bool)
    after_feed[1:] = cut[:-1] & (data[:-1] == 0x0A) & (_VISIBLE[data] | _LEAD[data])[1:]
    accented = two_byte & (second == 0xC3) & (last != 0x97) & (last != 0xB7)
    cut |= after_feed | (_MARK[data] & (_LETTER[last] | accented))
    raw = data.tobytes() if uncut else b""
    for string in uncut:
        at = raw.find(string)
        while at >= 0:
            cut[at + 1: at + len(string)] = False
            at = raw.find(string, at + 1)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes Arrow text columns, each distinct piece once."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        size = self._tokenizer.get_vocab_size()
        # In a byte-level vocabulary every character of a token stands for one byte.
        self._token_bytes = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._first = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_pieces(self, pieces: list[bytes]) -> None:
        """Append the ids of new pieces, and where each piece's ids begin and how many they are."""
        joinable = np.array([len(p) > 1 and p[0] == 0x20 and 0x20 < p[1] < 0x7F and 0x20 < p[-1] < 0x7F for p in pieces])
        order = np.argsort(joinable, kind="stable").tolist()
        alone = len(pieces) - int(joinable.sum())
        groups = [[i] for i in order[:alone]]
        groups += [order[i: i + JOINED_PIECES] for i in range(alone, len(order), JOINED_PIECES)]
        texts = [b"".join(pieces[i] for i in g).decode() for g in groups]
        ids, counts = [], np.zeros(len(pieces), np.int64)
        for g, e in zip(groups, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            got = np.array(e.ids, np.uint32)
            ids.append(got)
            if len(g) == 1:
                counts[g[0]] = len(got)
            else:
                token_ends = np.cumsum(self._token_bytes[got])
                piece_ends = np.cumsum([len(pieces[i]) for i in g])
                counts[g] = np.diff(np.searchsorted(token_ends, piece_ends) + 1, prepend=0)
        first = np.zeros(len(pieces), np.int64)
        first[order] = np.cumsum(counts[order]) - counts[order]
        self._first = np.concatenate((self._first, first + len(self._ids)))
        self._count = np.concatenate((self._count, counts))
        self._ids = np.concatenate((self._ids, *ids))

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        self._encode_pieces(pieces)
        keys = np.concatenate((self._keys, keys))
        order = np.argsort(keys, kind="stable")
        self._keys, self._first, self._count = keys[order], self._first[order], self._count[order]

    def _stretch(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = piece_starts(data, offsets, self._special)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, where, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) > CACHED_PIECES:
            self._forget()
        new = np.ones(len(keys), bool)
        if len(self._keys):
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            new = self._keys[at] != keys
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist())
            self._learn(keys[new], [raw[a:b] for a, b in spans])
        at = np.searchsorted(self._keys, keys)[inverse]
        count = self._count[at]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self._ids[np.repeat(self._first[at] - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by the end id, and the n+1 offsets of the texts."""
        data, offsets = text_bytes(column)
        parts, bounds, first, done = [], [np.zeros(1, np.int64)], 0, 0
        while first < len(offsets) - 1:
            last = int(np.searchsorted(offsets, offsets[first] + STRETCH_BYTES, "right")) - 1
            last = min(max(last, first + 1), len(offsets) - 1)
            ids, at = self._stretch(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
            parts.append(np.insert(ids, at[1:], END_ID))
            bounds.append(at[1:] + np.arange(1, len(at)) + done)
            done += len(parts[-1])
            first = last
        return np.concatenate(parts or [np.zeros(0, np.uint32)]), np.concatenate(bounds)


def checksum(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content, to be shipped to the tasks."""
    with open(path or default_vocabulary(), encoding="utf-8") as f:
        return f.read()


def encoder(vocabulary: str) -> TextEncoder:
    """One encoder per worker process and vocabulary, so that its memory of pieces lasts."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if vocabulary not in _encoders:
        _encoders[vocabulary] = TextEncoder(vocabulary)
    return _encoders[vocabulary]
