"""Personal data in documents: patterns, made consistent by a skip-chain random field.

Four patterns find e-mail addresses, IP addresses, card and telephone numbers
wherever they are complete. People also repeat them in part or in another
spelling. So every number or address-like mention in a document becomes a node
of a conditional random field: neighbouring mentions are linked, and so are
distant ones that share their digits or letters (skip links). Loopy message
passing over the links gives each mention the label that fits both its own
shape and the labels of its like, and mentions labelled this way are added to
the pattern matches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# The field is fitted on the mentions of at most this many documents.
TRAINING_DOCUMENTS = 4000
MESSAGE_ROUNDS = 10
LEAST_CERTAINTY = 0.5
# Mentions are alike if one's last digits or letters are the other's, at least this many.
SHARED_END = 7

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Runs are only entered at their start and never given back, so that long ones take no longer than their length.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MENTION = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]*[^\s@.,;:!?)]|[+(]?[0-9](?:[ ().-]{0,2}[0-9])+")
_KEPT = re.compile(r"[^0-9a-z@]+")

Span = tuple[int, int, int]  # index of the kind, start, end


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each @ backwards instead of from every character on."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        match = _EMAIL.match(text, start)
        if match and start < at:
            yield match.span()
            done = match.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Complete e-mail addresses, IP addresses, card and telephone numbers, in that order."""
    spans = [(0, *s) for s in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def mentions(text: str, spans: list[Span]) -> list[Span]:
    """Nodes of a document's field with their observed label: 1 + kind where a pattern matched, else 0."""
    nodes = [(1 + k, a, b) for k, a, b in spans]
    taken = sorted((a, b) for _, a, b in spans)
    ends = np.array([b for _, b in taken])
    for m in _MENTION.finditer(text):
        i = np.searchsorted(ends, m.start(), "right")
        if i == len(taken) or taken[i][0] >= m.end():
            nodes.append((0, *m.span()))
    return sorted(nodes, key=lambda n: n[1:])


def shape(mention: str) -> list[float]:
    """What the field sees of a mention by itself."""
    digits = len(_digits(mention))
    return [
        1.0, "@" in mention, mention.count(".") == 3, digits < 7, 7 <= digits <= 15, digits > 15,
        "(" in mention, " " in mention or "-" in mention,
    ]


def links(keys: list[str]) -> list[tuple[int, int]]:
    """Skip links: each mention to the one before it with the same end."""
    last: dict[str, int] = {}
    found = []
    for i, key in enumerate(keys):
        name = key.split("@")[0] if "@" in key else key[-SHARED_END:]
        if "@" in key or len(name) == SHARED_END:
            if name in last:
                found.append((last[name], i))
            last[name] = i
    return found


def fit_field(documents: list[str]) -> np.ndarray | None:
    """Weights of the shapes per label (softmax regression on the pattern matches); None without matches."""
    seen, labels = [], []
    for text in documents:
        for label, a, b in mentions(text, pattern_spans(text)):
            seen.append(shape(text[a:b]))
            labels.append(label)
    if not any(labels):
        return None
    x, y = np.array(seen, float), np.eye(1 + len(KINDS))[labels]
    weights = np.zeros((x.shape[1], y.shape[1]))
    for _ in range(500):
        p = np.exp(x @ weights)
        p /= p.sum(1, keepdims=True)
        weights += (x.T @ (y - p) / len(x) - 1e-4 * weights) * 2.0
    return weights


def consistent_labels(text: str, nodes: list[Span], weights: np.ndarray, alike: float = 4.0, next_to: float = 0.2) -> np.ndarray:
    """Label probabilities of every node after loopy message passing.

    Linked nodes with equal labels weigh exp(alike) for skip links and
    exp(next_to) for neighbours. Nodes that a pattern matched keep its label.
    """
    n, k = len(nodes), weights.shape[1]
    own = np.exp(np.array([shape(text[a:b]) for _, a, b in nodes], float) @ weights)
    for i, (label, _, _) in enumerate(nodes):
        if label:
            own[i] = 1e-9
            own[i, label] = 1.0
    keys = [_KEPT.sub("", text[a:b].lower()) for _, a, b in nodes]
    edges = [(i, i + 1, next_to) for i in range(n - 1)] + [(i, j, alike) for i, j in links(keys)]
    sender = np.array([e[0] for e in edges] + [e[1] for e in edges], int)
    receiver = np.array([e[1] for e in edges] + [e[0] for e in edges], int)
    gain = np.exp(np.array([e[2] for e in edges] * 2))[:, None] - 1
    back = np.roll(np.arange(len(sender)), len(edges))  # the message the other way
    messages = np.full((len(sender), k), 1 / k)
    for _ in range(MESSAGE_ROUNDS + 1):
        belief = np.log(own)
        np.add.at(belief, receiver, np.log(messages))
        out = belief[sender] - np.log(messages[back])
        out = np.exp(out - out.max(1, keepdims=True))
        messages = out * gain + out.sum(1, keepdims=True)
        messages /= messages.sum(1, keepdims=True)
    belief = np.exp(belief - belief.max(1, keepdims=True))
    return belief / belief.sum(1, keepdims=True)


def find_spans(text: str, weights: np.ndarray | None) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and the mentions the field adds: those alike to a match and labelled as its kind."""
    base = pattern_spans(text)
    if weights is None or not base:
        return base, []
    nodes = mentions(text, base)
    if len(nodes) == len(base):
        return base, []
    keys = [_KEPT.sub("", text[a:b].lower()) for _, a, b in nodes]
    linked = {i for pair in links(keys) for i in pair}
    if not any(nodes[i][0] == 0 for i in linked):
        return base, []
    chance = consistent_labels(text, nodes, weights)
    added = []
    for i in sorted(linked):
        best = int(chance[i].argmax())
        if nodes[i][0] == 0 and best and chance[i, best] >= LEAST_CERTAINTY:
            added.append((best - 1, *nodes[i][1:]))
    return base, added


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas in order of kind, then start."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and the digest are of the pattern matches; ``spans`` also holds
    what the field adds. Positions count characters, ends are exclusive. A null
    or empty text has no spans. Other columns of ``docs`` are ignored; rows that
    repeat give equal rows. The field is fitted on at most TRAINING_DOCUMENTS
    documents, chosen by a hash of their doc_id.
    """
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    chosen = docs.where("text is not null").select(drawn.alias("drawn"), "text").where(F.col("drawn") < share * (1 << 40))
    # In a fixed order, so that every run fits the same field.
    weights = fit_field([row["text"] for row in chosen.orderBy("drawn", "text").limit(TRAINING_DOCUMENTS).collect()])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            text = batch.column("text").fill_null("")
            columns = {f"n_{kind}": [0] * len(text) for kind in KINDS}
            columns |= {"base_sha256": [nothing] * len(text), "spans": [""] * len(text)}
            # Every kind has a digit or an @.
            for i in np.flatnonzero(pc.match_substring_regex(text, "[0-9@]").to_numpy(zero_copy_only=False)).tolist():
                base, added = find_spans(text[i].as_py(), weights)
                for k, _, _ in base:
                    columns[f"n_{KINDS[k]}"][i] += 1
                columns["base_sha256"][i] = hashlib.sha256(written(base).encode()).hexdigest()
                columns["spans"][i] = written(base + added)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns.values())], ["doc_id", *columns])

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, f"doc_id long, {counts}, base_sha256 string, spans string"
    )
