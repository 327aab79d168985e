"""Finding and redacting personal data.

Strict patterns with checks (dotted quads, Luhn sums, digit counts) give spans
that always count. Beside them, loose generators propose further spans, also
overlapping ones; boosted trees score these by their format and context, and
thresholds calibrated on held-out candidates of each kind select some.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.groups import id_and_text

KINDS = ("email", "ip", "card", "phone", "secret")
TRAIN_DOCS = 20_000  # documents whose candidates the trees are fitted on, at most about
TRAIN_SPANS = 50  # candidates of one document that take part in fitting, at most, so that none outweighs the rest
PRECISION = 0.97  # of held-out candidates above the threshold
BATCH_SPANS = 20_000  # candidates described at a time

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_QUAD = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9][0-9 ().\-/]*[0-9]")
_GROUP = re.compile(r"\(?[0-9]+")
_AT = re.compile(r"(?i)[\[(]at[\])]")
_DOT = re.compile(r"(?i)[\[(]dot[\])]")
_SPELLED = re.compile(r"(?i)[a-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[a-z0-9-]{1,63} ?(?:[\[(]dot[\])]|\.) ?[a-z0-9-]{2,63}(?:(?: ?[\[(]dot[\])] ?|\.)[a-z0-9-]{2,63})*")
_PROSE_AT = re.compile(r"[A-Za-z0-9._%+-]{1,64} at [A-Za-z0-9-]{1,63} ?\. ?[A-Za-z0-9-]{2,63}")
_SPELLINGS = ((" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", "."), ("(at)", "."))
_TOKEN = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9_+/-]{16,}")
_DIGIT = re.compile(r"[0-9]")
_BETWEEN = re.compile(r"[^0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_NAMED = re.compile(r"(?i)(?:token|secret|passw(?:or)?d|api.?key|access.?key)[\"']? ?[=:] ?[\"']?$")
_CALL = re.compile(r"(?i)\b(?:tel|phone|call|mobile|fax|handy|telefon|tél|móvil|whatsapp)")
_PAY = re.compile(r"(?i)\b(?:card|visa|iban|account|konto|carte|tarjeta|credit)")


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all checked matches: leftmost, not overlapping within a kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            spans.append((start, 0, done))
        else:
            done = at + 1
        at = text.find("@", done)
    spans += [(m.start(), 1, m.end()) for m in _QUAD.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def number_parts(text: str, start: int, end: int) -> Iterator[tuple[int, int, int]]:
    """Phone and card candidates among the neighbouring groups of a run with digits enough for two numbers."""
    groups = [(m.start(), m.end(), m.end() - m.start() - (m[0][0] == "(")) for m in _GROUP.finditer(text, start, end)]
    for i, (first, _, _) in enumerate(groups):
        digits = 0
        for _, last, own in groups[i:i + 19]:  # each has a digit at least
            digits += own
            if digits > 19:
                break
            if 7 <= digits <= 15:
                yield first, 3, last
            if digits >= 12:
                yield first, 2, last


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, end) of anything that might be personal; overlaps are wanted."""
    if _AT.search(text):
        yield from ((m.start(), 0, m.end()) for m in _SPELLED.finditer(text))
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() < 7:
            continue
        digits = sum(map(str.isdigit, m[0]))
        if digits >= 14:
            yield from number_parts(text, m.start(), m.end())
        else:
            if digits >= 7:
                yield m.start(), 3, m.end()
            if digits >= 12:
                yield m.start(), 2, m.end()
    yield from ((m.start(), 4, m.end()) for m in _TOKEN.finditer(text) if _DIGIT.search(text, m.start(), m.end()))


def surroundings(text: str, start: int) -> tuple[bool, bool, bool]:
    """Whether words before a candidate speak of calling or of paying, and whether a blank precedes it."""
    before = text[max(0, start - 40):start].rstrip("+")
    return bool(_CALL.search(before)), bool(_PAY.search(before)), (before[-1:] or " ").isspace()


def describe(text: str, start: int, kind: int, end: int, context: tuple[bool, bool, bool] | None = None) -> list[float]:
    """Format and context of a candidate. What makes the strict patterns match (a leading plus, a Luhn sum, a field name) is left out."""
    span = text[start:end]
    size, digits = len(span), sum(map(str.isdigit, span))
    groups = _BETWEEN.split(span.strip("()"))
    shares = [span.count(c) / size for c in set(span)]
    return [kind, size, digits, digits / size, len(groups), len(groups[0]), len(groups[-1]), span.count("("), span.count("."), span.count("-"),
            span.count(" "), sum(map(str.isupper, span)), -sum(p * math.log2(p) for p in shares), _HEX.fullmatch(span) is not None,
            *(context or surroundings(text, start))]


def _silver(text: str, start: int, kind: int, end: int, strict: list[tuple[int, int, int]]) -> bool | None:
    """Whether a strict match of the kind, or a field name before a secret, confirms a candidate.

    No strict match has the form of a spelled-out address. One with a spelled-out dot is right, others are unknown (None).
    """
    if kind == 0:
        return bool(_DOT.search(text, start, end)) or None
    if kind == 4:
        return bool(_NAMED.search(text[max(0, start - 24):start]))
    # Part of a number, or a number with a part of the next, is not right.
    return any(k == kind and s < end and start < e and _DIGIT.findall(text, s, e) == _DIGIT.findall(text, start, end) for s, k, e in strict)


def spelled_examples(text: str, strict: list[tuple[int, int, int]], most: int) -> Iterator[tuple[str, int, int, bool]]:
    """(text, start, end, right) of spelled-out addresses made from the strict ones of a text, and of prose put into the same form."""
    places = [(s, e, True) for s, k, e in strict if k == 0] + [(m.start(), m.end(), False) for m in _PROSE_AT.finditer(text)]
    for start, end, right in heapq.nsmallest(most, places, key=lambda p: zlib.crc32(b"%d %d" % p[:2])):
        at, dot = _SPELLINGS[zlib.crc32(text[start:end].encode("utf-8", "replace")) % len(_SPELLINGS)]
        name, host = text[start:end].split("@" if right else " at ", 1)
        span = name + at + (host.replace(".", dot) if right else host)
        before = text[max(0, start - 40):start]
        if _SPELLED.fullmatch(span):
            yield before + span, len(before), len(before) + len(span), right


@dataclass
class Trees:
    """Boosted regression trees of equal depth, and for each kind the score from which a candidate counts."""

    split: np.ndarray  # trees x inner nodes: feature
    cut: np.ndarray  # trees x inner nodes: values above go right
    leaf: np.ndarray  # trees x leaves
    base: float
    thresholds: np.ndarray = field(default_factory=lambda: np.full(len(KINDS), np.inf))

    def scores(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        row = np.arange(len(x))
        for split, cut, leaf in zip(self.split, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), int)
            for _ in range(int(np.log2(len(leaf)))):
                node = 2 * node + 1 + (x[row, split[node]] > cut[node])
            out += leaf[node - len(split)]
        return out


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> Trees:
    """Gradient boosting with logistic loss; cuts are tried at quantiles."""
    inner = 2 ** depth - 1
    trees = Trees(np.zeros((rounds, inner), int), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1)),
                  float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in x.T]
    score = np.full(len(y), trees.base)
    for t in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for k in range(inner):
            mine = node == k
            best = 1e-6
            g, h = slope[mine], bend[mine]
            whole = g.sum() ** 2 / (h.sum() + 1)
            for f, tried in enumerate(cuts):
                column = x[mine, f]
                for cut in tried if len(g) > 1 else ():
                    right = column > cut
                    gr, hr = g[right].sum(), h[right].sum()
                    gain = gr ** 2 / (hr + 1) + (g.sum() - gr) ** 2 / (h.sum() - hr + 1) - whole
                    if gain > best:
                        best, trees.split[t, k], trees.cut[t, k] = gain, f, cut
            node[mine] = 2 * k + 1 + (x[mine, trees.split[t, k]] > trees.cut[t, k])
        node -= inner
        trees.leaf[t] = rate * np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + 1)
        score += trees.leaf[t][node]
    return trees


def calibrate(scores: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest score from which at least ``precision`` of the held-out candidates are right; infinite if there is none.

    The threshold lies midway to the next lower score, so new candidates just like the accepted ones pass.
    """
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    last = np.r_[scores[order][1:] < scores[order][:-1], True] if len(y) else np.zeros(0, bool)
    good = np.flatnonzero(last & (right >= precision))
    if not len(good):
        return np.inf
    ranked = scores[order]
    return float(ranked[good[-1]:good[-1] + 2].mean())


def fit_detector(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_docs: int = TRAIN_DOCS,
                 train_spans: int = TRAIN_SPANS, precision: float = PRECISION) -> Trees:
    """Fit trees on candidates of about ``train_docs`` documents at most, chosen by a hash of text and id.

    Of a document with more than ``train_spans`` candidates that many are taken
    from anywhere in it, chosen by a hash of their places.

    A candidate is right if a strict match or a field name confirms it; the
    features leave out what would give that away, so the trees also find spans
    that the strict patterns miss. Spelled-out addresses are learned from strict
    ones rewritten into that form. A fifth of the candidates of each kind
    calibrates its threshold. Where no confirmed candidate is left to learn from,
    only strict matches will be found.
    """
    rows = id_and_text(docs, id_col, text_col)
    share = train_docs / max(1, rows.count())
    sample = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) < int(share * (1 << 20))).select("text")

    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = [], []
            for text in batch["text"].to_pylist():
                strict = strict_spans(text)
                for own, start, end, right in spelled_examples(text, strict, train_spans):
                    x.append([float(v) for v in describe(own, start, 0, end)])
                    y.append(right)
                for span in heapq.nsmallest(train_spans, candidates(text), key=lambda c: zlib.crc32(b"%d %d %d" % c)):
                    right = _silver(text, *span, strict)
                    if right is not None:
                        x.append([float(v) for v in describe(text, *span)])
                        y.append(right)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.bool_())], ["x", "y"])

    found = sample.mapInArrow(describe_all, "x array<double>, y boolean").toPandas()
    x, y = np.stack(found.x) if len(found) else np.zeros((0, 1)), found.y.to_numpy(float)
    held = found.groupby(x[:, 0]).cumcount().to_numpy() % 5 == 0
    if not y[~held].any():
        return Trees(np.zeros((0, 7), int), np.zeros((0, 7)), np.zeros((0, 8)), 0.0)
    trees = boost(x[~held], y[~held])
    for kind in range(len(KINDS)):
        own = held & (x[:, 0] == kind)
        trees.thresholds[kind] = calibrate(trees.scores(x[own]), y[own], precision)
    return trees


def _likely(proposed: Iterator[tuple[int, int, int, int]], texts: list[str], trees: Trees) -> Iterator[tuple[float, int, int, int, int]]:
    """(score, text number, start, kind number, end) of the candidates that reach their kind's threshold; few are held at a time."""
    place, context = None, None
    for part in batched(proposed, BATCH_SPANS):
        x = []
        for i, start, kind, end in part:
            if (i, start) != place:  # candidates that start together come together
                place, context = (i, start), surroundings(texts[i], start)
            x.append(describe(texts[i], start, kind, end, context))
        x = np.array(x, float)
        scores = trees.scores(x)
        for at in np.flatnonzero(scores >= trees.thresholds[x[:, 0].astype(int)]).tolist():
            yield float(scores[at]), *part[at]


def find_spans(texts: list[str], trees: Trees) -> list[list[tuple[int, int, int, bool]]]:
    """Per text its spans (start, kind number, end, strict) in order; selected candidates never overlap a strict span."""
    out, taken = [], []
    for text in texts:
        strict = strict_spans(text)
        out.append([(*span, True) for span in strict])
        taken.append(bytearray(len(text)))  # 1 for each code point inside a span
        for start, _, end in strict:
            taken[-1][start:end] = b"\1" * (end - start)
    if np.isfinite(trees.thresholds).any():
        proposed = ((i, *span) for i, text in enumerate(texts) for span in candidates(text) if taken[i].find(1, span[0], span[2]) < 0)
        for _, i, start, kind, end in sorted(_likely(proposed, texts, trees), key=lambda c: -c[0]):
            if taken[i].find(1, start, end) < 0:
                out[i].append((start, kind, end, False))
                taken[i][start:end] = b"\1" * (end - start)
    return [sorted(spans) for spans in out]


def personal_spans(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, strict) by start.

    Positions count code points, the end is exclusive. Null and empty texts have no spans.
    """
    rows = id_and_text(docs, id_col, text_col)
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": s, "end": e, "strict": b} for s, k, e, b in own] for own in find_spans(batch["text"].to_pylist(), trees)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, span_type)], [id_col, "spans"])

    return rows.mapInArrow(find, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long, strict: boolean>>")


def redact(docs: DataFrame, trees: Trees, text_col: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets, as in ``[EMAIL]``; overlapping spans become one. Null stays null."""
    def clean(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
        parts, done = [], 0
        for start, kind, end, _ in spans:
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
            done = max(done, end)
        return "".join(parts) + text[done:]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text_col].to_pylist()
            found = find_spans([t or "" for t in texts], trees)
            column = pa.array([t and clean(t, s) for t, s in zip(texts, found, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([column if n == text_col else batch[n] for n in batch.schema.names], batch.schema.names)

    return docs.mapInArrow(replace, docs.schema)
