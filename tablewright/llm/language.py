"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the counts of what follows them.
The code length of a text is the sum of the bits that its symbols cost: a
symbol unseen in the longest context pays for an escape to the next shorter
one. Counts are frozen after training, so all costs sit in one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.groups import id_and_text
from tablewright.llm.shingles import text_chunks

# Symbols: separators 0, digits 1, letters from 2 on, then continuation bytes by their lower five bits and leading bytes in groups of four.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[48:58] = 1
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(2, 28)
_SYMBOL[128:192] = 28 + np.arange(64) % 32
_SYMBOL[192:] = 60 + np.arange(64) // 4
SYMBOLS = 76


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of a chunk, each row preceded by three separators, and the rows' first symbols; runs of separators count as one."""
    codes = _SYMBOL[data]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    starts = offsets[:-1]
    kept = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    lengths = np.diff(kept[offsets])
    out = np.zeros(int(lengths.sum()) + 3 * len(starts), np.int32)
    first = np.cumsum(lengths + 3) - lengths
    rows = np.repeat(np.arange(len(starts)), lengths)
    out[np.arange(len(rows)) + 3 * (rows + 1)] = codes[keep]
    return out, first


def _histories(codes: np.ndarray) -> np.ndarray:
    """The three symbols before each position as one number."""
    history = np.zeros(len(codes), np.int32)
    history[3:] = (codes[:-3] * SYMBOLS + codes[1:-2]) * SYMBOLS + codes[2:-1]
    return history


@dataclass
class LanguageModel:
    """``costs[node, symbol]`` are the bits of a symbol in each language; ``nodes`` has the node of every three-symbol history."""

    languages: list[str]
    nodes: np.ndarray
    costs: np.ndarray


def count_grams(rows: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each run of four symbols occurs in the texts of each language, over all rows of (lang, text)."""
    def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        key, at = np.unique(np.concatenate(keys), return_inverse=True)
        return key, np.bincount(at, np.concatenate(counts), len(key)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        keys, counts, held = [], [], 0
        for batch in batches:
            langs = np.array([names.setdefault(x, len(names)) for x in batch["lang"].to_pylist()], np.int64)
            for row, data, offsets in text_chunks(batch["text"]):
                codes, first = _symbols(data, offsets)
                lengths = np.diff(np.r_[first, len(codes) + 3]) - 3
                own = np.repeat(langs[row:row + len(first)], lengths + 3)
                inside = np.ones(len(codes), bool)
                for back in (1, 2, 3):
                    inside[first - back] = False
                gram = (own * SYMBOLS ** 3 + _histories(codes)) * SYMBOLS + codes
                key, n = np.unique(gram[inside], return_counts=True)
                keys.append(key)
                counts.append(n)
                held += len(key)
                if held > 4_000_000:
                    key, n = merged(keys, counts)
                    keys, counts, held = [key], [n], len(key) // 2
        if keys:
            key, n = merged(keys, counts)
            lang = pa.array(list(names), pa.string()).take(pa.array(key // SYMBOLS ** 4))
            for part in pa.Table.from_arrays([lang, pa.array(key % SYMBOLS ** 4), pa.array(n)], ["lang", "gram", "n"]).to_batches(100_000):
                yield part

    return rows.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after contexts (rows): counts against their total and the number of different symbols, which is the weight of an escape."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    seen = np.maximum(total + kinds, 1)
    return np.where(total == 0, shorter, np.where(counts > 0, counts / seen, kinds / seen * shorter))


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count contexts over all rows with a language and freeze their costs.

    Every context of three symbols that occurs has costs of its own; one that a
    language lacks falls back to shorter ones. What reaches the driver has at
    most ``SYMBOLS``^4 counts per language, whatever the size of ``docs``.
    Repeated rows count each time.
    """
    counted = count_grams(docs.select(docs[lang_col].alias("lang"), docs[text_col].alias("text")).dropna()).toPandas()
    languages = sorted(counted.lang.unique())
    size = SYMBOLS
    history = counted.gram.to_numpy(np.int64) // size
    chosen = np.unique(history)
    nodes = (np.arange(size ** 3) % size ** 2).astype(np.int32)  # by default the last two symbols
    nodes[chosen] = size ** 2 + np.arange(len(chosen))
    costs = np.zeros((size ** 2 + len(chosen), size, len(languages)), np.float32)
    for i, lang in enumerate(languages):
        own = counted[counted.lang == lang]
        gram, n = own.gram.to_numpy(np.int64), own.n.to_numpy(float)
        third = np.bincount(gram % size ** 3, n, size ** 3).reshape(-1, size)
        second = third.reshape(size, size, size).sum(0)
        first = second.sum(0, keepdims=True)
        p0 = _escaped(first, np.full((1, size), 1 / size))
        p1 = _escaped(second, p0)
        p2 = _escaped(third, np.tile(p1, (size, 1)))
        costs[:size ** 2, :, i] = -np.log2(p2)
        place = np.full(size ** 3, -1)
        place[chosen] = np.arange(len(chosen))
        fourth = np.zeros((len(chosen), size))
        at = place[gram // size]
        fourth[at[at >= 0], (gram % size)[at >= 0]] = n[at >= 0]
        costs[size ** 2:, :, i] = -np.log2(_escaped(fourth, p2[chosen % size ** 2]))
    return LanguageModel(languages, nodes, costs.reshape(-1 if languages else 0, len(languages)))


def code_lengths(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Bits that each text costs in each language."""
    out = np.zeros((len(texts), len(model.languages)))
    for row, data, offsets in text_chunks(texts):
        codes, first = _symbols(data, offsets)
        costs = model.costs[model.nodes[_histories(codes)] * SYMBOLS + codes]
        for back in (1, 2, 3):
            costs[first - back] = 0
        ends = np.r_[first[1:] - 3, len(codes)]
        filled = np.flatnonzero(ends > first)
        if len(filled):
            out[row + filled] = np.add.reduceat(costs, first[filled], axis=0, dtype=np.float64)
    return out


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the language with the shortest code for the whole text, and ``score``, its posterior probability.

    Null texts and texts without a letter, and all texts if no language was
    learned, are ``und`` with score 0. Equal lengths go to the first language
    by name. Columns of these names are replaced.
    """
    added = ["lang_pred", "score"]
    kept = docs.drop(*added)
    # The tables are a few dozen MB at most; as a broadcast each executor gets them once.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen = shared.value
        for batch in batches:
            texts = batch[text_col]
            langs, scores = ["und"] * len(texts), np.zeros(len(texts))
            if frozen.languages:
                bits = code_lengths(texts, frozen)
                best = bits.argmin(1)
                scores = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                for i, text in enumerate(texts):
                    if any(map(str.isalpha, text.as_py() or "")):
                        langs[i] = frozen.languages[best[i]]
                    else:
                        scores[i] = 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs), pa.array(scores)], [*batch.schema.names, *added])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(predict, f"{columns}, lang_pred string, score double")
