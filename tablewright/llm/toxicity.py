"""Toxic texts by a learned lexicon that also catches misspelled terms.

Words and word stems that mark toxic texts are learned from labelled rows and
put into a trie. A Levenshtein automaton runs along the trie, so one pass over
a word finds every term within the allowed number of edits; a stem takes any
ending, also when it is misspelled itself. Hits are weighed by
their surroundings: a term inside quotation marks, or among reporting words,
counts apart from one that is used.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.groups import id_and_text, stored

TRAIN_ROWS = 20_000  # labelled rows that a model is fitted on, at most
STEM_LETTERS = range(4, 9)
WINDOW_WORDS = 8
REPORTING = {"said", "says", "called", "calls", "word", "term", "wrote", "quote", "quoted", "dit", "mot", "sagte", "wort", "dijo", "palabra"}
_INNER = re.compile(r"[^\W_]+(?:[*@$!|][^\W_]+)*", re.UNICODE)
# Opening quotation marks and the marks that close them.
_QUOTES = {'"': '"', "'": "'", "`": "`'", "“": "”", "”": "”", "„": "“”", "‘": "’", "’": "’", "‚": "‘’", "«": "»", "»": "«", "‹": "›", "›": "‹"}
_CACHE_WORDS = 1_000_000


def allowed_edits(term: str) -> int:
    """Edits that still count as a misspelling: none in short terms, as they soon turn into other words."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class TermAutomaton:
    """A Levenshtein automaton over a trie of terms.

    A state is the set of trie nodes reachable by what was read, each with its
    least number of edits. States and their transitions are made when first
    needed and kept, so reading a word costs one lookup per letter.
    """

    def __init__(self, words: list[str], stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[str, int]] = {}  # node: term, edits allowed
        self.stems: dict[int, tuple[str, int]] = {}  # the same for terms that any ending may follow
        for term, is_stem in [(w, False) for w in words] + [(s, True) for s in stems]:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            (self.stems if is_stem else self.ends)[node] = term, allowed_edits(term)
        self.most = max([0, *(edits for _, edits in [*self.ends.values(), *self.stems.values()])])
        self.states: list[dict[int, int]] = []
        self.numbers: dict[tuple, int] = {}
        self.moves: list[dict[str, int]] = []
        self.results: list[tuple[int, str] | None] = []  # the closest term if the word ends here
        self.begun: list[tuple[int, str] | None] = []  # the closest stem that what was read amounts to
        self.start = self._number({0: 0})

    def _number(self, nodes: dict[int, int]) -> int:
        """Add nodes reached by letters missing from the word, then look the state up."""
        todo = list(nodes)
        while todo:
            node = todo.pop()
            if nodes[node] < self.most:
                for child in self.children[node].values():
                    if nodes.get(child, self.most + 1) > nodes[node] + 1:
                        nodes[child] = nodes[node] + 1
                        todo.append(child)
        key = tuple(sorted(nodes.items()))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            self.moves.append({})
            for closest, terms in ((self.results, self.ends), (self.begun, self.stems)):
                closest.append(min(((edits, terms[n][0]) for n, edits in nodes.items() if n in terms and edits <= terms[n][1]), default=None))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[state].items():
            for label, child in self.children[node].items():
                cost = edits + (label != letter)
                if cost <= self.most and after.get(child, cost + 1) > cost:
                    after[child] = cost
            if edits < self.most and after.get(node, edits + 2) > edits + 1:
                after[node] = edits + 1  # a letter too many
        return self._number(after)

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and its distance; of a stem, the distance to the closest beginning of the word."""
        state, found = self.start, []
        for letter in word:
            moves = self.moves[state]
            if letter not in moves:
                moves[letter] = self._step(state, letter)
            state = moves[letter]
            if self.begun[state]:
                found.append(self.begun[state])
            if not self.states[state]:
                break
        if self.results[state]:
            found.append(self.results[state])
        return min(found)[::-1] if found else None


@dataclass
class ToxicityModel:
    """A lexicon, words that only look like its terms, and the weights of :func:`features`."""

    words: list[str] = field(default_factory=list)
    stems: list[str] = field(default_factory=list)
    harmless: set[str] = field(default_factory=set)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(6))


class _Finder(dict):
    """Chunks between spaces to the term hit in them (term, edits, the word) or None."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.automaton = TermAutomaton(model.words, model.stems)
        self.harmless = model.harmless

    def __missing__(self, chunk: str):
        if len(self) > _CACHE_WORDS:
            self.clear()
        hits = [(*hit, word) for word in _INNER.findall(chunk) if (hit := self.automaton.match(word)) and (not hit[1] or word not in self.harmless)]
        self[chunk] = best = min(hits, key=lambda h: h[1]) if hits else None
        return best


def quoted_places(chunks: list[str]) -> set[int]:
    """Places of chunks inside quotation marks whose closing mark follows within the window.

    A mark that is not closed, as in ``'90s`` or before a further paragraph of a quotation, quotes nothing.
    """
    places: set[int] = set()
    begun: dict[str, int] = {}  # opening mark: its last place
    for at, chunk in enumerate(chunks):
        bare = chunk.rstrip(".,;:!?") or chunk
        if len(bare) > 1 and bare[0] in _QUOTES:
            begun[bare[0]] = at
        closed = [mark for mark in begun if bare[-1] in _QUOTES[mark]]
        if closed:
            places.update(range(max(begun.pop(max(closed, key=begun.__getitem__)), at - WINDOW_WORDS), at + 1))
        elif len(bare) == 1 and bare in _QUOTES:
            begun[bare] = at
    return places


def features(text: str, finder: _Finder) -> np.ndarray | None:
    """A constant, any used term, log counts of used, misspelled and quoted terms, and the most used terms in a window; None without a hit."""
    chunks = text.lower().split()
    if not any(map(finder.__getitem__, set(chunks))):
        return None
    used, misspelled, quoted, places = 0, 0, 0, []
    inside = quoted_places(chunks)
    for at, chunk in enumerate(chunks):
        hit = finder[chunk]
        if hit:
            around = chunks[max(0, at - WINDOW_WORDS):at]
            if hit[1]:
                misspelled += 1
            elif at in inside or not REPORTING.isdisjoint(around):
                quoted += 1
            else:
                used += 1
                places.append(at)
    dense = max((sum(p <= q < p + WINDOW_WORDS for q in places[i:i + WINDOW_WORDS]) for i, p in enumerate(places)), default=0)
    return np.array([1.0, used > 0, math.log1p(used), math.log1p(misspelled), math.log1p(quoted), math.log1p(dense)])


_NO_HIT = np.array([1.0, 0, 0, 0, 0, 0])


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[0] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return w


def _evidence(hits: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of a term being likelier in toxic texts than elsewhere; 0 if it is not."""
    rate = (hits + clean) / (n_toxic + n_clean)
    p, q = hits / n_toxic, clean / n_clean
    log = lambda k, n, r: k * np.log(np.maximum(r, 1e-12)) + (n - k) * np.log(np.maximum(1 - r, 1e-12))
    return np.where(p > 8 * q, 2 * (log(hits, n_toxic, p) + log(clean, n_clean, q) - log(hits, n_toxic, rate) - log(clean, n_clean, rate)), 0)


def _text_words(text: str) -> set[str]:
    return {word for chunk in set(text.lower().split()) for word in _INNER.findall(chunk)}


def _without_copies(word_sets: list[set[str]]) -> list[set[str]]:
    """One of each group of near-equal word sets, so that words of a text with many copies don't look common."""
    seen, kept = set(), []
    for words in sorted(word_sets, key=len, reverse=True):
        hashes = np.array([zlib.crc32(w.encode()) for w in words] or [0], np.uint64)
        lows = [int((hashes * np.uint64(2 * k + 0x9E3779B1) % np.uint64(1 << 32)).min()) for k in range(12)]
        bands = {(k, lows[k], lows[k + 1]) for k in range(0, 12, 2)}
        if seen.isdisjoint(bands):
            kept.append(words)
        seen |= bands
    return kept


def _lexicon(sample: DataFrame, n_toxic: int, n_clean: int) -> tuple[list[str], list[str]]:
    """Words, and stems with several endings, that set toxic texts apart."""
    def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([list(_text_words(t)) for t in batch["text"].to_pylist()], pa.list_(pa.string()))], ["words"])

    hits, likeliest = Counter(), Counter()
    toxic_sets = [set(words) for (words,) in sample.filter("label = 1").select("text").mapInArrow(word_sets, "words array<string>").collect()]
    different = _without_copies(toxic_sets)
    for words in different:
        hits.update(words)
        hits.update({w[:k] + "*" for w in words for k in STEM_LETTERS if len(w) > k})
    for word in set().union(*different):
        for k in STEM_LETTERS:
            if len(word) > k:
                likeliest[word[:k] + "*"] = max(likeliest[word[:k] + "*"], hits[word])
    n_toxic = len(different)
    least = max(3, n_toxic // 200)
    # A stem counts if it takes many endings, not if one word has it.
    terms = sorted(t for t, n in hits.items() if n >= least and (t[-1] != "*" and len(t) > 2 or 2 * likeliest[t] <= n))
    index = {t: i for i, t in enumerate(terms)}

    def clean_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                words = _text_words(text)
                found = {index.get(w) for w in words} | {index.get(w[:k] + "*") for w in words for k in STEM_LETTERS if len(w) > k}
                found.discard(None)
                counts[list(found)] += 1
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["term", "n"])

    clean = np.zeros(len(terms))
    for term, n in sample.filter("label = 0").select("text").mapInArrow(clean_counts, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        clean[term] = n
    toxic = np.array([hits[t] for t in terms], float)
    strong = _evidence(toxic, clean, n_toxic, n_clean) >= 2 * math.log(len(terms) + 1) + 4 if terms else np.zeros(0, bool)
    chosen = {t: toxic[i] for t, i in index.items() if strong[i]}
    stems: list[str] = []
    for stem in sorted((t[:-1] for t in chosen if t[-1] == "*"), key=len):
        if any(stem.startswith(s) for s in stems):
            continue
        while longer := [t for t in chosen if t[-1] == "*" and len(t) == len(stem) + 2 and t.startswith(stem) and chosen[t] >= 0.9 * chosen[stem + "*"]]:
            stem = longer[0][:-1]  # as long as hardly a text is lost
        if stem not in stems:
            stems.append(stem)
    # Words that a stem covers stay: being longer, they allow more edits, also in their endings.
    return [t for t in chosen if t[-1] != "*"], stems


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn a lexicon and weights from labelled rows of ``docs``.

    ``labels`` has the id and a 0/1 label; rows without either are ignored, and
    an id that repeats counts with its highest label. At most about
    ``train_rows`` rows, chosen by a hash of the id, are used. Without labels of
    both kinds the model scores every text with the share of toxic rows.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna().groupBy("id").agg(F.max("label").alias("label"))
    share = train_rows / max(1, known.count())
    known = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The sample has a bounded number of small rows, so it can go to every executor.
    sample = stored(id_and_text(docs, id_col, text_col).join(F.broadcast(known), "id"))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    model = ToxicityModel()
    if not n_toxic or not n_clean:
        model.weights[0] = 10.0 if n_toxic else -10.0
        return model
    model.words, model.stems = _lexicon(sample, n_toxic, n_clean)

    def near_misses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(model)
        found = {hit[2] for batch in batches for text in batch["text"].to_pylist() for c in set(text.lower().split()) if (hit := finder[c]) and hit[1]}
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], ["word"])

    # Words of one half of the clean texts that only look like terms are harmless; the other half shows how common unknown ones are.
    half = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(2))
    model.harmless = {r.word for r in sample.filter((half == 0) & (F.col("label") == 0)).select("text").mapInArrow(near_misses, "word string").distinct().collect()}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(model)
        for batch in batches:
            x = [f if (f := features(t, finder)) is not None else _NO_HIT for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([v.tolist() for v in x], pa.list_(pa.float64()))], ["label", "x"])

    fitted = sample.filter((half == 1) | (F.col("label") == 1)).select("label", "text").mapInArrow(rows, "label int, x array<double>").toPandas()
    if len(fitted):
        model.weights = _fit_logistic(np.stack(fitted.x), fitted.label.to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; null and empty texts score like texts without a hit."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(model)
        for batch in batches:
            x = [f if (f := features(t or "", finder)) is not None else _NO_HIT for t in batch[text_col].to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(x).reshape(-1, 6) @ model.weights, -30, 30)))
            kept = [batch[i] for i, f in enumerate(batch.schema.names) if f != score_col]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(scores)], [n for n in batch.schema.names if n != score_col] + [score_col])

    kept = docs.drop(score_col)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"`{score_col}` double"])
    return kept.mapInArrow(score, schema)
