"""Removing passages that also stand somewhere else, in the same or another document.

A passage counts from a given number of words on; a window is that many words in
a row. Each window is filed under one short run of its words, the one with the
smallest hash, so equal windows always meet under the same run, and neighbouring
windows mostly share one. Each run that occurs more than once gets a suffix
automaton of all passages filed there: the reference that these passages are then
streamed through. Where the match of a passage is at least one window long and
occurs twice, its words go.

An automaton thus holds one shard of a reference that would be too large to send
to every task: the corpus itself. A run that very many places share would make
its automaton too large. There, windows are counted, and every task gets the most
frequent ones to find them in its own texts, so that a passage which stands in
very many documents never has to meet in one place. Windows beyond that table are
rare; they alone are brought together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.groups import id_and_text, stored
from tablewright.llm.membership import HashFilter
from tablewright.llm.shingles import gram_hashes, mix

CHUNK_CHARS = 4_000_000
MOST_PASSAGES = 2000  # in one automaton
MOST_KNOWN = 1 << 20  # repeated windows that every task holds (16 MB)


class SuffixAutomaton:
    """All runs of words of some passages, and how often each occurs."""

    def __init__(self, passages: Counter[tuple]):
        self.next: list[dict] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]
        for words, times in passages.items():
            last = 0
            for word in words:
                last = self._extend(last, word)
                self.count[last] += times
        # Every occurrence of a run is one of all its endings.
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def _new(self, length: int, link: int, moves: dict) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.length) - 1

    def _split(self, at: int, word, target: int) -> int:
        """The state for ``word`` after ``at``, taken apart from longer runs that share ``target``."""
        if self.length[target] == self.length[at] + 1:
            return target
        own = self._new(self.length[at] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = own
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = own
            at = self.link[at]
        return own

    def _extend(self, last: int, word) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word, self.next[last][word])
        return state

    def repeats(self, words: tuple, size: int) -> Iterator[tuple[int, int]]:
        """Spans of a known passage whose every run of ``size`` words occurs at least twice."""
        state, start = 0, None
        for end, word in enumerate(words, 1):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size and state:
                state = self.link[state]
            if end >= size and self.count[state] > 1:
                start = end - size if start is None else start
            elif start is not None:
                yield start, end - 1
                start = None
        if start is not None:
            yield start, len(words)


class FrequentWindows:
    """A broadcast table of the most frequent windows of ``counts`` (``one`` and ``two``, their hashes, and ``n``).

    It holds all that occur ``least`` times or more, a power of two chosen so that
    they are at most ``most``.
    """

    def __init__(self, counts: DataFrame, most: int):
        tally = Counter(dict(counts.groupBy(F.length(F.bin("n"))).count().collect()))
        bits, held = 63, 0
        while bits > 1 and held + tally[bits] <= most:
            held += tally[bits]
            bits -= 1
        self.least = 1 << bits
        found = counts.filter(F.col("n") >= self.least).select("one", "two").toArrow()
        one, two = found["one"].to_numpy(), found["two"].to_numpy()
        order = np.argsort(one)
        self.table = counts.sparkSession.sparkContext.broadcast((one[order], two[order]))
        self.same = int(np.unique(one, return_counts=True)[1].max(initial=0))  # windows with the same first hash

    def has(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        ones, twos = self.table.value
        at, found = np.searchsorted(ones, one), np.zeros(len(one), bool)
        for step in range(self.same):
            near = np.minimum(at + step, len(ones) - 1)
            found |= (ones[near] == one) & (twos[near] == two)
        return found


class _Chunk:
    """Some documents' words, and their windows gathered into passages that are filed under the same run."""

    def __init__(self, ids: list, texts: list[list[bytes]], size: int):
        kept = [i for i, words in enumerate(texts) if len(words) >= size]
        self.ids, self.texts = [ids[i] for i in kept], [texts[i] for i in kept]
        rows = np.cumsum([0, *map(len, self.texts)])
        coded = pa.array([w for words in self.texts for w in words], pa.large_binary()).dictionary_encode()
        hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        self.words = mix(hashes)[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
        run = (size + 2) // 3
        runs, run_rows = gram_hashes(self.words, rows, run)
        width = size - run + 1  # runs in a window
        # The upper half of the hash decides; of equal ones the first run of the window.
        low = (runs >> np.uint64(32) << np.uint64(32)) | np.arange(len(runs), dtype=np.uint64)
        lowest, reach = low, 1
        while reach < width:
            step = min(reach, width - reach)
            lowest = np.minimum(lowest[:-step], lowest[step:]) if step < len(lowest) else lowest[:0]
            reach += step
        # Windows begin at all runs of a document but its last ones.
        doc = np.repeat(np.arange(len(self.texts)), np.diff(run_rows))
        begins = np.flatnonzero(doc[:len(lowest)] == doc[width - 1:]) if len(lowest) else np.zeros(0, np.int64)
        chosen = (lowest[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.ones(len(begins), bool)
        first[1:] = chosen[1:] != chosen[:-1]
        at = np.flatnonzero(first)
        self.run = runs[chosen[at]]
        self.doc = doc[begins[at]]
        self.start = begins[at] - run_rows[self.doc]
        self.windows = np.diff(np.append(at, len(begins)))
        self.offset = rows


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[_Chunk]:
    for batch in batches:
        ids, texts, chars = [], [], 0
        for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
            data = text.as_py().encode()
            ids.append(doc)
            texts.append(data.split())
            chars += len(data)
            if chars > CHUNK_CHARS:
                yield _Chunk(ids, texts, size)
                ids, texts, chars = [], [], 0
        if ids:
            yield _Chunk(ids, texts, size)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(batch["run"].to_numpy().tolist(), batch["id"].to_pylist(), batch["start"].to_numpy().tolist(), batch["words"].to_numpy(zero_copy_only=False).tolist())


def repeated_spans(docs: DataFrame, size: int = 35, most_passages: int = MOST_PASSAGES, id_col: str = "doc_id", text_col: str = "text",
                   most_known: int = MOST_KNOWN) -> DataFrame:
    """Spans of words (``id``, ``first``, ``after``) whose every window of ``size`` words also starts somewhere else.

    Words are what stands between blanks and line breaks. Spans of a document may
    overlap. Texts with fewer words, null and empty ones have none. A row that
    occurs twice repeats itself.
    """
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, size):
            runs, n = np.unique(chunk.run, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n)], ["hash", "n"])

    runs = stored(rows.mapInArrow(count_runs, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1"))
    # Crowded runs are few, so their bitmap can be sparse and hardly lets others through.
    shared, crowded = HashFilter(runs), HashFilter(runs, F.col("n") > most_passages, bits_per_member=512)

    def file_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, size):
            at = np.flatnonzero(shared.has(chunk.run) & ~crowded.has(chunk.run))
            places = list(zip(chunk.doc[at].tolist(), chunk.start[at].tolist(), (chunk.start + chunk.windows)[at].tolist()))
            for i in range(0, len(at), 20_000):
                part = places[i:i + 20_000]
                yield pa.RecordBatch.from_arrays([
                    pa.array(chunk.run[at[i:i + 20_000]].view(np.int64)), pa.array([chunk.ids[d] for d, _, _ in part], id_arrow(id_type)),
                    pa.array([start for _, start, _ in part], pa.int64()),
                    pa.array([b" ".join(chunk.texts[d][start:end + size - 1]) for d, start, end in part], pa.binary())], ["run", "id", "start", "words"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []

        def written() -> pa.RecordBatch:
            columns = list(zip(*found)) or [(), (), ()]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (id_arrow(id_type), pa.int64(), pa.int64()))], ["id", "first", "after"])

        for _, group in groupby((row for batch in batches for row in _rows(batch)), key=itemgetter(0)):
            passages = [(doc, start, words) for _, doc, start, words in group]
            if len(passages) == 1:
                continue
            texts = Counter(words for _, _, words in passages)
            if len(texts) == 1:
                spans = {passages[0][2]: [(0, passages[0][2].count(b" ") + 1)]}
            else:
                split = {words: tuple(words.split(b" ")) for words in texts}
                automaton = SuffixAutomaton(Counter({split[words]: n for words, n in texts.items()}))
                spans = {words: list(automaton.repeats(split[words], size)) for words in texts}
            found += [(doc, start + first, start + after) for doc, start, words in passages for first, after in spans[words]]
            if len(found) > 20_000:
                yield written()
        yield written()

    spans = f"id {id_type.simpleString()}, first long, after long"
    filed = rows.mapInArrow(file_passages, f"run long, id {id_type.simpleString()}, start long, words binary")
    matched = filed.repartition("run").sortWithinPartitions("run").mapInArrow(match, spans)
    if runs.filter(F.col("n") > most_passages).isEmpty():
        return matched

    weights = mix(np.arange(1, 2 * size + 1, dtype=np.uint64)).reshape(2, size) | np.uint64(1)

    def crowded_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in _chunks(batches, size):
            at = np.flatnonzero(shared.has(chunk.run) & crowded.has(chunk.run))
            for i in range(0, len(at), 2000):
                part = at[i:i + 2000]
                n = chunk.windows[part]
                doc = np.repeat(chunk.doc[part], n)
                start = np.arange(len(doc)) + np.repeat(chunk.start[part] - np.cumsum(n) + n, n)
                words = chunk.words[(chunk.offset[doc] + start)[:, None] + np.arange(size)]
                one, two = (mix((words * w).sum(1, dtype=np.uint64)).view(np.int64) for w in weights)
                yield chunk.ids, doc, start, one, two

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, one, two in crowded_windows(batches):
            order = np.lexsort((two, one))
            one, two = one[order], two[order]
            new = np.ones(len(order), bool)
            new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
            first = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays([pa.array(one[first]), pa.array(two[first]), pa.array(np.diff(first, append=len(order)))], ["one", "two", "n"])

    twice = stored(rows.mapInArrow(count_windows, "one long, two long, n long").groupBy("one", "two").agg(F.sum("n").alias("n")).filter("n > 1"))
    frequent = FrequentWindows(twice, most_known)

    def find_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, doc, start, one, two in crowded_windows(batches):
            at = np.flatnonzero(frequent.has(one, two))
            doc, start = doc[at], start[at]
            new = np.ones(len(at) + 1, bool)  # where a window doesn't follow the one before
            new[1:-1] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
            first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
            yield pa.RecordBatch.from_arrays([pa.array([ids[d] for d in doc[first].tolist()], id_arrow(id_type)), pa.array(start[first]), pa.array(start[last] + size)],
                                             ["id", "first", "after"])

    matched = matched.unionByName(rows.mapInArrow(find_frequent, spans))
    if frequent.least == 2:
        return matched

    rare = HashFilter(twice.filter(F.col("n") < frequent.least).withColumnRenamed("one", "hash"))

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, doc, start, one, two in crowded_windows(batches):
            at = np.flatnonzero(rare.has(one.view(np.uint64)) & ~frequent.has(one, two))
            yield pa.RecordBatch.from_arrays([pa.array(one[at]), pa.array(two[at]), pa.array([ids[d] for d in doc[at].tolist()], id_arrow(id_type)), pa.array(start[at])],
                                             ["one", "two", "id", "first"])

    windows = rows.mapInArrow(list_rare, f"one long, two long, id {id_type.simpleString()}, first long")
    again = windows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("one", "two"))).filter("n > 1")
    return matched.unionByName(again.select("id", "first", (F.col("first") + size).alias("after")))


def id_arrow(id_type) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(id_type)


def remove_repeats(docs: DataFrame, size: int = 35, most_passages: int = MOST_PASSAGES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the passages of ``size`` words or more that also stand elsewhere; all their copies go.

    Returns the id, ``n_words``, ``n_removed`` and ``kept``, the other words joined
    by one space. Null and empty texts have no words. See :func:`repeated_spans`.
    """
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    spans = (repeated_spans(docs, size, most_passages, id_col, text_col).groupBy(F.col("id").alias("_id"))
             .agg(F.collect_set(F.struct("first", "after")).alias("spans")))  # at most one for each word of a text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
                words = text.as_py().encode().split()
                total.append(len(words))
                if spans:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, [s["first"] for s in spans], 1)
                    np.add.at(depth, [s["after"] for s in spans], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             [id_col, "n_words", "n_removed", "kept"])

    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("_id")), "left").select("id", "text", "spans")
    return joined.mapInArrow(cut, f"`{id_col}` {id_type}, n_words long, n_removed long, kept string")
