"""Grouping spelling variants: rare words that are one edit away from a far more frequent one.

One edit leaves at least one half of a word as it is. Words are therefore brought
together by each of their halves, and every such shard of the vocabulary gets an
FM-index: its words, each closed by a delimiter, with all their endings in sorted
order. A search starts from the half that must match, as a range of that order,
and goes on through the other half, where each place may hold the one edit. Two
shards per word, one of them with words written backwards, cover both directions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.groups import batches_by, id_and_text, stored

SHORTEST = 7
SHARD_WORDS = 20_000
_FLUSH_WORDS = 500_000


class WordIndex:
    """An FM-index of distinct words, given in sorted order, for searches that start at their ends."""

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(points, return_inverse=True)
        size = len(points) + len(words)
        closes = np.cumsum(lengths + 1) - 1  # each word's delimiter
        text = np.zeros(size, np.int64)
        inside = np.ones(size, bool)
        inside[closes] = False
        text[inside] = codes + 1
        # Sort the endings by ever longer beginnings; delimiters differ by their word's place.
        rank = np.where(inside, text + len(words), 0)
        rank[closes] = np.arange(len(words))
        reach, longest = 1, int(lengths.max(initial=0)) + 1
        last = np.repeat(closes, lengths + 1)
        while reach < longest:
            following = np.minimum(np.arange(size) + reach, last)
            pairs = rank * (size + len(self.letters) + 2) + np.where(following > np.arange(size), rank[following] + 1, 0)
            rank = np.unique(pairs, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank, kind="stable")
        before = text[order - 1]  # a word's first letter follows the delimiter of the word before it
        # For each place and letter, how many of the places before it follow that letter; the last column is for unknown letters.
        self.seen = np.zeros((size + 1, len(self.letters) + 2), np.int32)
        self.seen[np.arange(size) + 1, before] = 1
        np.cumsum(self.seen, axis=0, out=self.seen)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.letters) + 2))[:-1]]).astype(np.int32)
        self.size = len(words)

    def _step(self, ranges: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Ranges (pattern, from, to) after one more letter each; the empty ones are dropped."""
        out = np.stack([ranges[:, 0], self.starts[letters] + self.seen[ranges[:, 1], letters], self.starts[letters] + self.seen[ranges[:, 2], letters]], 1)
        return out[out[:, 1] < out[:, 2]]

    def one_edit(self, patterns: list[str], exact: np.ndarray) -> np.ndarray:
        """Pairs (pattern, word) of places in their lists that differ by one edit before the last ``exact`` letters."""
        lengths = np.fromiter(map(len, patterns), np.int64, len(patterns))
        letters = np.zeros((len(patterns), int(lengths.max(initial=0)) + 1), np.int64)
        points = np.frombuffer("".join(patterns).encode("utf-32-le"), np.uint32)
        codes = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        codes = np.where(self.letters[codes] == points, codes, len(self.letters)) + 1
        row = np.repeat(np.arange(len(patterns)), lengths)
        letters[row, np.repeat(np.cumsum(lengths), lengths) - 1 - np.arange(len(points))] = codes  # from the end
        count = len(patterns)
        same = np.stack([np.arange(count), np.zeros(count, np.int64), np.full(count, self.size)], 1)
        edited, found = np.zeros((0, 3), np.int64), []
        for done in range(letters.shape[1] + 1):
            more = [edited]
            free = same[exact[same[:, 0]] <= done]
            late = []
            if len(free):
                low, high = self.starts + self.seen[free[:, 1]], self.starts + self.seen[free[:, 2]]
                at, letter = np.nonzero(low[:, 1:] < high[:, 1:])
                letter += 1
                branches = np.stack([free[at, 0], low[at, letter], high[at, letter]], 1)
                more.append(branches)  # a letter too many in the word
                open_ = lengths[branches[:, 0]] > done
                wanted = letters[branches[:, 0], min(done, letters.shape[1] - 1)]
                late = [branches[open_ & (wanted != letter)], free[lengths[free[:, 0]] > done]]  # another letter, or one too few
            edited = np.concatenate(more)
            whole = lengths[edited[:, 0]] == done
            ends = edited[whole]
            first, after = self.seen[ends[:, 1], 0], self.seen[ends[:, 2], 0]
            hit = first < after  # words are distinct, so there is one
            found.append(np.stack([ends[hit, 0], first[hit]], 1))
            if done == letters.shape[1]:
                break
            edited, same = edited[~whole], same[lengths[same[:, 0]] > done]
            edited = np.concatenate([self._step(edited, letters[edited[:, 0], done]), *late])
            same = self._step(same, letters[same[:, 0], done])
        return np.unique(np.concatenate(found), axis=0)


def count_words(docs: DataFrame, shortest: int = SHORTEST, text_col: str = "text") -> DataFrame:
    """All words (``word``, ``n``) of at least ``shortest`` letters: longest runs of ASCII letters and U+00C0 to U+00FF, A to Z in lower case.

    Null and empty texts have none; repeated rows count each time.
    """
    pattern = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()

        def written() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])
            words.clear()
            return batch

        for batch in batches:
            for text in batch["text"]:
                words.update(pattern.findall(text.as_py().encode().lower().decode()))  # bytes change ASCII letters only
                if len(words) > _FLUSH_WORDS:
                    yield written()
        yield written()

    rows = docs.select(docs[text_col].alias("text")).filter("text <> ''")
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(words: DataFrame, shortest: int) -> DataFrame:
    """Each word under every half that a word one edit away may share with it; ``asks`` marks the word's own halves."""
    size = F.length("word")
    partners = F.filter(F.array(size - 1, size, size + 1), lambda n: n >= shortest)

    def entries(backwards: bool, length) -> F.Column:
        lengths = F.array_distinct(F.transform(partners, length))
        part = (lambda n: F.right("word", n)) if backwards else (lambda n: F.left("word", n))
        return F.transform(lengths, lambda n: F.struct(F.lit(backwards).alias("ending"), part(n).alias("half"), (n == length(size)).alias("asks")))

    first = lambda n: F.floor(n / 2).cast("int")
    last = lambda n: (n - F.floor(n / 2)).cast("int")
    return words.select("word", "n", F.inline(F.concat(entries(False, first), entries(True, last))))


def near_words(words: DataFrame, shortest: int = SHORTEST, shard_words: int = SHARD_WORDS) -> DataFrame:
    """For each of some distinct ``words`` with counts ``n``: how many others are one edit away (``n_near``) and the most frequent (``best``: -n, word).

    Words without any are left out. Of equally frequent ones the first in code-point order is the best.
    """
    entries = _halves(words, shortest)
    shards = max(1, 4 * words.count() // shard_words)
    bucket = F.pmod(F.xxhash64("ending", "half"), F.lit(shards))
    # A half that very many words share is cut into blocks; its words search in each of them.
    crowded = entries.groupBy("ending", "half").count().filter(F.col("count") > 2 * shard_words)
    crowded = stored(crowded.select("ending", "half", F.ceil(F.col("count") / shard_words).cast("int").alias("blocks")))
    if crowded.isEmpty():
        entries = entries.select(bucket.alias("bucket"), F.lit(0).alias("block"), "ending", "word", "n", "asks", F.lit(True).alias("listed"))
    else:
        own = F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))).cast("int")
        blocks = F.when(F.col("asks"), F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).otherwise(F.array(own))
        entries = (entries.join(crowded, ["ending", "half"], "left").select("*", own.alias("own"), F.explode(blocks).alias("at"))
                   .select(F.when(F.col("blocks").isNull(), bucket).otherwise(F.xxhash64("ending", "half")).alias("bucket"), F.col("at").alias("block"),
                           "ending", "word", "n", "asks", (F.col("own") == F.col("at")).alias("listed")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in batches_by(["bucket", "block"], batches):
            for ending in (False, True):
                rows = [r for r in zip(*[shard[c].to_numpy().tolist() for c in ("ending", "word", "n", "asks", "listed")]) if r[0] == ending]
                # Searches run from the end of a word, so words that share their first half are written backwards.
                turn = (lambda w: w) if ending else (lambda w: w[::-1])
                held = {turn(word): n for _, word, n, _, listed in rows if listed}
                asked = sorted({turn(word) for _, word, _, asks, _ in rows if asks})
                if not held or not asked:
                    continue
                listed = sorted(held)
                index = WordIndex(listed)
                near: dict[str, tuple[int, tuple[int, str]]] = {}
                for i in range(0, len(asked), 5000):
                    part = asked[i:i + 5000]
                    exact = np.array([len(w) - len(w) // 2 if ending else len(w) // 2 for w in part], np.int64)
                    for pattern, place in index.one_edit(part, exact).tolist():
                        word, other = part[pattern], listed[place]
                        if ending and other.startswith(word[:len(word) // 2]):
                            continue  # found by the first half, too
                        count, best = near.get(word, (0, (1, "")))
                        near[word] = (count + 1, min(best, (-held[other], turn(other))))
                yield pa.RecordBatch.from_arrays([
                    pa.array([turn(w) for w in near], pa.string()), pa.array([c for c, _ in near.values()], pa.int64()),
                    pa.array([b[0] for _, b in near.values()], pa.int64()), pa.array([b[1] for _, b in near.values()], pa.string())],
                    ["word", "n_near", "minus_n", "other"])

    found = (entries.repartition("bucket", "block").sortWithinPartitions("bucket", "block")
             .mapInArrow(search, "word string, n_near long, minus_n long, other string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "other")).alias("best"))


def group_spellings(words: DataFrame, times: int = 10, shortest: int = SHORTEST, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The usual form of each word: its most frequent neighbour by one edit, if that is ``times`` as frequent.

    ``words`` has distinct words of at least ``shortest`` letters (``word``) and
    their counts (``n``). Returns ``word``, ``form`` (null if there is none),
    ``root`` (the last word when forms are followed, else the word itself), ``n``,
    ``n_near`` (words one edit away) and ``form_n``.
    """
    words = stored(words.select("word", "n"))
    near = near_words(words, shortest, shard_words)
    takes = F.expr(f"-best.minus_n >= {times} * n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(takes, F.col("best.other")).alias("form"), F.when(takes, -F.col("best.minus_n")).alias("form_n")))
    # Each round doubles the steps taken; counts grow at every step, so chains are short and have no loops.
    roots = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("top"))
        joined = stored(roots.join(above, "root", "left").select("word", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")))
        roots = joined.select("word", "root")
        if joined.filter("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
