"""Phrases whose words occur together far more often than apart, per language.

Counts come from sorted streams, as when a language model is estimated on disk.
Every word of the text writes the phrase of up to four words that begins there.
Sorted by their words, phrases with a common beginning lie next to each other, so
one pass over the stream counts the phrases of all lengths. The counts are then
merged, in the order of phrases' first parts and in that of their last parts, with
those of the parts and of phrases one word longer.

A phrase can't be more frequent than the words and pairs of words in it. Words
and pairs below the least count are therefore found first, by their hashes
alone, and phrases stop in front of them. This leaves out no frequent phrase and
keeps the stream smaller than the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.groups import stored
from tablewright.llm.membership import HashFilter
from tablewright.llm.shingles import mix

LONGEST = 4
CHUNK_CHARS = 4_000_000
_SHORT = np.uint64((1 << 40) - 1)  # hashes are sent with so many bits
_ENDS = b".,;:!?\n\x0b\x0c\r"
# One byte for each sign that ends a piece, one for blanks, and lower-case letters.
_PLAIN = bytes.maketrans(_ENDS + b"\t" + bytes(range(65, 91)), b"." * len(_ENDS) + b" " + bytes(range(97, 123)))


class _Words:
    """The words of one language in a chunk of texts: ids in order, with 0 between pieces, and each id's word."""

    def __init__(self, lang: str, texts: list[str]):
        data = b".".join([t.encode() for t in texts]).translate(_PLAIN).replace(b".", b" . ")
        coded = pa.array([b".", *data.split()], pa.large_binary()).dictionary_encode()  # the sign that ends pieces gets id 0
        self.lang, self.words = lang, coded.dictionary
        self.ids = np.append(coded.indices.to_numpy().astype(np.int64), np.zeros(LONGEST, np.int64))
        spread = pd.util.hash_array(np.array([lang], object), categorize=False)[0]
        self.hashes = mix(pd.util.hash_array(self.words.to_numpy(zero_copy_only=False), categorize=False) ^ spread)[self.ids]
        self.present = self.ids != 0

    def pairs(self, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a common word is followed by another one in its piece, and the hash of each such pair."""
        both = np.append(common[:-1] & common[1:], False)
        at = np.flatnonzero(both)
        return at, mix(self.hashes[at] * np.uint64(3) + self.hashes[at + 1])


def _chunks(batch: pa.RecordBatch) -> Iterator[_Words]:
    """The words of a batch by language, about ``CHUNK_CHARS`` characters at a time."""
    langs = batch["lang"].dictionary_encode()
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        texts, size = [], 0
        for text in batch["text"].filter(pc.equal(langs.indices, code)):
            texts.append(text.as_py())
            size += len(texts[-1])
            if size > CHUNK_CHARS:
                yield _Words(lang, texts)
                texts, size = [], 0
        if texts:
            yield _Words(lang, texts)


def _frequent(docs: DataFrame, least: int, words: HashFilter | None = None) -> HashFilter:
    """Words, or pairs of common ``words``, that occur ``least`` times or more in a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch):
                found = chunk.hashes[chunk.present] if words is None else chunk.pairs(chunk.present & words.has(chunk.hashes))[1]
                hashes, n = np.unique(found & _SHORT, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    counts = docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return HashFilter(stored(counts.filter(F.col("n") >= least).select("hash")))


def _phrases(chunk: _Words, words: HashFilter, pairs: HashFilter) -> tuple[pa.Array, np.ndarray]:
    """The phrases that begin at common words, each word followed by a space, and their counts; the empty phrase counts all other words."""
    common = chunk.present & words.has(chunk.hashes)
    at, hashes = chunk.pairs(common)
    goes_on = np.zeros(len(common) + LONGEST, bool)
    goes_on[at[pairs.has(hashes)]] = True
    begins = np.flatnonzero(common)
    size = len(chunk.words)
    # Two words each make one number; equal pairs of numbers are then counted.
    columns, open_ = [chunk.ids[begins]], np.ones(len(begins), bool)
    for i in range(1, LONGEST):
        open_ &= goes_on[begins + i - 1]
        columns.append(np.where(open_, chunk.ids[np.minimum(begins + i, len(chunk.ids) - 1)], 0))
    first, first_at = np.unique(columns[0] * size + columns[1], return_inverse=True)
    last, last_at = np.unique(columns[2] * size + columns[3], return_inverse=True)
    found, n = np.unique(first_at * max(len(last), 1) + last_at, return_counts=True)
    spaced = pa.array([b"", *[word + b" " for word in chunk.words[1:].to_numpy(zero_copy_only=False).tolist()]], pa.large_binary())
    a, b = first[found // max(len(last), 1)], last[found % max(len(last), 1)]
    texts = pc.binary_join_element_wise(*[spaced.take(pa.array(x)) for x in (a // size, a % size, b // size, b % size)], pa.scalar(b"", pa.large_binary()))
    rest = int(chunk.present.sum()) - len(begins)
    return pa.concat_arrays([texts, pa.array([b""], pa.large_binary())]), np.append(n, rest)


def _count_beginnings(least: int):
    """Counts of all beginnings of the sorted phrases; those at the edges of a batch may be parts of a count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            phrases, n = batch["phrase"], batch["n"].to_numpy()
            split = pc.split_pattern(phrases, " ")
            offsets = split.offsets.to_numpy()
            lengths = np.diff(offsets) - 1
            codes = split.flatten().dictionary_encode().indices.to_numpy()
            new = np.ones(len(n), bool)
            langs = batch["lang"].dictionary_encode().indices.to_numpy()
            new[1:] = langs[1:] != langs[:-1]
            out: list[tuple] = []
            for k in range(LONGEST + 1):
                if k:
                    word = np.where(lengths >= k, codes[np.minimum(offsets[:-1] - offsets[0] + k - 1, len(codes) - 1)], -1)
                    new[1:] |= word[1:] != word[:-1]
                starts = np.flatnonzero(new)
                sums = np.add.reduceat(n, starts)
                keep = (sums >= least) if k else np.ones(len(starts), bool)
                keep[[0, -1]] = True
                keep &= lengths[starts] >= k
                out += [(batch["lang"][i].as_py(), " ".join(phrases[i].as_py().split(" ")[:k]), s)
                        for i, s in zip(starts[keep].tolist(), sums[keep].tolist())]
            columns = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["lang", "phrase", "n"])

    return run


def count_phrases(docs: DataFrame, least: int = 30, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Exact counts of all phrases of one to four words that occur ``least`` times or more in a language.

    Returns ``lang``, ``phrase`` (words joined by spaces) and ``n``; the empty
    phrase has the number of all words. Phrases don't cross ``.,;:!?`` and line
    breaks; A to Z count as lower case. A null language is ``und``, and null or
    empty texts have no words. Repeated rows count each time.
    """
    rows = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text")).filter("text <> ''")
    words = _frequent(rows, least)
    pairs = _frequent(rows, least, words)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch):
                texts, n = _phrases(chunk, words, pairs)
                yield pa.RecordBatch.from_arrays([pa.array([chunk.lang] * len(n)), texts.cast(pa.large_string()).cast(pa.string()), pa.array(n)], ["lang", "phrase", "n"])

    # Finding the ranges runs the stream twice, which costs less than storing it.
    ordered = (rows.mapInArrow(write, "lang string, phrase string, n long")
               .repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase"))
    counts = ordered.mapInArrow(_count_beginnings(least), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counts.filter((F.col("n") >= least) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, covered: int = 80, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words per language that hold together best.

    A phrase's ``score`` is how often it occurs (``a``) in two millionths of its two
    parts' counts together (``l`` and ``r``), cut where that is lowest. Phrases
    that ``covered`` percent of the time are part of one longer phrase are left out.
    Ties go to the more frequent phrase, then to the first in byte order. ``n`` is
    the number of all words of the language. For the rest see :func:`count_phrases`.
    """
    counts = count_phrases(docs, least, lang_col, text_col)
    words = F.split("phrase", " ")
    phrases = counts.filter(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    def part(start, length) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = (phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("last")))
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    lasts = counts.select("lang", F.col("phrase").alias("last"), F.col("n").alias("r")).hint("merge")
    # Decimals, as the products can pass 64 bits.
    score = F.expr("cast((2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r) as long)")
    scored = (cuts.join(firsts, ["lang", "first"]).join(lasts, ["lang", "last"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # A phrase two words longer is never more frequent than one of those between.
    longer = (phrases.filter(F.size("words") > 2)
              .select("lang", F.explode(F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words")))).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(longer.hint("merge"), ["lang", "phrase"], "left")
            .filter(F.expr(f"longer IS NULL OR 100 * cast(longer as decimal(20,0)) < {covered} * cast(a as decimal(20,0))")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.filter("phrase = ''").select("lang", "n")
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
