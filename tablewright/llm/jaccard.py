"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

MinHash values of a text are cut into bands; texts that agree on a whole band
meet in a bucket, where their full n-gram sets are compared. The number of
bands follows from the similarity and the recall asked for.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.groups import compare_buckets, components, id_and_text, linked_rows, spread_buckets, stored
from tablewright.llm.shingles import gram_hashes, mix, text_chunks, word_hashes

# Rows of a bucket that one task compares with each other at a time.
BLOCK_ROWS = 512


def bands_for(similarity: float, recall: float, hashes: int = 64) -> tuple[int, int]:
    """The number of bands and of MinHash values in each.

    A pair of the given similarity shares a band with a probability of at least
    ``recall``. Of the shapes that need at most ``hashes`` values the one with
    the longest bands wins, as it brings the fewest unlike texts together.
    """
    if similarity >= 1:
        return 1, hashes
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows > hashes:  # longer bands need more values still
            break
        best = (bands, rows)
    return best


def _sketches(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per row of (id, text): a digest of its n-gram set, the set as sorted 32-bit hashes, and a hash per band."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            for row, data, offsets in text_chunks(texts):
                grams, starts = gram_hashes(*word_hashes(data, offsets), size)
                count = len(offsets) - 1
                keys = np.zeros((count, bands), np.uint64)
                some = np.flatnonzero(np.diff(starts))
                if len(some):
                    for k, factor in enumerate(factors):
                        low = np.minimum.reduceat((grams * factor) >> np.uint64(24), starts[some])
                        keys[some, k // rows] = mix(keys[some, k // rows] + low + np.uint64(k))
                digests, sets = [], []
                for i in range(count):
                    own = grams[starts[i]:starts[i + 1]]
                    if len(own):
                        own = np.unique(own)
                        digests.append(hashlib.md5(own.tobytes()).digest())
                    else:  # no words: only an equal text is a copy
                        digests.append(hashlib.md5(b"text" + data[offsets[i]:offsets[i + 1]].tobytes()).digest())
                    sets.append(np.unique((own >> np.uint64(32)).astype(np.uint32)).tobytes())
                keys = pa.ListArray.from_arrays(np.arange(0, count * bands + 1, bands, dtype=np.int32), keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, count), batch["mark"].slice(row, count), pa.array(digests, pa.binary()), pa.array(sets, pa.binary()), keys],
                    ["id", "mark", "class", "grams", "bands"])

    id_type = docs.schema["id"].dataType.simpleString()
    return (docs.withColumn("mark", F.xxhash64("text"))
            .mapInArrow(sketch, f"id {id_type}, mark long, class binary, grams binary, bands array<long>"))


def _shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """The number of n-grams that each pair of sets has in common."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column = np.cumsum(common) - 1
    keep = common[gram]
    owners, column = owners[keep], column[gram[keep]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 8192
    for first in range(0, int(common.sum()), width):
        lo, hi = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owners[lo:hi], column[lo:hi] - first] = 1
        shared += part @ part.T
    return shared


def _verifier(similarity: float):
    """Compares the full sets of one bucket: per class its links there and the first class it is connected to."""
    def verify(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint32) for x in group["grams"].to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float32)
        if len(sets) == 2:
            shared = np.full((2, 2), len(np.intersect1d(*sets, assume_unique=True)), np.float32)
        else:
            shared = _shared_grams(sets)
        linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        np.fill_diagonal(linked, False)
        if group["left"][0] != group["right"][0]:
            own = group["own"].to_numpy()
            linked &= own[:, None] != own[None, :]
        roots = linked_rows(linked)
        # A pair that meets in several buckets counts in the first of them.
        one, two = np.nonzero(linked)
        bands = np.stack(group["bands"].to_numpy(zero_copy_only=False))
        here = group["band"].to_numpy()[0]
        counted = one[np.argmax(bands[one] == bands[two], axis=1) == here] if len(one) else one
        links = np.bincount(counted, minlength=len(sets))
        some = np.flatnonzero(linked.any(1))
        classes = group["class"]
        return pa.table({"a": classes.take(some), "b": classes.take(roots[some]), "n_links": links[some].astype(np.int64)})

    return verify


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Group texts whose sets of ``size``-word n-grams have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: the id; ``class_id``, the smallest id whose
    text has the same n-gram set; ``n_links``, the number of other classes
    that are directly similar; ``group_id``, the smallest id reachable by
    links; ``kept``, true for one row of each group; and ``mark``, the xxhash64
    of the text (null: empty), which with the id names the row.

    Texts of fewer than ``size`` words have one n-gram of all words. Texts
    without words, null included, are copies only of equal texts. Rows that
    repeat an id and text are copies of each other; one of them is kept. A null
    id sorts after all others. Sets are compared as 32-bit hashes, which shifts
    a similarity by less than the set's size / 2^32. A pair at exactly the given
    similarity is found with probability ``recall``, closer ones more surely.
    Texts go through no shuffle; copies are reduced to one set before any
    comparison, and large buckets are split over tasks. A group of m different
    texts costs about m^2 comparisons, as its links are counted exactly.
    """
    bands, rows = bands_for(similarity, recall)
    sketches = stored(_sketches(id_and_text(docs, id_col, text_col), size, bands, rows)
                      .withColumn("row", F.monotonically_increasing_id()))
    classes = sketches.groupBy("class").agg(F.min("row").alias("row"))
    members = (sketches.filter(F.length("grams") > 0).join(classes.select("row"), "row", "left_semi")
               .select("row", F.posexplode("bands").alias("band", "key"))
               .select("row", "band", F.xxhash64("band", "key").alias("bucket")))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    met = stored(members.join(sizes, "bucket"))
    candidates = met.groupBy("row").agg(F.collect_list(F.struct("bucket", "band", "n")).alias("met"))
    payload = (sketches.select("row", "class", "grams", "bands").join(candidates, "row")
               .withColumn("met", F.explode("met")).select("class", "grams", "bands", "met.*"))
    found = stored(compare_buckets(spread_buckets(payload, F.col("class"), BLOCK_ROWS), _verifier(similarity), "a binary, b binary, n_links long"))

    links = found.groupBy(F.col("a").alias("class")).agg(F.sum("n_links").alias("n_links"))
    roots = components(found.select("a", "b")).withColumnRenamed("node", "class")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row"))
    by_class = (sketches.groupBy("class").agg(first.alias("first"))
                .join(links, "class", "left").join(roots, "class", "left")
                .withColumn("root", F.coalesce("root", "class")))
    by_class = by_class.join(by_class.groupBy("root").agg(F.min("first").alias("group")), "root")
    return (sketches.select("id", "mark", "row", "class").join(by_class, "class")
            .select(F.col("id").alias(id_col), F.col("first.id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.col("group.id").alias("group_id"), (F.col("row") == F.col("group.row")).alias("kept"), "mark"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one row of each group of :func:`near_duplicates`, with all its columns."""
    kept = near_duplicates(docs, id_col, text_col, **options).filter("kept").select(F.col(id_col).alias("kept_id"), F.col("mark").alias("kept_mark"))
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), F.xxhash64(F.coalesce(docs[text_col], F.lit(""))).alias("mark"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("mark") == F.col("kept_mark"))
    return rows.join(kept, same).dropDuplicates(["id", "mark"]).select("row.*")
