"""A uniform shuffle of all rows into shards of exact sizes.

How many rows go from each partition to each block of a shard follows a matrix
with the exact row and column sums that a random permutation would have. Each
partition draws its own line of the matrix and deals its rows out by it, rows
are exchanged, and each block puts its rows in random order. No step needs to
see more than one partition or block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 200_000  # rows that one block of a shard holds at most
MOST_PLACES = 10 ** 9  # numpy draws from fewer only


def block_sizes(rows: int, shards: int, block_rows: int = BLOCK_ROWS) -> list[tuple[int, int, int]]:
    """(shard, first slot, rows) of each block; shards differ by one row at most, and so do the blocks of a shard."""
    blocks = []
    for shard in range(shards):
        size = rows // shards + (shard < rows % shards)
        parts = max(1, -(-size // block_rows))
        start = 0
        for k in range(parts):
            own = size // parts + (k < size % parts)
            blocks.append((shard, start, own))
            start += own
    return blocks


def partition_line(part: int, counts: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Rows that one partition sends to each block: its line of the communication matrix.

    The matrix has ``counts`` as its row sums and ``sizes`` as its column sums, and
    is never held as a whole. Partitions are halved until one is left; each half's
    share of the blocks is a hypergeometric draw with a seed of its own, so
    every partition arrives at the same matrix.
    """
    low, high, left = 0, len(counts), np.array(sizes, np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        lower = draw_counts(np.random.default_rng([seed, low, high]), left, int(counts[low:middle].sum()))
        if part < middle:
            high, left = middle, lower
        else:
            low, left = middle, left - lower
    return left


def hypergeometric(draw: np.random.Generator, places: int, rest: int, count: int) -> int:
    """How many of ``count`` rows, drawn without replacement, fall to ``places`` and not to the ``rest``."""
    if max(places, rest) < MOST_PLACES:
        return int(draw.hypergeometric(places, rest, count))
    if not places or not rest:
        return count if places else 0
    # The probabilities follow from their ratios, and 10 deviations from the mode they are below any float's precision.
    total = places + rest
    mode = (places + 1) * (count + 1) // (total + 2)
    width = 100 + int(10 * (count * (places / total) * (rest / total) * ((total - count) / total)) ** 0.5)
    k = np.arange(max(0, count - rest, mode - width), min(places, count, mode + width) + 1)
    less = k[:-1].astype(float)
    logs = np.r_[0, np.cumsum(np.log((places - less) / (less + 1)) + np.log((count - less) / (rest - count + less + 1)))]
    chances = np.exp(logs - logs.max())
    return int(draw.choice(k, p=chances / chances.sum()))


def draw_counts(draw: np.random.Generator, left: np.ndarray, count: int) -> np.ndarray:
    """How many of ``count`` rows, drawn without replacement, fall to each block that has ``left`` places."""
    levels = [np.append(left, np.zeros((1 << max(0, len(left) - 1).bit_length()) - len(left), np.int64))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1][::2] + levels[-1][1::2])
    taken = np.array([count])
    for places in reversed(levels[:-1]):
        one, two = places[::2], places[1::2]
        small = np.maximum(one, two) < MOST_PLACES
        first = np.zeros(len(one), np.int64)
        first[small] = draw.hypergeometric(one[small], two[small], taken[small])
        for i in np.flatnonzero(~small).tolist():
            first[i] = hypergeometric(draw, int(one[i]), int(two[i]), int(taken[i]))
        taken = np.column_stack([first, taken - first]).ravel()
    return taken[:len(left)]


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` in uniformly random order, as ``shard`` from 0 on and ``slot``, gapless from 0 within it.

    Shard sizes differ by one row at most. Columns named ``shard`` or ``slot``
    are replaced; all values, nulls and repeated rows stay as they are. The same
    stored input, partitioning and seed give the same result. ``df`` is read
    twice and must keep its partitions, as stored tables and checkpoints do; if
    a partition's row count changes in between, the job fails instead of
    returning wrong shards.
    """
    kept = df.drop("shard", "slot")
    counted = dict(kept.select(F.spark_partition_id().alias("p")).groupBy("p").count().collect())
    counts = np.array([counted.get(p, 0) for p in range(max(counted, default=-1) + 1)], np.int64)
    blocks = np.array(block_sizes(int(counts.sum()), shards, block_rows))
    plan = df.sparkSession.sparkContext.broadcast((counts, blocks))  # a number for each partition, three for each block
    names = kept.columns
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        counts, blocks = plan.value
        left = partition_line(part, counts, blocks[:, 2], seed) if part < len(counts) else np.zeros(1, np.int64)
        draw = np.random.default_rng([seed, part])
        for batch in batches:
            if batch.num_rows > left.sum():
                raise RuntimeError("the input's partitions changed while it was being sharded; store it first")
            taken = draw_counts(draw, left, batch.num_rows)
            left -= taken
            to = draw.permutation(np.repeat(np.arange(len(taken), dtype=np.int64), taken))
            order = draw.integers(0, 1 << 62, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(to), pa.array(order)], [*(f"c{i}" for i in range(len(names))), "to_block", "random_order"])
        if left.sum():
            raise RuntimeError("the input's partitions changed while it was being sharded; store it first")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = plan.value[1]
        block, slot = -1, 0
        for batch in batches:
            to = batch["to_block"].to_numpy()
            first = np.r_[True, to[1:] != to[:-1]]
            starts = np.flatnonzero(first)
            index = np.arange(len(to)) - np.repeat(starts, np.diff(np.r_[starts, len(to)]))
            if len(to) and to[0] == block:  # the block began in an earlier batch
                index[:starts[1] if len(starts) > 1 else None] += slot
            if len(to):
                block, slot = int(to[-1]), int(index[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], pa.array(places[to, 0].astype(np.int32)), pa.array(places[to, 1] + index)],
                                             [*names, "shard", "slot"])

    dealt = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(kept.schema))
    return (kept.mapInArrow(deal, f"{dealt}, to_block long, random_order long")
            .repartition("to_block").sortWithinPartitions("to_block", "random_order")
            .mapInArrow(number, f"{columns}{', ' if names else ''}shard int, slot long"))
