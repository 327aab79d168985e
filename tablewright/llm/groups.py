"""Helpers for operators that compare rows inside buckets and join what is linked."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where lost executors can't take it along."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two named columns, as ``id`` and ``text`` (null text: empty)."""
    return df.select(df[id_col].alias("id"), F.coalesce(df[text_col], F.lit("")).alias("text"))


def batches_by(keys: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``keys`` from a partition sorted by them, each as one table."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = np.stack([table[k].to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        if held and any(held[-1][k][-1].as_py() != table[k][0].as_py() for k in keys):
            yield pa.concat_tables(held)
            held = []
        start = 0
        for cut in cuts.tolist():
            held.append(table.slice(start, cut - start))
            yield pa.concat_tables(held)
            held, start = [], cut
        held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held)


def spread_buckets(rows: DataFrame, member: Column, block: int) -> DataFrame:
    """Split buckets of more than ``block`` rows into pairs of blocks that separate tasks can compare.

    ``rows`` has ``bucket`` and its row count ``n``. Each row goes to one block
    of its bucket by a hash of ``member`` and is copied to each pair that has
    this block: ``left`` and ``right`` name the pair, ``own`` the row's block.
    Two rows of different blocks meet in one pair only, two of the same block
    in the pair of that block with itself.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    return (rows.withColumn("own", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
            .drop("other"))


def compare_buckets(rows: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each pair of blocks of each bucket."""
    keys = ["bucket", "left", "right"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batches_by(keys, batches):
            if group.num_rows > 1:
                yield from compare(group.combine_chunks()).to_batches()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def linked_rows(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that it is connected to."""
    label = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(reach, label, len(label)).min(1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) is connected to: (``node``, ``root``).

    Nodes that are the root of their component, or have no edge, are left out.
    Each round links every node to its lowest neighbour and that one's lowest
    neighbour, so paths shrink by half; rows stay about as many as edges.
    """
    links = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct())
    while True:
        lowest = links.groupBy("node").agg(F.min("up").alias("root"))
        # Other lower neighbours of a node hang on its lowest one, and so does the node.
        small = (links.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("root").alias("up")), F.struct(F.col("up").alias("node"), F.col("root").alias("up")))).alias("x"))
                 .select("x.*").filter("node != up").distinct())
        above = small.groupBy("node").agg(F.min("up").alias("top")).withColumnRenamed("node", "up")
        joined = stored(small.join(above, "up", "left").select("node", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")).distinct())
        links = joined.select("node", "up").distinct()
        state = joined.agg(F.count_if("moved").alias("moved"), F.count("*").alias("rows"), F.count_distinct("node").alias("nodes")).first()
        if not state.moved and state.rows == state.nodes:
            return links.withColumnRenamed("up", "root")
