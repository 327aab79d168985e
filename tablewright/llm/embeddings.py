"""Near-duplicate embeddings by collision-counting projections.

Vectors are projected on many random lines. In each of several tables the rows
of a cell are sorted by one projection, and each row looks at the window around
itself. For the pairs that meet there, the windows of all lines are counted in
which they collide; pairs with enough collisions are verified by their exact
cosine. A cell is named by the signs of further projections, so windows stay
short however many rows there are.

Candidates are found on short sketches. Whole vectors travel only to the cells
where they have a candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.groups import compare_buckets, components, linked_rows, spread_buckets, stored

CELL_ROWS = 1000  # rows of a cell, on average, if vectors had no structure
SKETCH_ROWS = 4000  # sketches that one block of a larger cell holds
BLOCK_ROWS = 1500  # vectors that one block holds
LINES = 32  # projections on which collisions are counted
WINDOW_WIDTH = 1.5  # half a window in standard deviations of the projected distance of a pair at the threshold
_STEPS = 24  # of a sketched projection, for each standard deviation of all vectors
_SLAB = 256


@dataclass(frozen=True)
class Plan:
    """Tables, sign bits that name a cell, half a window in steps, and the collisions from which a pair is verified."""

    tables: int
    bits: int
    window: int
    collisions: int


def meeting_chance(similarity: float, bits: int) -> float:
    """The chance that a pair of the given cosine shares a cell and a window in one table."""
    return (1 - math.acos(similarity) / math.pi) ** bits * math.erf(WINDOW_WIDTH / math.sqrt(2))


def plan_for(rows: int, similarity: float, recall: float) -> Plan:
    """Few enough rows to a cell, and the tables and the count of collisions that then reach ``recall`` together."""
    bits = max(0, math.ceil(math.log2(max(1, rows / CELL_ROWS))))
    missed = (1 - recall) / 2  # by the tables, and again by the count
    tables = math.ceil(math.log(missed) / math.log(1 - meeting_chance(similarity, bits)))
    p = math.erf(WINDOW_WIDTH / math.sqrt(2))
    fewer, collisions = 0.0, 0
    while (fewer := fewer + math.comb(LINES, collisions) * p ** collisions * (1 - p) ** (LINES - collisions)) <= missed:
        collisions += 1
    return Plan(tables, bits, int(WINDOW_WIDTH * math.sqrt(2 - 2 * similarity) * _STEPS) + 1, collisions)


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    own = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    own = own / abs(own).max(1, keepdims=True)  # squares of extreme components stay finite
    return own / np.linalg.norm(own, axis=1, keepdims=True)


def sketches(unit: np.ndarray, plan: Plan) -> np.ndarray:
    """A byte for each line's projection, then the vector's cell in each table, in whole bytes."""
    draw = np.random.default_rng(unit.shape[1])
    places = np.floor(unit @ draw.standard_normal((unit.shape[1], LINES)) * _STEPS) + 128 - plan.window
    signs = (unit @ draw.standard_normal((unit.shape[1], plan.tables * plan.bits)) > 0).reshape(len(unit), plan.tables, plan.bits)
    return np.hstack([places.clip(0, 255 - 2 * plan.window).astype(np.uint8), np.packbits(signs, axis=2).reshape(len(unit), -1)])


def colliding_pairs(own: np.ndarray, table: int, plan: Plan, blocks: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a cell's sketches with collisions enough that meet in ``table`` and in none before it.

    With ``blocks``, only pairs from different ones.
    """
    width = np.uint8(plan.window)
    own = own[order := np.argsort(own[:, table % LINES], kind="stable")]
    sorted_places = own[:, table % LINES].astype(np.int64)
    ends = np.searchsorted(sorted_places, sorted_places + plan.window, "right")
    lines, cells = np.ascontiguousarray(own[:, :LINES].T), own[:, LINES:].reshape(len(own), plan.tables, -1)
    sorting = np.arange(plan.tables) % LINES
    for start in range(0, len(own), _SLAB):
        stop = min(start + _SLAB, len(own))
        count = np.zeros((stop - start, ends[stop - 1] - start), np.uint8)
        for line in lines:  # places leave room for a window, so differences don't wrap into it
            count += (line[start:stop, None] + width) - line[start:ends[stop - 1]] <= 2 * width
        enough = count >= plan.collisions
        if blocks is not None:
            enough &= blocks[order[start:stop], None] != blocks[order[start:ends[stop - 1]]]
        one, two = np.nonzero(enough)
        one, two = one[two > one], two[two > one]
        for part in range(0, len(one), 50_000):
            i, j = start + one[part:part + 50_000], start + two[part:part + 50_000]
            near = abs(own[i, :LINES].astype(np.int16) - own[j, :LINES]) <= plan.window
            meet = (cells[i] == cells[j]).all(2) & near[:, sorting]
            first = meet[:, table] & (meet.argmax(1) == table)
            yield order[i[first]], order[j[first]]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _blocks(group: pa.Table) -> np.ndarray | None:
    return group["own"].to_numpy() if group["left"][0] != group["right"][0] else None


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           similarity: float = 0.9, recall: float = 0.99) -> DataFrame:
    """Link all vectors with a cosine of at least ``similarity``, computed in double precision.

    Returns one row per input row: the id; ``n_links``, the number of other
    vectors linked directly; ``component_id``, the smallest id reachable by
    links; and ``kept``, true where both ids are equal.

    A pair at exactly ``similarity`` is found with probability ``recall``,
    closer ones more surely; no pair below it is linked. Vectors that are null,
    empty or zero, hold a null or a non-finite component, or have no id link
    with nothing, nor do vectors of different lengths. Equal vectors are
    compared once and counted by their number. A cell with many rows is split
    over tasks; its links are counted there, not sent as pairs.
    """
    usable = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & F.exists("vector", lambda x: x != 0)
    rows = (vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector"))
            .withColumn("one", F.when(usable, F.xxhash64("vector"))).withColumn("two", F.when(usable, F.xxhash64(F.lit(1), "vector"))))
    classes = stored(rows.filter("one IS NOT NULL").groupBy("one", "two").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
                     .withColumn("class", F.struct("one", "two")).drop("one", "two"))
    plan = plan_for(classes.count(), similarity, recall)
    key = "class struct<one: long, two: long>"

    def put_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                sketch = sketches(_unit(own["vector"]), plan)
                cells = sketch[:, LINES:].reshape(len(sketch), plan.tables, -1)
                data = pa.array([s.tobytes() for s in sketch], pa.binary())
                for table in range(plan.tables):
                    yield pa.RecordBatch.from_arrays([own["class"], pa.array(np.full(len(own), size)), pa.array(np.full(len(own), table, np.int32)),
                                                      pa.array([c.tobytes() for c in cells[:, table]], pa.binary()), data], ["class", "size", "table", "cell", "sketch"])

    def spread(members: DataFrame, block: int) -> DataFrame:
        large = members.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > block)
        return spread_buckets(members.join(large, "bucket", "left").withColumn("n", F.coalesce("n", F.lit(1))), F.col("class"), block)

    def find_candidates(group: pa.Table) -> pa.Table:
        some = np.zeros(len(group), bool)
        for i, j in colliding_pairs(_matrix(group["sketch"]), group["table"][0].as_py(), plan, _blocks(group)):
            some[i] = some[j] = True
        return group.select(["class", "bucket", "table", "sketch"]).filter(pa.array(some))

    def verify(group: pa.Table) -> pa.Table:
        own, copies = _unit(group["vector"].combine_chunks()), group["copies"].to_numpy()
        linked, links = np.zeros((len(own), len(own)), bool), np.zeros(len(own))
        for i, j in colliding_pairs(_matrix(group["sketch"]), group["table"][0].as_py(), plan, _blocks(group)):
            near = np.einsum("ij,ij->i", own[i], own[j]) >= similarity
            i, j = i[near], j[near]
            linked[i, j] = linked[j, i] = True
            links += np.bincount(i, copies[j], len(own)) + np.bincount(j, copies[i], len(own))
        some = np.flatnonzero(linked.any(1))
        ids = group["first"]
        return pa.table({"class": group["class"].take(some), "a": ids.take(some), "b": ids.take(linked_rows(linked)[some]), "n_links": links[some].astype(np.int64)})

    cells = (classes.select("class", "vector").mapInArrow(put_in_cells, f"{key}, size long, table int, cell binary, sketch binary")
             .select("class", F.xxhash64("size", "table", "cell").alias("bucket"), "table", "sketch"))
    candidates = stored(compare_buckets(spread(cells, SKETCH_ROWS), find_candidates, f"{key}, bucket long, table int, sketch binary").distinct())
    id_type = classes.schema["first"].dataType.simpleString()
    found = stored(compare_buckets(spread(candidates, BLOCK_ROWS).join(classes, "class"), verify, f"{key}, a {id_type}, b {id_type}, n_links long"))
    links = found.groupBy("class").agg(F.sum("n_links").alias("n_links"))
    by_class = (classes.drop("vector").join(links, "class", "left").join(components(found.select("a", "b")).withColumnRenamed("node", "first"), "first", "left")
                .select("class.*", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first").alias("component_id")))
    return (rows.drop("vector").join(by_class, ["one", "two"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
