"""Gap-free numbering of rows at any scale.

A window over the whole frame would move every row into one task. Instead,
each row gets Spark's monotonically increasing id, which encodes the input
partition and the position in it. The frame is checkpointed to the shared
folder first, so the ids are stored data and cannot change if a task is
re-run. Counting the rows of each partition gives one small row per
partition; prefix sums over those counts give each partition's offset, and
the offsets are broadcast back. Every row is then numbered without a shuffle
of the rows themselves.

Numbering in a given order within groups works the same way after a sort:
the range-partitioned sort splits even a very large group across tasks, and
offsets are summed per group and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _freeze(df: DataFrame) -> DataFrame:
    """Attach a row id and store the frame, so the id survives task re-runs."""
    return df.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for key in keys:
        term = left[key].eqNullSafe(right[f"_o_{key}"])
        cond = term if cond is None else cond & term
    return left.join(right, cond, "inner")


def number_rows(df: DataFrame, start: int = 0, column: str = "row_id",
                order_by: Sequence[Column] | None = None,
                partition_by: Sequence[str] | None = None) -> DataFrame:
    """Add ``column`` numbering the rows ``start+1 ... start+N`` without gaps.

    With ``partition_by`` numbering restarts in each group. With
    ``order_by`` numbers follow that order (ties in any order); without it,
    which row gets which number is left open, and no sort is done.
    """
    groups = list(partition_by or [])
    ordered = df
    if order_by:
        ordered = df.orderBy(*[F.col(f"`{g}`").asc_nulls_first() for g in groups], *order_by)
    elif groups:
        # Rows of a group must sit together within each partition; no shuffle needed.
        ordered = df.sortWithinPartitions(*groups)
    frozen = _freeze(ordered)
    part = F.shiftright(F.col("_rid"), _POSITION_BITS)
    pos = F.col("_rid").bitwiseAND(F.lit(_POSITION_MASK))
    tagged = frozen.withColumn("_part", part).withColumn("_pos", pos)
    counts = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select("_part", "_offset", "_first", *[F.col(g).alias(f"_o_{g}") for g in groups])
    if groups:
        joined = _null_safe_join(tagged, offsets.withColumnRenamed("_part", "_o__part"), ["_part", *groups])
    else:
        joined = tagged.join(F.broadcast(offsets), "_part")
    number = F.lit(start).cast(T.LongType()) + F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return joined.withColumn(column, number).select(*df.columns, column)


def fill_sequence(df: DataFrame, id_columns: Sequence[str], start: int, column: str,
                  order_by: Sequence[Column] | None = None, mint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Keep the first non-null existing id; mint ``start+1 ... start+M`` for the M rows with none.

    Minted values follow ``order_by`` when given, else their assignment is
    left open. They are not checked against kept ones, so ``start`` should
    be at least the largest existing id when ids must stay unique.

    Only the rows that need a number are stored and numbered; their filter
    (all ids null) usually reaches the scan of the table the ids come from,
    so rows that keep their id are never written out. ``mint`` numbers those
    rows in another way, such as by a record of earlier numbers.
    """
    existing = F.coalesce(*[F.col(f"`{c}`") for c in id_columns]).cast(T.LongType()) if id_columns else None
    minted_rows = df if existing is None else df.filter(existing.isNull())
    minted = mint(minted_rows) if mint else number_rows(minted_rows, start, column, order_by=order_by)
    if existing is None:
        return minted
    return df.filter(existing.isNotNull()).withColumn(column, existing).unionByName(minted)


def running_max_before(df: DataFrame, value: str, order_by: Sequence[Column], column: str) -> DataFrame:
    """Add ``column``: the largest ``value`` among rows strictly earlier in ``order_by``.

    Null for the first row (and while only nulls came before). This is a
    running maximum over the whole frame, done without gathering it in one
    task: a range-partitioned sort splits the rows into balanced
    partitions, stored so their order survives task re-runs; each partition
    computes its own running maximum, and the maxima of earlier partitions
    (one row per partition, broadcast) complete it.
    """
    frozen = _freeze(df.orderBy(*order_by))
    tagged = (frozen.withColumn("_part", F.shiftright(F.col("_rid"), _POSITION_BITS))
              .withColumn("_pos", F.col("_rid").bitwiseAND(F.lit(_POSITION_MASK))))
    inside = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_inner", F.max(value).over(inside))
    maxima = tagged.groupBy("_part").agg(F.max(value).alias("_pmax"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.withColumn("_prev", F.max("_pmax").over(earlier)).select("_part", "_prev")
    joined = tagged.join(F.broadcast(prefix), "_part")
    return joined.withColumn(column, F.greatest("_prev", "_inner")).select(*df.columns, column)


def running_max_in_storage_order(df: DataFrame, value: str, column: str,
                                 chunk_rows: int = 4_000_000) -> DataFrame:
    """Add ``column``: the largest ``value`` among rows stored earlier (null for the first).

    Storage order is file modification time, file path, then position in the
    file, which Spark exposes for file tables as ``_metadata``; ``df`` must be
    read straight from files. Each file is cut into chunks of ``chunk_rows``
    consecutive rows: a window per chunk gives the running maximum inside it,
    and the maxima of earlier chunks (one row per chunk) complete it. Unlike
    :func:`running_max_before`, no global sort and no checkpoint are needed,
    because the position in the file is stored data.
    """
    keys = ["_mtime", "_file", "_chunk"]
    tagged = df.select("*", F.col("_metadata.file_modification_time").alias("_mtime"),
                       F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    tagged = tagged.withColumn("_chunk", F.floor(F.col("_row") / F.lit(chunk_rows)))
    inside = Window.partitionBy(*keys).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_inner", F.max(value).over(inside))
    maxima = tagged.groupBy(*keys).agg(F.max(value).alias("_cmax"))
    earlier = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.withColumn("_prev", F.max("_cmax").over(earlier)).select(*keys, "_prev")
    joined = within.join(prefix, keys)
    return joined.withColumn(column, F.greatest("_prev", "_inner")).select(*df.columns, column)
