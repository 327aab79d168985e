"""Maxima, rows at the maximum, first row at the maximum, and top-k.

Spark rows have no inherent order, so wherever one row must be chosen among
ties, a tie-break is passed explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.sequence import number_rows


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def global_max(df: DataFrame, value: str | Column, alias: str = "max_value") -> DataFrame:
    """One row with the largest non-null value (null when there is none)."""
    return df.agg(F.max(_cols([value])[0]).alias(alias))


def rows_at_max(df: DataFrame, value: str | Column, partition_by: Sequence[str] = ()) -> DataFrame:
    """Every row whose value equals the largest non-null value, all ties and repeats.

    Without groups the maximum is a scalar subquery (partial then final
    aggregate) compared on every row. With groups the per-group maxima (one
    row per group, combined map-side) are joined back on the group keys; Spark
    broadcasts them when small, and adaptive execution splits a group that
    holds a large share of the rows.
    """
    v = _cols([value])[0]
    if not partition_by:
        return df.filter(v == df.agg(F.max(v)).scalar())
    maxima = df.groupBy(*partition_by).agg(F.max(v).alias("_max")).filter(F.col("_max").isNotNull())
    maxima = maxima.select(*[F.col(k).alias(f"_g_{k}") for k in partition_by], "_max")
    cond = None
    for k in partition_by:
        term = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = term if cond is None else cond & term
    joined = df.join(maxima, cond, "inner")
    return joined.filter(v == F.col("_max")).select(*df.columns)


def first_row_at_max(df: DataFrame, value: str | Column, tie_break: Sequence[str | Column],
                     partition_by: Sequence[str] = ()) -> DataFrame:
    """The single row at the largest value, ties going to the smallest ``tie_break``.

    Rows with a null value never win. Implemented as ``min_by`` over the
    whole row keyed by ``(-value, tie_break...)``, an aggregate that is
    combined map-side, so no group is ever gathered in one task.
    """
    v = _cols([value])[0]
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    key = F.struct((-v).alias("_v"), *[c for c in _cols(tie_break)])
    best = df.filter(v.isNotNull()).groupBy(*partition_by).agg(F.min_by(row, key).alias("_row"))
    return best.select(*[F.col("_row")[c].alias(c) for c in df.columns])


def top_k(df: DataFrame, value: str | Column, k: int, tie_break: Sequence[str | Column],
          place: str = "place", partition_by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest value (nulls last), with their ``place`` 1..k.

    Per group this is ``row_number() <= k`` over a window, which Spark plans
    with a group limit before the shuffle, so at most ``k`` rows per group
    leave each map task. Without groups it is a sort with a limit, run as a
    per-task top-k merged into one.
    """
    order = [_cols([value])[0].desc_nulls_last(), *_cols(tie_break)]
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(place, F.row_number().over(w)).filter(F.col(place) <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(place, F.row_number().over(Window.orderBy(*order)))


def place_all(df: DataFrame, value: str | Column, tie_break: Sequence[str | Column],
              place: str = "place", partition_by: Sequence[str] = ()) -> DataFrame:
    """Number every row by ``value`` descending (nulls last), then ``tie_break``, per group.

    Places run 1, 2, 3 ... without gaps or shared places. The numbering is
    the distributed gap-free kind: a range-partitioned sort spreads even a
    group holding most rows over many tasks, and per-partition counts turn
    positions into places.
    """
    order = [_cols([value])[0].desc_nulls_last(), *_cols(tie_break)]
    numbered = number_rows(df, 0, place, order_by=order, partition_by=list(partition_by))
    return numbered.withColumn(place, F.col(place).cast("int"))
