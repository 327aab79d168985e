"""Value rules of a mapping document as Column expressions.

All are built from Spark's own functions, so they run inside generated code
with no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODED = "coded"
LISTED = "listed"


def first_non_null(columns: Sequence[Column], precedence: str = CODED) -> Column:
    """The ``FROM c1 c2 ... cn`` rule: copy one column or merge several.

    In the ``coded`` precedence, which mapping documents in use rely on, the
    first listed column has the lowest priority: the value is ``c2``, else
    ``c3`` ... else ``cn``, else ``c1``. The ``listed`` precedence takes the
    first non-null in listed order.
    """
    if not columns:
        raise ValueError("FROM needs at least one column")
    if precedence == LISTED or len(columns) == 1:
        ordered = list(columns)
    elif precedence == CODED:
        ordered = list(columns[1:]) + [columns[0]]
    else:
        raise ValueError(f"precedence must be {CODED!r} or {LISTED!r}")
    return ordered[0] if len(ordered) == 1 else F.coalesce(*ordered)


def concat_columns(columns: Sequence[Column]) -> Column:
    """Columns as text joined with no separator; null when any is null.

    Whole numbers print as plain digits (a decimal(38,0) or bigint id gives
    its digits, never an exponent).
    """
    return F.concat(*[c.cast(T.StringType()) for c in columns])


def merge_then_cast(columns: Sequence[Column], types: Sequence[T.DataType], target: T.DataType | None, precedence: str = LISTED) -> Column:
    """The value that ``precedence`` picks, cast to ``target``; null if that value doesn't fit, whatever the other columns hold.

    Columns of different ``types`` merge as text.
    """
    if len(set(types)) > 1:
        columns = [c.cast(T.StringType()) for c in columns]
    merged = first_non_null(columns, precedence)
    return merged if target is None else merged.try_cast(target)


def default_timestamp(columns: Sequence[Column], now: datetime | Column | None = None,
                      data_type: T.DataType = T.TimestampType(), types: Sequence[T.DataType] = ()) -> Column:
    """First non-null column in listed order as a time, else the run's start time.

    ``now`` defaults to the query's start time; pass a fixed value to make
    results repeatable. A value without zone keeps its wall-clock reading; one
    that is no time becomes null. ``types`` has the columns' types if they differ.
    """
    if now is None:
        fallback = F.current_timestamp().cast(data_type)
    else:
        fallback = wall_clock(now, data_type)
    if not columns:
        return fallback
    value = merge_then_cast(columns, types, None)
    return F.when(value.isNull(), fallback).otherwise(value.try_cast(data_type))


def default_text(columns: Sequence[Column], literal: str) -> Column:
    """First non-null column in listed order, as text, else ``literal`` upper-cased.

    Mapping rules are upper-cased as a whole, so the fallback literal is too.
    An empty string is a value, not a miss.
    """
    return F.coalesce(*[c.cast(T.StringType()) for c in columns], F.lit(literal.upper()))


def wall_clock(value, data_type: T.DataType = T.TimestampType()) -> Column:
    """A timestamp literal read as a wall-clock value in the session's time zone.

    Accepts ``datetime`` or text such as ``2021-01-01`` or
    ``2021-01-01 00:00:00``; the value never shifts with the machine's zone.
    """
    if isinstance(value, Column):
        return value.cast(data_type)
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast(data_type)


def range_condition(column: Column, start, end, data_type: T.DataType = T.TimestampType()) -> Column:
    """``start <= column < end`` as a filter condition (null for a null value).

    The bounds are literals of ``data_type``, which should be the column's
    own type: the comparison then needs no cast of the column, and Spark
    pushes it into the Parquet scan to skip row groups.
    """
    return (column >= wall_clock(start, data_type)) & (column < wall_clock(end, data_type))


def in_range(column: Column, start, end, data_type: T.DataType = T.TimestampType()) -> Column:
    """``start <= column < end`` as a value; a null value is never in range."""
    return F.coalesce(range_condition(column, start, end, data_type), F.lit(False))
