"""Row filters, appends and keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import range_condition


def filter_new(df: DataFrame, creator: str = "creat_by_name", updater: str = "updt_by_name") -> DataFrame:
    """Rows created but never updated: a creator and no updater (blank names count as present)."""
    return df.filter(F.col(updater).isNull() & F.col(creator).isNotNull())


def filter_updated(df: DataFrame, updater: str = "updt_by_name") -> DataFrame:
    """Rows that have an updater, whatever else they hold."""
    return df.filter(F.col(updater).isNotNull())


def filter_date_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column < end``; a null value is never in range.

    The bounds take the column's own type, so the filter reaches the scan.
    """
    return df.filter(range_condition(F.col(column), start, end, df.schema[column].dataType))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values, compared left to right.

    A null ordering value counts as older than any value. Null keys form one
    group. Among rows still tied any one is returned.

    This is an aggregation (``max_by`` over the whole row), not a window: each
    map task first reduces its rows to one per key, so a key that holds a
    large share of the rows never gathers in one task.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    best = (df.groupBy(*[F.col(f"`{k}`").alias(f"_key{i}") for i, k in enumerate(keys)])
            .agg(F.max_by(row, F.struct(*order_cols)).alias("_row")))
    return best.select(*[F.col("_row")[c].alias(c) for c in df.columns])
