"""Profiles of tables: how full, how varied and how long each column's values are."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.rows import union_by_name

# Longer values are told apart by their SHA-256 digest, so that no long text is shuffled.
LONGEST_KEY = 64
WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)


def _value(name: str, kind: T.DataType) -> Column:
    """A column's index entry: a text that is equal for equal values only, and the value's length."""
    column = F.col(f"`{name}`")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        column = column + F.lit(0.0)  # -0.0 becomes 0.0
    text = column.cast("string")
    length = F.lit(None).cast("long")
    if isinstance(kind, T.StringType):
        length = F.length(text).cast("long")
        text = F.when(length > LONGEST_KEY, F.sha2(text, 256)).otherwise(F.concat(F.lit("="), text))
    elif isinstance(kind, WHOLE) and getattr(kind, "scale", 0) == 0:
        length = F.length(F.ltrim(text, F.lit("-"))).cast("long")
    return F.struct(F.lit(name.lower()).alias("source_column"), text.alias("value"), length.alias("length"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its rows, nulls, exact number of different values and greatest length.

    Lengths are characters for text and digits for whole numbers, null for
    other types. Rows are reduced to one per column and value before they are
    shuffled, so a value that fills a third of a column stays one row per task.
    An empty table gives no rows.
    """
    values = union_by_name(*[
        df.select(F.lit(name.lower()).alias("source_table"), F.inline(F.array(*[_value(f.name, f.dataType) for f in df.schema])))
        for name, df in tables.items()])
    counted = values.groupBy("source_table", "source_column", "value").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("length"))
    return counted.groupBy("source_table", "source_column").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0).cast("long")).alias("null_count"),
        F.count("value").alias("distinct_count"), F.max("length").alias("max_length"))
