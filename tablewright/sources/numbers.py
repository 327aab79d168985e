"""Surrogate keys that last: a stored table of which number each source record got.

A target that is rebuilt whole would number its rows afresh, and everything that
refers to the old numbers would break. Here a record's number is looked up first;
only records without one get new numbers, which go on from the largest.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.sequence import number_rows
from tablewright.sources.loads import ensure_load_table, loaded_rows, replace_loads

NUMBER = "surrogate_key"


def ensure_number_table(spark: SparkSession, name: str, keys: T.StructType, location: str) -> None:
    """Create a table of records and their numbers unless it exists; ``keys`` are the columns that name a record."""
    ensure_load_table(spark, name, T.StructType([*keys.fields, T.StructField(NUMBER, T.LongType())]), location)


def lasting_numbers(rows: DataFrame, keys: Sequence[str], table: str, start: int, column: str) -> DataFrame:
    """Add ``column``: the number that each row's record keeps for good.

    ``keys`` are columns of ``rows``, in the order of the table's own. Rows with
    equal keys are one record and share its number; null counts as a value. New
    records get ``start + 1`` upwards, or go on from the table's largest number,
    without gaps, and are stored at once: if a later step fails, the next run
    finds them again.
    """
    spark = rows.sparkSession
    names = [f"_key{i}" for i in range(len(keys))]
    known = loaded_rows(spark, table).toDF(*names, column)

    def same(left: DataFrame) -> F.Column:
        return reduce(and_, [left[key].eqNullSafe(known[name]) for key, name in zip(keys, names)])

    records = rows.select(*[F.col(f"`{key}`") for key in keys]).distinct()
    last = known.agg(F.max(column)).first()[0]
    new = number_rows(records.join(known, same(records), "left_anti"), max(start, last or start), NUMBER)
    stored = [c for c in spark.table(table).columns if c != NUMBER][:len(keys)]
    replace_loads(spark, table, {f"numbers-{uuid.uuid4().hex}": new.toDF(*stored, NUMBER)})
    known = loaded_rows(spark, table).toDF(*names, column)
    return rows.join(known, same(rows), "inner").drop(*names)
