"""Targets: catalog tables and Parquet folders."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import in_range, range_condition
from tablewright.sources.catalog import sql_text
from tablewright.sources.contents import find_contents, replace_contents
from tablewright.operators.schema import conform_to_schema


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 partition_by: list[str] | None = None) -> None:
    """Create an external Parquet table with ``schema`` at ``location`` unless it exists; rows already there are found again."""
    if spark.catalog.tableExists(name):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{partitioned} LOCATION '{sql_text(location)}'")
    if partition_by:  # find those that an earlier session wrote; the folder has to exist for that
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(location)
        spark.catalog.recoverPartitions(name)
    find_contents(spark, name)


def conform_to_table(df: DataFrame, name: str, strict: bool = False) -> DataFrame:
    """``df`` shaped like the existing catalog table ``name``: its names, order and types.

    The schema comes from the catalog; no data of the table is read.
    """
    return conform_to_schema(df, df.sparkSession.table(name).schema, strict=strict)


def write_to_table(df: DataFrame, name: str, mode: str = "append", strict: bool = False) -> None:
    """Write rows into an existing catalog table, conformed to its schema first.

    ``mode`` is ``append`` (the default; a rerun adds the rows again) or
    ``overwrite`` (replace the table's content; if that fails, the old rows
    stay; for a table without partitions). Columns are matched to the
    target by name without regard to case, cast to the target's types (null
    where a value does not fit, or an error when ``strict``), and target
    columns without a source get typed nulls.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    rows = conform_to_table(df, name, strict)
    if mode == "append":
        rows.write.insertInto(name)
        return
    if any(c.isPartition for c in df.sparkSession.catalog.listColumns(name)):
        raise ValueError(f"{name} has partitions; replace them with replace_partitions")
    replace_contents(df.sparkSession, name, {None: rows})


def append_to_table(df: DataFrame, name: str, strict: bool = False) -> None:
    """Append rows to an existing catalog table, conformed to its schema first."""
    write_to_table(df, name, "append", strict)


def write_parquet(df: DataFrame, path: str, mode: str = "append",
                  partition_by: list[str] | None = None) -> None:
    """Write rows as a Parquet folder; ``mode`` is ``append`` or ``overwrite``."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def month_key(ts: F.Column) -> F.Column:
    """The ``yyyy-MM`` month of a timestamp, used to partition time-windowed targets."""
    return F.date_format(ts, "yyyy-MM")


def months_between(start: datetime, end: datetime) -> list[str]:
    """The ``yyyy-MM`` months that ``start <= t < end`` touches."""
    last = end - timedelta(microseconds=1)
    months, year, month = [], start.year, start.month
    while (year, month) <= (last.year, last.month):
        months.append(f"{year:04d}-{month:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return months


def replace_partitions(spark: SparkSession, name: str, parts: Mapping[str, DataFrame | None]) -> None:
    """Make each frame the whole content of its partition, all at once; None empties a partition."""
    column = next((c.name for c in spark.catalog.listColumns(name) if c.isPartition), None)
    if column is None:
        raise ValueError(f"{name} has no partitions")
    schema = T.StructType([f for f in spark.table(name).schema if f.name != column])
    replace_contents(spark, name, {value: rows if rows is None else conform_to_schema(rows, schema) for value, rows in parts.items()})


def replace_window(spark: SparkSession, name: str, rows: DataFrame, time_column: str,
                   start: datetime, end: datetime, month_column: str) -> None:
    """Replace what a month-partitioned table holds for ``start <= time < end``.

    Each month that the window touches gets new content, so a month without
    new rows is emptied. A month that lies wholly inside the window is written
    straight from ``rows``; of one cut by an edge, the rows outside the window
    are copied along. All months change together after the last one is written,
    so a reload that stops midway loses nothing.
    """
    target = spark.table(name)
    in_window = in_range(F.col(time_column), start, end, target.schema[time_column].dataType)
    months = {}
    for month in months_between(start, end):
        first = datetime.strptime(month, "%Y-%m")
        following = (first + timedelta(days=32)).replace(day=1)
        low, high = max(first, start), min(following, end)
        fresh = conform_to_schema(rows.filter(range_condition(F.col(time_column), low, high, rows.schema[time_column].dataType))
                                  .withColumn(month_column, F.lit(month)), target.schema)
        if (low, high) != (first, following):
            fresh = target.filter((F.col(month_column) == month) & ~in_window).unionByName(fresh)
        months[month] = fresh
    replace_partitions(spark, name, months)
