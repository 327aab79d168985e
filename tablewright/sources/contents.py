"""Replacing what a table or a partition holds, without touching the files it held before.

New rows are written to a fresh folder inside the table's own one. Then a small
file says which folder each partition now has, and the catalog is told. A write
that fails leaves the old rows in place, and a job may read the table that it
replaces. Several partitions change together, as one file names them all. A new
session that registers the table finds the same rows by that file.

The files of earlier contents stay, as queries may still read them.
:func:`unused_folders` lists them for the storage's own clean-up. One job at a
time may replace rows of a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.catalog import sql_text

# Spark skips folders with a leading underscore when it looks for a table's files.
ROWS, RECORD = "_rows", "_contents"
RECORD_SCHEMA = "part string, folder string"


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder of an external table."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()
    return described["data_type"].split(f"/{ROWS}/", 1)[0].rstrip("/")


def _versions(spark: SparkSession, root: str) -> dict[int, str]:
    """The record's versions, each with its folder; their files aren't read."""
    try:
        files = spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/{RECORD}").inputFiles()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return {}
    return {int(found[2]): found[1] for found in (re.match(r"(.*/version=([0-9]+))/", path) for path in files) if found}


def recorded_folders(spark: SparkSession, name: str) -> dict[str | None, str | None]:
    """The folder of each partition (None: the whole table) that was ever replaced; a folder of None means it was emptied."""
    versions = _versions(spark, table_folder(spark, name))
    if not versions:
        return {}
    return {r.part: r.folder for r in spark.read.schema(RECORD_SCHEMA).parquet(versions[max(versions)]).collect()}


def _tell_catalog(spark: SparkSession, name: str, folders: Mapping[str | None, str | None]) -> None:
    column = next((c.name for c in spark.catalog.listColumns(name) if c.isPartition), None)
    for part, folder in folders.items():
        spec = f"PARTITION (`{column}` = '{sql_text(part)}')" if part is not None else ""
        if folder is None:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
            continue
        if spec:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec} LOCATION '{sql_text(folder)}'")
        spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{sql_text(folder)}'")
    spark.catalog.refreshTable(name)


def find_contents(spark: SparkSession, name: str) -> None:
    """Point a newly registered table at the rows that earlier sessions gave it."""
    _tell_catalog(spark, name, recorded_folders(spark, name))


def replace_contents(spark: SparkSession, name: str, changes: Mapping[str | None, DataFrame | None]) -> None:
    """Make each frame the whole content of its partition, all at once; None empties a partition.

    The key None stands for the whole of a table without partitions. Rows must
    have the table's columns, but for the one it is partitioned by. Further
    columns are stored and don't show in the table.
    """
    root = table_folder(spark, name)
    folders: dict[str | None, str | None] = {}
    for part, rows in changes.items():
        folders[part] = None if rows is None else f"{root}/{ROWS}/{uuid.uuid4().hex}"
        if rows is not None:
            rows.write.parquet(folders[part])
    held = recorded_folders(spark, name) | folders
    version = max(_versions(spark, root), default=0) + 1
    spark.createDataFrame(list(held.items()), RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{RECORD}/version={version}")
    _tell_catalog(spark, name, folders)


def unused_folders(spark: SparkSession, name: str) -> list[str]:
    """Folders with rows of earlier contents, which only queries that began before the last change may still read."""
    root = table_folder(spark, name)
    if not _versions(spark, root):
        return []
    named = spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/{RECORD}").select("folder").dropna().distinct()
    return sorted({r.folder for r in named.collect()} - set(recorded_folders(spark, name).values()))
