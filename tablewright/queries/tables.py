"""Opening the source tables of a folder, and where jobs over it keep their output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import tag, workspace
from tablewright.sources.catalog import register_parquet_tables, sql_text
from tablewright.sources.files import read_parquet


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``."""
    return read_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet")


def work(spark: SparkSession, folder: str, *parts: str) -> str:
    """A folder for output of jobs over ``folder``, under the shared working folder."""
    return workspace(spark, tag(folder), *parts)


def absolute(folder: str) -> str:
    """A local folder as an absolute path; folders with a scheme (``s3a://``, ``file:``) pass unchanged."""
    return folder if ":" in folder.split("/", 1)[0] else os.path.abspath(folder)


def source_database(spark: SparkSession, folder: str, names: list[str]) -> str:
    """Register the folder's tables in the catalog and return the database name."""
    database = f"src_{tag(folder)}"
    register_parquet_tables(spark, absolute(folder), database, names, work(spark, folder, "catalog", database))
    return database


def target_database(spark: SparkSession, folder: str) -> str:
    """The database of target tables loaded from ``folder``, created on first use."""
    database = f"tgt_{tag(folder)}"
    location = work(spark, folder, "catalog", database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{sql_text(location)}'")
    return database
