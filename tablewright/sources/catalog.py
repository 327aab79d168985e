"""Catalog sources: tables by name, logical aliases, registration of folders."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TableReader = Callable[[str, str], DataFrame]


def sql_text(value: str) -> str:
    """``value`` escaped for use inside a single-quoted SQL literal."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


def catalog_reader(spark: SparkSession) -> TableReader:
    """A reader that opens ``database.table`` from the session catalog."""
    return lambda database, table: spark.table(f"`{database}`.`{table}`" if database else f"`{table}`")


def register_parquet_tables(spark: SparkSession, folder: str, database: str,
                            tables: Iterable[str], database_location: str) -> None:
    """Expose ``<folder>/<table>.parquet`` as external tables ``database.table``.

    The tables stay where they are; only catalog entries are created. Use one
    database per folder: an existing entry is kept as it is.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{sql_text(database_location)}'")
    for table in tables:
        location = f"{folder.rstrip('/')}/{table}.parquet"
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` USING parquet LOCATION '{sql_text(location)}'")


def parquet_folder_reader(spark: SparkSession, folder: str) -> TableReader:
    """A reader that opens ``<folder>/<table>.parquet`` whatever the database is.

    Useful where physical tables are files rather than catalog entries.
    """
    return lambda database, table: spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def resolve_aliases(aliases: DataFrame, env: str, wanted: DataFrame) -> DataFrame:
    """Attach the physical table of each logical ``(alias_db, alias_tbl)`` in ``wanted``.

    Names match exactly (an alias entry in other case does not match). When
    several entries match, the first in stored order wins; no entry gives
    nulls. The alias entries are reduced to one per logical table first;
    Spark broadcasts them when its size estimate allows.
    """
    ordered = aliases.withColumn("_pos", F.monotonically_increasing_id()).filter(F.col("env_cd") == env)
    first = (ordered.groupBy("alias_db", "alias_tbl")
             .agg(F.min_by(F.struct("phys_db", "phys_tbl"), F.col("_pos")).alias("_phys"))
             .select("alias_db", "alias_tbl", "_phys.phys_db", "_phys.phys_tbl"))
    return wanted.join(first, ["alias_db", "alias_tbl"], "left")


def alias_map(aliases: DataFrame, env: str) -> dict[tuple[str, str], tuple[str | None, str]]:
    """The alias table for one environment as a dict, first stored entry winning.

    Alias tables are configuration (one row per logical table and
    environment), so they are brought to the driver whole.
    """
    out: dict[tuple[str, str], tuple[str | None, str]] = {}
    for row in aliases.filter(F.col("env_cd") == env).select(
            "alias_db", "alias_tbl", "phys_db", "phys_tbl").collect():
        out.setdefault((row["alias_db"], row["alias_tbl"]), (row["phys_db"], row["phys_tbl"]))
    return out


class UnknownAliasError(KeyError):
    """Raised when a logical table name has no physical table in the environment."""


def read_by_alias(reader: TableReader, aliases: dict[tuple[str, str], tuple[str | None, str]],
                  alias_db: str, alias_tbl: str) -> DataFrame:
    """Open the physical table a logical ``DB.TABLE`` stands for."""
    try:
        phys_db, phys_tbl = aliases[(alias_db, alias_tbl)]
    except KeyError:
        raise UnknownAliasError(f"no physical table for alias {alias_db}.{alias_tbl}") from None
    return reader(phys_db, phys_tbl)
