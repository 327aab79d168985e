"""Copies of production tables for test environments, with ids replaced and free text removed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.pseudonyms import pseudonyms
from tablewright.sources.catalog import TableReader, alias_map, read_by_alias, sql_text
from tablewright.sources.sinks import ensure_table, write_to_table


@dataclass(frozen=True)
class CopiedTable:
    """A logical table: its id columns with the kind of id that each holds, and the columns to clear."""

    name: tuple[str, str]
    ids: Mapping[str, str]
    cleared: Sequence[str] = field(default=())


def copy_tables(spark: SparkSession, tables: Sequence[CopiedTable], aliases: DataFrame, reader: TableReader, secret: str,
                location: str, source_env: str = "prod", target_env: str = "test") -> list[DataFrame]:
    """Replace the test tables by copies of the production ones, all rows kept, and return them.

    Ids of one kind change in the same way in all tables, so joins between the
    copies give what they gave before. ``secret`` decides how; neither it nor any
    old id is stored. Where a test table doesn't exist, it is created below
    ``location``.
    """
    names, targets = alias_map(aliases, source_env), alias_map(aliases, target_env)
    frames = [read_by_alias(reader, names, *table.name) for table in tables]
    new_ids: list[dict[str, F.Column]] = [{} for _ in tables]
    for kind in sorted({kind for table in tables for kind in table.ids.values()}):
        places = [(i, column) for i, table in enumerate(tables) for column, k in table.ids.items() if k == kind]
        for at, column in pseudonyms([(frames[i], c) for i, c in places], f"{secret}/{kind}").items():
            new_ids[places[at][0]][places[at][1]] = column
    copies = []
    for table, rows, ids in zip(tables, frames, new_ids):
        cleared = {c: F.lit(None).cast(rows.schema[c].dataType) for c in table.cleared}
        database, name = targets[table.name]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{sql_text(f'{location}/{database}')}'")
        copy = rows.withColumns({**ids, **cleared})
        ensure_table(spark, f"`{database}`.`{name}`", copy.schema, f"{location}/{database}/{name}")
        write_to_table(copy, f"`{database}`.`{name}`", "overwrite")
        copies.append(spark.table(f"`{database}`.`{name}`"))
    return copies
