"""Incremental versions of the attestation, audit, history and clinical-answer loads.

Each takes the folder where new source files land, the target table and a
checkpoint folder; each run loads what arrived since the previous run.
``max_files_per_trigger`` bounds each micro-batch, so a large backlog loads
in steps of known size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.schema import select_fields
from tablewright.plans.attestation import (ATTESTATION_SOURCE, AUDIT_SOURCE, HISTORY_SOURCE, USER_FIELDS,
                                           build_attestations, build_audit, build_history)
from tablewright.plans.mapping import migrate_by_mapping
from tablewright.sources.catalog import TableReader
from tablewright.streaming.current import FOLD_AFTER, follow_changes, last_changes
from tablewright.streaming.incremental import load_available, read_new_files

# What tells an attestation's audit rows apart, and their order in time.
AUDIT_KEY, AUDIT_ORDER = ["fac_atsttn_id"], ["audt_ts", "audt_id"]


def load_attestations(spark: SparkSession, landing: str, users: DataFrame, target_table: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> int:
    """Load newly landed attestation files with the last actor's names (users are static)."""
    people = select_fields(users, USER_FIELDS)
    stream = read_new_files(spark, landing, ATTESTATION_SOURCE, max_files_per_trigger=max_files_per_trigger)
    return load_available(stream, target_table, checkpoint, lambda rows: build_attestations(rows, people))


def load_audit(spark: SparkSession, landing: str, target_table: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> int:
    """Load newly landed audit files; rows are never dropped for arriving late (no watermark)."""
    stream = read_new_files(spark, landing, AUDIT_SOURCE, max_files_per_trigger=max_files_per_trigger)
    return load_available(stream, target_table, checkpoint, build_audit)


def load_history(spark: SparkSession, landing: str, target_table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> int:
    """Load newly landed history files."""
    stream = read_new_files(spark, landing, HISTORY_SOURCE, max_files_per_trigger=max_files_per_trigger)
    return load_available(stream, target_table, checkpoint, build_history)


def follow_audit(spark: SparkSession, landing: str, state_table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, fold_after: int = FOLD_AFTER) -> None:
    """Bring a table of last audited changes up to date with newly landed audit files."""
    stream = read_new_files(spark, landing, AUDIT_SOURCE, max_files_per_trigger=max_files_per_trigger)
    follow_changes(stream, state_table, checkpoint, AUDIT_KEY, AUDIT_ORDER, fold_after)


def audited_attestations(spark: SparkSession, state_table: str) -> DataFrame:
    """The attestations that stand after all audited changes: each as its last change left it, deleted ones left out."""
    deleted = F.coalesce(F.upper(F.trim("audt_oprtn_name")) == "DELETE", F.lit(False))
    return (last_changes(spark, state_table, AUDIT_KEY, AUDIT_ORDER).filter(~deleted)
            .select("fac_atsttn_id", "fac_id", "fac_atsttn_msrmnt_id", "yr_cd", "atsttn_cd", "na_rsn_txt", "on_bhlf_of_name",
                    "creat_by_name", "creat_ts", "updt_by_name", "updt_ts", "audt_ts"))


def load_by_mapping(spark: SparkSession, landing: str, schema: T.StructType, streamed_table: str,
                    mapping: DataFrame, target: str, aliases: DataFrame, reader: TableReader,
                    codes: DataFrame | None, target_table: str, checkpoint: str, env: str = "prod",
                    now: datetime | None = None, max_files_per_trigger: int | None = None,
                    streamed_database: str | None = None) -> int:
    """Load newly landed files of one physical source through a target's mapping rules.

    The physical table ``streamed_table`` (of ``streamed_database``, if given)
    is read as a stream from ``landing``; every other source is opened by ``reader`` as a static
    table. Rules that cannot run batch by batch are refused before any data
    is read.
    """
    stream = read_new_files(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)

    def open_table(database: str | None, table: str) -> DataFrame:
        return stream if table == streamed_table and streamed_database in (None, database) else reader(database, table)

    rows = migrate_by_mapping(spark, mapping, target, aliases, open_table, codes, env=env, now=now,
                              streaming=True)
    return load_available(rows, target_table, checkpoint)
