"""Fixed migrations of attestation records, their audit trail and their history.

Each job renames and types the source columns to the target's, conforms the
rows to the existing target table and appends them. The attestation job also
attaches the first and last name of the user who last touched each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import hot_keys, join_actor
from tablewright.operators.rows import filter_new, filter_updated, union_by_name
from tablewright.operators.schema import map_fields, schema_of
from tablewright.sources.loads import LoadRecord, load_new_files

# Source column, source type, target column, target type: the columns every
# attestation-shaped table shares.
COMMON_FIELDS = [
    ("fac_atsttn_id", "decimal(19,0)", "fac_atsttn_id", "decimal(19,0)"),
    ("fac_id", "decimal(38,0)", "org_id", "decimal(38,0)"),
    ("fac_atsttn_msrmnt_id", "decimal(19,0)", "mdcr_fac_atsttn_type_id", "decimal(19,0)"),
    ("yr_cd", "decimal(4,0)", "prfmnc_yr_num", "decimal(4,0)"),
]
ANSWER_FIELDS = [
    ("atsttn_cd", "string", "atsttn_cd", "string"),
    ("na_rsn_txt", "string", "na_rsn_txt", "string"),
    ("on_bhlf_of_name", "string", "obhlfo_name", "string"),
]
SYSTEM_FIELDS = [
    ("creat_by_name", "string", "sys_creat_name", "string"),
    ("creat_ts", "timestamp", "sys_creat_time", "timestamp"),
    ("updt_by_name", "string", "sys_updt_name", "string"),
    ("updt_ts", "timestamp", "sys_updt_time", "timestamp"),
]
ATTESTER_FIELDS = [
    ("atstr_1st_name", "string", "atstr_1st_name", "string"),
    ("atstr_last_name", "string", "atstr_last_name", "string"),
]

# The eleven attestation columns, typed as the source stores them.
ATTESTATION_FIELD_MAPPING = COMMON_FIELDS + ANSWER_FIELDS + [
    (s, t, d, "timestamp_ntz" if t == "timestamp" else dt) for s, t, d, dt in SYSTEM_FIELDS]

ATTESTATION_TARGET_FIELDS = COMMON_FIELDS + ANSWER_FIELDS + SYSTEM_FIELDS + ATTESTER_FIELDS
ATTESTATION_TARGET = schema_of([(d, t) for _, _, d, t in ATTESTATION_TARGET_FIELDS])

AUDIT_FIELDS = [
    ("audt_id", "decimal(38,0)", "audt_id", "decimal(19,0)"),
    ("audt_ts", "timestamp", "audt_time", "timestamp"),
    ("audt_oprtn_name", "string", "audt_oprtn_txt", "string"),
    ("audt_user_name", "string", "audt_user_name", "string"),
    ("fac_atsttn_id", "decimal(38,0)", "fac_atsttn_id", "decimal(19,0)"),
    ("fac_id", "decimal(38,0)", "org_id", "decimal(38,0)"),
    ("fac_atsttn_msrmnt_id", "decimal(38,0)", "mdcr_fac_atsttn_type_id", "decimal(19,0)"),
    ("yr_cd", "decimal(38,0)", "prfmnc_yr_num", "decimal(4,0)"),
] + ANSWER_FIELDS + SYSTEM_FIELDS
# The audit target also carries the attester names, which audit rows lack.
AUDIT_TARGET = schema_of([(d, t) for _, _, d, t in AUDIT_FIELDS + ATTESTER_FIELDS])

HISTORY_FIELDS = [
    ("mdcr_fac_atsttn_hstry_id", "decimal(38,0)", "mdcr_fac_atsttn_hstry_id", "decimal(19,0)"),
    ("hstry_ts", "timestamp", "hstry_ts", "timestamp"),
    ("hstry_user_name", "string", "hstry_user_name", "string"),
    ("hstry_oprtn_name", "string", "hstry_oprtn_name", "string"),
    ("old_atsttn_cd", "string", "old_atsttn_cd", "string"),
    ("new_atsttn_cd", "string", "new_atsttn_cd", "string"),
    ("old_rprsntv_name", "string", "old_obhlfo_name", "string"),
    ("new_rprsntv_name", "string", "new_obhlfo_name", "string"),
    ("not_aplcbl_rsn_txt", "string", "na_rsn_txt", "string"),
    ("fac_atsttn_id", "decimal(38,0)", "fac_atsttn_id", "decimal(19,0)"),
    ("fac_id", "decimal(38,0)", "org_id", "decimal(38,0)"),
    ("fac_atsttn_msrmnt_id", "decimal(38,0)", "mdcr_fac_atsttn_type_id", "decimal(19,0)"),
    ("yr_cd", "decimal(38,0)", "prfmnc_yr_num", "decimal(4,0)"),
] + SYSTEM_FIELDS
HISTORY_TARGET = schema_of([(d, t) for _, _, d, t in HISTORY_FIELDS])

# Source tables as stored, declared so incremental loads never infer a schema.
ATTESTATION_SOURCE = schema_of([(s, "timestamp_ntz" if t == "timestamp" else t)
                                for s, t, _, _ in COMMON_FIELDS + ANSWER_FIELDS + SYSTEM_FIELDS])
AUDIT_SOURCE = schema_of([(s, "timestamp_ntz" if t == "timestamp" else t) for s, t, _, _ in AUDIT_FIELDS])
HISTORY_SOURCE = schema_of([(s, "timestamp_ntz" if t == "timestamp" else t) for s, t, _, _ in HISTORY_FIELDS])

# The user columns the attestation job needs, and the target names they take.
USER_FIELDS = ["USER_NAME", "FIRST_NAME", "LAST_NAME"]
ATTESTER_NAMES = {"first_name": "atstr_1st_name", "last_name": "atstr_last_name"}


# Actors acting on more than this share of rows get their rows spread over many tasks.
HOT_ACTOR_SHARE = 0.01


def last_actor() -> F.Column:
    return F.coalesce(F.col("updt_by_name"), F.col("creat_by_name"))


def hot_actors(attestations: DataFrame, share: float = HOT_ACTOR_SHARE) -> list[str]:
    """Actors behind more than ``share`` of the rows (at most ``1 / share`` of them)."""
    return hot_keys(attestations, last_actor(), share)


def with_actor_names(attestations: DataFrame, users: DataFrame, hot_actors: Sequence[str] | None = None,
                     names: dict[str, str] | None = None) -> DataFrame:
    """Attestation rows with a creator or updater, with the last actor's names.

    Rows with neither are dropped. One join on ``coalesce(updater, creator)``
    gives the same rows as joining new rows on the creator and updated rows
    on the updater and appending the two, with half the scans. Rows of
    ``hot_actors`` are salted over many tasks.
    """
    acted = attestations.filter(F.col("creat_by_name").isNotNull() | F.col("updt_by_name").isNotNull())
    return join_actor(acted, users, names=names or ATTESTER_NAMES, hot=hot_actors)


def with_actor_names_split(attestations: DataFrame, users: DataFrame) -> DataFrame:
    """The same rows as :func:`with_actor_names`, built as two joins and a union."""
    new = join_actor(filter_new(attestations), users, updater="creat_by_name", names=ATTESTER_NAMES)
    updated = join_actor(filter_updated(attestations), users, creator="updt_by_name", names=ATTESTER_NAMES)
    return union_by_name(new, updated)


def build_attestations(attestations: DataFrame, users: DataFrame,
                       hot_actors: Sequence[str] | None = None) -> DataFrame:
    """Attestation rows in the 13-column target form."""
    return map_fields(with_actor_names(attestations, users, hot_actors), ATTESTATION_TARGET_FIELDS)


def build_audit(audit: DataFrame) -> DataFrame:
    """Audit rows in the 17-column target form; ids too wide for the target become null."""
    return map_fields(audit, AUDIT_FIELDS + [(d, t, d, t) for _, _, d, t in ATTESTER_FIELDS])


def build_history(history: DataFrame) -> DataFrame:
    """History rows in the 17-column target form; ids too wide for the target become null."""
    return map_fields(history, HISTORY_FIELDS)


def migrate(spark: SparkSession, source_table: str, target_table: str, record_path: str, job: str,
            build, static_tables: dict[str, str] | None = None) -> None:
    """Load the files of ``source_table`` that this job has not loaded yet into ``target_table``, exactly once.

    Tables are named as in the catalog; the target is a load table. ``build``
    turns the new source rows (and the static tables, passed by keyword) into
    rows for the target, which are then conformed to the target's schema.
    """
    statics = {k: spark.table(v) for k, v in (static_tables or {}).items()}
    load_new_files(spark.table(source_table), target_table, LoadRecord(spark, record_path, job), lambda rows: build(rows, **statics))


def migrate_incrementally(spark: SparkSession, source_table: str, target_table: str, checkpoint: str,
                          build, static_tables: dict[str, str] | None = None) -> int:
    """Load what is new in ``source_table`` into ``target_table`` exactly once, by catalog name.

    For sources stored as a folder of files (the usual layout), the source
    table is read as a stream and each run processes the files added since
    the last one (``availableNow``), in batches of bounded size. ``build`` must
    be row-by-row or join static tables only. Returns the number of rows added.
    """
    from tablewright.streaming.incremental import load_available

    statics = {k: spark.table(v) for k, v in (static_tables or {}).items()}
    stream = spark.readStream.table(source_table)
    return load_available(stream, target_table, checkpoint, lambda rows: build(rows, **statics))
