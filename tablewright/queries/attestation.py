"""Attestation jobs: field mapping, new and updated rows, latest rows, migrations.

The SQL constants state, for DuckDB over the same tables, what the matching
job returns; tests compare the two.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import codes as code_tables
from tablewright.functions.columns import CODED, LISTED, first_non_null
from tablewright.operators.joins import hot_keys, join_actor, lookup_dimension
from tablewright.operators.rows import filter_new, filter_updated, latest_per_key, union_by_name
from tablewright.operators.sequence import running_max_in_storage_order
from tablewright.operators.schema import (cast_to_target, conform_to_schema, map_fields, rename_drop,
                                          schema_of, select_fields)
from tablewright.plans.attestation import (ATTESTATION_FIELD_MAPPING, ATTESTATION_TARGET, AUDIT_TARGET,
                                           HISTORY_TARGET, HOT_ACTOR_SHARE, USER_FIELDS, build_attestations,
                                           build_audit, build_history, hot_actors, migrate)
from tablewright.queries.tables import source_database, table, target_database, work
from tablewright.functions.columns import range_condition
from tablewright.sources.loads import LoadRecord, ensure_load_table, loaded_rows, stored_files
from tablewright.sources.sinks import ensure_table, month_key, months_between, replace_window, write_to_table

ATTESTATION_ORDER = ["updt_ts", "creat_ts"]


def attestation_field_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven attestation columns renamed and typed to their target names."""
    return map_fields(table(spark, folder, "attestation"), ATTESTATION_FIELD_MAPPING)


def attestation_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Attestations created but never updated."""
    return filter_new(table(spark, folder, "attestation"))


def attestation_updated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Attestations that have an updater."""
    return filter_updated(table(spark, folder, "attestation"))


def attestation_union_new_updated(spark: SparkSession, folder: str) -> DataFrame:
    """New and updated attestations appended by column name, repeats kept."""
    rows = table(spark, folder, "attestation")
    return union_by_name(filter_new(rows), filter_updated(rows))


def attestation_latest_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """One row per attestation id: the latest update (null oldest), then latest creation."""
    return latest_per_key(table(spark, folder, "attestation"), ["fac_atsttn_id"], ATTESTATION_ORDER)


def attestation_actor_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """The merged actor of each attestation in the coded and the listed precedence."""
    rows = table(spark, folder, "attestation")
    names = [F.col("creat_by_name"), F.col("updt_by_name")]
    return rows.select("fac_atsttn_id", "creat_by_name", "updt_by_name",
                       first_non_null(names, CODED).alias("actor_coded"),
                       first_non_null(names, LISTED).alias("actor_listed"))


def attestation_code_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Each answer code with its description from the ATTESTATION code table, 'UNK' if unlisted."""
    codes = code_tables.code_table(table(spark, folder, "code_values"), "ATTESTATION")
    rows = table(spark, folder, "attestation").select("fac_atsttn_id", "atsttn_cd")
    return code_tables.translate(rows, "atsttn_cd", codes, "atsttn_desc")


def attestation_facility_report(spark: SparkSession, folder: str) -> DataFrame:
    """Attestations with their facility's name and state and their last actor's names."""
    rows = table(spark, folder, "attestation")
    with_facility = lookup_dimension(rows, F.col("fac_id"), table(spark, folder, "facility"), "fac_id",
                                     {"fac_name": "fac_name", "state_cd": "state_cd"})
    named = join_actor(with_facility, table(spark, folder, "portal_users"), hot=hot_actors(rows))
    return named.select("fac_atsttn_id", "fac_id", "fac_name", "state_cd", "yr_cd", "atsttn_cd",
                        "first_name", "last_name")


def attestation_activity_log(spark: SparkSession, folder: str) -> DataFrame:
    """Audit and history changes in one log of a common shape, repeats kept."""
    id_type = T.DecimalType(19, 0)
    audit = table(spark, folder, "attestation_audit").select(
        F.lit("audit").alias("src"), F.col("audt_id").try_cast(id_type).alias("event_id"),
        F.col("fac_atsttn_id").try_cast(id_type).alias("fac_atsttn_id"), F.col("audt_ts").alias("event_time"),
        F.col("audt_user_name").alias("user_name"), F.col("audt_oprtn_name").alias("oprtn_name"),
        F.col("atsttn_cd").alias("new_atsttn_cd"))
    history = table(spark, folder, "attestation_history").select(
        F.lit("history").alias("src"), F.col("mdcr_fac_atsttn_hstry_id").try_cast(id_type).alias("event_id"),
        F.col("fac_atsttn_id").try_cast(id_type).alias("fac_atsttn_id"), F.col("hstry_ts").alias("event_time"),
        F.col("hstry_user_name").alias("user_name"), F.col("hstry_oprtn_name").alias("oprtn_name"),
        F.col("new_atsttn_cd"))
    return union_by_name(audit, history)


def audit_actor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each audit row with the names of the user behind it (exact match)."""
    audit = table(spark, folder, "attestation_audit").select("audt_id", "audt_user_name")
    hot = hot_keys(audit, F.col("audt_user_name"), HOT_ACTOR_SHARE)
    named = join_actor(audit, table(spark, folder, "portal_users"), creator="audt_user_name",
                       updater="audt_user_name", hot=hot)
    return named.select("audt_id", "audt_user_name", "first_name", "last_name")


# The audit columns that are narrower in the target, with their target types.
AUDIT_NARROW_TYPES = schema_of([("audt_id", "decimal(19,0)"), ("fac_atsttn_id", "decimal(19,0)"),
                                ("fac_atsttn_msrmnt_id", "decimal(19,0)"), ("yr_cd", "decimal(4,0)")])


def audit_narrow_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows with wide decimals cast to the target's narrower types; too-wide values become null."""
    return cast_to_target(table(spark, folder, "attestation_audit"), AUDIT_NARROW_TYPES)


# A history target declared by a table owner: names, order and types.
HISTORY_REPORT_TARGET = schema_of([
    ("MDCR_FAC_ATSTTN_HSTRY_ID", "decimal(19,0)"), ("FAC_ID", "decimal(38,0)"), ("YR_CD", "decimal(4,0)"),
    ("NEW_ATSTTN_CD", "string"), ("HSTRY_TS", "timestamp"), ("HSTRY_CMNT_TXT", "string")])


def history_conform_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """History rows conformed to a given target schema, names in lower case."""
    return conform_to_schema(table(spark, folder, "attestation_history"), HISTORY_REPORT_TARGET,
                             lower_names=True)


def users_select_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The user columns the attestation job needs; names absent from the table are skipped."""
    return select_fields(table(spark, folder, "portal_users"), USER_FIELDS + ["MIDDLE_NAME"])


def user_name_columns_rename(spark: SparkSession, folder: str) -> DataFrame:
    """User names renamed to the target's attester columns, user key dropped."""
    return rename_drop(table(spark, folder, "portal_users"),
                       {"first_name": "atstr_1st_name", "last_name": "atstr_last_name"}, ["user_name"])


def _migration(spark: SparkSession, folder: str, source: str, target: str, schema: T.StructType,
               build, static: dict[str, str] | None = None) -> DataFrame:
    names = [source, *(static or {}).values()]
    src = source_database(spark, folder, names)
    tgt = target_database(spark, folder)
    target_name = f"`{tgt}`.`{target}`"
    ensure_load_table(spark, target_name, schema, work(spark, folder, "targets", target))
    migrate(spark, f"`{src}`.`{source}`", target_name, work(spark, folder, "loads"), f"load_{target}",
            build, {k: f"`{src}`.`{v}`" for k, v in (static or {}).items()})
    return loaded_rows(spark, target_name)


def migrate_attestations(spark: SparkSession, folder: str) -> DataFrame:
    """Load attestations with their last actor's names into the 13-column target.

    Sources are read by catalog name; each run loads only input files not
    loaded before, so the target holds every loaded row once. Returns the
    target's content.
    """
    def build(rows, users):
        return build_attestations(rows, select_fields(users, USER_FIELDS), hot_actors(rows))
    return _migration(spark, folder, "attestation", "mdcr_fac_atsttn", ATTESTATION_TARGET, build,
                      {"users": "portal_users"})


def migrate_attestation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load audit rows into the 17-column audit target; returns the target's content."""
    return _migration(spark, folder, "attestation_audit", "mdcr_fac_atsttn_audt", AUDIT_TARGET, build_audit)


def migrate_attestation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load history rows into the 17-column history target; returns the target's content."""
    return _migration(spark, folder, "attestation_history", "mdcr_fac_atsttn_hstry", HISTORY_TARGET,
                      build_history)


def attestation_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per attestation id in target form, replacing the whole table each run."""
    latest = latest_per_key(table(spark, folder, "attestation"), ["fac_atsttn_id"], ATTESTATION_ORDER)
    users = select_fields(table(spark, folder, "portal_users"), USER_FIELDS)
    # Counting actors over all rows costs one narrow scan; over the latest rows it would repeat their aggregation.
    rows = build_attestations(latest, users, hot_actors(table(spark, folder, "attestation")))
    name = f"`{target_database(spark, folder)}`.`mdcr_fac_atsttn_current`"
    ensure_table(spark, name, ATTESTATION_TARGET, work(spark, folder, "targets", "mdcr_fac_atsttn_current"))
    write_to_table(rows, name, "overwrite")
    return spark.table(name)


AUDIT_WINDOW = (datetime(2024, 1, 1), datetime(2024, 2, 1))
AUDIT_MONTH = "audt_mo"


def audit_window_reload(spark: SparkSession, folder: str, window: tuple[datetime, datetime] = AUDIT_WINDOW
                        ) -> DataFrame:
    """Reload one window of audit rows into a month-partitioned audit target.

    The target is first filled with every audit row (once per source folder);
    the reload then replaces the rows whose audit time falls in the window,
    touching only the months the window overlaps. Returns the target's rows
    in the window.
    """
    start, end = window
    tgt = target_database(spark, folder)
    name = f"`{tgt}`.`mdcr_fac_atsttn_audt_by_month`"
    audit = table(spark, folder, "attestation_audit")
    schema = T.StructType(AUDIT_TARGET.fields + [T.StructField(AUDIT_MONTH, T.StringType())])
    ensure_table(spark, name, schema, work(spark, folder, "targets", "mdcr_fac_atsttn_audt_by_month"),
                 partition_by=[AUDIT_MONTH])
    record = LoadRecord(spark, work(spark, folder, "loads"), "fill_audit_by_month")
    if not record.loads()[1]:
        first = record.next_load(stored_files(audit), whole=True)
        rows = build_audit(audit).withColumn(AUDIT_MONTH, month_key(F.col("audt_time")))
        conform_to_schema(rows, schema).write.insertInto(name, overwrite=True)
        record.finish(first)
    replace_window(spark, name, build_audit(audit), "audt_time", start, end, AUDIT_MONTH)
    # The month filter prunes partitions; the time filter trims the first and last month.
    window_rows = spark.table(name).filter(F.col(AUDIT_MONTH).isin(months_between(start, end))
                                           & range_condition(F.col("audt_time"), start, end))
    return window_rows.drop(AUDIT_MONTH)


ATTESTATION_NEW_ROWS_SQL = """
SELECT * FROM attestation WHERE updt_by_name IS NULL AND creat_by_name IS NOT NULL
"""

ATTESTATION_UPDATED_ROWS_SQL = """
SELECT * FROM attestation WHERE updt_by_name IS NOT NULL
"""

ATTESTATION_UNION_NEW_UPDATED_SQL = """
SELECT * FROM attestation WHERE updt_by_name IS NULL AND creat_by_name IS NOT NULL
UNION ALL
SELECT * FROM attestation WHERE updt_by_name IS NOT NULL
"""

ATTESTATION_FIELD_MAPPING_SQL = """
SELECT fac_atsttn_id, fac_id AS org_id, fac_atsttn_msrmnt_id AS mdcr_fac_atsttn_type_id,
       yr_cd AS prfmnc_yr_num, atsttn_cd, na_rsn_txt, on_bhlf_of_name AS obhlfo_name,
       creat_by_name AS sys_creat_name, creat_ts AS sys_creat_time,
       updt_by_name AS sys_updt_name, updt_ts AS sys_updt_time
FROM attestation
"""

ATTESTATION_ACTOR_COALESCE_SQL = """
SELECT fac_atsttn_id, creat_by_name, updt_by_name,
       coalesce(updt_by_name, creat_by_name) AS actor_coded,
       coalesce(creat_by_name, updt_by_name) AS actor_listed
FROM attestation
"""

ATTESTATION_CODE_TRANSLATION_SQL = """
WITH codes AS (
  SELECT code_val, arg_min(code_desc, seq_num) AS code_desc
  FROM code_values WHERE code_tbl_name = 'ATTESTATION' AND code_val IS NOT NULL GROUP BY code_val)
SELECT a.fac_atsttn_id, a.atsttn_cd,
       CASE WHEN c.code_val IS NULL THEN 'UNK' ELSE c.code_desc END AS atsttn_desc
FROM attestation a LEFT JOIN codes c ON a.atsttn_cd = c.code_val
"""

MIGRATE_ATTESTATIONS_SQL = """
SELECT a.fac_atsttn_id, a.fac_id AS org_id, a.fac_atsttn_msrmnt_id AS mdcr_fac_atsttn_type_id,
       a.yr_cd AS prfmnc_yr_num, a.atsttn_cd, a.na_rsn_txt, a.on_bhlf_of_name AS obhlfo_name,
       a.creat_by_name AS sys_creat_name, a.creat_ts AS sys_creat_time,
       a.updt_by_name AS sys_updt_name, a.updt_ts AS sys_updt_time,
       u.first_name AS atstr_1st_name, u.last_name AS atstr_last_name
FROM attestation a LEFT JOIN portal_users u ON u.user_name = coalesce(a.updt_by_name, a.creat_by_name)
WHERE a.creat_by_name IS NOT NULL OR a.updt_by_name IS NOT NULL
"""

ATTESTATION_FACILITY_REPORT_SQL = """
SELECT a.fac_atsttn_id, a.fac_id, f.fac_name, f.state_cd, a.yr_cd, a.atsttn_cd,
       u.first_name, u.last_name
FROM attestation a
LEFT JOIN facility f ON a.fac_id = f.fac_id
LEFT JOIN portal_users u ON u.user_name = coalesce(a.updt_by_name, a.creat_by_name)
"""

ATTESTATION_ACTIVITY_LOG_SQL = """
SELECT 'audit' AS src, TRY_CAST(audt_id AS DECIMAL(19,0)) AS event_id,
       TRY_CAST(fac_atsttn_id AS DECIMAL(19,0)) AS fac_atsttn_id, audt_ts AS event_time,
       audt_user_name AS user_name, audt_oprtn_name AS oprtn_name, atsttn_cd AS new_atsttn_cd
FROM attestation_audit
UNION ALL
SELECT 'history', TRY_CAST(mdcr_fac_atsttn_hstry_id AS DECIMAL(19,0)),
       TRY_CAST(fac_atsttn_id AS DECIMAL(19,0)), hstry_ts, hstry_user_name, hstry_oprtn_name, new_atsttn_cd
FROM attestation_history
"""

AUDIT_ACTOR_NAMES_SQL = """
SELECT a.audt_id, a.audt_user_name, u.first_name, u.last_name
FROM attestation_audit a LEFT JOIN portal_users u ON u.user_name = a.audt_user_name
"""

AUDIT_NARROW_DECIMALS_SQL = """
SELECT TRY_CAST(audt_id AS DECIMAL(19,0)) AS audt_id, audt_ts, audt_oprtn_name, audt_user_name,
       TRY_CAST(fac_atsttn_id AS DECIMAL(19,0)) AS fac_atsttn_id, fac_id,
       TRY_CAST(fac_atsttn_msrmnt_id AS DECIMAL(19,0)) AS fac_atsttn_msrmnt_id,
       TRY_CAST(yr_cd AS DECIMAL(4,0)) AS yr_cd, atsttn_cd, na_rsn_txt, on_bhlf_of_name,
       creat_by_name, creat_ts, updt_by_name, updt_ts
FROM attestation_audit
"""

MIGRATE_ATTESTATION_AUDIT_SQL = """
SELECT TRY_CAST(audt_id AS DECIMAL(19,0)) AS audt_id, audt_ts AS audt_time,
       audt_oprtn_name AS audt_oprtn_txt, audt_user_name,
       TRY_CAST(fac_atsttn_id AS DECIMAL(19,0)) AS fac_atsttn_id, fac_id AS org_id,
       TRY_CAST(fac_atsttn_msrmnt_id AS DECIMAL(19,0)) AS mdcr_fac_atsttn_type_id,
       TRY_CAST(yr_cd AS DECIMAL(4,0)) AS prfmnc_yr_num, atsttn_cd, na_rsn_txt,
       on_bhlf_of_name AS obhlfo_name, creat_by_name AS sys_creat_name, creat_ts AS sys_creat_time,
       updt_by_name AS sys_updt_name, updt_ts AS sys_updt_time,
       CAST(NULL AS VARCHAR) AS atstr_1st_name, CAST(NULL AS VARCHAR) AS atstr_last_name
FROM attestation_audit
"""

AUDIT_WINDOW_RELOAD_SQL = MIGRATE_ATTESTATION_AUDIT_SQL.replace(
    "FROM attestation_audit",
    "FROM attestation_audit WHERE audt_ts >= TIMESTAMP '2024-01-01' AND audt_ts < TIMESTAMP '2024-02-01'")

MIGRATE_ATTESTATION_HISTORY_SQL = """
SELECT TRY_CAST(mdcr_fac_atsttn_hstry_id AS DECIMAL(19,0)) AS mdcr_fac_atsttn_hstry_id, hstry_ts,
       hstry_user_name, hstry_oprtn_name, old_atsttn_cd, new_atsttn_cd,
       old_rprsntv_name AS old_obhlfo_name, new_rprsntv_name AS new_obhlfo_name,
       not_aplcbl_rsn_txt AS na_rsn_txt, TRY_CAST(fac_atsttn_id AS DECIMAL(19,0)) AS fac_atsttn_id,
       fac_id AS org_id, TRY_CAST(fac_atsttn_msrmnt_id AS DECIMAL(19,0)) AS mdcr_fac_atsttn_type_id,
       TRY_CAST(yr_cd AS DECIMAL(4,0)) AS prfmnc_yr_num, creat_by_name AS sys_creat_name,
       creat_ts AS sys_creat_time, updt_by_name AS sys_updt_name, updt_ts AS sys_updt_time
FROM attestation_history
"""

HISTORY_CONFORM_TO_TARGET_SQL = """
SELECT TRY_CAST(mdcr_fac_atsttn_hstry_id AS DECIMAL(19,0)) AS mdcr_fac_atsttn_hstry_id, fac_id,
       TRY_CAST(yr_cd AS DECIMAL(4,0)) AS yr_cd, new_atsttn_cd, hstry_ts,
       CAST(NULL AS VARCHAR) AS hstry_cmnt_txt
FROM attestation_history
"""

USERS_SELECT_FIELDS_SQL = "SELECT user_name, first_name, last_name FROM portal_users"

USER_NAME_COLUMNS_RENAME_SQL = """
SELECT first_name AS atstr_1st_name, last_name AS atstr_last_name, email_addr, user_stts_cd, last_login_ts
FROM portal_users
"""


def attestation_actor_share(spark: SparkSession, folder: str) -> DataFrame:
    """Changes per actor and month across attestations, audit and history, with each actor's share.

    An attestation row counts for its last actor at its last change time;
    audit and history rows for their own user and time. The counts are an
    aggregate combined map-side, so a service account behind a third of the
    rows adds no skew; the month totals are joined back from a table with one
    row per month.
    """
    att = table(spark, folder, "attestation").select(
        F.coalesce("updt_by_name", "creat_by_name").alias("actor"), F.coalesce("updt_ts", "creat_ts").alias("ts"))
    audit = table(spark, folder, "attestation_audit").select(F.col("audt_user_name").alias("actor"),
                                                              F.col("audt_ts").alias("ts"))
    history = table(spark, folder, "attestation_history").select(F.col("hstry_user_name").alias("actor"),
                                                                  F.col("hstry_ts").alias("ts"))
    changes = union_by_name(att, audit, history).select(F.date_format("ts", "yyyy-MM").alias("month"), "actor")
    counts = changes.groupBy("month", "actor").agg(F.count(F.lit(1)).alias("changes"))
    totals = counts.groupBy(F.col("month").alias("_month")).agg(F.sum("changes").alias("_total"))
    joined = counts.join(totals, counts["month"].eqNullSafe(totals["_month"]), "inner")
    return joined.select("month", "actor", "changes",
                         (F.col("changes") / F.col("_total")).cast("double").alias("share"))


ATTESTATION_ACTOR_SHARE_SQL = """
WITH changes AS (
  SELECT strftime(coalesce(updt_ts, creat_ts), '%Y-%m') AS month, coalesce(updt_by_name, creat_by_name) AS actor
  FROM attestation
  UNION ALL SELECT strftime(audt_ts, '%Y-%m'), audt_user_name FROM attestation_audit
  UNION ALL SELECT strftime(hstry_ts, '%Y-%m'), hstry_user_name FROM attestation_history),
counts AS (SELECT month, actor, count(*) AS changes FROM changes GROUP BY month, actor)
SELECT month, actor, changes, CAST(changes AS DOUBLE) / sum(changes) OVER (PARTITION BY month) AS share
FROM counts
"""


LATE_AFTER = timedelta(days=1)


def audit_late_arrivals(spark: SparkSession, folder: str, allowed_lateness: timedelta = LATE_AFTER) -> DataFrame:
    """Audit rows that arrived more than ``allowed_lateness`` behind newer rows, with the delay in days.

    Arrival order is storage order: file modification time, file path, then
    position in the file. A row is late when its audit time is more than
    ``allowed_lateness`` before the newest audit time among the rows stored
    before it: the rows an event-time watermark with that delay would drop,
    and the reason reloads replace whole time windows. Arrival jitter of
    minutes or hours stays under the default of one day.
    """
    audit = table(spark, folder, "attestation_audit")
    newest = running_max_in_storage_order(audit, "audt_ts", "newest_before")
    delay_us = F.expr("timestampdiff(MICROSECOND, audt_ts, newest_before)")
    late = newest.filter(delay_us > F.lit(int(allowed_lateness.total_seconds() * 1_000_000)))
    return late.select("audt_id", "fac_atsttn_id", "audt_ts", "newest_before",
                       (delay_us / F.lit(86_400_000_000.0)).alias("delay_days"))
