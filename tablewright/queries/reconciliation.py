"""Reports that compare tables before and after a migration: gaps, losses, versions and rows that can't be resolved.

The SQL constants state, for DuckDB over the same tables, what the matching
job returns; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.plans.attestation import ANSWER_FIELDS, AUDIT_FIELDS, COMMON_FIELDS, HISTORY_FIELDS, SYSTEM_FIELDS, last_actor
from tablewright.queries.tables import table, target_database, work
from tablewright.sources.sinks import ensure_table, write_to_table

WIDE_ID = "decimal(38,0)"


def _is_delete(operation: str) -> Column:
    return F.coalesce(F.upper(F.trim(operation)) == "DELETE", F.lit(False))


def attestation_version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of every attestation, so that its answer at any past moment can be read off."""
    rows = table(spark, folder, "attestation_audit").withColumn("kept", ~_is_delete("audt_oprtn_name"))
    # Copies of an audit row are equal in everything, so they meet where their attestation's rows do, next to each other in time.
    rows = rows.repartition("fac_atsttn_id").dropDuplicates(["fac_atsttn_id", "audt_ts", "audt_id"])
    # An attestation has few audit rows, so its window stays small.
    ordered = W.partitionBy("fac_atsttn_id").orderBy("audt_ts", "audt_id")
    return (rows.withColumns({"valid_to": F.lead("audt_ts").over(ordered),
                              "version_num": F.count_if("kept").over(ordered.rowsBetween(W.unboundedPreceding, 0))})
            .filter("kept")
            .select("fac_atsttn_id", "version_num", "audt_id", "fac_id", "atsttn_cd", "na_rsn_txt", "on_bhlf_of_name",
                    F.col("audt_user_name").alias("changed_by"), F.col("audt_ts").alias("valid_from"), "valid_to"))


def facility_attestation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per facility and performance year: the year's measures, those answered, and those still open."""
    rows = table(spark, folder, "attestation").filter("yr_cd IS NOT NULL")
    # A year has four digits, so this list is short at any size.
    years = [F.struct(F.lit(r.yr_cd).cast("decimal(4,0)").alias("yr_cd"), F.lit(r.n).cast("long").alias("year_msrs"))
             for r in rows.groupBy("yr_cd").agg(F.count_distinct("fac_atsttn_msrmnt_id").alias("n")).collect()]
    every = F.array(*years) if years else F.array().cast("array<struct<yr_cd: decimal(4,0), year_msrs: bigint>>")
    answered = (rows.filter(F.trim("atsttn_cd") != "").groupBy("fac_id", "yr_cd")
                .agg(F.count_distinct("fac_atsttn_msrmnt_id").alias("answered_msrs")))
    return (table(spark, folder, "facility").select("fac_id", "fac_name", F.explode(every).alias("y")).select("fac_id", "fac_name", "y.*")
            .join(answered, ["fac_id", "yr_cd"], "left").fillna(0, ["answered_msrs"])
            .select("fac_id", "fac_name", "yr_cd", "year_msrs", "answered_msrs", (F.col("year_msrs") - F.col("answered_msrs")).alias("open_msrs")))


def history_audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """History changes that the change audit lacks for the same attestation and time, and the reverse."""
    def side(name: str, source: str, event: str, time: str, user: str, operation: str) -> DataFrame:
        return table(spark, folder, source).select(
            F.lit(name).alias("side"), F.col(event).cast(WIDE_ID).alias("event_id"), F.col("fac_atsttn_id").cast(WIDE_ID).alias("fac_atsttn_id"),
            F.col(time).alias("event_time"), F.col(user).alias("user_name"), F.col(operation).alias("oprtn_name"))

    history = side("history", "attestation_history", "mdcr_fac_atsttn_hstry_id", "hstry_ts", "hstry_user_name", "hstry_oprtn_name")
    audit = side("audit", "attestation_change_audit", "chg_audt_id", "chg_ts", "chg_user_name", "chg_oprtn_name")
    key = ["fac_atsttn_id", "event_time"]
    missing = history.join(audit.select(*key), key, "left_anti").unionByName(audit.join(history.select(*key), key, "left_anti"))
    return missing.select(history.columns)


def unknown_actor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Actor names that match no portal user, with their rows and the user probably meant."""
    actors = (table(spark, folder, "attestation").select(last_actor().alias("actor_name"))
              .union(table(spark, folder, "attestation_audit").select("audt_user_name"))
              .union(table(spark, folder, "attestation_history").select("hstry_user_name"))
              .dropna().groupBy("actor_name").agg(F.count("*").alias("row_count")))
    users = table(spark, folder, "portal_users").select("user_name")
    plain = lambda name: F.lower(F.trim(name))
    meant = users.groupBy(plain("user_name").alias("plain")).agg(F.min("user_name").alias("suggested_user"))
    return (actors.join(users, F.col("actor_name") == F.col("user_name"), "left_anti")
            .join(meant, plain("actor_name") == F.col("plain"), "left").select("actor_name", "row_count", "suggested_user"))


def attestation_migration_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per source column, the values that the attestation migrations lose by dropping rows or narrowing numbers."""
    def losses(source: str, fields: list[tuple], dropped: Column) -> DataFrame:
        counts = [F.struct(F.lit(name).alias("source_column"), F.count(name).alias("source_values"),
                           F.count_if(F.col(name).isNotNull() & (dropped | F.col(name).try_cast(kind).isNull())).alias("lost_values"))
                  for name, _, _, kind in fields]
        return (table(spark, folder, source).agg(F.array(*counts).alias("c"))
                .select(F.lit(source).alias("source_table"), F.explode("c").alias("c")).select("source_table", "c.*"))

    return (losses("attestation", COMMON_FIELDS + ANSWER_FIELDS + SYSTEM_FIELDS, last_actor().isNull())
            .union(losses("attestation_audit", AUDIT_FIELDS, F.lit(False)))
            .union(losses("attestation_history", HISTORY_FIELDS, F.lit(False))))


def patient_clinical_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Part clinical records into a table of ready ones and a table of those that can't be resolved, with all reasons; returns the latter."""
    rows = table(spark, folder, "patient_clinical")
    codes = table(spark, folder, "code_values").filter("code_tbl_name = 'CLINICAL_MEASURE'")
    known = {"facility": ("fac_id", table(spark, folder, "facility").select("fac_id")),
             "measure": ("clncl_msr_cd", codes.select("code_val")),
             "period": ("rptg_mo", table(spark, folder, "clinical_period").select("mo_yr_cd"))}
    checked, reasons = rows, [F.when(F.col("ptnt_id").isNull(), "patient")]
    for reason, (column, values) in known.items():
        values = values.toDF(f"_{reason}").dropna().distinct()
        checked = checked.join(values, F.col(column) == F.col(f"_{reason}"), "left")
        reasons.append(F.when(F.col(f"_{reason}").isNull(), reason))
    checked = checked.select(*rows.columns, F.array_compact(F.array(*reasons)).alias("reasons"))
    bad = ["ptnt_clncl_id", "ptnt_id", "fac_id", "clncl_msr_cd", "rptg_mo", "reasons"]
    database = target_database(spark, folder)
    parts = {"ready": checked.filter(F.size("reasons") == 0).select(*rows.columns), "quarantine": checked.filter(F.size("reasons") > 0).select(*bad)}
    for name, part in parts.items():
        target = f"`{database}`.`patient_clinical_{name}`"
        ensure_table(spark, target, T.StructType(part.schema.fields), work(spark, folder, "targets", f"patient_clinical_{name}"))
        write_to_table(part, target, "overwrite")
    return spark.table(f"`{database}`.`patient_clinical_quarantine`")


ATTESTATION_VERSION_TIMELINE_SQL = """
WITH one AS (SELECT * FROM attestation_audit QUALIFY row_number() OVER (PARTITION BY audt_id ORDER BY audt_ts) = 1),
dated AS (
  SELECT *, lead(audt_ts) OVER w AS valid_to, coalesce(upper(trim(audt_oprtn_name)) = 'DELETE', false) AS gone
  FROM one WINDOW w AS (PARTITION BY fac_atsttn_id ORDER BY audt_ts, audt_id))
SELECT fac_atsttn_id, row_number() OVER (PARTITION BY fac_atsttn_id ORDER BY audt_ts, audt_id) AS version_num, audt_id, fac_id,
       atsttn_cd, na_rsn_txt, on_bhlf_of_name, audt_user_name AS changed_by, audt_ts AS valid_from, valid_to
FROM dated WHERE NOT gone
"""

FACILITY_ATTESTATION_GAPS_SQL = """
WITH years AS (SELECT yr_cd, count(DISTINCT fac_atsttn_msrmnt_id) AS n FROM attestation WHERE yr_cd IS NOT NULL GROUP BY yr_cd),
answered AS (SELECT fac_id, yr_cd, count(DISTINCT fac_atsttn_msrmnt_id) AS n FROM attestation WHERE trim(atsttn_cd) <> '' GROUP BY fac_id, yr_cd)
SELECT f.fac_id, f.fac_name, y.yr_cd, y.n AS year_msrs, coalesce(a.n, 0) AS answered_msrs, y.n - coalesce(a.n, 0) AS open_msrs
FROM facility f CROSS JOIN years y LEFT JOIN answered a ON a.fac_id = f.fac_id AND a.yr_cd = y.yr_cd
"""

HISTORY_AUDIT_RECONCILIATION_SQL = """
SELECT 'history' AS side, mdcr_fac_atsttn_hstry_id AS event_id, fac_atsttn_id, hstry_ts AS event_time, hstry_user_name AS user_name, hstry_oprtn_name AS oprtn_name
FROM attestation_history h
WHERE NOT EXISTS (SELECT 1 FROM attestation_change_audit a WHERE a.fac_atsttn_id = h.fac_atsttn_id AND a.chg_ts = h.hstry_ts)
UNION ALL
SELECT 'audit', chg_audt_id, fac_atsttn_id, chg_ts, chg_user_name, chg_oprtn_name
FROM attestation_change_audit a
WHERE NOT EXISTS (SELECT 1 FROM attestation_history h WHERE a.fac_atsttn_id = h.fac_atsttn_id AND a.chg_ts = h.hstry_ts)
"""

UNKNOWN_ACTOR_NAMES_SQL = """
WITH actors AS (
  SELECT coalesce(updt_by_name, creat_by_name) AS actor_name FROM attestation
  UNION ALL SELECT audt_user_name FROM attestation_audit UNION ALL SELECT hstry_user_name FROM attestation_history)
SELECT actor_name, count(*) AS row_count,
       (SELECT min(user_name) FROM portal_users u WHERE lower(trim(u.user_name)) = lower(trim(actor_name))) AS suggested_user
FROM actors WHERE actor_name IS NOT NULL AND actor_name NOT IN (SELECT user_name FROM portal_users) GROUP BY actor_name
"""

PATIENT_CLINICAL_QUARANTINE_SQL = """
WITH checked AS (
  SELECT ptnt_clncl_id, ptnt_id, fac_id, clncl_msr_cd, rptg_mo, list_filter([
    CASE WHEN ptnt_id IS NULL THEN 'patient' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM facility f WHERE f.fac_id = p.fac_id) THEN 'facility' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM code_values c WHERE c.code_tbl_name = 'CLINICAL_MEASURE' AND c.code_val = p.clncl_msr_cd) THEN 'measure' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM clinical_period q WHERE q.mo_yr_cd = p.rptg_mo) THEN 'period' END], lambda x: x IS NOT NULL) AS reasons
  FROM patient_clinical p)
SELECT * FROM checked WHERE len(reasons) > 0
"""
