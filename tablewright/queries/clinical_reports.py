"""Reports on clinical data: results per facility, a profile of the source tables, and copies for tests.

The SQL constants state, for DuckDB over the same tables, what each report returns.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.profile import profile_columns
from tablewright.plans.copies import CopiedTable, copy_tables
from tablewright.queries.tables import table, work
from tablewright.sources.catalog import parquet_folder_reader

GROUP = ["fac_id", "fac_name", "clncl_msr_cd", "yr_num", "qtr_cd"]


def facility_clinical_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records, patients and the mean result per facility, measure and quarter; records delivered twice count once.

    Rows are reduced to distinct ids and results first, so a facility with a
    tenth of all rows is spread over its records.
    """
    facilities = table(spark, folder, "facility").select("fac_id", "fac_name")
    periods = table(spark, folder, "clinical_period").select(F.col("mo_yr_cd").alias("rptg_mo"), "yr_num", "qtr_cd")
    rows = (table(spark, folder, "patient_clinical").filter("clncl_msr_cd IS NOT NULL")
            .join(facilities, "fac_id").join(periods, "rptg_mo").select(*GROUP, "ptnt_clncl_id", "ptnt_id", "rslt_num"))
    usable = F.when(~F.isnan("rslt_num") & (F.abs("rslt_num") < F.lit(float("inf"))), F.col("rslt_num"))
    records = (rows.select(*GROUP, "ptnt_clncl_id", "rslt_num").distinct().groupBy(*GROUP, "ptnt_clncl_id")
               .agg(F.sum(usable).alias("total"), F.count(usable).alias("results")))
    counted = records.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("record_count"), F.sum("total").alias("total"), F.sum("results").alias("results"))
    patients = rows.select(*GROUP, "ptnt_id").dropna(subset=["ptnt_id"]).distinct().groupBy(*GROUP).agg(F.count(F.lit(1)).alias("patients"))
    same = F.lit(True)
    for column in GROUP:
        same = same & counted[column].eqNullSafe(patients[column])
    return counted.join(patients, same, "left").select(
        *[counted[c] for c in GROUP], "record_count", F.coalesce("patients", F.lit(0).cast("long")).alias("patient_count"),
        F.try_divide("total", "results").alias("mean_rslt"))


FACILITY_CLINICAL_REPORT_SQL = """
WITH rows AS (
  SELECT f.fac_id, f.fac_name, c.clncl_msr_cd, p.yr_num, p.qtr_cd, c.ptnt_clncl_id, c.ptnt_id, c.rslt_num
  FROM patient_clinical c JOIN facility f ON c.fac_id = f.fac_id JOIN clinical_period p ON c.rptg_mo = p.mo_yr_cd
  WHERE c.clncl_msr_cd IS NOT NULL),
means AS (
  SELECT fac_id, clncl_msr_cd, yr_num, qtr_cd, avg(rslt_num) AS mean_rslt
  FROM (SELECT DISTINCT fac_id, clncl_msr_cd, yr_num, qtr_cd, ptnt_clncl_id, rslt_num FROM rows WHERE isfinite(rslt_num))
  GROUP BY ALL)
SELECT r.fac_id, r.fac_name, r.clncl_msr_cd, r.yr_num, r.qtr_cd, count(DISTINCT ptnt_clncl_id) AS record_count,
       count(DISTINCT ptnt_id) AS patient_count, any_value(m.mean_rslt) AS mean_rslt
FROM rows r LEFT JOIN means m USING (fac_id, clncl_msr_cd, yr_num, qtr_cd)
GROUP BY ALL
"""

PROFILED = ["patient_clinical", "clinical_answer", "facility", "clinical_period"]


def clinical_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, different values and greatest length of every column of the clinical sources."""
    return profile_columns({name: table(spark, folder, name) for name in PROFILED})


def _profile_sql(name: str, columns: dict[str, str]) -> str:
    lengths = {"text": "max(length({0}))", "number": "max(length(ltrim(CAST({0} AS VARCHAR), '-')))", "other": "CAST(NULL AS BIGINT)"}
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS source_table, '{c}' AS source_column, count(*) AS row_count, count(*) - count({c}) AS null_count, "
        f"count(DISTINCT {c}) AS distinct_count, {lengths[kind].format(c)} AS max_length FROM {name}" for c, kind in columns.items())


def _kinds(text: str = "", number: str = "", other: str = "") -> dict[str, str]:
    return {c: kind for kind, names in (("text", text), ("number", number), ("other", other)) for c in names.split()}


CLINICAL_SOURCE_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile_sql("patient_clinical", _kinds("clncl_msr_cd rptg_mo rslt_val src_sys_cd note_txt", "ptnt_clncl_id ptnt_id fac_id",
                                            "clncl_dt rslt_num creat_ts updt_ts")),
    _profile_sql("clinical_answer", _kinds("qstn_cd aswr_txt", "aswr_id ptnt_clncl_id", "aswr_num aswr_ts")),
    _profile_sql("facility", _kinds("fac_name state_cd ccn_num fac_type_cd", "fac_id", "open_dt close_dt")),
    _profile_sql("clinical_period", _kinds("mo_yr_cd mo_yr_txt qtr_cd subm_open_flag", "prd_id yr_num mo_num", "prd_start_ts prd_end_ts")),
])

TEST_COPIES = [
    CopiedTable(("SRC", "PATIENT_CLINICAL"), {"ptnt_id": "patient", "ptnt_clncl_id": "record"}, ["note_txt"]),
    CopiedTable(("SRC", "CLINICAL_ANSWER"), {"ptnt_clncl_id": "record", "aswr_id": "answer"}, ["aswr_txt"]),
]


def clinical_test_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy clinical records and answers to the test environment without real ids or free text; each record with its answers' count."""
    records, answers = copy_tables(spark, TEST_COPIES, table(spark, folder, "table_aliases"), parquet_folder_reader(spark, folder),
                                   secrets.token_hex(32), work(spark, folder, "copies"))
    counts = answers.groupBy("ptnt_clncl_id").agg(F.count(F.lit(1)).alias("aswr_rows"))
    return records.join(counts, "ptnt_clncl_id", "left").select(
        "ptnt_clncl_id", "ptnt_id", "fac_id", "clncl_msr_cd", "rptg_mo", "rslt_num", "note_txt", "creat_ts",
        F.coalesce("aswr_rows", F.lit(0).cast("long")).alias("aswr_rows"))
