"""Clinical jobs: record-level rules, lookups, joins, numbering and mapping-driven targets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import codes as code_tables
from tablewright.functions.columns import concat_columns, default_text, default_timestamp
from tablewright.operators.joins import FULL, LEFT, Edge, equi_join, join_chain, lookup_dimension
from tablewright.operators.rows import filter_date_range, latest_per_key
from tablewright.operators.schema import prefix_columns, prune_to_target, schema_of
from tablewright.operators.sequence import fill_sequence, number_rows
from tablewright.plans.mapping import build_target
from tablewright.plans.rules import read_rules, tables_of
from tablewright.plans.runs import Migration, load_target
from tablewright.queries.tables import table, target_database, work
from tablewright.sources.catalog import TableReader, parquet_folder_reader
from tablewright.sources.loads import LoadRecord, ensure_load_table, loaded_rows
from tablewright.sources.sinks import write_parquet

# The existing clinical target tables: column names, order and types.
PTNT_CLNCL_TARGET = schema_of([
    ("ptnt_clncl_sk", "bigint"), ("ptnt_clncl_id", "bigint"), ("ptnt_id", "bigint"), ("org_id", "decimal(38,0)"),
    ("fac_name", "string"), ("state_cd", "string"), ("msr_desc", "string"), ("rptg_prd_id", "bigint"),
    ("rslt_txt", "string"), ("src_key", "string"), ("sys_creat_time", "timestamp"),
    ("sys_updt_time", "timestamp"), ("clncl_dt", "timestamp"), ("rslt_num", "double")])
PTNT_CLNCL_ASWR_TARGET = schema_of([
    ("aswr_id", "bigint"), ("ptnt_clncl_id", "bigint"), ("ptnt_id", "bigint"), ("qstn_txt", "string"),
    ("aswr_val", "string"), ("aswr_time", "timestamp"), ("aswr_sk", "bigint")])
PTNT_CLNCL_DATA_TARGET = schema_of([
    ("ptnt_clncl_id", "bigint"), ("aswr_id", "bigint"), ("msr_cd", "string"), ("qstn_cd", "string"),
    ("data_key", "string"), ("load_time", "timestamp")])
PTNT_CLNCL_TIME_PRD_TARGET = schema_of([
    ("prd_id", "bigint"), ("mo_yr_txt", "string"), ("yr_num", "decimal(4,0)"), ("qtr_txt", "string"),
    ("open_flag", "string"), ("prd_start_time", "timestamp"), ("time_prd_sk", "bigint")])
TARGETS = {"PTNT_CLNCL": PTNT_CLNCL_TARGET, "PTNT_CLNCL_ASWR": PTNT_CLNCL_ASWR_TARGET,
           "PTNT_CLNCL_DATA": PTNT_CLNCL_DATA_TARGET, "PTNT_CLNCL_TIME_PRD": PTNT_CLNCL_TIME_PRD_TARGET}

RUN_START = datetime(2027, 1, 2)
CLINICAL_START = 1_000_000
SEQUENCE_START = 1000
DATE_RANGE = ("2021-01-01 00:00:00", "2022-01-01 00:00:00")


def patient_key_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's patient id, or a new one from 1000001 up where it is missing."""
    rows = table(spark, folder, "patient_clinical").select("ptnt_clncl_id", "ptnt_id")
    return fill_sequence(rows, ["ptnt_id"], CLINICAL_START, "ptnt_key")


def clinical_concat_key(spark: SparkSession, folder: str) -> DataFrame:
    """Source system code immediately followed by the record id; null if either is null."""
    rows = table(spark, folder, "patient_clinical")
    return rows.select("ptnt_clncl_id", "src_sys_cd",
                       concat_columns([F.col("src_sys_cd"), F.col("ptnt_clncl_id")]).alias("src_key"))


def answer_time_default(spark: SparkSession, folder: str, now: datetime = RUN_START) -> DataFrame:
    """An answer's own time, else the run's start time (same wall clock, no zone)."""
    rows = table(spark, folder, "clinical_answer")
    return rows.select("aswr_id", default_timestamp([F.col("aswr_ts")], now, T.TimestampNTZType())
                       .alias("answer_time"))


def answer_text_default(spark: SparkSession, folder: str) -> DataFrame:
    """An answer's text, else its number as text, else 'NO_ANSWER'."""
    rows = table(spark, folder, "clinical_answer")
    return rows.select("aswr_id", default_text([F.col("aswr_txt"), F.col("aswr_num")], "no_answer")
                       .alias("answer_text"))


def clinical_date_range(spark: SparkSession, folder: str, window: tuple = DATE_RANGE) -> DataFrame:
    """Clinical records dated in the half-open range; the filter reaches the Parquet scan."""
    rows = table(spark, folder, "patient_clinical")
    return filter_date_range(rows, "clncl_dt", *window)


def clinical_facility_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every clinical record with its facility's attributes when there is one."""
    rows = table(spark, folder, "patient_clinical").select("ptnt_clncl_id", "fac_id")
    names = {"fac_name": "fac_name", "state_cd": "state_cd", "fac_type_cd": "fac_type_cd"}
    return lookup_dimension(rows, F.col("fac_id"), table(spark, folder, "facility"), "fac_id", names)


def clinical_period_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting period id and quarter of each record by its month code (one period row)."""
    rows = table(spark, folder, "patient_clinical").select("ptnt_clncl_id", "rptg_mo")
    return lookup_dimension(rows, F.col("rptg_mo"), table(spark, folder, "clinical_period"), "mo_yr_cd",
                            {"prd_id": "prd_id", "qtr_cd": "qtr_cd"})


def clinical_measure_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Each measure code with its CLINICAL_MEASURE description, 'UNK' when unlisted."""
    codes = code_tables.code_table(table(spark, folder, "code_values"), "CLINICAL_MEASURE")
    rows = table(spark, folder, "patient_clinical").select("ptnt_clncl_id", "clncl_msr_cd")
    return code_tables.translate(rows, "clncl_msr_cd", codes, "msr_desc")


def clinical_question_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Each answer's question code with its QUESTION text, 'UNK' when unlisted."""
    codes = code_tables.code_table(table(spark, folder, "code_values"), "QUESTION")
    rows = table(spark, folder, "clinical_answer").select("aswr_id", "qstn_cd")
    return code_tables.translate(rows, "qstn_cd", codes, "qstn_txt")


def clinical_answer_full_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical records and answers fully outer-joined on the record id, both keys kept."""
    clinical = table(spark, folder, "patient_clinical").select(
        F.col("ptnt_clncl_id").alias("clncl_ptnt_clncl_id"), "clncl_msr_cd")
    answers = table(spark, folder, "clinical_answer").select(
        F.col("ptnt_clncl_id").alias("aswr_ptnt_clncl_id"), "aswr_id", "qstn_cd")
    joined = equi_join(clinical, answers, F.col("clncl_ptnt_clncl_id"), F.col("aswr_ptnt_clncl_id"), FULL)
    return joined.select("clncl_ptnt_clncl_id", "clncl_msr_cd", "aswr_ptnt_clncl_id", "aswr_id", "qstn_cd")


def clinical_answer_join_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Answers chained to their record, its facility and its reporting period by left joins."""
    frames = {
        "A": prefix_columns(table(spark, folder, "clinical_answer").select("aswr_id", "ptnt_clncl_id"),
                            "SRC", "CLINICAL_ANSWER"),
        "C": prefix_columns(table(spark, folder, "patient_clinical").select(
            "ptnt_clncl_id", "ptnt_id", "fac_id", "rptg_mo"), "SRC", "PATIENT_CLINICAL"),
        "F": prefix_columns(table(spark, folder, "facility").select("fac_id", "fac_name"), "SRC", "FACILITY"),
        "P": prefix_columns(table(spark, folder, "clinical_period").select("mo_yr_cd", "prd_id"),
                            "SRC", "CLINICAL_PERIOD"),
    }
    edges = [Edge("A", "ptnt_clncl_id", "C", "ptnt_clncl_id", LEFT), Edge("C", "fac_id", "F", "fac_id", LEFT),
             Edge("C", "rptg_mo", "P", "mo_yr_cd", LEFT)]
    names = {("A", "ptnt_clncl_id"): "SRC__CLINICAL_ANSWER__ptnt_clncl_id",
             ("C", "ptnt_clncl_id"): "SRC__PATIENT_CLINICAL__ptnt_clncl_id",
             ("C", "fac_id"): "SRC__PATIENT_CLINICAL__fac_id", ("F", "fac_id"): "SRC__FACILITY__fac_id",
             ("C", "rptg_mo"): "SRC__PATIENT_CLINICAL__rptg_mo", ("P", "mo_yr_cd"): "SRC__CLINICAL_PERIOD__mo_yr_cd"}
    joined = join_chain(frames, edges, names)
    return joined.select(F.col("SRC__CLINICAL_ANSWER__aswr_id").alias("aswr_id"),
                         F.col("SRC__CLINICAL_ANSWER__ptnt_clncl_id").alias("ptnt_clncl_id"),
                         F.col("SRC__PATIENT_CLINICAL__ptnt_id").alias("ptnt_id"),
                         F.col("SRC__FACILITY__fac_name").alias("fac_name"),
                         F.col("SRC__CLINICAL_PERIOD__prd_id").alias("prd_id"))


def clinical_sequence_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All clinical records numbered 1001 ... 1000+N without gaps."""
    rows = table(spark, folder, "patient_clinical").select("ptnt_clncl_id", "clncl_dt")
    return number_rows(rows, SEQUENCE_START, "row_id").select("row_id", "ptnt_clncl_id", "clncl_dt")


def clinical_prefixed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical records with every column renamed SRC__PATIENT_CLINICAL__<column>."""
    return prefix_columns(table(spark, folder, "patient_clinical"), "SRC", "PATIENT_CLINICAL")


def clinical_prune_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical records cut to the columns the PTNT_CLNCL target also has."""
    mapping = table(spark, folder, "mapping_rules")
    target_columns = [r.target_column for r in read_rules(mapping, "PTNT_CLNCL") if r.target_column]
    return prune_to_target(table(spark, folder, "patient_clinical"), target_columns)


# Rule commands that need no join, lookup or numbering.
ROW_RULES = {("FROM",), ("CUSTOM", "TEXT"), ("CUSTOM", "CONCATENATE_COLUMNS"), ("CUSTOM", "TIMESTAMP")}


def clinical_rule_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The join-free, lookup-free PTNT_CLNCL rules evaluated on clinical records."""
    rules = [r for r in read_rules(table(spark, folder, "mapping_rules"), "PTNT_CLNCL")
             if (r.command == "FROM" or (r.command, *r.args[:1]) in ROW_RULES)
             and r.target_column and all(t == ("SRC", "PATIENT_CLINICAL") for t in tables_of(r))]
    reader = {("SRC", "PATIENT_CLINICAL"): table(spark, folder, "patient_clinical")}
    rows = build_target(spark, rules, lambda db, tbl: reader[(db, tbl)], conform=False)
    order = [f.name for f in PTNT_CLNCL_TARGET.fields if f.name in rows.columns]
    return rows.select(*order, *[c for c in rows.columns if c not in order])


def patient_clinical_unique_records(spark: SparkSession, folder: str) -> DataFrame:
    """One clinical record per id: the latest update (null oldest), then latest creation."""
    return latest_per_key(table(spark, folder, "patient_clinical"), ["ptnt_clncl_id"], ["updt_ts", "creat_ts"])


def clinical_migration(spark: SparkSession, folder: str, reader: TableReader | None = None) -> Migration:
    """The folder's mapping document; sources are the folder's files unless ``reader`` opens them elsewhere."""
    return Migration(table(spark, folder, "mapping_rules"), table(spark, folder, "table_aliases"), table(spark, folder, "code_values"),
                     reader or parquet_folder_reader(spark, folder))


def mapped_rows(spark: SparkSession, folder: str, target: str, now: datetime | None = None,
                **options) -> DataFrame:
    """The rows of a clinical target built from the folder's mapping document, not loaded anywhere."""
    return clinical_migration(spark, folder).rows(spark, target, TARGETS[target], now=now, **options)


def _load_mapped(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Add a mapped target's rows to its table, once for each state of the source files, and return them as written."""
    name = f"`{target_database(spark, folder)}`.`{target.lower()}`"
    ensure_load_table(spark, name, TARGETS[target], work(spark, folder, "targets", target.lower()))
    record = LoadRecord(spark, work(spark, folder, "loads"), f"load_{target.lower()}")
    load_id = load_target(spark, clinical_migration(spark, folder), target, name, record, TARGETS[target])
    return loaded_rows(spark, name, load_id)


def migrate_patient_clinical(spark: SparkSession, folder: str) -> DataFrame:
    """Build and load the PTNT_CLNCL target from its mapping rules."""
    return _load_mapped(spark, folder, "PTNT_CLNCL")


def migrate_clinical_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Build and load the PTNT_CLNCL_ASWR target from its mapping rules."""
    return _load_mapped(spark, folder, "PTNT_CLNCL_ASWR")


def migrate_clinical_data(spark: SparkSession, folder: str) -> DataFrame:
    """Build and load the PTNT_CLNCL_DATA target from its mapping rules."""
    return _load_mapped(spark, folder, "PTNT_CLNCL_DATA")


def migrate_clinical_time_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Build and load the PTNT_CLNCL_TIME_PRD target from its mapping rules."""
    return _load_mapped(spark, folder, "PTNT_CLNCL_TIME_PRD")


def patient_clinical_parquet_export(spark: SparkSession, folder: str, mode: str = "overwrite") -> DataFrame:
    """Write the PTNT_CLNCL target as a Parquet folder and read it back."""
    path = work(spark, folder, "exports", "ptnt_clncl")
    write_parquet(mapped_rows(spark, folder, "PTNT_CLNCL"), path, mode)
    return spark.read.parquet(path)


CLINICAL_CONCAT_KEY_SQL = """
SELECT ptnt_clncl_id, src_sys_cd, src_sys_cd || CAST(ptnt_clncl_id AS VARCHAR) AS src_key
FROM patient_clinical
"""

ANSWER_TIME_DEFAULT_SQL = """
SELECT aswr_id, coalesce(aswr_ts, TIMESTAMP '2027-01-02 00:00:00') AS answer_time FROM clinical_answer
"""

CLINICAL_DATE_RANGE_SQL = """
SELECT * FROM patient_clinical
WHERE clncl_dt >= TIMESTAMP '2021-01-01 00:00:00' AND clncl_dt < TIMESTAMP '2022-01-01 00:00:00'
"""

CLINICAL_FACILITY_LEFT_JOIN_SQL = """
SELECT c.ptnt_clncl_id, c.fac_id, f.fac_name, f.state_cd, f.fac_type_cd
FROM patient_clinical c LEFT JOIN facility f ON c.fac_id = f.fac_id
"""

CLINICAL_PERIOD_LOOKUP_SQL = """
SELECT c.ptnt_clncl_id, c.rptg_mo, p.prd_id, p.qtr_cd
FROM patient_clinical c LEFT JOIN clinical_period p ON c.rptg_mo = p.mo_yr_cd
"""

CLINICAL_MEASURE_TRANSLATION_SQL = """
WITH codes AS (
  SELECT code_val, arg_min(code_desc, seq_num) AS code_desc
  FROM code_values WHERE code_tbl_name = 'CLINICAL_MEASURE' AND code_val IS NOT NULL GROUP BY code_val)
SELECT c.ptnt_clncl_id, c.clncl_msr_cd,
       CASE WHEN k.code_val IS NULL THEN 'UNK' ELSE k.code_desc END AS msr_desc
FROM patient_clinical c LEFT JOIN codes k ON c.clncl_msr_cd = k.code_val
"""

CLINICAL_QUESTION_TRANSLATION_SQL = """
WITH codes AS (
  SELECT code_val, arg_min(code_desc, seq_num) AS code_desc
  FROM code_values WHERE code_tbl_name = 'QUESTION' AND code_val IS NOT NULL GROUP BY code_val)
SELECT a.aswr_id, a.qstn_cd, CASE WHEN k.code_val IS NULL THEN 'UNK' ELSE k.code_desc END AS qstn_txt
FROM clinical_answer a LEFT JOIN codes k ON a.qstn_cd = k.code_val
"""

CLINICAL_ANSWER_FULL_OUTER_SQL = """
SELECT c.ptnt_clncl_id AS clncl_ptnt_clncl_id, c.clncl_msr_cd, a.ptnt_clncl_id AS aswr_ptnt_clncl_id,
       a.aswr_id, a.qstn_cd
FROM patient_clinical c FULL OUTER JOIN clinical_answer a ON c.ptnt_clncl_id = a.ptnt_clncl_id
"""

CLINICAL_ANSWER_JOIN_CHAIN_SQL = """
SELECT a.aswr_id, a.ptnt_clncl_id, c.ptnt_id, f.fac_name, p.prd_id
FROM clinical_answer a
LEFT JOIN patient_clinical c ON a.ptnt_clncl_id = c.ptnt_clncl_id
LEFT JOIN facility f ON c.fac_id = f.fac_id
LEFT JOIN clinical_period p ON c.rptg_mo = p.mo_yr_cd
"""

CLINICAL_PREFIXED_COLUMNS_SQL = """
SELECT ptnt_clncl_id AS SRC__PATIENT_CLINICAL__ptnt_clncl_id, ptnt_id AS SRC__PATIENT_CLINICAL__ptnt_id,
       fac_id AS SRC__PATIENT_CLINICAL__fac_id, clncl_msr_cd AS SRC__PATIENT_CLINICAL__clncl_msr_cd,
       clncl_dt AS SRC__PATIENT_CLINICAL__clncl_dt, rptg_mo AS SRC__PATIENT_CLINICAL__rptg_mo,
       rslt_val AS SRC__PATIENT_CLINICAL__rslt_val, rslt_num AS SRC__PATIENT_CLINICAL__rslt_num,
       src_sys_cd AS SRC__PATIENT_CLINICAL__src_sys_cd, note_txt AS SRC__PATIENT_CLINICAL__note_txt,
       creat_ts AS SRC__PATIENT_CLINICAL__creat_ts, updt_ts AS SRC__PATIENT_CLINICAL__updt_ts
FROM patient_clinical
"""

CLINICAL_PRUNE_TO_TARGET_SQL = "SELECT ptnt_clncl_id, ptnt_id, clncl_dt, rslt_num FROM patient_clinical"

CLINICAL_RULE_PROJECTION_SQL = """
SELECT ptnt_clncl_id, ptnt_id, fac_id AS org_id, coalesce(rslt_val, 'NONE') AS rslt_txt,
       src_sys_cd || CAST(ptnt_clncl_id AS VARCHAR) AS src_key,
       creat_ts AS sys_creat_time, coalesce(creat_ts, updt_ts) AS sys_updt_time, clncl_dt, rslt_num
FROM patient_clinical
"""

# The mapped targets without their minted keys and run times, which are
# checked by their properties instead.
MIGRATE_PATIENT_CLINICAL_SQL = """
WITH codes AS (
  SELECT code_val, arg_min(code_desc, seq_num) AS code_desc
  FROM code_values WHERE code_tbl_name = 'CLINICAL_MEASURE' AND code_val IS NOT NULL GROUP BY code_val)
SELECT c.ptnt_clncl_id, c.ptnt_id, c.fac_id AS org_id, f.fac_name, f.state_cd,
       CASE WHEN k.code_val IS NULL THEN 'UNK' ELSE k.code_desc END AS msr_desc, p.prd_id AS rptg_prd_id,
       coalesce(c.rslt_val, 'NONE') AS rslt_txt, c.src_sys_cd || CAST(c.ptnt_clncl_id AS VARCHAR) AS src_key,
       c.creat_ts AS sys_creat_time, coalesce(c.creat_ts, c.updt_ts) AS sys_updt_time, c.clncl_dt, c.rslt_num
FROM patient_clinical c
LEFT JOIN facility f ON c.fac_id = f.fac_id
LEFT JOIN codes k ON c.clncl_msr_cd = k.code_val
LEFT JOIN clinical_period p ON c.rptg_mo = p.mo_yr_cd
"""

MIGRATE_CLINICAL_ANSWERS_SQL = """
WITH codes AS (
  SELECT code_val, arg_min(code_desc, seq_num) AS code_desc
  FROM code_values WHERE code_tbl_name = 'QUESTION' AND code_val IS NOT NULL GROUP BY code_val)
SELECT a.aswr_id, a.ptnt_clncl_id, c.ptnt_id,
       CASE WHEN k.code_val IS NULL THEN 'UNK' ELSE k.code_desc END AS qstn_txt,
       coalesce(a.aswr_txt, CAST(a.aswr_num AS VARCHAR)) AS aswr_val, a.aswr_id AS aswr_sk
FROM clinical_answer a
LEFT JOIN patient_clinical c ON a.ptnt_clncl_id = c.ptnt_clncl_id
LEFT JOIN codes k ON a.qstn_cd = k.code_val
"""

MIGRATE_CLINICAL_DATA_SQL = """
SELECT coalesce(a.ptnt_clncl_id, c.ptnt_clncl_id) AS ptnt_clncl_id, a.aswr_id,
       coalesce(c.clncl_msr_cd, 'UNKNOWN') AS msr_cd, a.qstn_cd,
       CAST(c.ptnt_clncl_id AS VARCHAR) || a.qstn_cd AS data_key
FROM patient_clinical c FULL OUTER JOIN clinical_answer a ON c.ptnt_clncl_id = a.ptnt_clncl_id
"""

MIGRATE_CLINICAL_TIME_PERIODS_SQL = """
SELECT prd_id, mo_yr_txt, CAST(yr_num AS DECIMAL(4,0)) AS yr_num, qtr_cd || CAST(yr_num AS VARCHAR) AS qtr_txt,
       coalesce(subm_open_flag, 'N') AS open_flag, prd_start_ts AS prd_start_time
FROM clinical_period
"""

PATIENT_KEY_FILL_KEPT_SQL = """
SELECT ptnt_clncl_id, ptnt_id, ptnt_id AS ptnt_key FROM patient_clinical WHERE ptnt_id IS NOT NULL
"""


def clinical_orphan_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Per question code, answers whose record id names no clinical record, and answers with no id.

    Answers that would load with empty clinical values. The lookup is a
    left-anti join on the record id (records reduced to their distinct ids
    first), then a count per question code combined map-side.
    """
    answers = table(spark, folder, "clinical_answer").select("qstn_cd", "ptnt_clncl_id")
    records = table(spark, folder, "patient_clinical").select(F.col("ptnt_clncl_id").alias("_id")).dropDuplicates()
    unmatched = equi_join(answers, records, F.col("ptnt_clncl_id"), F.col("_id"), "left_anti")
    return (unmatched.groupBy("qstn_cd")
            .agg(F.count("ptnt_clncl_id").alias("orphan_answers"),
                 F.count(F.when(F.col("ptnt_clncl_id").isNull(), 1)).alias("null_id_answers")))


CLINICAL_ORPHAN_ANSWERS_SQL = """
SELECT a.qstn_cd, count(a.ptnt_clncl_id) AS orphan_answers,
       count(CASE WHEN a.ptnt_clncl_id IS NULL THEN 1 END) AS null_id_answers
FROM clinical_answer a
WHERE a.ptnt_clncl_id IS NULL OR a.ptnt_clncl_id NOT IN (SELECT ptnt_clncl_id FROM patient_clinical
                                                         WHERE ptnt_clncl_id IS NOT NULL)
GROUP BY a.qstn_cd
"""
