"""Jobs over the supplied tables, compared with DuckDB statements of their results."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.queries import attestation, clinical, league, mapping

from .helpers import assert_same_rows, duckdb_result

PAIRS = [
    (attestation.attestation_actor_coalesce, attestation.ATTESTATION_ACTOR_COALESCE_SQL),
    (attestation.attestation_new_rows, attestation.ATTESTATION_NEW_ROWS_SQL),
    (attestation.attestation_updated_rows, attestation.ATTESTATION_UPDATED_ROWS_SQL),
    (attestation.attestation_union_new_updated, attestation.ATTESTATION_UNION_NEW_UPDATED_SQL),
    (attestation.attestation_field_mapping, attestation.ATTESTATION_FIELD_MAPPING_SQL),
    (attestation.attestation_code_translation, attestation.ATTESTATION_CODE_TRANSLATION_SQL),
    (attestation.migrate_attestations, attestation.MIGRATE_ATTESTATIONS_SQL),
    (attestation.attestation_facility_report, attestation.ATTESTATION_FACILITY_REPORT_SQL),
    (attestation.attestation_activity_log, attestation.ATTESTATION_ACTIVITY_LOG_SQL),
    (attestation.audit_actor_names, attestation.AUDIT_ACTOR_NAMES_SQL),
    (attestation.audit_narrow_decimals, attestation.AUDIT_NARROW_DECIMALS_SQL),
    (attestation.migrate_attestation_audit, attestation.MIGRATE_ATTESTATION_AUDIT_SQL),
    (attestation.audit_window_reload, attestation.AUDIT_WINDOW_RELOAD_SQL),
    (attestation.migrate_attestation_history, attestation.MIGRATE_ATTESTATION_HISTORY_SQL),
    (attestation.history_conform_to_target, attestation.HISTORY_CONFORM_TO_TARGET_SQL),
    (attestation.users_select_fields, attestation.USERS_SELECT_FIELDS_SQL),
    (attestation.user_name_columns_rename, attestation.USER_NAME_COLUMNS_RENAME_SQL),
    (clinical.clinical_concat_key, clinical.CLINICAL_CONCAT_KEY_SQL),
    (clinical.answer_time_default, clinical.ANSWER_TIME_DEFAULT_SQL),
    (clinical.clinical_date_range, clinical.CLINICAL_DATE_RANGE_SQL),
    (clinical.clinical_facility_left_join, clinical.CLINICAL_FACILITY_LEFT_JOIN_SQL),
    (clinical.clinical_period_lookup, clinical.CLINICAL_PERIOD_LOOKUP_SQL),
    (clinical.clinical_measure_translation, clinical.CLINICAL_MEASURE_TRANSLATION_SQL),
    (clinical.clinical_question_translation, clinical.CLINICAL_QUESTION_TRANSLATION_SQL),
    (clinical.clinical_answer_full_outer, clinical.CLINICAL_ANSWER_FULL_OUTER_SQL),
    (clinical.clinical_answer_join_chain, clinical.CLINICAL_ANSWER_JOIN_CHAIN_SQL),
    (clinical.clinical_prefixed_columns, clinical.CLINICAL_PREFIXED_COLUMNS_SQL),
    (clinical.clinical_prune_to_target, clinical.CLINICAL_PRUNE_TO_TARGET_SQL),
    (clinical.clinical_rule_projection, clinical.CLINICAL_RULE_PROJECTION_SQL),
    (league.league_goal_difference, league.LEAGUE_GOAL_DIFFERENCE_SQL),
    (league.league_win_ratio, league.LEAGUE_WIN_RATIO_SQL),
    (league.league_rounded_win_ratio, league.LEAGUE_ROUNDED_WIN_RATIO_SQL),
    (league.league_max_points, league.LEAGUE_MAX_POINTS_SQL),
    (league.league_rows_at_max_points, league.LEAGUE_ROWS_AT_MAX_POINTS_SQL),
    (league.league_first_at_max_points, league.LEAGUE_FIRST_AT_MAX_POINTS_SQL),
    (league.league_best_goal_difference, league.LEAGUE_BEST_GOAL_DIFFERENCE_SQL),
    (league.league_best_goal_difference_first, league.LEAGUE_BEST_GOAL_DIFFERENCE_FIRST_SQL),
    (league.league_smallest_goal_difference, league.LEAGUE_SMALLEST_GOAL_DIFFERENCE_SQL),
    (league.league_most_draws, league.LEAGUE_MOST_DRAWS_SQL),
    (league.league_most_draws_first, league.LEAGUE_MOST_DRAWS_FIRST_SQL),
    (league.league_top_win_rate, league.LEAGUE_TOP_WIN_RATE_SQL),
    (league.league_top_win_rate_rounded, league.LEAGUE_TOP_WIN_RATE_ROUNDED_SQL),
    (league.league_points_table, league.LEAGUE_POINTS_TABLE_SQL),
    (league.league_top_scorers, league.LEAGUE_TOP_SCORERS_SQL),
    (attestation.attestation_actor_share, attestation.ATTESTATION_ACTOR_SHARE_SQL),
    (clinical.clinical_orphan_answers, clinical.CLINICAL_ORPHAN_ANSWERS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_statement(spark, folder, query, sql):
    assert_same_rows(query(spark, folder), folder, sql)


def _numbers(df, column):
    return sorted(r[0] for r in df.select(column).collect())


def test_migrate_patient_clinical(spark, folder):
    out = clinical.migrate_patient_clinical(spark, folder)
    assert_same_rows(out, folder, clinical.MIGRATE_PATIENT_CLINICAL_SQL, drop=("ptnt_clncl_sk",))
    assert _numbers(out, "ptnt_clncl_sk") == list(range(5_000_001, 5_000_001 + out.count()))


def test_migrate_clinical_answers(spark, folder):
    out = clinical.migrate_clinical_answers(spark, folder)
    assert_same_rows(out, folder, clinical.MIGRATE_CLINICAL_ANSWERS_SQL, drop=("aswr_time",))
    assert out.filter(F.col("aswr_time").isNull()).count() == 0


def test_migrate_clinical_data(spark, folder):
    out = clinical.migrate_clinical_data(spark, folder)
    assert_same_rows(out, folder, clinical.MIGRATE_CLINICAL_DATA_SQL, drop=("load_time",))
    assert out.select("load_time").distinct().count() == 1


def test_migrate_clinical_time_periods(spark, folder):
    out = clinical.migrate_clinical_time_periods(spark, folder)
    assert_same_rows(out, folder, clinical.MIGRATE_CLINICAL_TIME_PERIODS_SQL, drop=("time_prd_sk",))
    assert _numbers(out, "time_prd_sk") == list(range(1, out.count() + 1))


def test_patient_key_fill(spark, folder):
    out = clinical.patient_key_fill(spark, folder)
    kept = out.filter(F.col("ptnt_id").isNotNull())
    assert_same_rows(kept, folder, clinical.PATIENT_KEY_FILL_KEPT_SQL)
    minted = out.filter(F.col("ptnt_id").isNull())
    assert _numbers(minted, "ptnt_key") == list(range(1_000_001, 1_000_001 + minted.count()))
    _, total = duckdb_result(folder, "SELECT count(*) FROM patient_clinical")
    assert out.count() == total[0][0]


def test_sequence_ids_and_unique_records(spark, folder):
    out = clinical.clinical_sequence_ids(spark, folder)
    assert _numbers(out, "row_id") == list(range(1001, 1001 + out.count()))
    assert_same_rows(out, folder, "SELECT ptnt_clncl_id, clncl_dt FROM patient_clinical", drop=("row_id",))
    unique = clinical.patient_clinical_unique_records(spark, folder)
    assert unique.count() == unique.select("ptnt_clncl_id").distinct().count()
    latest = "SELECT ptnt_clncl_id, max(updt_ts) AS u FROM patient_clinical GROUP BY ptnt_clncl_id"
    _, rows = duckdb_result(folder, latest)
    assert {(r.ptnt_clncl_id, r.updt_ts) for r in unique.collect()} == set(rows)


def test_mapping_checks(spark, folder):
    errors = {r.target_column: r.reason for r in mapping.mapping_rule_errors(spark, folder).collect()}
    assert errors == {"BAD_CMD": "unknown command", "BAD_ARGS": "arguments", "BAD_FUNC": "unknown function",
                      "BAD_TABLE": "unknown table", "EMPTY_RULE": "empty"}
    sources = {(r.target_table, r.alias_tbl): r.phys_tbl for r in mapping.mapping_source_tables(spark, folder).collect()}
    assert sources[("PTNT_CLNCL_DATA", "PTNT_CLNCL_PRD")] == "patient_clinical"
    assert sources[("PTNT_CLNCL", "FACILITY")] == "facility"
    assert sources[("PTNT_CLNCL_QA", "NO_SUCH_TABLE")] is None


def test_mapping_target_coverage(spark, folder):
    rows = mapping.mapping_target_coverage(spark, folder).collect()
    bad = {r.target_column for r in rows if not r.applicable}
    assert bad == {"BAD_CMD", "BAD_ARGS", "BAD_FUNC", "BAD_TABLE", "EMPTY_RULE"}
    by_column = {(r.target_table, r.target_column): r for r in rows}
    assert by_column[("PTNT_CLNCL", "FAC_NAME")].source_tables == "SRC.PATIENT_CLINICAL,SRC.FACILITY"
    assert by_column[("PTNT_CLNCL", "PTNT_CLNCL_SK")].command == "CUSTOM GENERATE_SEQ"


def test_audit_late_arrivals(spark, folder):
    out = attestation.audit_late_arrivals(spark, folder)
    path = os.path.join(folder, "attestation_audit.parquet")
    sql = f"""
    WITH t AS (SELECT audt_id, fac_atsttn_id, audt_ts, file_row_number AS pos
               FROM read_parquet('{path}', file_row_number = true)),
    m AS (SELECT *, max(audt_ts) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
          FROM t)
    SELECT audt_id, fac_atsttn_id, audt_ts, newest_before,
           (epoch_us(newest_before) - epoch_us(audt_ts)) / 86400000000.0 AS delay_days
    FROM m WHERE audt_ts < newest_before - INTERVAL 1 DAY
    """
    assert_same_rows(out, folder, sql)
    assert out.count() > 0


LATEST_ATTESTATION_SQL = """
SELECT fac_atsttn_id, max(updt_ts) AS updt_ts,
       max(creat_ts) FILTER (WHERE updt_ts IS NOT DISTINCT FROM m) AS creat_ts
FROM (SELECT *, max(updt_ts) OVER (PARTITION BY fac_atsttn_id) AS m FROM attestation)
GROUP BY fac_atsttn_id
"""


def test_attestation_latest_and_current_state(spark, folder):
    _, expected = duckdb_result(folder, LATEST_ATTESTATION_SQL)
    latest = {r[0]: (r[1], r[2]) for r in expected}
    rows = attestation.attestation_latest_per_id(spark, folder).collect()
    assert len(rows) == len(latest) == len({r.fac_atsttn_id for r in rows})
    assert {r.fac_atsttn_id: (r.updt_ts, r.creat_ts) for r in rows} == latest
    dropped = {r.fac_atsttn_id for r in rows if r.creat_by_name is None and r.updt_by_name is None}
    current = attestation.attestation_current_state(spark, folder)
    again = attestation.attestation_current_state(spark, folder).collect()
    assert current.count() == len(again) == len(latest) - len(dropped)
    ids = [r.fac_atsttn_id for r in again]
    assert len(ids) == len(set(ids)) and not set(ids) & dropped


def test_fused_actor_join_equals_split_and_union(spark, folder):
    from tablewright.plans.attestation import with_actor_names, with_actor_names_split
    from tablewright.queries.tables import table
    rows = table(spark, folder, "attestation")
    users = table(spark, folder, "portal_users").select("user_name", "first_name", "last_name")
    fused = with_actor_names(rows, users)
    split = with_actor_names_split(rows, users).select(*fused.columns)
    assert Counter(map(tuple, fused.collect())) == Counter(map(tuple, split.collect()))
