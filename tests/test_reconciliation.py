"""Reconciliation reports against their DuckDB statements."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.queries import reconciliation
from tablewright.queries.tables import table, target_database
from tests.helpers import assert_same_rows

REPORTS = ["attestation_version_timeline", "facility_attestation_gaps", "history_audit_reconciliation", "unknown_actor_names"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_its_statement(spark, sf, name):
    assert_same_rows(getattr(reconciliation, name)(spark, sf), sf, getattr(reconciliation, f"{name.upper()}_SQL"))


def test_versions_need_one_shuffle_and_count_copies_once(spark, tmp_path, capsys):
    # Made-up audit rows of two attestations; some were delivered twice.
    day = lambda d: datetime(2024, 1, d)
    rows = [(1, day(1), "INSERT", 7, "a"), (2, day(2), None, 7, None), (3, day(2), " delete", 7, "b"), (4, day(4), "UPDATE", 7, "c"), (5, day(1), "INSERT", 8, "d")]
    (spark.createDataFrame(rows + rows[1:4], "audt_id long, audt_ts timestamp_ntz, audt_oprtn_name string, fac_atsttn_id long, atsttn_cd string")
     .withColumns({"fac_id": F.lit(None).cast("long"), **{c: F.lit(None).cast("string") for c in ("na_rsn_txt", "on_bhlf_of_name", "audt_user_name")}})
     .repartition(3).write.parquet(str(tmp_path / "attestation_audit.parquet")))
    versions = reconciliation.attestation_version_timeline(spark, str(tmp_path))
    versions.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    found = sorted((r.fac_atsttn_id, r.version_num, r.audt_id, r.atsttn_cd, r.valid_to) for r in versions.collect())
    assert found == [(7, 1, 1, "a", day(2)), (7, 2, 2, None, day(2)), (7, 3, 4, "c", None), (8, 1, 5, "d", None)]


def test_quarantine_and_ready_rows_make_up_the_table(spark, sf):
    joined = reconciliation.patient_clinical_quarantine(spark, sf).withColumn("reasons", F.array_join("reasons", ","))
    statement = reconciliation.PATIENT_CLINICAL_QUARANTINE_SQL.replace("SELECT * FROM checked", "SELECT * REPLACE (array_to_string(reasons, ',') AS reasons) FROM checked")
    assert_same_rows(joined, sf, statement)
    ready = spark.table(f"`{target_database(spark, sf)}`.`patient_clinical_ready`")
    assert ready.count() + joined.count() == table(spark, sf, "patient_clinical").count()


def test_losses_equal_what_the_targets_lack(spark, sf):
    from tablewright.queries.attestation import migrate_attestation_audit, migrate_attestations
    lost = {(r.source_table, r.source_column): r for r in reconciliation.attestation_migration_losses(spark, sf).collect()}
    assert len(lost) == 11 + 15 + 17
    for source, migrated, names in (("attestation", migrate_attestations, {"fac_id": "org_id", "yr_cd": "prfmnc_yr_num"}),
                                    ("attestation_audit", migrate_attestation_audit, {"yr_cd": "prfmnc_yr_num", "fac_atsttn_msrmnt_id": "mdcr_fac_atsttn_type_id"})):
        there = migrated(spark, sf).agg(*[F.count(t).alias(s) for s, t in names.items()]).first()
        for column in names:
            row = lost[source, column]
            assert row.source_values - row.lost_values == there[column]
