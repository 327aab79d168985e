"""Physical plans: no Python per row, pushdown, map-side combining, group limits, stable results."""


import pytest
from pyspark.sql import functions as F

from tablewright.operators.ranking import rows_at_max
from tablewright.operators.rows import latest_per_key
from tablewright.operators.sequence import number_rows
from tablewright.queries import attestation, clinical, league

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", [
    attestation.migrate_attestations, attestation.attestation_latest_per_id, attestation.audit_narrow_decimals,
    clinical.migrate_patient_clinical, clinical.migrate_clinical_data, clinical.clinical_answer_join_chain,
    clinical.clinical_measure_translation, league.league_points_table, league.league_top_win_rate,
], ids=lambda q: q.__name__)
def test_no_python_runs_per_row(spark, sf, capsys, query):
    plan = plan_of(query(spark, sf), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_date_range_reaches_the_scan(spark, sf, capsys):
    plan = plan_of(clinical.clinical_date_range(spark, sf), capsys)
    assert "LessThan(clncl_dt" in plan and "GreaterThanOrEqual(clncl_dt" in plan


def test_projection_prunes_the_scan(spark, sf, capsys):
    plan = plan_of(clinical.clinical_facility_left_join(spark, sf), capsys)
    assert "ReadSchema: struct<ptnt_clncl_id:bigint,fac_id:decimal(38,0)>" in plan


def test_latest_row_combines_before_the_shuffle(spark, sf, capsys):
    plan = plan_of(attestation.attestation_latest_per_id(spark, sf), capsys)
    # A partial aggregate on the map side and a final one after the exchange; no window.
    assert plan.count("Aggregate (") >= 2 and "Window" not in plan


def test_top_k_limits_groups_before_the_shuffle(spark, sf, capsys):
    plan = plan_of(league.league_top_win_rate(spark, sf), capsys)
    assert plan.count("WindowGroupLimit") >= 2


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") % 13).alias("k"), (F.col("id") * 7 % 101).alias("v"),
                                     F.col("id").cast("timestamp").alias("ts"))
    for parts in (1, 5, 17):
        again = df.repartition(parts)
        assert sorted(rows_at_max(again, "v", ["k"]).collect()) == sorted(rows_at_max(df, "v", ["k"]).collect())
        assert sorted(latest_per_key(again, ["k"], ["ts"]).collect()) == sorted(latest_per_key(df, ["k"], ["ts"]).collect())
        numbered = number_rows(again, 0, "n", order_by=[F.col("v"), F.col("ts")], partition_by=["k"])
        baseline = number_rows(df, 0, "n", order_by=[F.col("v"), F.col("ts")], partition_by=["k"])
        assert sorted(numbered.collect()) == sorted(baseline.collect())


def test_cluster_settings_scale_with_input():
    from tablewright.session import cluster_conf
    small = cluster_conf(10 << 30, 64)
    large = cluster_conf(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.enabled"] == "true"
