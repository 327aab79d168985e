"""Document previews, column profiles, test copies, CSV checks and clinical reports."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import types as T

from tablewright.operators.profile import profile_columns
from tablewright.operators.pseudonyms import pseudonyms
from tablewright.operators.schema import schema_of
from tablewright.plans.mapping import build_target
from tablewright.plans.rules import Rule, split_rule
from tablewright.queries import clinical_reports
from tablewright.sources.files import read_csv_checked
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_equal_their_statements(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    if not os.path.isdir(folder):
        pytest.skip("this copy of the tables isn't there")
    assert_same_rows(clinical_reports.facility_clinical_report(spark, folder), folder, clinical_reports.FACILITY_CLINICAL_REPORT_SQL)
    assert_same_rows(clinical_reports.clinical_source_profile(spark, folder), folder, clinical_reports.CLINICAL_SOURCE_PROFILE_SQL)


def test_profile_of_unusual_values(spark):
    # Made-up values: signed zeros, NaN, long texts that differ at their end, an accent written in two ways.
    rows = [(0.0, "é", -120), (-0.0, "é", 7), (float("nan"), "x" * 100 + "a", None), (float("nan"), "x" * 100 + "b", 7), (None, "", 0)]
    out = {r.source_column: r[2:] for r in profile_columns({"T": spark.createDataFrame(rows, "d double, s string, n int")}).collect()}
    assert out == {"d": (5, 1, 2, None), "s": (5, 0, 5, 101), "n": (5, 1, 3, 3)}


def test_new_ids_are_unique_stable_and_apart_from_old_ones(spark):
    ids = spark.range(-500, 3000).withColumnRenamed("id", "a").union(spark.createDataFrame([(None,), (7,)], "a long"))
    other = spark.range(5, 50).withColumnRenamed("id", "b")
    columns = pseudonyms([(ids, "a"), (other, "b")], "made-up secret")
    pairs = {(r.a, r.n) for r in ids.select("a", columns[0].alias("n")).collect()}
    assert (None, None) in pairs and len(pairs) == 3501 == len({n for _, n in pairs})
    assert not {a for a, _ in pairs if a is not None} & {n for _, n in pairs if n is not None}
    assert {(r.b, r.n) for r in other.select("b", columns[1].alias("n")).collect()} <= pairs
    again = pseudonyms([(ids, "a")], "another made-up secret")
    assert len(pairs & {(r.a, r.n) for r in ids.select("a", again[0].alias("n")).collect()}) < 5
    with pytest.raises(ValueError):
        pseudonyms([(spark.createDataFrame([(-2**62,), (2**62,)], "a long"), "a")], "s")


def test_every_cell_that_does_not_fit_is_listed_once(spark, tmp_path):
    # Made-up cells: white space, a line break, numbers out of range, and forms that only a loose parser takes.
    cells = ["12", "+7", "-0", " 12", "1.5", "1e3", "NaN", "9223372036854775808", "", "a\nb", '"x,"', "٣"]
    rows = spark.createDataFrame([(i, c, c) for i, c in enumerate(cells)], "id long, n string, d string").coalesce(1)
    rows.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("emptyValue", "").csv(str(tmp_path / "c"))
    rows.write.mode("append").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("emptyValue", "").csv(str(tmp_path / "c"))
    loaded, rejected = read_csv_checked(spark, str(tmp_path / "c"), schema_of([("id", "bigint"), ("n", "bigint"), ("d", "double")]), "id")
    values = {r.id: (r.n, r.d) for r in loaded.collect()}
    assert loaded.count() == 2 * len(cells)
    assert [values[i] for i in range(6)] == [(12, 12.0), (7, 7.0), (0, 0.0), (None, None), (None, 1.5), (None, 1000.0)]
    lost = rejected.collect()
    expected = {(i, "n") for i in (3, 4, 5, 6, 7, 9, 10, 11)} | {(i, "d") for i in (3, 6, 9, 10, 11)}
    assert {(r.id, r.column_name) for r in lost} == expected and len(lost) == 2 * len(expected)
    assert all(r.row_num == r.id + 1 and r.cell_txt == cells[r.id] for r in lost) and len({r.file_name for r in lost}) == 2


ALIASES = "alias_db string, alias_tbl string, env_cd string, phys_db string, phys_tbl string"
CODES = "code_tbl_name string, code_val string, code_desc string, seq_num long"
MAPPING = "target_table string, target_column string, target_type string, merge_rule string"


def test_values_are_merged_before_they_are_cast(spark):
    rows = spark.createDataFrame([(1, "abc"), (1, None), (None, "12")], "n int, s string")
    rules = [Rule("T", "V", "bigint", "", split_rule("FROM S.A.N S.A.S")), Rule("T", "AT", "timestamp", "", split_rule("CUSTOM TIMESTAMP S.A.S"))]
    out = build_target(spark, rules, lambda db, table: rows).collect()
    assert [r.v for r in out] == [None, 1, 12]
    # Text that is no time is null; only a missing value gives the run's start.
    assert out[0].at is None and out[1].at is not None
