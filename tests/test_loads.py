"""Sources, sinks, exactly-once loads, incremental loads and window reloads on small made-up rows."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.plans.attestation import AUDIT_TARGET, build_audit
from tablewright.plans.league import load_standings_csv, load_standings_csv_text
from tablewright.sources.loads import LoadRecord, ensure_load_table, load_new_files, load_whole, loaded_rows, stored_files
from tablewright.sources.sinks import append_to_table, ensure_table, month_key, replace_window, write_parquet
from tablewright.operators.schema import conform_to_schema, schema_of
from tablewright.streaming.incremental import load_available, read_new_files


def test_standings_csv(spark, tmp_path):
    path = tmp_path / "league.csv"
    # Made-up standings rows, one with an empty cell.
    path.write_text("Team,Games,Wins,Losses,Draws,Goals,Goals Allowed,Points,League,Season\n"
                    "Red Kites,12,7,3,2,21,9,23,L1,2002\n"
                    "\"FC \"\"Best\"\" Town\",12,2,8,2,8,25,8,L1,2002\n"
                    "\"Two\nLines\",1,0,1,0,0,4,0,L1,2002\n"
                    "Empty,0,0,0,0,0,,0,L1,2002\n")
    typed = load_standings_csv(spark, str(path))
    assert typed.columns[:7] == ["team", "games", "wins", "losses", "draws", "goals", "goals_allowed"]
    rows = {r.team: r for r in typed.collect()}
    assert len(rows) == 4 and rows["Red Kites"].goals_allowed == 9 and rows["Two\nLines"].losses == 1 and rows["Empty"].goals_allowed is None
    assert dict(typed.dtypes)["games"] == "bigint" and dict(typed.dtypes)["season_yr"] == "int"
    text = load_standings_csv_text(spark, str(path))
    assert "Goals_Allowed" in text.columns and text.filter(F.col("Team") == 'FC "Best" Town').first().Games == "12"
    assert text.filter(F.col("Team") == "Empty").first().Goals_Allowed is None


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_standings_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(FileNotFoundError):
        load_standings_csv_text(spark, str(tmp_path / "absent.csv"))


ROW = "id long, v string"


def _write(spark, rows, path, mode="append"):
    spark.createDataFrame(rows, ROW).coalesce(1).write.mode(mode).parquet(str(path))


def _values(df):
    return sorted((int(r.id), r.v) for r in df.collect())


@pytest.fixture
def target(spark, tmp_path):
    """A load table that already holds a row that no load wrote."""
    ensure_load_table(spark, "load_tgt", schema_of([("id", "bigint"), ("v", "string")]), str(tmp_path / "target"))
    append_to_table(spark.createDataFrame([(0, "old")], ROW), "load_tgt")
    yield "load_tgt"
    spark.sql("DROP TABLE load_tgt")


def test_loads_take_each_file_once_and_redo_replaced_ones(spark, tmp_path, target):
    record = LoadRecord(spark, str(tmp_path / "record"), "job")
    one, two = tmp_path / "in" / "part=1", tmp_path / "in" / "part=2"

    def run():
        load_new_files(spark.read.parquet(str(tmp_path / "in")), target, record, lambda rows: rows.select("id", "v"))
        return _values(loaded_rows(spark, target))

    _write(spark, [(1, "a")], one)
    _write(spark, [(2, "b")], two)
    assert run() == [(0, "old"), (1, "a"), (2, "b")]
    assert run() == [(0, "old"), (1, "a"), (2, "b")]
    # Replace the content of one file under its old name.
    _write(spark, [(3, "c"), (4, "d"), (5, "e")], tmp_path / "new")
    (old,), (new,) = one.glob("part-*.parquet"), (tmp_path / "new").glob("part-*.parquet")
    old.write_bytes(new.read_bytes())
    (old.parent / f".{old.name}.crc").unlink()
    spark.catalog.clearCache()
    assert run() == [(0, "old"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]


def test_a_load_that_stopped_before_its_commit_is_taken_up_again(spark, tmp_path, target, monkeypatch):
    record = LoadRecord(spark, str(tmp_path / "record"), "job")
    _write(spark, [(1, "a")], tmp_path / "in")
    source = spark.read.parquet(str(tmp_path / "in"))
    with monkeypatch.context() as patch:
        def crash(load):
            raise RuntimeError("stopped")
        patch.setattr(record, "finish", crash)
        with pytest.raises(RuntimeError):
            load_new_files(source, target, record, lambda rows: rows)
    assert _values(loaded_rows(spark, target)) == [(0, "old"), (1, "a")]
    load_new_files(source, target, record, lambda rows: rows)
    assert load_new_files(source, target, record, lambda rows: rows) is None
    assert _values(loaded_rows(spark, target)) == [(0, "old"), (1, "a")]


def test_whole_loads_replace_their_rows_when_any_source_changes(spark, tmp_path, target):
    record = LoadRecord(spark, str(tmp_path / "record"), "job")
    _write(spark, [(1, "a")], tmp_path / "in")

    def run():
        source = spark.read.parquet(str(tmp_path / "in"))
        return load_whole([source], target, record, lambda: source)

    first = run()
    assert run() == first
    _write(spark, [(2, "b")], tmp_path / "in")
    assert run() != first
    assert _values(loaded_rows(spark, target)) == [(0, "old"), (1, "a"), (2, "b")]


def test_a_table_registered_again_keeps_its_loads(spark, tmp_path, target):
    record = LoadRecord(spark, str(tmp_path / "record"), "job")
    _write(spark, [(1, "a")], tmp_path / "in")
    load_new_files(spark.read.parquet(str(tmp_path / "in")), target, record, lambda rows: rows)
    spark.sql(f"DROP TABLE {target}")  # as a new session with an empty catalog sees it
    ensure_load_table(spark, target, schema_of([("id", "bigint"), ("v", "string")]), str(tmp_path / "target"))
    assert _values(loaded_rows(spark, target)) == [(0, "old"), (1, "a")]
    assert len(stored_files(spark.table(target))) == 2


def test_parquet_export_modes(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "id long")
    path = str(tmp_path / "out")
    write_parquet(df, path, "overwrite")
    write_parquet(df, path, "overwrite")
    assert spark.read.parquet(path).count() == 2
    write_parquet(df, path, "append")
    assert spark.read.parquet(path).count() == 4
    with pytest.raises(ValueError):
        write_parquet(df, path, "ignore")


def test_incremental_load_resumes_without_repeats(spark, tmp_path):
    schema = schema_of([("id", "bigint"), ("v", "string")])
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    ensure_load_table(spark, "inc_tgt", schema_of([("id", "decimal(19,0)"), ("v", "string")]), str(tmp_path / "t"))
    spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], schema).write.parquet(landing)
    upper = lambda rows: rows.withColumn("v", F.upper("v"))
    assert load_available(read_new_files(spark, landing, schema), "inc_tgt", checkpoint, upper) == 3
    assert load_available(read_new_files(spark, landing, schema), "inc_tgt", checkpoint, upper) == 0
    spark.createDataFrame([(3, "c")], schema).write.mode("append").parquet(landing)
    load_available(read_new_files(spark, landing, schema), "inc_tgt", checkpoint, upper)
    got = sorted((int(r.id), r.v) for r in spark.table("inc_tgt").collect())
    assert got == [(1, "A"), (2, "B"), (2, "B"), (3, "C")]
    spark.sql("DROP TABLE inc_tgt")


def test_window_reload_touches_only_the_window(spark, tmp_path):
    d = datetime
    # Made-up audit rows: two in January 2024, one in late December, one in February.
    audit = spark.createDataFrame(
        [(Decimal(1), d(2024, 1, 5), "INSERT"), (Decimal(2), d(2024, 1, 31, 23), "UPDATE"),
         (Decimal(3), d(2023, 12, 31, 23), "UPDATE"), (Decimal(4), d(2024, 2, 1), "DELETE")],
        "audt_id decimal(38,0), audt_ts timestamp_ntz, audt_oprtn_name string")
    schema = T.StructType(AUDIT_TARGET.fields + [T.StructField("audt_mo", T.StringType())])
    ensure_table(spark, "audit_by_month", schema, str(tmp_path / "a"), partition_by=["audt_mo"])
    stale = build_audit(audit).withColumn("audt_oprtn_txt", F.lit("STALE"))
    conform_to_schema(stale.withColumn("audt_mo", month_key(F.col("audt_time"))), schema).write.insertInto(
        "audit_by_month")
    replace_window(spark, "audit_by_month", build_audit(audit), "audt_time", d(2024, 1, 1), d(2024, 2, 1), "audt_mo")
    got = sorted((int(r.audt_id), r.audt_oprtn_txt) for r in spark.table("audit_by_month").collect())
    assert got == [(1, "INSERT"), (2, "UPDATE"), (3, "STALE"), (4, "STALE")]
    # A month without source rows is emptied; one cut by the window's edge keeps its other rows.
    none = build_audit(audit.filter("audt_id = 4"))
    replace_window(spark, "audit_by_month", none, "audt_time", d(2024, 1, 1), d(2024, 2, 1), "audt_mo")
    assert sorted(int(r.audt_id) for r in spark.table("audit_by_month").collect()) == [3, 4]
    replace_window(spark, "audit_by_month", none, "audt_time", d(2023, 12, 1), d(2023, 12, 20), "audt_mo")
    assert sorted(int(r.audt_id) for r in spark.table("audit_by_month").collect()) == [3, 4]
    spark.sql("DROP TABLE audit_by_month")


def test_incremental_load_in_bounded_batches(spark, tmp_path):
    schema = schema_of([("id", "bigint"), ("v", "string")])
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    ensure_load_table(spark, "inc_small", schema, str(tmp_path / "t"))
    for i in range(3):
        spark.createDataFrame([(i, "x")], schema).write.mode("append").parquet(landing)
    stream = read_new_files(spark, landing, schema, max_files_per_trigger=1)
    assert load_available(stream, "inc_small", checkpoint) == 3
    assert sorted(r.id for r in spark.table("inc_small").collect()) == [0, 1, 2]
    spark.sql("DROP TABLE inc_small")


def test_migrate_incrementally_by_catalog_name(spark, tmp_path):
    from tablewright.plans.attestation import ATTESTATION_SOURCE, ATTESTATION_TARGET, build_attestations, \
        migrate_incrementally
    # Made-up attestation rows and users.
    rows = [(Decimal(1), Decimal(10), Decimal(3), Decimal(2021), "Y", None, None, "u1", datetime(2021, 1, 1), None, None),
            (Decimal(2), Decimal(10), Decimal(3), Decimal(2021), "N", None, None, None, datetime(2021, 1, 2), None, None)]
    folder = str(tmp_path / "attestation")
    spark.createDataFrame(rows, ATTESTATION_SOURCE).write.parquet(folder)
    spark.sql(f"CREATE TABLE att_src USING parquet LOCATION '{folder}'")
    spark.createDataFrame([("u1", "Ann", "One")], "user_name string, first_name string, last_name string") \
        .createOrReplaceTempView("att_users")
    ensure_load_table(spark, "att_tgt", ATTESTATION_TARGET, str(tmp_path / "target"))
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        return migrate_incrementally(spark, "att_src", "att_tgt", checkpoint,
                                     lambda src, users: build_attestations(src, users), {"users": "att_users"})

    def loaded():
        return sorted((int(r.fac_atsttn_id), r.atstr_1st_name) for r in spark.table("att_tgt").collect())

    run()
    assert loaded() == [(1, "Ann")]
    assert run() == 0
    assert loaded() == [(1, "Ann")]
    spark.createDataFrame(rows[:1], ATTESTATION_SOURCE).write.mode("append").parquet(folder)
    run()
    assert loaded() == [(1, "Ann"), (1, "Ann")]
    spark.sql("DROP TABLE att_src")
    spark.sql("DROP TABLE att_tgt")


def test_typed_csv_matches_columns_by_header(spark, tmp_path):
    path = tmp_path / "reordered.csv"
    # Made-up standings with the columns in another order than the schema.
    path.write_text("Season,League,Points,Goals Allowed,Goals,Draws,Losses,Wins,Games,Team\n"
                    "2003,L2,10,5,7,1,2,3,6,Some Team\n")
    row = load_standings_csv(spark, str(path)).first()
    assert (row.team, row.games, row.wins, row.goals_allowed, row.league_cd, row.season_yr) == \
        ("Some Team", 6, 3, 5, "L2", 2003)
