"""Replaced contents, folded loads and lasting numbers, on small made-up rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.operators.schema import schema_of
from tablewright.sources.contents import unused_folders
from tablewright.sources.loads import LoadRecord, ensure_load_table, fold_loads, load_new_files, loaded_rows
from tablewright.sources.numbers import NUMBER, ensure_number_table, lasting_numbers
from tablewright.sources.sinks import append_to_table, ensure_table, replace_window, write_to_table
from tablewright.streaming.incremental import load_available, read_new_files

SCHEMA = schema_of([("id", "bigint"), ("v", "string")])


def _rows(df):
    return sorted((r.id, r.v) for r in df.collect())


def _failing(df):
    """The same rows, but writing them fails."""
    return df.withColumn("v", F.raise_error(F.lit("disk is full")).cast("string"))


def test_a_failed_overwrite_keeps_the_old_rows(spark, tmp_path):
    ensure_table(spark, "swap_tgt", SCHEMA, str(tmp_path / "t"))
    write_to_table(spark.createDataFrame([(1, "a")], SCHEMA), "swap_tgt", "overwrite")
    with pytest.raises(Exception, match="disk is full"):
        write_to_table(_failing(spark.table("swap_tgt")), "swap_tgt", "overwrite")
    assert _rows(spark.table("swap_tgt")) == [(1, "a")]
    # A table may be rebuilt from itself, and a session with an empty catalog finds the newest rows.
    write_to_table(spark.table("swap_tgt").union(spark.createDataFrame([(2, "b")], SCHEMA)), "swap_tgt", "overwrite")
    append_to_table(spark.createDataFrame([(3, "c")], SCHEMA), "swap_tgt")
    spark.sql("DROP TABLE swap_tgt")
    ensure_table(spark, "swap_tgt", SCHEMA, str(tmp_path / "t"))
    assert _rows(spark.table("swap_tgt")) == [(1, "a"), (2, "b"), (3, "c")]
    assert len(unused_folders(spark, "swap_tgt")) == 1
    spark.sql("DROP TABLE swap_tgt")


def test_a_window_reload_that_stops_midway_loses_nothing(spark, tmp_path):
    schema = schema_of([("id", "bigint"), ("t", "timestamp_ntz"), ("mo", "string")])
    ensure_table(spark, "window_tgt", schema, str(tmp_path / "t"), partition_by=["mo"])
    rows = [(1, datetime(2024, 1, 5), "2024-01"), (2, datetime(2024, 1, 20), "2024-01"), (3, datetime(2024, 2, 3), "2024-02")]
    spark.createDataFrame(rows, schema).write.insertInto("window_tgt")
    # The second month of the window can't be written.
    fresh = spark.createDataFrame([(9, datetime(2024, 1, 21)), (8, datetime(2024, 2, 1))], "id long, t timestamp_ntz")
    broken = fresh.withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")))
    window = (datetime(2024, 1, 15), datetime(2024, 2, 15))
    with pytest.raises(Exception, match="stopped"):
        replace_window(spark, "window_tgt", broken, "t", *window, "mo")
    assert sorted(r.id for r in spark.table("window_tgt").collect()) == [1, 2, 3]
    replace_window(spark, "window_tgt", fresh, "t", *window, "mo")
    assert sorted(r.id for r in spark.table("window_tgt").collect()) == [1, 8, 9]
    spark.sql("DROP TABLE window_tgt")


def test_many_micro_batches_leave_few_partitions(spark, tmp_path):
    ensure_load_table(spark, "fold_inc", SCHEMA, str(tmp_path / "t"))
    landing, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    for i in range(9):
        spark.createDataFrame([(i, "x"), (i, "x")], SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run():
        return load_available(read_new_files(spark, landing, SCHEMA, max_files_per_trigger=1), "fold_inc", checkpoint, fold_after=4)

    assert run() == 18 and run() == 0
    assert _rows(loaded_rows(spark, "fold_inc")) == sorted([(i, "x") for i in range(9)] * 2)
    # Batches 0 to 6 are folded; 7 was the newest then, and 8 came later.
    assert spark.table("fold_inc").select("load_id").distinct().count() == 3
    spark.sql("DROP TABLE fold_inc")


def test_folding_keeps_the_record_and_single_loads_replaceable(spark, tmp_path):
    ensure_load_table(spark, "fold_tgt", SCHEMA, str(tmp_path / "t"))
    record = LoadRecord(spark, str(tmp_path / "record"), "job")
    folder = tmp_path / "in"

    def run():
        return load_new_files(spark.read.parquet(str(folder)), "fold_tgt", record, lambda rows: rows)

    for i in range(3):
        spark.createDataFrame([(i, "old")], SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
        run()
    assert fold_loads(spark, "fold_tgt", [record]) == 3 and fold_loads(spark, "fold_tgt", [record]) == 0
    assert len(spark.table("fold_tgt").inputFiles()) == 1
    assert run() is None and _rows(loaded_rows(spark, "fold_tgt")) == [(0, "old"), (1, "old"), (2, "old")]
    # One of the folded files is replaced in place: only its rows change.
    changed = next(f for f in folder.glob("part-*.parquet") if spark.read.parquet(str(f)).first().id == 1)
    spark.createDataFrame([(1, "new"), (7, "new")], SCHEMA).coalesce(1).write.parquet(str(tmp_path / "new"))
    changed.write_bytes(next((tmp_path / "new").glob("part-*.parquet")).read_bytes())
    (folder / f".{changed.name}.crc").unlink()
    spark.catalog.clearCache()
    run()
    assert _rows(loaded_rows(spark, "fold_tgt")) == [(0, "old"), (1, "new"), (2, "old"), (7, "new")]
    spark.sql("DROP TABLE fold_tgt")


def test_records_keep_their_numbers(spark, tmp_path):
    ensure_number_table(spark, "numbers", schema_of([("id", "bigint")]), str(tmp_path / "n"))

    def number(ids):
        rows = spark.createDataFrame([(i,) for i in ids], "record long")
        return [(r.record, r.sk) for r in lasting_numbers(rows, ["record"], "numbers", 100, "sk").collect()]

    first = dict(number([5, 3, None]))
    assert sorted(first.values()) == [101, 102, 103]
    later = number([3, 9, 5, 5, None, 8])
    assert len(later) == 6 and {k: v for k, v in later if k in first} == first
    assert {v for k, v in later if k in (8, 9)} == {104, 105}
    assert number([]) == [] and spark.table("numbers").agg(F.max(NUMBER)).first()[0] == 105
    spark.sql("DROP TABLE numbers")
