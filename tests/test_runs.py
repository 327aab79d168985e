"""Recorded mapped runs and tables that follow a stream of changes, on small made-up rows."""

from datetime import datetime

import pytest

from tablewright.operators.schema import schema_of
from tablewright.sources.loads import ensure_load_table
from tablewright.streaming.current import follow_changes, last_changes
from tablewright.streaming.incremental import read_new_files

VISIT = "id long, site long, at timestamp"
SITE = "site long, name string"
TARGET = schema_of([("visit_sk", "bigint"), ("id", "bigint"), ("name", "string")])
RULES = [("VISITS", "VISIT_SK", "bigint", "CUSTOM GENERATE_SEQ 100"), ("VISITS", "ID", "bigint", "FROM A.VISIT.ID"),
         ("VISITS", "NAME", "string", "LOOKUP A.VISIT.SITE A.SITE SITE NAME"), ("BROKEN", "X", "bigint", "COPY A.VISIT.ID"),
         ("BROKEN", "Y", "bigint", "FROM A.NOWHERE.ID"), ("BROKEN", "Z", "bigint", "FROM A.VISIT.ID")]


def _frame(spark, rows, schema, path, mode="overwrite"):
    spark.createDataFrame(rows, schema).write.mode(mode).parquet(str(path))
    return spark.read.parquet(str(path))


@pytest.mark.parametrize("fold_after", [2, 50])
def test_current_rows_follow_changes_in_any_order(spark, tmp_path, fold_after):
    schema = schema_of([("id", "bigint"), ("at", "timestamp"), ("n", "bigint"), ("v", "string")])
    day = lambda d: datetime(2024, 1, d)
    batches = [[(1, day(5), 1, "late"), (2, day(1), 2, "a"), (3, None, 9, "undated")], [(1, day(2), 3, "early"), (2, day(1), 4, None)],
               [(2, day(1), 4, None), (3, day(1), 1, "dated"), (1, day(4), 5, "still earlier")]]
    ensure_load_table(spark, f"state_{fold_after}", schema, str(tmp_path / "t"))
    for rows in [*batches, []]:
        if rows:
            _frame(spark, rows, schema, tmp_path / "landing", "append")
        stream = read_new_files(spark, str(tmp_path / "landing"), schema, max_files_per_trigger=1)
        follow_changes(stream, f"state_{fold_after}", str(tmp_path / "checkpoint"), ["id"], ["at", "n"], fold_after)
    found = last_changes(spark, f"state_{fold_after}", ["id"], ["at", "n"]).collect()
    assert sorted((r.id, r.v) for r in found) == [(1, "late"), (2, None), (3, "dated")]
    if fold_after == 2:
        assert spark.table("state_2").count() <= 6
    spark.sql(f"DROP TABLE state_{fold_after}")
