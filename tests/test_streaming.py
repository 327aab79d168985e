"""Mapping-driven incremental loads on small made-up tables, checked against the batch build."""

from collections import Counter
from datetime import datetime

import pytest

from tablewright.operators.schema import schema_of
from tablewright.plans.mapping import migrate_by_mapping
from tablewright.plans.rules import MappingError
from tablewright.sources.loads import ensure_load_table, loaded_rows
from tablewright.streaming.jobs import load_by_mapping

RULE_SCHEMA = "target_table string, target_column string, target_type string, merge_rule string"
RULES = [
    ("A", None, None, "LEFTJOIN SRC.ANSWERS.REC_ID SRC.RECORDS.REC_ID"),
    ("A", "ANSWER_ID", "bigint", "FROM SRC.ANSWERS.ANSWER_ID"),
    ("A", "PATIENT", "bigint", "FROM SRC.RECORDS.PATIENT"),
    ("A", "QUESTION", "string", "LOOKUPREF SRC.ANSWERS.QCODE QUESTION"),
    ("A", "VALUE", "string", "FROM SRC.ANSWERS.NUM SRC.ANSWERS.TXT"),
    ("A", "AT", "timestamp", "CUSTOM TIMESTAMP SRC.ANSWERS.TS SRC.RECORDS.CREATED"),
    ("A", "SK", "bigint", "CUSTOM GENERATE_SEQ 100 SRC.ANSWERS.ANSWER_ID"),
]
TARGET = schema_of([("answer_id", "bigint"), ("patient", "bigint"), ("question", "string"), ("value", "string"),
                    ("at", "timestamp"), ("sk", "bigint")])
ANSWERS = "answer_id long, rec_id long, qcode string, txt string, num double, ts timestamp_ntz"


@pytest.fixture
def setup(spark, tmp_path):
    # Made-up clinical records, answers, aliases and a question code table.
    records = spark.createDataFrame([(1, 500, datetime(2020, 1, 1)), (1, 501, datetime(2020, 1, 2)),
                                     (2, 502, datetime(2020, 2, 1))], "rec_id long, patient long, created timestamp_ntz")
    aliases = spark.createDataFrame([("SRC", "ANSWERS", "prod", "db", "answers"), ("SRC", "RECORDS", "prod", "db", "records")],
                                    "alias_db string, alias_tbl string, env_cd string, phys_db string, phys_tbl string")
    codes = spark.createDataFrame([("QUESTION", "Q1", "first?", 1)],
                                  "code_tbl_name string, code_val string, code_desc string, seq_num int")
    first = spark.createDataFrame([(10, 1, "Q1", "yes", None, None), (11, 9, "Q2", None, 7.0, datetime(2021, 1, 1))],
                                  ANSWERS)
    second = spark.createDataFrame([(12, None, "Q1", "", 3.0, None), (13, 2, None, None, None, None)], ANSWERS)
    return records, aliases, codes, first, second


def test_incremental_load_equals_batch_build(spark, tmp_path, setup):
    records, aliases, codes, first, second = setup
    mapping = spark.createDataFrame(RULES, RULE_SCHEMA)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    ensure_load_table(spark, "answers_inc", TARGET, str(tmp_path / "target"))
    now = datetime(2027, 1, 2)

    def static(db, table):
        return records

    def load():
        return load_by_mapping(spark, landing, first.schema, "answers", mapping, "A", aliases, static, codes,
                               "answers_inc", checkpoint, now=now)

    first.write.parquet(landing)
    assert load() == 3  # one answer matches two records
    second.write.mode("append").parquet(landing)
    assert load() == 2
    assert load() == 0
    tables = {"answers": first.unionByName(second), "records": records}
    batch = migrate_by_mapping(spark, mapping, "A", aliases, lambda db, t: tables[t], codes, now=now, schema=TARGET)
    got = Counter(map(tuple, loaded_rows(spark, "answers_inc").collect()))
    assert got == Counter(map(tuple, batch.collect()))
    assert sum(got.values()) == 5
    spark.sql("DROP TABLE answers_inc")


def test_cross_batch_rules_are_refused(spark, tmp_path, setup):
    records, aliases, codes, first, _ = setup
    landing = str(tmp_path / "landing")
    first.write.parquet(landing)
    for rule in ("JOIN SRC.ANSWERS.REC_ID SRC.RECORDS.REC_ID", "CUSTOM GENERATE_SEQ 100"):
        mapping = spark.createDataFrame([("A", "X", "bigint", rule), ("A", "ANSWER_ID", "bigint",
                                                                      "FROM SRC.ANSWERS.ANSWER_ID")], RULE_SCHEMA)
        with pytest.raises(MappingError):
            load_by_mapping(spark, landing, first.schema, "answers", mapping, "A", aliases, lambda d, t: records,
                            codes, "never_created", str(tmp_path / "ck"))
