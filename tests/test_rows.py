from datetime import datetime

from pyspark.sql import functions as F

from tablewright.operators.rows import filter_new, filter_updated, latest_per_key, union_by_name

ROWS = [(1, "u1", None), (2, "u1", "u2"), (3, None, "u2"), (4, None, None), (5, " ", None), (5, " ", None)]


def _people(spark):
    return spark.createDataFrame(ROWS, "id int, creat_by_name string, updt_by_name string")


def test_new_and_updated_split(spark):
    df = _people(spark)
    assert sorted(r.id for r in filter_new(df).collect()) == [1, 5, 5]
    assert sorted(r.id for r in filter_updated(df).collect()) == [2, 3]
    assert sorted(r.id for r in union_by_name(filter_new(df), filter_updated(df)).collect()) == [1, 2, 3, 5, 5]


def test_latest_per_key_nulls_are_oldest(spark):
    d = datetime
    rows = [(1, d(2020, 1, 1), None, "a"), (1, d(2020, 1, 1), d(2020, 2, 1), "b"), (1, d(2021, 1, 1), None, "c"),
            (2, d(2020, 1, 1), None, "d"), (2, d(2020, 3, 1), None, "e"), (None, d(2020, 1, 1), None, "f"),
            (None, d(2019, 1, 1), None, "g")]
    df = spark.createDataFrame(rows, "k int, creat_ts timestamp, updt_ts timestamp, v string")
    out = latest_per_key(df, ["k"], ["updt_ts", "creat_ts"])
    assert out.columns == df.columns
    assert sorted((r.k if r.k is not None else -1, r.v) for r in out.collect()) == [(-1, "f"), (1, "b"), (2, "e")]


def test_latest_per_key_survives_repartition(spark):
    df = spark.range(2000).select((F.col("id") % 3).alias("k"), F.col("id").cast("timestamp").alias("creat_ts"),
                                  F.lit(None).cast("timestamp").alias("updt_ts"), F.col("id").alias("v"))
    a = latest_per_key(df, ["k"], ["updt_ts", "creat_ts"]).collect()
    b = latest_per_key(df.repartition(7), ["k"], ["updt_ts", "creat_ts"]).collect()
    assert sorted(a) == sorted(b) and sorted(r.v for r in a) == [1997, 1998, 1999]
