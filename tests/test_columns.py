from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.functions.columns import (CODED, LISTED, concat_columns, default_text, default_timestamp,
                                           first_non_null, in_range)
from tablewright.functions.stats import ratio, round_ratio, signed_difference


def test_first_non_null_coded_and_listed(spark):
    df = spark.createDataFrame([(1, 2, 3), (1, None, 3), (1, None, None), (None, None, None)], "x int, y int, z int")
    cols = [F.col("x"), F.col("y"), F.col("z")]
    rows = df.select(first_non_null(cols, CODED).alias("c"), first_non_null(cols, LISTED).alias("l")).collect()
    assert [r.c for r in rows] == [2, 3, 1, None]
    assert [r.l for r in rows] == [1, 1, 1, None]


def test_first_non_null_single_and_bad(spark):
    df = spark.createDataFrame([(5,)], "x int")
    assert df.select(first_non_null([F.col("x")]).alias("v")).first().v == 5
    with pytest.raises(ValueError):
        first_non_null([])
    with pytest.raises(ValueError):
        first_non_null([F.col("x")] * 2, "other")


def test_concat_any_null_gives_null(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("", 12345678901234)], "s string, n bigint")
    got = [r.k for r in df.select(concat_columns([F.col("s"), F.col("n")]).alias("k")).collect()]
    assert got == ["a1", None, "12345678901234"]


def test_default_text_upper_cases_literal_and_keeps_dots(spark):
    df = spark.createDataFrame([("x", 7.0), (None, 7.0), ("", None), (None, None)], "t string, n double")
    got = [r.v for r in df.select(default_text([F.col("t"), F.col("n")], "v1.0").alias("v")).collect()]
    assert got == ["x", "7.0", "", "V1.0"]


def test_default_timestamp_keeps_wall_clock(spark):
    df = spark.createDataFrame([(datetime(2020, 5, 1, 8, 30),), (None,)], "ts timestamp_ntz")
    now = datetime(2027, 1, 2)
    out = df.select(default_timestamp([F.col("ts")], now, df.schema["ts"].dataType).alias("v"))
    assert out.schema["v"].dataType == df.schema["ts"].dataType
    assert [r.v for r in out.collect()] == [datetime(2020, 5, 1, 8, 30), now]


def test_in_range_is_half_open_and_null_safe(spark):
    df = spark.createDataFrame([(datetime(2021, 1, 1),), (datetime(2021, 12, 31, 23, 59),),
                                (datetime(2022, 1, 1),), (None,)], "d timestamp_ntz")
    got = [r.v for r in df.select(in_range(F.col("d"), "2021-01-01", "2022-01-01").alias("v")).collect()]
    assert got == [True, True, False, False]


def test_league_statistics(spark):
    df = spark.createDataFrame([(10, 4, 1, 40), (0, 3, 3, 40), (None, 2, 0, 0), (5, None, 109, 200)],
                               "goals long, allowed long, wins long, games long")
    rows = df.select(signed_difference(F.col("goals"), F.col("allowed")).alias("d"),
                     ratio(F.col("wins"), F.col("games")).alias("r"),
                     round_ratio(F.col("wins"), F.col("games")).alias("r2")).collect()
    assert [r.d for r in rows] == [6, -3, None, None]
    assert rows[0].r == pytest.approx(0.025) and rows[2].r is None
    # Exact halves go to the even digit: 1/40 -> 0.02, 3/40 -> 0.08, 109/200 -> 0.54.
    assert [r.r2 for r in rows] == [0.02, 0.08, None, 0.54]
