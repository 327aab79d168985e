from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import types as T

from tablewright.operators.schema import (cast_to_target, conform_to_schema, map_fields, prefix_columns,
                                          prune_to_target, rename_drop, schema_of, select_fields, type_of)


def test_select_fields_ignores_case_and_skips_absent(spark):
    df = spark.createDataFrame([("u1", "A", "B", 1)], "user_name string, First_Name string, last_name string, n int")
    out = select_fields(df, ["LAST_NAME", "USER_NAME", "FIRST_NAME", "MIDDLE_NAME"])
    assert out.columns == ["last_name", "user_name", "First_Name"]


def test_map_fields_narrows_with_null_or_raises_when_strict(spark):
    df = spark.createDataFrame([(Decimal(9999),), (Decimal(12345),)], "yr decimal(38,0)")
    out = map_fields(df, [("YR", "decimal(38,0)", "year", "decimal(4,0)"), ("gone", "string", "g", "string")])
    assert out.schema["year"].dataType == T.DecimalType(4, 0)
    assert [r.year for r in out.collect()] == [Decimal(9999), None]
    assert [r.g for r in out.collect()] == [None, None]
    with pytest.raises(ArithmeticException):
        map_fields(df, [("yr", "decimal(38,0)", "year", "decimal(4,0)")], strict=True).collect()


def test_conform_to_schema_orders_types_and_fills(spark):
    df = spark.createDataFrame([(1, "x", "extra")], "ID long, name string, other string")
    target = schema_of([("name", "string"), ("id", "decimal(19,0)"), ("missing", "timestamp")])
    out = conform_to_schema(df, target)
    assert out.columns == ["name", "id", "missing"]
    assert out.schema["missing"].dataType == T.TimestampType()
    assert out.first()["id"] == Decimal(1) and out.first()["missing"] is None
    assert conform_to_schema(df, schema_of([("NAME", "string")]), lower_names=True).columns == ["name"]


def test_prefix_rename_prune_cast(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id long, First_Name string, Last string")
    assert prefix_columns(df, "SRC", "T").columns == ["SRC__T__id", "SRC__T__First_Name", "SRC__T__Last"]
    assert rename_drop(df, {"first_name": "f"}, ["ID"]).columns == ["f", "Last"]
    assert prune_to_target(df, ["LAST", "ID", "NOT_THERE"]).columns == ["id", "Last"]
    cast = cast_to_target(df, schema_of([("ID", "decimal(19,0)")]))
    assert cast.schema["id"].dataType == T.DecimalType(19, 0) and cast.columns == df.columns


def test_type_names():
    assert type_of("Decimal(38, 0)") == T.DecimalType(38, 0)
    assert type_of("timestamp_ntz") == T.TimestampNTZType()
    with pytest.raises(ValueError):
        type_of("geometry")
