"""Shaping columns: select, rename, cast, prefix, prune and conform.

Column names are matched without regard to case throughout, since mapping
documents are written in upper case while stored tables keep their own case.
All operators here are single projections, so Catalyst prunes the unused
source columns down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def find_column(df: DataFrame, name: str) -> str | None:
    """The stored name of ``df``'s column equal to ``name`` ignoring case, if any."""
    lowered = name.lower()
    for column in df.columns:
        if column.lower() == lowered:
            return column
    return None


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def convert(column: Column, data_type: T.DataType | str, strict: bool = False) -> Column:
    """Cast ``column``; a value that does not fit becomes null unless ``strict``."""
    return column.cast(data_type) if strict else column.try_cast(data_type)


def select_fields(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the order named, under the table's own spelling.

    A name with no column in ``df`` is skipped without error.
    """
    kept = [c for c in (find_column(df, n) for n in names) if c is not None]
    return df.select(*[_ref(c) for c in kept])


def map_fields(df: DataFrame, mappings: Sequence[tuple[str, str, str, str]],
               strict: bool = False) -> DataFrame:
    """Rename and cast from ``(source, source_type, target, target_type)`` tuples.

    Columns not listed are dropped. A listed source that ``df`` lacks gives a
    typed null, so the output always has every target column.
    """
    cols = []
    for source, _source_type, target, target_type in mappings:
        found = find_column(df, source)
        value = _ref(found) if found is not None else F.lit(None)
        cols.append(convert(value, target_type, strict).alias(target))
    return df.select(*cols)


def prefix_columns(df: DataFrame, database: str, table: str, sep: str = "__") -> DataFrame:
    """Rename every column to ``DB__TABLE__column`` so later joins cannot collide."""
    return df.toDF(*[f"{database}{sep}{table}{sep}{c}" for c in df.columns])


def rename_drop(df: DataFrame, renames: Mapping[str, str], drop: Iterable[str] = ()) -> DataFrame:
    """Rename columns (matched ignoring case) and drop others, keeping the rest in order."""
    dropped = {d.lower() for d in drop}
    renamed = {k.lower(): v for k, v in renames.items()}
    cols = [_ref(c).alias(renamed.get(c.lower(), c)) for c in df.columns if c.lower() not in dropped]
    return df.select(*cols)


def prune_to_target(df: DataFrame, target_columns: Iterable[str]) -> DataFrame:
    """Drop every column whose name is not a target column (ignoring case).

    Nothing is added or reordered: kept columns stay in the source's order and
    spelling.
    """
    wanted = {c.lower() for c in target_columns}
    return df.select(*[_ref(c) for c in df.columns if c.lower() in wanted])


def cast_to_target(df: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Cast each column that the target also has to the target's type; others pass."""
    types = {f.name.lower(): f.dataType for f in schema.fields}
    return df.select(*[convert(_ref(c), types[c.lower()], strict).alias(c) if c.lower() in types else _ref(c)
                       for c in df.columns])


def conform_to_schema(df: DataFrame, schema: T.StructType, strict: bool = False,
                      lower_names: bool = False) -> DataFrame:
    """Make ``df`` match a target schema: its names, order and types.

    Each target column takes the source column of the same name (ignoring
    case), cast to the target type; a value that does not fit becomes null, or
    raises when ``strict``. Target columns without a source are typed nulls.
    Source columns that the target lacks are dropped.
    """
    cols = []
    for field in schema.fields:
        found = find_column(df, field.name)
        value = _ref(found) if found is not None else F.lit(None)
        name = field.name.lower() if lower_names else field.name
        cols.append(convert(value, field.dataType, strict).alias(name))
    return df.select(*cols)


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "long": T.LongType(), "int": T.IntegerType(),
    "integer": T.IntegerType(), "smallint": T.ShortType(), "double": T.DoubleType(),
    "float": T.FloatType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ltz": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def type_of(name: str) -> T.DataType:
    """The Spark type for a SQL type name such as ``bigint`` or ``decimal(19,0)``."""
    text = name.strip().lower().replace(" ", "")
    if text.startswith("decimal"):
        inner = text[len("decimal"):].strip("()")
        precision, _, scale = inner.partition(",")
        return T.DecimalType(int(precision or 10), int(scale or 0))
    try:
        return _SIMPLE_TYPES[text]
    except KeyError:
        raise ValueError(f"unsupported column type {name!r}") from None


def schema_of(columns: Sequence[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from ``(name, type)`` pairs written as SQL type names."""
    return T.StructType([T.StructField(n, type_of(t)) for n, t in columns])
