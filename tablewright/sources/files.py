"""File sources: Parquet folders and CSV files with a header."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read Parquet at ``path``; selecting ``columns`` here lets the scan prune the rest."""
    df = _raising_missing(lambda: spark.read.parquet(path), path)
    return df.select(*columns) if columns else df


def read_csv_text(spark: SparkSession, path: str, underscore_spaces: bool = True, multi_line: bool = True) -> DataFrame:
    """Read a CSV with a header keeping every column as text.

    Cell text is returned unchanged and an empty cell is null. A space in a
    header name becomes an underscore, so the name works in SQL unquoted.
    Quoted cells may hold doubled quotes and line breaks. A file with line
    breaks in cells cannot be split, so one task reads it; ``multi_line=False``
    lets Spark split large files whose cells have none.
    """
    df = _raising_missing(
        lambda: spark.read.csv(path, header=True, inferSchema=False, quote='"', escape='"', multiLine=multi_line), path)
    if underscore_spaces:
        df = df.toDF(*[re.sub(r"\s", "_", c) for c in df.columns])
    return df


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   header_names: dict[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """Read a CSV with a header against a declared schema.

    ``header_names`` maps header text (which may hold spaces) to the column
    name of ``schema``; columns are matched by header name, not position, so a
    file with reordered columns still loads right. A cell that does not parse
    as its type becomes null; :func:`read_csv_checked` also lists those. A
    missing path raises ``FileNotFoundError``.
    """
    raw = read_csv_text(spark, path, underscore_spaces=False, multi_line=multi_line)
    cells = _cells(raw, schema, header_names or {})
    return raw.select(*[parse_cell(cells[f.name], f.dataType).alias(f.name) for f in schema])


def _cells(raw: DataFrame, schema: T.StructType, header_names: dict[str, str]) -> dict[str, Column]:
    """The text of each column of ``schema``; an empty cell, or a column that the file lacks, is null."""
    headers = {header_names.get(h, h).lower(): h for h in raw.columns}
    return {f.name: F.nullif(F.col(f"`{headers[f.name.lower()]}`"), F.lit("")) if f.name.lower() in headers else F.lit(None).cast("string")
            for f in schema}


# Text that is a number of these types; anything else, white space around digits included, is not.
NUMBERS = {T.LongType: r"\A[+-]?[0-9]+\z", T.IntegerType: r"\A[+-]?[0-9]+\z", T.ShortType: r"\A[+-]?[0-9]+\z",
           T.DoubleType: r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"}


def parse_cell(cell: Column, kind: T.DataType) -> Column:
    """A cell's text as ``kind``; null if it doesn't fit, which includes numbers too large for the type."""
    value = cell.try_cast(kind)
    if type(kind) in NUMBERS:
        value = F.when(cell.rlike(NUMBERS[type(kind)]), value)
    if isinstance(kind, T.DoubleType):
        value = F.when(F.abs(value) < F.lit(float("inf")), value)
    return value


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType, record: str,
                     header_names: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows as :func:`read_csv_typed` gives them, and every cell that became null because it doesn't fit its type.

    A rejected cell comes with ``file_name``, ``row_num`` (its record's place in
    that file, from 1, the header not counted), the record's ``record`` column,
    ``column_name`` and ``cell_txt``. Each file is read by one task, which keeps
    its records in order; counting them takes a second scan.
    """
    raw = read_csv_text(spark, path, underscore_spaces=False)
    cells = _cells(raw, schema, header_names or {})
    typed = {f.name: parse_cell(cells[f.name], f.dataType) for f in schema}
    numbered = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("file_name"),
                          F.monotonically_increasing_id().alias("_at"))
    first = numbered.groupBy(F.col("_file").alias("_of")).agg(F.min("_at").alias("_first"))
    lost = F.array_compact(F.array(*[
        F.when(cells[name].isNotNull() & value.isNull(), F.struct(F.lit(name).alias("column_name"), cells[name].alias("cell_txt")))
        for name, value in typed.items()]))
    rejected = (numbered.select("_file", "file_name", "_at", typed[record].alias(record), lost.alias("_lost")).filter(F.size("_lost") > 0)
                .join(first, F.col("_file") == F.col("_of")))
    return (raw.select(*[value.alias(name) for name, value in typed.items()]),
            rejected.select("file_name", (F.col("_at") - F.col("_first") + 1).alias("row_num"), record, F.inline("_lost")))


def _raising_missing(read, path: str) -> DataFrame:
    try:
        return read()
    except AnalysisException as exc:
        if getattr(exc, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(f"no such file or folder: {path}") from exc
        raise
