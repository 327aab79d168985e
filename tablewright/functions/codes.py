"""Code translation through code tables (the ``LOOKUPREF`` rule).

A code table lists ``(code, description)`` pairs; when a code is listed
twice, the entry with the lowest position wins. A code that is not listed,
or a null code, translates to ``'UNK'``; a listed code whose description is
null translates to null. Codes match exactly: case and white space count.

The de-duplicated entries are joined to the rows: broadcast, with one hash
probe per row, when Spark's size estimate allows it, and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "UNK"


def first_entries(codes: DataFrame, code: str = "code_val", value: str = "code_desc",
                  order: str = "seq_num") -> DataFrame:
    """One row per non-null code: the description of its lowest-ordered entry.

    ``min_by`` is an aggregate with a map-side partial step, so a code listed
    many times never gathers in one task.
    """
    return (codes.filter(F.col(code).isNotNull())
            .groupBy(F.col(code).alias("_code"))
            .agg(F.min_by(F.col(value), F.col(order)).alias("_desc")))


def code_table(codes: DataFrame, table_name: str, name_column: str = "code_tbl_name") -> DataFrame:
    """The entries of one named code table in a combined code-values table."""
    return codes.filter(F.col(name_column) == table_name)


def translate(df: DataFrame, column: str, codes: DataFrame, output: str,
              code: str = "code_val", value: str = "code_desc", order: str = "seq_num",
              unknown: str = UNKNOWN) -> DataFrame:
    """Add ``output``: ``column`` translated through ``codes``; rows are never added or lost.

    ``codes`` holds one code table (``code``, ``value``, ``order`` columns).
    Codes are compared with the column's type: for a non-text column each
    code is cast to that type, and codes that do not convert match nothing.
    """
    raw = codes.select(F.col(code).try_cast(df.schema[column].dataType).alias("_code"), F.col(value).alias("_desc"),
                       F.col(order).alias("_order"))
    entries = first_entries(raw, "_code", "_desc", "_order").withColumn("_hit", F.lit(True))
    joined = df.join(entries, F.col(f"`{column}`") == F.col("_code"), "left")
    return (joined.withColumn(output, F.when(F.col("_hit"), F.col("_desc")).otherwise(F.lit(unknown)))
            .drop("_code", "_desc", "_hit"))
