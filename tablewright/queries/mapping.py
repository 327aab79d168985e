"""Checks of mapping documents: bad rules and the physical sources they name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.plans.rules import check_rule, code_table_names, read_rules, rule_errors, source_tables, tables_of
from tablewright.sources.catalog import alias_map
from tablewright.queries.tables import table


def mapping_rule_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule of the mapping document that cannot be applied, with the first reason."""
    return rule_errors(table(spark, folder, "mapping_rules"), table(spark, folder, "table_aliases"),
                       table(spark, folder, "code_values"), env="prod")


def mapping_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The physical table behind each logical source of each target, in the prod environment."""
    return source_tables(table(spark, folder, "mapping_rules"), table(spark, folder, "table_aliases"), "prod")


COVERAGE_SCHEMA = T.StructType([
    T.StructField("target_table", T.StringType()), T.StructField("target_column", T.StringType()),
    T.StructField("command", T.StringType()), T.StructField("source_tables", T.StringType()),
    T.StructField("applicable", T.BooleanType()), T.StructField("reason", T.StringType()),
])


def mapping_target_coverage(spark: SparkSession, folder: str, env: str = "prod") -> DataFrame:
    """Per mapping rule: its target column, command, the logical tables it reads, and whether it applies.

    A review of a mapping document before a run: which columns are filled,
    from where, and which rules would fail. The document is configuration,
    read to the driver whole.
    """
    known = set(alias_map(table(spark, folder, "table_aliases"), env))
    codes = code_table_names(table(spark, folder, "code_values"))
    rows = []
    for rule in read_rules(table(spark, folder, "mapping_rules")):
        reason = check_rule(rule, known, codes)
        command = rule.command if rule.command != "CUSTOM" else " ".join(rule.words[:2])
        tables = ",".join(f"{db}.{tbl}" for db, tbl in tables_of(rule)) if rule.words else None
        rows.append((rule.target_table, rule.target_column, command, tables, reason is None, reason))
    return spark.createDataFrame(rows, COVERAGE_SCHEMA)
