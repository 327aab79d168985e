"""What a changed mapping document would do to its target, before it goes live.

The rules of both documents are evaluated side by side on the same joined rows,
in one pass, so every source row is compared with itself and no rows have to be
matched up afterwards. The target table isn't opened.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import in_range
from tablewright.plans.mapping import build_target, run_start
from tablewright.plans.rules import MappingError, Rule, code_table_names, find_errors, find_shape_errors, read_rules, split_rule
from tablewright.plans.runs import Migration
from tablewright.sources.catalog import alias_map, read_by_alias

OLD, NEW, RECORD = "old__", "new__", "record__"
PERIOD = "IN_PERIOD"


def _side(rules: Sequence[Rule], prefix: str) -> tuple[list[Rule], list[str]]:
    """One document's rules with their columns renamed, periods as flags; also the names of those flags."""
    out, periods = [], []
    for rule in rules:
        if rule.words[:2] == ("CUSTOM", "GENERATE_SEQ"):
            continue  # minted keys differ from run to run
        if rule.command == "DATE":
            periods.append(f"{prefix}period{len(periods)}")
            out.append(replace(rule, target_column=periods[-1], target_type="boolean", words=("CUSTOM", PERIOD, *rule.args)))
        else:
            out.append(rule if rule.target_column is None else replace(rule, target_column=prefix + rule.target_column.lower()))
    return out, periods


def compare_documents(spark: SparkSession, old: Migration, new: Migration, target: str, record: str) -> tuple[DataFrame, list[str]]:
    """Both documents' values of each source row as columns ``old__x`` and ``new__x``, and the target's columns x.

    ``record`` is the logical column that names a record; it comes as
    ``record__id``. Minted keys are left out. Columns that only one document has
    are null on the other side, and so are all values of a row that a document's
    DATE rules leave out. Join rules of both documents apply together; joins of
    the same two tables that contradict each other are an error, as are bad rules.
    """
    known = alias_map(new.aliases, new.env)

    def read(db: str, table: str) -> DataFrame:
        return read_by_alias(new.reader, known, db, table)

    sides, periods, columns = [], {}, []
    for migration, prefix in ((old, OLD), (new, NEW)):
        rules = read_rules(migration.mapping, target)
        errors = find_errors(rules, set(known), code_table_names(new.codes))
        bad = {id(rule) for rule, _ in errors}
        errors += find_shape_errors([r for r in rules if id(r) not in bad], lambda db, table: read(db, table).columns)
        if errors:
            raise MappingError(errors)
        renamed, periods[prefix] = _side(rules, prefix)
        sides += renamed
        columns += [r.target_column.removeprefix(prefix) for r in renamed if r.target_column and r.target_column not in periods[prefix]]
    joins = {r.words: r for r in sides if r.target_column is None}
    fixed = Rule(target, f"{RECORD}id", None, f"FROM {record}", split_rule(f"FROM {record}"))
    rules = [*joins.values(), *[r for r in sides if r.target_column is not None], fixed]
    rows = build_target(spark, rules, read, new.codes, now=run_start(spark),
                        functions={PERIOD: lambda column, start, end: in_range(column, start, end)})
    columns = list(dict.fromkeys(columns))

    def value(prefix: str, column: str) -> Column:
        if prefix + column not in rows.columns:
            return F.lit(None)
        kept = F.lit(True)
        for period in periods[prefix]:
            kept = kept & F.col(period)
        return F.when(kept, F.col(f"`{prefix}{column}`"))

    return rows.select(f"{RECORD}id", *[value(p, c).alias(p + c) for c in columns for p in (OLD, NEW)]), columns


def count_changes(compared: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per target column, how many rows change, go from null to a value, or from a value to null."""
    counts = []
    for column in columns:
        old, new = F.col(f"`{OLD}{column}`"), F.col(f"`{NEW}{column}`")
        counts.append(F.struct(F.lit(column).alias("target_column"), F.count_if(old != new).alias("changed_rows"),
                               F.count_if(old.isNull() & new.isNotNull()).alias("filled_rows"),
                               F.count_if(old.isNotNull() & new.isNull()).alias("emptied_rows")))
    return compared.agg(F.array(*counts).alias("all")).select(F.inline("all"))


def changed_values(compared: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each differing value as text, old and new, with its record's id."""
    found = []
    for column in columns:
        old, new = F.col(f"`{OLD}{column}`"), F.col(f"`{NEW}{column}`")
        found.append(F.when(~old.eqNullSafe(new), F.struct(F.lit(column).alias("target_column"), old.cast("string").alias("old_value"),
                                                         new.cast("string").alias("new_value"))))
    return compared.select(F.col(f"{RECORD}id").alias("record_id"), F.inline(F.array_compact(F.array(*found))))
