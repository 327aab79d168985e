"""Mapping documents: rule words, the checks every rule must pass, and source tables.

A mapping document has one row per target column (and rows that declare
joins). Its ``merge_rule`` is upper-cased as a whole and split on runs of
white space: the first word is the command, the rest are its arguments.
Column arguments are logical three-part names ``DB.TABLE.COLUMN``.

Mapping documents are configuration of a few dozen rows, so they are read
to the driver whole; the data they describe never is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from inspect import signature

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.sources.catalog import resolve_aliases

# Commands and the fewest arguments each takes.
MIN_ARGUMENTS = {"FROM": 1, "JOIN": 2, "LEFTJOIN": 2, "LOOKUP": 4, "LOOKUPREF": 2, "DATE": 3, "CUSTOM": 1}
# Functions the CUSTOM command provides.
BUILT_IN_FUNCTIONS = ("GENERATE_SEQ", "CONCATENATE_COLUMNS", "TEXT", "TIMESTAMP")

THREE_PART = re.compile(r"^[^.]+\.[^.]+\.[^.]+$")


@dataclass(frozen=True)
class Rule:
    """One row of a mapping document."""

    target_table: str
    target_column: str | None
    target_type: str | None
    merge_rule: str
    words: tuple[str, ...] = field(default=())

    @property
    def command(self) -> str | None:
        return self.words[0] if self.words else None

    @property
    def args(self) -> tuple[str, ...]:
        return self.words[1:]


def split_rule(text: str | None) -> tuple[str, ...]:
    """Rule text upper-cased and split on runs of white space."""
    return tuple((text or "").upper().split())


def is_column_ref(word: str) -> bool:
    """Whether a rule word is a three-part ``DB.TABLE.COLUMN`` name."""
    return bool(THREE_PART.match(word))


def tables_of(rule: Rule) -> list[tuple[str, str]]:
    """The logical ``(DB, TABLE)`` names a rule reads, in order of mention."""
    found: list[tuple[str, str]] = []
    for word in rule.args:
        if is_column_ref(word):
            db, table, _ = word.split(".")
            found.append((db, table))
    if rule.command == "LOOKUP" and len(rule.args) >= 2 and rule.args[1].count(".") == 1:
        db, table = rule.args[1].split(".")
        found.append((db, table))
    return list(dict.fromkeys(found))


def read_rules(mapping: DataFrame, target_table: str | None = None) -> list[Rule]:
    """The rules of one target (all targets when ``None``), in stored order.

    A rule repeated word for word for the same target column is kept once.
    """
    rows = mapping = with_plain_names(mapping)
    if target_table is not None:
        rows = rows.filter(F.col("target_table") == target_table)
    cols = ["target_table", "target_column", "target_type", "merge_rule"]
    present = [c for c in cols if c in mapping.columns]
    out, seen = [], set()
    for row in rows.select(*present).collect():
        values = row.asDict()
        rule = Rule(values.get("target_table"), values.get("target_column"), values.get("target_type"),
                    values.get("merge_rule"), split_rule(values.get("merge_rule")))
        key = (rule.target_table, (rule.target_column or "").upper(), (rule.target_type or "").lower(), rule.words)
        if rule.words and key in seen:
            continue
        seen.add(key)
        out.append(rule)
    return out


def check_rule(rule: Rule, known_tables: set[tuple[str, str]], code_tables: set[str],
               commands: Iterable[str] = (), functions: Iterable[str] = ()) -> str | None:
    """The first reason ``rule`` cannot be applied, or ``None``.

    ``commands`` and ``functions`` name user-registered rule commands and
    CUSTOM functions, which pass the command and function checks.
    """
    user_commands = {c.upper() for c in commands}
    user_functions = {f.upper() for f in functions}
    if not rule.words:
        return "empty"
    command = rule.command
    if command not in MIN_ARGUMENTS and command not in user_commands:
        return "unknown command"
    if command in MIN_ARGUMENTS and len(rule.args) < MIN_ARGUMENTS[command]:
        return "arguments"
    if command == "CUSTOM" and rule.args[0] not in BUILT_IN_FUNCTIONS and rule.args[0] not in user_functions:
        return "unknown function"
    if any(t not in known_tables for t in tables_of(rule)):
        return "unknown table"
    if command == "LOOKUPREF" and rule.args[1] not in code_tables:
        return "unknown code table"
    return None


def code_table_names(codes: DataFrame, name_column: str = "code_tbl_name") -> set[str]:
    """Names of the code tables in a combined code-values table (one row per name reaches the driver)."""
    return {r[0] for r in codes.select(name_column).distinct().collect() if r[0] is not None}


def find_errors(rules: Iterable[Rule], known_tables: set[tuple[str, str]], code_tables: set[str],
                commands: Iterable[str] = (), functions: Iterable[str] = ()) -> list[tuple[Rule, str]]:
    """Every rule that cannot be applied, with its first failing reason."""
    out = []
    for rule in rules:
        reason = check_rule(rule, known_tables, code_tables, commands, functions)
        if reason is not None:
            out.append((rule, reason))
    return out


def _takes(function: Callable, count: int) -> bool:
    """Whether a function can be called with ``count`` arguments; one that doesn't tell its arguments may."""
    try:
        signature(function).bind(*range(count))
    except TypeError:
        return False
    except ValueError:
        return True
    return True


def _shape_fits(rule: Rule, functions: Mapping[str, Callable]) -> bool:
    """Whether the arguments of a known command are of the kinds it takes, and as many as a user's function takes."""
    args = rule.args
    refs = lambda words: all(is_column_ref(w) for w in words)
    if rule.command == "FROM":
        return refs(args)
    if rule.command in ("JOIN", "LEFTJOIN"):
        return refs(args[:2])
    if rule.command == "LOOKUP":
        return refs(args[:1]) and args[1].count(".") == 1 and all(args[1].split("."))
    if rule.command == "LOOKUPREF":
        return refs(args[:1])
    if rule.command == "DATE":
        return refs(args[:1]) and all(_is_time(w) for w in args[1:3])
    if rule.command == "CUSTOM":
        function, fargs = args[0], args[1:]
        if function == "GENERATE_SEQ":
            return bool(fargs) and bool(re.fullmatch(r"-?[0-9]+", fargs[0])) and refs(fargs[1:])
        if function == "CONCATENATE_COLUMNS":
            return bool(fargs) and refs(fargs)
        if function == "TEXT":
            return bool(fargs) and not is_column_ref(fargs[-1]) and refs(fargs[:-1])
        if function == "TIMESTAMP":
            return refs(fargs)
        if function in functions:
            return _takes(functions[function], len(fargs))
    return True


def _is_time(word: str) -> bool:
    try:
        datetime.fromisoformat(word)
    except ValueError:
        return False
    return True


def find_shape_errors(rules: Iterable[Rule], columns: Callable[[str, str], Iterable[str]],
                      functions: Mapping[str, Callable] | None = None) -> list[tuple[Rule, str]]:
    """Rules that pass :func:`check_rule` but have an argument of the wrong kind or name a column that is not there.

    So are rules that give one of the user's CUSTOM ``functions`` too few or too
    many arguments. ``columns`` gives the column names of a logical
    ``(DB, TABLE)``; each table's schema is read once, its data never.
    """
    functions = {name.upper(): function for name, function in (functions or {}).items()}
    seen: dict[tuple[str, str], set[str]] = {}

    def exists(db: str, table: str, column: str) -> bool:
        if (db, table) not in seen:
            seen[db, table] = {c.upper() for c in columns(db, table)}
        return column in seen[db, table]

    out = []
    for rule in rules:
        if not _shape_fits(rule, functions):
            out.append((rule, "arguments"))
            continue
        named = [tuple(w.split(".")) for w in rule.args if is_column_ref(w)]
        if rule.command == "LOOKUP":
            named += [(*rule.args[1].split("."), column) for column in rule.args[2:4]]
        if not all(exists(*name) for name in named):
            out.append((rule, "unknown column"))
    return out


def with_plain_names(mapping: DataFrame) -> DataFrame:
    """A mapping document with lower-case column names and underscores, so files headed ``TARGET TABLE`` read like tables."""
    return mapping.toDF(*[re.sub(r"\s+", "_", c.strip()).lower() for c in mapping.columns])


def _words(rule: Column) -> Column:
    return F.filter(F.split(F.upper(F.coalesce(rule, F.lit(""))), r"\s+"), lambda w: w != "")


def _named_tables(words: Column) -> Column:
    """The ``DB.TABLE`` names in a rule's words."""
    args = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    parts = F.transform(F.filter(args, lambda w: w.rlike(THREE_PART.pattern)), lambda w: F.substring_index(w, ".", 2))
    lookup = F.when((F.get(words, 0) == "LOOKUP") & (F.size(words) >= 3) & F.get(words, 2).rlike(r"^[^.]+\.[^.]+$"),
                    F.array(F.get(words, 2))).otherwise(F.array().cast("array<string>"))
    return F.array_union(parts, lookup)


def rule_errors(mapping: DataFrame, aliases: DataFrame, codes: DataFrame, env: str = "prod") -> DataFrame:
    """One row per bad rule of any target, with the first reason; a rule repeated for one target column counts once.

    The same checks as :func:`check_rule`, as one Spark job over the document.
    """
    rules = with_plain_names(mapping)
    kind = F.lower("target_type") if "target_type" in rules.columns else F.lit(None).cast("string")
    rules = rules.select("target_table", "target_column", "merge_rule", kind.alias("kind"), _words(F.col("merge_rule")).alias("words"), F.monotonically_increasing_id().alias("at"))
    known = aliases.filter(F.col("env_cd") == env).select(F.concat_ws(".", "alias_db", "alias_tbl").alias("name")).distinct()
    # Whether a rule's tables are known depends on its text alone.
    lost = (rules.select("merge_rule", F.explode(_named_tables(F.col("words"))).alias("name")).join(known, "name", "left_anti")
            .select(F.col("merge_rule").alias("lost_rule")).distinct())
    names = codes.select(F.col("code_tbl_name").alias("code_name")).dropna().distinct()
    command, size = F.get("words", 0), F.size("words")
    least = F.create_map(*[F.lit(x) for item in MIN_ARGUMENTS.items() for x in item])
    reason = (F.when(size == 0, "empty")
              .when(~command.isin(*MIN_ARGUMENTS), "unknown command")
              .when(size - 1 < F.try_element_at(least, command), "arguments")
              .when((command == "CUSTOM") & ~F.get("words", 1).isin(*BUILT_IN_FUNCTIONS), "unknown function")
              .when(F.col("lost_rule").isNotNull(), "unknown table")
              .when((command == "LOOKUPREF") & F.col("code_name").isNull(), "unknown code table"))
    bad = (rules.join(lost, F.col("merge_rule") == F.col("lost_rule"), "left")
           .join(names, F.get("words", 2) == F.col("code_name"), "left")
           .withColumn("reason", reason).filter("reason IS NOT NULL"))
    once = bad.groupBy("target_table", F.upper("target_column").alias("_c"), "kind", "words", F.when(size == 0, F.col("at")).alias("_e"))
    return (once.agg(F.min_by(F.struct("target_column", "merge_rule", "reason"), "at").alias("r"))
            .select("target_table", "r.target_column", "r.merge_rule", "r.reason"))


class MappingError(ValueError):
    """A mapping document has rules that cannot be applied; all of them are listed."""

    def __init__(self, errors: list[tuple[Rule, str]]):
        self.errors = errors
        lines = [f"{r.target_table}.{r.target_column}: {r.merge_rule!r} ({reason})" for r, reason in errors]
        super().__init__("mapping rules cannot be applied:\n  " + "\n  ".join(lines))


def source_tables(mapping: DataFrame, aliases: DataFrame, env: str = "prod") -> DataFrame:
    """The physical table behind each logical source table a target's rules name.

    Computed in Spark from the rule text: words are upper-cased and split on
    white space; a three-part word names its ``DB.TABLE`` prefix, and LOOKUP's
    second word names a table. One row per distinct target and table, joined
    to the first matching alias entry of ``env``; no entry gives nulls.
    """
    named = (with_plain_names(mapping).select("target_table", F.explode(_named_tables(_words(F.col("merge_rule")))).alias("_t"))
             .select("target_table", F.substring_index("_t", ".", 1).alias("alias_db"),
                     F.substring_index("_t", ".", -1).alias("alias_tbl"))
             .distinct())
    return resolve_aliases(aliases, env, named).select(
        "target_table", "alias_db", "alias_tbl", "phys_db", "phys_tbl")
