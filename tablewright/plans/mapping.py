"""Mapping-driven migration: build one target table from a mapping document.

The document's rules are turned into Spark Columns and join edges on the
driver; the data itself flows through one lazy DataFrame: the named sources
are read (and only those), their columns prefixed ``DB__TABLE__column`` so
that joined tables cannot collide, joined along the declared edges, filtered,
numbered where a rule mints keys, and projected in one ``select`` that casts
every column to its target type.

Rule commands (arguments are ``DB.TABLE.COLUMN`` names unless noted):

``FROM c1 [c2 ... cn]``
    Copy a column, or merge several; the first listed has the lowest priority
    (``c2``, else ... ``cn``, else ``c1``), or the first listed wins with
    ``precedence="listed"``.
``JOIN a b`` / ``LEFTJOIN a b``
    Full outer / left join of the tables of ``a`` and ``b`` on ``a = b``.
    Several such rules for the same two tables must all hold for a pair of rows.
``LOOKUP c DB.TABLE KEY VALUE``
    ``VALUE`` of the dimension row whose ``KEY`` equals ``c``; null on a miss.
``LOOKUPREF c NAME``
    ``c`` translated through the code table ``NAME``; ``'UNK'`` on a miss.
``DATE c start end``
    Keep rows with ``start <= c < end``.
``CUSTOM GENERATE_SEQ start [c1 ... cn]``
    The first non-null ``ci``, else a new number ``start+1, start+2, ...``.
``CUSTOM CONCATENATE_COLUMNS c1 ... cn``
    The columns as text with no separator; null if any is null.
``CUSTOM TEXT [c1 ... cn] literal``
    The first non-null column as text, else the (upper-cased) literal.
``CUSTOM TIMESTAMP [c1 ... cn]``
    The first non-null column, else the run's start time.

Users can add commands (:class:`RuleCommand`) and CUSTOM functions (plain
callables of Columns) without touching this module.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import codes as code_tables
from tablewright.functions.columns import (CODED, concat_columns, default_text, default_timestamp,
                                           merge_then_cast, range_condition)
from tablewright.operators.joins import FULL, LEFT, Edge, join_chain
from tablewright.operators.schema import conform_to_schema, find_column, prefix_columns, type_of
from tablewright.operators.rows import latest_per_key
from tablewright.operators.sequence import fill_sequence
from tablewright.plans.rules import MappingError, Rule, code_table_names, find_errors, find_shape_errors, is_column_ref, read_rules
from tablewright.sources.catalog import TableReader, alias_map, read_by_alias
from tablewright.sources.numbers import lasting_numbers

SEP = "__"


def run_start(spark: SparkSession) -> datetime:
    """The current wall-clock time in the session's time zone, to stamp one run."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


@dataclass
class RuleResult:
    """What a user-written rule contributes: a column, join edges, or both.

    ``edges`` use logical three-part names: ``(left_ref, right_ref, how)``
    with ``how`` ``left`` or ``full``.
    """

    column: Column | None = None
    edges: list[tuple[str, str, str]] = field(default_factory=list)


# A user rule command: gets the rule's arguments and a resolver of
# three-part names to Columns, returns what the rule contributes.
RuleCommand = Callable[[Sequence[str], Callable[[str], Column]], RuleResult]


@dataclass
class _Sequence:
    column: str
    start: int
    ids: list[str]


class _Plan:
    """Rules of one target gathered into tables, edges, filters and columns."""

    def __init__(self, rules: Sequence[Rule], precedence: str, now, functions: Mapping[str, Callable],
                 commands: Mapping[str, RuleCommand]):
        self.rules = rules
        self.precedence = precedence
        self.now = now
        self.functions = {k.upper(): v for k, v in functions.items()}
        self.commands = {k.upper(): v for k, v in commands.items()}
        self.tables: list[str] = []          # node ids in order of mention
        self.sources: dict[str, tuple[str, str]] = {}   # node id -> logical (DB, TABLE)
        self.edges: list[Edge] = []
        self.lookup_nodes: dict[tuple[str, str, str], str] = {}

    # -- tables and columns -------------------------------------------------
    def node(self, db: str, table: str) -> str:
        node = f"{db}{SEP}{table}"
        if node not in self.sources:
            self.sources[node] = (db, table)
            self.tables.append(node)
        return node

    def ref(self, word: str) -> tuple[str, str]:
        db, table, column = word.split(".")
        return self.node(db, table), column

    def lookup_node(self, source: str, dimension: str, key: str) -> str:
        """The dimension copy a lookup joins: shared when the same edge is declared, else its own."""
        db, table = dimension.split(".")
        base = self.node(db, table)
        wanted = (source, dimension, key)
        if wanted in self.lookup_nodes:
            return self.lookup_nodes[wanted]
        src_node, src_col = self.ref(source)
        taken = [e for e in self.edges if base in (e.left, e.right)]
        same = [(e.left, e.left_column, e.right_column) for e in taken if src_node in (e.left, e.right)] == [(src_node, src_col, key)]
        if not taken or same:
            node = base
        else:
            node = f"{db}{SEP}{table}_{len(self.lookup_nodes) + 2}"
            self.sources[node] = (db, table)
            self.tables.append(node)
        self.lookup_nodes[wanted] = node
        return node

    def gather(self) -> None:
        """First pass: every table and join edge the rules name.

        Declared joins come before lookups, which share a declared edge or get
        a copy of their dimension, so the order of rules makes no difference.
        """
        for rule in sorted(self.rules, key=lambda r: r.command == "LOOKUP"):
            command, args = rule.command, rule.args
            for word in args:
                if is_column_ref(word):
                    self.ref(word)
            if command in ("JOIN", "LEFTJOIN"):
                (ln, lc), (rn, rc) = self.ref(args[0]), self.ref(args[1])
                self.edges.append(Edge(ln, lc, rn, rc, FULL if command == "JOIN" else LEFT))
            elif command == "LOOKUP":
                src_node, src_col = self.ref(args[0])
                node = self.lookup_node(args[0], args[1], args[2])
                self.edges.append(Edge(src_node, src_col, node, args[2], LEFT))


def build_target(spark: SparkSession, rules: Sequence[Rule], reader: Callable[[str, str], DataFrame],
                 codes: DataFrame | None = None, precedence: str = CODED, now: datetime | None = None,
                 functions: Mapping[str, Callable[..., Column]] | None = None,
                 commands: Mapping[str, RuleCommand] | None = None, strict: bool = False,
                 conform: bool = True, streaming: bool = False, sequence_order: Sequence[str] | None = None,
                 unique_key: str | None = None, unique_order: Sequence[str] = (),
                 last_numbers: Mapping[str, int] | None = None, number_table: str | None = None) -> DataFrame:
    """The rows of one target built from its (already checked) rules.

    ``reader`` opens a logical ``(DB, TABLE)``; ``codes`` holds the code
    tables (``code_tbl_name``, ``code_val``, ``code_desc``, ``seq_num``).
    Each output column is named by its rule's target column in lower case,
    in rule order, and cast to the rule's target type (null where a value
    does not fit, or an error when ``strict``); with ``conform=False`` values
    keep the types the rules give them.

    ``sequence_order`` (logical column names) fixes which rows get which
    minted numbers; by default that is left open. ``last_numbers`` has the
    largest number already given out per target column (lower case), from
    which minting goes on. ``unique_key`` keeps one
    joined row per value of that logical column, the one with the greatest
    ``unique_order`` values (nulls oldest); it is off by default. With
    ``number_table`` (see :mod:`tablewright.sources.numbers`), which needs a
    ``unique_key``, each value of that column keeps its minted number from run
    to run.

    With ``streaming`` the frames may be streams: rules whose result depends
    on rows of other micro-batches are refused (full outer joins, newly
    minted sequence numbers), and a sequence rule only keeps existing ids,
    failing the batch if a row has none.
    """
    if number_table and not unique_key:
        raise ValueError("numbers last for records that unique_key tells apart")
    if streaming and unique_key:
        raise MappingError([(r, "cannot run batch by batch") for r in rules[:1]])
    if streaming:
        refused = [r for r in rules if r.command == "JOIN" or (
            r.command == "CUSTOM" and r.args[:1] == ("GENERATE_SEQ",) and len(r.args) < 3)]
        if refused:
            raise MappingError([(r, "cannot run batch by batch") for r in refused])
    named: dict[str, Rule] = {}
    for rule in rules:
        if rule.target_column and rule.command not in ("JOIN", "LEFTJOIN", "DATE"):
            other = named.setdefault(rule.target_column.lower(), rule)
            if other is not rule:
                raise MappingError([(other, "conflicting rules for one column"),
                                    (rule, "conflicting rules for one column")])
    plan = _Plan(rules, precedence, now, functions or {}, commands or {})
    plan.gather()
    frames: dict[str, DataFrame] = {}
    used: set[str] = set()  # columns whose values the rules and options take

    def open_tables() -> None:
        for node in plan.tables:
            if node not in frames:
                db, table = plan.sources[node]
                frames[node] = prefix_columns(reader(db, table), *node.split(SEP, 1), sep=SEP)

    def stored(node: str, column: str) -> str:
        found = find_column(frames[node], f"{node}{SEP}{column}")
        if found is None:
            db, table = plan.sources[node]
            raise KeyError(f"table {db}.{table} has no column {column}")
        return found

    def taken(node: str, column: str) -> str:
        name = stored(node, column)
        used.add(name)
        return name

    def column_name(word: str) -> str:
        node, column = plan.ref(word)
        open_tables()
        return taken(node, column)

    open_tables()
    # User rules may add joins, so they run before the join order is planned.
    user_results: dict[int, RuleResult] = {}
    for i, rule in enumerate(rules):
        if rule.command in plan.commands:
            result = plan.commands[rule.command](rule.args, lambda w: F.col(f"`{column_name(w)}`"))
            user_results[i] = result
            for left, right, how in result.edges:
                (ln, lc), (rn, rc) = plan.ref(left), plan.ref(right)
                plan.edges.append(Edge(ln, lc, rn, rc, FULL if how.lower() in ("full", "outer") else LEFT))
    open_tables()

    edge_columns = {}
    for edge in plan.edges:
        edge_columns[(edge.left, edge.left_column)] = stored(edge.left, edge.left_column)
        edge_columns[(edge.right, edge.right_column)] = stored(edge.right, edge.right_column)
    df = join_chain(frames, plan.edges, edge_columns)

    def col(word: str) -> Column:
        return F.col(f"`{column_name(word)}`")

    def types_of(words: Sequence[str]) -> list[T.DataType]:
        return [df.schema[column_name(w)].dataType for w in words]

    outputs: list[tuple[str, Column, str | None]] = []
    sequences: list[_Sequence] = []
    for i, rule in enumerate(rules):
        command, args = rule.command, list(rule.args)
        target_type = type_of(rule.target_type) if rule.target_type else None
        name = (rule.target_column or "").lower()
        expr: Column | None = None
        if command == "FROM":
            expr = merge_then_cast([col(a) for a in args], types_of(args), target_type if conform else None, precedence)
        elif command == "LOOKUP":
            node = plan.lookup_nodes[(args[0], args[1], args[2])]
            expr = F.col(f"`{taken(node, args[3])}`")
        elif command == "LOOKUPREF":
            if codes is None:
                raise ValueError("LOOKUPREF needs code tables")
            out = f"_code_{i}"
            df = code_tables.translate(df, column_name(args[0]), code_tables.code_table(codes, args[1]), out)
            expr = F.col(out)
        elif command == "DATE":
            df = df.filter(range_condition(col(args[0]), args[1], args[2], df.schema[column_name(args[0])].dataType))
            continue
        elif command == "CUSTOM":
            function, fargs = args[0], args[1:]
            if function == "GENERATE_SEQ":
                out = f"_seq_{i}"
                start = max(int(fargs[0]), (last_numbers or {}).get(name, int(fargs[0])))
                sequences.append(_Sequence(out, start, [column_name(a) for a in fargs[1:]]))
                expr = F.col(out)
            elif function == "CONCATENATE_COLUMNS":
                expr = concat_columns([col(a) for a in fargs])
            elif function == "TEXT":
                if not fargs or is_column_ref(fargs[-1]):
                    raise ValueError(f"{rule.merge_rule!r}: TEXT needs a literal last")
                expr = default_text([col(a) for a in fargs[:-1]], fargs[-1])
            elif function == "TIMESTAMP":
                kind = (target_type or T.TimestampType()) if conform or not fargs else types_of(fargs)[0]
                expr = default_timestamp([col(a) for a in fargs], now, kind, types_of(fargs))
            else:
                fn = plan.functions[function]
                expr = fn(*[col(a) if is_column_ref(a) else a for a in fargs])
        elif command in ("JOIN", "LEFTJOIN"):
            continue
        elif i in user_results:
            expr = user_results[i].column
        if expr is None or not name:
            continue
        outputs.append((name, expr, rule.target_type))

    order = [F.col(f"`{column_name(o.upper())}`") for o in sequence_order] if sequence_order else None
    if unique_key:
        key, newest = column_name(unique_key.upper()), [column_name(o.upper()) for o in unique_order]
        # Whole rows are grouped, from which Spark can't leave out the columns that no rule takes.
        df = latest_per_key(df.drop(*[c for frame in frames.values() for c in frame.columns if c not in used]), [key], newest)
    for seq in sequences:
        if streaming:
            kept = F.coalesce(*[F.col(f"`{c}`") for c in seq.ids]).cast(T.LongType())
            df = df.withColumn(seq.column, F.when(kept.isNotNull(), kept).otherwise(
                F.raise_error(F.lit("a streamed row has no existing id and numbers cannot be minted per batch"))))
        else:
            mint = None
            if number_table:
                def mint(rows: DataFrame, seq: _Sequence = seq) -> DataFrame:
                    return lasting_numbers(rows, [column_name(unique_key.upper())], number_table, seq.start, seq.column)
            df = fill_sequence(df, seq.ids, seq.start, seq.column, order, mint)

    def typed(expr: Column, type_name: str | None) -> Column:
        if not type_name or not conform:
            return expr
        return expr.cast(type_of(type_name)) if strict else expr.try_cast(type_of(type_name))

    return df.select(*[typed(expr, t).alias(name) for name, expr, t in outputs])


def target_schema(rules: Sequence[Rule]) -> T.StructType:
    """The target's schema as the mapping document declares it (rule order, lower-case names)."""
    fields = []
    for rule in rules:
        if rule.target_column and rule.target_type and rule.command not in ("JOIN", "LEFTJOIN", "DATE", None):
            fields.append(T.StructField(rule.target_column.lower(), type_of(rule.target_type)))
    return T.StructType(fields)


def migrate_by_mapping(spark: SparkSession, mapping: DataFrame, target_table: str, aliases: DataFrame,
                       reader: TableReader, codes: DataFrame | None = None, env: str = "prod",
                       on_error: str = "raise", precedence: str = CODED, now: datetime | None = None,
                       functions: Mapping[str, Callable[..., Column]] | None = None,
                       commands: Mapping[str, RuleCommand] | None = None, strict: bool = False,
                       streaming: bool = False, schema: T.StructType | None = None, **build_options):
    """Build the rows of ``target_table`` from its rules in ``mapping``.

    Logical tables resolve through ``aliases`` for ``env`` and are opened with
    ``reader(physical_db, physical_table)``. Every rule is checked before any
    data is read: with ``on_error="raise"`` a bad rule fails the run, naming
    all bad rules; with ``"skip"`` bad rules are left out and the result is
    ``(rows, errors)``. With ``schema`` (the existing target's) the rows are
    conformed to it: its names and order, its types, typed nulls for target
    columns no rule fills. Other options (``sequence_order``, ``unique_key``,
    ``unique_order``, ``number_table``, ``conform``) pass to :func:`build_target`.
    """
    rules = read_rules(mapping, target_table)
    if not rules:
        raise ValueError(f"mapping document has no rules for target {target_table}")
    resolved = alias_map(aliases, env)
    code_names = code_table_names(codes) if codes is not None else set()
    errors = find_errors(rules, set(resolved), code_names, (commands or {}).keys(), (functions or {}).keys())
    bad = {id(r) for r, _ in errors}
    errors += find_shape_errors([r for r in rules if id(r) not in bad], lambda db, table: read_by_alias(reader, resolved, db, table).columns, functions or {})
    if errors and on_error == "raise":
        raise MappingError(errors)
    bad = {id(r) for r, _ in errors}
    good = [r for r in rules if id(r) not in bad]
    if now is None and not streaming:
        # One start time for the whole run, so recomputing the rows gives the same values.
        now = run_start(spark)
    rows = build_target(spark, good, lambda db, table: read_by_alias(reader, resolved, db, table), codes,
                        precedence, now, functions, commands, strict, streaming=streaming, **build_options)
    if schema is not None:
        rows = conform_to_schema(rows, schema, strict)
    return (rows, errors) if on_error == "skip" else rows
