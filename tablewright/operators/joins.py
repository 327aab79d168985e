"""Joins: the last-actor join, dimension lookups, join chains, and hot keys.

Every join here is an equality join on one or more columns per side, so null
keys never match and repeated keys multiply rows. Spark chooses the algorithm:
it broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides;
adaptive execution revisits the choice with runtime sizes and splits skewed
partitions of inner, left, semi and anti joins. It can't split full outer
joins, whose hot keys are therefore salted (:func:`equi_join`), as are those of
known hot actors when the users are too many to broadcast
(:func:`left_join_hot_keys`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEFT = "left"
FULL = "full"


def _row_salt(df: DataFrame, buckets: int) -> Column:
    """A salt in ``[0, buckets)`` from a hash of the whole row.

    Deterministic, so filters above the join still reach the scan and the
    salt is allowed in streams; distinct rows spread evenly, exact copies
    share a salt.
    """
    return F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(buckets)).cast("int")


def hot_keys(df: DataFrame, key: Column, share: float) -> list:
    """Key values that hold more than ``share`` of the rows.

    At most ``1 / share`` values can qualify, so the list is bounded whatever
    the data size. Counting is an aggregate combined map-side; when even the
    largest count is under the bar, no second pass is made.
    """
    if not 0 < share < 1:
        raise ValueError("share must lie between 0 and 1")
    counts = df.groupBy(key.alias("_k")).count().filter(F.col("_k").isNotNull())
    summary = counts.agg(F.sum("count").alias("total"), F.max("count").alias("top")).first()
    if summary is None or summary["top"] is None or summary["top"] <= summary["total"] * share:
        return []
    bar = summary["total"] * share
    return [r["_k"] for r in counts.filter(F.col("count") > bar).select("_k").collect()]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark, by its own size estimate, would send ``df`` whole to every executor."""
    spark = df.sparkSession
    limit = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return 0 <= int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= limit


def left_join_hot_keys(left: DataFrame, right: DataFrame, left_key: Column, right_key: str,
                       hot: Sequence, salts: int | None = None) -> DataFrame:
    """Left join that spreads each hot key's left rows over ``salts`` tasks.

    Left rows with a hot key get a salt in ``[0, salts)`` from a hash of the
    row; the right rows of hot keys are copied once per salt, so every
    salted left row still meets its partners and the result equals the plain
    left join. Other keys use salt 0 only. By default there are as many salts
    as shuffle partitions, so a hot key is spread as wide as all other rows.
    A right side that Spark can broadcast is joined as it is: no row of the left
    side moves then, so there is nothing to spread.
    """
    if not hot or fits_broadcast(right):
        return left.join(right, left_key == F.col(right_key), "left")
    salts = salts or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_values = F.array(*[F.lit(v) for v in hot])
    # Null keys never match, so they can share the spreading without copying any right row.
    is_hot_left = left_key.isNull() | F.coalesce(F.array_contains(hot_values, left_key), F.lit(False))
    salted_left = left.withColumn("_salt", F.when(is_hot_left, _row_salt(left, salts)).otherwise(F.lit(0)))
    is_hot_right = F.coalesce(F.array_contains(hot_values, F.col(right_key)), F.lit(False))
    salted_right = right.withColumn(
        "_rsalt", F.explode(F.when(is_hot_right, F.sequence(F.lit(0), F.lit(salts - 1)))
                            .otherwise(F.array(F.lit(0)))))
    joined = salted_left.join(salted_right, (left_key == F.col(right_key)) & (F.col("_salt") == F.col("_rsalt")),
                              "left")
    return joined.drop("_salt", "_rsalt")


FULL_JOINS = ("full", "outer", "fullouter", "full_outer")


# A key with more than this share of a side's rows is spread over many tasks in a full outer join.
HOT_SHARE = 0.01


def _hot_tuples(df: DataFrame, keys: Sequence[Column], share: float) -> list[tuple]:
    """Key tuples without nulls that hold more than ``share`` of the rows."""
    whole = reduce(and_, [k.isNotNull() for k in keys])
    return [tuple(found) for found in hot_keys(df, F.when(whole, F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])), share)]


def _is_one_of(keys: Sequence[Column], values: Sequence[tuple]) -> Column:
    hits = [reduce(and_, [k == F.lit(v) for k, v in zip(keys, value)]) for value in values]
    return F.coalesce(reduce(or_, hits), F.lit(False)) if hits else F.lit(False)


def _balanced_full_join(left: DataFrame, right: DataFrame, left_keys: Sequence[Column], right_keys: Sequence[Column],
                        share: float, salts: int) -> DataFrame:
    hot_left = _hot_tuples(left, left_keys, share)
    hot_right = [k for k in _hot_tuples(right, right_keys, share) if k not in hot_left]

    def salted(side: DataFrame, keys: Sequence[Column], spread: Sequence[tuple], copied: Sequence[tuple], name: str) -> DataFrame:
        loose = reduce(or_, [k.isNull() for k in keys]) | _is_one_of(keys, spread)
        salt = F.when(loose, _row_salt(side, salts)).otherwise(F.lit(0))
        if copied:
            salt = F.explode(F.when(_is_one_of(keys, copied), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(salt)))
        return side.select("*", *[k.alias(f"{name}{i}") for i, k in enumerate(keys)], salt.alias(f"{name}s"))

    count = range(len(left_keys))
    both = salted(left, left_keys, hot_left, hot_right, "_l").join(
        salted(right, right_keys, hot_right, hot_left, "_r"),
        reduce(and_, [F.col(f"_l{i}") == F.col(f"_r{i}") for i in count]) & (F.col("_ls") == F.col("_rs")), "full")
    # A copy without a partner is dropped: its key is hot on the other side, so the row has partners in other tasks.
    left_copy = F.col("_rs").isNull() & _is_one_of([F.col(f"_l{i}") for i in count], hot_right)
    right_copy = F.col("_ls").isNull() & _is_one_of([F.col(f"_r{i}") for i in count], hot_left)
    return both.filter(~left_copy & ~right_copy).drop("_ls", "_rs", *[f"{side}{i}" for side in ("_l", "_r") for i in count])


def equi_join(left: DataFrame, right: DataFrame, left_key: Column | Sequence[Column], right_key: Column | Sequence[Column], how: str,
              share: float = HOT_SHARE) -> DataFrame:
    """``left.join(right, left_key == right_key, how)`` that stays balanced for full joins.

    Keys are one column per side or equally many. A shuffled join sends all
    rows of one key to one task. Adaptive execution splits such a partition in
    inner and left joins, but never in a full outer join. There, keys with more
    than ``share`` of a side's rows are found first, by a scan of the key
    columns alone. Their rows are dealt over all tasks and the other side's rows
    of the key are copied to each; rows with null keys, which match nothing, are
    dealt out too. The result equals the plain join, with one scan of each side.
    """
    left_keys = [left_key] if isinstance(left_key, Column) else list(left_key)
    right_keys = [right_key] if isinstance(right_key, Column) else list(right_key)
    if how in FULL_JOINS:
        return _balanced_full_join(left, right, left_keys, right_keys, share, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return left.join(right, reduce(and_, [a == b for a, b in zip(left_keys, right_keys)]), how)


def join_actor(df: DataFrame, users: DataFrame, creator: str = "creat_by_name", updater: str = "updt_by_name",
               user_key: str = "user_name", names: Mapping[str, str] | None = None,
               hot: Sequence | None = None) -> DataFrame:
    """Attach the names of the last actor: the updater if any, else the creator.

    Names match exactly (case and spaces count). An updater who is not a
    known user gives null names, without falling back to the creator. Rows
    are never dropped or multiplied as long as ``user_key`` is unique.
    ``names`` maps user columns to output names; ``hot`` lists actors known
    to act on a large share of rows, whose rows are spread over many tasks.
    """
    names = dict(names or {"first_name": "first_name", "last_name": "last_name"})
    side = users.select(F.col(user_key).alias("_actor_key"),
                        *[F.col(src).alias(dst) for src, dst in names.items()])
    actor = F.coalesce(F.col(updater), F.col(creator))
    joined = left_join_hot_keys(df, side, actor, "_actor_key", hot or [])
    return joined.drop("_actor_key")


def lookup_dimension(df: DataFrame, key: Column, dimension: DataFrame, dim_key: str,
                     values: Mapping[str, str] | str, output: str | None = None) -> DataFrame:
    """Left-join a dimension on ``key == dim_key`` and take columns of the matching row.

    ``values`` maps dimension columns to output names (or names one column,
    output as ``output``). All values come from the same dimension row; a
    miss gives nulls, and only the needed dimension columns are read.
    """
    if isinstance(values, str):
        values = {values: output or values}
    side = dimension.select(F.col(dim_key).alias("_dim_key"), *[F.col(v).alias(o) for v, o in values.items()])
    return equi_join(df, side, key, F.col("_dim_key"), LEFT).drop("_dim_key")


@dataclass(frozen=True)
class Edge:
    """An equality between columns of two tables; ``how`` is ``left`` (left side kept) or ``full``.

    Several edges between the same tables are one join that all of them must hold for.
    """

    left: str
    left_column: str
    right: str
    right_column: str
    how: str


@dataclass(frozen=True)
class Step:
    """A join of the tables so far with ``table``, on pairs of (table, column) names."""

    table: str
    joined_columns: tuple[tuple[str, str], ...]
    new_columns: tuple[tuple[str, str], ...]
    how: str


class JoinPlanError(ValueError):
    """The declared joins cannot be chained: a conflict, cycle or unreachable table."""


def merge_edges(edges: Sequence[Edge]) -> list[list[Edge]]:
    """The edges grouped by the two tables they join, repeats dropped, all of a group in the same direction.

    Raises when two edges join the same tables in different ways.
    """
    groups: dict[frozenset, list[Edge]] = {}
    for edge in edges:
        group = groups.setdefault(frozenset([edge.left, edge.right]), [])
        if group and edge.how == FULL and edge.left != group[0].left:
            edge = Edge(edge.right, edge.right_column, edge.left, edge.left_column, FULL)
        if group and (edge.left, edge.how) != (group[0].left, group[0].how):
            raise JoinPlanError(f"conflicting joins between {edge.left} and {edge.right}")
        if edge not in group:
            group.append(edge)
    return list(groups.values())


def join_order(tables: Sequence[str], edges: Sequence[Edge]) -> tuple[str, list[Step]]:
    """The first table and the joins in the order they can be applied.

    The first table is the first declared one that no left edge hangs below.
    Each step applies the earliest declared join that links a joined table
    with a new one. A left join met backwards, a join between two joined tables
    (a cycle) and a table no join reaches are errors.
    """
    if not tables:
        raise JoinPlanError("no tables to join")
    below_left = {e.right for e in edges if e.how == LEFT}
    roots = [t for t in tables if t not in below_left]
    if not roots:
        raise JoinPlanError("every table is the kept side of some left join")
    joined = {roots[0]}
    pending = merge_edges(edges)
    steps: list[Step] = []
    while pending:
        for i, group in enumerate(pending):
            left, right, how = group[0].left, group[0].right, group[0].how
            if left in joined and right in joined:
                raise JoinPlanError(f"join between {left} and {right} closes a cycle")
            if left in joined or right in joined:
                lefts, rights = tuple((e.left, e.left_column) for e in group), tuple((e.right, e.right_column) for e in group)
                if left in joined:
                    steps.append(Step(right, lefts, rights, how))
                elif how == LEFT:
                    raise JoinPlanError(f"left join of {left} to {right} would drop rows of {right}: {left} is reached only through it")
                else:
                    steps.append(Step(left, rights, lefts, how))
                joined.add(steps[-1].table)
                del pending[i]
                break
        else:
            raise JoinPlanError(f"no join links {sorted({t for group in pending for t in (group[0].left, group[0].right)})}"
                                f" to {sorted(joined)}")
    missing = [t for t in tables if t not in joined]
    if missing:
        raise JoinPlanError(f"no join links table(s) {missing}")
    return roots[0], steps


def join_chain(frames: Mapping[str, DataFrame], edges: Sequence[Edge],
               columns: Mapping[tuple[str, str], str]) -> DataFrame:
    """Join tables along declared edges, left-deep, in a valid order.

    ``frames`` maps table ids to frames whose columns do not collide (see
    :func:`tablewright.operators.schema.prefix_columns`); ``columns`` maps
    ``(table, column)`` to the frame column name. One table passes through.
    Every step goes through :func:`equi_join`, so full outer steps
    stay balanced.
    """
    first, steps = join_order(list(frames), edges)
    df = frames[first]
    for step in steps:
        df = equi_join(df, frames[step.table], [F.col(f"`{columns[c]}`") for c in step.joined_columns],
                       [F.col(f"`{columns[c]}`") for c in step.new_columns], step.how)
    return df
