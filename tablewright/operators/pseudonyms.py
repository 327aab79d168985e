"""Replacing ids by others that nobody can trace back without a secret.

Each id passes through a keyed permutation (a Feistel network over SHA-256), so
equal ids stay equal and different ones stay different, in any table and on any
machine, without a stored list of pairs and without moving rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 62
BLOCK = 1 << BITS
HALF = (1 << BITS // 2) - 1
ROUNDS = 8


def _permuted(offset: Column, secret: str) -> Column:
    """A number below 2^62 mapped to another one, each to a different one."""
    def swap(halves: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(secret), turn, halves["right"]), 256)
        mixed = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").bitwiseAND(F.lit(HALF))
        return F.struct(halves["right"].alias("left"), halves["left"].bitwiseXOR(mixed).alias("right"))

    halves = F.struct(F.shiftright(offset, BITS // 2).alias("left"), offset.bitwiseAND(F.lit(HALF)).alias("right"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, swap)
    return F.transform(F.array(mixed), lambda m: F.shiftleft(m["left"], BITS // 2).bitwiseOR(m["right"]))[0]


def pseudonyms(tables: Sequence[tuple[DataFrame, str]], secret: str) -> Mapping[int, Column]:
    """For each (table, id column) of one kind of id, the column of its new ids (bigint); null stays null.

    No new id is among the old ones: they fill a block of numbers that the old
    ids, whose smallest and largest are looked up, leave free. Ids may span at
    most 2^62 numbers. Use another ``secret`` for another kind of id.
    """
    bounds = [df.agg(F.min(column), F.max(column)).first() for df, column in tables]
    found = [int(v) for pair in bounds for v in pair if v is not None] or [0]
    low, high = min(found), max(found)
    if high - low >= BLOCK:
        raise ValueError("ids span more than 2^62 numbers")
    start = next(b for b in (BLOCK, 0, -BLOCK, -2 * BLOCK) if high < b or low >= b + BLOCK)
    return {i: F.when(F.col(column).isNotNull(), _permuted(F.col(column).cast("long") - F.lit(low), secret) + F.lit(start))
            for i, (_, column) in enumerate(tables)}
