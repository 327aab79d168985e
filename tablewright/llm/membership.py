"""Which 64-bit hashes are in a large set, as a bitmap of bounded size that every task can hold.

A filter never misses a member. It may let others through, the more the fuller
it is, so it only decides what is worth a closer look, never a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_MEMBER = 16
MOST_BITS = 1 << 29  # 64 MB


class HashFilter:
    """A broadcast bitmap of the ``hash`` column (bigint, evenly spread) of ``members``; built from the rows that ``where`` picks."""

    def __init__(self, members: DataFrame, where: Column | None = None, bits_per_member: int = BITS_PER_MEMBER):
        members = members if where is None else members.filter(where)
        size = 1 << 12
        wanted = min(members.count() * bits_per_member, MOST_BITS)
        while size < wanted:
            size *= 2
        bit = F.col("hash").bitwiseAND(F.lit(size - 1))
        words = members.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
        found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        bitmap = np.zeros(size // 64, np.uint64)
        bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        self.bitmap = members.sparkSession.sparkContext.broadcast(bitmap)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash (uint64) may be a member."""
        bitmap = self.bitmap.value
        bit = hashes & np.uint64(64 * len(bitmap) - 1)
        return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) != 0
