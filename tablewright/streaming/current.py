"""A table of current rows, kept in step with a stream of changes.

Changes may come late, twice or in any order. Each micro-batch is reduced to
the last change of each key and stored in a partition of its own, so a batch
costs what it holds, not what the table holds. Taking the last change of all
partitions gives the current rows. That merge does not depend on the order of
batches, nor on a change being merged twice, so a stopped run can be repeated
at any point. Now and then all partitions are folded into one.

Deletions stay in the table as the last change of their key: a late change
from before a deletion never brings a row back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.rows import latest_per_key
from tablewright.session import tag
from tablewright.sources.loads import LOAD_COLUMN, loaded_rows, replace_loads
from tablewright.streaming.incremental import FOLD_AFTER


def last_changes(spark: SparkSession, table: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last change of each key, deletions included."""
    return latest_per_key(loaded_rows(spark, table), keys, order)


def _fold(spark: SparkSession, table: str, load_id: str, keys: Sequence[str], order: Sequence[str]) -> None:
    """Keep the last changes in one partition and remove all others."""
    folded = [r[0] for r in spark.table(table).select(LOAD_COLUMN).distinct().collect()]
    replace_loads(spark, table, {**{old: None for old in folded}, load_id: last_changes(spark, table, keys, order)})


def follow_changes(stream: DataFrame, table: str, checkpoint: str, keys: Sequence[str], order: Sequence[str],
                   fold_after: int = FOLD_AFTER) -> None:
    """Bring ``table`` up to date with all changes that ``stream`` has by now, then stop.

    ``table`` is a load table (see :mod:`tablewright.sources.loads`) with the
    stream's columns. The last change of a key has the greatest ``order``
    values, compared left to right; null is the oldest.
    """
    name = tag(checkpoint)

    def store(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        replace_loads(spark, table, {f"changes-{name}-{number}": latest_per_key(batch, keys, order)})
        if number % fold_after == fold_after - 1:
            _fold(spark, table, f"folded-{name}-{number}", keys, order)

    (stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .foreachBatch(store).start().awaitTermination())
    stream.sparkSession.catalog.refreshTable(table)
