"""Incremental loads: load files as they arrive, each input row exactly once.

A load is a Structured Streaming query over a folder of files with a
declared schema, run with ``trigger(availableNow=True)``: each run processes
every file that arrived since the last run and then stops, so it can be
scheduled like a batch job. Progress lives in the checkpoint folder; the
target keeps each micro-batch in a partition of its own, which a repeated
batch replaces, so every row lands exactly once even when a run is stopped
and restarted.

Transforms must be row-by-row, or joins against static tables: anything whose
result depends on rows of other batches (full outer joins, minted sequence
numbers, de-duplication) cannot be loaded incrementally and is refused by
the mapping-driven builder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.session import tag
from tablewright.sources.loads import STREAMED, fold_loads, loaded_rows, replace_loads

FOLD_AFTER = 50  # micro-batches


def read_new_files(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files arriving in ``folder`` (schema declared, never inferred)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def load_available(stream: DataFrame, target_table: str, checkpoint: str,
                   transform: Callable[[DataFrame], DataFrame] | None = None, query_name: str | None = None,
                   fold_after: int = FOLD_AFTER) -> int:
    """Add every not yet loaded row of ``stream`` to ``target_table``, then stop.

    The target is a load table (see :mod:`tablewright.sources.loads`) and may
    hold other rows. Rows are conformed to its schema (names, order, types;
    null where a value does not fit). Every ``fold_after`` micro-batches, the
    small files of earlier ones are gathered into few. Returns the number of
    rows added.
    """
    spark = stream.sparkSession
    out = transform(stream) if transform else stream
    added = []

    def store(batch: DataFrame, number: int) -> None:
        load_id = f"{STREAMED}{tag(checkpoint)}-{number}"
        replace_loads(batch.sparkSession, target_table, {load_id: batch})
        added.append(loaded_rows(batch.sparkSession, target_table, load_id).count())
        if number % fold_after == fold_after - 1:
            fold_loads(batch.sparkSession, target_table)

    writer = out.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(store)
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()
    spark.catalog.refreshTable(target_table)
    return sum(added)
