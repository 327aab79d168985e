"""Exactly-once loads: a record of what was loaded, and targets that keep each load apart.

A load target is a Parquet table partitioned by ``load_id``. Before a load
writes anything, its id and input files are recorded; the write then replaces
the partition of that id; at last the load is recorded as done. A run that
stopped anywhere in between is taken up with the same id and files, so its rows
are replaced, never doubled. Batch jobs and streams write in the same way.
Many small loads can be folded into one partition (:func:`fold_loads`); each row
is stored with its load's id, so a single load can still be replaced.

Files count as the same while path, size and modification time are. When a
loaded file is replaced in place, the loads that had it are redone from the
files that are there now, and their old rows go.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.schema import conform_to_schema
from tablewright.sources.contents import recorded_folders, replace_contents
from tablewright.sources.sinks import ensure_table

LOAD_COLUMN = "load_id"
# Files also hold the id of each row's load, which tells rows of folded loads apart.
STORED_LOAD = "stored_load_id"
FOLDED, STREAMED = "folded-", "stream-"

RECORD_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("done", T.BooleanType()),
    T.StructField("files", T.ArrayType(T.StructType([
        T.StructField("path", T.StringType()), T.StructField("size", T.LongType()), T.StructField("modified", T.TimestampType())]))),
    T.StructField("replaces", T.ArrayType(T.StringType())),
])


@dataclass(frozen=True)
class Load:
    """One load: its id, its input files as (path, size, modified), and earlier loads whose rows it replaces."""

    load_id: str
    files: frozenset[tuple]
    replaces: frozenset[str] = frozenset()


class LoadRecord:
    """The loads of one job, kept as small Parquet rows at ``path``."""

    def __init__(self, spark: SparkSession, path: str, job: str):
        self.spark, self.path, self.job = spark, path, job

    def _write(self, load: Load, done: bool) -> None:
        row = (self.job, load.load_id, done, sorted(load.files), sorted(load.replaces))
        self.spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def loads(self) -> tuple[list[Load], list[Load]]:
        """Unfinished loads, and finished ones whose rows still stand."""
        try:
            rows = self.spark.read.schema(RECORD_SCHEMA).parquet(self.path).filter(F.col("job") == self.job).collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            rows = []  # nothing was loaded yet
        all_loads = {r.load_id: Load(r.load_id, frozenset(map(tuple, r.files)), frozenset(r.replaces)) for r in rows}
        done = {r.load_id for r in rows if r.done}
        gone = {old for load_id in done for old in all_loads[load_id].replaces}
        return [v for k, v in all_loads.items() if k not in done], [v for k, v in all_loads.items() if k in done - gone]

    def next_load(self, files: frozenset[tuple], whole: bool = False) -> Load | None:
        """The load to run now, already recorded: an unfinished one, else one of new and replaced files, else none.

        With ``whole`` the result depends on all files together, so any change
        to them redoes everything.
        """
        unfinished, standing = self.loads()
        if unfinished:
            return unfinished[0]
        known = frozenset().union(*(load.files for load in standing))
        fresh = files - known
        if not fresh and not (whole and known - files) and (standing or not whole):
            return None
        paths = {path for path, *_ in fresh}
        redone = [load for load in standing if whole or any(path in paths for path, *_ in load.files)]
        again = files if whole else fresh | (files & frozenset().union(*(load.files for load in redone)))
        return self.begin(frozenset(again), frozenset(load.load_id for load in redone))

    def begin(self, files: frozenset[tuple], replaces: frozenset[str] = frozenset()) -> Load:
        """Record a new load before it writes anything."""
        load = Load(uuid.uuid4().hex, files, replaces)
        self._write(load, done=False)
        return load

    def finish(self, load: Load) -> None:
        self._write(load, done=True)


def stored_files(*tables: DataFrame) -> frozenset[tuple]:
    """(path, size, modified) of the files behind file-backed tables; no data is read."""
    paths = sorted({path for table in tables for path in table.inputFiles()})
    if not paths:
        return frozenset()
    found = tables[0].sparkSession.read.format("binaryFile").load(paths)
    return frozenset(map(tuple, found.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").collect()))


def ensure_load_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create a load target with ``schema`` unless it exists; rows already at ``location`` are found again."""
    ensure_table(spark, name, T.StructType([*schema.fields, T.StructField(LOAD_COLUMN, T.StringType())]), location, [LOAD_COLUMN])


def loaded_rows(spark: SparkSession, name: str, load_id: str | None = None) -> DataFrame:
    """The rows of a load target, or of one load that hasn't been folded, without the load id."""
    rows = spark.table(name)
    return (rows if load_id is None else rows.filter(F.col(LOAD_COLUMN) == load_id)).drop(LOAD_COLUMN)


def _stored_schema(schema: T.StructType) -> T.StructType:
    """What the files of a load table hold."""
    return T.StructType([*[f for f in schema if f.name != LOAD_COLUMN], T.StructField(STORED_LOAD, T.StringType())])


def replace_loads(spark: SparkSession, name: str, loads: Mapping[str, DataFrame | None]) -> None:
    """Make each frame all that its load has in the load table ``name``, all at once; None removes a load."""
    schema = spark.table(name).schema
    if LOAD_COLUMN not in schema.names:
        raise ValueError(f"{name} is not partitioned by {LOAD_COLUMN}")
    own = T.StructType([f for f in schema if f.name != LOAD_COLUMN])
    changes = {load_id: rows if rows is None else conform_to_schema(rows, own).withColumn(STORED_LOAD, F.lit(load_id))
               for load_id, rows in loads.items()}
    held = recorded_folders(spark, name)
    gone = [load_id for load_id, rows in loads.items() if rows is None and held.get(load_id) is None]
    for part, folder in held.items() if gone else ():
        if part.startswith(FOLDED) and folder is not None:
            rows = spark.read.schema(_stored_schema(schema)).parquet(folder)
            if not rows.filter(F.col(STORED_LOAD).isin(gone)).isEmpty():
                changes[part] = rows.filter(~F.col(STORED_LOAD).isin(gone))
    replace_contents(spark, name, changes)


def _newest_batches(parts: Iterable[str]) -> set[str]:
    """The last micro-batch of each stream, which a restarted stream may write again."""
    newest: dict[str, tuple[int, str]] = {}
    for part in parts:
        stream, _, number = part.rpartition("-")
        if part.startswith(STREAMED) and number.isdigit():
            newest[stream] = max(newest.get(stream, (-1, "")), (int(number), part))
    return {part for _, part in newest.values()}


def fold_loads(spark: SparkSession, name: str, records: Iterable[LoadRecord] = (), small_file: int = 32 << 20, file_size: int = 128 << 20) -> int:
    """Gather the loads that have files under ``small_file`` bytes into one partition of few files; returns how many there were.

    Rows, and the records of what was loaded, stay as they are. ``records`` are
    those of the jobs that load this table: their unfinished loads, and the
    newest micro-batch of each stream, are left alone, as they may be written
    again. When at most one small file would be gathered, nothing happens.
    """
    unfinished = {load.load_id for record in records for load in record.loads()[0]}
    held = {part: folder for part, folder in recorded_folders(spark, name).items() if folder is not None and part not in unfinished}
    held = {part: folder for part, folder in held.items() if part not in _newest_batches(held)}
    if not held:
        return 0
    schema = _stored_schema(spark.table(name).schema)
    files = stored_files(spark.read.schema(schema).parquet(*held.values()))
    small = [path for path, size, _ in files if size < small_file]
    if len(small) < 2:
        return 0
    ids = {folder.rsplit("/", 1)[1]: part for part, folder in held.items()}
    parts = {ids[path.rsplit("/", 2)[1]] for path in small}
    size = sum(size for path, size, _ in files if ids[path.rsplit("/", 2)[1]] in parts)
    rows = spark.read.schema(schema).parquet(*[held[part] for part in parts])
    count = max(size // file_size, 1)
    folded = rows.repartition(count) if count > 1 else rows.coalesce(1)
    replace_contents(spark, name, {**{part: None for part in parts}, f"{FOLDED}{uuid.uuid4().hex}": folded})
    return len(parts)


def _store(load: Load, rows: DataFrame, record: LoadRecord, target: str) -> None:
    replace_loads(rows.sparkSession, target, {**{old: None for old in load.replaces}, load.load_id: rows})
    record.finish(load)


def _read_files(source: DataFrame, paths: list[str]) -> DataFrame:
    """The rows that ``source`` has in some of its Parquet files, read by path."""
    reader = source.sparkSession.read.schema(source.schema)
    # Columns that stand in folder names (year=2024) are found below their common root.
    roots = {re.split(r"/[^/]+=[^/]*/", path, maxsplit=1)[0] if re.search(r"/[^/]+=[^/]*/", path) else path.rsplit("/", 1)[0] for path in paths}
    if len(roots) == 1:
        reader = reader.option("basePath", roots.pop())
    return reader.parquet(*paths)


def load_new_files(source: DataFrame, target: str, record: LoadRecord, build: Callable[[DataFrame], DataFrame]) -> str | None:
    """Load the files of ``source`` that are new or were replaced; returns the load's id, or None if there are none.

    ``source`` is read straight from Parquet files, of which only the chosen
    ones are opened. ``build`` turns its rows into target rows, row by row or
    with other tables.
    """
    load = record.next_load(stored_files(source))
    if load is None:
        return None
    _store(load, build(_read_files(source, sorted(path for path, *_ in load.files))), record, target)
    return load.load_id


def load_whole(sources: list[DataFrame], target: str, record: LoadRecord, build: Callable[[], DataFrame]) -> str:
    """Load what ``build`` makes of all ``sources``, once for each state of their files; returns the id of the standing load."""
    load = record.next_load(stored_files(*sources), whole=True)
    if load is not None:
        _store(load, build(), record, target)
        return load.load_id
    return record.loads()[1][0].load_id


def load_rows(rows: DataFrame, target: str, record: LoadRecord) -> str:
    """Append rows as a load of their own, in place of one that stopped before its commit; returns its id.

    The caller chooses the rows, for instance those that ``target`` lacks.
    """
    unfinished, _ = record.loads()
    load = unfinished[0] if unfinished else record.begin(frozenset())
    _store(load, rows, record, target)
    return load.load_id
