from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators.sequence import fill_sequence, number_rows, running_max_before


def test_numbers_are_gap_free_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") % 17).alias("v"))
    out = number_rows(df, 1000, "row_id")
    ids = sorted(r.row_id for r in out.collect())
    assert ids == list(range(1001, 6001))
    assert sorted(r.v for r in out.collect()) == sorted(r.v for r in df.collect())


def test_empty_frame(spark):
    df = spark.range(0).select(F.col("id").alias("v"))
    assert number_rows(df, 7).count() == 0


def test_ordered_grouped_numbering_matches_window(spark):
    df = spark.range(0, 3000, numPartitions=9).select(
        F.when(F.col("id") < 2000, F.lit("hot")).otherwise((F.col("id") % 5).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 101).alias("score"), F.col("id"))
    order = [F.col("score").desc_nulls_last(), F.col("id")]
    ours = number_rows(df, 0, "place", order_by=order, partition_by=["g"])
    window = df.withColumn("place", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(ours.collect()) == sorted(window.collect())


def test_fill_sequence_keeps_existing_and_mints_for_missing(spark):
    rows = [(1, 7, None), (2, None, None), (3, None, 101), (4, None, None), (5, 3, 9)]
    df = spark.createDataFrame(rows, "k int, a long, b long")
    out = {r.k: r.sk for r in fill_sequence(df, ["a", "b"], 100, "sk").collect()}
    assert out[1] == 7 and out[3] == 101 and out[5] == 3
    assert sorted([out[2], out[4]]) == [101, 102]


def test_rows_are_numbered_without_moving_them(spark, capsys):
    df = spark.range(0, 100, numPartitions=4).select(F.col("id").alias("v"))
    number_rows(df, 0).explain()
    plan = capsys.readouterr().out
    # Only the per-partition counts are shuffled; they reach the rows as a broadcast.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_running_max_before_matches_brute_force(spark):
    values = [((i * 7919) % 113) if i % 11 else None for i in range(700)]
    df = spark.createDataFrame(list(enumerate(values)), "pos int, v int").repartition(5)
    out = {r.pos: r.m for r in running_max_before(df, "v", [F.col("pos")], "m").collect()}
    best = None
    for pos, v in enumerate(values):
        assert out[pos] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_running_max_in_storage_order_matches_brute_force(spark, tmp_path):
    from tablewright.operators.sequence import running_max_in_storage_order
    values = [((i * 7919) % 113) if i % 11 else None for i in range(900)]
    path = str(tmp_path / "stored")
    # Three files written one after another, each holding rows in their stored order.
    for part in range(3):
        rows = list(enumerate(values))[part * 300:(part + 1) * 300]
        spark.createDataFrame(rows, "pos int, v int").coalesce(1).write.mode("append").parquet(path)
    df = spark.read.parquet(path)
    out = running_max_in_storage_order(df, "v", "m", chunk_rows=64)
    stored = df.select("pos", F.col("_metadata.file_modification_time").alias("t"),
                       F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))
    order = [r.pos for r in sorted(stored.collect(), key=lambda r: (r.t, r.f, r.r))]
    got = {r.pos: r.m for r in out.collect()}
    best = None
    for pos in order:
        assert got[pos] == best
        if values[pos] is not None:
            best = values[pos] if best is None else max(best, values[pos])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.one_of(st.none(), st.integers(0, 50)), min_size=0, max_size=60),
       parts=st.integers(1, 6), start=st.integers(0, 1000))
def test_fill_sequence_properties(spark, ids, parts, start):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "k int, id long").repartition(parts)
    out = {r.k: r.sk for r in fill_sequence(df, ["id"], start, "sk").collect()}
    assert sorted(out) == list(range(len(ids)))
    minted = sorted(out[k] for k, v in enumerate(ids) if v is None)
    assert minted == list(range(start + 1, start + 1 + len(minted)))
    assert all(out[k] == v for k, v in enumerate(ids) if v is not None)
