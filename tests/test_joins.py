from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.operators.joins import (FULL, LEFT, Edge, JoinPlanError, hot_keys, join_actor, join_chain,
                                         join_order, left_join_hot_keys)


def test_full_join_keeps_null_keys_apart(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "ka int")
    b = spark.createDataFrame([(2,), (3,), (None,)], "kb int")
    out = join_chain({"A": a, "B": b}, [Edge("A", "k", "B", "k", FULL)], {("A", "k"): "ka", ("B", "k"): "kb"})
    rows = out.collect()
    assert len(rows) == 5
    assert sum(1 for r in rows if r.ka is not None and r.kb is not None) == 1


def test_join_order_defers_an_edge_until_one_of_its_tables_is_joined():
    # Made-up tables: the edge between shipments and carriers comes first but can't start the chain.
    edges = [Edge("shipments", "carrier", "carriers", "id", LEFT), Edge("orders", "id", "shipments", "order", LEFT),
             Edge("orders", "buyer", "buyers", "id", FULL)]
    first, steps = join_order(["orders", "carriers", "buyers", "shipments"], edges)
    joined = {first}
    for step in steps:
        assert {table for table, _ in step.joined_columns} <= joined
        joined.add(step.table)
    assert first == "orders" and joined == {"orders", "carriers", "buyers", "shipments"}
    assert [s.table for s in steps].index("carriers") > [s.table for s in steps].index("shipments")


def test_join_order_errors():
    with pytest.raises(JoinPlanError):
        join_order(["A", "B", "C"], [Edge("A", "x", "C", "x", LEFT), Edge("B", "x", "C", "x", LEFT)])
    with pytest.raises(JoinPlanError):
        join_order(["A", "B"], [])
    with pytest.raises(JoinPlanError):  # a cycle over three tables
        join_order(["A", "B", "C"], [Edge("A", "x", "B", "x", FULL), Edge("B", "y", "C", "y", FULL), Edge("C", "z", "A", "z", FULL)])
    with pytest.raises(JoinPlanError):  # the same tables joined in two ways
        join_order(["A", "B"], [Edge("A", "x", "B", "x", FULL), Edge("A", "y", "B", "y", LEFT)])


@pytest.mark.parametrize("how", [LEFT, FULL])
def test_two_edges_between_tables_are_one_join(spark, how):
    # Made-up rows: ids and days match apart and together, and some are null or repeated.
    a = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (None, 1), (3, None), (1, 1)], "ai int, ad int")
    b = spark.createDataFrame([(1, 1), (1, 1), (2, 2), (None, 1), (3, None)], "bi int, bd int")
    names = {("A", "i"): "ai", ("A", "d"): "ad", ("B", "i"): "bi", ("B", "d"): "bd"}
    plain = Counter(map(tuple, a.join(b, (a.ai == b.bi) & (a.ad == b.bd), how).collect()))
    edges = [Edge("A", "i", "B", "i", how), Edge("A", "d", "B", "d", how)]
    if how == FULL:  # full joins may be written from either side
        edges[1] = Edge("B", "d", "A", "d", how)
    for order in (edges, edges[::-1]):
        out = join_chain({"A": a, "B": b}, order, names).select("ai", "ad", "bi", "bd")
        assert Counter(map(tuple, out.collect())) == plain


def test_join_actor_last_actor_without_fallback(spark):
    # Made-up users and actor names.
    users = spark.createDataFrame([("u1", "Ann", "One"), ("u2", "Bo", "Two")], "user_name string, first_name string, last_name string")
    rows = [(1, "u1", None), (2, "u1", "u2"), (3, None, "u2"), (4, "u1", "u9"), (5, "U1", None), (6, "u1 ", None)]
    df = spark.createDataFrame(rows, "id int, creat_by_name string, updt_by_name string")
    out = {r.id: (r.first_name, r.last_name) for r in join_actor(df, users).collect()}
    assert out == {1: ("Ann", "One"), 2: ("Bo", "Two"), 3: ("Bo", "Two"), 4: (None, None),
                   5: (None, None), 6: (None, None)}


@pytest.fixture
def no_broadcast(spark):
    """Make every table too large to broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_salted_join_equals_plain_join(spark, no_broadcast):
    big = spark.range(0, 4000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, F.lit("svc")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("u"), (F.col("id") % 50).cast("string"))).alias("who"), F.col("id"))
    people = spark.range(0, 40).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("name"),
                                       F.col("id").alias("n")).union(spark.createDataFrame([("svc", 999)], "name string, n long"))
    hot = hot_keys(big, F.col("who"), 0.1)
    assert hot == ["svc"]
    plain = Counter(map(tuple, big.join(people, big["who"] == people["name"], "left").collect()))
    for keys in (hot, []):
        salted = left_join_hot_keys(big, people, F.col("who"), "name", keys, salts=8)
        assert Counter(map(tuple, salted.collect())) == plain


def test_null_keys_spread_without_changing_the_join(spark):
    from tablewright.operators.joins import equi_join
    left = spark.range(0, 3000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 40).alias("lk"), F.col("id").alias("a"))
    right = spark.range(0, 60).select(F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id")).alias("rk"),
                                      F.col("id").alias("b"))
    for how in ("full", "left"):
        spread = equi_join(left, right, F.col("lk"), F.col("rk"), how)
        plain = left.join(right, left["lk"] == right["rk"], how)
        assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))


def test_full_join_with_hot_keys_on_both_sides_equals_plain_join(spark):
    from tablewright.operators.joins import equi_join
    # Made-up rows: key 7 holds half the left rows, key 11 a third of the right ones; some keys are null or unmatched.
    left = spark.range(0, 4000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, F.lit(7)).when(F.col("id") % 9 == 0, F.lit(None))
        .otherwise(F.col("id") % 300).alias("lk"), F.col("id").alias("a"))
    right = spark.range(0, 400).select(
        F.when(F.col("id") < 3, F.lit(7)).when(F.col("id") % 3 == 0, F.lit(11)).when(F.col("id") % 13 == 0, F.lit(None))
        .otherwise(F.col("id")).alias("rk"), F.col("id").alias("b"))
    plain = Counter(map(tuple, left.join(right, left["lk"] == right["rk"], "full").collect()))
    salted = equi_join(left, right, F.col("lk"), F.col("rk"), "full")
    assert Counter(map(tuple, salted.collect())) == plain


def test_full_join_reads_each_side_once(spark, tmp_path):
    from tablewright.operators.joins import equi_join
    for name in "ab":
        spark.range(100).select(F.when(F.col("id") < 50, F.lit(7)).otherwise(F.col("id")).alias(name)).write.parquet(str(tmp_path / name))
    left, right = (spark.read.parquet(str(tmp_path / name)) for name in "ab")
    plan = equi_join(left, right, F.col("a"), F.col("b"), "full")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2


def test_a_small_user_table_is_broadcast_as_it_is(spark):
    # Made-up users and changes.
    users = spark.range(20).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_name"), F.lit("Ann").alias("first_name"), F.lit("One").alias("last_name"))
    rows = spark.range(1000).select(F.concat(F.lit("u"), (F.col("id") % 10).cast("string")).alias("creat_by_name"),
                                    F.lit(None).cast("string").alias("updt_by_name"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "400000")
        joined = join_actor(rows, users, hot=[f"u{i}" for i in range(10)])
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
        assert "explode" not in plan and joined.filter("first_name = 'Ann'").count() == 1000
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert "explode" in join_actor(rows, users, hot=["u1"])._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
