from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators.ranking import first_row_at_max, global_max, place_all, rows_at_max, top_k

# Made-up standings: ties at the top, a team with zero games, a null count.
ROWS = [("L1", 2020, "b", 10, 5), ("L1", 2020, "a", 10, 5), ("L1", 2020, "c", 8, None), ("L1", 2020, "b", 10, 5),
        ("L1", 2021, "z", None, 0), ("L1", 2021, "y", 3, 2), ("L2", 2020, "q", 1, 1)]


def _df(spark):
    return spark.createDataFrame(ROWS, "league string, season int, team string, points long, draws long")


def test_global_and_rows_at_max(spark):
    df = _df(spark)
    assert global_max(df, "points").first()[0] == 10
    assert sorted(r.team for r in rows_at_max(df, "points").collect()) == ["a", "b", "b"]
    assert rows_at_max(df.filter("points is null"), "points").count() == 0


def test_rows_and_first_at_group_max(spark):
    df = _df(spark)
    assert sorted((r.season, r.team) for r in rows_at_max(df, "draws", ["league", "season"]).collect()) == [
        (2020, "a"), (2020, "b"), (2020, "b"), (2020, "q"), (2021, "y")]
    first = first_row_at_max(df, "points", ["team"], ["league", "season"])
    assert sorted((r.league, r.season, r.team) for r in first.collect()) == [
        ("L1", 2020, "a"), ("L1", 2021, "y"), ("L2", 2020, "q")]


def test_top_k_and_place_all(spark):
    df = _df(spark)
    top = top_k(df, "points", 2, ["team"], "place", ["league", "season"]).collect()
    assert sorted((r.season, r.place, r.team) for r in top if r.league == "L1") == [
        (2020, 1, "a"), (2020, 2, "b"), (2021, 1, "y"), (2021, 2, "z")]
    order = [F.col("points").desc_nulls_last(), F.col("team")]
    window = df.withColumn("place", F.row_number().over(Window.partitionBy("league", "season").orderBy(*order)))
    assert sorted(place_all(df, "points", ["team"], "place", ["league", "season"]).collect()) == sorted(window.collect())
    overall = top_k(df, "points", 3, ["league", "season", "team"], "place").collect()
    assert [r.team for r in sorted(overall, key=lambda r: r.place)] == ["a", "b", "b"]
