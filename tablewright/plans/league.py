"""League standings reports: goal difference, win rate, leaders and tables.

Standings hold one row per team and league season. Reports are per league
season unless they say otherwise; text is compared by code point; every
choice among ties has an explicit tie-break, since rows have no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.stats import closeness_to_zero, ratio, round_ratio, signed_difference
from tablewright.operators.ranking import first_row_at_max, global_max, place_all, rows_at_max, top_k
from tablewright.sources.files import read_csv_text, read_csv_typed

SEASON = ["league_cd", "season_yr"]
STANDINGS_COLUMNS = ["league_cd", "season_yr", "team", "games", "wins", "losses", "draws", "goals",
                     "goals_allowed", "points"]

# The standings file layout: header text and the column each header fills.
CSV_HEADERS = {"Team": "team", "Games": "games", "Wins": "wins", "Losses": "losses", "Draws": "draws",
               "Goals": "goals", "Goals Allowed": "goals_allowed", "Points": "points",
               "League": "league_cd", "Season": "season_yr"}
CSV_SCHEMA = T.StructType([
    T.StructField("team", T.StringType()), T.StructField("games", T.LongType()),
    T.StructField("wins", T.LongType()), T.StructField("losses", T.LongType()),
    T.StructField("draws", T.LongType()), T.StructField("goals", T.LongType()),
    T.StructField("goals_allowed", T.LongType()), T.StructField("points", T.LongType()),
    T.StructField("league_cd", T.StringType()), T.StructField("season_yr", T.IntegerType()),
])


def goal_diff() -> F.Column:
    return signed_difference(F.col("goals"), F.col("goals_allowed"))


def win_pct() -> F.Column:
    return ratio(F.col("wins"), F.col("games"))


def with_derived(standings: DataFrame) -> DataFrame:
    """Standings with ``goal_diff`` and ``win_pct`` added."""
    return standings.withColumn("goal_diff", goal_diff()).withColumn("win_pct", win_pct())


def goal_differences(standings: DataFrame) -> DataFrame:
    return standings.select("league_cd", "season_yr", "team", goal_diff().alias("goal_diff"))


def win_ratios(standings: DataFrame) -> DataFrame:
    return standings.select("league_cd", "season_yr", "team", win_pct().alias("win_pct"))


def rounded_win_ratios(standings: DataFrame) -> DataFrame:
    return standings.select("league_cd", "season_yr", "team",
                            round_ratio(F.col("wins"), F.col("games")).alias("win_pct_2"))


def max_points(standings: DataFrame) -> DataFrame:
    return global_max(standings, "points", "max_points")


def rows_at_max_points(standings: DataFrame) -> DataFrame:
    return rows_at_max(standings.select(*STANDINGS_COLUMNS), "points")


def first_at_max_points(standings: DataFrame) -> DataFrame:
    best = first_row_at_max(standings.select(*STANDINGS_COLUMNS), "points", ["league_cd", "season_yr", "team"])
    return best.select("league_cd", "season_yr", "team", "points")


def best_goal_difference(standings: DataFrame) -> DataFrame:
    """Per season, every row at the largest signed goal difference (ties and repeats kept)."""
    return rows_at_max(goal_differences(standings), "goal_diff", SEASON)


def best_goal_difference_first(standings: DataFrame) -> DataFrame:
    """Per season, the one team at the largest goal difference, ties to the smallest name."""
    return first_row_at_max(goal_differences(standings), "goal_diff", ["team"], SEASON)


def smallest_goal_difference(standings: DataFrame) -> DataFrame:
    """Per season, every row whose goal difference is closest to zero (+3 and -3 alike)."""
    diffs = goal_differences(standings).withColumn("_closeness", closeness_to_zero(F.col("goal_diff")))
    return rows_at_max(diffs, "_closeness", SEASON).drop("_closeness")


def most_draws(standings: DataFrame) -> DataFrame:
    """Per season, every full row with the most draws, with goal difference and win rate."""
    return with_derived(rows_at_max(standings.select(*STANDINGS_COLUMNS), "draws", SEASON))


def most_draws_first(standings: DataFrame) -> DataFrame:
    """Per season, the one full row with the most draws, ties to the smallest team name."""
    return with_derived(first_row_at_max(standings.select(*STANDINGS_COLUMNS), "draws", ["team"], SEASON))


def top_win_rate(standings: DataFrame, k: int = 10) -> DataFrame:
    """Per season, the ``k`` best win rates (null last, then team), with place."""
    ranked = top_k(win_ratios(standings), "win_pct", k, ["team"], "place", SEASON)
    return ranked.select("league_cd", "season_yr", F.col("place").cast("int"), "team", "win_pct")


def top_win_rate_rounded(standings: DataFrame, k: int = 10) -> DataFrame:
    """As :func:`top_win_rate`, ranked on the exact rate and shown rounded to two places."""
    rates = standings.select("league_cd", "season_yr", "team", win_pct().alias("win_pct"),
                             round_ratio(F.col("wins"), F.col("games")).alias("win_pct_2"))
    ranked = top_k(rates, "win_pct", k, ["team"], "place", SEASON)
    return ranked.select("league_cd", "season_yr", F.col("place").cast("int"), "team", "win_pct_2")


def points_table(standings: DataFrame) -> DataFrame:
    """Every season's teams by points (highest first, null last, then team), placed 1, 2, 3 ..."""
    placed = place_all(standings.select("league_cd", "season_yr", "team", "points"), "points", ["team"],
                       "place", SEASON)
    return placed.select("league_cd", "season_yr", "place", "team", "points")


def top_scorers(standings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the most goals in the whole table, with place."""
    ranked = top_k(standings.select("league_cd", "season_yr", "team", "goals"), "goals", k,
                   ["league_cd", "season_yr", "team"], "place")
    return ranked.select(F.col("place").cast("int"), "league_cd", "season_yr", "team", "goals")


def load_standings_csv(spark, path: str) -> DataFrame:
    """A standings CSV with typed counts; ``Goals Allowed`` becomes ``goals_allowed``."""
    return read_csv_typed(spark, path, CSV_SCHEMA, CSV_HEADERS)


def load_standings_csv_text(spark, path: str) -> DataFrame:
    """A standings CSV with every column as text under its header name, spaces as underscores."""
    return read_csv_text(spark, path)
