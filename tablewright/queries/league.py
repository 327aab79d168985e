"""League standings reports over the ``standings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import league
from tablewright.queries.tables import table


def _standings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "standings")


def league_goal_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Signed goal difference of every standings row."""
    return league.goal_differences(_standings(spark, folder))


def league_win_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate of every standings row; null for zero games."""
    return league.win_ratios(_standings(spark, folder))


def league_rounded_win_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate of every row rounded to two places, an exact half to the even digit."""
    return league.rounded_win_ratios(_standings(spark, folder))


def league_max_points(spark: SparkSession, folder: str) -> DataFrame:
    """Largest points total of the whole table."""
    return league.max_points(_standings(spark, folder))


def league_rows_at_max_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every row tied at the largest points total."""
    return league.rows_at_max_points(_standings(spark, folder))


def league_first_at_max_points(spark: SparkSession, folder: str) -> DataFrame:
    """The first row at the largest points total by league, season and team."""
    return league.first_at_max_points(_standings(spark, folder))


def league_best_goal_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, every team at the largest signed goal difference."""
    return league.best_goal_difference(_standings(spark, folder))


def league_best_goal_difference_first(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, the first team by name at the largest signed goal difference."""
    return league.best_goal_difference_first(_standings(spark, folder))


def league_smallest_goal_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, every team whose goal difference is closest to zero."""
    return league.smallest_goal_difference(_standings(spark, folder))


def league_most_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, every full row with the most draws, with goal difference and win rate."""
    return league.most_draws(_standings(spark, folder))


def league_most_draws_first(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, the first full row by team name with the most draws."""
    return league.most_draws_first(_standings(spark, folder))


def league_top_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, the ten best win rates with place."""
    return league.top_win_rate(_standings(spark, folder))


def league_top_win_rate_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, the ten best win rates, shown rounded to two places."""
    return league.top_win_rate_rounded(_standings(spark, folder))


def league_points_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every season's teams by points with their place."""
    return league.points_table(_standings(spark, folder))


def league_top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows with the most goals in the whole table."""
    return league.top_scorers(_standings(spark, folder))


LEAGUE_GOAL_DIFFERENCE_SQL = """
SELECT league_cd, season_yr, team, goals - goals_allowed AS goal_diff FROM standings
"""

LEAGUE_WIN_RATIO_SQL = """
SELECT league_cd, season_yr, team, CAST(wins AS DOUBLE) / nullif(games, 0) AS win_pct FROM standings
"""

# Exact rounding of wins/games to two places, half to even, in integer arithmetic.
LEAGUE_ROUNDED_WIN_RATIO_SQL = """
SELECT league_cd, season_yr, team,
       CASE WHEN games = 0 THEN NULL ELSE
         (wins * 100 // games
          + CASE WHEN 2 * ((wins * 100) % games) > games THEN 1
                 WHEN 2 * ((wins * 100) % games) = games AND (wins * 100 // games) % 2 = 1 THEN 1
                 ELSE 0 END) / 100.0 END AS win_pct_2
FROM standings
"""

LEAGUE_MAX_POINTS_SQL = "SELECT max(points) AS max_points FROM standings"

LEAGUE_ROWS_AT_MAX_POINTS_SQL = """
SELECT league_cd, season_yr, team, games, wins, losses, draws, goals, goals_allowed, points
FROM standings WHERE points = (SELECT max(points) FROM standings)
"""

LEAGUE_FIRST_AT_MAX_POINTS_SQL = """
SELECT league_cd, season_yr, team, points FROM standings
WHERE points = (SELECT max(points) FROM standings)
ORDER BY league_cd, season_yr, team LIMIT 1
"""

LEAGUE_BEST_GOAL_DIFFERENCE_SQL = """
WITH d AS (SELECT league_cd, season_yr, team, goals - goals_allowed AS goal_diff FROM standings)
SELECT d.* FROM d JOIN (SELECT league_cd, season_yr, max(goal_diff) AS m FROM d GROUP BY ALL) g
  ON d.league_cd = g.league_cd AND d.season_yr = g.season_yr AND d.goal_diff = g.m
"""

LEAGUE_BEST_GOAL_DIFFERENCE_FIRST_SQL = """
WITH d AS (SELECT league_cd, season_yr, team, goals - goals_allowed AS goal_diff FROM standings
           WHERE goals - goals_allowed IS NOT NULL)
SELECT league_cd, season_yr, team, goal_diff FROM (
  SELECT *, row_number() OVER (PARTITION BY league_cd, season_yr ORDER BY goal_diff DESC, team) AS rn FROM d)
WHERE rn = 1
"""

LEAGUE_SMALLEST_GOAL_DIFFERENCE_SQL = """
WITH d AS (SELECT league_cd, season_yr, team, goals - goals_allowed AS goal_diff FROM standings)
SELECT d.* FROM d JOIN (SELECT league_cd, season_yr, min(abs(goal_diff)) AS m FROM d GROUP BY ALL) g
  ON d.league_cd = g.league_cd AND d.season_yr = g.season_yr AND abs(d.goal_diff) = g.m
"""

LEAGUE_MOST_DRAWS_SQL = """
SELECT s.*, s.goals - s.goals_allowed AS goal_diff, CAST(s.wins AS DOUBLE) / nullif(s.games, 0) AS win_pct
FROM standings s JOIN (SELECT league_cd, season_yr, max(draws) AS m FROM standings GROUP BY ALL) g
  ON s.league_cd = g.league_cd AND s.season_yr = g.season_yr AND s.draws = g.m
"""

LEAGUE_MOST_DRAWS_FIRST_SQL = """
SELECT league_cd, season_yr, team, games, wins, losses, draws, goals, goals_allowed, points,
       goals - goals_allowed AS goal_diff, CAST(wins AS DOUBLE) / nullif(games, 0) AS win_pct
FROM (SELECT *, row_number() OVER (PARTITION BY league_cd, season_yr ORDER BY draws DESC, team) AS rn
      FROM standings WHERE draws IS NOT NULL)
WHERE rn = 1
"""

LEAGUE_TOP_WIN_RATE_SQL = """
SELECT league_cd, season_yr, place, team, win_pct FROM (
  SELECT league_cd, season_yr, team, CAST(wins AS DOUBLE) / nullif(games, 0) AS win_pct,
         CAST(row_number() OVER (PARTITION BY league_cd, season_yr
              ORDER BY CAST(wins AS DOUBLE) / nullif(games, 0) DESC NULLS LAST, team) AS INTEGER) AS place
  FROM standings)
WHERE place <= 10
"""

LEAGUE_TOP_WIN_RATE_ROUNDED_SQL = """
SELECT league_cd, season_yr, place, team, win_pct_2 FROM (
  SELECT league_cd, season_yr, team,
         CASE WHEN games = 0 THEN NULL ELSE
           (wins * 100 // games
            + CASE WHEN 2 * ((wins * 100) % games) > games THEN 1
                   WHEN 2 * ((wins * 100) % games) = games AND (wins * 100 // games) % 2 = 1 THEN 1
                   ELSE 0 END) / 100.0 END AS win_pct_2,
         CAST(row_number() OVER (PARTITION BY league_cd, season_yr
              ORDER BY CAST(wins AS DOUBLE) / nullif(games, 0) DESC NULLS LAST, team) AS INTEGER) AS place
  FROM standings)
WHERE place <= 10
"""

LEAGUE_POINTS_TABLE_SQL = """
SELECT league_cd, season_yr,
       CAST(row_number() OVER (PARTITION BY league_cd, season_yr ORDER BY points DESC NULLS LAST, team)
            AS INTEGER) AS place, team, points
FROM standings
"""

LEAGUE_TOP_SCORERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY goals DESC NULLS LAST, league_cd, season_yr, team) AS INTEGER)
         AS place, league_cd, season_yr, team, goals
FROM standings ORDER BY goals DESC NULLS LAST, league_cd, season_yr, team LIMIT 10
"""
