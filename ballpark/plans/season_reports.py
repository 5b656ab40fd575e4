"""Reports that look beyond home runs: loads, standings, streaks, ratings, batting, players.

Each report takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Where a result can be stated in DuckDB SQL over
the same tables, the query stands beside the report and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballpark import schemas
from ballpark.operators import batting, bootstrap, game_logs, players, ratings, schedule_match, seasons, standings
from ballpark.plans import loads
from ballpark.sources import paths
from ballpark.sources.tables import load_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "game_logs")


# Shared DuckDB step: who played whom, when, and the score.
SCORED_GAMES_CTE = """
scored AS (
  SELECT line, f, replace(f[1], '"', '') AS date, substr(replace(f[1], '"', ''), 1, 4) AS season,
         replace(f[2], '"', '') AS game_number,
         replace(f[4], '"', '') AS visiting_team, replace(f[5], '"', '') AS visiting_league,
         replace(f[7], '"', '') AS home_team, replace(f[8], '"', '') AS home_league,
         CAST(trim(f[10]) AS INTEGER) AS visiting_score, CAST(trim(f[11]) AS INTEGER) AS home_score
  FROM (SELECT line, string_split(rtrim(line, ','), ',') AS f FROM game_logs)
)"""


# --- Loads ------------------------------------------------------------------------------


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered game logs as a new table of games, each once, bad lines quarantined."""
    return loads.load_games(_lines(spark, data_dir), paths.new_output_dir(spark, "games"))


def _integer_sql(position: int) -> str:
    value = f"f[{position + 1}]"
    return f"coalesce(regexp_full_match({value}, ' *[0-9]+ *') AND TRY_CAST(trim({value}) AS INTEGER) IS NOT NULL, false)"


LOAD_GAMES_SQL = f"""WITH good AS (
  SELECT line, string_split(rtrim(line, ','), ',') AS f FROM game_logs
  WHERE len(f) >= {schemas.GAME_MIN_FIELDS} AND length(replace(f[1], '"', '')) >= 4
    AND {' AND '.join(_integer_sql(p) for p in schemas.GAME_INT_FIELDS.values())}
)
SELECT substr(replace(f[1], '"', ''), 1, 4) AS season, replace(f[1], '"', '') AS game_date,
       replace(f[2], '"', '') AS game_number, replace(f[4], '"', '') AS visiting_team, replace(f[7], '"', '') AS home_team,
       {', '.join(f"CAST(trim(f[{p + 1}]) AS INTEGER) AS {name}" for name, p in schemas.GAME_INT_FIELDS.items())},
       COUNT(*) AS copies
FROM good GROUP BY line, f"""


def load_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered schedule lines as a new schedule table, each game once, bad lines quarantined."""
    return loads.load_schedule(load_table(spark, data_dir, "schedule_lines"), paths.new_output_dir(spark, "schedule"))


_POSITIONS = {name: i + 1 for i, name in enumerate(schemas.SCHEDULE_TEXT_COLUMNS)}
LOAD_SCHEDULE_SQL = f"""WITH split AS (
  SELECT line, regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*")*)', 1) AS f FROM schedule_lines
  WHERE (length(line) - length(replace(line, '"', ''))) % 2 = 0
),
games AS (
  SELECT {', '.join(f"nullif(replace(f[{_POSITIONS[name]}], chr(34), ''), '') AS {name}" for name in schemas.SCHEDULE_STORE_COLUMNS)}
  FROM split WHERE len(f) BETWEEN {schemas.SCHEDULE_MIN_FIELDS} AND {len(schemas.SCHEDULE_TEXT_COLUMNS)}
)
SELECT *, COUNT(*) AS copies FROM games WHERE regexp_full_match(game_date, '[0-9]{{8}}') GROUP BY ALL"""


# --- Schedule and results ------------------------------------------------------------------


def schedule_against_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and played games of every date and pair of teams."""
    return schedule_match.schedule_against_results(load_table(spark, data_dir, "game_schedule"), _lines(spark, data_dir))


SCHEDULE_AGAINST_RESULTS_SQL = f"""WITH {SCORED_GAMES_CTE},
planned AS (SELECT DISTINCT {', '.join(schemas.SCHEDULE_STORE_COLUMNS)} FROM game_schedule),
scheduled AS (
  SELECT coalesce(nullif(makeup_date, ''), game_date) AS date, visiting_team, home_team, COUNT(*) AS n FROM planned GROUP BY ALL
),
played AS (
  SELECT date, visiting_team, home_team, COUNT(DISTINCT line) AS n FROM scored GROUP BY ALL
)
SELECT coalesce(s.date, p.date) AS date, coalesce(s.visiting_team, p.visiting_team) AS visiting_team,
       coalesce(s.home_team, p.home_team) AS home_team, coalesce(s.n, 0) AS scheduled, coalesce(p.n, 0) AS played
FROM scheduled s FULL JOIN played p
  ON s.date = p.date AND s.visiting_team = p.visiting_team AND s.home_team = p.home_team"""


# --- Standings, streaks and ratings -----------------------------------------------------------


def daily_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every league's table as it stood after each day of play."""
    return standings.daily_standings(game_logs.scored_games(_lines(spark, data_dir)))


SIDES_CTE = SCORED_GAMES_CTE + """,
sides AS (
  SELECT line, season, date, game_number, 0 AS role, visiting_team AS team, visiting_league AS league, home_team AS opponent,
         visiting_score AS own, home_score AS other, f FROM scored
  UNION ALL
  SELECT line, season, date, game_number, 1, home_team, home_league, visiting_team, home_score, visiting_score, f FROM scored
)"""

DAILY_STANDINGS_SQL = f"""WITH {SIDES_CTE},
days AS (SELECT DISTINCT season, league, date FROM sides),
totals AS (
  SELECT d.season, d.league, d.date, s.team, COUNT(*) AS games, CAST(SUM(CASE WHEN own > other THEN 1 ELSE 0 END) AS BIGINT) AS wins
  FROM days d JOIN sides s ON s.season = d.season AND s.league = d.league AND s.date <= d.date GROUP BY ALL
)
SELECT season, league, date, team, games, wins, wins / games AS winning_percentage,
       rank() OVER (PARTITION BY season, league, date ORDER BY wins / games DESC) AS place
FROM totals"""


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest winning streak of every team-season and when it was."""
    lines = _lines(spark, data_dir).withColumn("digest", game_logs.line_digest())
    return standings.longest_streaks(game_logs.scored_games(lines, keep=["line", "digest"]))


TEAM_STREAKS_SQL = f"""WITH {SIDES_CTE},
ordered AS (
  SELECT team, season, date, own > other AS win,
         row_number() OVER w AS place, SUM(CASE WHEN own > other THEN 0 ELSE 1 END) OVER w AS run
  FROM (SELECT DISTINCT line, team, season, date, game_number, role, own, other FROM sides)
  WINDOW w AS (PARTITION BY team, season ORDER BY date, game_number, line, role ROWS UNBOUNDED PRECEDING)
),
runs AS (
  SELECT team, season, run, COUNT(*) FILTER (win) AS wins, min(date) FILTER (win) AS first_date, max(date) FILTER (win) AS last_date
  FROM ordered GROUP BY ALL
)
SELECT team, season, wins AS longest_streak, first_date, last_date FROM runs
QUALIFY row_number() OVER (PARTITION BY team, season ORDER BY wins DESC, run) = 1"""


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's teams rated by whom they beat."""
    return ratings.team_ratings(game_logs.scored_games(_lines(spark, data_dir)))


# --- Batting, players and how sure the correlation is ------------------------------------------


def batting_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's r of every two season batting measures, winning percentage included."""
    return batting.measure_correlations(batting.season_batting(_lines(spark, data_dir)))


def _batting_sql() -> str:
    def sums(i: int, name: str) -> str:
        places = [start + i + 1 for start in (schemas.GAME_VISITING_BATTING, schemas.GAME_HOME_BATTING)]
        return f"SUM(coalesce(CAST(nullif(trim(CASE role WHEN 0 THEN f[{places[0]}] ELSE f[{places[1]}] END), '') AS INTEGER), 0)) AS {name}"

    measures = batting.MEASURES
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1 :]]
    return f"""WITH {SIDES_CTE},
totals AS (
  SELECT team, season, {', '.join(sums(i, name) for i, name in enumerate(schemas.BATTING_MEASURES))},
         avg(CASE WHEN own > other THEN 1 ELSE 0 END) AS winning_percentage
  FROM sides GROUP BY team, season
)
{' UNION ALL '.join(f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, coalesce(corr({a}, {b}), 'NaN'::DOUBLE) AS pearson FROM totals" for a, b in pairs)}"""


BATTING_CORRELATIONS_SQL = _batting_sql()


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who started for each team in each season, and how often the team won with them."""
    return players.player_seasons(_lines(spark, data_dir))


PLAYER_SEASONS_SQL = f"""WITH {SIDES_CTE},
lineups AS (
  SELECT row_number() OVER () AS lineup, season, team, own > other AS win,
         CASE role WHEN 0 THEN {schemas.GAME_VISITING_LINEUP} ELSE {schemas.GAME_HOME_LINEUP} END AS start, f FROM sides
),
listed AS (
  SELECT lineup, season, team, win, replace(f[start + 3 * i + 1], '"', '') AS player_id,
         nullif(replace(f[start + 3 * i + 2], '"', ''), '') AS name, nullif(replace(f[start + 3 * i + 3], '"', ''), '') AS position
  FROM lineups, range({schemas.LINEUP_PLAYERS}) slots(i)
  WHERE player_id <> ''
),
names AS (SELECT season, team, player_id, name FROM listed WHERE name IS NOT NULL GROUP BY season, team, player_id, name
  QUALIFY row_number() OVER (PARTITION BY season, team, player_id ORDER BY COUNT(*) DESC, name) = 1),
positions AS (SELECT season, team, player_id, position FROM listed WHERE position IS NOT NULL GROUP BY season, team, player_id, position
  QUALIFY row_number() OVER (PARTITION BY season, team, player_id ORDER BY COUNT(*) DESC, position) = 1),
totals AS (
  SELECT season, team, player_id, COUNT(DISTINCT lineup) AS games, COUNT(DISTINCT lineup) FILTER (win) AS wins FROM listed GROUP BY ALL
)
SELECT season, team, player_id, name, position, games, wins, wins / games AS winning_percentage
FROM totals LEFT JOIN names USING (season, team, player_id) LEFT JOIN positions USING (season, team, player_id)"""


def correlation_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's r of home runs and winning percentage with its 95% bootstrap interval."""
    totals = seasons.team_seasons(game_logs.parse_games(_lines(spark, data_dir)))
    return bootstrap.correlation_interval(totals, "home_runs", "winning_percentage", key=["team", "season"])
