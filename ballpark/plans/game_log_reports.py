"""Reports over a data folder's ``game_logs`` table, one function per report.

Each report takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, reads the raw game-log lines and returns a DataFrame; nothing
runs until the caller acts on it. Statistics are not rounded.

Each report has a DuckDB query beside it, written over the same tables as views,
that states the same result independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark import schemas
from ballpark.operators import game_logs, seasons, statistics
from ballpark.plans import jobs
from ballpark.sources.tables import load_table

TRACE = ("source_file", "line_number")
FIELD_POSITION = schemas.GAME_HOME_HOME_RUNS


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "game_logs")


def _games(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return game_logs.parse_games(_lines(spark, data_dir), keep=keep)


# Shared DuckDB steps: split lines, type the seven game fields, one result per team.
SPLIT_LINES_CTE = """
split_lines AS (
  SELECT source_file, line_number, line, string_split(rtrim(line, ','), ',') AS f
  FROM game_logs
)"""

GAMES_CTE = SPLIT_LINES_CTE + """,
games AS (
  SELECT source_file, line_number,
         substr(replace(f[1], '"', ''), 1, 4) AS season,
         replace(f[4], '"', '') AS visiting_team,
         replace(f[7], '"', '') AS home_team,
         CAST(trim(f[10]) AS INTEGER) AS visiting_score,
         CAST(trim(f[11]) AS INTEGER) AS home_score,
         CAST(trim(f[26]) AS INTEGER) AS visiting_home_runs,
         CAST(trim(f[54]) AS INTEGER) AS home_home_runs
  FROM split_lines
),
results AS (
  SELECT visiting_team AS team, season, 'away' AS role, visiting_home_runs AS home_runs,
         CASE WHEN visiting_score > home_score THEN 1 ELSE 0 END AS win,
         CAST(visiting_score AS DOUBLE) AS own_score, CAST(home_score AS DOUBLE) AS opponent_score
  FROM games
  UNION ALL
  SELECT home_team, season, 'home', home_home_runs,
         CASE WHEN home_score > visiting_score THEN 1 ELSE 0 END,
         CAST(home_score AS DOUBLE), CAST(visiting_score AS DOUBLE)
  FROM games
),
role_totals AS (
  SELECT team, season,
         CAST(SUM(CASE WHEN role = 'away' THEN 1 ELSE 0 END) AS BIGINT) AS away_games,
         CAST(SUM(CASE WHEN role = 'away' THEN win ELSE 0 END) AS BIGINT) AS away_wins,
         CAST(SUM(CASE WHEN role = 'away' THEN home_runs ELSE 0 END) AS BIGINT) AS away_home_runs,
         CAST(SUM(CASE WHEN role = 'home' THEN 1 ELSE 0 END) AS BIGINT) AS home_games,
         CAST(SUM(CASE WHEN role = 'home' THEN win ELSE 0 END) AS BIGINT) AS home_wins,
         CAST(SUM(CASE WHEN role = 'home' THEN home_runs ELSE 0 END) AS BIGINT) AS home_home_runs
  FROM results GROUP BY team, season
),
team_seasons AS (
  SELECT team, season,
         CAST(SUM(home_runs) AS DOUBLE) AS home_runs,
         CAST(COUNT(*) AS DOUBLE) AS games,
         CAST(SUM(win) AS DOUBLE) AS wins,
         CAST(SUM(win) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS winning_percentage
  FROM results GROUP BY team, season
),
both_sides AS (
  SELECT team, season,
         CAST(away_home_runs + home_home_runs AS DOUBLE) AS home_runs,
         CAST(away_games + home_games AS DOUBLE) AS games,
         CAST(away_wins + home_wins AS DOUBLE) AS wins,
         CAST(away_wins + home_wins AS DOUBLE) / CAST(away_games + home_games AS DOUBLE) AS winning_percentage
  FROM role_totals WHERE away_games > 0 AND home_games > 0
)"""


def _stats_select(source: str, extra: str = "") -> str:
    x, y = "home_runs", "winning_percentage"
    return f"""SELECT {extra}
  regr_sxy({y}, {x}) / NULLIF(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0) AS pearson,
  avg({x}) AS home_runs_mean,
  stddev_pop({x}) AS home_runs_stddev,
  var_pop({x}) AS home_runs_variance,
  avg({y}) AS winning_percentage_mean,
  stddev_pop({y}) AS winning_percentage_stddev,
  var_pop({y}) AS winning_percentage_variance
FROM {source}"""


# --- Line-level reports -----------------------------------------------------------


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game-log line and field: position and the field's text."""
    frame = game_logs.split_fields(_lines(spark, data_dir), keep=TRACE)
    return frame.select(*TRACE, F.col("position").cast("int"), "field")


SPLIT_FIELDS_SQL = f"""WITH {GAMES_CTE}
SELECT source_file, line_number, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS position, unnest(f) AS field
FROM split_lines WHERE line = '' OR rtrim(line, ',') <> ''"""


def field_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home team's home runs field (position 53) of every line, as text."""
    return game_logs.field_at(_lines(spark, data_dir), FIELD_POSITION, keep=TRACE)


FIELD_AT_SQL = f"""WITH {GAMES_CTE}
SELECT source_file, line_number, f[{FIELD_POSITION + 1}] AS field FROM split_lines"""


def season_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season year of every game-log line."""
    return game_logs.season_of(_lines(spark, data_dir), keep=TRACE)


SEASON_OF_SQL = f"""WITH {GAMES_CTE}
SELECT source_file, line_number, substr(replace(f[1], '"', ''), 1, 4) AS season FROM split_lines"""


def parse_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed games: season, both teams, both scores and both home-run counts."""
    return _games(spark, data_dir, keep=TRACE)


PARSE_GAMES_SQL = f"""WITH {GAMES_CTE}
SELECT source_file, line_number, season, visiting_team, home_team,
       visiting_score, home_score, visiting_home_runs, home_home_runs
FROM games"""


def numeric_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and home runs of every line as integers, and scores as doubles."""
    return game_logs.numeric_casts(_lines(spark, data_dir), keep=TRACE)


NUMERIC_CASTS_SQL = f"""WITH {GAMES_CTE}
SELECT source_file, line_number, visiting_score, home_score, visiting_home_runs, home_home_runs,
       CAST(visiting_score AS DOUBLE) AS visiting_score_double, CAST(home_score AS DOUBLE) AS home_score_double
FROM games"""


def win_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: whether the visitor won and whether the home team won."""
    return game_logs.win_flags(_games(spark, data_dir, keep=TRACE), keep=TRACE)


WIN_FLAG_SQL = f"""WITH {GAMES_CTE}
SELECT source_file, line_number,
       CASE WHEN visiting_score > home_score THEN 1 ELSE 0 END AS visiting_win,
       CASE WHEN home_score > visiting_score THEN 1 ELSE 0 END AS home_win
FROM games"""


def game_log_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game-log line with ``ok`` and the first rule it breaks, if any."""
    return game_logs.check_game_log_lines(_lines(spark, data_dir), keep=TRACE)


def _int_ok_sql(position: int) -> str:
    value = f"f[{position + 1}]"
    return f"coalesce(regexp_full_match({value}, ' *[0-9]+ *') AND TRY_CAST(trim({value}) AS INTEGER) IS NOT NULL, false)"


GAME_LOG_LINE_CHECK_SQL = f"""WITH {SPLIT_LINES_CTE},
checked AS (
  SELECT source_file, line_number,
         CASE WHEN len(f) < {schemas.GAME_MIN_FIELDS} THEN 'too_few_fields'
              WHEN length(replace(f[1], '"', '')) < 4 THEN 'bad_date'
              WHEN NOT ({' AND '.join(_int_ok_sql(p) for p in schemas.GAME_INT_FIELDS.values())}) THEN 'bad_number'
         END AS problem
  FROM split_lines
)
SELECT source_file, line_number, problem IS NULL AS ok, problem FROM checked"""


# --- Team views of games ------------------------------------------------------------


def team_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per game, one per team: own score, opponent's score, own home runs."""
    return seasons.team_perspective(_games(spark, data_dir))


TEAM_PERSPECTIVE_SQL = f"""WITH {GAMES_CTE}
SELECT team, season, role, own_score, opponent_score, home_runs FROM results"""


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result per team and game: home runs and a 0/1 win flag."""
    return seasons.team_results(_games(spark, data_dir)).select("team", "season", "home_runs", "win")


TEAM_RESULTS_SQL = f"""WITH {GAMES_CTE}
SELECT team, season, home_runs, win FROM results"""


def team_games_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Away games and home games of every team in one list, duplicates kept."""
    return seasons.team_games_union(_games(spark, data_dir))


TEAM_GAMES_UNION_SQL = f"""WITH {GAMES_CTE}
SELECT team, season, own_score, opponent_score, home_runs FROM results"""


def team_season_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text labels of each team result: ``team,season`` and ``teamseason``."""
    return seasons.team_season_keys(_games(spark, data_dir))


TEAM_SEASON_KEY_SQL = f"""WITH {GAMES_CTE}
SELECT team, season, team || ',' || season AS key_join, team || season AS key_unpivot FROM results"""


# --- Team-season totals --------------------------------------------------------------


def away_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, wins and home runs of each team-season as the visiting team."""
    return seasons.side_totals(_games(spark, data_dir), seasons.AWAY)


def home_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, wins and home runs of each team-season as the home team."""
    return seasons.side_totals(_games(spark, data_dir), seasons.HOME)


def _side_totals_sql(role: str) -> str:
    return f"""WITH {GAMES_CTE}
SELECT team, season, COUNT(*) AS games, CAST(SUM(win) AS BIGINT) AS wins, CAST(SUM(home_runs) AS BIGINT) AS home_runs
FROM results WHERE role = '{role}' GROUP BY team, season"""


AWAY_SEASON_TOTALS_SQL = _side_totals_sql("away")
HOME_SEASON_TOTALS_SQL = _side_totals_sql("home")


def away_home_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team-season's away subtotals paired with its home subtotals."""
    return seasons.away_home_pairs(_games(spark, data_dir))


AWAY_HOME_JOIN_SQL = f"""WITH {GAMES_CTE},
away AS (SELECT team, season, COUNT(*) AS games, SUM(win) AS wins, SUM(home_runs) AS home_runs
         FROM results WHERE role = 'away' GROUP BY team, season),
home AS (SELECT team, season, COUNT(*) AS games, SUM(win) AS wins, SUM(home_runs) AS home_runs
         FROM results WHERE role = 'home' GROUP BY team, season)
SELECT a.team, a.season,
       CAST(a.games AS BIGINT) AS away_games, CAST(a.wins AS BIGINT) AS away_wins, CAST(a.home_runs AS BIGINT) AS away_home_runs,
       CAST(h.games AS BIGINT) AS home_games, CAST(h.wins AS BIGINT) AS home_wins, CAST(h.home_runs AS BIGINT) AS home_home_runs
FROM away a JOIN home h ON a.team = h.team AND a.season = h.season"""


def team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home runs, games, wins and winning percentage of every team-season."""
    return seasons.team_seasons(_games(spark, data_dir))


TEAM_SEASONS_SQL = f"""WITH {GAMES_CTE}
SELECT team, season, home_runs, games, wins, winning_percentage FROM team_seasons"""


def team_seasons_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-season totals for team-seasons with both away and home games."""
    return seasons.team_seasons_both_sides(_games(spark, data_dir))


TEAM_SEASONS_BOTH_SIDES_SQL = f"""WITH {GAMES_CTE}
SELECT t.team, t.season, t.home_runs, t.games, t.wins, t.winning_percentage
FROM team_seasons t
WHERE EXISTS (SELECT 1 FROM games g WHERE g.visiting_team = t.team AND g.season = t.season)
  AND EXISTS (SELECT 1 FROM games g WHERE g.home_team = t.team AND g.season = t.season)"""


def one_sided_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-seasons that only visited or only hosted, with their games in that role."""
    return seasons.one_sided_team_seasons(_games(spark, data_dir))


ONE_SIDED_TEAM_SEASONS_SQL = f"""WITH {GAMES_CTE}
SELECT team, season,
       CASE WHEN home_games = 0 THEN 'away_only' ELSE 'home_only' END AS side,
       CASE WHEN home_games = 0 THEN away_games ELSE home_games END AS games
FROM role_totals WHERE away_games = 0 OR home_games = 0"""


def season_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home runs and winning percentage of every team-season."""
    return seasons.season_measures(seasons.team_seasons(_games(spark, data_dir)))


SEASON_MEASURES_SQL = f"""WITH {GAMES_CTE}
SELECT team, season, home_runs, winning_percentage FROM team_seasons"""


def winning_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins divided by games of every team-season."""
    return seasons.team_seasons(_games(spark, data_dir)).select("team", "season", "winning_percentage")


WINNING_PERCENTAGE_SQL = f"""WITH {GAMES_CTE}
SELECT team, season, winning_percentage FROM team_seasons"""


# --- Statistics --------------------------------------------------------------------------


def _team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.team_seasons(_games(spark, data_dir))


def pearson_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's r of team-season home runs and winning percentage."""
    return statistics.correlation(_team_seasons(spark, data_dir))


PEARSON_CORRELATION_SQL = f"""WITH {GAMES_CTE}
SELECT regr_sxy(winning_percentage, home_runs)
             / NULLIF(sqrt(regr_sxx(winning_percentage, home_runs) * regr_syy(winning_percentage, home_runs)), 0) AS pearson
FROM team_seasons"""


def measure_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean team-season home runs and mean winning percentage."""
    return statistics.means(_team_seasons(spark, data_dir))


MEASURE_MEAN_SQL = f"""WITH {GAMES_CTE}
SELECT avg(home_runs) AS home_runs_mean,
       avg(winning_percentage) AS winning_percentage_mean
FROM team_seasons"""


def measure_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of team-season home runs and winning percentage."""
    return statistics.stddevs(_team_seasons(spark, data_dir))


MEASURE_STDDEV_SQL = f"""WITH {GAMES_CTE}
SELECT stddev_pop(home_runs) AS home_runs_stddev,
       stddev_pop(winning_percentage) AS winning_percentage_stddev
FROM team_seasons"""


def measure_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of team-season home runs and winning percentage."""
    return statistics.variances(_team_seasons(spark, data_dir))


MEASURE_VARIANCE_SQL = f"""WITH {GAMES_CTE}
SELECT var_pop(home_runs) AS home_runs_variance,
       var_pop(winning_percentage) AS winning_percentage_variance
FROM team_seasons"""


def home_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home runs against winning percentage over all team-seasons: r, means, spreads."""
    return jobs.home_run_stats(_lines(spark, data_dir))


TEAM_SEASON_STATS_SQL = f"""WITH {GAMES_CTE}
{_stats_select("team_seasons")}"""

HOME_RUN_STATS_SQL = f"""SELECT * REPLACE (coalesce(pearson, 'NaN'::DOUBLE) AS pearson)
FROM ({TEAM_SEASON_STATS_SQL})"""


def home_run_stats_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics over team-seasons with both away and home games."""
    return jobs.home_run_stats_both_sides(_lines(spark, data_dir))


HOME_RUN_STATS_BOTH_SIDES_SQL = f"""WITH {GAMES_CTE}
{_stats_select("both_sides")}"""


def home_run_stats_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both statistics variants side by side: ``all`` and ``both_sides``."""
    return jobs.home_run_stats_variants(_lines(spark, data_dir))


HOME_RUN_STATS_VARIANTS_SQL = f"""WITH {GAMES_CTE}
{_stats_select("team_seasons", extra="'all' AS variant, COUNT(*) AS team_seasons,")}
UNION ALL
{_stats_select("both_sides", extra="'both_sides' AS variant, COUNT(*) AS team_seasons,")}"""


def home_run_stats_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics computed separately for each season."""
    return jobs.home_run_stats_by_season(_lines(spark, data_dir))


HOME_RUN_STATS_BY_SEASON_SQL = f"""WITH {GAMES_CTE}
{_stats_select("team_seasons", extra="season, COUNT(*) AS team_seasons,")}
GROUP BY season"""


def home_run_stats_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics computed separately for each team, over its seasons."""
    return jobs.home_run_stats_by_team(_lines(spark, data_dir))


HOME_RUN_STATS_BY_TEAM_SQL = f"""WITH {GAMES_CTE}
{_stats_select("team_seasons", extra="team, COUNT(*) AS team_seasons,")}
GROUP BY team"""


def home_run_win_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of winning percentage on home runs: slope and intercept."""
    return jobs.home_run_win_trend(_lines(spark, data_dir))


HOME_RUN_WIN_TREND_SQL = f"""WITH {GAMES_CTE}
SELECT regr_slope(winning_percentage, home_runs) AS slope,
       regr_intercept(winning_percentage, home_runs) AS intercept
FROM team_seasons"""
