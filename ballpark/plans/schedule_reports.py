"""Reports over a data folder's schedule tables, one function per report.

``schedule_lines`` holds raw schedule text, one row per delivered line;
``game_schedule`` holds the typed schedule table. Each report takes
``(spark, data_dir)`` and returns a DataFrame. Reports that write (text folders,
new tables) do so under a fresh folder inside the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

Each report has a DuckDB query beside it, over the same tables as views; the
tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ballpark import schemas
from ballpark.operators import schedule
from ballpark.plans import jobs
from ballpark.sources import paths, tables, text
from ballpark.sources.tables import load_table

TEAM = "WLK"
TRACE = ("source_file", "line_number")
STORE_COLUMNS_SQL = ", ".join(schemas.SCHEDULE_STORE_COLUMNS)


def _schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "schedule_lines")


def _game_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "game_schedule")


# Shared DuckDB step: schedule lines split at every comma, trailing empties dropped.
SCHEDULE_SPLIT_CTE = """
split_lines AS (
  SELECT source_file, line_number, rtrim(line, ',') AS trimmed, string_split(rtrim(line, ','), ',') AS f
  FROM schedule_lines
)"""


# --- Schedule text ---------------------------------------------------------------------


def parse_schedule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve named schedule columns of every schedule line."""
    return schedule.parse_schedule_lines(_schedule_lines(spark, data_dir), keep=TRACE)


PARSE_SCHEDULE_LINES_SQL = f"""WITH {SCHEDULE_SPLIT_CTE}
SELECT source_file, line_number,
       {", ".join(f"f[{i + 1}] AS {name}" for i, name in enumerate(schemas.SCHEDULE_TEXT_COLUMNS))}
FROM split_lines"""


def schedule_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of fields of every schedule line and whether it has the ten needed."""
    return schedule.check_schedule_lines(_schedule_lines(spark, data_dir), keep=TRACE)


SCHEDULE_LINE_CHECK_SQL = f"""WITH {SCHEDULE_SPLIT_CTE}
SELECT source_file, line_number, CAST(len(f) AS INTEGER) AS n_fields, len(f) >= {schemas.SCHEDULE_MIN_FIELDS} AS ok
FROM split_lines"""


def join_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every schedule line rebuilt from its split fields."""
    return schedule.join_fields(_schedule_lines(spark, data_dir), keep=TRACE)


JOIN_FIELDS_SQL = f"""WITH {SCHEDULE_SPLIT_CTE}
SELECT source_file, line_number, array_to_string(f, ',') AS rebuilt FROM split_lines"""


def day_games_all_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's away and home day games from the schedule text."""
    return schedule.day_game_lines_all_teams(_schedule_lines(spark, data_dir))


DAY_GAMES_ALL_TEAMS_SQL = f"""WITH {SCHEDULE_SPLIT_CTE}
SELECT f[4] AS team, 'away' AS role, trimmed AS line FROM split_lines WHERE f[10] = 'd'
UNION ALL
SELECT f[7] AS team, 'home' AS role, trimmed AS line FROM split_lines WHERE f[10] = 'd'"""


def day_games_to_text(spark: SparkSession, data_dir: str, team: str = TEAM) -> DataFrame:
    """A team's away and home day games written as two new text folders, read back."""
    output_dir = paths.new_output_dir(spark, "day-games-text")
    return jobs.day_games_to_text(_schedule_lines(spark, data_dir), output_dir, team)


DAY_GAMES_TO_TEXT_SQL = f"""WITH {SCHEDULE_SPLIT_CTE}
SELECT 'away' AS role, trimmed AS line FROM split_lines WHERE f[4] = '{TEAM}' AND f[10] = 'd'
UNION ALL
SELECT 'home' AS role, trimmed AS line FROM split_lines WHERE f[7] = '{TEAM}' AND f[10] = 'd'"""


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule lines written to a new text folder, then read back."""
    folder = paths.new_output_dir(spark, "text-sink")
    text.write_text(_schedule_lines(spark, data_dir).select("line"), folder)
    return text.read_text(spark, folder)


TEXT_SINK_SQL = "SELECT line AS value FROM schedule_lines"


# --- Schedule table ----------------------------------------------------------------------


def schedule_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule table's twelve columns, selected by name."""
    folder = data_dir.rstrip("/")
    return tables.read_schedule_table(spark, path=f"{folder}/game_schedule.parquet")


SCHEDULE_TABLE_SCAN_SQL = f"SELECT {STORE_COLUMNS_SQL} FROM game_schedule"


def schedule_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule rows in the store's column order, without the row id."""
    return schedule.schedule_columns(_game_schedule(spark, data_dir))


SCHEDULE_COLUMNS_SQL = SCHEDULE_TABLE_SCAN_SQL


def away_day_games(spark: SparkSession, data_dir: str, team: str = TEAM) -> DataFrame:
    """Schedule rows where the team visits in a day game."""
    return schedule.away_day_games(_game_schedule(spark, data_dir), team)


AWAY_DAY_GAMES_SQL = f"SELECT * FROM game_schedule WHERE visiting_team = '{TEAM}' AND time_of_day = 'd'"


def home_day_games(spark: SparkSession, data_dir: str, team: str = TEAM) -> DataFrame:
    """Schedule rows where the team hosts a day game."""
    return schedule.home_day_games(_game_schedule(spark, data_dir), team)


HOME_DAY_GAMES_SQL = f"SELECT * FROM game_schedule WHERE home_team = '{TEAM}' AND time_of_day = 'd'"


def day_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's number of away and home day games."""
    return schedule.day_game_counts(_game_schedule(spark, data_dir))


DAY_GAME_COUNTS_SQL = """WITH sides AS (
  SELECT visiting_team AS team, 1 AS away, 0 AS home FROM game_schedule WHERE time_of_day = 'd'
  UNION ALL
  SELECT home_team, 0, 1 FROM game_schedule WHERE time_of_day = 'd'
)
SELECT team, CAST(SUM(away) AS BIGINT) AS away_day_games, CAST(SUM(home) AS BIGINT) AS home_day_games
FROM sides WHERE team IS NOT NULL GROUP BY team"""


def describe_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every schedule row as one labelled line of text."""
    return schedule.describe_schedule(_game_schedule(spark, data_dir))


def _describe_sql() -> str:
    parts = [f"'{label} ' || coalesce({column}, 'null')" for label, column in schemas.SCHEDULE_DESCRIPTION_LABELS]
    return " || ' ' || ".join(parts)


DESCRIBE_SCHEDULE_SQL = f"SELECT game_id, {_describe_sql()} AS description FROM game_schedule"


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule table's twelve columns stored in a new table, read back."""
    name = f"schedule_copy_{uuid.uuid4().hex}"
    location = paths.new_output_dir(spark, "table-sink")
    rows = tables.read_schedule_table(spark, path=f"{data_dir.rstrip('/')}/game_schedule.parquet")
    tables.create_table(rows, name, path=location, columns=schemas.SCHEDULE_STORE_COLUMNS)
    return spark.table(name)


TABLE_SINK_SQL = SCHEDULE_TABLE_SCAN_SQL


def day_games_to_tables(spark: SparkSession, data_dir: str, team: str = TEAM) -> DataFrame:
    """A team's away and home day games copied into two new tables, read back.

    The tables are ``away_day_games`` and ``home_day_games`` in a new database of
    their own, stored under the session's shared work folder.
    """
    location = paths.new_output_dir(spark, "day-games-tables")
    database = f"day_games_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    return jobs.day_games_to_tables(
        _game_schedule(spark, data_dir),
        team,
        away_table=f"{database}.{jobs.AWAY_TABLE}",
        home_table=f"{database}.{jobs.HOME_TABLE}",
    )


DAY_GAMES_TO_TABLES_SQL = f"""SELECT 'away' AS role, {STORE_COLUMNS_SQL} FROM game_schedule
WHERE visiting_team = '{TEAM}' AND time_of_day = 'd'
UNION ALL
SELECT 'home' AS role, {STORE_COLUMNS_SQL} FROM game_schedule
WHERE home_team = '{TEAM}' AND time_of_day = 'd'"""

