"""Operators over schedules: raw schedule lines and the typed schedule table.

A day game is one whose time of day is exactly ``d``. Team codes and the time of
day compare exactly, so ``D``, ``"d"``, ``d `` (trailing space) and a lower-case
team code never match, and a null never matches. Postponed games are kept.

The text operators fail the job on a line with fewer than ten fields; the check
sits in the generator that gives a line's rows, so it cannot be skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark import schemas
from ballpark.functions import fields as fx

AWAY = "away"
HOME = "home"
_FIELDS = "_fields"
_TRIMMED = "_trimmed"


def _split_schedule(lines: DataFrame, line_col: str, keep: Sequence[str]) -> DataFrame:
    trimmed = fx.trim_trailing_commas(line_col)
    return lines.select(*keep, trimmed.alias(_TRIMMED)).select(
        *keep, _TRIMMED, F.split(_TRIMMED, ",").alias(_FIELDS)
    )


def _short_line_problem() -> Column:
    return F.when(
        fx.field_count(_FIELDS) < schemas.SCHEDULE_MIN_FIELDS,
        F.lit(f"fewer than {schemas.SCHEDULE_MIN_FIELDS} fields"),
    )


def _checked(rows: Column) -> Column:
    """An array of rows to unfold, or a job failure on a schedule line that is too short."""
    return fx.fail_on_problem(_short_line_problem(), rows, F.col(_TRIMMED))


def check_schedule_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Number of fields of every line and whether it reaches the time of day."""
    staged = _split_schedule(lines, line_col, keep)
    n = fx.field_count(_FIELDS)
    return staged.select(*keep, n.cast("int").alias("n_fields"), (n >= schemas.SCHEDULE_MIN_FIELDS).alias("ok"))


def parse_schedule_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """The twelve named schedule columns of every line, values kept exactly.

    A position past the end of a line is null; fields after the twelfth are
    ignored. A line with fewer than ten fields fails the job.
    """
    staged = _split_schedule(lines, line_col, keep)
    problem = _short_line_problem()
    row = F.struct(*(fx.field(_FIELDS, i).alias(name) for i, name in enumerate(schemas.SCHEDULE_TEXT_COLUMNS)))
    return staged.select(*keep, F.inline(fx.fail_on_problem(problem, F.array(row), F.col(_TRIMMED))))


def day_game_lines(lines: DataFrame, team: str, line_col: str = "line") -> DataFrame:
    """A team's away and home day games from schedule text: ``role`` and ``line``.

    ``line`` is the input line with trailing commas removed, which equals its
    fields joined again by commas. A line that is both (a team playing itself)
    gives one row per role.
    """
    staged = _split_schedule(lines, line_col, ())
    day = fx.field(_FIELDS, schemas.SCHEDULE_TIME_OF_DAY) == F.lit(schemas.DAY_GAME)
    is_away = day & (fx.field(_FIELDS, schemas.SCHEDULE_VISITING_TEAM) == F.lit(team))
    is_home = day & (fx.field(_FIELDS, schemas.SCHEDULE_HOME_TEAM) == F.lit(team))
    roles = F.filter(
        F.array(F.when(is_away, F.lit(AWAY)), F.when(is_home, F.lit(HOME))),
        lambda r: r.isNotNull(),
    )
    return staged.select(F.explode(_checked(roles)).alias("role"), F.col(_TRIMMED).alias("line"))


def day_game_lines_all_teams(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every team's away and home day games from schedule text in one pass.

    A day-game line gives two rows: the visiting team with role ``away`` and the
    home team with role ``home``, each with the line without trailing commas.
    Team values are taken as written. For any team ``t`` its rows equal
    ``day_game_lines(lines, t)``.
    """
    staged = _split_schedule(lines, line_col, ())
    day = fx.field(_FIELDS, schemas.SCHEDULE_TIME_OF_DAY) == F.lit(schemas.DAY_GAME)
    sides = F.array(
        F.struct(fx.field(_FIELDS, schemas.SCHEDULE_VISITING_TEAM).alias("team"), F.lit(AWAY).alias("role")),
        F.struct(fx.field(_FIELDS, schemas.SCHEDULE_HOME_TEAM).alias("team"), F.lit(HOME).alias("role")),
    )
    # Lines that are no day game unfold to nothing. A filter would be pushed below the
    # split and repeat it.
    played = F.when(day, sides).otherwise(F.filter(sides, lambda side: F.lit(False)))
    return staged.select(F.inline(_checked(played)), F.col(_TRIMMED).alias("line")).select("team", "role", "line")


def join_fields(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Each line rebuilt from its split fields, comma-separated, without quoting."""
    staged = lines.select(*keep, fx.split_line(line_col).alias(_FIELDS))
    return staged.select(*keep, fx.join_fields(_FIELDS).alias("rebuilt"))


def schedule_columns(schedule: DataFrame) -> DataFrame:
    """The twelve schedule columns, selected by name, in the store's order."""
    return schedule.select(*schemas.SCHEDULE_STORE_COLUMNS)


def _day_game_filter(column: str, team: str) -> Column:
    # A plain conjunction of equalities, so Parquet and other sources get both
    # pushed down; a null team or time of day makes it null, which drops the row.
    return (F.col(column) == F.lit(team)) & (F.col("time_of_day") == F.lit(schemas.DAY_GAME))


def away_day_games(schedule: DataFrame, team: str) -> DataFrame:
    """Schedule rows where ``team`` visits in a day game, all columns unchanged."""
    return schedule.where(_day_game_filter("visiting_team", team))


def home_day_games(schedule: DataFrame, team: str) -> DataFrame:
    """Schedule rows where ``team`` hosts a day game, all columns unchanged."""
    return schedule.where(_day_game_filter("home_team", team))


def team_day_games(schedule: DataFrame, team: str) -> DataFrame:
    """Schedule rows where ``team`` plays a day game, visiting or hosting."""
    plays = (F.col("visiting_team") == F.lit(team)) | (F.col("home_team") == F.lit(team))
    return schedule.where((F.col("time_of_day") == F.lit(schemas.DAY_GAME)) & plays)


def day_game_counts(schedule: DataFrame) -> DataFrame:
    """Per team: how many day games it plays away and how many at home.

    One row per non-null team with at least one day game; the other count is 0
    when it has none. Rows entered twice count twice.
    """
    day = schedule.where(F.col("time_of_day") == F.lit(schemas.DAY_GAME))
    sides = F.array(
        F.struct(F.col("visiting_team").alias("team"), F.lit(1).alias("away"), F.lit(0).alias("home")),
        F.struct(F.col("home_team").alias("team"), F.lit(0).alias("away"), F.lit(1).alias("home")),
    )
    return (
        day.select(F.inline(sides))
        .where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(
            F.sum("away").cast("bigint").alias("away_day_games"),
            F.sum("home").cast("bigint").alias("home_day_games"),
        )
    )


def describe_schedule(schedule: DataFrame, keep: Sequence[str] = ("game_id",)) -> DataFrame:
    """Each schedule row rendered as one labelled line of text, ``description``."""
    return schedule.select(*keep, fx.describe_schedule().alias("description"))
