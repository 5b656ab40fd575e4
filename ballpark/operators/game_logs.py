"""Operators that turn raw game-log lines into typed rows.

Every operator takes a DataFrame holding one text line per row (column ``line`` by
default) and returns a DataFrame; nothing runs until an action. Columns listed in
``keep`` (for example ``source_file`` and ``line_number``) are carried through so
rows can be traced back to their file.

A line the statistics cannot use (too few fields, a short date, or a score or
home-run count that is not an integer) fails the job with an error naming the
broken rule, whatever columns a query later reads, even none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark import schemas
from ballpark.functions import fields as fx

_LINE = "_line"
_FIELDS = "_fields"
_PROBLEM = "_problem"


def _split(lines: DataFrame, line_col: str, keep: Sequence[str], limit: int) -> DataFrame:
    return lines.select(
        *keep,
        F.col(line_col).alias(_LINE),
        fx.split_line(line_col, limit).alias(_FIELDS),
    )


def _head(lines: DataFrame, line_col: str, keep: Sequence[str], positions: int) -> DataFrame:
    return lines.select(
        *keep,
        F.col(line_col).alias(_LINE),
        fx.split_head(line_col, positions).alias(_FIELDS),
    )


def _checked_head(lines: DataFrame, line_col: str, keep: Sequence[str], with_date: bool = True) -> DataFrame:
    """Split heads of game-log lines with the first broken rule, computed once per line."""
    staged = _head(lines, line_col, keep, schemas.GAME_MIN_FIELDS)
    return staged.select(*keep, _LINE, _FIELDS, fx.game_line_problem(_FIELDS, with_date).alias(_PROBLEM))


def _rows(staged: DataFrame, keep: Sequence[str], problem: Column, columns: Sequence[Column]) -> DataFrame:
    """``keep`` and ``columns`` of every line; a line with a ``problem`` fails the job, also under a count."""
    row = F.array(F.struct(*columns))
    return staged.select(*keep, F.inline(fx.fail_on_problem(problem, row, F.col(_LINE))))


def _numbers() -> list[Column]:
    return [fx.to_int(fx.field(_FIELDS, position)).alias(name) for name, position in schemas.GAME_INT_FIELDS.items()]


def parse_games(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Typed games: season, both teams, both scores and both home-run counts.

    The season is the first four characters of the date without quotes; team
    codes lose their quotes and keep their case. Quoted and bare lines of the same
    game give the same values. Only the first 55 pieces of a line are cut, so a
    long free-text note at the end costs one copy, not a split. The line check is
    computed once per line in its own projection.
    """
    f = F.col(_FIELDS)
    names = [
        fx.season_of(fx.field(f, schemas.GAME_DATE)).alias("season"),
        fx.unquote(fx.field(f, schemas.GAME_VISITING_TEAM)).alias("visiting_team"),
        fx.unquote(fx.field(f, schemas.GAME_HOME_TEAM)).alias("home_team"),
    ]
    return _rows(_checked_head(lines, line_col, keep), keep, F.col(_PROBLEM), [*names, *_numbers()])


def check_game_log_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line: ``ok`` and ``problem``, the first rule the line breaks."""
    checked = _checked_head(lines, line_col, keep)
    return checked.select(*keep, F.col(_PROBLEM).isNull().alias("ok"), F.col(_PROBLEM).alias("problem"))


def split_fields(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line and field: 0-based ``position`` and the ``field`` text.

    A line of only commas has no field; an empty line has one, which is empty.
    """
    staged = _split(lines, line_col, keep, -1)
    only_commas = (F.col(_LINE) != "") & (F.size(_FIELDS) == 1) & (fx.field(_FIELDS, 0) == "")
    fields = F.when(only_commas, F.array().cast("array<string>")).otherwise(F.col(_FIELDS))
    return staged.select(*keep, F.posexplode(fields).alias("position", "field"))


def field_at(lines: DataFrame, position: int, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """The field at a 0-based position of every line; a shorter line fails the job."""
    if position < 0:
        raise ValueError("position must be 0 or more")
    staged = _head(lines, line_col, keep, position + 1)
    problem = F.when(~fx.reaches(_FIELDS, position), F.lit(f"no field at position {position}"))
    return _rows(staged, keep, problem, [fx.field(_FIELDS, position).alias("field")])


def season_of(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Season year of every line; a date shorter than four characters fails the job."""
    staged = _head(lines, line_col, keep, schemas.GAME_DATE + 1)
    date = fx.unquote(fx.field(_FIELDS, schemas.GAME_DATE))
    problem = F.when(F.length(date) < 4, F.lit("bad_date"))
    return _rows(staged, keep, problem, [F.substring(date, 1, 4).alias("season")])


def numeric_casts(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Scores and home-run counts as 32-bit integers, and both scores as doubles.

    Fails on a line that is too short or has a bad number; the date is not read.
    """
    checked = _checked_head(lines, line_col, keep, with_date=False)
    games = _rows(checked, keep, F.col(_PROBLEM), _numbers())
    return games.select(
        *keep,
        *schemas.GAME_INT_FIELDS,
        F.col("visiting_score").cast("double").alias("visiting_score_double"),
        F.col("home_score").cast("double").alias("home_score_double"),
    )


def win_flags(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per game: whether the visitor won and whether the home team won."""
    return games.select(
        *keep,
        fx.win_flag("visiting_score", "home_score").alias("visiting_win"),
        fx.win_flag("home_score", "visiting_score").alias("home_win"),
    )


def scored_games(
    lines: DataFrame, line_col: str = "line", keep: Sequence[str] = (), positions: int = schemas.GAME_HOME_SCORE + 1,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Who played whom, when, and the score, for jobs that need no home runs.

    Returns ``date``, ``season``, ``game_number``, both teams and leagues without quotes,
    and both scores. A line that does not reach the scores, or has one that is not an
    integer, fails the job. ``extra`` columns are computed from the line's first
    ``positions`` fields, in the array column ``_fields``.
    """
    staged = _head(lines, line_col, keep, positions)
    scores = [fx.field(_FIELDS, schemas.GAME_VISITING_SCORE), fx.field(_FIELDS, schemas.GAME_HOME_SCORE)]
    problem = F.when(~fx.reaches(_FIELDS, schemas.GAME_HOME_SCORE), F.lit("too_few_fields")).when(
        ~(fx.is_integer_text(scores[0]) & fx.is_integer_text(scores[1])), F.lit("bad_number")
    )
    text = {name: fx.unquote(fx.field(_FIELDS, position)) for name, position in schemas.GAME_TEXT_FIELDS.items()}
    columns = [
        *(value.alias(name) for name, value in text.items()),
        fx.season_of(fx.field(_FIELDS, schemas.GAME_DATE)).alias("season"),
        fx.to_int(scores[0]).alias("visiting_score"),
        fx.to_int(scores[1]).alias("home_score"),
        *extra,
    ]
    return _rows(staged, keep, problem, columns)


def line_digest(line_col: str = "line") -> Column:
    """32 bytes that are equal for equal lines only, so that long lines need not be shuffled."""
    return F.unhex(F.sha2(F.col(line_col), 256))


def named_games(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Date, both teams and the line's ``digest``; a line that ends before the home team fails the job."""
    head = lines.select(line_digest(line_col).alias("digest"), F.col(line_col).alias(_LINE),
                        fx.split_head(line_col, schemas.GAME_HOME_TEAM + 1).alias(_FIELDS))
    problem = F.when(~fx.reaches(_FIELDS, schemas.GAME_HOME_TEAM), F.lit("too_few_fields"))
    names = ("date", "visiting_team", "home_team")
    columns = [fx.unquote(fx.field(_FIELDS, schemas.GAME_TEXT_FIELDS[name])).alias(name) for name in names]
    return _rows(head, ["digest"], problem, columns)
