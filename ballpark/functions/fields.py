"""Column expressions over delimited text lines.

All helpers return :class:`pyspark.sql.Column` objects built from Spark's built-in
functions, so they run inside whole-stage code generation and never call Python
per row.

Splitting follows one rule everywhere: a line is cut at every
comma, quotes are not special (a quoted comma splits too), and empty fields at the
end of a line are dropped while empty fields in the middle stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballpark import schemas

ColumnOrName = Column | str

# A decimal integer with optional surrounding spaces and nothing else.
_INTEGER_TEXT = r"^ *[0-9]+ *\z"


def as_column(c: ColumnOrName) -> Column:
    """A column given by name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c



def trim_trailing_commas(line: ColumnOrName) -> Column:
    """The line with every trailing comma removed."""
    return F.rtrim(as_column(line), F.lit(","))


def split_line(line: ColumnOrName, limit: int = -1) -> Column:
    """Split a line at every comma, dropping trailing empty fields.

    With ``limit`` > 0 at most ``limit`` elements are returned and the last one
    holds the rest of the line. Fields before it are exact, so ``limit = n + 1``
    is enough to read positions ``0 .. n-1`` of a long line without cutting all of
    it into pieces. A line of only commas gives one empty field.
    """
    return F.split(trim_trailing_commas(line), ",", limit)


def split_head(line: ColumnOrName, positions: int) -> Column:
    """The first ``positions`` fields of a line, then the rest of it as one element.

    Unlike :func:`split_line` the line is not trimmed first, which would scan all
    of a long line; fields before the rest are exact either way. Use
    :func:`reaches` to tell whether a line has a field at a position.
    """
    return F.split(as_column(line), ",", positions + 1)


def reaches(head: ColumnOrName, position: int) -> Column:
    """True when a line split by :func:`split_head` has a field at ``position``.

    That is, when :func:`split_line` would give more than ``position`` fields:
    the field there is not empty, or something other than commas follows it.
    The rest of the line is only looked at when the field is empty.
    """
    h = as_column(head)
    n = F.size(h)
    if position == 0:
        # Every line, even an empty one, has a field at position 0.
        return n > 0
    tail_has_text = (n > position + 1) & (F.length(F.translate(F.get(h, position + 1), ",", "")) > 0)
    return (n > position) & ((F.get(h, position) != F.lit("")) | tail_has_text)


def field(fields: ColumnOrName, position: int) -> Column:
    """Field at a 0-based position, null past the end of the array."""
    return F.get(as_column(fields), position)


def field_count(fields: ColumnOrName) -> Column:
    return F.size(as_column(fields))


def unquote(text: ColumnOrName) -> Column:
    """Text with every double quote removed."""
    return F.translate(as_column(text), '"', "")


def season_of(date_text: ColumnOrName) -> Column:
    """Year of a ``YYYYMMDD`` date written with or without quotes."""
    return F.substring(unquote(date_text), 1, 4)


def is_integer_text(text: ColumnOrName) -> Column:
    """True when the text is a decimal integer that fits in 32 bits.

    Leading zeros and surrounding spaces are accepted; signs, fractions and
    empty text are not. Null text gives false.
    """
    c = as_column(text)
    return F.coalesce(c.rlike(_INTEGER_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def to_int(text: ColumnOrName) -> Column:
    """Integer value of text accepted by :func:`is_integer_text`."""
    return as_column(text).try_cast("int")


def win_flag(own_score: ColumnOrName, opponent_score: ColumnOrName) -> Column:
    """1 when the own score is strictly higher, else 0; a tie is no win."""
    return F.when(as_column(own_score) > as_column(opponent_score), F.lit(1)).otherwise(F.lit(0))


def winning_percentage(wins: ColumnOrName, games: ColumnOrName) -> Column:
    """Wins divided by games as an unrounded fraction from 0 to 1."""
    return as_column(wins).cast("double") / as_column(games).cast("double")


def team_season_key(team: ColumnOrName, season: ColumnOrName, separator: str = "") -> Column:
    """Text label of a team-season, the two parts joined by ``separator``."""
    return F.concat(as_column(team), F.lit(separator), as_column(season))


def join_fields(fields: ColumnOrName) -> Column:
    """Rebuild a line from its fields, comma-separated and without quoting.

    ``array_join`` keeps every position; ``concat_ws`` would skip nulls and shift
    later fields.
    """
    return F.array_join(as_column(fields), ",")


def game_line_problem(head: ColumnOrName, with_date: bool = True) -> Column:
    """Name of the first rule a game-log line breaks, or null when none.

    ``head`` is the line split by ``split_head(line, GAME_MIN_FIELDS)``. Rules, in
    order: ``too_few_fields`` when the line does not reach the home team's home
    runs; ``bad_date`` when the date without quotes is shorter than four
    characters; ``bad_number`` when a score or home-run field is not a 32-bit
    decimal integer. ``with_date=False`` leaves the date unchecked.
    """
    f = as_column(head)
    numbers_ok = None
    for position in schemas.GAME_INT_FIELDS.values():
        ok = is_integer_text(field(f, position))
        numbers_ok = ok if numbers_ok is None else numbers_ok & ok
    problem = F.when(~reaches(f, schemas.GAME_MIN_FIELDS - 1), F.lit("too_few_fields"))
    if with_date:
        problem = problem.when(F.length(unquote(field(f, schemas.GAME_DATE))) < 4, F.lit("bad_date"))
    return problem.when(~numbers_ok, F.lit("bad_number"))


def fail_on_problem(problem: Column, value: Column, what: ColumnOrName) -> Column:
    """``value`` when ``problem`` is null; otherwise fail the job.

    Give an array of rows as ``value`` and unfold it with ``explode`` or ``inline``:
    Spark never drops a generator, so the check runs even where a query reads none
    of the columns, as a count does.
    """
    message = F.concat(F.lit("malformed line ("), problem, F.lit("): "), F.substring(as_column(what), 1, 120))
    return F.when(problem.isNull(), value).otherwise(F.raise_error(message))


def describe_schedule(columns: dict[str, ColumnOrName] | None = None) -> Column:
    """Render a schedule row as one labelled line of text.

    Each label is followed by its value, all separated by single spaces; a null
    value renders as ``null`` and an empty value as nothing.
    """
    labels = schemas.SCHEDULE_DESCRIPTION_LABELS
    columns = columns or {}
    template = " ".join(f"{label} %s" for label, _ in labels)
    values = [as_column(columns.get(name, name)) for _, name in labels]
    return F.format_string(template, *values)
