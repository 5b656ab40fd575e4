"""Season batting figures of every team, and how they go with each other and with winning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark import schemas
from ballpark.functions import fields as fx
from ballpark.operators import game_logs
from ballpark.operators.statistics import pearson

#: What a team-season is measured by, in the order in which pairs are named.
MEASURES = [*schemas.BATTING_MEASURES, "winning_percentage"]
_LAST = schemas.GAME_HOME_BATTING + len(schemas.BATTING_MEASURES)


def _figure(position: int) -> Column:
    """A batting figure; past the home team's home runs it may be missing, which counts 0."""
    value = fx.field("_fields", position)
    number = F.when(fx.is_integer_text(value), fx.to_int(value))
    if position >= schemas.GAME_MIN_FIELDS:
        number = F.when(F.coalesce(value, F.lit("")) == "", F.lit(0)).otherwise(number)
    message = F.concat(F.lit(f"malformed line (bad_number at position {position}): "), F.coalesce(value, F.lit("nothing")))
    return F.coalesce(number, F.raise_error(message).cast("int"))


def season_batting(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every team-season's sums of the batting measures, and its winning percentage.

    A line with a score or batting figure that is no integer fails the job.
    """

    def side(team: str, own: str, opponent: str, figures: str) -> Column:
        return F.struct(F.col(team).alias("team"), fx.win_flag(own, opponent).alias("win"), F.col(figures).alias("figures"))

    figures = [
        F.array(*(_figure(start + i) for i in range(len(schemas.BATTING_MEASURES)))).alias(name)
        for name, start in (("visiting", schemas.GAME_VISITING_BATTING), ("home", schemas.GAME_HOME_BATTING))
    ]
    games = game_logs.scored_games(lines, line_col, positions=_LAST, extra=figures)
    sides = F.array(
        side("visiting_team", "visiting_score", "home_score", "visiting"), side("home_team", "home_score", "visiting_score", "home")
    )
    sums = [F.sum(F.col("figures")[i]).alias(name) for i, name in enumerate(schemas.BATTING_MEASURES)]
    totals = games.select("season", F.inline(sides)).groupBy("team", "season").agg(
        *sums, fx.winning_percentage(F.sum("win"), F.count(F.lit(1))).alias("winning_percentage")
    )
    return totals


def measure_correlations(seasons: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Pearson's r of every two ``measures`` over the rows of ``seasons``; NaN for a constant one.

    Every row gives one small row per pair, which is summed up inside its task.
    """
    last = len(measures) - 1
    values = seasons.select(F.array(*(F.col(m).cast("double") for m in measures)).alias("values"))
    pairs = values.select("values", F.explode(F.sequence(F.lit(0), F.lit(last - 1))).alias("a"))
    pairs = pairs.select("values", "a", F.explode(F.sequence(F.col("a") + 1, F.lit(last))).alias("b"))
    r = pairs.groupBy("a", "b").agg(pearson(F.col("values")[F.col("a")], F.col("values")[F.col("b")]).alias("r"))
    names = F.array(*(F.lit(m) for m in measures))
    return r.select(
        names[F.col("a")].alias("measure_a"), names[F.col("b")].alias("measure_b"),
        F.coalesce("r", F.lit(float("nan"))).alias("pearson"),
    )
