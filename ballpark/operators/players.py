"""Who started for each team in each season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark import schemas
from ballpark.functions import fields as fx
from ballpark.operators import game_logs

_LAST = schemas.GAME_HOME_LINEUP + 3 * schemas.LINEUP_PLAYERS


def _lineup(start: int) -> Column:
    """The players of a line-up from the field at ``start`` on; an absent or empty value is null."""

    def text(place: Column) -> Column:
        value = fx.unquote(F.get("_fields", place))
        return F.when(value != "", value)

    return F.transform(
        F.sequence(F.lit(start), F.lit(start + 3 * (schemas.LINEUP_PLAYERS - 1)), F.lit(3)),
        lambda place: F.struct(text(place).alias("player_id"), text(place + 1).alias("name"), text(place + 2).alias("position")),
    )


def player_seasons(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per season, team and player: games started, wins in them, name and position.

    A line-up that lists a player twice is one game. Name and position are the ones listed
    most often, of equals the first by code point. A line may end before its line-ups.
    """

    def side(team: str, own: str, opponent: str, lineup: str) -> Column:
        return F.struct(F.col(team).alias("team"), fx.win_flag(own, opponent).alias("win"), F.col(lineup).alias("lineup"))

    lineups = [_lineup(schemas.GAME_VISITING_LINEUP).alias("visiting"), _lineup(schemas.GAME_HOME_LINEUP).alias("home")]
    games = game_logs.scored_games(lines, line_col, positions=_LAST, extra=lineups)
    sides = F.array(
        side("visiting_team", "visiting_score", "home_score", "visiting"), side("home_team", "home_score", "visiting_score", "home")
    )
    sides = games.select("season", F.inline(sides)).select("*", F.col("lineup.player_id").alias("ids"))
    listed = sides.select("season", "team", "win", "ids", F.posexplode("lineup").alias("place", "player")).select(
        "season", "team", "win", "player.*",
        # Only a player's first listing in a line-up counts as a game.
        (F.array_position("ids", F.col("player.player_id")) == F.col("place") + 1).cast("int").alias("first"),
    )
    totals = listed.where("player_id IS NOT NULL").groupBy("season", "team", "player_id").agg(
        F.mode("name", True).alias("name"),
        F.mode("position", True).alias("position"),
        F.sum("first").alias("games"),
        F.sum(F.col("first") * F.col("win")).alias("wins"),
    )
    return totals.withColumn("winning_percentage", fx.winning_percentage("wins", "games"))
