"""League tables day by day, and winning streaks.

Input is a DataFrame of games with dates and scores (see
:func:`ballpark.operators.game_logs.scored_games`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark import schemas
from ballpark.functions import fields as fx
from ballpark.sources.workspace import Workspace

VISITOR, HOST = 0, 1


def team_days(games: DataFrame) -> DataFrame:
    """Games and wins of every team for a league on each date it played."""

    def side(team: str, league: str, own: str, opponent: str) -> Column:
        return F.struct(
            F.col(league).alias("league"), F.col(team).alias("team"), fx.win_flag(own, opponent).alias("win")
        )

    sides = F.array(
        side("visiting_team", "visiting_league", "visiting_score", "home_score"),
        side("home_team", "home_league", "home_score", "visiting_score"),
    )
    return (
        games.select("season", "date", F.inline(sides))
        .groupBy("season", "league", "date", "team")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("win").alias("wins"))
    )


def daily_standings(games: DataFrame) -> DataFrame:
    """Every league's table after each day on which one of its teams played.

    A team is in the table from its first game of the season on; on days without a game it
    keeps its totals. ``place`` is 1 plus the number of teams with a higher winning
    percentage. The text is read once: what is stored in between has one row per team and
    day, and no step gathers more than one team's season or one league's day.
    """
    work = Workspace(games.sparkSession, "daily-standings")
    played = work.store(team_days(games), "team-days")
    league = ["season", "league"]
    dates = played.select(*league, "date").distinct()
    debuts = played.groupBy(*league, "team").agg(F.min("date").alias("debut"))
    table = dates.join(debuts, league).where(F.col("date") >= F.col("debut")).drop("debut")
    so_far = Window.partitionBy(*league, "team").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    totals = table.join(played, [*league, "date", "team"], "left").select(
        "season", "league", "date", "team",
        F.coalesce(F.sum("games").over(so_far), F.lit(0)).alias("games"),
        F.coalesce(F.sum("wins").over(so_far), F.lit(0)).alias("wins"),
    )
    ranked = Window.partitionBy(*league, "date").orderBy(F.desc("winning_percentage"))
    totals = totals.withColumn("winning_percentage", fx.winning_percentage("wins", "games"))
    return totals.withColumn("place", F.rank().over(ranked).cast("bigint"))


def _head(line: str) -> Column:
    """The line up to and with the comma after the home score: all that decides who won.

    Lines with different heads are in the order of their heads, as no head begins another
    unless its line ends there.
    """
    fields = F.substring_index(line, ",", schemas.GAME_HOME_SCORE + 1)
    return F.left(F.col(line), F.length(fields) + 1)


def longest_streaks(games: DataFrame) -> DataFrame:
    """The longest run of wins of every team-season, with the dates of its first and last game.

    ``games`` has, besides the columns of scored games, the ``line`` and its ``digest``;
    equal lines are one game. A team's games are in order of date, game number and line; in
    a game against itself the visitor's result comes first. Of equal streaks the earliest
    counts. Without a win the streak is 0 and the dates are null.

    A day is summed up first: how its streaks begin and end, and the longest within it. A
    season is then put together from its days, so no task holds all games of a team. Lines
    are put in order by their heads, so their long texts are never shuffled.
    """
    work = Workspace(games.sparkSession, "team-streaks")

    def side(team: str, role: int, own: str, opponent: str) -> Column:
        return F.struct(F.col(team).alias("team"), F.lit(role).alias("role"), fx.win_flag(own, opponent).alias("win"))

    sides = F.array(
        side("visiting_team", VISITOR, "visiting_score", "home_score"), side("home_team", HOST, "home_score", "visiting_score")
    )
    columns = ["season", "date", "game_number", "visiting_team", "home_team", "visiting_score", "home_score", "digest"]
    played = work.store(games.select(*columns, _head("line").alias("head")).distinct(), "played")
    # Lines with the same head have the same results. Which is which matters only in games of
    # a team against itself, where the two results of a line stay together.
    apart = F.when(F.col("visiting_team") == F.col("home_team"), F.col("digest")).alias("apart")
    results = played.select("season", "date", "game_number", "head", apart, F.inline(sides))

    # After each game of a day: wins and other games so far, and the wins before the last of those
    # other games. A day's last game has its sums, so no grouping has to hold all days at once.
    day = ["team", "season", "date"]
    in_order = Window.partitionBy(*day).orderBy("game_number", "head", "apart", "role")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    results = results.select(
        "*", F.sum("win").over(so_far).alias("wins"), F.sum(1 - F.col("win")).over(so_far).alias("stops"), F.lead("win").over(in_order).alias("next")
    )
    results = results.withColumn("past", F.max(F.when(F.col("win") == 0, F.col("wins"))).over(so_far))
    streak = F.col("wins") - F.coalesce("past", F.lit(0))
    results = results.select("*", F.min("past").over(so_far).alias("until_stop"), F.max(streak).over(so_far).alias("longest"))
    days = results.where("next IS NULL").select(
        *day, "stops", F.coalesce("until_stop", "wins").alias("first"), "longest", streak.alias("last")
    )

    # A run is the wins between two games that were not won; it is told by how many came before.
    earlier = Window.partitionBy("team", "season").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("run", F.coalesce(F.sum("stops").over(earlier), F.lit(0)))

    # What a day adds to the run it began with, to the run it ended with, and its own longest.
    def part(run: Column, within: Column, wins: Column) -> Column:
        return F.struct(run.cast("bigint").alias("run"), within.cast("string").alias("within"), wins.alias("wins"))

    none = F.lit(None)
    parts = F.array(
        part(F.col("run"), none, F.col("first")),
        part(F.col("run") + F.col("stops"), none, F.when(F.col("stops") > 0, F.col("last")).otherwise(0)),
        part(none, F.col("date"), F.col("longest")),
    )
    date = F.when(F.col("wins") > 0, F.col("date"))
    streaks = (
        days.select(*day, F.inline(parts))
        .groupBy("team", "season", "run", "within")
        .agg(F.sum("wins").alias("wins"), F.min(date).alias("first_date"), F.max(date).alias("last_date"))
    )
    best = F.min(F.struct((-F.col("wins")).alias("wins"), "first_date", "last_date")).alias("best")
    return streaks.groupBy("team", "season").agg(best).select(
        "team", "season", (-F.col("best.wins")).alias("longest_streak"), "best.first_date", "best.last_date"
    )
