"""Team views of games and team-season totals.

Input is a DataFrame of typed games (see :func:`ballpark.operators.game_logs.parse_games`).
A game involves two teams, so most views restate it once from each side. That is
done with one ``inline`` generator over a single scan, not with a union of two
scans, and every total is a ``groupBy`` that Spark pre-aggregates inside each task
before the shuffle: a team that plays a large share of all games adds one row per
task to the shuffle, not one row per game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.functions import fields as fx

AWAY = "away"
HOME = "home"
KEY = ["team", "season"]


def _side(role: str, team: str, own: str, opponent: str, home_runs: str) -> Column:
    return F.struct(
        F.col(team).alias("team"),
        F.col("season"),
        F.lit(role).alias("role"),
        F.col(own).cast("double").alias("own_score"),
        F.col(opponent).cast("double").alias("opponent_score"),
        F.col(home_runs).alias("home_runs"),
    )


def team_perspective(games: DataFrame) -> DataFrame:
    """Two rows per game, one per team: role, own score, opponent's score, home runs.

    The visitor's row takes the visiting score, the home score and the visitor's
    home runs; the host's row takes them the other way round. Scores are doubles.
    """
    away = _side(AWAY, "visiting_team", "visiting_score", "home_score", "visiting_home_runs")
    home = _side(HOME, "home_team", "home_score", "visiting_score", "home_home_runs")
    return games.select(F.inline(F.array(away, home))).select(
        "team", "season", "role", "own_score", "opponent_score", "home_runs"
    )


def team_games_union(games: DataFrame) -> DataFrame:
    """Every team's away games stacked on its home games, duplicates kept.

    Exactly twice the input rows. The two parts come from one pass over the input.
    """
    return team_perspective(games).select("team", "season", "own_score", "opponent_score", "home_runs")


def team_results(games: DataFrame) -> DataFrame:
    """One result per team and game: home runs and a 0/1 win flag."""
    away = F.struct(
        F.col("visiting_team").alias("team"),
        F.col("season"),
        F.col("visiting_home_runs").alias("home_runs"),
        fx.win_flag("visiting_score", "home_score").alias("win"),
        F.lit(AWAY).alias("role"),
    )
    home = F.struct(
        F.col("home_team").alias("team"),
        F.col("season"),
        F.col("home_home_runs").alias("home_runs"),
        fx.win_flag("home_score", "visiting_score").alias("win"),
        F.lit(HOME).alias("role"),
    )
    return games.select(F.inline(F.array(away, home)))


def team_season_keys(games: DataFrame) -> DataFrame:
    """Text labels of each team result: ``team,season`` and ``teamseason``."""
    return team_results(games).select(
        "team",
        "season",
        fx.team_season_key("team", "season", ",").alias("key_join"),
        fx.team_season_key("team", "season").alias("key_unpivot"),
    )


def side_totals(games: DataFrame, role: str) -> DataFrame:
    """Games, wins and home runs of each team-season in one role only.

    ``role`` is ``"away"`` (grouped by visiting team) or ``"home"`` (grouped by
    home team). Ties count as games, not wins.
    """
    if role == AWAY:
        team, own, opponent, home_runs = "visiting_team", "visiting_score", "home_score", "visiting_home_runs"
    elif role == HOME:
        team, own, opponent, home_runs = "home_team", "home_score", "visiting_score", "home_home_runs"
    else:
        raise ValueError(f"role must be {AWAY!r} or {HOME!r}, not {role!r}")
    return games.groupBy(F.col(team).alias("team"), "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(fx.win_flag(own, opponent)).cast("bigint").alias("wins"),
        F.sum(home_runs).cast("bigint").alias("home_runs"),
    )


def role_totals(games: DataFrame) -> DataFrame:
    """Away and home subtotals of every team-season, side by side.

    One row per team-season that played in either role; the subtotals of a role it
    did not play are 0. This is the pairing of away totals with home totals done
    in one aggregation: one shuffle instead of two aggregations and a join. Each
    game gives one row per team whose other role's counters are 0, so the
    aggregation is plain sums.
    """
    zero = F.lit(0)

    def side(team: str, own: str, opponent: str, home_runs: str, away: bool) -> Column:
        counters = [F.lit(1), fx.win_flag(own, opponent), F.col(home_runs)]
        away_part = counters if away else [zero, zero, zero]
        home_part = [zero, zero, zero] if away else counters
        names = ["away_games", "away_wins", "away_home_runs", "home_games", "home_wins", "home_home_runs"]
        values = [*away_part, *home_part]
        return F.struct(
            F.col(team).alias("team"),
            F.col("season"),
            *[v.alias(n) for v, n in zip(values, names, strict=True)],
        )

    rows = games.select(
        F.inline(
            F.array(
                side("visiting_team", "visiting_score", "home_score", "visiting_home_runs", away=True),
                side("home_team", "home_score", "visiting_score", "home_home_runs", away=False),
            )
        )
    )
    counters = ["away_games", "away_wins", "away_home_runs", "home_games", "home_wins", "home_home_runs"]
    return rows.groupBy(*KEY).agg(*[F.sum(c).cast("bigint").alias(c) for c in counters])


def has_both_sides() -> Column:
    return (F.col("away_games") > 0) & (F.col("home_games") > 0)


def away_home_pairs(games: DataFrame) -> DataFrame:
    """Away subtotals paired one to one with home subtotals of the same team-season.

    Team-seasons seen in one role only are absent, as in an inner join of
    :func:`side_totals` for both roles.
    """
    return role_totals(games).where(has_both_sides())


def join_side_totals(away: DataFrame, home: DataFrame) -> DataFrame:
    """Inner join of separately computed away and home totals on team and season.

    For callers that already hold both totals tables; from games,
    :func:`away_home_pairs` gives the same rows with one shuffle.
    """
    a = away.select(*KEY, *[F.col(c).alias(f"away_{c}") for c in ("games", "wins", "home_runs")])
    h = home.select(*KEY, *[F.col(c).alias(f"home_{c}") for c in ("games", "wins", "home_runs")])
    return a.join(h, KEY, "inner")


def _season_columns(home_runs: Column, games: Column, wins: Column) -> list[Column]:
    return [
        home_runs.cast("double").alias("home_runs"),
        games.cast("double").alias("games"),
        wins.cast("double").alias("wins"),
        fx.winning_percentage(wins, games).alias("winning_percentage"),
    ]


def pairs_to_seasons(pairs: DataFrame, *extra: Column) -> DataFrame:
    """Team-season totals over both roles from away and home subtotals.

    ``extra`` columns computed from the subtotals are appended.
    """
    return pairs.select(
        *KEY,
        *_season_columns(
            F.col("away_home_runs") + F.col("home_home_runs"),
            F.col("away_games") + F.col("home_games"),
            F.col("away_wins") + F.col("home_wins"),
        ),
        *extra,
    )


def team_seasons(games: DataFrame) -> DataFrame:
    """Home runs, games, wins and winning percentage of every team-season, as doubles."""
    totals = team_results(games).groupBy(*KEY).agg(
        F.sum("home_runs").alias("_home_runs"),
        F.count(F.lit(1)).alias("_games"),
        F.sum("win").alias("_wins"),
    )
    return totals.select(*KEY, *_season_columns(F.col("_home_runs"), F.col("_games"), F.col("_wins")))


def team_seasons_both_sides(games: DataFrame) -> DataFrame:
    """Team-season totals only for team-seasons that played both away and at home.

    Each row equals the :func:`team_seasons` row of the same key; the opponents of
    a dropped team-season keep those games.
    """
    return pairs_to_seasons(away_home_pairs(games))


def one_sided_team_seasons(games: DataFrame) -> DataFrame:
    """Team-seasons that only visited (``away_only``) or only hosted (``home_only``)."""
    totals = role_totals(games).where((F.col("away_games") == 0) | (F.col("home_games") == 0))
    away_only = F.col("home_games") == 0
    return totals.select(
        *KEY,
        F.when(away_only, F.lit("away_only")).otherwise(F.lit("home_only")).alias("side"),
        F.when(away_only, F.col("away_games")).otherwise(F.col("home_games")).alias("games"),
    )


def season_measures(seasons: DataFrame) -> DataFrame:
    """The two series the statistics use: home runs and winning percentage."""
    return seasons.select(*KEY, "home_runs", "winning_percentage")
