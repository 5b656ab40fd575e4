"""Rate teams by whom they beat (the Bradley-Terry model).

A team of strength a beats one of strength b with probability a / (a + b). Besides its games
every team has one win and one loss against an opponent of strength 1, which gives a season
one solution even where teams never met or never lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.functions import fields as fx

#: How far a strength may be from the solution, as a part of it.
TOLERANCE = 2e-4
#: Improvements in a row before the next guess is read off from all of them.
STEPS = 6


def pair_results(games: DataFrame) -> DataFrame:
    """How often each team won and lost against each opponent in a season; ties are left out."""

    def side(team: str, opponent: str, own: str, other: str) -> Column:
        return F.struct(
            F.col(team).alias("team"), F.col(opponent).alias("opponent"),
            fx.win_flag(own, other).alias("win"), fx.win_flag(other, own).alias("loss"),
        )

    sides = F.array(
        side("visiting_team", "home_team", "visiting_score", "home_score"),
        side("home_team", "visiting_team", "home_score", "visiting_score"),
    )
    decided = games.where(F.col("visiting_score") != F.col("home_score"))
    return decided.select("season", F.inline(sides)).groupBy("season", "team", "opponent").agg(
        F.sum("win").alias("wins"), F.sum("loss").alias("losses")
    )


def fit_strengths(own: np.ndarray, opponent: np.ndarray, wins: np.ndarray, losses: np.ndarray, teams: int,
                  tolerance: float = TOLERANCE) -> np.ndarray:
    """The strengths of a season's teams, numbered from 0, from its pairs of opponents.

    They are improved until each is proven to be within ``tolerance`` of the solution: no
    strength is further off than the largest error of a team's equation, over the weight of
    its two games against strength 1.
    """
    x = np.zeros(teams)
    while True:
        rounds = [x]
        for _ in range(STEPS):
            a = np.exp(rounds[-1])
            both = a[own] + a[opponent]
            gained = np.bincount(own, wins * a[opponent] / both, teams)
            lost = np.bincount(own, losses / both, teams)
            error = np.abs(gained - a * lost + (1 - a) / (1 + a)) * (1 + a) ** 2 / (2 * a)
            if error.max() <= tolerance:
                return a
            rounds.append(np.log((gained + 1 / (a + 1)) / (lost + 1 / (a + 1))))
        # Go on from the mixture of rounds under which their changes nearly cancel out.
        changes = np.diff(rounds, axis=0)
        products = changes @ changes.T
        products += np.eye(STEPS) * (np.trace(products) * 1e-12 + 1e-300)
        weights = np.linalg.solve(products, np.ones(STEPS))
        x = weights / weights.sum() @ np.array(rounds[1:])


def _fit_season(pairs: pd.DataFrame) -> pd.DataFrame:
    own, names = pd.factorize(pairs["team"])
    opponent = pd.Index(names).get_indexer(pairs["opponent"])
    wins, losses = pairs["wins"].to_numpy(), pairs["losses"].to_numpy()
    totals = np.bincount(own, wins, len(names)), np.bincount(own, wins + losses, len(names))
    return pd.DataFrame({
        "season": pairs["season"].iloc[0], "team": names, "games": totals[1].astype(int), "wins": totals[0].astype(int),
        "strength": fit_strengths(own, opponent, wins, losses, len(names)),
    })


def team_ratings(games: DataFrame) -> DataFrame:
    """Each season's teams with ``games`` won or lost, ``wins`` and ``strength``.

    ``games`` are scored games. They are summed up to one row per season and pair of opponents
    before the shuffle; only these rows of a season meet in one task, 900 for a season of 30
    teams, however many games were played.
    """
    return pair_results(games).groupBy("season").applyInPandas(
        _fit_season, "season string, team string, games bigint, wins bigint, strength double"
    )
