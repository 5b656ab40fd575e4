"""Statistics of two per-team-season series: home runs and winning percentage.

All measures of one result are computed in a single aggregation, so the
team-season table is read once. Every team-season weighs the same.

Choices that decide the numbers:

* Spread is the population form (divide by n): ``stddev_pop`` and ``var_pop``.
* Pearson's r is ``regr_sxy / sqrt(regr_sxx * regr_syy)`` with a safe division. It
  is null for fewer than two team-seasons or a constant series (never NaN, and no
  divide-by-zero error under ANSI mode), and skips a pair with a missing value.
* With no rows every measure is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark import schemas
from ballpark.functions import fields as fx

X = "home_runs"
Y = "winning_percentage"


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation of two columns, null when undefined."""
    x, y = fx.as_column(x), fx.as_column(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def statistics_columns(x: Column | str = X, y: Column | str = Y, names: Sequence[str] | None = None) -> list[Column]:
    """Aggregates: Pearson's r, then mean, population stddev and variance of x and y."""
    x, y = fx.as_column(x), fx.as_column(y)
    exprs = [
        pearson(x, y),
        F.avg(x),
        F.stddev_pop(x),
        F.var_pop(x),
        F.avg(y),
        F.stddev_pop(y),
        F.var_pop(y),
    ]
    names = names or schemas.STATISTICS_COLUMNS
    return [e.cast("double").alias(n) for e, n in zip(exprs, names, strict=True)]


def summary(seasons: DataFrame) -> DataFrame:
    """One row: Pearson's r and the mean, stddev and variance of both series."""
    return seasons.agg(*statistics_columns())


def correlation(seasons: DataFrame) -> DataFrame:
    """One row: Pearson's r of home runs and winning percentage."""
    return seasons.agg(pearson(X, Y).alias("pearson"))


def means(seasons: DataFrame) -> DataFrame:
    return seasons.agg(F.avg(X).alias("home_runs_mean"), F.avg(Y).alias("winning_percentage_mean"))


def stddevs(seasons: DataFrame) -> DataFrame:
    return seasons.agg(F.stddev_pop(X).alias("home_runs_stddev"), F.stddev_pop(Y).alias("winning_percentage_stddev"))


def variances(seasons: DataFrame) -> DataFrame:
    return seasons.agg(F.var_pop(X).alias("home_runs_variance"), F.var_pop(Y).alias("winning_percentage_variance"))


def summary_by(seasons: DataFrame, key: str = "season") -> DataFrame:
    """One row per value of ``key``: how many team-seasons, then the statistics."""
    return seasons.groupBy(key).agg(F.count(F.lit(1)).alias("team_seasons"), *statistics_columns())


def summary_variants(seasons: DataFrame, variants: dict[str, Column]) -> DataFrame:
    """The statistics over several subsets of team-seasons in one aggregation.

    ``variants`` maps a name to a boolean column that selects the team-seasons of
    that variant. Each measure is computed over its subset by nulling the values
    of other rows, so the table is still scanned once. One row per variant.
    """
    parts = []
    for name, selected in variants.items():
        x = F.when(selected, F.col(X))
        y = F.when(selected, F.col(Y))
        count = F.count_if(selected).alias("team_seasons")
        parts.append(F.struct(F.lit(name).alias("variant"), count, *statistics_columns(x, y)))
    wide = seasons.agg(*[p.alias(f"_v{i}") for i, p in enumerate(parts)])
    return wide.select(F.inline(F.array(*[F.col(f"_v{i}") for i in range(len(parts))])))


def trend(seasons: DataFrame) -> DataFrame:
    """Least-squares line of winning percentage on home runs: slope and intercept.

    slope = population covariance / population variance of home runs. Both are
    null when home runs are constant or there are no team-seasons.
    """
    x, y = F.col(X), F.col(Y)
    return seasons.agg(
        F.regr_slope(y, x).cast("double").alias("slope"),
        F.regr_intercept(y, x).cast("double").alias("intercept"),
    )
