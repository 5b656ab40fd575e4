"""How sure a correlation is: a bootstrap interval from one pass over the rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Resamples drawn; the ends of a 95% interval then vary by about 1.5% of its width.
RESAMPLES = 2_000
#: Rows are summed up in at most this many groups before resampling. Up to some thousand
#: rows nearly all have a group of their own; beyond, resampling random groups of rows in
#: place of rows gives the same spread.
GROUPS = 1 << 16
_SUMS = ("n", "x", "y", "xx", "yy", "xy")


def _pearson(sums: np.ndarray) -> np.ndarray:
    """Pearson's r from the six sums; NaN where a series is constant."""
    n, x, y, xx, yy, xy = sums
    sxx, syy, sxy = xx - x * x / n, yy - y * y / n, xy - x * y / n
    varied = (sxx > 1e-12 * np.maximum(xx, 1e-300)) & (syy > 1e-12 * np.maximum(yy, 1e-300))
    return np.where(varied, sxy / np.sqrt(np.where(varied, sxx * syy, 1)), np.nan)


def _interval(resamples: int, confidence: float):
    tails = [50 * (1 - confidence), 50 * (1 + confidence)]

    def interval(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for groups in frames:
            ends = []
            for own in groups:
                sums = np.array([[row[c] for c in _SUMS] for row in own], float).reshape(-1, len(_SUMS))
                random, drawn = np.random.default_rng(17), []
                for _ in range(resamples if len(sums) > 1 else 0):
                    times = np.bincount(random.integers(0, len(sums), len(sums)), minlength=len(sums))
                    drawn.append(times @ sums)
                r = _pearson(np.array(drawn).T) if drawn else np.array([np.nan])
                r = np.clip(r[~np.isnan(r)], -1, 1)
                whole = np.clip(_pearson(sums.sum(axis=0)), -1, 1) if len(sums) else np.nan
                ends.append((whole, *(np.percentile(r, tails) if len(r) else (np.nan, np.nan))))
            yield pd.DataFrame(ends, columns=["pearson", "lower", "upper"])

    return interval


def correlation_interval(
    rows: DataFrame, x: str, y: str, key: list[str], resamples: int = RESAMPLES, confidence: float = 0.95
) -> DataFrame:
    """One row: Pearson's r of ``x`` and ``y``, and the ``lower`` and ``upper`` end of its interval.

    Each resample draws as many rows as there are, with replacement; those in which a series
    is constant are left out. ``key`` names the columns that tell rows apart, so the same
    rows in any order give the same result. All values are NaN for fewer than two rows or a
    constant series.
    """
    values = rows.select(F.pmod(F.xxhash64(*key), F.lit(GROUPS)).alias("group"), F.col(x).alias("x"), F.col(y).alias("y"))
    sums = values.groupBy("group").agg(
        F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"),
        F.sum(F.col("x") ** 2).alias("xx"), F.sum(F.col("y") ** 2).alias("yy"), F.sum(F.col("x") * F.col("y")).alias("xy"),
        *(f(c).alias(f"{name}_{c}") for c in ("x", "y") for name, f in (("least", F.min), ("most", F.max))),
    )
    groups = F.sort_array(F.collect_list(F.struct("group", *_SUMS))).alias("groups")
    varied = (F.min("least_x") < F.max("most_x")) & (F.min("least_y") < F.max("most_y"))
    one = sums.agg(groups, F.coalesce(varied, F.lit(False)).alias("varied"))
    ends = F.pandas_udf(_interval(resamples, confidence), "pearson double, lower double, upper double")
    one = one.select("varied", ends("groups").alias("found"))
    return one.select(
        *(F.when(F.col("varied"), F.col("found")[name]).otherwise(F.lit(float("nan"))).alias(name) for name in ("pearson", "lower", "upper"))
    )
