"""Compare the schedule with the game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark import schemas
from ballpark.operators import game_logs

_KEY = ["date", "visiting_team", "home_team"]


def schedule_against_results(schedule: DataFrame, lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Scheduled and played games of every date and pair of teams found in either input.

    A postponed game is expected on its makeup date. Schedule rows that agree in all twelve
    schedule columns count once, and so do equal log lines. A null team is a value of its
    own. A log line that ends before the home team fails the job. Both sides are counted in
    one aggregation instead of two and an outer join.
    """
    makeup = F.when(F.col("makeup_date") != "", F.col("makeup_date"))
    scheduled = schedule.select(*schemas.SCHEDULE_STORE_COLUMNS).distinct().select(
        F.coalesce(makeup, "game_date").alias("date"), "visiting_team", "home_team",
        F.lit(1).alias("scheduled"), F.lit(0).alias("played"),
    )
    played = game_logs.named_games(lines, line_col).distinct().select(*_KEY, F.lit(0).alias("scheduled"), F.lit(1).alias("played"))
    return scheduled.unionByName(played).groupBy(*_KEY).agg(
        F.sum("scheduled").alias("scheduled"), F.sum("played").alias("played")
    )
