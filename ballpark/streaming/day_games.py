"""A team's day games, split continuously as schedule files arrive.

Schedule files dropped into an input folder are read as text in the order they
arrive (file modification time). A team's away day games are appended to
``<output_dir>/awayGames`` and its home day games to ``<output_dir>/homeGames``.

Each folder is written by its own streaming query with Spark's file sink, which
commits every batch to a log inside the folder and keeps its progress in a
checkpoint. A query stopped at any point resumes from the checkpoint without
losing or repeating lines, and readers of the folders only see committed files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballpark.operators import schedule
from ballpark.plans.jobs import AWAY_FOLDER, HOME_FOLDER
from ballpark.schemas import TEXT_COLUMN
from ballpark.streaming.files import MAX_FILE_AGE, apply_trigger, read_text_stream


def start_day_games_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    team: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> list[StreamingQuery]:
    """Start the two queries that append a team's away and home day-game lines.

    Lines are the schedule lines without trailing commas, as in the batch job
    :func:`ballpark.plans.jobs.day_games_to_text`; a line with fewer than ten
    fields stops the stream with an error. ``available_now`` processes every file
    present and stops; otherwise the queries keep running. Returns both queries.
    """
    lines = read_text_stream(spark, input_dir, max_files_per_trigger, max_file_age)
    games = schedule.day_game_lines(lines, team, line_col=TEXT_COLUMN)
    started = []
    for role, folder in (("away", AWAY_FOLDER), ("home", HOME_FOLDER)):
        writer = (
            games.where(F.col("role") == role)
            .select("line")
            .writeStream.format("text")
            .outputMode("append")
            .option("path", f"{output_dir}/{folder}")
            .option("checkpointLocation", f"{checkpoint_dir}/{folder}")
            .queryName(f"day_games_{role}_{team}")
        )
        started.append(apply_trigger(writer, available_now, processing_time).start())
    return started


def run_day_games_stream(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, team: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Process every schedule file present now, then stop (resuming where it left off)."""
    queries = start_day_games_stream(
        spark, input_dir, output_dir, checkpoint_dir, team, max_files_per_trigger, available_now=True
    )
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        # If one query failed, stop the other so a restart finds neither running.
        for query in queries:
            if query.isActive:
                query.stop()
