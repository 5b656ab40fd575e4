"""Team-season totals and the home-run statistics, kept current as game logs arrive.

Game-log files dropped into an input folder are read as text in arrival order
(late files included) and parsed as in the batch jobs; a malformed line stops the
stream with an error. A streaming aggregation keeps every team-season's home
runs, games and wins as state in the query's checkpoint. The state holds one row
per team-season, so it grows with the number of teams and seasons, not with the
number of games, and no watermark is needed to bound it.

After each batch the complete totals table, and the statistics row computed from
it, are published as a new version: a folder ``versions/batch_id=<n>/run=<id>`` under
the output path, written once and never overwritten, so nothing a reader or another
job put there is removed. A record under ``records`` then names the finished version,
and :func:`read_latest` returns the newest one that has a record. Each
version depends only on the state after its batch, so a batch that is run again
after a failure publishes the same rows: a restart neither loses nor double
counts games. Older versions stay until the storage's own retention removes them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ballpark.operators import game_logs, seasons, statistics
from ballpark.schemas import TEXT_COLUMN
from ballpark.sources.versions import read_latest, write_version
from ballpark.streaming.files import MAX_FILE_AGE, apply_trigger, read_text_stream


def team_season_totals(lines: DataFrame, line_col: str = TEXT_COLUMN) -> DataFrame:
    """Team-season totals over a stream (or table) of game-log lines."""
    return seasons.team_seasons(game_logs.parse_games(lines, line_col))


def _publisher(totals_path: str | None, stats_path: str | None):
    both = totals_path is not None and stats_path is not None

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Kept for the second write only when both outputs are published.
        if both:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if totals_path is not None:
                write_version(batch, totals_path, batch_id)
            if stats_path is not None:
                write_version(statistics.summary(batch), stats_path, batch_id)
        finally:
            if both:
                batch.unpersist()

    return publish


def start_team_seasons_stream(
    spark: SparkSession,
    input_dir: str,
    checkpoint_dir: str,
    totals_path: str | None = None,
    stats_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    max_file_age: str = MAX_FILE_AGE,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the query that keeps team-season totals and, optionally, the statistics.

    ``totals_path`` receives the team-season table (team, season, home_runs,
    games, wins, winning_percentage) and ``stats_path`` the one-row statistics
    table, both as Parquet, a new version after every batch (see
    :func:`read_latest`).
    """
    if totals_path is None and stats_path is None:
        raise ValueError("give totals_path, stats_path or both")
    totals = team_season_totals(read_text_stream(spark, input_dir, max_files_per_trigger, max_file_age))
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publisher(totals_path, stats_path))
    )
    if query_name is not None:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, available_now, processing_time).start()


def run_team_seasons_stream(spark: SparkSession, input_dir: str, checkpoint_dir: str, totals_path: str | None = None,
                            stats_path: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every game-log file present now, then stop (resuming where it left off)."""
    query = start_team_seasons_stream(
        spark, input_dir, checkpoint_dir, totals_path, stats_path, max_files_per_trigger, available_now=True
    )
    query.awaitTermination()
