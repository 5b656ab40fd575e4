"""A table of games that follows corrections, fed by game-log files as they arrive.

A game is told by its date, number and teams. Its lines are versions of it, and the newest
counts: by when its file was received, then by file, line number and text. The newest
version and the texts seen so far are the state of a streaming aggregation, kept per game in
the query's checkpoint, so the order of arrival does not matter and a late older line
replaces nothing.

After each batch the games it touched are published as one version of the table. A batch
that is run again after a failure publishes the same rows, and readers take the newest row
of each game, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballpark import schemas
from ballpark.functions import fields as fx
from ballpark.operators import game_logs
from ballpark.sources.versions import read_changes, write_version
from ballpark.streaming.files import MAX_FILE_AGE, apply_trigger

KEY = ["game_date", "game_number", "visiting_team", "home_team"]
LINE_SCHEMA = "source_file string, line_number long, line string, received_at timestamp"
_ORDER = ["received_at", "source_file", "line_number", "line"]


def newest_versions(lines: DataFrame) -> DataFrame:
    """Each game's newest scores and home runs, and its number of different lines.

    Works on a table and on a stream. A line with too few fields or a bad number fails the job.
    """
    parsed = game_logs.parse_games(
        lines.select(*_ORDER, game_logs.line_digest().alias("digest"), fx.split_head("line", 2).alias("_head")),
        keep=[*_ORDER, "digest", "_head"],
    )
    games = parsed.select(
        fx.unquote(fx.field("_head", schemas.GAME_DATE)).alias("game_date"),
        fx.unquote(fx.field("_head", schemas.GAME_NUMBER)).alias("game_number"),
        "visiting_team", "home_team", "digest", F.struct(*_ORDER, *schemas.GAME_INT_FIELDS).alias("version"),
    )
    newest = games.groupBy(*KEY).agg(F.max("version").alias("newest"), F.collect_set("digest").alias("seen"))
    return newest.select(
        *KEY, *(F.col("newest")[c].alias(c) for c in schemas.GAME_INT_FIELDS), F.size("seen").cast("bigint").alias("versions")
    )


def start_games_stream(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> StreamingQuery:
    """Start the query that keeps the table of games under ``table_path`` up to date.

    ``input_dir`` receives Parquet files of delivered lines: ``source_file``,
    ``line_number``, ``line`` and ``received_at``. Read the table with :func:`read_games`.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", max_file_age)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        newest_versions(reader.parquet(input_dir))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: write_version(batch, table_path, batch_id))
    )
    return apply_trigger(writer, available_now, processing_time).start()


def run_games_stream(
    spark: SparkSession, input_dir: str, table_path: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Process every file present now, then stop (resuming where it left off)."""
    start_games_stream(
        spark, input_dir, table_path, checkpoint_dir, max_files_per_trigger, available_now=True
    ).awaitTermination()


def read_games(spark: SparkSession, table_path: str) -> DataFrame:
    """The table of games as of the last finished batch."""
    return read_changes(spark, table_path, KEY)
