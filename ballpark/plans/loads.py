"""Load delivered lines into clean tables, each game once, with unusable lines set aside.

A load never fails on a bad line: it goes to a quarantine table with where it stood and the
first rule it breaks. Deliveries can be loaded one after the other into the same table, and
a file that is loaded again changes nothing but the number of copies. The delivered text is
read once; what is stored of a good line is its short typed row.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark import schemas
from ballpark.functions import fields as fx
from ballpark.operators.game_logs import line_digest
from ballpark.sources import versions
from ballpark.sources.workspace import Workspace

GAME_COLUMNS = ["season", "game_date", "game_number", "visiting_team", "home_team", *schemas.GAME_INT_FIELDS]
_TRACE = ["source_file", "line_number", "line"]
#: A field with the comma before it; commas between double quotes belong to the field.
_QUOTED_FIELD = r""",((?:[^,"]++|"[^"]*+")*+)"""


def _load(rows: DataFrame, identity: Sequence[str], root: str) -> None:
    """Add ``rows`` (trace columns, ``problem``, ``identity``) to the tables under ``root``.

    Good rows that agree in ``identity``, nulls being equal, are one game. The new version of
    the table counts when its record is written, and its quarantined rows with it, so a load
    that stops half-way leaves both tables as they were.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    work = Workspace(spark, "load")
    bad = F.col("problem").isNotNull()
    sorted_out = work.store(
        rows.select("source_file", "line_number", F.when(bad, F.col("line")).alias("line"), "problem",
                    *(F.when(~bad, F.col(c)).alias(c) for c in identity)),
        "lines",
    )
    sorted_out.where(bad).select(*_TRACE, "problem").write.parquet(f"{root}/quarantine/run={run}")
    games = sorted_out.where(~bad).groupBy(*identity).agg(F.count(F.lit(1)).alias("copies"))
    finished, number = versions.finished_versions(spark, root), 0
    if finished is not None:
        number = finished.agg(F.max("batch_id")).first()[0] + 1
        before = versions.read_latest(spark, root).select(*identity, "copies")
        games = before.unionByName(games).groupBy(*identity).agg(F.sum("copies").alias("copies"))
    versions.write_version(games, root, number, run)
    work.drop(sorted_out)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every unusable line loaded so far: file, line number, text and the rule it breaks."""
    rows = spark.read.schema("source_file string, line_number long, line string, problem string, run string")
    finished = versions.finished_versions(spark, root)
    return rows.parquet(f"{root}/quarantine").join(finished, "run", "left_semi").select(*_TRACE, "problem")


def _game_fields() -> dict[str, Column]:
    names = {"game_date": schemas.GAME_DATE, **{k: v for k, v in schemas.GAME_TEXT_FIELDS.items() if k != "date"}}
    text = {name: fx.unquote(fx.field("_fields", position)) for name, position in names.items()}
    numbers = {name: fx.to_int(fx.field("_fields", position)) for name, position in schemas.GAME_INT_FIELDS.items()}
    return text | numbers | {"season": fx.season_of(fx.field("_fields", schemas.GAME_DATE))}


def load_games(lines: DataFrame, root: str) -> DataFrame:
    """Add delivered game-log lines to the games table under ``root`` and return the table.

    Lines with exactly the same text are one game, whatever their file. ``copies`` counts the
    rows a game was delivered in. Rules for bad lines: see
    :func:`ballpark.functions.fields.game_line_problem`.
    """
    text = F.coalesce("line", F.lit(""))
    split = lines.select(*_TRACE, fx.split_head(text, schemas.GAME_MIN_FIELDS).alias("_fields"))
    checked = split.withColumn("problem", fx.game_line_problem("_fields"))
    fields = _game_fields()
    rows = checked.select(*_TRACE, "problem", line_digest().alias("digest"), *(fields[c].alias(c) for c in GAME_COLUMNS))
    _load(rows, ["digest", *GAME_COLUMNS], root)
    return read_games(lines.sparkSession, root)


def read_games(spark: SparkSession, root: str) -> DataFrame:
    """The games loaded so far, one row each, with the number of copies."""
    return versions.read_latest(spark, root).select(*GAME_COLUMNS, "copies")


def load_schedule(lines: DataFrame, root: str) -> DataFrame:
    """Add delivered schedule lines to the schedule table under ``root`` and return the table.

    Here quotes count: a comma between double quotes belongs to its field. Lines that agree in
    all twelve values are one game, quoted or not; an empty value is null. Bad lines, by the
    first rule they break: ``open_quote`` (an odd number of double quotes), ``field_count``
    (fewer than ten or more than twelve fields), ``bad_date`` (not eight digits).
    """
    text = F.coalesce("line", F.lit(""))
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_QUOTED_FIELD), F.lit(1))
    quotes = F.length(text) - F.length(fx.unquote(text))
    split = lines.select(*_TRACE, fields.alias("_fields"), quotes.alias("_quotes"))
    values = {name: fx.unquote(fx.field("_fields", i)) for i, name in enumerate(schemas.SCHEDULE_TEXT_COLUMNS)}
    count = fx.field_count("_fields")
    problem = (
        F.when(F.col("_quotes") % 2 == 1, F.lit("open_quote"))
        .when((count < schemas.SCHEDULE_MIN_FIELDS) | (count > len(values)), F.lit("field_count"))
        .when(~values["game_date"].rlike(r"^[0-9]{8}\z"), F.lit("bad_date"))
    )
    columns = schemas.SCHEDULE_STORE_COLUMNS
    rows = split.select(*_TRACE, problem.alias("problem"), *(F.when(values[c] != "", values[c]).alias(c) for c in columns))
    _load(rows, columns, root)
    return read_schedule(lines.sparkSession, root)


def read_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled games loaded so far, one row each, with the number of copies."""
    return versions.read_latest(spark, root).select(*schemas.SCHEDULE_STORE_COLUMNS, "copies")
