from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from ballpark import schemas
from ballpark.sources import paths, tables, text
from tests.conftest import lines_frame


def test_text_round_trip_keeps_lines_exactly(spark, scratch):
    # Made-up lines with quotes, spaces, commas and an empty line.
    lines = ['"a","b",,', "  spaced  ", "", "x,y", "x,y"]
    folder = f"{scratch}/lines"
    text.write_text(lines_frame(spark, lines), folder)
    back = sorted(r.value for r in text.read_text(spark, folder).collect())
    assert back == sorted(lines)


def test_text_sink_refuses_an_existing_folder_and_leaves_it(spark, scratch):
    folder = f"{scratch}/lines"
    text.write_text(lines_frame(spark, ["first"]), folder)
    before = sorted(os.listdir(folder))
    with pytest.raises(PySparkException):
        text.write_text(lines_frame(spark, ["second"]), folder)
    assert sorted(os.listdir(folder)) == before
    assert [r.value for r in text.read_text(spark, folder).collect()] == ["first"]


def test_read_text_reads_nested_folders_without_extra_columns(spark, scratch):
    for name in ("a=1", "b=2"):
        os.makedirs(f"{scratch}/in/{name}")
        with open(f"{scratch}/in/{name}/part.txt", "w") as handle:
            handle.write(f"{name}\n")
    frame = text.read_text(spark, f"{scratch}/in")
    assert frame.columns == ["value"]
    assert sorted(r.value for r in frame.collect()) == ["a=1", "b=2"]


def test_path_exists(spark, scratch):
    assert paths.path_exists(spark, scratch)
    assert not paths.path_exists(spark, f"{scratch}/missing")


def test_shared_dir_comes_from_the_session(spark):
    folder = paths.shared_dir(spark)
    assert folder
    assert paths.new_output_dir(spark, "x") != paths.new_output_dir(spark, "x")


def test_read_schedule_table_selects_by_name(spark, scratch):
    columns = [
        "visitor_game_num", "visiting_league", "time_of_day", "postponed", "makeup_date", "home_league",
        "home_game_num", "game_number", "day_of_week", "home_team", "visiting_team", "game_date", "game_id",
    ]
    row = tuple(None if c == "postponed" else ("" if c == "makeup_date" else c) for c in columns)
    frame = spark.createDataFrame([row, row], ", ".join(f"{c} string" for c in columns))
    frame.write.parquet(f"{scratch}/schedule")
    back = tables.read_schedule_table(spark, path=f"{scratch}/schedule")
    assert back.columns[:3] == ["game_date", "visiting_team", "home_team"]
    rows = back.collect()
    assert len(rows) == 2 and rows[0].postponed is None and rows[0].makeup_date == ""


def test_read_schedule_table_by_catalog_name(spark, scratch):
    columns = ["game_id"] + list(reversed(schemas.SCHEDULE_STORE_COLUMNS))
    row = tuple("1" if c == "game_id" else c for c in columns)
    spark.createDataFrame([row], ", ".join(f"{c} string" for c in columns)).write.option(
        "path", f"{scratch}/named"
    ).saveAsTable("fixture_named_schedule")
    back = tables.read_schedule_table(spark, table="fixture_named_schedule")
    assert back.columns == schemas.SCHEDULE_STORE_COLUMNS
    assert back.first().home_team == "home_team"


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = folder


class _Session:
    """Stands in for a session with or without a checkpoint folder set."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_shared_dir_prefers_the_session_setting():
    session = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/chk/"})
    assert paths.shared_dir(session) == "hdfs:///shared/chk"
    session = _Session("yarn", checkpoint="hdfs:///shared/ctx")
    assert paths.shared_dir(session) == "hdfs:///shared/ctx"


def test_shared_dir_refuses_a_local_folder_on_a_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        paths.shared_dir(_Session("spark://cluster:7077"))


def test_shared_dir_falls_back_to_a_temporary_folder_locally():
    session = _Session("local[2]")
    folder = paths.shared_dir(session)
    assert os.path.isdir(folder)
    assert session.sparkContext.getCheckpointDir() == folder
