"""A malformed line fails every job, also one that reads no column; good lines are split once."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from ballpark.functions import fields as fx
from ballpark.operators import game_logs, schedule
from ballpark.plans import jobs
from ballpark.sources import versions
from ballpark.streaming import day_games, team_seasons
from tests.conftest import game_line, lines_frame

GOOD = game_line("20140401", "AAA", "BBB", 5, 3, 2, 1)
DAY_LINE = "20140401,0,Tue,AAA,L,1,BBB,L,1,d,,"


@pytest.mark.parametrize(
    "operator",
    [
        game_logs.parse_games,
        game_logs.numeric_casts,
        game_logs.season_of,
        lambda lines: game_logs.field_at(lines, 53),
        lambda lines: game_logs.win_flags(game_logs.parse_games(lines)),
        schedule.parse_schedule_lines,
    ],
)
def test_a_count_fails_on_a_malformed_line(spark, operator):
    with pytest.raises(Exception, match="malformed line"):
        operator(lines_frame(spark, [GOOD, "x"])).count()


def test_numbers_allow_spaces_only(spark):
    row = spark.range(1).select(*(fx.is_integer_text(F.lit(t)) for t in (" 07 ", "\t7", "7\n", ""))).first()
    assert tuple(row) == (True, False, False, False)


def test_numeric_casts_do_not_read_the_date(spark):
    short = game_line("14", "AAA", "BBB", 5, 3, 2, 1)
    assert game_logs.numeric_casts(lines_frame(spark, [short])).first()["visiting_score"] == 5
    with pytest.raises(Exception, match="bad_date"):
        game_logs.parse_games(lines_frame(spark, [short])).collect()


@pytest.mark.parametrize("split", [lambda x: schedule.day_game_lines(x, "AAA"), schedule.day_game_lines_all_teams])
def test_schedule_lines_are_split_once(spark, scratch, split):
    lines_frame(spark, [DAY_LINE, DAY_LINE.replace(",d", ",n")]).write.parquet(f"{scratch}/lines")
    frame = split(spark.read.parquet(f"{scratch}/lines"))
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert {r.line for r in frame.collect()} == {DAY_LINE.rstrip(",")}


def test_a_late_file_is_read_after_a_restart(spark, scratch):
    inbox = f"{scratch}/in"
    os.makedirs(inbox)

    def deliver(name, line, days_old):
        with open(f"{inbox}/{name}", "w") as handle:
            handle.write(line + "\n")
        stamp = time.time() - days_old * 86400
        os.utime(f"{inbox}/{name}", (stamp, stamp))

    def run():
        team_seasons.run_team_seasons_stream(spark, inbox, f"{scratch}/c1", f"{scratch}/totals", f"{scratch}/stats")
        return {r.season for r in team_seasons.read_latest(spark, f"{scratch}/totals").collect()}

    deliver("new.txt", GOOD, 0)
    assert run() == {"2014"}
    deliver("late.txt", game_line("19990401", "AAA", "BBB", 5, 3, 2, 1), 30)
    assert run() == {"1999", "2014"}
    assert versions.read_latest(spark, f"{scratch}/stats").count() == 1


def test_a_late_schedule_file_is_read_after_a_restart(spark, scratch):
    inbox = f"{scratch}/in"
    os.makedirs(inbox)
    for name, days_old in (("new.txt", 0), ("late.txt", 30)):
        with open(f"{inbox}/{name}", "w") as handle:
            handle.write(DAY_LINE.replace(",0,", f",{days_old},", 1) + "\n")
        stamp = time.time() - days_old * 86400
        os.utime(f"{inbox}/{name}", (stamp, stamp))
        day_games.run_day_games_stream(spark, inbox, f"{scratch}/out", f"{scratch}/c", "AAA")
    assert jobs.read_day_game_folders(spark, f"{scratch}/out").count() == 2


def test_an_unfinished_version_is_not_read(spark, scratch):
    root = f"{scratch}/published"
    versions.write_version(spark.range(2), root, 0)
    spark.range(1).write.parquet(f"{root}/versions/batch_id=1/run=zzz")  # stopped before its record
    assert versions.read_latest(spark, root).count() == 2


def test_a_small_selection_is_one_file_and_an_empty_side_has_its_folder(spark, scratch):
    lines = lines_frame(spark, [DAY_LINE] * 50).repartition(20)
    jobs.day_games_to_text(lines, f"{scratch}/out", "AAA")
    parts = lambda side: [n for n in os.listdir(f"{scratch}/out/{side}") if n.startswith("part-")]
    assert len(parts("awayGames")) == 1
    assert os.path.isdir(f"{scratch}/out/homeGames")


def test_a_game_entered_twice_has_two_keys(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/game_schedule.parquet")
    twice = table.limit(1).unionAll(table.limit(1).withColumn("game_id", F.col("game_id") + 10**9))
    twice = twice.withColumns({"visiting_team": F.lit("AAA"), "home_team": F.lit("BBB"), "time_of_day": F.lit("d")})
    jobs.day_games_to_keyed_store(twice, "AAA", "keyed_away", "keyed_home", provider="parquet")
    key = ["game_date", "home_team", "game_number", "game_id"]
    assert spark.table("keyed_away").select(key).distinct().count() == 2
