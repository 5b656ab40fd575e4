"""Streams over files that arrive in two waves, with a stop in between."""

from __future__ import annotations

import os

import pytest

from ballpark.operators import game_logs, seasons
from ballpark.plans import jobs
from ballpark.sources import versions
from ballpark.streaming import day_games, team_seasons
from tests.conftest import game_line, lines_frame

# Made-up schedule files: (file name, arrival order, lines).
SCHEDULE_FILES = [
    ("sched_a.txt", 1, ["20150406,0,Mon,AAA,AL,1,BBB,NL,1,d,,", "20150407,0,Tue,AAA,AL,2,BBB,NL,2,n,,"]),
    ("sched_b.txt", 2, ["20150410,0,Fri,CCC,AL,3,AAA,AL,3,d,Rain,20150411", "20150412,1,Sun,CCC,AL,4,AAA,AL,4,d,,"]),
    ("sched_b_again.txt", 3, ["20150410,0,Fri,CCC,AL,3,AAA,AL,3,d,Rain,20150411", "20150412,1,Sun,CCC,AL,4,AAA,AL,4,d,,"]),
    ("sched_c.txt", 4, ["20150416,0,Thu,AAA,AL,8,CCC,AL,8,d,,20150417", "20150414,0,Tue,AAA,AL,6,CCC,AL,6,D,,"]),
]

GAME_FILES = [
    ("gl_a.txt", 1, [game_line("20140401", "AAA", "BBB", 5, 3, 2, 1), game_line("20140402", "BBB", "AAA", 2, 4, 0, 1)]),
    ("gl_b.txt", 2, [game_line("20140403", "AAA", "CCC", 1, 1, 0, 1), game_line("20141005", "DDD", "AAA", 7, 0, 2, 0)]),
    ("gl_late.txt", 3, [game_line("20150401", "AAA", "BBB", 9, 10, 1, 4)]),
    ("gl_c.txt", 4, [game_line("20150402", "BBB", "AAA", 3, 2, 1, 0), game_line("20150402", "BBB", "AAA", 3, 2, 1, 0)]),
]


def _drop(inbox: str, files) -> None:
    os.makedirs(inbox, exist_ok=True)
    for name, order, lines in files:
        path = os.path.join(inbox, name)
        with open(path, "w") as handle:
            handle.write("\n".join(lines) + "\n")
        stamp = 1_000_000_000 + order * 3600
        os.utime(path, (stamp, stamp))


def _all_lines(files):
    return [line for _, _, lines in files for line in lines]


def test_day_games_stream_resumes_without_loss_or_repeats(spark, scratch):
    inbox, out, checkpoint = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/checkpoint"
    _drop(inbox, SCHEDULE_FILES[:2])
    day_games.run_day_games_stream(spark, inbox, out, checkpoint, "AAA", max_files_per_trigger=1)
    first = jobs.read_day_game_folders(spark, out).count()
    assert first == 3

    _drop(inbox, SCHEDULE_FILES[2:])
    day_games.run_day_games_stream(spark, inbox, out, checkpoint, "AAA", max_files_per_trigger=1)
    day_games.run_day_games_stream(spark, inbox, out, checkpoint, "AAA", max_files_per_trigger=1)

    streamed = sorted((r.role, r.line) for r in jobs.read_day_game_folders(spark, out).collect())
    batch = jobs.day_games_to_text(lines_frame(spark, _all_lines(SCHEDULE_FILES)), f"{scratch}/batch", "AAA")
    assert streamed == sorted((r.role, r.line) for r in batch.collect())


def test_team_seasons_stream_resumes_without_double_counting(spark, scratch):
    inbox, checkpoint = f"{scratch}/inbox", f"{scratch}/checkpoint"
    totals, stats = f"{scratch}/totals", f"{scratch}/stats"
    _drop(inbox, GAME_FILES[:2])
    team_seasons.run_team_seasons_stream(spark, inbox, checkpoint, totals, stats, max_files_per_trigger=1)
    assert team_seasons.read_latest(spark, totals).count() == 4

    _drop(inbox, GAME_FILES[2:])
    team_seasons.run_team_seasons_stream(spark, inbox, checkpoint, totals, stats, max_files_per_trigger=1)
    team_seasons.run_team_seasons_stream(spark, inbox, checkpoint, totals, stats, max_files_per_trigger=1)

    everything = lines_frame(spark, _all_lines(GAME_FILES))
    expected = seasons.team_seasons(game_logs.parse_games(everything))
    assert sorted(team_seasons.read_latest(spark, totals).collect()) == sorted(expected.collect())

    published = team_seasons.read_latest(spark, stats).first()
    direct = jobs.home_run_stats(everything).first()
    for a, b in zip(published, direct, strict=True):
        assert a == pytest.approx(b)


def test_stream_stops_on_a_malformed_line(spark, scratch):
    # A deliberately broken game-log file, made up for the test.
    inbox = f"{scratch}/inbox"
    _drop(inbox, [("bad.txt", 1, [game_line("20140401", "AAA", "BBB", "x", 3, 2, 1)])])
    with pytest.raises(Exception, match="bad_number"):
        team_seasons.run_team_seasons_stream(spark, inbox, f"{scratch}/checkpoint", f"{scratch}/totals")


def test_read_latest_takes_the_newest_batch(spark, scratch):
    root = f"{scratch}/published"
    for batch_id, value in ((1, "old"), (10, "new"), (2, "older")):
        versions.write_version(spark.createDataFrame([(value,)], "v string"), root, batch_id)
    assert [r.v for r in team_seasons.read_latest(spark, root).collect()] == ["new"]


def test_team_seasons_stream_recovers_from_a_failed_batch(spark, scratch):
    inbox, checkpoint, totals = f"{scratch}/inbox", f"{scratch}/checkpoint", f"{scratch}/totals"
    good = GAME_FILES[0]
    # A deliberately broken file, made up for the test; it is repaired below.
    broken = ("gl_fix.txt", 2, [game_line("20140403", "AAA", "CCC", "x", 1, 0, 1)])
    _drop(inbox, [good, broken])
    with pytest.raises(Exception, match="bad_number"):
        team_seasons.run_team_seasons_stream(spark, inbox, checkpoint, totals, max_files_per_trigger=1)

    repaired = ("gl_fix.txt", 2, [game_line("20140403", "AAA", "CCC", 1, 1, 0, 1)])
    _drop(inbox, [repaired])
    team_seasons.run_team_seasons_stream(spark, inbox, checkpoint, totals, max_files_per_trigger=1)

    expected = seasons.team_seasons(game_logs.parse_games(lines_frame(spark, _all_lines([good, repaired]))))
    assert sorted(team_seasons.read_latest(spark, totals).collect()) == sorted(expected.collect())


def test_day_games_stream_recovers_from_a_failed_batch(spark, scratch):
    inbox, out, checkpoint = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/checkpoint"
    good = SCHEDULE_FILES[0]
    # A deliberately cut-short schedule line, made up for the test; repaired below.
    broken = ("sched_fix.txt", 2, ["20150410,0,Fri,CCC,AL,3,AAA,AL,3"])
    _drop(inbox, [good, broken])
    with pytest.raises(Exception, match="fewer than 10 fields"):
        day_games.run_day_games_stream(spark, inbox, out, checkpoint, "AAA", max_files_per_trigger=1)

    repaired = ("sched_fix.txt", 2, ["20150410,0,Fri,CCC,AL,3,AAA,AL,3,d,Rain,20150411"])
    _drop(inbox, [repaired])
    day_games.run_day_games_stream(spark, inbox, out, checkpoint, "AAA", max_files_per_trigger=1)

    streamed = sorted((r.role, r.line) for r in jobs.read_day_game_folders(spark, out).collect())
    assert streamed == [
        ("away", "20150406,0,Mon,AAA,AL,1,BBB,NL,1,d"),
        ("home", "20150410,0,Fri,CCC,AL,3,AAA,AL,3,d,Rain,20150411"),
    ]


def test_running_day_games_stream_picks_up_new_files(spark, scratch):
    inbox, out, checkpoint = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/checkpoint"
    _drop(inbox, SCHEDULE_FILES[:1])
    queries = day_games.start_day_games_stream(spark, inbox, out, checkpoint, "AAA", processing_time="200 milliseconds")
    try:
        for query in queries:
            query.processAllAvailable()
        assert jobs.read_day_game_folders(spark, out).count() == 1
        _drop(inbox, SCHEDULE_FILES[1:2])
        for query in queries:
            query.processAllAvailable()
        assert jobs.read_day_game_folders(spark, out).count() == 3
    finally:
        for query in queries:
            query.stop()
