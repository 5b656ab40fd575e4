"""Loads, standings, streaks, ratings, batting, players and corrections on small made-up games."""

from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException

from ballpark.operators import batting, bootstrap, game_logs, players, ratings, schedule_match, standings
from ballpark.plans import jobs, loads
from ballpark.schemas import SCHEDULE_STORE_COLUMNS
from ballpark.streaming import games as games_stream
from tests.conftest import game_line, lines_frame

TEAMS = ["AAA", "BBB", "CCC", "ddd", "EEE"]


def _random_games(n: int, seed: int = 1) -> list[tuple]:
    """Made-up games: date, number, visitor, host and both scores; repeats and ties are common."""
    random.seed(seed)
    return [
        (f"2001040{random.randint(1, 9)}", random.choice("012"), random.choice(TEAMS), random.choice(TEAMS), random.randint(0, 4),
         random.randint(0, 4))
        for _ in range(n)
    ]


def _lines(games) -> list[str]:
    lines = []
    for date, number, visitor, host, own, other in games:
        fields = game_line(date, visitor, host, own, other, 1, 2).split(",")
        fields[1], fields[4], fields[7] = f'"{number}"', '"L1"', '"L1"' if host < "D" else '"L2"'
        lines.append(",".join(fields))
    return lines


def _delivered(spark, lines, name="a.txt"):
    rows = [(name, i, line, datetime(2001, 5, 1)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_number long, line string, received_at timestamp")


def test_split_and_statistics_at_their_edges(spark):
    only_commas = lines_frame(spark, [",,,", "", "a,,"])
    assert [(r.position, r.field) for r in game_logs.split_fields(only_commas).collect()] == [(0, ""), (0, "a")]
    alike = lines_frame(spark, [game_line("20010401", "AAA", "BBB", 1, 1, 3, 3)])
    row = jobs.home_run_stats(alike).first()
    assert math.isnan(row.pearson) and row.home_runs_mean == 3


def test_loading_a_file_again_changes_only_copies(spark, scratch):
    # The last three lines are deliberately broken, made up for the test.
    lines = [*_lines(_random_games(20)), "a,b", game_line('"', "AAA", "BBB", 1, 2, 0, 0), game_line("20010401", "AAA", "BBB", "x", 2, 0, 0)]
    first = {tuple(r)[:-1]: r.copies for r in loads.load_games(_delivered(spark, lines), scratch).collect()}
    assert sum(first.values()) == 20
    bad = loads.read_quarantine(spark, scratch).collect()
    assert sorted((r.line_number, r.problem) for r in bad) == [(20, "too_few_fields"), (21, "bad_date"), (22, "bad_number")]
    assert {r.line for r in bad} == set(lines[20:]) and {r.source_file for r in bad} == {"a.txt"}
    again = {tuple(r)[:-1]: r.copies for r in loads.load_games(_delivered(spark, lines, "b.txt"), scratch).collect()}
    assert again == {game: 2 * copies for game, copies in first.items()}
    assert loads.read_quarantine(spark, scratch).count() == 6


def test_schedule_load_reads_quotes(spark, scratch):
    # The last four lines are deliberately broken, made up for the test.
    lines = [
        "20010401,0,Sun,AAA,L1,1,BBB,L1,1,d,,", '"20010401",0,"Sun","AAA","L1","1","BBB","L1","1","d","",""', "20010401,0,Sun,AAA,L1,1,BBB,L1,1,d",
        '20010402,0,Mon,AAA,L1,2,BBB,L1,2,n,"Rain, then snow",20010405',
        '20010401,0,Sun,AAA,L1,1,"BBB,L1,1,d,,', "20010401,0,Sun,AAA", "20010401,0,Sun,AAA,L1,1,BBB,L1,1,d,,,", "2001-4-1,0,Sun,AAA,L1,1,BBB,L1,1,d,,",
    ]
    rows = loads.load_schedule(_delivered(spark, lines), scratch).orderBy("game_date").collect()
    assert [r.copies for r in rows] == [3, 1] and rows[0].postponed is None
    assert (rows[1].postponed, rows[1].makeup_date) == ("Rain, then snow", "20010405")
    problems = [r.problem for r in loads.read_quarantine(spark, scratch).orderBy("line_number").collect()]
    assert problems == ["open_quote", "field_count", "field_count", "bad_date"]


def test_schedule_against_results_keeps_null_teams_and_doubleheaders(spark):
    game = dict.fromkeys(SCHEDULE_STORE_COLUMNS) | {"game_date": "20010401", "visiting_team": "AAA", "home_team": "BBB", "game_number": "1"}
    rows = [game, game, game | {"game_number": "2"}, game | {"home_team": None}, game | {"makeup_date": "20010409", "postponed": "Rain"},
            game | {"makeup_date": "", "game_number": "3"}]
    schedule = spark.createDataFrame([(i, *(r[c] for c in SCHEDULE_STORE_COLUMNS)) for i, r in enumerate(rows)],
                                     "game_id long, " + ", ".join(f"{c} string" for c in SCHEDULE_STORE_COLUMNS))
    lines = _lines([("20010401", "1", "AAA", "BBB", 1, 2), ("20010401", "1", "AAA", "BBB", 1, 2), ("20010401", "2", "BBB", "AAA", 1, 2)])
    found = {tuple(r) for r in schedule_match.schedule_against_results(schedule, lines_frame(spark, lines)).collect()}
    assert found == {("20010401", "AAA", "BBB", 3, 1), ("20010401", "AAA", None, 1, 0), ("20010409", "AAA", "BBB", 1, 0), ("20010401", "BBB", "AAA", 0, 1)}
    with pytest.raises(PySparkException, match="too_few_fields"):
        schedule_match.schedule_against_results(schedule, lines_frame(spark, ["a,b,c,d,e,f"])).collect()


def test_standings_match_brute_force(spark):
    games = _random_games(60)
    league = lambda host: "L1" if host < "D" else "L2"
    sides = [(d, "L1", v, a > b) for d, _, v, h, a, b in games] + [(d, league(h), h, b > a) for d, _, v, h, a, b in games]
    expected = set()
    for date, name in {(d, own) for d, own, _, _ in sides}:
        table = {}
        for d, own, team, win in sides:
            if own == name and d <= date:
                n, wins = table.get(team, (0, 0))
                table[team] = n + 1, wins + win
        for team, (n, wins) in table.items():
            place = 1 + sum(w / m > wins / n for m, w in table.values())
            expected.add(("2001", name, date, team, n, wins, wins / n, place))
    rows = standings.daily_standings(game_logs.scored_games(lines_frame(spark, _lines(games)))).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def _check_streaks(spark, lines):
    """Compare with brute force; returns the frame of streaks."""
    expected = {}
    for team in TEAMS:
        results = []
        for line in set(lines):
            f = line.replace('"', "").split(",")
            scores = int(f[9]), int(f[10])
            results += [(f[0], f[1], line, role, own > other) for role, (name, own, other) in enumerate([(f[3], *scores), (f[6], *scores[::-1])]) if name == team]
        best, run = (0, None, None), []
        for date, _, _, _, win in sorted(results):
            run = [*run, date] if win else []
            best = (len(run), run[0], run[-1]) if len(run) > best[0] else best
        expected[team] = best
    frame = lines_frame(spark, lines).withColumn("digest", game_logs.line_digest())
    streaks = standings.longest_streaks(game_logs.scored_games(frame, keep=["line", "digest"]))
    assert {r.team: tuple(r)[2:] for r in streaks.collect()} == expected
    return streaks


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_streaks_match_brute_force(spark, seed):
    _check_streaks(spark, [line + f",{i % 7}" for i, line in enumerate(_lines(_random_games(120, seed)))])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_streaks_order_games_of_a_day_by_line_without_joining_the_lines(spark, seed):
    """Made-up lines of three days that often differ only in how a score is written or after it."""
    random.seed(seed)
    score = lambda: random.choice(["1", "1 ", " 1", "01", "11", "2", "2 ", "21"])
    lines = [
        f'{random.choice(["2001040%d", chr(34) + "2001040%d" + chr(34)]) % random.randint(1, 3)},0,Sun,{random.choice(TEAMS)},L1,1,{random.choice(TEAMS)},L1,1,'
        f'{score()},{score()}{random.choice(["", ",", ",,", ",x", ", ", ",é,1"])}'
        for _ in range(150)
    ]
    streaks = _check_streaks(spark, [*lines, *lines[:20]])
    assert "Join" not in streaks._jdf.queryExecution().optimizedPlan().toString()


def test_ratings_solve_their_equations(spark):
    games = [*_random_games(90), ("20020401", "0", "ONE", "ONE", 2, 1), ("20030401", "0", "TIE", "TIE", 1, 1)]
    rows = {(r.season, r.team): r for r in ratings.team_ratings(game_logs.scored_games(lines_frame(spark, _lines(games)))).collect()}
    assert rows["2002", "ONE"].strength == pytest.approx(1) and ("2003", "TIE") not in rows
    for team in TEAMS:
        row, expected, n = rows["2001", team], 0.0, 0
        for _, _, v, h, a, b in games:
            for own, other in ((v, h), (h, v)) if a != b else ():
                if own == team:
                    expected += row.strength / (row.strength + rows["2001", other].strength)
                    n += 1
        assert row.games == n and row.wins + 1 == pytest.approx(expected + 2 * row.strength / (1 + row.strength), abs=1e-3)


def test_batting_correlations_against_numpy(spark):
    random.seed(4)
    lines = []
    for i in range(60):
        fields = game_line(f"200{i % 6}0401", random.choice(TEAMS), random.choice(TEAMS), random.randint(0, 5), random.randint(0, 5), 0, 0, n_fields=66).split(",")
        for start in (21, 49):
            fields[start : start + 17] = [str(random.randint(0, 9)) for _ in range(15)] + ["3", str(random.randint(0, 9))]
        lines.append(",".join(fields[: random.choice([55, 60, 66])]))
    totals = batting.season_batting(lines_frame(spark, lines)).toPandas()
    expected = np.corrcoef(totals[batting.MEASURES].to_numpy(float).T)
    rows = batting.measure_correlations(batting.season_batting(lines_frame(spark, lines))).collect()
    assert len(rows) == 153
    for r in rows:
        a, b = batting.MEASURES.index(r.measure_a), batting.MEASURES.index(r.measure_b)
        assert a < b and r.pearson == pytest.approx(expected[a, b], abs=1e-12, nan_ok=True)
    same = spark.createDataFrame([(1, 2), (1, 3)], "x int, y int")
    assert math.isnan(batting.measure_correlations(same, ["x", "y"]).first().pearson)
    with pytest.raises(PySparkException, match="bad_number"):
        batting.season_batting(lines_frame(spark, [lines[0].replace("0401", "0401", 1).rsplit(",", 1)[0] + ",x"])).collect()


def test_players_by_their_most_frequent_name(spark):
    def line(lineup, score):
        fields = game_line("20010401", "AAA", "BBB", score, 1, 0, 0, n_fields=160).split(",")
        fields[105:159] = [""] * 54
        fields[105 : 105 + len(lineup)] = lineup
        return ",".join(fields)

    lines = [line(['"p1"', '"Bo"', "3", "p1", "Al", "4", "", "No One", "5"], 2), line(["p1", "Al", "3", "p2", "", ""], 0), game_line("20010402", "AAA", "BBB", 1, 0, 0, 0)]
    rows = {tuple(r) for r in players.player_seasons(lines_frame(spark, lines)).collect() if r.team == "AAA"}
    assert rows == {("2001", "AAA", "p1", "Al", "3", 2, 1, 0.5), ("2001", "AAA", "p2", None, None, 1, 0, 0.0)}


def test_interval_is_repeatable_and_close_to_a_plain_bootstrap(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(150, 40, 300)
    y = 0.5 + (x - 150) / 1000 + rng.normal(0, 0.08, 300)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    interval = lambda own: bootstrap.correlation_interval(spark.createDataFrame(own, "id long, x double, y double"), "x", "y", ["id"]).first()
    one = interval(rows)
    assert one == interval(rows[::-1])
    drawn = [np.corrcoef(x[i], y[i])[0, 1] for i in rng.integers(0, 300, (4000, 300))]
    lower, upper = np.percentile(drawn, [2.5, 97.5])
    assert one.pearson == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert abs(one.lower - lower) < 0.1 * (upper - lower) and abs(one.upper - upper) < 0.1 * (upper - lower)
    assert all(math.isnan(v) for v in interval([(1, 2.0, 3.0), (2, 2.0, 4.0)])) and all(math.isnan(v) for v in interval(rows[:1]))


def test_a_corrected_line_replaces_the_older_one_also_after_a_restart(spark, scratch):
    def deliver(day, name, *lines):
        rows = [(name, i, line, datetime(2001, 5, day)) for i, line in enumerate(lines)]
        frame = spark.createDataFrame(rows, games_stream.LINE_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        games_stream.run_games_stream(spark, f"{scratch}/inbox", f"{scratch}/games", f"{scratch}/checkpoint")
        return {r.home_team: (r.visiting_score, r.versions) for r in games_stream.read_games(spark, f"{scratch}/games").collect()}

    one, two = (game_line("20010401", "AAA", "BBB", score, 9, 0, 0) for score in (1, 2))
    other = game_line("20010401", "AAA", "CCC", 5, 9, 0, 0)
    assert deliver(2, "b", one, other, other) == {"BBB": (1, 1), "CCC": (5, 1)}
    assert deliver(3, "a", two) == {"BBB": (2, 2), "CCC": (5, 1)}
    assert deliver(1, "c", one, game_line("20010401", "AAA", "BBB", 7, 9, 0, 0)) == {"BBB": (2, 3), "CCC": (5, 1)}
