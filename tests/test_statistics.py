from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ballpark.operators import game_logs, seasons, statistics
from tests.conftest import game_line, lines_frame

SEASONS_SCHEMA = "team string, season string, home_runs double, winning_percentage double"


def _frame(spark, pairs):
    rows = [(f"T{i}", "2000", float(x) if x is not None else None, y) for i, (x, y) in enumerate(pairs)]
    return spark.createDataFrame(rows, SEASONS_SCHEMA)


def test_constant_home_runs_give_null_pearson_and_zero_spread(spark):
    row = statistics.summary(_frame(spark, [(3, 0.1), (3, 0.5), (3, 0.9)])).first()
    assert row.pearson is None
    assert row.home_runs_stddev == 0.0 and row.home_runs_variance == 0.0


def test_one_team_season(spark):
    row = statistics.summary(_frame(spark, [(3, 0.5)])).first()
    assert row.pearson is None
    assert (row.home_runs_stddev, row.winning_percentage_stddev) == (0.0, 0.0)
    assert (row.home_runs_mean, row.winning_percentage_mean) == (3.0, 0.5)


def test_no_games_give_one_row_of_nulls(spark):
    row = statistics.summary(spark.createDataFrame([], SEASONS_SCHEMA)).collect()
    assert len(row) == 1 and all(v is None for v in row[0])


def test_population_spread(spark):
    row = statistics.summary(_frame(spark, [(1, 0.0), (2, 0.5), (3, 1.0)])).first()
    assert row.home_runs_variance == pytest.approx(2 / 3)
    assert row.home_runs_stddev == pytest.approx(math.sqrt(2 / 3))
    assert row.pearson == pytest.approx(1.0)


def test_pearson_skips_incomplete_pairs(spark):
    row = statistics.correlation(_frame(spark, [(1, 0.1), (2, 0.2), (3, 0.6), (None, 0.9)])).first()
    expected = np.corrcoef([1, 2, 3], [0.1, 0.2, 0.6])[0, 1]
    assert row.pearson == pytest.approx(expected)


def test_trend_matches_least_squares(spark):
    pairs = [(1, 0.2), (4, 0.5), (6, 0.55), (9, 0.8)]
    row = statistics.trend(_frame(spark, pairs)).first()
    slope, intercept = np.polyfit([p[0] for p in pairs], [p[1] for p in pairs], 1)
    assert row.slope == pytest.approx(slope) and row.intercept == pytest.approx(intercept)
    flat = statistics.trend(_frame(spark, [(2, 0.1), (2, 0.9)])).first()
    assert flat.slope is None and flat.intercept is None


def test_summary_by_season_counts_team_seasons(spark):
    rows = [("A", "1", 1.0, 0.1), ("B", "1", 2.0, 0.4), ("A", "2", 5.0, 0.5)]
    frame = spark.createDataFrame(rows, SEASONS_SCHEMA)
    result = {r.season: r for r in statistics.summary_by(frame).collect()}
    assert result["1"].team_seasons == 2 and result["1"].pearson == pytest.approx(1.0)
    assert result["2"].team_seasons == 1 and result["2"].pearson is None


games_strategy = st.lists(
    st.tuples(
        st.sampled_from(["1999", "2000"]),
        st.sampled_from(["AAA", "BBB", "CCC", "DDD", "wlk", "WLK"]),
        st.sampled_from(["AAA", "BBB", "CCC", "EEE", "WLK"]),
        st.integers(0, 12),
        st.integers(0, 12),
        st.integers(0, 5),
        st.integers(0, 5),
    ),
    min_size=1,
    max_size=40,
)


def _brute_force(games):
    """Team-season totals and statistics computed by hand from the tuples."""
    totals: dict[tuple[str, str], list[int]] = {}
    for season, visitor, host, vs, hs, vhr, hhr in games:
        for team, own, opp, hr in ((visitor, vs, hs, vhr), (host, hs, vs, hhr)):
            t = totals.setdefault((team, season), [0, 0, 0])
            t[0] += hr
            t[1] += 1
            t[2] += 1 if own > opp else 0
    x = np.array([v[0] for v in totals.values()], dtype=float)
    y = np.array([v[2] / v[1] for v in totals.values()], dtype=float)
    return totals, x, y


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(games=games_strategy)
def test_statistics_agree_with_brute_force(spark, games):
    lines = [game_line(f"{s}0601", v, h, vs, hs, vhr, hhr, quoted=i % 2 == 0) for i, (s, v, h, vs, hs, vhr, hhr) in enumerate(games)]
    frame = lines_frame(spark, lines).repartition(3)
    parsed = game_logs.parse_games(frame)
    team_seasons = seasons.team_seasons(parsed)
    got = {(r.team, r.season): (r.home_runs, r.games, r.wins) for r in team_seasons.collect()}
    totals, x, y = _brute_force(games)
    assert got == {k: (float(v[0]), float(v[1]), float(v[2])) for k, v in totals.items()}
    assert sum(v[1] for v in got.values()) == 2 * len(games)

    row = statistics.summary(team_seasons).first()
    assert row.home_runs_mean == pytest.approx(x.mean())
    assert row.home_runs_variance == pytest.approx(x.var(), abs=1e-9)
    assert row.winning_percentage_stddev == pytest.approx(y.std(), abs=1e-9)
    if len(x) >= 2 and x.std() > 0 and y.std() > 0:
        assert row.pearson == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
    else:
        assert row.pearson is None

    both = {(r.team, r.season) for r in seasons.team_seasons_both_sides(parsed).collect()}
    assert both <= set(got)
    visitors = {(v, s) for s, v, *_ in games}
    hosts = {(h, s) for s, _, h, *_ in games}
    assert both == visitors & hosts


def test_repartitioning_changes_nothing(spark):
    lines = [game_line("20000601", t1, t2, i % 7, (i * 3) % 5, i % 3, i % 4) for i, (t1, t2) in
             enumerate([("A", "B"), ("B", "C"), ("C", "A"), ("A", "C")] * 10)]
    frame = lines_frame(spark, lines)
    one = statistics.summary(seasons.team_seasons(game_logs.parse_games(frame.coalesce(1)))).first()
    many = statistics.summary(seasons.team_seasons(game_logs.parse_games(frame.repartition(7, F.rand(1))))).first()
    for a, b in zip(one, many, strict=True):
        assert a == pytest.approx(b)


def test_no_game_lines_give_one_row_of_nulls(spark):
    from ballpark.plans import jobs

    empty = lines_frame(spark, [])
    rows = jobs.home_run_stats(empty).collect()
    assert len(rows) == 1 and math.isnan(rows[0].pearson) and all(v is None for v in rows[0][1:])
    assert jobs.home_run_stats_both_sides(empty).collect()[0].pearson is None


def test_stats_by_team_over_its_seasons(spark):
    from ballpark.plans import jobs

    # Made-up games: team AAA hits more and wins more as seasons go by.
    lines = lines_frame(
        spark,
        [
            game_line("19990601", "AAA", "BBB", 1, 2, 0, 1),
            game_line("20000601", "AAA", "BBB", 3, 2, 2, 1),
            game_line("20010601", "BBB", "AAA", 0, 5, 1, 4),
        ],
    )
    rows = {r.team: r for r in jobs.home_run_stats_by_team(lines).collect()}
    assert rows["AAA"].team_seasons == 3 and rows["AAA"].pearson == pytest.approx(np.corrcoef([0, 2, 4], [0, 1, 1])[0, 1])
    assert rows["BBB"].home_runs_mean == pytest.approx(1.0) and rows["BBB"].pearson is None
