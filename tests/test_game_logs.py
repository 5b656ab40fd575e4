from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ballpark.operators import game_logs, seasons
from ballpark.plans import jobs
from tests.conftest import GOLDEN_GAMES, game_line, golden_lines, lines_frame

EXPECTED_TEAM_SEASONS = {
    # team, season: home_runs, games, wins, winning_percentage, has both roles
    ("AAA", "2014"): (3.0, 4.0, 2.0, 0.5, True),
    ("BBB", "2014"): (1.0, 3.0, 0.0, 0.0, True),
    ("CCC", "2014"): (4.0, 2.0, 1.0, 0.5, True),
    ("DDD", "2014"): (2.0, 1.0, 1.0, 1.0, False),
    ("AAA", "2015"): (3.0, 4.0, 1.0, 0.25, True),
    ("BBB", "2015"): (6.0, 3.0, 3.0, 1.0, True),
    ("EEE", "2015"): (0.0, 1.0, 0.0, 0.0, False),
}

STATS_ALL = (0.690094, 2.714286, 1.829464, 3.346939, 0.464286, 0.387956, 0.150510)
STATS_BOTH = (0.964951, 3.400000, 1.624808, 2.640000, 0.450000, 0.331662, 0.110000)


def _seasons_dict(frame):
    return {
        (r.team, r.season): (r.home_runs, r.games, r.wins, r.winning_percentage) for r in frame.collect()
    }


def _rounded_row(frame):
    row = frame.collect()
    assert len(row) == 1
    return tuple(None if v is None else round(v, 6) for v in row[0])


def test_parse_games_reads_the_seven_fields(spark):
    games = game_logs.parse_games(golden_lines(spark)).collect()
    assert [tuple(g) for g in games][0] == ("2014", "AAA", "BBB", 5, 3, 2, 1)
    assert len(games) == len(GOLDEN_GAMES)


def test_quoted_and_bare_lines_parse_alike(spark):
    quoted = game_logs.parse_games(golden_lines(spark, quoted=True)).collect()
    bare = game_logs.parse_games(golden_lines(spark, quoted=False)).collect()
    assert sorted(quoted) == sorted(bare)


def test_extra_fields_and_long_notes_change_nothing(spark):
    note = '"a note, with a comma"' + "x" * 5000
    longer = golden_lines(spark, extra=("7", note, "", ""))
    assert sorted(game_logs.parse_games(longer).collect()) == sorted(game_logs.parse_games(golden_lines(spark)).collect())


def test_team_seasons_golden(spark):
    result = _seasons_dict(seasons.team_seasons(game_logs.parse_games(golden_lines(spark))))
    assert result == {k: v[:4] for k, v in EXPECTED_TEAM_SEASONS.items()}


def test_team_seasons_both_sides_drops_one_sided(spark):
    games = game_logs.parse_games(golden_lines(spark))
    result = _seasons_dict(seasons.team_seasons_both_sides(games))
    assert result == {k: v[:4] for k, v in EXPECTED_TEAM_SEASONS.items() if v[4]}


def test_one_sided_team_seasons(spark):
    games = game_logs.parse_games(golden_lines(spark))
    rows = {(r.team, r.season): (r.side, r.games) for r in seasons.one_sided_team_seasons(games).collect()}
    assert rows == {("DDD", "2014"): ("away_only", 1), ("EEE", "2015"): ("home_only", 1)}


def test_pairs_equal_an_inner_join_of_side_totals(spark):
    games = game_logs.parse_games(golden_lines(spark))
    joined = seasons.join_side_totals(seasons.side_totals(games, "away"), seasons.side_totals(games, "home"))
    pairs = seasons.away_home_pairs(games)
    assert sorted(joined.select(*pairs.columns).collect()) == sorted(pairs.collect())


def test_home_run_stats_golden(spark):
    assert _rounded_row(jobs.home_run_stats(golden_lines(spark))) == STATS_ALL


def test_home_run_stats_both_sides_golden(spark):
    assert _rounded_row(jobs.home_run_stats_both_sides(golden_lines(spark))) == STATS_BOTH


def test_variants_match_the_two_jobs(spark):
    rows = {r.variant: r for r in jobs.home_run_stats_variants(golden_lines(spark)).collect()}
    assert rows["all"].team_seasons == 7 and rows["both_sides"].team_seasons == 5
    assert tuple(round(v, 6) for v in list(rows["all"])[2:]) == STATS_ALL
    assert tuple(round(v, 6) for v in list(rows["both_sides"])[2:]) == STATS_BOTH


def test_team_results_twice_the_games_and_ties_win_nothing(spark):
    results = seasons.team_results(game_logs.parse_games(golden_lines(spark)))
    totals = results.agg(F.count("*").alias("n"), F.sum("win").alias("wins")).first()
    ties = sum(1 for g in GOLDEN_GAMES if g[3] == g[4])
    assert totals.n == 2 * len(GOLDEN_GAMES)
    assert totals.wins == len(GOLDEN_GAMES) - ties


def test_nine_against_ten_is_a_home_win(spark):
    games = game_logs.parse_games(lines_frame(spark, [game_line("20150401", "AAA", "BBB", 9, 10, 0, 0)]))
    flags = game_logs.win_flags(games).first()
    assert (flags.visiting_win, flags.home_win) == (0, 1)


def test_leading_zeros_and_spaces_are_numbers(spark):
    line = game_line("20150401", "AAA", "BBB", "07", " 3 ", "01", "002")
    row = game_logs.parse_games(lines_frame(spark, [line])).first()
    assert (row.visiting_score, row.home_score, row.visiting_home_runs, row.home_home_runs) == (7, 3, 1, 2)


def test_team_codes_keep_their_case(spark):
    lines = lines_frame(spark, [game_line("20150401", "wlk", "WLK", 1, 2, 0, 0)])
    row = game_logs.parse_games(lines).first()
    assert (row.visiting_team, row.home_team) == ("wlk", "WLK")


# Deliberately malformed game-log lines, made up for the test.
@pytest.mark.parametrize(
    "line",
    [
        "",
        game_line("20150401", "AAA", "BBB", 1, 2, 0, 0, n_fields=53),
        game_line("20150401", "AAA", "BBB", "", 2, 0, 0),
        game_line("20150401", "AAA", "BBB", "x", 2, 0, 0),
        game_line("20150401", "AAA", "BBB", "3.0", 2, 0, 0),
        game_line("20150401", "AAA", "BBB", 1, 2, "-1", 0),
        game_line("20150401", "AAA", "BBB", 1, 2, 0, "99999999999"),
        game_line("201", "AAA", "BBB", 1, 2, 0, 0),
    ],
    ids=["blank", "53-fields", "empty-score", "letter", "fraction", "sign", "overflow", "short-date"],
)
def test_malformed_line_fails_the_job(spark, line):
    lines = lines_frame(spark, [game_line(*GOLDEN_GAMES[0]), line])
    with pytest.raises(PySparkException, match="malformed line"):
        jobs.home_run_stats(lines).collect()


def test_failure_does_not_depend_on_the_columns_read(spark):
    # A deliberately broken line, made up for the test.
    bad = game_line("20150401", "AAA", "BBB", 1, 2, 0, "x")
    games = game_logs.parse_games(lines_frame(spark, [bad]))
    with pytest.raises(PySparkException, match="bad_number"):
        seasons.side_totals(games, "away").collect()
    with pytest.raises(PySparkException, match="bad_number"):
        games.select("season").collect()


def test_line_check_names_the_first_broken_rule(spark):
    # One good and four deliberately broken lines, made up for the test.
    lines = lines_frame(
        spark,
        [
            game_line("20150401", "AAA", "BBB", 1, 2, 0, 0),
            game_line("20150401", "AAA", "BBB", 1, 2, 0, 0, n_fields=40),
            game_line('"', "AAA", "BBB", "x", 2, 0, 0),
            game_line("20150401", "AAA", "BBB", 1, 2, 0, "1.5"),
            ",,,",
        ],
    )
    rows = [(r.ok, r.problem) for r in game_logs.check_game_log_lines(lines).collect()]
    assert rows == [
        (True, None),
        (False, "too_few_fields"),
        (False, "bad_date"),
        (False, "bad_number"),
        (False, "too_few_fields"),
    ]


def test_split_fields_drops_trailing_empties_and_splits_quoted_commas(spark):
    lines = lines_frame(spark, ['a,"x,y",,b,,', ",,,", ""])
    rows = game_logs.split_fields(lines).collect()
    first = [(r.position, r.field) for r in rows[:5]]
    assert first == [(0, "a"), (1, '"x'), (2, 'y"'), (3, ""), (4, "b")]
    assert [(r.position, r.field) for r in rows[5:]] == [(0, "")]


def test_field_at_fails_past_the_end(spark):
    lines = lines_frame(spark, ["a,b,c,,"])
    assert game_logs.field_at(lines, 2).first().field == "c"
    with pytest.raises(PySparkException, match="no field at position 3"):
        game_logs.field_at(lines, 3).collect()


def test_season_of_quoted_bare_and_october(spark):
    lines = lines_frame(spark, ['"19970412",x', "19971005", '"2001"'])
    assert [r.season for r in game_logs.season_of(lines).collect()] == ["1997", "1997", "2001"]
    with pytest.raises(PySparkException, match="bad_date"):
        game_logs.season_of(lines_frame(spark, ['"97"'])).collect()


def test_numeric_casts_give_ints_and_doubles(spark):
    lines = lines_frame(spark, [game_line("20150401", "AAA", "BBB", "07", 10, 1, 2)])
    row = game_logs.numeric_casts(lines).first()
    assert tuple(row) == (7, 10, 1, 2, 7.0, 10.0)


def test_team_season_keys(spark):
    games = game_logs.parse_games(lines_frame(spark, [game_line("20150401", "AAA", "BBB", 1, 2, 0, 0)]))
    rows = sorted(tuple(r) for r in seasons.team_season_keys(games).collect())
    assert rows == [("AAA", "2015", "AAA,2015", "AAA2015"), ("BBB", "2015", "BBB,2015", "BBB2015")]


def test_team_perspective_and_union(spark):
    games = game_logs.parse_games(lines_frame(spark, [game_line("20150401", "AAA", "BBB", 5, 3, 2, 1)]))
    rows = sorted(tuple(r) for r in seasons.team_perspective(games).collect())
    assert rows == [("AAA", "2015", "away", 5.0, 3.0, 2), ("BBB", "2015", "home", 3.0, 5.0, 1)]
    union = sorted(tuple(r) for r in seasons.team_games_union(games).collect())
    assert union == [("AAA", "2015", 5.0, 3.0, 2), ("BBB", "2015", 3.0, 5.0, 1)]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    pieces=st.lists(st.sampled_from(["", "", "7", "ab", '"x', ","]), min_size=0, max_size=12),
    position=st.integers(0, 8),
)
def test_reaches_agrees_with_trimmed_split(spark, pieces, position):
    from ballpark.functions import fields as fx

    line = ",".join(pieces)
    frame = lines_frame(spark, [line])
    row = frame.select(
        fx.reaches(fx.split_head("line", position + 1), position).alias("fast"),
        (F.size(fx.split_line("line")) > position).alias("exact"),
    ).first()
    assert row.fast == row.exact, line


def test_statistics_from_text_files_equal_statistics_from_lines(spark, scratch):
    from ballpark.sources import text

    folder = f"{scratch}/gamelogs"
    for i, chunk in enumerate((GOLDEN_GAMES[:4], GOLDEN_GAMES[4:])):
        path = f"{folder}/part{i}"
        os.makedirs(path)
        with open(f"{path}/gl{i}.txt", "w") as handle:
            handle.write("\n".join(game_line(*g, quoted=i == 0) for g in chunk) + "\n")
    from_text = jobs.home_run_stats(text.read_text(spark, folder), line_col="value")
    assert _rounded_row(from_text) == STATS_ALL


def test_games_parsed_once_give_the_same_statistics(spark, scratch):
    from ballpark.operators import statistics

    jobs.write_games(golden_lines(spark), f"{scratch}/games")
    games = spark.read.parquet(f"{scratch}/games")
    assert _rounded_row(statistics.summary(seasons.team_seasons(games))) == STATS_ALL
    with pytest.raises(PySparkException):
        jobs.write_games(golden_lines(spark), f"{scratch}/games")
