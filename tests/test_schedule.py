from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, assume, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from ballpark import schemas
from ballpark.operators import schedule
from ballpark.plans import jobs
from ballpark.sources import tables
from tests.conftest import lines_frame

# Made-up schedule fixture, one game per line, no header.
SCHEDULE_TEXT = [
    "20150406,0,Mon,AAA,AL,1,BBB,NL,1,d,,",
    "20150407,0,Tue,AAA,AL,2,BBB,NL,2,n,,",
    "20150410,0,Fri,CCC,AL,3,AAA,AL,3,d,Rain,20150411",
    "20150412,1,Sun,CCC,AL,4,AAA,AL,4,d,,",
    "20150412,2,Sun,CCC,AL,5,AAA,AL,5,d,,",
    "20150414,0,Tue,AAA,AL,6,CCC,AL,6,D,,",
    '"20150415","0","Wed","AAA","AL",7,"CCC","AL",7,"d","",""',
    "20150416,0,Thu,AAA,AL,8,CCC,AL,8,d,,20150417",
    "20150418,0,Sat,BBB,NL,3,CCC,AL,9,d,,",
]

EXPECTED_AWAY = [
    "20150406,0,Mon,AAA,AL,1,BBB,NL,1,d",
    "20150416,0,Thu,AAA,AL,8,CCC,AL,8,d,,20150417",
]
EXPECTED_HOME = [
    "20150410,0,Fri,CCC,AL,3,AAA,AL,3,d,Rain,20150411",
    "20150412,1,Sun,CCC,AL,4,AAA,AL,4,d",
    "20150412,2,Sun,CCC,AL,5,AAA,AL,5,d",
]


def _read_folder(path: str) -> list[str]:
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith(("part-",)):
            with open(os.path.join(path, name)) as handle:
                lines.extend(handle.read().splitlines())
    return lines


def _schedule_table(spark):
    """The unquoted fixture lines as a typed schedule table with an id."""
    rows = [line.split(",") for line in SCHEDULE_TEXT if '"' not in line]
    padded = [r + [""] * (12 - len(r)) for r in rows]
    frame = spark.createDataFrame(padded, ", ".join(f"{c} string" for c in schemas.SCHEDULE_TEXT_COLUMNS))
    return frame.selectExpr("monotonically_increasing_id() AS game_id", "*")


def test_day_games_to_text_golden(spark, scratch):
    out = f"{scratch}/out"
    result = jobs.day_games_to_text(lines_frame(spark, SCHEDULE_TEXT), out, "AAA")
    assert sorted(_read_folder(f"{out}/awayGames")) == sorted(EXPECTED_AWAY)
    assert sorted(_read_folder(f"{out}/homeGames")) == sorted(EXPECTED_HOME)
    rows = sorted((r.role, r.line) for r in result.collect())
    assert rows == sorted([("away", x) for x in EXPECTED_AWAY] + [("home", x) for x in EXPECTED_HOME])


def test_day_games_to_text_refuses_existing_folders(spark, scratch):
    out = f"{scratch}/out"
    os.makedirs(f"{out}/homeGames")
    with pytest.raises(FileExistsError):
        jobs.day_games_to_text(lines_frame(spark, SCHEDULE_TEXT), out, "AAA")
    assert not os.path.exists(f"{out}/awayGames")


def test_team_without_games_gets_empty_folders(spark, scratch):
    out = f"{scratch}/out"
    result = jobs.day_games_to_text(lines_frame(spark, SCHEDULE_TEXT), out, "ZZZ")
    assert os.path.isdir(f"{out}/awayGames") and os.path.isdir(f"{out}/homeGames")
    assert result.count() == 0


def test_short_schedule_line_fails(spark, scratch):
    # The last line is deliberately cut short, made up for the test.
    lines = lines_frame(spark, [*SCHEDULE_TEXT, "20150406,0,Mon,AAA,AL,1,BBB,NL,1"])
    with pytest.raises(PySparkException, match="fewer than 10 fields"):
        schedule.day_game_lines(lines, "AAA").collect()


def test_all_teams_equals_each_team(spark):
    lines = lines_frame(spark, SCHEDULE_TEXT)
    everyone = schedule.day_game_lines_all_teams(lines).collect()
    for team in ("AAA", "BBB", "CCC", '"AAA"'):
        mine = sorted((r.role, r.line) for r in everyone if r.team == team)
        single = sorted((r.role, r.line) for r in schedule.day_game_lines(lines, team).collect())
        assert mine == single


def test_join_fields_equals_line_without_trailing_commas(spark):
    rows = schedule.join_fields(lines_frame(spark, SCHEDULE_TEXT)).collect()
    assert [r.rebuilt for r in rows] == [line.rstrip(",") for line in SCHEDULE_TEXT]


def test_parse_schedule_lines_keeps_values_exactly(spark):
    rows = schedule.parse_schedule_lines(lines_frame(spark, SCHEDULE_TEXT)).collect()
    assert rows[0].visiting_team == "AAA" and rows[0].postponed is None and rows[0].makeup_date is None
    assert rows[2].postponed == "Rain" and rows[2].makeup_date == "20150411"
    assert rows[6].time_of_day == '"d"' and rows[6].makeup_date == '""'
    assert rows[7].postponed == "" and rows[7].makeup_date == "20150417"


def test_schedule_line_check(spark):
    lines = lines_frame(spark, ["a,b,c,d,e,f,g,h,i,d,,", "a,b,c,,", ",,,"])
    rows = [(r.n_fields, r.ok) for r in schedule.check_schedule_lines(lines).collect()]
    assert rows == [(10, True), (3, False), (1, False)]


def test_day_games_to_tables_round_trip(spark):
    source = _schedule_table(spark)
    db = "fixture_day_games"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    result = jobs.day_games_to_tables(source, "AAA", f"{db}.away_day_games", f"{db}.home_day_games")
    away = spark.table(f"{db}.away_day_games")
    assert away.columns == schemas.SCHEDULE_STORE_COLUMNS
    lines = sorted(
        ",".join(r[c] for c in schemas.SCHEDULE_TEXT_COLUMNS).rstrip(",")
        for r in spark.table(f"{db}.home_day_games").collect()
    )
    assert lines == sorted(EXPECTED_HOME)
    assert result.where("role = 'away'").count() == 2
    with pytest.raises(FileExistsError):
        jobs.day_games_to_tables(source, "AAA", f"{db}.away_day_games", f"{db}.other")


def test_table_filters_are_exact_and_null_safe(spark):
    frame = spark.createDataFrame(
        [
            (1, "WLK", "AAA", "d"),
            (2, "wlk", "AAA", "d"),
            (3, "WLK", "AAA", "D"),
            (4, "WLK", "AAA", "d "),
            (5, None, "WLK", "d"),
            (6, "WLK", "WLK", None),
            (7, "AAA", "WLK", "d"),
        ],
        "game_id long, visiting_team string, home_team string, time_of_day string",
    )
    assert [r.game_id for r in schedule.away_day_games(frame, "WLK").collect()] == [1]
    assert [r.game_id for r in schedule.home_day_games(frame, "WLK").collect()] == [5, 7]


def test_day_game_counts(spark):
    frame = spark.createDataFrame(
        [
            ("AAA", "BBB", "d"),
            ("AAA", "BBB", "d"),
            ("BBB", None, "d"),
            ("CCC", "AAA", "n"),
            (None, "CCC", "D"),
        ],
        "visiting_team string, home_team string, time_of_day string",
    )
    rows = {r.team: (r.away_day_games, r.home_day_games) for r in schedule.day_game_counts(frame).collect()}
    assert rows == {"AAA": (2, 0), "BBB": (1, 2)}


def test_describe_schedule(spark):
    values = {c: c.upper() for c in schemas.SCHEDULE_TEXT_COLUMNS}
    values["postponed"] = None
    values["makeup_date"] = ""
    schema = ", ".join(f"{c} string" for c in schemas.SCHEDULE_TEXT_COLUMNS)
    row = tuple(values[c] for c in schemas.SCHEDULE_TEXT_COLUMNS)
    frame = spark.createDataFrame([row], schema).selectExpr("1L AS game_id", "*")
    text = schedule.describe_schedule(frame).first().description
    assert text == (
        "game date GAME_DATE game number GAME_NUMBER days of week DAY_OF_WEEK visiting team VISITING_TEAM "
        "visiting league VISITING_LEAGUE visitor game VISITOR_GAME_NUM home team HOME_TEAM home league HOME_LEAGUE "
        "home game num HOME_GAME_NUM time of day TIME_OF_DAY postponed null makeup date "
    )


def test_table_sink_keeps_every_row_and_refuses_overwrite(spark, scratch):
    source = _schedule_table(spark).drop("game_id")
    twice = source.unionByName(source)
    tables.create_table(twice, "fixture_sink_copy", path=f"{scratch}/copy", columns=schemas.SCHEDULE_STORE_COLUMNS)
    back = spark.table("fixture_sink_copy")
    assert back.columns == schemas.SCHEDULE_STORE_COLUMNS
    assert sorted(back.collect()) == sorted(twice.select(*schemas.SCHEDULE_STORE_COLUMNS).collect())
    with pytest.raises(FileExistsError):
        tables.create_table(twice, "fixture_sink_copy")


def test_keyed_table_is_created_once(spark):
    source = _schedule_table(spark).drop("game_id")
    name = "spark_catalog.default.fixture_keyed_away"
    tables.create_keyed_table(source.limit(3), name, key=["game_number"], provider="parquet")
    assert spark.table(name).count() == 3
    with pytest.raises(PySparkException):
        tables.create_keyed_table(source.limit(3), name, key=["game_number"], provider="parquet")


def test_small_selection_of_a_split_input_is_written_compactly(spark, scratch):
    lines = lines_frame(spark, SCHEDULE_TEXT * 20).repartition(8)
    out = f"{scratch}/out"
    jobs.day_games_to_text(lines, out, "AAA")
    for folder in ("awayGames", "homeGames"):
        parts = [n for n in os.listdir(f"{out}/{folder}") if n.startswith("part-")]
        assert len(parts) == 1
    assert len(_read_folder(f"{out}/homeGames")) == 3 * 20


def test_team_listed_on_both_sides_gets_a_row_per_role(spark):
    # Made-up line where the same code is visitor and host.
    lines = lines_frame(spark, ["20150406,0,Mon,AAA,AL,1,AAA,AL,1,d,,"])
    rows = sorted((r.role, r.line) for r in schedule.day_game_lines(lines, "AAA").collect())
    assert rows == [("away", "20150406,0,Mon,AAA,AL,1,AAA,AL,1,d"), ("home", "20150406,0,Mon,AAA,AL,1,AAA,AL,1,d")]


def test_day_games_to_keyed_store_through_a_catalog(spark):
    source = _schedule_table(spark)
    away, home = "spark_catalog.default.fixture_store_away", "spark_catalog.default.fixture_store_home"
    jobs.day_games_to_keyed_store(source, "AAA", away, home, key=("game_number",), provider="parquet")
    assert spark.table(away).count() == 2
    assert spark.table(home).count() == 3
    assert set(spark.table(home).columns) == set(schemas.SCHEDULE_STORE_COLUMNS)


def _java_split(line: str) -> list[str]:
    """Split at every comma and drop trailing empty fields; an all-comma line keeps one."""
    fields = line.split(",")
    while len(fields) > 1 and fields[-1] == "":
        fields.pop()
    return fields


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["AAA", "aaa", '"AAA"', "BBB", "AAA ", ""]),
            st.sampled_from(["AAA", "BBB", '"AAA"', "ccc"]),
            st.sampled_from(["d", "D", "n", '"d"', "d ", ""]),
            st.sampled_from(["", "Rain", '"Rain, heavy"', "x,"]),
            st.sampled_from(["", "20150411", ","]),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_day_game_split_matches_a_plain_split(spark, rows):
    # Made-up schedule lines mixing the dirty forms the split must treat exactly.
    lines = [f"20150406,0,Mon,{v},AL,1,{h},NL,1,{t},{p},{m}" for v, h, t, p, m in rows]
    # Lines that lose their time of day as a trailing empty field fail the job;
    # that is tested on its own above.
    lines = [line for line in lines if len(_java_split(line)) >= 10]
    assume(lines)
    frame = lines_frame(spark, lines)
    expected = []
    for line in lines:
        f = _java_split(line)
        if f[9] == "d":
            expected += [(f[3], "away", ",".join(f)), (f[6], "home", ",".join(f))]
    everyone = sorted(tuple(r) for r in schedule.day_game_lines_all_teams(frame).collect())
    assert everyone == sorted(expected)
    mine = sorted((r.role, r.line) for r in schedule.day_game_lines(frame, "AAA").collect())
    assert mine == sorted((role, line) for team, role, line in expected if team == "AAA")


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["AAA", "aaa", "BBB", None, ""]),
            st.sampled_from(["AAA", "BBB", "CCC", None]),
            st.sampled_from(["d", "D", "n", "d ", None]),
        ),
        max_size=30,
    )
)
def test_day_game_counts_match_counting_by_hand(spark, rows):
    frame = spark.createDataFrame(rows, "visiting_team string, home_team string, time_of_day string")
    expected: dict[str, list[int]] = {}
    for visitor, host, time in rows:
        if time != "d":
            continue
        if visitor is not None:
            expected.setdefault(visitor, [0, 0])[0] += 1
        if host is not None:
            expected.setdefault(host, [0, 0])[1] += 1
    got = {r.team: [r.away_day_games, r.home_day_games] for r in schedule.day_game_counts(frame).collect()}
    assert got == expected


def test_failed_split_leaves_nothing_cached(spark, scratch):
    # The last line is deliberately cut short, made up for the test.
    lines = lines_frame(spark, [*SCHEDULE_TEXT, "20150406,0,Mon,AAA,AL,1,BBB,NL,1"])
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    with pytest.raises(PySparkException, match="fewer than 10 fields"):
        jobs.day_games_to_text(lines, f"{scratch}/out", "AAA")
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lines=st.lists(
        st.lists(st.sampled_from(["", "x", '"q"', " s ", "7"]), min_size=10, max_size=14).map(",".join),
        min_size=1,
        max_size=10,
    )
)
def test_parse_schedule_lines_matches_a_plain_split(spark, lines):
    # Made-up schedule lines of random fields, some ending in empty fields.
    lines = [line for line in lines if len(_java_split(line)) >= 10]
    assume(lines)
    expected = []
    for line in lines:
        fields = _java_split(line)
        expected.append(tuple(fields[i] if i < len(fields) else None for i in range(12)))
    got = [tuple(r) for r in schedule.parse_schedule_lines(lines_frame(spark, lines)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
