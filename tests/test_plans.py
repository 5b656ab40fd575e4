"""Physical plans: one scan, no Python in the plan, filters at the scan, partial aggregation."""

from __future__ import annotations

from ballpark.operators import schedule
from ballpark.plans import game_log_reports, jobs
from ballpark.sources.tables import load_table


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_statistics_plan_scans_once_and_stays_in_the_jvm(spark, sf_small):
    plan = _plan(jobs.home_run_stats(load_table(spark, sf_small, "game_logs")))
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1
    assert "ReadSchema: struct<line:string>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "Generate" in plan
    assert "partial_sum" in plan or "partial_count" in plan


def test_both_sides_pairs_without_a_join(spark, sf_small):
    plan = _plan(game_log_reports.away_home_join(spark, sf_small))
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_day_game_filters_reach_the_parquet_scan(spark, sf_small):
    table = load_table(spark, sf_small, "game_schedule")
    plan = _plan(schedule.away_day_games(table, "WLK"))
    pushed = plan.split("PushedFilters: [", 1)[1]
    assert pushed.startswith("IsNotNull(visiting_team), IsNotNull(time_of_day), EqualTo(visiting_team,WLK)")


def test_text_split_reads_only_the_line(spark, sf_small):
    lines = load_table(spark, sf_small, "schedule_lines")
    plan = _plan(schedule.day_game_lines(lines, "WLK"))
    assert "ReadSchema: struct<line:string>" in plan
    assert "Exchange" not in plan


def test_team_day_games_filter_reaches_the_parquet_scan(spark, sf_small):
    table = load_table(spark, sf_small, "game_schedule")
    plan = _plan(schedule.team_day_games(table, "WLK"))
    pushed = plan.split("PushedFilters: [", 1)[1]
    assert pushed.startswith("IsNotNull(time_of_day), EqualTo(time_of_day,d), Or(EqualTo(visiting_team,WLK)")


def test_home_day_game_filter_reaches_the_parquet_scan(spark, sf_small):
    table = load_table(spark, sf_small, "game_schedule")
    plan = _plan(schedule.home_day_games(table, "WLK"))
    pushed = plan.split("PushedFilters: [", 1)[1]
    assert pushed.startswith("IsNotNull(home_team), IsNotNull(time_of_day), EqualTo(home_team,WLK)")


def test_day_game_counts_read_three_columns(spark, sf_small):
    table = load_table(spark, sf_small, "game_schedule")
    plan = _plan(schedule.day_game_counts(table))
    assert "ReadSchema: struct<visiting_team:string,home_team:string,time_of_day:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_both_variants_come_from_one_pass(spark, sf_small):
    plan = _plan(jobs.home_run_stats_variants(load_table(spark, sf_small, "game_logs")))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan
