"""Output columns and types of the reports."""

from __future__ import annotations

import pytest

from ballpark.plans import game_log_reports as gl
from ballpark.plans import schedule_reports as sr

TRACE = "source_file:string,line_number:bigint"
STATS = (
    "pearson:double,home_runs_mean:double,home_runs_stddev:double,home_runs_variance:double,"
    "winning_percentage_mean:double,winning_percentage_stddev:double,winning_percentage_variance:double"
)
SEASON_TOTALS = "team:string,season:string,home_runs:double,games:double,wins:double,winning_percentage:double"
SIDE_TOTALS = "team:string,season:string,games:bigint,wins:bigint,home_runs:bigint"
STORE = (
    "game_date:string,visiting_team:string,home_team:string,day_of_week:string,game_number:string,"
    "home_game_num:string,home_league:string,makeup_date:string,postponed:string,time_of_day:string,"
    "visiting_league:string,visitor_game_num:string"
)

EXPECTED = {
    gl.split_fields: f"{TRACE},position:int,field:string",
    gl.field_at: f"{TRACE},field:string",
    gl.season_of: f"{TRACE},season:string",
    gl.parse_games: f"{TRACE},season:string,visiting_team:string,home_team:string,visiting_score:int,"
    "home_score:int,visiting_home_runs:int,home_home_runs:int",
    gl.numeric_casts: f"{TRACE},visiting_score:int,home_score:int,visiting_home_runs:int,home_home_runs:int,"
    "visiting_score_double:double,home_score_double:double",
    gl.win_flag: f"{TRACE},visiting_win:int,home_win:int",
    gl.game_log_line_check: f"{TRACE},ok:boolean,problem:string",
    gl.team_perspective: "team:string,season:string,role:string,own_score:double,opponent_score:double,home_runs:int",
    gl.team_results: "team:string,season:string,home_runs:int,win:int",
    gl.team_games_union: "team:string,season:string,own_score:double,opponent_score:double,home_runs:int",
    gl.team_season_key: "team:string,season:string,key_join:string,key_unpivot:string",
    gl.away_season_totals: SIDE_TOTALS,
    gl.home_season_totals: SIDE_TOTALS,
    gl.away_home_join: "team:string,season:string,away_games:bigint,away_wins:bigint,away_home_runs:bigint,"
    "home_games:bigint,home_wins:bigint,home_home_runs:bigint",
    gl.team_seasons: SEASON_TOTALS,
    gl.team_seasons_both_sides: SEASON_TOTALS,
    gl.one_sided_team_seasons: "team:string,season:string,side:string,games:bigint",
    gl.season_measures: "team:string,season:string,home_runs:double,winning_percentage:double",
    gl.winning_percentage: "team:string,season:string,winning_percentage:double",
    gl.pearson_correlation: "pearson:double",
    gl.measure_mean: "home_runs_mean:double,winning_percentage_mean:double",
    gl.measure_stddev: "home_runs_stddev:double,winning_percentage_stddev:double",
    gl.measure_variance: "home_runs_variance:double,winning_percentage_variance:double",
    gl.home_run_stats: STATS,
    gl.home_run_stats_both_sides: STATS,
    gl.home_run_stats_variants: f"variant:string,team_seasons:bigint,{STATS}",
    gl.home_run_stats_by_season: f"season:string,team_seasons:bigint,{STATS}",
    gl.home_run_stats_by_team: f"team:string,team_seasons:bigint,{STATS}",
    gl.home_run_win_trend: "slope:double,intercept:double",
    sr.parse_schedule_lines: f"{TRACE},game_date:string,game_number:string,day_of_week:string,visiting_team:string,"
    "visiting_league:string,visitor_game_num:string,home_team:string,home_league:string,home_game_num:string,"
    "time_of_day:string,postponed:string,makeup_date:string",
    sr.schedule_line_check: f"{TRACE},n_fields:int,ok:boolean",
    sr.join_fields: f"{TRACE},rebuilt:string",
    sr.day_games_all_teams: "team:string,role:string,line:string",
    sr.schedule_table_scan: STORE,
    sr.schedule_columns: STORE,
    sr.day_game_counts: "team:string,away_day_games:bigint,home_day_games:bigint",
    sr.describe_schedule: "game_id:bigint,description:string",
    sr.away_day_games: f"game_id:bigint,{STORE}",
    sr.home_day_games: f"game_id:bigint,{STORE}",
}


@pytest.mark.parametrize("report", list(EXPECTED), ids=[r.__name__ for r in EXPECTED])
def test_report_schema(spark, sf_small, report):
    assert report(spark, sf_small).schema.simpleString() == f"struct<{EXPECTED[report]}>"
