from __future__ import annotations

import os

import pytest

from ballpark import cli
from tests.conftest import GOLDEN_GAMES, game_line
from tests.test_schedule import EXPECTED_HOME, SCHEDULE_TEXT, _read_folder


def _write(folder: str, lines: list[str]) -> str:
    os.makedirs(folder)
    with open(f"{folder}/part.txt", "w") as handle:
        handle.write("\n".join(lines) + "\n")
    return folder


def test_home_run_stats_from_the_command_line(spark, scratch, capsys):
    folder = _write(f"{scratch}/gl", [game_line(*g) for g in GOLDEN_GAMES])
    assert cli.main(["home-run-stats", folder], spark=spark) == 0
    assert "0.6900" in capsys.readouterr().out
    assert cli.main(["home-run-stats", folder, "--both-sides"], spark=spark) == 0
    assert "0.9649" in capsys.readouterr().out


def test_day_games_to_text_from_the_command_line(spark, scratch, capsys):
    folder = _write(f"{scratch}/sched", SCHEDULE_TEXT)
    assert cli.main(["day-games-to-text", folder, f"{scratch}/out", "AAA"], spark=spark) == 0
    assert "wrote 5 day games" in capsys.readouterr().out
    assert sorted(_read_folder(f"{scratch}/out/homeGames")) == sorted(EXPECTED_HOME)


def test_day_games_to_tables_from_a_path(spark, scratch, capsys):
    source = f"{scratch}/schedule"
    rows = [line.split(",") for line in SCHEDULE_TEXT if '"' not in line]
    columns = ["game_date", "game_number", "day_of_week", "visiting_team", "visiting_league", "visitor_game_num",
               "home_team", "home_league", "home_game_num", "time_of_day", "postponed", "makeup_date"]
    spark.createDataFrame([r + [""] * (12 - len(r)) for r in rows], columns).write.parquet(source)
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_tables")
    args = ["day-games-to-tables", "AAA", "--source-path", source,
            "--away-table", "cli_tables.away", "--home-table", "cli_tables.home"]
    assert cli.main(args, spark=spark) == 0
    assert "wrote 5 day games" in capsys.readouterr().out
    assert spark.table("cli_tables.home").count() == 3


def test_unknown_job_is_refused(spark):
    with pytest.raises(SystemExit):
        cli.main(["no-such-job"], spark=spark)


def test_reader_option_without_a_value_is_a_usage_error(spark):
    with pytest.raises(SystemExit):
        cli.main(["day-games-to-tables", "AAA", "--source-path", "/nowhere", "--option", "novalue"], spark=spark)
