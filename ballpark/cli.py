"""Command-line launcher for the jobs, for ``spark-submit`` or ``python -m ballpark``.

    ballpark day-games-to-text INPUT OUTPUT_DIR TEAM
    ballpark day-games-to-tables TEAM [--source-table NAME | --source-path PATH]
                                 [--format FMT] [--option KEY=VALUE ...]
                                 [--away-table NAME] [--home-table NAME]
    ballpark home-run-stats INPUT [--both-sides | --variants | --by-season | --by-team | --trend]
    ballpark write-games INPUT OUTPUT

INPUT is a folder (or file, or glob) of comma-separated text lines. Statistics
are printed as a table; the other jobs write their outputs and print how many rows
they wrote. The session comes from the launcher (master, resources, settings).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ballpark.plans import jobs
from ballpark.schemas import TEXT_COLUMN
from ballpark.sources import tables, text

STATISTICS = {
    "all": jobs.home_run_stats,
    "both_sides": jobs.home_run_stats_both_sides,
    "variants": jobs.home_run_stats_variants,
    "by_season": jobs.home_run_stats_by_season,
    "by_team": jobs.home_run_stats_by_team,
    "trend": jobs.home_run_win_trend,
}


def _key_value(text: str) -> tuple[str, str]:
    key, sep, value = text.partition("=")
    if not sep or not key:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ballpark", description="Baseball schedule and game-log jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    split = sub.add_parser("day-games-to-text", help="a team's away and home day games as two text folders")
    split.add_argument("input")
    split.add_argument("output_dir")
    split.add_argument("team")

    copy = sub.add_parser("day-games-to-tables", help="a team's away and home day games as two new tables")
    copy.add_argument("team")
    source = copy.add_mutually_exclusive_group(required=True)
    source.add_argument("--source-table")
    source.add_argument("--source-path")
    copy.add_argument("--format", default="parquet", help="format of --source-path, or a connector's format")
    copy.add_argument("--option", action="append", default=[], type=_key_value, help="reader option KEY=VALUE")
    copy.add_argument("--away-table", default=jobs.AWAY_TABLE)
    copy.add_argument("--home-table", default=jobs.HOME_TABLE)

    stats = sub.add_parser("home-run-stats", help="home runs against winning percentage")
    stats.add_argument("input")
    which = stats.add_mutually_exclusive_group()
    for name in STATISTICS:
        if name != "all":
            which.add_argument(f"--{name.replace('_', '-')}", dest="which", action="store_const", const=name)
    stats.set_defaults(which="all")

    games = sub.add_parser("write-games", help="parse game logs once into a typed games table")
    games.add_argument("input")
    games.add_argument("output")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ballpark {args.job}").getOrCreate()

    if args.job == "day-games-to-text":
        lines = text.read_text(spark, args.input)
        written = jobs.day_games_to_text(lines, args.output_dir, args.team, line_col=TEXT_COLUMN)
        print(f"wrote {written.count()} day games under {args.output_dir}")
    elif args.job == "day-games-to-tables":
        options = dict(args.option)
        schedule = tables.read_table(
            spark, table=args.source_table, path=args.source_path, format=args.format, options=options
        )
        written = jobs.day_games_to_tables(schedule, args.team, args.away_table, args.home_table)
        print(f"wrote {written.count()} day games to {args.away_table} and {args.home_table}")
    elif args.job == "home-run-stats":
        lines = text.read_text(spark, args.input)
        STATISTICS[args.which](lines, line_col=TEXT_COLUMN).show(truncate=False)
    elif args.job == "write-games":
        jobs.write_games(text.read_text(spark, args.input), args.output, line_col=TEXT_COLUMN)
        print(f"wrote typed games to {args.output}")
    return 0
