"""End-to-end jobs: a team's day games, and home runs against winning.

Jobs take DataFrames (and output locations) and compose the operators. Only the
jobs that write outputs run Spark actions; the statistics jobs return one-row
DataFrames for the caller to show, save or collect.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark import schemas
from ballpark.operators import game_logs, schedule, seasons, statistics
from ballpark.sources import tables, text

AWAY_FOLDER = "awayGames"
HOME_FOLDER = "homeGames"
AWAY_TABLE = "away_day_games"
HOME_TABLE = "home_day_games"


def _materialize(selection: DataFrame) -> DataFrame:
    """Persist a selection with the input's full parallelism.

    Counting fills the cache in one pass over the input and finds malformed lines
    before anything is written.
    """
    selection = selection.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        selection.count()
    except Exception:
        # A malformed line fails the count; release the cache before failing.
        selection.unpersist()
        raise
    return selection


def _evenly(selection: DataFrame) -> DataFrame:
    """Rows dealt to files of a useful size, however many input splits they came from."""
    return selection.hint("rebalance")


def read_day_game_folders(spark, output_dir: str) -> DataFrame:
    """The away and home day-game folders under ``output_dir`` as ``role`` and ``line``."""
    away = text.read_text(spark, f"{output_dir}/{AWAY_FOLDER}")
    home = text.read_text(spark, f"{output_dir}/{HOME_FOLDER}")
    away = away.select(F.lit("away").alias("role"), F.col(schemas.TEXT_COLUMN).alias("line"))
    home = home.select(F.lit("home").alias("role"), F.col(schemas.TEXT_COLUMN).alias("line"))
    return away.unionByName(home)


def day_games_to_text(lines: DataFrame, output_dir: str, team: str, line_col: str = "line") -> DataFrame:
    """Split schedule text into a team's away and home day games, as two text folders.

    Writes ``<output_dir>/awayGames`` and then ``<output_dir>/homeGames``, one line
    per game, each line as it came in without its trailing commas. Fails before
    writing anything if either folder exists; a side with no games still gets an
    (empty) folder. The selected games are kept in memory (spilling to disk)
    between the two writes, so the schedule is scanned once. Returns the two
    folders read back as ``role`` and ``line``.
    """
    spark = lines.sparkSession
    text.check_new_folders(spark, [f"{output_dir}/{AWAY_FOLDER}", f"{output_dir}/{HOME_FOLDER}"])
    games = _materialize(schedule.day_game_lines(lines, team, line_col))
    try:
        text.write_text_folders(
            spark,
            [
                (_evenly(games.where(F.col("role") == "away").select("line")), f"{output_dir}/{AWAY_FOLDER}"),
                (_evenly(games.where(F.col("role") == "home").select("line")), f"{output_dir}/{HOME_FOLDER}"),
            ],
        )
    finally:
        games.unpersist()
    return read_day_game_folders(spark, output_dir)


def _read_back_tables(spark, away_table: str, home_table: str) -> DataFrame:
    away = spark.table(away_table).select(F.lit("away").alias("role"), *schemas.SCHEDULE_STORE_COLUMNS)
    home = spark.table(home_table).select(F.lit("home").alias("role"), *schemas.SCHEDULE_STORE_COLUMNS)
    return away.unionByName(home)


def day_games_to_tables(
    schedule_table: DataFrame,
    team: str,
    away_table: str = AWAY_TABLE,
    home_table: str = HOME_TABLE,
    format: str = "parquet",
    away_path: str | None = None,
    home_path: str | None = None,
) -> DataFrame:
    """Copy a team's away and home day games from the schedule table into two new tables.

    The twelve schedule columns are read by name and stored in the store's order;
    ``away_table`` is created before ``home_table`` and both must not exist yet.
    Every matching row is stored, duplicates included. Returns both tables read
    back with a ``role`` column.
    """
    spark = schedule_table.sparkSession
    tables.check_new_tables(spark, [away_table, home_table])
    away, home, selected = _team_day_games(schedule_table, team)
    try:
        tables.create_tables(
            [(away, away_table), (home, home_table)],
            format=format,
            paths=[away_path, home_path],
            columns=schemas.SCHEDULE_STORE_COLUMNS,
        )
    finally:
        selected.unpersist()
    return _read_back_tables(spark, away_table, home_table)


def _team_day_games(
    schedule_table: DataFrame, team: str, extra: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A team's away and home day games from one scan of the schedule table.

    The rows where the team plays a day game in either role are selected with one
    filter that the source can apply itself, kept in memory (spilling to disk)
    for the two writes, and split by role from there. ``extra`` columns come along.
    """
    rows = schedule_table.select(*schemas.SCHEDULE_STORE_COLUMNS, *extra)
    selected = _materialize(schedule.team_day_games(rows, team))
    away = _evenly(schedule.away_day_games(selected, team))
    home = _evenly(schedule.home_day_games(selected, team))
    return away, home, selected


def day_games_to_keyed_store(
    schedule_table: DataFrame,
    team: str,
    away_table: str,
    home_table: str,
    key: tuple[str, ...] = ("game_date", "home_team", "game_number", "game_id"),
    clustering: tuple[str, ...] = (),
    provider: str | None = None,
) -> None:
    """Write a team's away and home day games into new tables of a keyed store.

    ``away_table`` and ``home_table`` are names in a catalog of the store (see
    :func:`ballpark.sources.tables.create_keyed_table`). A keyed store keeps one
    row per key. The default key ends in the schedule's own row id, so both games of a
    doubleheader and a game that was entered twice are all kept. Key columns that are
    not among the twelve schedule columns are stored too.
    """
    extra = tuple(c for c in (*key, *clustering) if c not in schemas.SCHEDULE_STORE_COLUMNS)
    away, home, selected = _team_day_games(schedule_table, team, extra)
    try:
        for frame, name in ((away, away_table), (home, home_table)):
            tables.create_keyed_table(frame, name, key=key, clustering=clustering, provider=provider)
    finally:
        selected.unpersist()


def write_games(lines: DataFrame, path: str, line_col: str = "line", keep: tuple[str, ...] = ()) -> None:
    """Parse game-log lines once and store the typed games as Parquet at a new path.

    The typed games are seven short columns instead of a long text line, so the
    team-season and statistics operators can be run over them again and again
    without re-reading and re-parsing the text. Fails on a malformed line, or if
    the path exists.
    """
    game_logs.parse_games(lines, line_col, keep).write.mode("errorifexists").parquet(path)


def team_seasons_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Team-season totals over both roles from raw game-log lines."""
    return seasons.team_seasons(game_logs.parse_games(lines, line_col))


def home_run_stats(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Pearson's r of home runs and winning percentage over all team-seasons,
    with the mean, population stddev and variance of both series. One row.

    Pearson's r is NaN for fewer than two team-seasons or a constant series. A malformed
    game-log line fails the job.
    """
    stats = statistics.summary(team_seasons_from_lines(lines, line_col))
    return stats.withColumn("pearson", F.coalesce("pearson", F.lit(float("nan"))))


def home_run_stats_both_sides(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """As :func:`home_run_stats`, over team-seasons with both away and home games."""
    games = game_logs.parse_games(lines, line_col)
    return statistics.summary(seasons.team_seasons_both_sides(games))


def home_run_stats_variants(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Both statistics side by side: ``all`` team-seasons and ``both_sides`` only.

    One scan, one shuffle to team-seasons, and one aggregation for both variants.
    """
    games = game_logs.parse_games(lines, line_col)
    totals = seasons.role_totals(games)
    per_season = seasons.pairs_to_seasons(totals, seasons.has_both_sides().alias("both_sides"))
    return statistics.summary_variants(per_season, {"all": F.lit(True), "both_sides": F.col("both_sides")})


def home_run_stats_by_season(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The statistics computed separately for each season, with its team-season count."""
    return statistics.summary_by(team_seasons_from_lines(lines, line_col), "season")


def home_run_stats_by_team(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The statistics computed separately for each team, over its seasons.

    Answers, team by team, whether its seasons with more home runs are its
    seasons with more wins; ``team_seasons`` is how many seasons each rests on.
    """
    return statistics.summary_by(team_seasons_from_lines(lines, line_col), "team")


def home_run_win_trend(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Least-squares line of winning percentage on home runs over all team-seasons."""
    return statistics.trend(team_seasons_from_lines(lines, line_col))
