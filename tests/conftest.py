from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("game_logs", "schedule_lines", "game_schedule")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ballpark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="ballpark-warehouse-"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests name their own shared folder only when the session has none.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ballpark-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    return value


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_bag(frame, sql: str, data_dir: str) -> None:
    rel = duck(data_dir).sql(sql)
    assert frame.columns == rel.columns
    assert as_bag(frame.collect()) == as_bag(rel.fetchall())


# Made-up game-log fixture: 54 fields of "0" with the read positions set.
GOLDEN_GAMES = [
    # date, visitor, host, visitor score, host score, visitor HR, host HR
    ("20140401", "AAA", "BBB", 5, 3, 2, 1),
    ("20140402", "BBB", "AAA", 2, 4, 0, 1),
    ("20140403", "AAA", "CCC", 1, 1, 0, 1),
    ("20140404", "CCC", "BBB", 6, 2, 3, 0),
    ("20141005", "DDD", "AAA", 7, 0, 2, 0),
    ("20150401", "AAA", "BBB", 9, 10, 1, 4),
    ("20150402", "BBB", "AAA", 3, 2, 1, 0),
    ("20150402", "BBB", "AAA", 3, 2, 1, 0),
    ("20150403", "AAA", "EEE", 4, 1, 2, 0),
]


def game_line(date, visitor, host, vs, hs, vhr, hhr, quoted=True, n_fields=54, extra=()) -> str:
    fields = ["0"] * max(n_fields, 54)
    q = (lambda s: f'"{s}"') if quoted else (lambda s: s)
    fields[0] = q(date)
    fields[3] = q(visitor)
    fields[6] = q(host)
    fields[9] = str(vs)
    fields[10] = str(hs)
    fields[25] = str(vhr)
    fields[53] = str(hhr)
    return ",".join([*fields[:n_fields], *extra])


def lines_frame(spark, lines: list[str], column: str = "line"):
    return spark.createDataFrame([(line,) for line in lines], f"{column} string")



def golden_lines(spark, quoted=True, **kw):
    return lines_frame(spark, [game_line(*g, quoted=quoted, **kw) for g in GOLDEN_GAMES])
