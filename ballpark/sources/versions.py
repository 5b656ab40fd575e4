"""Tables that are published version by version and never overwritten.

A version is a folder ``versions/batch_id=<n>/run=<id>`` under the table's root, written
whole; a record under ``records`` then names it. Readers only see versions with a record,
so one that was being written when its job stopped never shows, and a batch that is run
again publishes under a new run id. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.sources.paths import path_exists

#: Folder of the small records that name finished versions.
RECORDS = "records"


def _version(root: str, batch_id: int, run: str) -> str:
    return f"{root}/versions/batch_id={batch_id}/run={run}"


def write_version(frame: DataFrame, root: str, batch_id: int, run: str | None = None) -> None:
    """Write a version whole, then a record that names it."""
    spark, run = frame.sparkSession, run or uuid.uuid4().hex
    frame.write.mode("errorifexists").parquet(_version(root, batch_id, run))
    record = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(run).alias("run"))
    record.write.mode("append").parquet(f"{root}/{RECORDS}")


def finished_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """One row per finished batch, ``batch_id`` and ``run``; None before the first one."""
    if not path_exists(spark, f"{root}/{RECORDS}"):
        return None
    records = spark.read.schema("batch_id long, run string").parquet(f"{root}/{RECORDS}")
    return records.groupBy("batch_id").agg(F.max("run").alias("run"))


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest version published under ``root``."""
    finished = finished_versions(spark, root)
    if finished is None:
        raise FileNotFoundError(f"nothing published under {root}")
    newest = finished.agg(F.max(F.struct("batch_id", "run")).alias("v")).first()["v"]
    return spark.read.parquet(_version(root, newest["batch_id"], newest["run"]))


def read_changes(spark: SparkSession, root: str, key: Sequence[str]) -> DataFrame:
    """A table whose versions each hold only the rows that changed: the newest row of each key."""
    columns = read_latest(spark, root).schema
    schema = f"{', '.join(f'`{c.name}` {c.dataType.simpleString()}' for c in columns)}, batch_id long, run string"
    rows = spark.read.schema(schema).parquet(f"{root}/versions")
    rows = rows.join(finished_versions(spark, root), ["batch_id", "run"], "left_semi")
    rest = [c for c in columns.names if c not in key]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("row"))
    return newest.select(*(F.col(c) if c in key else F.col("row")[c].alias(c) for c in columns.names))
