"""Schedule tables: read by column name, create new tables without overwriting.

Where the schedule lives is a parameter: a catalog table name, a file path with a
format (Parquet by default), or any DataFrame source given by format and options
(for example a key-value store's Spark connector). Columns are always selected by
name, so a store that returns them in another order reads the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ballpark import schemas


def read_table(
    spark: SparkSession,
    table: str | None = None,
    path: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table by catalog name, or a source by format, options and path."""
    if table is not None:
        return spark.table(table)
    reader = spark.read.format(format).options(**(options or {}))
    return reader.load(path) if path is not None else reader.load()


def read_schedule_table(
    spark: SparkSession,
    table: str | None = None,
    path: str | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The twelve schedule columns, selected by name, in the store's order.

    Values are unchanged: nulls stay null, empty strings stay empty, case and
    spaces are kept, and rows alike in every column are all kept.
    """
    frame = read_table(spark, table=table, path=path, format=format, options=options)
    return frame.select(*schemas.SCHEDULE_STORE_COLUMNS)


def create_table(
    frame: DataFrame,
    table: str,
    format: str = "parquet",
    path: str | None = None,
    columns: Sequence[str] | None = None,
) -> None:
    """Create a new catalog table holding every row of ``frame``; fail if it exists.

    ``columns`` fixes the column order of the new table. No key is imposed, so
    rows that agree in a key-like column, or in all columns, are all stored. With
    ``path`` the table's files go to that location instead of the warehouse.
    """
    spark = frame.sparkSession
    if spark.catalog.tableExists(table):
        raise FileExistsError(f"table already exists: {table}")
    if columns is not None:
        frame = frame.select(*columns)
    writer = frame.write.format(format).mode("errorifexists")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def check_new_tables(spark: SparkSession, names: Sequence[str]) -> None:
    """Fail if any of the tables already exists."""
    for name in names:
        if spark.catalog.tableExists(name):
            raise FileExistsError(f"table already exists: {name}")


def create_tables(parts: list[tuple[DataFrame, str]], format: str = "parquet", paths: Sequence[str | None] | None = None,
                  columns: Sequence[str] | None = None) -> None:
    """Create several new tables in order, checking first that none exists."""
    if not parts:
        return
    check_new_tables(parts[0][0].sparkSession, [name for _, name in parts])
    paths = list(paths) if paths is not None else [None] * len(parts)
    for (frame, name), path in zip(parts, paths, strict=True):
        create_table(frame, name, format=format, path=path, columns=columns)


def create_keyed_table(
    frame: DataFrame,
    table: str,
    key: Sequence[str],
    clustering: Sequence[str] = (),
    provider: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Create a table in a keyed store through a catalog, then fill it.

    ``table`` is a multi-part name in a catalog registered with the session (for
    a wide-column store, the connector's catalog, such as ``store.keyspace.name``).
    ``key`` are the partition-key columns and ``clustering`` the clustering
    columns; rows with the same full key overwrite each other in such a store, so
    the caller picks a key that is unique for the data. Fails if the table exists.
    """
    writer = frame.writeTo(table)
    if provider is not None:
        writer = writer.using(provider)
    writer = writer.partitionedBy(*[frame[c] for c in key])
    if clustering:
        writer = writer.tableProperty("clustering_key", ",".join(f"{c}.asc" for c in clustering))
    for k, v in (properties or {}).items():
        writer = writer.tableProperty(k, v)
    writer.create()


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder that keeps each table as ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
