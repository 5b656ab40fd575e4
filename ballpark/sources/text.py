"""Text folders: read one row per line, write one line per row.

Writes never overwrite: a target that already exists fails the write and is left
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballpark.sources.paths import path_exists


def read_text(spark: SparkSession, path: str | list[str], recursive: bool = True) -> DataFrame:
    """Every line of every file under ``path`` as one row of column ``value``.

    Lines are kept as they are: no trimming, quote handling or header skipping.
    With ``recursive`` files in nested folders are read as well, and folder names
    are not turned into columns.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path)


def write_text(lines: DataFrame, path: str, column: str | None = None) -> None:
    """Write one line per row into a new folder; fail if the folder exists.

    The column is written as it is, with no quoting or escaping. An empty input
    still creates the folder.
    """
    column = column or lines.columns[0]
    lines.select(column).write.mode("errorifexists").text(path)


def check_new_folders(spark: SparkSession, folders: list[str]) -> None:
    """Fail if any of the folders already exists."""
    for path in folders:
        if path_exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")


def write_text_folders(spark: SparkSession, parts: list[tuple[DataFrame, str]]) -> None:
    """Write several text folders in order, checking first that none exists.

    Checking all targets before the first write means a clash leaves no folder
    half-done behind.
    """
    check_new_folders(spark, [path for _, path in parts])
    for frame, path in parts:
        write_text(frame, path)

