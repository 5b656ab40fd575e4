"""Intermediate tables of a job, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballpark.sources.paths import new_output_dir

#: Makes Spark delete a query's shuffle files as soon as the query has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder for one run of a job, under the session's shared folder.

    A stored table cuts the lineage: later steps start from its files, so a lost executor
    costs no more than its own tasks. Tables that no later step or result reads can be
    dropped; only tables that this object wrote are ever deleted.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_output_dir(spark, label)
        self._tables: list[tuple[DataFrame, str]] = []
        self._count = 0

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` as Parquet and read it back; its shuffle files are deleted then."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        before = self.spark.conf.get(_CLEAN_UP, "false")
        self.spark.conf.set(_CLEAN_UP, "true")
        try:
            frame.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEAN_UP, before)
        table = self.spark.read.schema(frame.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of stored tables; anything else is left alone."""
        for path in [path for table, path in self._tables if any(table is own for own in tables)]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._tables = [(table, path) for table, path in self._tables if not any(table is own for own in tables)]
