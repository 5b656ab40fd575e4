"""Helpers the corpus operators share: words, word hashes, stored tables, rows by key, row positions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.sources.paths import new_output_dir

#: What separates words: a space, or one of the controls tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Size of the bit table that says which keys a table may have.
KEY_BITS = 1 << 26


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text in order; no words for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word of a text, in order."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def window_hashes(hashes: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` neighbouring entries of an array of hashes."""
    return F.when(
        F.size(hashes) >= width,
        F.transform(
            F.sequence(F.lit(0), F.size(hashes) - width),
            lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


#: Makes Spark delete a query's shuffle files as soon as the query has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as a table in the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs no more than its own
    tasks, and the shuffle files behind the table are deleted once it is written. The
    folder is new for every call and stays until the shared folder is cleared.
    """
    spark = frame.sparkSession
    path = new_output_dir(spark, label)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(frame.schema).parquet(path)


def key_slot(key: str) -> Column:
    """The place of a whole number in a bit table of keys."""
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(KEY_BITS))


def key_bits(keys: DataFrame, key: str) -> np.ndarray:
    """A bit for every slot that a ``key`` of the table has; its size does not grow with the table."""
    slot = key_slot(key)
    parts = keys.groupBy(F.floor(slot / 32768).alias("part")).agg(F.bitmap_construct_agg(slot % 32768).alias("bits"))
    bits = np.zeros((KEY_BITS // 32768, 4096), np.uint8)
    for row in parts.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def split_by_key(frame: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``frame`` whose ``key`` may be in ``keys``, and the others, whose key is not.

    Few rows without a match are among the first. A join of these alone leaves the others
    where they are, so long rows without a match are never shuffled.
    """
    bits = frame.sparkSession.sparkContext.broadcast(key_bits(keys, key))

    def known(slots: pd.Series) -> pd.Series:
        slot = slots.to_numpy()
        return pd.Series((bits.value[slot >> 3] >> (slot & 7) & 1).astype(bool))

    may_match = F.pandas_udf(known, "boolean")(key_slot(key))
    return frame.where(may_match), frame.where(~may_match)


def without_keys(frame: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``frame`` whose ``key`` is not in ``keys``; a null key is in no table."""
    perhaps, others = split_by_key(frame, keys, key)
    return others.unionAll(perhaps.join(keys.select(key), key, "left_anti").select(frame.columns))


def positions(frame: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's place (from 0, without gaps) among the rows with equal ``keys``.

    Rows are sorted into even ranges over all tasks, so one key may hold any share of
    them. A row's place is its place in its range plus what earlier ranges hold of its key;
    only those counts, one per range and key in it, go through a window.
    """
    ranged = frame.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    ranged = stored(
        ranged.withColumn("_row", F.monotonically_increasing_id()), "positions"
    ).withColumn("_range", F.shiftright("_row", 33))
    same_key = " AND ".join(f"p.{key} <=> r.{key}" for key in keys)
    counts = ranged.groupBy("_range", *keys).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    starts = counts.selectExpr(
        "*",
        f"coalesce(sum(_n) OVER (PARTITION BY {', '.join(keys)} ORDER BY _range"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _before",
    )
    joined = ranged.alias("r").join(starts.alias("p"), F.expr(f"p._range = r._range AND {same_key}"))
    place = F.col("r._row") - F.col("p._first") + F.col("p._before")
    return joined.select(*(F.col(f"r.{c}") for c in frame.columns), place.alias(name))
