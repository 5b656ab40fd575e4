"""Cut a corpus into shards of nearly equal size, keeping equal texts together.

Texts are ordered by their hash. Neighbours in that order form units that a shard takes
whole; equal texts have equal hashes and so share a unit. The smallest shard capacity
that works is found by binary search, filling shards greedily for each capacity tried,
and the order is cut where the last such filling starts a new shard. A unit larger than
an even share would set the capacity for all; it is a shard of its own, and the search
covers the others.

Everything is a column expression or a SQL aggregate, so no document leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.common import let, positions, stored

#: Bits of the hash that name a unit. The 65,536 sizes are all that one task ever holds,
#: whatever the size of the corpus; a shard is off the even size by one unit at most.
UNIT_BITS = 16


def _greedy(sizes: Column, capacity: Column, shards: int) -> Column:
    """Fill shards in order, none above ``capacity``; returns the places where new ones start.

    The last units get a shard each where some of the ``shards`` would stay empty otherwise.
    """
    start = F.struct(
        F.lit(0).cast("long").alias("fill"), F.lit(0).alias("at"), F.array().cast("array<int>").alias("cuts")
    )

    def add(s: Column, size: Column) -> Column:
        unused = shards - 1 - F.size(s["cuts"])
        needed = (s["at"] > 0) & (unused > 0) & (F.size(sizes) - s["at"] <= unused)
        full = (s["fill"] + size > capacity) | needed
        return F.struct(
            F.when(full, size).otherwise(s["fill"] + size).alias("fill"),
            (s["at"] + 1).alias("at"),
            F.when(full, F.array_append(s["cuts"], s["at"])).otherwise(s["cuts"]).alias("cuts"),
        )

    return F.aggregate(sizes, start, add, lambda s: s["cuts"])


def _smallest_capacity(sizes: Column, shards: int) -> Column:
    """The least capacity with which a greedy filling needs no more than ``shards`` shards."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    largest = F.array_max(sizes)
    low = F.greatest(largest, F.ceil(total / shards).cast("long"))
    bounds = F.struct(low.alias("low"), (low + largest).alias("high"))

    def halve(s: Column, _: Column) -> Column:
        return let(
            F.floor((s["low"] + s["high"]) / 2).cast("long"),
            lambda middle: F.when(s["low"] >= s["high"], s)
            .when(
                F.size(_greedy(sizes, middle, shards)) < shards,
                F.struct(s["low"].alias("low"), middle.alias("high")),
            )
            .otherwise(F.struct((middle + 1).alias("low"), s["high"].alias("high"))),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda s: s["high"])


def large_units(units: DataFrame, shards: int) -> list[int]:
    """The units that are larger than an even share of what the larger ones leave."""
    left = units.agg(F.sum("size")).first()[0] or 0
    large = []
    for row in units.orderBy(F.desc("size"), "unit").limit(shards - 1).collect():
        if row["size"] * (shards - len(large)) <= left:
            break
        large.append(row["unit"])
        left -= row["size"]
    return large


def cut_points(units: DataFrame, shards: int) -> list[int]:
    """The units at which shards 1, 2, ... start, from rows of ``unit`` and ``size``."""
    ordered = units.agg(F.sort_array(F.collect_list(F.struct("unit", "size"))).alias("units"))
    cuts = ordered.select(
        let(
            F.col("units")["size"],
            lambda sizes: let(_smallest_capacity(sizes, shards), lambda capacity: _greedy(sizes, capacity, shards)),
        ).alias("cuts"),
        "units",
    ).select(F.transform("cuts", lambda at: F.get(F.col("units"), at)["unit"]).alias("cuts"))
    return cuts.first()["cuts"] or []


def shard(documents: DataFrame, shards: int = 8, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Assign every row of ``documents`` to one of ``shards`` shards of nearly equal bytes.

    Returns per row: ``key``, ``size`` (UTF-8 bytes of the text, plus 1; a null text has
    none), ``text_crc32``, ``shard`` from 0 and ``slot``, the row's place in its shard.
    Equal texts share a shard, also where that makes it larger than the others; null and
    empty texts count as equal. Rows with equal keys take neighbouring slots.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        documents.select(
            F.col(key).alias(key),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(body), 64 - UNIT_BITS).cast("int").alias("unit"),
        ),
        "shards",
    )
    units = stored(rows.groupBy("unit").agg(F.sum("size").alias("size")), "units")
    large = large_units(units, shards)
    others = shards - len(large)
    starts = cut_points(units.where(~F.col("unit").isin(large)), others)
    number = sum((F.when(F.col("unit") >= start, 1).otherwise(0) for start in starts), F.lit(0))
    for place, unit in enumerate(large, others):
        number = F.when(F.col("unit") == unit, place).otherwise(number)
    return positions(
        rows.withColumn("shard", number.cast("int")), ["shard"], ["unit", key, "text_crc32"], "slot"
    ).drop("unit")
