"""Exact join of documents whose sets of word n-grams (shingles) are similar enough.

Two sets of sizes a and b reach a Jaccard similarity of p percent when they share at
least ceil(p (a + b) / (100 + p)) shingles. How that is found depends on the size:

- Small sets write out every subset of the size that a partner must share. Sets that meet
  in a subset are linked; nothing is left to compare.
- Large sets would have too many subsets. They are found through inverted lists of
  shingles. A pair found is refused by short sketches of both sets, or compared in full.
  Only the rarest shingles of a set are listed: as many as it takes for two similar sets
  to meet in one. A list knows how many rarer shingles each set has. Sets with too many of
  them to share enough are no pair, and the set with the fewest, the one most like the
  others, is compared first: what links with it need not be paired any more.

The boundary is the size up to which writing subsets costs less than reading the sets
that lists bring up. Sets that are equal count as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.common import key_bits, key_slot, split_by_key, stored
from ballpark.llm.components import connected_components
from ballpark.llm.hashing import mix, window_sets, word_blocks
from ballpark.sources.workspace import Workspace

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: How many frequent shingles the list order knows. It bounds what every worker holds and
#: changes only how short the lists are, never which pairs are found.
FREQUENT_SHINGLES = 1 << 20

#: Bits of the parity sketch by which most pairs are refused before their sets are read.
SKETCH_BITS = 1 << 12


def shared_needed(a: int, b: int, percent: int) -> int:
    """How many shingles sets of these sizes share at least when they are similar."""
    return -(-percent * (a + b) // (100 + percent))


def _partners(size: int, percent: int, most: int) -> range:
    return range(-(-percent * size // 100), min(100 * size // percent, most) + 1)


def _listed(size: int, percent: int) -> int:
    """How many of a set's shingles go into inverted lists."""
    return size - -(-percent * size // 100) + 1


def boundary(percent: int) -> int:
    """The largest size up to which subsets cost less than lists.

    A subset costs one row. A listed shingle costs a row and the reading of two sets.
    """
    size = 0
    while True:
        following = size + 1
        subsets = sum(
            comb(following, shared_needed(following, other, percent))
            for other in _partners(following, percent, 2 * following)
        )
        if subsets > _listed(following, percent) * (1 + 2 * following):
            return size
        size = following


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """For every value of the hashes' low bits, whether an odd number of them has it.

    A shingle that only one of two sets has changes one bit, so the sets differ in at
    least as many shingles as their sketches in bits.
    """
    odd = np.bincount((tokens & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _subset_keys(tokens: np.ndarray, percent: int, most: int) -> list[int]:
    """A hash of every subset that a similar set of up to ``most`` shingles would share."""
    size, keys = len(tokens), []
    values = [int(t) for t in tokens]
    total = sum(values)
    for other in _partners(size, percent, most):
        shared = shared_needed(size, other, percent)
        salt = min(size, other) * 0x9E3779B97F4A7C15 + max(size, other) * 0xC2B2AE3D27D4EB4F
        for left_out in combinations(values, size - shared):
            key = ((total - sum(left_out)) * 0xD6E8FEB86659FD93 + salt) & (2**64 - 1)
            # The lowest bit tells whether this set is of the smaller of the two sizes.
            keys.append((key - 2**64 if key >= 2**63 else key) & ~1 | (size <= other))
    return keys


def frequent_shingles(texts: DataFrame, width: int, most: int = FREQUENT_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of ``texts`` (``body``), sorted, with their counts.

    Counts start from shingles that repeat within a block of rows; one that never does is
    rare. The least count kept is the one that leaves at most ``most`` shingles.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own for block in word_blocks(batch.column("body")) for own in window_sets(block, width)]
            found, counts = np.unique(np.concatenate(sets), return_counts=True)
            again = counts > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[again].view(np.int64)), pa.array(counts[again])], ["shingle", "n"]
            )

    counted = texts.select("body").mapInArrow(repeated, "shingle long, n long")
    counted = stored(counted.groupBy("shingle").agg(F.sum("n").alias("n")), "frequent")
    scale = F.floor(F.log2("n")).cast("int")
    kept, least = 0, 62
    for row in sorted(counted.groupBy(scale.alias("scale")).count().collect(), reverse=True):
        kept += row["count"]
        if kept > most:
            break
        least = row["scale"]
    top = counted.where(F.col("n") >= 2**least).toArrow()  # two numbers a row, never Python objects
    shingle = top.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], top.column("n").to_numpy()[order]


def _index(texts: DataFrame, width: int, percent: int, small: int) -> DataFrame:
    """Per row its set's size and digest, what it lists, and the subsets a small set writes out.

    Rows that list shingles have a ``sketch`` too; it is null for the others.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts, width))
    listed_from = -(-percent * (small + 1) // 100)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in batches:
            sizes, d1, d2, listed, subsets, sketches = [], [], [], [], [], []
            for block in word_blocks(batch.column("body")):
                sets = window_sets(block, width)
                values = np.concatenate(sets)
                count = np.zeros(len(values), np.int64)
                if len(known) and len(values):
                    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                    count = np.where(known[at] == values, counts[at], 0)
                end = 0
                for own in sets:
                    start, end, size = end, end + len(own), len(own)
                    sizes.append(size)
                    d1.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
                    d2.append(int(mix(~own).sum(dtype=np.uint64).view(np.int64)))
                    rarest = np.argsort(count[start:end], kind="stable")[: _listed(size, percent)]
                    lists = size >= max(listed_from, 1)
                    listed.append(own[rarest if lists else rarest[:0]].view(np.int64))
                    sketches.append(_sketch(own) if lists else None)
                    subsets.append(_subset_keys(own, percent, small) if 0 < size <= small else [])
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(sizes, pa.int32()), pa.array(d1, pa.int64()),
                    pa.array(d2, pa.int64()), pa.array(listed, longs), pa.array(subsets, longs),
                    pa.array(sketches, longs),
                ],
                ["id", "n", "d1", "d2", "listed", "subsets", "sketch"],
            )

    return texts.mapInArrow(
        index,
        "id long, n int, d1 long, d2 long, listed array<bigint>, subsets array<bigint>, sketch array<bigint>",
    )


def _shingle_sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The whole sets, as ``id`` and ``shingles``, of the ``wanted`` ids and of a few more."""
    bits = texts.sparkSession.sparkContext.broadcast(key_bits(wanted, "id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((bits.value[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            for block in word_blocks(batch.column("body")):
                sets = [own.view(np.int64) for own in window_sets(block, width)]
                rows = batch.column("id").slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([rows, pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    rows = texts.where("id IS NOT NULL").select("id", "body", key_slot("id").alias("slot"))
    return rows.mapInArrow(cut, "id long, shingles array<bigint>")


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sketches differ in no more bits than similar sets differ in shingles."""
    left, right = sketches.toDF("a", "left_n", "left"), sketches.toDF("b", "right_n", "right")
    bits = F.zip_with("left", "right", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where((100 - percent) * (F.col("left_n") + F.col("right_n")) >= (100 + percent) * differ)
        .select("a", "b")
        .distinct()
    )


def _compare(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, percent: int, work: Workspace) -> DataFrame:
    """Those of the candidate ``pairs`` (``a``, ``b``) whose whole sets are similar, as a stored table."""
    candidates = work.store(pairs.distinct(), "candidates")
    own, _ = split_by_key(sketches, candidates.select(F.explode(F.array("a", "b")).alias("id")), "id")
    pairs = work.store(_plausible(candidates, own, percent), "candidates")
    work.drop(candidates)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    # Only the texts in some pair are cut into shingles again, and no text is shuffled.
    found = work.store(_shingle_sets(texts, wanted, width), "sets")
    left, right = found.toDF("a", "left"), found.toDF("b", "right")
    both = F.size(F.array_intersect("left", "right"))
    similar = (
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * both >= percent * (F.size("left") + F.size("right") - both))
        .select("a", "b")
    )
    similar = work.store(similar, "similar")
    work.drop(pairs, found)
    return similar


def _meet(x: str, y: str, percent: int) -> Column:
    """Whether sets may be similar that meet first in this shingle; each has ``n`` shingles, ``pos`` of them rarer."""
    both = F.col(f"{x}.n") + F.col(f"{y}.n")
    enough = lambda own: (100 + percent) * (F.col(f"{own}.n") - F.col(f"{own}.pos")) >= percent * both
    return enough(x) & enough(y)


def _apart(entries: DataFrame, percent: int, small: int) -> DataFrame:
    """Pairs of list entries from different groups (``part``) that may be similar, as ``a`` and ``b``.

    Which sizes and places in a list go together is found first, then which groups have
    entries there, and only then their entries. So entries of one group are never paired.
    """
    place = ["token", "n", "pos"]
    places = entries.groupBy(place).agg(F.min("part").alias("p"), F.max("part").alias("q"))
    together = places.alias("x").join(
        places.alias("y"),
        (F.col("x.token") == F.col("y.token"))
        & _meet("x", "y", percent)
        & (F.greatest("x.n", "y.n") > small)
        & (F.least("x.p", "y.p") < F.greatest("x.q", "y.q")),
    )
    together = together.select("x.token", "x.n", "x.pos", F.col("y.n").alias("n2"), F.col("y.pos").alias("pos2"))
    groups = entries.select(*place, "part").distinct()
    others = groups.toDF("token", "n2", "pos2", "part2")
    met = together.join(groups, place).join(others, ["token", "n2", "pos2"]).where("part < part2")
    left = entries.select(*place, "part", F.col("id").alias("a"))
    right = entries.select("token", "n", "pos", "part", "id").toDF("token", "n2", "pos2", "part2", "b")
    return met.join(left, [*place, "part"]).join(right, ["token", "n2", "pos2", "part2"]).select("a", "b")


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted list entries, drop those whose token no entry next to them has.

    Most shingles stand in one document only. The first and last entry of a batch stay.
    An entry that repeats the one before it, from a row that is in the table twice, goes too.
    """
    for batch in batches:
        token, *own = (batch.column(name).to_numpy() for name in ("token", "id", "n", "pos"))
        same = np.concatenate([[True], token[1:] == token[:-1], [True]])
        again = np.logical_and.reduce([same[1:-1], *(column[1:] == column[:-1] for column in own)])
        again = np.concatenate([[False], again])[: len(token)]
        yield batch.filter(pa.array((same[1:] | same[:-1])[: len(token)] & ~again))


def similar_documents(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per row of ``documents``: ``key``, ``n_shingles`` and ``component_id``.

    Documents link when ``100 * intersection >= percent * union`` for their sets of
    ``width``-word shingles; ``component_id`` is the smallest key reachable by links, the
    document's own included. No link that decides a component is missed, but a link inside
    a component that is already known is not looked for, so large groups of near copies
    never turn into all their pairs. Texts without words link with nothing. Rows with
    equal keys count as one document. A row with a null key links with nothing.
    """
    small, work = boundary(percent), Workspace(documents.sparkSession, "similar")
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    indexed = work.store(_index(texts, width, percent, small), "indexed")

    # One representative for all equal sets; links are looked for among these only.
    same = ["n", "d1", "d2"]
    members = indexed.where("n > 0 AND id IS NOT NULL")
    classes = work.store(members.groupBy(same).agg(F.min("id").alias("id")), "classes")
    copies = members.select("id", *same).join(classes, [*same, "id"], "left_anti")
    perhaps, reps = split_by_key(members, copies, "id")
    reps = reps.unionAll(perhaps.join(classes, [*same, "id"], "left_semi").select(members.columns))
    classes = classes.withColumnRenamed("id", "rep")
    # A key that is there twice with different texts has a sketch for each text.
    sketches = members.where("sketch IS NOT NULL").select("id", "n", "sketch")

    # Small sets: all that meet in a subset link with its first set of the smaller size.
    met = reps.select("id", F.explode("subsets").alias("key")).select(
        "id", F.shiftright("key", 1).alias("subset"), F.col("key").bitwiseAND(1).alias("smaller")
    )
    firsts = (
        met.groupBy("subset")
        .agg(F.min(F.when(F.col("smaller") == 1, F.col("id"))).alias("first"), F.max("id").alias("last"), F.min("id").alias("least"))
        .where("first IS NOT NULL AND least <> last")
    )
    links = met.join(firsts, "subset").select(F.col("id").alias("a"), F.col("first").alias("b")).where("a <> b")

    # Large sets: first each against the entry of every list that has the fewest rarer shingles ...
    entries = reps.select("id", F.col("n").cast("long").alias("n"), F.posexplode("listed").alias("pos", "token"))
    entries = entries.repartitionByRange("token", "id").sortWithinPartitions("token", "id", "n", "pos")
    entries = work.store(entries.mapInArrow(_with_neighbours, entries.schema), "lists")
    heads = entries.groupBy("token").agg(F.min(F.struct("pos", "id", "n")).alias("head"), F.count("*").alias("entries"))
    listed, entries = entries, work.store(entries.join(heads.where("entries > 1").drop("entries"), "token"), "lists")
    work.drop(listed)
    with_heads = entries.alias("x").where(
        (F.col("id") != F.col("head.id")) & _meet("x", "head", percent) & (F.greatest("x.n", "head.n") > small)
    ).select(F.col("head.id").alias("a"), F.col("id").alias("b"))
    links = work.store(links.unionAll(_compare(with_heads, sketches, texts, width, percent, work)), "links")

    # ... then the pairs in a list that these links have not brought together.
    groups = work.store(connected_components(links), "groups")
    grouped = entries.join(groups, "id", "left").withColumn("part", F.coalesce("component", "id"))
    mixed = grouped.groupBy("token").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q")
    rest = grouped.where(F.struct("pos", "id", "n") != F.col("head")).join(mixed, "token", "left_semi")
    grouped = work.store(rest.select("token", "id", "n", "pos", "part"), "lists")
    apart = _apart(grouped, percent, small)
    links = links.unionAll(_compare(apart, sketches, texts, width, percent, work))

    groups = connected_components(links).withColumnRenamed("id", "rep")
    named = classes.join(groups, "rep", "left").select(*same, F.coalesce("component", "rep").alias("class"))
    result = indexed.join(named, same, "left").select(
        F.col("id").alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("class", "id")).alias("component_id"),
    )
    result = work.store(result, "documents")
    work.drop(indexed, entries, grouped)
    return result
