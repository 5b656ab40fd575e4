"""Near-duplicate texts by SimHash fingerprints and covering bit masks.

Every text has a 64-bit fingerprint, and texts whose fingerprints differ in few bits link.
Links are found through masks that each keep some of the bits: fingerprints that agree in
what a mask keeps meet in its table. The masks are built so that for every choice of up to
``RADIUS`` bits one of them keeps none of these bits, so every pair within the radius meets.

Equal fingerprints count as one. A bucket where many different ones meet is dealt out again
by masks of the same kind over the bits that are still free, until it is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.components import connected_components
from ballpark.sources.workspace import Workspace

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
BITS = 64
#: A bucket with more different fingerprints is dealt out again, ``REFINED`` times at most;
#: then no more than 16 of the 64 bits are free, so no task compares more than 65,536.
BUCKET = 1 << 14
REFINED = 2
_CHUNK = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()  # for bytes both know ASCII only
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts = np.concatenate([[0], gaps + 1])[: len(words) - width + 1].tolist()
    ends = np.concatenate([gaps, [len(joined)]])[width - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), _CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[k : k + _CHUNK], ends[k : k + _CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def covering_masks(bits: list[int], radius: int = RADIUS) -> list[int]:
    """Masks over ``bits``; any ``radius`` of these are all left out by at least one mask.

    Each bit has a non-zero vector of radius + 1 ones and zeros, and so has each mask; a mask
    keeps the bits whose product with it is odd. Up to ``radius`` vectors always leave a
    non-zero one whose product with all of them is even.
    """
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << bit for i, bit in enumerate(bits) if ((i % vectors + 1) & mask).bit_count() % 2)
        for mask in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _finer(masks: list[int]) -> list[tuple[int, int]]:
    """Every mask with those that also keep some of the bits it leaves out."""
    return [(mask, mask | more) for mask in masks for more in covering_masks([b for b in range(BITS) if not mask >> b & 1])]


def _links(prints: np.ndarray, ids: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in a bucket; at most one less than its fingerprints."""
    found, left = [], np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[one]) <= radius
            found += [(int(ids[one]), int(ids[other])) for other in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return found


def _link_buckets(radius: int):
    """Links within the buckets of rows that are sorted by ``mask`` and ``kept``."""

    def batch_of(found: list) -> pa.RecordBatch:
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rest = ("mask", "kept", "print", "id"), None
        for batch in _with_end(batches):
            columns = [] if batch is None else [batch.column(c).to_numpy() for c in names]
            if rest is not None:
                columns = [np.concatenate([a, b]) for a, b in zip(rest, columns)] if columns else rest
            if not columns or not len(columns[0]):
                continue
            mask, kept, prints, ids = columns
            prints = prints.view(np.uint64)  # the bits of a negative number are not those of its sign and size
            edges = np.flatnonzero((mask[1:] != mask[:-1]) | (kept[1:] != kept[:-1])) + 1
            edges = np.concatenate([[0], edges, [len(mask)]])
            if batch is not None:  # the last bucket may go on in the next batch
                rest = [c[edges[-2] :] for c in columns]
                edges = edges[:-1]
            sizes = np.diff(edges)
            # Most buckets hold two fingerprints; these are compared all at once.
            two = edges[:-1][sizes == 2]
            near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius]
            found = list(zip(ids[near].tolist(), ids[near + 1].tolist()))
            for start, size in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                found += _links(prints[start : start + size], ids[start : start + size], radius)
            yield batch_of(found)

    return link


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text) for text in batch.column("body").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """One row per row of ``documents``: ``key``, ``fingerprint`` and ``component_id``.

    Documents link when their fingerprints differ in at most ``radius`` bits, 3 or fewer;
    ``component_id`` is the smallest key reachable by links, the document's own included. A
    null text or one without words has fingerprint zero and links like any other. Rows with
    equal keys count as one document; a row with a null key links with nothing.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"radius must be from 0 to {RADIUS}")
    work = Workspace(documents.sparkSession, "simhash")
    spark = documents.sparkSession
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    prints = work.store(texts.mapInArrow(_fingerprints, "id long, print long"), "fingerprints")
    own = prints.where("id IS NOT NULL")
    different = work.store(own.groupBy("print").agg(F.min("id").alias("id")), "different")

    masks = covering_masks(list(range(BITS)))
    rows = different.select("print", "id", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    same = own.groupBy("id").agg(F.min("print").alias("p"), F.max("print").alias("q")).where("p <> q")
    links = None
    for level in range(REFINED + 1):
        crowded = F.lit(level < REFINED) & (F.col("size") > BUCKET)
        rows = rows.withColumn("kept", F.col("print").bitwiseAND(F.col("mask")))
        sizes = work.store(rows.groupBy("mask", "kept").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
        met = rows.join(sizes, ["mask", "kept"]).select("mask", "kept", "print", "id", "size")
        small = met.where(~crowded).drop("size")
        sorted_rows = small.repartition("mask", "kept").sortWithinPartitions("mask", "kept", "print")
        found = work.store(sorted_rows.mapInArrow(_link_buckets(radius), "a long, b long").distinct(), "links")
        links = found if links is None else links.unionAll(found)
        if sizes.where(crowded).isEmpty():
            break
        finer = _finer(masks)
        masks = sorted({mask for _, mask in finer})
        table = spark.createDataFrame([(_signed(a), _signed(b)) for a, b in finer], "mask long, finer long")
        again = met.where(crowded).join(F.broadcast(table), "mask")
        rows = work.store(again.select("print", "id", F.col("finer").alias("mask")).distinct(), "crowded")

    # A key with two texts has two fingerprints, which it connects.
    ends = same.select(F.explode(F.array("p", "q")).alias("print"), F.col("id").alias("b")).join(different, "print")
    groups = connected_components(links.unionAll(ends.select(F.col("id").alias("a"), "b")))
    classes = different.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    hexadecimal = F.lpad(F.lower(F.hex("print")), 16, "0")
    return prints.join(classes, "print", "left").select(
        F.col("id").alias(key), hexadecimal.alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"),
    )
