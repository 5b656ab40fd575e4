"""Find long passages that repeat, with a sparse suffix array over all documents.

A suffix is the rest of a text from one of its words on. Only suffixes that start at
minimisers are kept: words whose five-word window has the smallest hash among sixteen
neighbouring windows. The choice depends on nothing but these words, so copies of a
passage keep the same suffixes. They are sorted by a hash of their first 32 words, which
puts suffixes that begin alike next to each other. Only around these can a long passage
repeat; there every window of the least length is sorted in the same way, so each meets
an equal one from an earlier place if there is any. Windows that overlap at the same
distance from their earlier copies are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.common import stored
from ballpark.llm.hashing import minimisers, window_hashes, word_blocks

#: Passages of at least this many words are found, all of them.
MIN_WORDS = 50
MINIMISER_WORDS = 5
NEIGHBOURS = 16
#: Words by which sorted suffixes are compared. A minimiser lies within the first 16 words
#: of every passage of 50, so 32 more words of the passage follow it.
COMPARED_WORDS = 32


_PLACE = "digest long, id long, at int"


def _places(digests: np.ndarray, ids: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(digests.view(np.int64)), pa.array(ids, pa.int64()), pa.array(at.astype(np.int32))], ["digest", "id", "at"]
    )


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for block in word_blocks(batch.column("body")):
            at = minimisers(block.hashes, MINIMISER_WORDS, NEIGHBOURS)
            row = np.searchsorted(block.offsets, at, "right") - 1
            whole = at + COMPARED_WORDS <= block.offsets[row + 1]
            at, row = at[whole], row[whole]
            starts = window_hashes(block.hashes, COMPARED_WORDS)[at]
            yield _places(starts, ids[block.first + row], at - block.offsets[row])


def _windows(words: int):
    """Every window of ``words`` words that can hold one of the ``asked`` suffixes near its start."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asked = batch.column("id").to_numpy(), batch.column("asked")
            numbers, places = asked.value_parent_indices().to_numpy(), asked.flatten().to_numpy()
            for block in word_blocks(batch.column("body")):
                own = slice(*np.searchsorted(numbers, [block.first, block.last]))
                begins = block.offsets[numbers[own] - block.first]
                at = places[own] + begins
                change = np.zeros(len(block.hashes) + 1, np.int64)
                np.add.at(change, np.maximum(at - NEIGHBOURS + 1, begins), 1)
                np.add.at(change, at + 1, -1)
                at = np.flatnonzero(np.cumsum(change))
                row = np.searchsorted(block.offsets, at, "right") - 1
                whole = at + words <= block.offsets[row + 1]
                at, row = at[whole], row[whole]
                yield _places(window_hashes(block.hashes, words)[at], ids[block.first + row], at - block.offsets[row])

    return windows


_MATCH = "id long, at int, before_id long, before_at int, digest long, edge boolean"


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each suffix that begins like the one before it; and the first and last of the range."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy() for c in ("digest", "id", "at")]
        digest, key, at = (np.concatenate([[v], c]) for v, c in zip(last or (c[0] for c in columns), columns))
        same = digest[1:] == digest[:-1]
        edge = np.zeros(len(same), bool)
        if last is None:
            same[0], edge[0] = False, True
        keep = np.flatnonzero((same & ((key[1:] != key[:-1]) | (at[1:] != at[:-1]))) | edge)
        yield _matches(key[1:][keep], at[1:][keep], key[:-1][keep], at[:-1][keep], digest[1:][keep], edge[keep])
        last = (digest[-1], key[-1], at[-1])
    if last is not None:
        digest, key, at = (np.array([v]) for v in last)
        yield _matches(key, at, key, at, digest, np.array([True]))


def _matches(key, at, before_id, before_at, digest, edge) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(key, pa.int64()), pa.array(at, pa.int32()), pa.array(before_id, pa.int64()),
            pa.array(before_at, pa.int32()), pa.array(digest, pa.int64()), pa.array(edge, pa.bool_()),
        ],
        ["id", "at", "before_id", "before_at", "digest", "edge"],
    )


def _earlier_equals(places: DataFrame, label: str) -> DataFrame:
    """Every place with the one before it among those with the same digest."""
    order = ["digest", "id", "at"]
    found = stored(places.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, _MATCH), label)
    # Where one sorted range ends and the next begins: two rows for each range.
    edges = found.where("edge").selectExpr(
        "id", "at", "digest",
        "lag(struct(id, at, digest)) OVER (ORDER BY digest, id, at) AS before",
    )
    across = edges.where("before.digest = digest AND struct(before.id, before.at) <> struct(id, at)")
    pairs = ["id", "at", "before_id", "before_at"]
    return found.where("NOT edge").select(*pairs).unionAll(
        across.select("id", "at", F.col("before.id"), F.col("before.at")).toDF(*pairs)
    )


def _characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``asked`` passages of each text with characters in place of words."""
    for batch in batches:
        ids, asked, texts = batch.column("id").to_pylist(), batch.column("asked").to_pylist(), batch.column("body")
        out = []
        for block in word_blocks(texts):
            for i, first in enumerate(block.offsets[:-1].tolist()):
                row = block.first + i
                body = np.frombuffer(texts[row].as_py().encode("utf-8"), np.uint8)
                characters = np.concatenate([[0], np.cumsum((body & 0xC0) != 0x80)])
                for ask in asked[row]:
                    low, high = ask["low"], ask["high"]
                    start = characters[block.starts[first + low] - block.rows[i]]
                    end = characters[block.ends[first + high - 1] - block.rows[i]]
                    out.append((ids[row], start, end, high - low, ask["before_id"]))
        names = ["id", "start", "end", "n_words", "earlier_id"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        columns = list(zip(*out)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every passage of ``min_words`` or more words that an earlier place has too.

    Returns ``key``, ``start`` and ``end`` (characters of the text, from 0, end exclusive),
    ``n_words`` and ``earlier_id``, a document that has the same words earlier in the
    order of keys; the earliest copy is in no row. Each run of ``min_words`` words that an
    earlier place has is whole in one row; a longer passage may be in several that overlap,
    with different earlier documents. Words are compared with A to Z in lower case.
    ``min_words`` is at least 50. Rows with a null key or text have none; a key that is
    there twice counts as one document, with the first of its texts in order.
    """
    if min_words < MIN_WORDS:
        raise ValueError(f"min_words must be at least {MIN_WORDS}")
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    texts = texts.where("id IS NOT NULL AND body IS NOT NULL")
    if not texts.groupBy("id").count().where("count > 1").isEmpty():
        texts = stored(texts.groupBy("id").agg(F.min("body").alias("body")), "one-text-a-key")
    suffixes = _earlier_equals(stored(texts.mapInArrow(_suffixes, _PLACE), "suffixes"), "neighbours")
    both = suffixes.select("id", "at").unionAll(suffixes.select("before_id", "before_at"))
    asked = both.groupBy("id").agg(F.collect_set("at").alias("asked"))
    windows = stored(texts.join(asked, "id").select("id", "body", "asked").mapInArrow(_windows(min_words), _PLACE), "windows")

    # Windows at the same distance from their earlier copies that overlap or touch are one passage.
    diagonal = "PARTITION BY id, before_id, at - before_at ORDER BY at"
    matches = _earlier_equals(windows, "matches")
    matches = matches.selectExpr("*", f"coalesce(at - lag(at) OVER ({diagonal}) > {min_words}, true) AS opens")
    matches = matches.selectExpr("*", f"sum(int(opens)) OVER ({diagonal}) AS part")
    passages = matches.groupBy("id", "before_id", (F.col("at") - F.col("before_at")).alias("shift"), "part").agg(
        F.min("at").alias("low"), (F.max("at") + min_words).alias("high")
    )
    asked = passages.groupBy("id").agg(F.collect_list(F.struct("low", "high", "before_id")).alias("asked"))
    found = texts.join(asked, "id").select("id", "body", "asked").mapInArrow(
        _characters, "id long, start long, end long, n_words int, earlier_id long"
    )
    return found.withColumnRenamed("id", key)
