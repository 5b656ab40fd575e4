"""Remove passages that an earlier document already has, by lines and by runs of words.

Every line is reduced to a digest of its words in lower case. So is every run of 25 words
that starts at a minimiser, a word chosen by nothing but the few words around it; copies
of a passage have the same ones, wherever their lines begin and end. The earliest unit
with a digest, by document and place, stays; the others are repeats. Repeats that touch
form a passage, and a passage goes when it has enough words, so a short line that many
documents share is left where it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.common import split_by_key
from ballpark.llm.hashing import minimisers, portions, window_hashes, word_blocks
from ballpark.sources.workspace import Workspace

#: A run of repeated units is removed when it has at least this many words.
MIN_WORDS = 25
#: Words in a unit that need not be a line.
RUN_WORDS = 25
#: A run starts within the first ``NEIGHBOURS`` words of every passage that has
#: ``RUN_WORDS + NEIGHBOURS - 1`` words, and one ends as close to the passage's end.
MINIMISER_WORDS = 5
NEIGHBOURS = 8
#: Which characters separate words, up to the last one that does.
_GAP = np.array([chr(code).isspace() for code in range(0x3002)])


def _lines(text: str) -> Iterator[tuple[int, int, int, int, int]]:
    """Every line with a word: its first word, its words, its characters and its digest."""
    start = at = 0
    for line in text.split("\n"):
        words = line.lower().split()
        if words:
            digest = hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=8).digest()
            yield at, len(words), start, start + len(line), int.from_bytes(digest, "little", signed=True)
            at += len(words)
        start += len(line) + 1


def _runs(texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Per text its number and the same columns as :func:`_lines` for its runs of words."""
    for block in word_blocks(pa.array([" ".join(text.lower().split()) for text in texts], pa.string())):
        chosen = minimisers(block.hashes, MINIMISER_WORDS, NEIGHBOURS)
        digests = window_hashes(block.hashes, RUN_WORDS).view(np.int64)
        for i, (first, last) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())):
            own = chosen[np.searchsorted(chosen, first) : np.searchsorted(chosen, last - RUN_WORDS, "right")]
            if last - first < RUN_WORDS or not len(own):
                continue
            codes = np.frombuffer(texts[block.first + i].encode("utf-32-le", "surrogatepass"), np.uint32)
            word = np.concatenate([[False], ~_GAP[np.minimum(codes, len(_GAP) - 1)], [False]])
            edges = np.flatnonzero(word[1:] != word[:-1])
            at = own - first
            yield block.first + i, np.stack(
                [at, np.full(len(at), RUN_WORDS), edges[::2][at], edges[1::2][at + RUN_WORDS - 1], digests[own]]
            )


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line and every chosen run of words of the texts, a small part of a batch at a time."""
    for batch in (part for whole in batches for part in portions(whole, "body")):
        keys, texts = batch.column("id").to_numpy(), batch.column("body").to_pylist()
        parts = list(_runs(texts))
        for number, text in enumerate(texts):
            lines = np.array(list(_lines(text)), np.int64).reshape(-1, 5).T
            parts.append((number, lines))
        owners = np.repeat([number for number, _ in parts], [part.shape[1] for _, part in parts]).astype(np.int64)
        columns = np.concatenate([np.zeros((5, 0), np.int64), *(part for _, part in parts)], axis=1)
        columns[1] += columns[0]
        at, stop, start, end = (pa.array(column.astype(np.int32)) for column in columns[:4])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[owners], pa.int64()), at, stop, start, end, pa.array(columns[4])],
            ["id", "at", "stop", "start", "end", "digest"],
        )


_FIRST = ["first_id", "first_at", "first_stop", "first_end"]
_REPEAT = (
    "digest long, id long, at int, stop int, start int, end int, first_id long, first_at int, first_stop int, first_end int, edge int"
)
#: Rows of :func:`_repeats` that are a repeat within their range, its first unit, or tell its last digest.
_INNER, _OPENS, _CLOSES = 0, 1, 2


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From a range of units sorted by digest and place, the repeats with the first unit alike.

    A digest may have begun in an earlier range. So the range's first unit comes along, and a
    row that tells where its last digest first stands.
    """
    names, last = ["digest", "id", "at", "stop", "start", "end"], None

    def rows(columns: list[np.ndarray], first: list[np.ndarray], edge: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, *first, edge.astype(np.int32))], [*names, *_FIRST, "edge"])

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy() for c in names]
        opens = last is None
        if not opens:  # where the digest of the batch before first stands
            columns = [np.concatenate([a, b]) for a, b in zip(last, columns)]
        digest = columns[0]
        new = np.concatenate([[True], digest[1:] != digest[:-1]])
        first = np.maximum.accumulate(np.where(new, np.arange(len(digest)), 0))
        keep = np.flatnonzero(~new)
        if opens:
            keep = np.concatenate([[0], keep])
        edge = np.where((keep == 0) & opens, _OPENS, _INNER)
        yield rows([c[keep] for c in columns], [columns[i][first[keep]] for i in (1, 2, 3, 5)], edge)
        last = [c[first[-1:]] for c in columns]
    if last is not None:
        yield rows(last, [last[i] for i in (1, 2, 3, 5)], np.array([_CLOSES]))


def repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The passages to remove, one row each.

    Returns ``key``, ``start`` and ``end`` (characters of the original text, from 0, end
    exclusive), ``n_words`` and ``first_id``, the smallest key among the documents that
    hold the earliest copies of its parts. Where a passage is not made of whole lines, up
    to ``NEIGHBOURS - 1`` words at each of its ends may be left out. In a text that repeats
    itself the first copy stays whole. Rows without a key or text have no passages. Rows with
    equal keys count as one document, so a row that is there twice is no repeat.

    All units are sorted once, into even ranges, so a line that very many documents share is
    dealt to as many tasks as it needs.
    """
    work = Workspace(documents.sparkSession, "passages")
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    units = texts.where("id IS NOT NULL AND body IS NOT NULL").mapInArrow(
        _units, "id long, at int, stop int, start int, end int, digest long"
    )
    units, order = work.store(units, "units"), ["digest", "id", "at"]
    found = work.store(units.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_repeats, _REPEAT), "repeats")
    work.drop(units)
    # Digests at the ends of ranges: two rows for each range.
    heads = found.where(F.col("edge") != _INNER).groupBy("digest").agg(F.min(F.struct(*_FIRST)).alias("head"))
    repeats = found.where(F.col("edge") != _CLOSES).join(F.broadcast(heads), "digest", "left")
    repeats = repeats.select("id", "at", "stop", "start", "end", F.coalesce("head", F.struct(*_FIRST)).alias("first"))
    repeats = repeats.where("id <> first.first_id OR at <> first.first_at")
    # A unit that overlaps its own first copy counts only from the end of that copy on.
    behind = lambda own, first: F.when(F.col("id") == F.col("first.first_id"), F.greatest(own, first)).otherwise(F.col(own)).alias(own)
    repeats = repeats.select("id", behind("at", "first.first_stop"), "stop", behind("start", "first.first_end"), "end", "first.first_id")
    repeats = repeats.where("at < stop")
    before = "PARTITION BY id ORDER BY at, stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    runs = repeats.selectExpr("*", f"int(coalesce(at > max(stop) OVER ({before}), true)) AS opens")
    runs = runs.selectExpr("*", "sum(opens) OVER (PARTITION BY id ORDER BY at, stop ROWS UNBOUNDED PRECEDING) AS run")
    passages = (
        runs.groupBy("id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("stop") - F.min("at")).cast("long").alias("n_words"),
            F.min("first_id").alias("first_id"),
        )
        .where(F.col("n_words") >= min_words)
        .select(F.col("id").alias(key), "start", "end", "n_words", "first_id")
    )
    passages = work.store(passages, "passages")
    work.drop(found)
    return passages


def _cut(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, spans in frames:
        cut = []
        for text, gone in zip(texts, spans):
            if gone is not None and text is not None:
                kept, at = [], 0
                for span in sorted(gone, key=lambda span: span["start"]):
                    kept.append(text[at : span["start"]])
                    whole = text[: span["start"]][-1:] in ("", "\n")
                    # The gap behind goes too, but not a line end behind what is left of a line.
                    at = max(at, span["end"] + (whole or text[span["end"] : span["end"] + 1] != "\n"))
                text = "".join([*kept, text[at:]])
            cut.append(text)
        yield pd.Series(cut, dtype=object)


def without_passages(documents: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``passages`` (from :func:`repeated_passages`) cut from their texts.

    Every row stays, with all its columns; a text may become empty. Only documents with a
    passage are shuffled.
    """
    perhaps, others = split_by_key(documents, passages, key)
    gone = passages.groupBy(F.col(key).alias("_id")).agg(F.collect_set(F.struct("start", "end")).alias("_gone"))
    cut = F.pandas_udf(_cut, "string")
    rows = perhaps.select(F.struct(*documents.columns).alias("row"), F.col(key).alias("id"))
    joined = rows.join(gone, F.col("id") == F.col("_id"), "left")
    changed = joined.select(
        *(
            F.when(F.col("_gone").isNull(), F.col("row")[c]).otherwise(cut(F.col("row")[c], "_gone")).alias(c)
            if c == text
            else F.col("row")[c].alias(c)
            for c in documents.columns
        )
    )
    return others.unionAll(changed)
