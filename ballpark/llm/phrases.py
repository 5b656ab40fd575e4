"""Phrases whose words go together, found best first.

A phrase scores by how often it occurs against how often its two parts do, at its weakest cut.
Word pairs are counted first. How often a pair occurs bounds the score of every longer phrase
that begins with it, as the phrase is no more frequent. So longer phrases are counted only
where they begin with one of the most promising pairs, or hold a pair that is in question.
The frontier moves on until each language has enough phrases that no uncounted one can beat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.llm.hashing import Block, mix, word_blocks
from ballpark.sources.workspace import Workspace

LEAST_COUNT = 10
#: A phrase is dropped when a longer one has at least this part of its occurrences.
SWALLOWED_PERCENT = 50
TOP = 2_000
SCORE_ONE = 1_000_000
NO_LANGUAGE = "und"
#: How many pairs per language the frontier takes in, in units of the phrases asked for.
ROUNDS = (2, 32)
#: Size of a bit table that says which words or pairs may be frequent; it bounds what a worker
#: holds. A bit that several share lets more through and changes no result.
TABLE_BITS = 1 << 26
_PART = 1 << 15
#: How many different phrases a task holds before it passes on their counts.
HELD = 1 << 20

_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _STOPS.copy()
_GAP[[0x20, 0x09]] = True


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
    """Block by block the words of a batch in order, told apart by language and text.

    Gives the block, each word's row, its hash, and whether it is joined to the word before it
    in the same piece. Only one block's words are held at a time.
    """
    names = batch.column("lang").to_pylist()
    salts = {name: xxhash.xxh64_intdigest(name.encode()) for name in set(names)}
    salt = np.array([salts[name] for name in names], np.uint64)
    for block in word_blocks(batch.column("body"), gap=_GAP):
        row = np.repeat(np.arange(block.first, block.last), np.diff(block.offsets))
        stops = np.concatenate([[0], np.cumsum(_STOPS[block.data])])
        joined = np.zeros(len(row), bool)
        joined[1:] = (row[1:] == row[:-1]) & (stops[block.starts[1:]] == stops[block.ends[:-1]])
        yield block, row, mix(block.hashes ^ salt[row]), joined


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word with its language, text and number of occurrences."""
    for batch in batches:
        names = batch.column("lang").to_pylist()
        for block, row, own, _ in _tokens(batch):
            words, first, n = np.unique(own, return_index=True, return_counts=True)
            data = block.data.tobytes()
            texts = [data[a:b].lower().decode("utf-8") for a, b in zip(block.starts[first].tolist(), block.ends[first].tolist())]
            langs = [names[r] for r in row[first].tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array(n)],
                ["w1", "lang", "text", "n"],
            )


def _slot(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(F.shiftrightunsigned(b, 7)).bitwiseAND(TABLE_BITS - 1)


def _slots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a ^ (b >> np.uint64(7))) & np.uint64(TABLE_BITS - 1)).astype(np.int64)


def _bit_table(slots: DataFrame) -> np.ndarray:
    """A bit for every ``slot`` in the table; its size does not grow with the table."""
    slot = F.col("slot")
    parts = slots.groupBy(F.floor(slot / _PART).alias("part")).agg(F.bitmap_construct_agg(slot % _PART).alias("bits"))
    bits = np.zeros((TABLE_BITS // _PART, _PART // 8), np.uint8)
    for row in parts.collect():  # at most one row for each part of the table
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _has(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _summed(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Rows of equal words as one, with the sum of their last column."""
    *words, n = columns
    key = np.zeros(len(n), np.uint64)
    for column in words:
        key = mix(key ^ column) + column
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    return [*(column[order[first]] for column in words), np.add.reduceat(n[order], first) if len(first) else n]


def _counted(phrases: Iterator[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Different phrases with their numbers, from blocks of phrases given as a column for each word.

    Blocks are summed up until they hold ``HELD`` different phrases, so memory does not grow with the texts.
    """

    def batch_of(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        *words, n = _summed([np.concatenate(columns) for columns in zip(*parts)])
        names = [f"w{i + 1}" for i in range(len(words))]
        return pa.RecordBatch.from_arrays([*(pa.array(column.view(np.int64)) for column in words), pa.array(n)], [*names, "n"])

    parts, held = [], 0
    for words in phrases:
        parts.append(_summed([*words, np.ones(len(words[0]), np.int64)]))
        held += len(parts[-1][0])
        if held >= HELD:
            yield batch_of(parts)
            parts, held = [], 0
    if parts:
        yield batch_of(parts)


def _count_pairs(frequent):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for _, _, words, joined in _tokens(batch):
                known = _has(frequent.value, _slots(words, np.zeros(1, np.uint64)))
                at = np.flatnonzero(joined[1:] & known[1:] & known[:-1])
                yield [words[at], words[at + 1]]

    return lambda batches: _counted(pairs(batches))


def _count_triples(tables):
    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        frequent, promising, asked = tables.value
        for batch in batches:
            for _, _, words, joined in _tokens(batch):
                slots = _slots(words[:-1], words[1:])
                often = joined[1:] & _has(frequent, slots)
                wanted = _has(promising, slots)[:-1] | _has(asked, slots)[1:]
                at = np.flatnonzero(often[:-1] & often[1:] & wanted)
                yield [words[at], words[at + 1], words[at + 2]]

    return lambda batches: _counted(triples(batches))


def _score(a: Column, left: Column, right: Column) -> Column:
    """The score of a phrase for one cut, in whole numbers of up to 38 digits."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(SCORE_ONE).cast("decimal(7,0)") * a * a, left * right)


def _top_scores(pairs: DataFrame, n: int) -> DataFrame:
    """Per language the score from which on it has ``n`` pairs; 0 when it has fewer."""
    steps = pairs.groupBy("lang", "score").count()
    above = Window.partitionBy("lang").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    reached = steps.withColumn("above", F.sum("count").over(above))
    enough = F.max(F.when(F.col("above") >= n, F.col("score")))
    return reached.groupBy("lang").agg(F.coalesce(enough, F.lit(0)).alias("least"))


def mine_phrases(
    documents: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP, least_count: int = LEAST_COUNT
) -> DataFrame:
    """Each language's best phrases of two and three words, ``top`` at most.

    Texts are split at stops and line ends into pieces, and those at spaces into words, with A
    to Z in lower case. A phrase that occurs ``a`` times, at least ``least_count``, scores
    ``floor(1000000 a a / (l r))`` at the cut where this is least, ``l`` and ``r`` being the
    occurrences of its two parts. It is dropped when a longer phrase that holds it has at least
    half of its occurrences. Returns ``lang`` (``und`` for null), ``rank`` by score, then ``a``,
    then text, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    Null texts are empty; every row counts, also when it is there twice.
    """
    spark, work = documents.sparkSession, Workspace(documents.sparkSession, "phrases")
    texts = documents.select(F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("body"))

    words = texts.mapInArrow(_count_words, "w1 long, lang string, text string, n long")
    words = work.store(words.groupBy("w1", "lang", "text").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= least_count)
    frequent = spark.sparkContext.broadcast(_bit_table(words.select(F.col("w1").bitwiseAND(TABLE_BITS - 1).alias("slot"))))

    pairs = texts.mapInArrow(_count_pairs(frequent), "w1 long, w2 long, n long")
    pairs = pairs.groupBy("w1", "w2").agg(F.sum("n").alias("a")).where(F.col("a") >= least_count)
    first = words.select("w1", "lang", F.col("n").alias("l"), F.col("text").alias("t1"))
    second = words.select(F.col("w1").alias("w2"), F.col("n").alias("r"), F.col("text").alias("t2"))
    pairs = pairs.join(first, "w1").join(second, "w2")
    # A phrase that begins with a pair is no more frequent than the pair, and neither is its end.
    a, left, right = F.col("a"), F.col("l"), F.col("r")
    pairs = work.store(pairs.withColumns({"score": _score(a, left, right), "bound": _score(a, a, left)}), "pairs")

    slots = lambda rows: _bit_table(rows.select(_slot(F.col("w1"), F.col("w2")).alias("slot")))
    often = slots(pairs)
    for n in (*(k * top for k in ROUNDS), None):
        least = _top_scores(pairs, n) if n else pairs.select("lang").distinct().withColumn("least", F.lit(0))
        least = work.store(least, "least")
        known = pairs.join(least, "lang")
        asked = known.where("score >= least")
        tables = spark.sparkContext.broadcast((often, slots(known.where("bound >= least")), slots(asked)))
        triples = texts.mapInArrow(_count_triples(tables), "w1 long, w2 long, w3 long, n long")
        triples = triples.groupBy("w1", "w2", "w3").agg(F.sum("n").alias("a")).where(F.col("a") >= least_count)
        triples = work.store(triples, "triples")
        kept = work.store(_surviving(asked, triples, pairs).join(least, "lang").where("score >= least").drop("least"), "phrases")
        reached = kept.groupBy("lang").count()
        open_ = least.where("least > 0").join(reached, "lang", "left").where(F.coalesce("count", F.lit(0)) < top)
        if open_.isEmpty():
            break

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def _surviving(asked: DataFrame, triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``asked`` pairs that no triple swallows, and the triples, with their scores."""
    inside = triples.select("w1", "w2", "a").unionAll(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    two = asked.join(inside, ["w1", "w2"], "left").where(100 * F.coalesce("longer", F.lit(0)) < SWALLOWED_PERCENT * F.col("a"))
    two = two.select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", "l", "r", "score")

    begin = pairs.select("w1", "w2", "lang", "t1", "t2", F.col("a").alias("l2"), F.col("l").alias("l1"))
    end = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("t2").alias("t3"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    three = triples.join(begin, ["w1", "w2"]).join(end, ["w2", "w3"])
    cuts = F.array(*(F.struct(_score(F.col("a"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
                     for k, l, r in ((1, "l1", "r1"), (2, "l2", "r2"))))
    three = three.withColumn("cut", F.array_min(cuts))
    return two.unionAll(three.select("lang", F.concat_ws(" ", "t1", "t2", "t3"), "a", "cut.l", "cut.r", "cut.score"))
