"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its own.

A score is an inner product. Anchors are joined into a spanning tree along short distances.
For a row c, the score of an anchor differs from that of its parent by at most their distance
times the length of c. So the scores at a parent, or what is known of them, bound those of its
children, and only rows whose bounds reach into the range that is looked for are scored.

All rows are searched for each block of anchors. Reading the rows again for every block costs
little next to the scores of a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.sources.workspace import Workspace

#: Anchors in one tree, and anchors searched for in one pass over all rows.
TREE, BLOCK = 512, 8_192
#: Rows whose scores are bounded together.
ROWS = 4_096
#: Products of whole numbers are exact in floating point as long as their sums stay below this.
_EXACT = 2.0**53


@dataclass(frozen=True)
class Tree:
    """Anchors so that each comes after its parent, with the distance to it; the root has none."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    distances: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The tree of least total distance over the anchors."""
    left = np.arange(1, len(ids))
    order, parents, distances = [0], [-1], [0.0]
    nearest, from_ = np.linalg.norm(vectors[left] - vectors[0], axis=1), np.zeros(len(left), int)
    while len(left):
        pick = int(np.argmin(nearest))
        order.append(left[pick])
        parents.append(int(from_[pick]))
        distances.append(float(nearest[pick]))
        left, nearest, from_ = (np.delete(a, pick) for a in (left, nearest, from_))
        now = np.linalg.norm(vectors[left] - vectors[order[-1]], axis=1)
        closer = now < nearest
        nearest, from_ = np.where(closer, now, nearest), np.where(closer, len(order) - 1, from_)
    return Tree(ids[order], labels[order], vectors[order], np.array(parents), np.array(distances))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one counts as filled up with zeros."""
    values, lengths = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    for row, vector in zip(out, np.split(values, np.cumsum(lengths)[:-1])):
        row[: len(vector)] = vector
    return out


class _Best:
    """The first ``size`` rows of one list, by score, then by id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> float:
        """What a further row must score to be among them."""
        return self.scores[-1] if len(self.scores) == self.size else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[first], ids[first]


def _search(trees, wanted, width: int, size: int):
    """Per anchor and range, the best rows of each task.

    ``wanted`` gives an anchor's ranges of scores and whether rows must have its label.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges, same = wanted.value
        best = {(anchor, k): _Best(size) for anchor, own in ranges.items() for k in range(len(own))}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                rows = _matrix(part.column("vector"), width)
                lengths = np.linalg.norm(rows.astype(float), axis=1)
                for tree in trees.value:
                    exact = np.abs(tree.vectors).max(initial=0) * lengths.max(initial=0) * np.sqrt(width) < _EXACT
                    kind = float if exact else np.int64
                    own, vectors = rows.astype(kind), tree.vectors.astype(kind)
                    low, high = np.empty((2, len(tree.ids), len(ids)))
                    for i, (anchor, parent) in enumerate(zip(tree.ids.tolist(), tree.parents.tolist())):
                        asked = ranges.get(anchor, ())
                        use = (labels == tree.labels[i]) == same
                        if parent < 0:
                            low[i] = high[i] = own @ vectors[i]
                        else:
                            reach = tree.distances[i] * lengths * (1 + 1e-9) + 1e-3
                            low[i], high[i] = low[parent] - reach, high[parent] + reach
                        near = np.zeros(len(ids), bool)
                        for k, (least, most) in enumerate(asked):
                            near |= (high[i] >= max(least, best[anchor, k].least())) & (low[i] <= most)
                        at = np.flatnonzero(near & use & (ids != anchor))
                        if not len(at):
                            continue
                        scores = (own[at] @ vectors[i]).astype(np.int64)
                        low[i, at] = high[i, at] = scores
                        for k, (least, most) in enumerate(asked):
                            inside = (scores >= max(least, best[anchor, k].least())) & (scores <= most)
                            if inside.any():
                                best[anchor, k].add(scores[inside], ids[at[inside]])
        out = [(anchor, k, i, s) for (anchor, k), b in best.items() for i, s in zip(b.ids.tolist(), b.scores.tolist())]
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["anchor", "range", "id", "score"])

    return search


def _first(found: DataFrame, size: int) -> DataFrame:
    """The best of what the tasks found, with its ``rank`` from 1."""
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """For each anchor and positive, the first rows of another label that score nearly as high.

    ``anchors`` selects the anchors among ``rows``, by the columns of ``rows``. A component x
    counts as the whole number ``floor(scale * x)``. An anchor's positives are its best other
    rows of the same label; its negatives for a positive score at least ``least_percent`` of
    the positive's score and at most all of it. Equal scores are in order of the key.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null key, label or vector, or with a component that is null
    or not finite, take no part. Of rows with equal keys the one with the smallest label and
    vector counts.
    """
    spark, work = rows.sparkSession, Workspace(rows.sparkSession, "hard-negatives")
    value = F.col(vector).cast("array<double>")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(value, lambda x: F.floor(x * scale))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(~odd)
    usable = usable.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"), anchors.alias("anchor"))
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    usable = work.store(one.select("id", "row.*"), "rows")

    wanted = usable.where("anchor").select("id", "label", "vector")
    size, width = usable.agg(F.count_if("anchor"), F.max(F.size("vector"))).first()
    blocks = max(1, -(-size // BLOCK))
    found = None
    for number in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("label", "id").toArrow()
        ids, labels = block.column("id").to_numpy(), block.column("label").to_numpy()
        vectors = _matrix(block.column("vector").combine_chunks(), width or 0) if len(ids) else np.zeros((0, 0))
        trees = [spanning_tree(*(a[k : k + TREE] for a in (ids, labels, vectors))) for k in range(0, len(ids), TREE)]
        trees = spark.sparkContext.broadcast(trees)
        schema, plain = "anchor long, range int, id long, score long", usable.select("id", "label", "vector")

        ranges = {anchor: [(-np.inf, np.inf)] for anchor in ids.tolist()}
        search = _search(trees, spark.sparkContext.broadcast((ranges, True)), width, positives)
        near = work.store(_first(plain.mapInArrow(search, schema), positives), "positives")
        ranges = {}
        for row in near.orderBy("anchor", "rank").collect():  # a few for each anchor of the block
            ranges.setdefault(row["anchor"], []).append((-(-least_percent * row["score"] // 100), row["score"]))
        search = _search(trees, spark.sparkContext.broadcast((ranges, False)), width, negatives)
        hard = work.store(_first(plain.mapInArrow(search, schema), negatives), "negatives")
        own = near.select("anchor", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        part = hard.join(own, ["anchor", "range"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        )
        found = part if found is None else found.unionAll(part)
    return found
