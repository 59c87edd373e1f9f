"""Hard negatives from an R-tree: rows of other labels that come close to an anchor, but not as close as its positives.

The vectors are packed into boxes by Sort-Tile-Recursive: ranges of the first coordinate go to different tasks, and
each task cuts its vectors into slabs along one coordinate after another, down to boxes of ``LEAF`` vectors. Boxes of
boxes lie above them. The corners of a box bound every inner product with a vector inside it, coordinate by coordinate,
so a search

* takes the box with the highest bound first, from a queue;
* skips boxes whose bounds lie outside the scores asked for, or strictly below the worst of the ``k`` found so far.

Anchors are searched in groups of bounded size. Every task gets the whole group and its own part of the tree, which is
stored once and never copied, and hands on its best rows only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.store import stored

#: Vectors in a lowest box, and boxes in a higher one.
LEAF, FAN = 64, 8
#: Bytes of vectors in one part of the tree, and of a group of anchors.
BLOCK_BYTES, GROUP_BYTES = 2 << 20, 8 << 20
_INF = float("inf")


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of rows that have all three, without null, NaN or infinite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == _INF))
    rows = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(~bad)
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))


def tiled(x: np.ndarray) -> np.ndarray:
    """An order of the rows of ``x`` in which every ``LEAF`` in a row lie close together (Sort-Tile-Recursive)."""
    coordinates = np.argsort(-np.ptp(x, axis=0), kind="stable")

    def cut(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = -(-len(rows) // LEAF)
        if pages <= 1 or depth == len(coordinates):
            return [rows]
        slabs = int(np.ceil(round(pages ** (1 / (len(coordinates) - depth)), 9)))
        size = -(-pages // slabs) * LEAF
        rows = rows[np.argsort(x[rows, coordinates[depth]], kind="stable")]
        return [leaf for start in range(0, len(rows), size) for leaf in cut(rows[start : start + size], depth + 1)]

    return np.concatenate(cut(np.arange(len(x)), 0))


def packed(vectors: DataFrame) -> DataFrame:
    """The lowest boxes of the tree: rows (dim, ids, labels, vectors), each up to ``BLOCK_BYTES`` of vectors in order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, int, np.ndarray]]] = {}
        for batch in batches:
            for vec_id, label, vector in zip(batch["vec_id"].to_pylist(), batch["label"].to_pylist(), batch["embedding"]):
                v = vector.values.to_numpy()
                rows = waiting.setdefault(len(v), [])
                rows.append((vec_id, label, v))
                if len(rows) * v.nbytes >= BLOCK_BYTES:
                    yield block(waiting.pop(len(v)))
        for rows in waiting.values():
            yield block(rows)

    def block(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        ids, labels, found = zip(*rows)
        x = np.stack(found)
        order = tiled(x)
        parts = [np.array(part)[order].tobytes() for part in (ids, labels, x)]
        columns = [pa.array([x.shape[1]], pa.int32()), *(pa.array([part], pa.binary()) for part in parts)]
        return pa.RecordBatch.from_arrays(columns, ["dim", "ids", "labels", "vectors"])

    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    # Equal vectors are told apart by their row number, so that a very common one fills many tasks.
    ranged = vectors.repartitionByRange(tasks, F.get("embedding", F.lit(0)), "vec_id", F.monotonically_increasing_id())
    return ranged.mapInArrow(pack, "dim int, ids binary, labels binary, vectors binary")


class Tree:
    """One part of the tree: vectors in order, with the corners of their boxes level by level."""

    def __init__(self, dim: int, ids: bytes, labels: bytes, vectors: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.vectors = np.frombuffer(vectors).reshape(-1, dim)
        starts = np.arange(0, len(self.ids), LEAF)
        low, high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        lows, highs, self.levels = [low], [high], [0]
        while len(low) > 1:
            starts = np.arange(0, len(low), FAN)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append(self.levels[-1] + len(lows[-1]))
            lows.append(low)
            highs.append(high)
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def bounds(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each asked vector and box the least and the greatest inner product a vector in the box can have."""
        up, down = np.maximum(asked, 0), np.minimum(asked, 0)
        slack = 1e-12 * np.abs(asked) @ np.maximum(np.abs(self.low), np.abs(self.high)).T
        return up @ self.low.T + down @ self.high.T - slack, up @ self.high.T + down @ self.low.T + slack

    def below(self, level: int, box: int) -> range:
        """The boxes, or for the lowest level the vectors, inside a box."""
        size, end = (FAN, self.levels[level] - self.levels[level - 1]) if level else (LEAF, len(self.ids))
        return range(box * size, min(end, (box + 1) * size))


@dataclass
class Wanted:
    """The ``k`` best rows with a score from ``low`` to ``high``, as (score, -vec_id)."""

    k: int
    low: float = -_INF
    high: float = _INF
    heap: list[tuple[float, int]] = field(default_factory=list)

    @property
    def least(self) -> float:
        """A lower score cannot be among the best any more."""
        return self.heap[0][0] if len(self.heap) == self.k else self.low

    def add(self, score: float, vec_id: int) -> None:
        if self.least <= score <= self.high:
            if len(self.heap) < self.k:
                heappush(self.heap, (score, -vec_id))
            else:
                heappushpop(self.heap, (score, -vec_id))


@dataclass
class Anchor:
    vec_id: int
    label: int
    vector: np.ndarray
    wanted: list[Wanted]


def search(tree: Tree, anchor: Anchor, low: np.ndarray, high: np.ndarray, same: bool) -> None:
    """Add to what ``anchor`` wants the rows of ``tree`` with its label, or with others; low and high bound the boxes."""
    top = len(tree.levels) - 1
    queue = [(-high[-1], top, 0)]
    while queue:
        bound, level, box = heappop(queue)
        if -bound < min(w.least for w in anchor.wanted):
            return
        least = low[tree.levels[level] + box]
        if not any(w.least <= -bound and least <= w.high for w in anchor.wanted):
            continue
        inside = tree.below(level, box)
        if level:
            for child in inside:
                heappush(queue, (-high[tree.levels[level - 1] + child], level - 1, child))
            continue
        part = slice(inside.start, inside.stop)
        scores = tree.vectors[part] @ anchor.vector
        fits = (tree.labels[part] == anchor.label) == same
        fits &= (tree.ids[part] != anchor.vec_id) & (scores >= min(w.least for w in anchor.wanted))
        at = np.flatnonzero(fits)
        for i in at[np.argsort(-scores[at], kind="stable")].tolist():
            for w in anchor.wanted:
                w.add(float(scores[i]), int(tree.ids[part.start + i]))


def searched(tree: DataFrame, anchors: list[Anchor], same: bool) -> DataFrame:
    """(anchor_id, nth, vec_id, score, rank): the best rows of the whole tree for the nth wish of each anchor."""
    sent = tree.sparkSession.sparkContext.broadcast(anchors)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length: dict[int, list[Anchor]] = {}
        for a in sent.value:
            by_length.setdefault(len(a.vector), []).append(Anchor(a.vec_id, a.label, a.vector, [Wanted(w.k, w.low, w.high) for w in a.wanted]))
        for batch in batches:
            for row in batch.to_pylist():
                part, mine = Tree(**row), by_length.get(row["dim"], [])
                for start in range(0, len(mine), 1024):
                    strip = mine[start : start + 1024]
                    for anchor, low, high in zip(strip, *part.bounds(np.stack([a.vector for a in strip]))):
                        search(part, anchor, low, high, same)
        found = [(a.vec_id, n, -i, s) for mine in by_length.values() for a in mine for n, w in enumerate(a.wanted) for s, i in w.heap]
        columns = [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "nth", "vec_id", "score"])

    found = tree.select("dim", "ids", "labels", "vectors").mapInArrow(visit, "anchor_id long, nth int, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= max((w.k for a in anchors for w in a.wanted), default=0))


def mine(
    anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    Both tables have vec_id, label and embedding. A row's score is its inner product with the anchor. The positives of
    an anchor are its ``positives`` best other rows of the same label; the negatives of a positive are the
    ``negatives`` best rows of other labels with ``low`` to ``high`` percent of its score. Ties go to the smaller
    vec_id. Whole-number components make scores, and so ties, exact up to 2**53 / 100.

    Rows with a null vec_id, label or vector, an empty vector, or a null or non-finite component take no part; vectors
    of different length never meet. Repeated rows count each. Anchors that share a vec_id are one anchor, with the
    smallest of their labels and vectors. An anchor without positives or a positive without negatives gives no row.
    """
    spark = vectors.sparkSession
    tree = stored(packed(usable(vectors)))
    asked = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    asked = stored(asked)
    size = asked.agg(F.coalesce(F.sum(8 * F.size("embedding")), F.lit(0))).first()[0]
    groups = int(size // GROUP_BYTES) + 1
    out = []
    for group in range(groups):
        # One group is bounded: about GROUP_BYTES of vectors, dealt by hash.
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow()
        found = [Anchor(i, n, v.values.to_numpy(), [Wanted(positives)]) for i, n, v in zip(rows["vec_id"].to_pylist(), rows["label"].to_pylist(), rows["embedding"])]
        best: dict[int, list[tuple[int, int, float]]] = {}
        for r in searched(tree, found, same=True).collect():
            best.setdefault(r["anchor_id"], []).append((r["rank"], r["vec_id"], r["score"]))
        for a in found:
            a.wanted = [Wanted(negatives, low * score / 100, high * score / 100) for _, _, score in sorted(best.get(a.vec_id, []))]
        near = [(i, rank - 1, vec_id, score) for i, ranked in best.items() for rank, vec_id, score in ranked]
        near = spark.createDataFrame(near, "anchor_id long, nth int, positive_id long, positive_score double")
        hard = searched(tree, [a for a in found if a.wanted], same=False)
        hard = hard.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(near, ["anchor_id", "nth"])
        out.append(stored(hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")))
    return reduce(DataFrame.unionByName, out)
