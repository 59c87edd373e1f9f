"""Nearest neighbours by a block matrix join with int8 products.

Vectors are packed into blocks, and every block of queries meets every block of candidates. A tile first
multiplies int8 codes. The rounding errors of both sides bound how far such a product can be from the true one, so
all candidates that might be among the nearest are known; only these are computed again from the original vectors
in double precision. A heap of the best per query carries its worst score from strip to strip of the tile, which
leaves fewer candidates to recompute, and the heaps of all tiles are merged in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.store import stored

STRIP = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors that can be compared: no null, NaN or infinite component, and not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & ~bad & some)


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of one length packed ``rows`` at a time: (dim, ids, vectors), as bytes of int64 and float64."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                v = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                ids, found = open_blocks.setdefault(len(v), ([], []))
                ids.append(vec_id)
                found.append(v)
                if len(ids) == rows:
                    yield _block(len(v), *open_blocks.pop(len(v)))
        for dim, block in open_blocks.items():
            yield _block(dim, *block)

    return vectors.mapInArrow(pack, "dim int, ids binary, vectors binary")


def _block(dim: int, ids: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array([dim], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()), pa.array([np.stack(found).tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["dim", "ids", "vectors"])


def coded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of each row, their scale, and the length of what the codes leave out."""
    scale = np.abs(x).max(axis=1, keepdims=True) / 127
    codes = np.rint(x / np.where(scale == 0, 1, scale)).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale, axis=1)


def nearest_in_tile(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, candidate, inner product) of the ``k`` best candidates of each query in one tile."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in q_ids]
    q_code, q_scale, q_error = coded(q)
    q_length = np.linalg.norm(q, axis=1)
    for start in range(0, len(ids), STRIP):
        part, at = x[start : start + STRIP], ids[start : start + STRIP]
        code, scale, error = coded(part)
        # Products of int8 codes are whole numbers that single precision holds exactly up to 1,040 components.
        kind = np.float32 if q.shape[1] <= 1040 else np.float64
        product = (q_code.astype(kind) @ code.astype(kind).T) * q_scale * scale.T
        slack = np.outer(q_length, error) + np.outer(q_error, np.linalg.norm(part, axis=1) + error)
        slack = slack * (1 + 1e-6) + 1e-6 * np.abs(product)
        for i, heap in enumerate(heaps):
            high, low = product[i] + slack[i], product[i] - slack[i]
            own = at == q_ids[i]
            low[own] = -np.inf  # however many rows the query itself has, they raise no bound
            least = heap[0][0] if len(heap) == k else -np.inf
            if len(at) > k:
                least = max(least, np.partition(low, len(low) - k)[len(low) - k])
            for j in np.flatnonzero((high >= least) & ~own):
                entry = (float((part[j] * q[i]).sum()), -int(at[j]))
                if len(heap) < k:
                    heappush(heap, entry)
                elif entry > heap[0]:
                    heappushpop(heap, entry)
    for query, heap in zip(q_ids.tolist(), heaps):
        for score, candidate in heap:
            yield query, -candidate, score


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20, query_rows: int = 1024, candidate_rows: int = 16_384) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates with the largest inner product for each query.

    Both tables have vec_id and embedding. A candidate with the query's own vec_id is left out; ties go to the
    smaller vec_id. Vectors that are null, zero or hold a null or non-finite component take no part, and vectors
    of different length never meet. Repeated rows count as candidates each. Queries that share a vec_id are one
    query, with the smallest of their vectors should these differ. The planner sends query blocks to all tasks while
    they are small and shuffles both sides otherwise.
    """
    asked = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    left = stored(blocks(asked, query_rows).withColumn("block", F.monotonically_increasing_id()))
    left = left.select(F.struct("dim", "block").alias("tile"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q"))
    targets = stored(left.select("tile.*")).groupBy("dim").agg(F.collect_list("block").alias("blocks"))
    right = blocks(usable(candidates).repartition(4 * candidates.sparkSession.sparkContext.defaultParallelism), candidate_rows)
    tiles = right.join(F.broadcast(targets), "dim").withColumn("block", F.explode("blocks"))
    tiles = tiles.select(F.struct("dim", "block").alias("tile"), "ids", "vectors").join(left, "tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dim, ids, x, q_ids, q = (batch.column(c)[row].as_py() for c in ("dim", "ids", "vectors", "q_ids", "q"))
                found = nearest_in_tile(
                    np.frombuffer(q_ids, np.int64), np.frombuffer(q).reshape(-1, dim),
                    np.frombuffer(ids, np.int64), np.frombuffer(x).reshape(-1, dim), k,
                )
                columns = list(zip(*found)) or [[], [], []]
                kinds = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    found = tiles.select("tile.dim", "ids", "vectors", "q_ids", "q").mapInArrow(compare, "query_id long, vec_id long, score double")
    # Spark keeps the best k per query inside each task before it shuffles them.
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
