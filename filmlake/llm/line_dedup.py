"""Removal of lines that repeat across documents, with Bloom filters before the shuffle.

A line's key is the line without outer white space, A-Z lower-cased. Most keys occur in one document only, so
moving all of them to count them would be wasteful. Instead

1. every task notes the keys of its documents in two Bloom filters: one for keys seen, one for keys seen again.
   Merging two tasks adds what both have seen to the second filter. It may hold keys that never repeat, but it
   misses none that does;
2. only keys that the second filter holds are shuffled, as digests, and counted exactly;
3. each document gets the list of its repeated lines and is rebuilt without them.

The filters have a fixed size. On a corpus with far more lines than bits they let more keys through to the exact
count, which costs shuffle but changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.store import stored

SEGMENT = 1 << 16  # bytes of a filter that travel as one row
PROBES = 2


def line_keys(text: str | None) -> list[bytes]:
    """The key of every line; null and empty texts have one empty line."""
    return [line.strip().lower() for line in (text or "").encode("utf-8", "replace").split(b"\n")]


def digests(text: str | None, shortest: int) -> set[bytes]:
    """Digests of the distinct keys with at least ``shortest`` characters."""
    keys = {k for k in line_keys(text) if k and len(k) >= shortest}
    if shortest > 1:
        keys = {k for k in keys if len(k.decode("utf-8", "replace")) >= shortest}
    return {blake2b(k, digest_size=16).digest() for k in keys}


def _positions(found: list[bytes], bits: int) -> np.ndarray:
    """``PROBES`` bit numbers for each digest, one row per digest."""
    return (np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2)[:, :PROBES] % np.uint64(bits)).astype(np.int64)


def _set_bits(flags: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(flags, at >> 3, (1 << (at & 7)).astype(np.uint8))


def _has(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((flags[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool).all(axis=1)


def repeated_filter(docs: DataFrame, shortest: int = 1, megabytes: int = 16) -> np.ndarray:
    """The second Bloom filter over all documents: ``megabytes`` of bits that cover every repeated key."""
    size = megabytes << 20

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for text in batch.column(0):
                if found := list(digests(text.as_py(), shortest)):
                    at = _positions(found, size * 8)
                    _set_bits(again, at[_has(once, at)].ravel())
                    _set_bits(once, at.ravel())
        yield from _segments(once, again)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, a, b in zip(*batch.columns):
                segment, a, b = segment.as_py(), _unpacked(a.as_py()), _unpacked(b.as_py())
                once, again = seen.get(segment, (np.zeros(SEGMENT, np.uint8), np.zeros(SEGMENT, np.uint8)))
                seen[segment] = once | a, again | b | (once & a)
        for segment, (once, again) in seen.items():
            yield _row(segment, once, again)

    # A few documents partitions share one task, and so one pair of filters.
    tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism
    kind = "segment int, once binary, again binary"
    parts = docs.select("text").coalesce(tasks).mapInArrow(note, kind)
    merged = parts.repartition("segment").mapInArrow(merge, kind)
    out = np.zeros(size, np.uint8)
    for row in merged.select("segment", "again").collect():
        out[row["segment"] * SEGMENT : (row["segment"] + 1) * SEGMENT] = _unpacked(row["again"])
    return out


def _row(segment: int, once: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    # Segments are mostly zeros. Spark sizes tasks by compressed bytes, so plain ones would fill a task's memory.
    packed = [pa.array([zlib.compress(bits, 1)], pa.binary()) for bits in (once, again)]
    return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), *packed], ["segment", "once", "again"])


def _unpacked(bits: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(bits), np.uint8)


def _segments(once: np.ndarray, again: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k in range(len(once) // SEGMENT):
        part = slice(k * SEGMENT, (k + 1) * SEGMENT)
        if once[part].any():
            yield _row(k, once[part], again[part])


def drop_repeated_lines(docs: DataFrame, documents: int = 10, shortest: int = 1, keep_first: bool = False, megabytes: int = 16) -> DataFrame:
    """``docs`` with a column ``lines``: the text without repeated lines, n_lines before and n_dropped.

    A key of at least ``shortest`` characters found in at least ``documents`` documents loses all its lines in
    every document; with ``keep_first`` the document with the smallest doc_id keeps them. Every row comes back
    once; an input column named ``lines`` is replaced. Each row counts as one document, also when rows repeat; rows that share a doc_id
    get the same treatment, and rows without one too. Null and empty texts have one empty line, which is never
    dropped, and come back as an empty text.
    """
    spark = docs.sparkSession
    repeats = spark.sparkContext.broadcast(repeated_filter(docs, shortest, megabytes).tobytes())

    @F.pandas_udf("array<binary>")
    def suspects(texts: pd.Series) -> pd.Series:
        flags = np.frombuffer(repeats.value, np.uint8)

        def of(text: str | None) -> list[bytes]:
            found = sorted(digests(text, shortest))
            return [d for d, hit in zip(found, _has(flags, _positions(found, len(flags) * 8))) if hit] if found else []

        return texts.map(of)

    lines = stored(docs.select("doc_id", F.explode(suspects("text")).alias("line")))
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    counted = stored(counted.where(F.col("n") >= documents).drop("n"))
    drops = lines.join(counted, "line")
    if keep_first:
        drops = drops.where(~F.col("doc_id").eqNullSafe(F.col("first")))
    drops = drops.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line").alias("drops"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rebuilt(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, d) for t, d in zip(texts, drops)], columns=["text", "n_lines", "n_dropped"])

    # Spark may repeat a deterministic function for every filter on its result.
    left = rebuilt.asNondeterministic()(docs["text"], drops["drops"])
    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops["of"]), "left")
    return joined.select(*[docs[c] for c in docs.columns if c != "lines"], left.alias("lines"))


def _without(text: str | None, drops: np.ndarray | None) -> tuple[str, int, int]:
    lines = (text or "").split("\n")
    if drops is None or not len(drops):
        return text or "", len(lines), 0
    gone = set(drops)
    left = [line for line, key in zip(lines, line_keys(text)) if not key or blake2b(key, digest_size=16).digest() not in gone]
    return "\n".join(left), len(lines), len(lines) - len(left)
