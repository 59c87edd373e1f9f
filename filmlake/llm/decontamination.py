"""Benchmark decontamination: Wu-Manber search for word windows of benchmark items in documents.

The patterns are windows of consecutive words. For patterns of one length, a table gives for every block of two
words how far the search may jump: blocks that end no pattern soon let it skip most positions of a document.
Where the jump is 0, the block is the end of some patterns; only those are compared with the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from filmlake.store import stored

#: Words are runs of digits, a-z after lower-casing A-Z, and characters beyond ASCII; other bytes become spaces.
_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_TABLE).split()


class Patterns:
    """Jump table and suffix buckets for patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.furthest = self.length - self.block + 1
        self.jump: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[list[bytes], set[str]]]] = defaultdict(list)
        for p, items in patterns.items():
            for end in range(self.block, self.length + 1):
                b = p[end - self.block : end]
                self.jump[b] = min(self.jump.get(b, self.furthest), self.length - end)
            self.ending[p[-self.block :]].append((list(p), items))

    def find(self, text: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(start, end, items) of every occurrence, by rising start."""
        at, block, jump, furthest = self.length, self.block, self.jump, self.furthest
        while at <= len(text):
            b = tuple(text[at - block : at])
            step = jump.get(b, furthest)
            if step == 0:
                for p, items in self.ending[b]:
                    if text[at - self.length : at] == p:
                        yield at - self.length, at, items
                step = 1
            at += step


def windows(benchmark: DataFrame, length: int) -> DataFrame:
    """(item, pattern) of every item: all windows of ``length`` words, or a shorter item as a whole, joined by spaces."""

    @F.arrow_udf("array<binary>")
    def patterns(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            w = words(text.as_py())
            found.append({b" ".join(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
        return pa.array([sorted(p) for p in found], pa.list_(pa.binary()))

    return benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(patterns("text")).alias("pattern")).distinct()


def _tables(rows: Iterable[Row]) -> list[Patterns]:
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for row in rows:
        p = tuple(bytes(row["pattern"]).split())
        by_length[len(p)][p].add(row["item"])
    return [Patterns(patterns) for patterns in by_length.values()]


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10, block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with a column ``found``: n_words, n_hit, hits, n_items, items (sorted ids as text) and items_sha256.

    A word is hit when it lies in any occurrence of a window of ``length`` consecutive words of an item (all its
    words, if fewer); hits lists where such stretches start and end. Every row of ``docs`` comes back once; an input
    column named ``found`` is replaced. Null and empty texts have no words. Items without words occur nowhere, repeated
    items count once, and an item without an id marks words but is not listed.

    The windows are dealt by hash into blocks of about ``block_bytes``. One block at a time goes to all tasks, and
    what was found so far is stored in between.
    """
    spark = docs.sparkSession
    patterns = stored(windows(benchmark, length))
    size = patterns.agg(F.coalesce(F.sum(F.length("pattern") + F.coalesce(F.length("item"), F.lit(0))), F.lit(0))).first()[0]
    blocks = int(size // block_bytes) + 1
    found = "n_words long, n_hit long, hits array<int>, n_items long, items array<string>"
    out = docs.withColumn("found", F.lit(None).cast(f"struct<{found.replace(' ', ': ').replace(',:', ',')}>"))
    for block in range(blocks):
        mine = patterns.where(F.pmod(F.xxhash64("item", "pattern"), F.lit(blocks)) == block)
        tables = spark.sparkContext.broadcast(_tables(mine.collect()))
        out = (stored(out) if block else out).withColumn("found", _searcher(tables, found)("text", "found"))
    digest = F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256")
    return out.withColumn("found", F.struct("found.*", digest))


def _searcher(tables: Broadcast, kind: str):
    """A function on the columns text and found that adds the occurrences of ``tables`` to found."""

    def search(texts: pd.Series, found: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, hits, items in zip(texts, found["hits"], found["items"]):
            text = words(text)
            hits, items = _search(text, tables.value, hits, items)
            rows.append((len(text), sum(hits[1::2]) - sum(hits[::2]), hits, len(items), items))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "hits", "n_items", "items"])

    # Spark may repeat a deterministic function for every filter on its result.
    return F.pandas_udf(search, kind).asNondeterministic()


def _search(text: list[bytes], tables: list[Patterns], hits, items) -> tuple[list[int], list[str]]:
    """Earlier hits and items with those of ``tables`` added: flat (start, end) pairs without overlaps, sorted ids."""
    spans = [] if hits is None else list(zip(hits[::2], hits[1::2]))
    known = set() if items is None else set(items)
    for table in tables:
        for start, end, ids in table.find(text):
            spans.append((start, end))
            known |= ids
    joined: list[int] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1]:
            joined[-1] = max(joined[-1], end)
        else:
            joined += [start, end]
    return joined, sorted(i for i in known if i is not None)
