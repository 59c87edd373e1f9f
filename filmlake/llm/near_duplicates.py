"""Near-duplicate documents by MinHash signatures, an inverted join on their coordinates and exact confirmation.

A document is its set of five-word shingles. Two sets with Jaccard similarity s agree in each coordinate of their
MinHash signatures with chance s, so similar documents share many (coordinate, value) pairs. Documents are posted
under these pairs, and pairs of documents that meet often enough are compared exactly. Three things keep the work
in proportion to the input:

* equal sets are one class, with one representative;
* prefix: two signatures that agree in ``agree`` of ``coordinates`` places must agree in one of the rarest
  ``coordinates - agree + 1`` pairs of each document. Documents are posted under these only, so the long lists of
  passages that many documents share are skipped;
* only links between groups that are still apart matter. Inside a list, every document first meets the smallest one
  only. Then documents outside the list's largest group meet the one most like them, and at last all that are still in
  other groups. The last two steps run in tasks that compare signatures as matrices and return only the pairs that
  agree; long lists are cut into tiles. The last step also compares the sets themselves there (those of more than
  ``SAMPLE`` shingles by their smallest hashes), so thousands of documents that are nearly similar make no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from filmlake.llm.shared import only_with
from filmlake.operators.graph import connected_components
from filmlake.store import stored

WORDS = 5
#: Length of a signature, and in how many places two of them must agree before full sets are compared. At
#: similarity 0.75 one pair in a million agrees in fewer.
COORDINATES, ALIKE = 256, 158
#: Lists up to ``TILE`` long are compared ``LOT`` rows at a time; longer ones in tiles of ``TILE`` times ``TILE``.
TILE, LOT = 2000, 5000
#: Pairs with the same document that one task compares.
DEALT = 500
#: Hashes of a set that travel to the last comparison. Larger sets are estimated from them, with 8 points of leeway:
#: six standard errors.
SAMPLE, LEEWAY = 1024, 8
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles; fewer words form one shingle, none no set."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    take = min(width, len(w))
    h = np.full(len(w) - take + 1, take, np.uint64)
    for k in range(take):
        h = (h ^ (h >> np.uint64(29))) * _ODD + w[k : len(w) - take + 1 + k]
    h.sort()
    return h[np.concatenate(([True], h[1:] != h[:-1]))]


def signature(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each coordinate the smallest value of its hash function over the set."""
    low = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)
    out = np.full(len(a), 0xFFFFFFFF, np.uint32)
    for part in np.array_split(low, len(low) // 4096 + 1):
        mixed = part * a[:, None] + b[:, None]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        out = np.minimum(out, (mixed ^ (mixed >> np.uint32(13))).min(axis=1))
    return out


def smallest(text: str | None) -> bytes:
    """The ``SAMPLE`` smallest 32-bit shingle hashes of a text, in order."""
    hashes = shingles(text)
    return np.sort((hashes ^ (hashes >> np.uint64(32))).astype(np.uint32))[:SAMPLE].tobytes()


def close(one: bytes, others: list[bytes], percent: int) -> np.ndarray:
    """Which of ``others`` may have the similarity ``percent`` to ``one``; all come from ``smallest`` and hold hashes."""
    x, y = np.frombuffer(one, np.uint32), np.frombuffer(b"".join(others), np.uint32)
    sizes = np.array([len(o) // 4 for o in others])
    starts = np.cumsum(sizes) - sizes
    top = np.uint32(0xFFFFFFFF)
    # Both samples are complete up to the smaller of their last hashes; sets below the sample size are whole.
    limit = np.minimum(np.where(sizes == SAMPLE, y[starts + sizes - 1], top), x[-1] if len(x) == SAMPLE else top)
    seen = y <= np.repeat(limit, sizes)
    shared = seen & (x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y)
    both = np.add.reduceat(shared.astype(np.int64), starts)
    union = np.searchsorted(x, limit, "right") + np.add.reduceat(seen.astype(np.int64), starts) - both
    return 100 * both >= (percent - LEEWAY * (limit < top)) * union


def sketch(docs: DataFrame, posted: int) -> DataFrame:
    """(doc_id, n_shingles, same, minima, marks), the last three null for empty sets.

    same is a digest of the whole set, minima the first ``posted`` coordinates of the signature, and marks one byte
    of each of its ``COORDINATES``.
    """
    rng = np.random.default_rng(11)
    a, b = rng.integers(0, 1 << 31, (2, COORDINATES), dtype=np.uint32)
    a = a * np.uint32(2) + np.uint32(1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, same, minima, marks = [], [], [], []
            for text in batch.column("text"):
                s = shingles(text.as_py())
                full = signature(s, a, b) if len(s) else None
                n.append(len(s))
                same.append(blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                minima.append(full[:posted].view(np.int32) if len(s) else None)
                marks.append(full.astype(np.uint8).tobytes() if len(s) else None)
            columns = [
                batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(same, pa.binary()),
                pa.array(minima, pa.list_(pa.int32())), pa.array(marks, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "same", "minima", "marks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_shingles long, same binary, minima array<int>, marks binary"
    return docs.select("doc_id", "text").mapInArrow(rows, columns)


def postings(classes: DataFrame, coordinates: int, agree: int) -> DataFrame:
    """(pair, doc): each class under the rarest coordinate-value pairs that it shares with another class."""
    value = F.posexplode("minima").alias("place", "value")
    listed = classes.select("doc", value).select(
        (F.shiftleft(F.col("place").cast("long"), 32) + F.col("value")).alias("pair"), "doc"
    )
    shared = stored(listed.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    met = listed.join(shared, "pair")
    # Pairs that a document shares with none are its rarest ones and use up the prefix first.
    mine = Window.partitionBy("doc")
    rank = F.row_number().over(mine.orderBy("n", "pair"))
    alone = coordinates - F.count(F.lit(1)).over(mine)
    return met.withColumn("rank", rank + alone).where(F.col("rank") <= coordinates - agree + 1).select("pair", "doc")


def _marks(column: pd.Series | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, COORDINATES)


@F.pandas_udf(BooleanType())
def alike(x: pd.Series, y: pd.Series) -> pd.Series:
    """Whether two signatures agree in ``ALIKE`` places."""
    return pd.Series(np.count_nonzero(_marks(x) == _marks(y), axis=1) >= ALIKE)


def likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and signatures allow for enough similarity."""
    left, right = (classes.select("doc", "n_shingles", "marks").toDF(k, f"n_{k}", f"m_{k}") for k in "ab")
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return pairs.join(left, "a").join(right, "b").where(sizes).where(alike("m_a", "m_b")).select("a", "b")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Only texts of documents in pairs are moved. One that is b in many pairs is copied once per ``DEALT`` of them, so
    that its pairs go to many tasks.
    """

    @F.pandas_udf("boolean")
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        def test(s: str, t: str) -> bool:
            s, t = shingles(s), shingles(t)
            both = len(s) + len(t) - len(np.unique(np.concatenate((s, t))))
            return 100 * both >= percent * (len(s) + len(t) - both)

        return pd.Series([test(s, t) for s, t in zip(x, y)], dtype=bool)

    pairs = stored(pairs)
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    needed = stored(only_with(texts, paired, "doc_id"))
    parts = stored(pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / DEALT).cast("int").alias("parts")))
    left = pairs.join(parts, "b").withColumn("part", F.pmod(F.xxhash64("a"), "parts").cast("int")).join(needed.toDF("a", "x"), "a")
    right = parts.join(needed.toDF("b", "y"), "b").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return stored(left.drop("parts").join(right.drop("parts"), ["b", "part"]).where(similar("x", "y")).select("a", "b"))


def _unfinished(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Lists whose documents lie in several groups, with each one's group own, the largest group main and length n."""
    member = lists.join(groups, lists["doc"] == groups["node"], "left")
    member = stored(member.select("pair", "doc", F.coalesce("component", "doc").alias("own")))
    counts = member.groupBy("pair", "own").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("pair").agg(
        F.max(F.struct("n", "own")).alias("top"), F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n")
    )
    largest = stored(largest.where("groups > 1").select("pair", F.col("top.own").alias("main"), "n"))
    return stored(member.join(largest, "pair"))


def _alike_in_lists(lists: DataFrame, classes: DataFrame, texts: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """(a, b): documents outside the largest group of their list with alike ones of its other groups.

    ``lists`` comes from ``_unfinished``. With ``nearest``, each document meets at most two others of a list or tile:
    the most alike one inside the largest group and the most alike one outside. Else it meets all whose sets are
    close too. Other pairs never become rows.
    """

    def compare(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by("pair").combine_chunks()
        own = lot["own"].combine_chunks().dictionary_encode().indices.to_numpy()
        pair, size = lot["pair"].to_numpy(), lot["n_shingles"].to_numpy()
        row, column, outside = (lot[c].to_numpy(zero_copy_only=False) for c in ("row", "column", "outside"))
        marks = _marks(lot["marks"].to_pylist())
        edges = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1], [True])))
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start, end in zip(edges, edges[1:]):
            y = start + np.flatnonzero(column[start:end])
            below = marks[y]
            for i in start + np.flatnonzero(row[start:end]):
                agree = np.count_nonzero(below == marks[i], axis=1)
                fits = np.flatnonzero(agree >= ALIKE)
                near, agree = y[fits], agree[fits]
                apart = own[near] != own[i]
                apart &= 100 * np.minimum(size[near], size[i]) >= percent * np.maximum(size[near], size[i])
                near, agree = near[apart], agree[apart]
                if nearest:
                    sides = (np.flatnonzero(outside[near] == side) for side in (False, True))
                    near = near[[side[agree[side].argmax()] for side in sides if len(side)]]
                elif len(near):
                    near = near[close(lot["hashes"][i].as_py(), lot["hashes"].take(pa.array(near)).to_pylist(), percent)]
                a.append(np.full(len(near), i))
                b.append(near.astype(np.int64))
        return pa.table({k: pc.take(lot["doc"], pa.array(np.concatenate(v))) for k, v in (("a", a), ("b", b))})

    @F.pandas_udf("binary")
    def sampled(column: pd.Series) -> pd.Series:
        return column.map(smallest)

    lots = lists.count() // LOT + 1
    blocks = F.ceil(F.col("n") / TILE).cast("int")
    lot = F.when(F.col("n") <= TILE, F.pmod(F.xxhash64("pair"), F.lit(lots))).otherwise(F.col("pair"))
    known = classes.select("doc", "marks", "n_shingles")
    if nearest:
        known = known.withColumn("hashes", F.lit(b""))
    else:
        needed = only_with(texts, stored(lists.select(F.col("doc").alias("doc_id")).distinct()), "doc_id")
        hashes = needed.select(F.col("doc_id").alias("doc"), sampled("text").alias("hashes"))
        known = known.join(stored(hashes), "doc")
    dealt = lists.join(known, "doc").select(
        "pair", "doc", "own", "marks", "n_shingles", "hashes", (F.col("own") != F.col("main")).alias("outside"),
        lot.alias("lot"), F.pmod(F.hash("doc"), blocks).alias("mine"), F.sequence(F.lit(0), blocks - 1).alias("all"),
    )
    # In the tile where a document would be both a row and a column, it comes once.
    others = F.explode(F.array_remove("all", F.col("mine")))
    rows = dealt.where("outside").withColumns({"i": F.col("mine"), "j": others, "row": F.lit(True), "column": F.lit(False)})
    columns = dealt.withColumns({"i": F.explode("all"), "j": F.col("mine"), "column": F.lit(True)})
    columns = columns.withColumn("row", F.col("outside") & (F.col("i") == F.col("j")))
    both = rows.unionByName(columns).drop("mine", "all")
    kind = classes.schema["doc"].dataType.simpleString()
    found = both.groupBy("lot", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = 75, posted: int = 32, agree: int = 12) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Documents are linked when the Jaccard similarity of their shingle sets is at least ``percent`` / 100, and
    component_id is the smallest doc_id that links reach; kept marks the document that has it. Null and empty
    texts have no shingles and stand alone, and so does a row without a doc_id, whose component_id is null.
    Rows that share a doc_id come back each, with the smallest component that any of them belongs to.

    Documents are posted under the first ``posted`` coordinates of their signatures, of which a pair must share
    ``agree``. At similarity 0.75 this and the comparison of whole signatures miss one link in 400,000, and fewer
    above. No pair is linked that is not confirmed on the full sets.
    """
    sketched = stored(sketch(docs, posted))
    sets = sketched.where("same is not null and doc_id is not null")
    classes = stored(
        sets.groupBy("same").agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("minima").alias("minima"), F.first("marks").alias("marks"))
    )
    lists = stored(postings(classes, posted, agree))
    texts = docs.select("doc_id", "text").where("text is not null")

    heads = stored(lists.groupBy("pair").agg(F.min("doc").alias("b")))
    stars = lists.join(heads, "pair").where("doc > b").select(F.col("doc").alias("a"), "b").distinct()
    groups = stored(connected_components(confirmed(likely(stars, classes, percent), texts, percent)))
    for nearest in (True, False):
        found = _alike_in_lists(_unfinished(lists, groups), classes, texts, percent, nearest)
        # A group stands for the links that made it: each member is linked to the smallest one.
        links = groups.toDF("a", "b").unionByName(confirmed(found, texts, percent))
        groups = stored(connected_components(links))

    again = sets.join(classes.select("same", "doc"), "same").where("doc_id != doc").select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    home = again.join(groups, F.col("b") == F.col("node"), "left").select(F.col("a").alias("node"), F.coalesce("component", "b").alias("component"))
    final = groups.unionByName(home).groupBy("node").agg(F.min("component").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketched.join(final, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
