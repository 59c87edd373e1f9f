"""Stretches of words that repeat with a fixed period, found by uniting suffixes in order of what they share.

A run is a stretch of words in which words ``q`` apart are equal, at least ``TIMES`` periods long, and which no
neighbouring word extends. Its first word and the one a period later start two suffixes of the text that share all of
the run but its first period, and no suffix between them shares as much. So

1. the suffixes of a text are sorted, and each is compared with the next one;
2. neighbours are united as in Kruskal's algorithm, those with the longest common prefix first. Every class keeps
   its positions in order, and the smaller class is put into the larger one;
3. two positions that become neighbours in a class, no further apart than a third of what their suffixes share, are
   the start of a run, unless the words before them are equal too.

Suffixes that share fewer than ``SHARED`` words with all others can start no run, and most texts have no others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many periods and this many words.
TIMES, SHORTEST = 4, 6
#: Words that the suffixes at the start of a run and one period later have in common at least.
SHARED = SHORTEST - 1
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _repeats(words: np.ndarray) -> bool:
    """Whether any ``SHARED`` words in a row may occur twice; only hashes are compared, which may say yes too often."""
    count = len(words) - SHARED + 1
    if count < 2:
        return False
    hashes = np.zeros(count, np.uint64)
    for k in range(SHARED):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _ODD + words[k : k + count].astype(np.uint64)
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of every suffix in sorted order, and how many words each shares with the next one."""
    n = len(words)
    ranks, step = [np.unique(words, return_inverse=True)[1].astype(np.int64) + 1], 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - step, 0)] = ranks[-1][step:]
        both = ranks[-1] * (n + 1) + after
        order = np.argsort(both, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], both[order][1:] != both[order][:-1])))
        if rank[order[-1]] == n:
            break
        ranks.append(rank)
        step *= 2
    one, other = order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks):  # equal ranks in the k-th table mean that 2**k words are equal
        step = 1 << (len(ranks) - 1)
        ranks = ranks[:-1]
        inside = np.maximum(one, other) < n
        same = inside & (rank[np.where(inside, one, 0)] == rank[np.where(inside, other, 0)])
        one += step * same
        other += step * same
    return order, one - order[:-1]


def _seeds(order: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(position, next position, shared words) whenever two positions become neighbours in a class of suffixes."""
    edges = np.flatnonzero(shared >= SHARED)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for i, j, length in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        a, b = root(i), root(j)
        large, small = places.pop(a, None) or [a], places.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        at = [bisect_left(large, x) for x in small]
        for k, x in enumerate(small):
            if at[k] > 0 and (k == 0 or at[k - 1] < at[k]):
                yield large[at[k] - 1], x, length
            if at[k] < len(large) and (k + 1 == len(small) or at[k + 1] > at[k]):
                yield x, large[at[k]], length
        if len(small) > 64:
            large += small
            large.sort()
        else:
            for k, x in zip(reversed(at), reversed(small)):
                large.insert(k, x)
        parent[b] = a
        places[a] = large


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period; ``words`` are whole numbers, equal for equal words."""
    if not _repeats(words):
        return []
    found = []
    for i, j, shared in _seeds(*sorted_suffixes(words)):
        period = j - i
        if shared + period >= max(SHORTEST, TIMES * period) and (i == 0 or words[i - 1] != words[j - 1]):
            found.append((i, shared + period, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words joined by single spaces without the repeats: a run keeps its first period."""
    words = (text or "").encode("utf-8", "replace").split()
    known: dict[bytes, int] = {}
    runs = runs_of(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, repeats in zip(words, np.cumsum(change).tolist()) if not repeats]
    return runs, b" ".join(words).decode("utf-8")


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``periodic``: n_words, runs (start, length and period in words) and the collapsed text.

    Words are what white space separates, and are compared as they are. Runs are sorted by start, then period. Null
    and empty texts have no runs and an empty collapsed text. Every row comes back once, also repeated ones; an input
    column named ``periodic`` is replaced.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, text string")
    def periodic(texts: pa.Array) -> pa.Array:
        found = [collapse(t.as_py()) for t in texts]
        runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in found], pa.list_(run))
        return pa.StructArray.from_arrays([runs, pa.array([t for _, t in found], pa.string())], ["runs", "text"])

    return docs.withColumn("periodic", periodic("text"))
