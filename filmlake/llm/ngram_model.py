"""Scores of documents under a bigram language model with deleted interpolation.

A token's chance mixes its share after the previous token, its share in the corpus and an even share. How much each
counts depends on how often the previous token was seen. These weights are learned by expectation maximisation on
one part of the training documents, with the counts of the other parts.

All counts cover all training documents. Moving one row per token would swamp the shuffle, so documents are packed
into chunks of about ``CHUNK`` tokens. A chunk asks for each of its distinct n-grams once; the requests of all
chunks for one range of hashes meet in one task, which adds up the counts and answers every chunk. Both chunks and
ranges stay the same size when the corpus grows; only their number does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.store import stored

CHUNK = 1_000_000
END = np.uint64(xxhash.xxh64_intdigest(b""))
#: Steps per doubling in which ratios of chances are counted for learning the weights.
FINE = 8


def _pack(a: np.ndarray) -> bytes:
    """The bytes of whole numbers, all first bytes first, which compresses far better."""
    return a.view(np.uint8).reshape(len(a), -1).T.tobytes()


def _unpack(b: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(b, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the place of each key among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(keys) else np.empty(0, bool)
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def chunks(docs: DataFrame) -> DataFrame:
    """Documents with flags learn and tune, packed by their flag tune: ids, lengths, flags, words and tokens.

    words holds the hashes of the distinct tokens, the most frequent first, and tokens their numbers in the texts.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, list[tuple]] = defaultdict(list)
        size: dict[bool, int] = defaultdict(int)
        for batch in batches:
            for doc, text, learn, tune in zip(*(batch.column(c) for c in ("doc_id", "text", "learn", "tune"))):
                found = (text.as_py() or "").encode("utf-8", "replace").lower().split()
                h = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
                part = tune.as_py()
                waiting[part].append((doc, np.append(h, END), learn.as_py()))
                size[part] += len(h) + 1
                if size[part] >= CHUNK:
                    yield packed(waiting.pop(part), part)
                    size[part] = 0
        for part, rows in waiting.items():
            yield packed(rows, part)

    def packed(rows: list[tuple], tune: bool) -> pa.RecordBatch:
        ids, hashes, learn = zip(*rows)
        words, tokens = _distinct(np.concatenate(hashes))
        often = np.argsort(-np.bincount(tokens), kind="stable")
        rank = np.empty(len(words), np.int32)
        rank[often] = np.arange(len(words), dtype=np.int32)
        data = {
            "tune": pa.array([tune]), "ids": pa.array([[i.as_py() for i in ids]], pa.list_(id_type)),
            "lengths": pa.array([np.array([len(h) for h in hashes], np.int64).tobytes()], pa.binary()),
            "learn": pa.array([np.array(learn, bool).tobytes()], pa.binary()),
            "words": pa.array([words[often].tobytes()], pa.binary()), "tokens": pa.array([_pack(rank[tokens])], pa.binary()),
            "n": pa.array([len(tokens)]),
        }
        return pa.RecordBatch.from_pydict(data)

    kind = docs.schema["doc_id"].dataType
    id_type = pa.string() if kind.simpleString() == "string" else {"bigint": pa.int64(), "int": pa.int32()}[kind.simpleString()]
    columns = f"tune boolean, ids array<{kind.simpleString()}>, lengths binary, learn binary, words binary, tokens binary, n long"
    return docs.select("doc_id", "text", "learn", "tune").mapInArrow(pack, columns)


class Chunk:
    """One packed row: its texts as numbers, and its distinct words and pairs of words."""

    def __init__(self, row: dict):
        self.ids, self.tune = row["ids"], row["tune"]
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.learn = np.repeat(np.frombuffer(row["learn"], bool), self.lengths)
        words, tokens = np.frombuffer(row["words"], np.uint64), _unpack(row["tokens"], np.int32)
        # Every text ends with the end token, so it also precedes the first word of the next text.
        before = np.concatenate(([np.flatnonzero(words == END)[0]], tokens[:-1]))
        mixed = words[before] * np.uint64(0x9E3779B97F4A7C15)
        self.words, place = _distinct(words)
        self.word, self.before = place[tokens], place[before]
        self.pairs, self.pair = _distinct((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + words[tokens])


def requests(packed: DataFrame, bits: int) -> DataFrame:
    """Each chunk's distinct n-grams of either length with their counts, cut at 2 ** ``bits`` ranges of hashes."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.empty(0, np.uint64)
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                chunk, out = Chunk(row), defaultdict(list)
                for order, keys, place in ((1, chunk.words, chunk.word), (2, chunk.pairs, chunk.pair)):
                    counts = np.bincount(place[chunk.learn], minlength=len(keys)).astype(np.int32)
                    edges = [0, *np.searchsorted(keys, cuts), len(keys)]
                    for shard, (a, b) in enumerate(zip(edges, edges[1:])):
                        if a < b:
                            for c, v in zip(names, (row["chunk"], chunk.tune, order, shard, _pack(keys[a:b]), _pack(counts[a:b]))):
                                out[c].append(v)
                kinds = (pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(out[c], t) for c, t in zip(names, kinds)], names)

    names = ["chunk", "tune", "order", "shard", "keys", "counts"]
    return packed.mapInArrow(ask, "chunk long, tune boolean, order int, shard int, keys binary, counts binary")


def answers(asked: DataFrame) -> DataFrame:
    """For each request the counts over all training documents, and without the tuning part for that part's chunks.

    types and total are the distinct n-grams seen in training and their occurrences, on one row per range.
    """

    def add_up(group: pa.Table) -> pa.Table:
        keys = [_unpack(b, np.uint64) for b in group["keys"].to_pylist()]
        counts = np.concatenate([_unpack(b, np.int32) for b in group["counts"].to_pylist()]).astype(np.float64)
        edges = np.cumsum([0, *map(len, keys)])
        distinct, place = _distinct(np.concatenate(keys))
        tune = np.repeat(group["tune"].to_numpy(), np.diff(edges))
        everything = np.bincount(place, counts, len(distinct)).astype(np.int64)
        others = everything - np.bincount(place[tune], counts[tune], len(distinct)).astype(np.int64)
        seen, rest = [], []
        for a, b, tuning in zip(edges, edges[1:], group["tune"].to_pylist()):
            seen.append(_pack(everything[place[a:b]]))
            rest.append(_pack(others[place[a:b]]) if tuning else None)
        once = np.arange(len(keys)) == 0
        return pa.table({
            "chunk": group["chunk"], "tune": group["tune"], "order": group["order"], "shard": group["shard"],
            "seen": pa.array(seen, pa.binary()), "rest": pa.array(rest, pa.binary()),
            "types": pa.array(once * int((everything > 0).sum())), "total": pa.array(once * int(everything.sum())),
            "other_total": pa.array(once * int(others.sum())),
        })

    columns = "chunk long, tune boolean, order int, shard int, seen binary, rest binary, types long, total long, other_total long"
    return asked.groupBy("order", "shard").applyInArrow(add_up, columns)


def _counts(row: pa.Table, told: pa.Table, column: str) -> tuple[Chunk, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk with, for each of its tokens, the counts of the token, of the one before, and of both in a row."""
    chunk, found = Chunk(row.to_pylist()[0]), {}
    for order in (1, 2):
        parts = sorted((s, b) for s, o, b in zip(*(told[c].to_pylist() for c in ("shard", "order", column))) if o == order)
        found[order] = np.concatenate([_unpack(b, np.int64) for _, b in parts])
    return chunk, found[1][chunk.word], found[1][chunk.before], found[2][chunk.pair]


def _bucket(before: np.ndarray) -> np.ndarray:
    """0 for a previous token never seen, else one more than the whole part of the count's binary logarithm."""
    return np.frexp(before.astype(np.float64))[1]


def _shares(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: int, types: int) -> np.ndarray:
    """The three chances of each token: after the previous token, in the corpus, and even."""
    return np.stack([pair / np.maximum(before, 1), word / max(total, 1), np.full(len(word), 1 / (types + 1))])


def learned_weights(rows: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of the three chances for each bucket, by expectation maximisation.

    ``rows`` has bucket, ratio of the first and of the second chance to the even one in steps of ``FINE`` per
    doubling (far below 0 for none), and a count. Buckets without rows take the weights of all rows together;
    bucket 0 never uses the first chance.
    """

    def solve(part: np.ndarray) -> np.ndarray:
        chances = np.stack([np.exp2(part[:, 1] / FINE), np.exp2(part[:, 2] / FINE), np.ones(len(part))])
        w = np.full(3, 1 / 3)
        for _ in range(rounds):
            mixed = w[:, None] * chances
            w = (mixed / mixed.sum(axis=0) * part[:, 3]).sum(axis=1) / part[:, 3].sum()
        return np.maximum(w, 1e-9) / np.maximum(w, 1e-9).sum()

    overall = solve(rows) if len(rows) else np.array([0.3, 0.6, 0.1])
    out = np.stack([solve(part) if len(part := rows[rows[:, 0] == b]) else overall for b in range(65)])
    out[0, 0] = 0
    out[0] /= out[0].sum()
    return out


def score(docs: DataFrame, learn: Column, tune: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    Tokens are the words, A-Z lower-cased, and one end. The model learns from rows where ``learn`` holds and tunes
    its weights on those of them where ``tune`` holds too; null counts as false. Null and empty texts have only
    the end. base_score is the log10 chance under add-one smoothed word counts and score that of the model.
    Without anything to learn from, every token has chance 1 and both are 0.
    """
    flags = {"learn": F.coalesce(learn, F.lit(False)), "tune": F.coalesce(learn & tune, F.lit(False))}
    packed = stored(chunks(docs.withColumns(flags)).withColumn("chunk", F.monotonically_increasing_id()))
    tokens = packed.agg(F.sum("n")).first()[0] or 0
    told = stored(answers(requests(packed, max(0, int(tokens // CHUNK).bit_length()))))
    sizes = told.where("order = 1").agg(F.sum("types"), F.sum("total"), F.sum("other_total")).first()
    types, total, other_total = (v or 0 for v in sizes)

    def ratios(key, row: pa.Table, told: pa.Table) -> pa.Table:
        _, word, before, pair = _counts(row, told, "rest")
        p = _shares(word, before, pair, other_total, types)
        steps = np.where(p > 0, np.rint(FINE * np.log2(np.maximum(p, 1e-300) / p[2])), -2000).astype(np.int64)
        codes, n = np.unique((_bucket(before).astype(np.int64) << 32) + ((steps[0] + 4096) << 16) + steps[1] + 4096, return_counts=True)
        return pa.table({"bucket": codes >> 32, "first": (codes >> 16 & 0xFFFF) - 4096, "second": (codes & 0xFFFF) - 4096, "n": n})

    tuned = packed.where("tune").groupBy("chunk").cogroup(told.where("tune").groupBy("chunk"))
    seen = tuned.applyInArrow(ratios, "bucket long, first long, second long, n long")
    seen = seen.groupBy("bucket", "first", "second").agg(F.sum("n")).collect()
    weights = learned_weights(np.array(sorted(map(tuple, seen)), np.float64).reshape(-1, 4))

    def scored(key, row: pa.Table, told: pa.Table) -> pa.Table:
        chunk, word, before, pair = _counts(row, told, "seen")
        mixed = (weights[_bucket(before)].T * _shares(word, before, pair, total, types)).sum(axis=0)
        if not total:
            mixed = np.ones(len(word))
        starts = np.cumsum(chunk.lengths) - chunk.lengths
        sums = lambda x: np.add.reduceat(x, starts)
        return pa.table({
            "doc_id": pa.array(chunk.ids, row["ids"].type.value_type), "n_tokens": chunk.lengths, "n_known": sums((word > 0).astype(np.int64)),
            "train_tokens": np.full(len(starts), total), "base_score": sums(np.log10((word + 1) / (total + types + 1))), "score": sums(np.log10(mixed)),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return packed.groupBy("chunk").cogroup(told.select("chunk", "order", "shard", "seen").groupBy("chunk")).applyInArrow(scored, columns)
