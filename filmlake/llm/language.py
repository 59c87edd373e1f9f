"""Language identification from character n-grams.

A text becomes a TF-IDF vector of its hashed character n-grams. A sparse multinomial logistic regression, trained
by following the regularised leader with an elastic-net penalty, gives each language a chance, and a temperature
fitted on texts kept out of training makes the chances honest. Document frequencies are counted over all texts to
learn from; only the regression itself is fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.shared import uniform
from filmlake.llm.sparse_softmax import SparseSoftmax, fit
from filmlake.store import stored

#: Hashed n-grams get one of this many numbers.
WIDTH = 1 << 15
UNKNOWN = "und"


def grams(text: str) -> np.ndarray:
    """The numbers of all n-grams of one to three characters, with a space before and after the text."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    out, h = [], np.zeros(len(c), np.uint32)
    for n in range(3):
        h = (h[: len(c) - n] ^ c[n:]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        out.append((h * np.uint32(0x85EBCA77)) >> np.uint32(17))
    return np.concatenate(out)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many texts there are, and how many hold each n-gram number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(WIDTH, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen = np.zeros(WIDTH, bool)
                seen[grams(text.as_py())] = True
                total += seen
                n += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(total[at], n))], ["gram", "texts"])

    rows = texts.select("text").mapInArrow(count, "gram long, texts long").groupBy("gram").agg(F.sum("texts")).collect()
    found = dict(map(tuple, rows))
    return found.pop(-1, 0), np.array([found.get(i, 0) for i in range(WIDTH)])


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram numbers of a text and their TF-IDF values, scaled to length 1."""
    counts = np.bincount(grams(text), minlength=WIDTH)
    at = np.flatnonzero(counts)
    x = counts[at] * idf[at]
    return at, x / np.sqrt(x @ x)


def train(labelled: DataFrame, sample: int = 4000) -> tuple[SparseSoftmax, np.ndarray]:
    """Learn from (text, lang). Each language gives about the same number of texts to a sample of ``sample`` rows.

    Rows with a null text or language are left out.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    n, seen = document_frequencies(known)
    idf = np.log((1 + n) / (1 + seen)) + 1
    counts = stored(known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    classes = sorted(r["lang"] for r in counts.collect())
    if not classes:
        return SparseSoftmax([], np.zeros((WIDTH, 0))), idf
    chosen = known.join(counts, "lang").where(uniform(F.col("text"), F.monotonically_increasing_id()) < sample / len(classes) / F.col("n"))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: grams_packed(t))

    got = chosen.select("lang", packed("text").alias("grams")).toArrow().to_pydict()
    number = {c: k for k, c in enumerate(classes)}
    rows = []
    for lang, packed_counts in sorted(zip(got["lang"], got["grams"])):
        counted = np.frombuffer(packed_counts, np.int32).reshape(2, -1)
        x = counted[1] * idf[counted[0]]
        rows.append((number[lang], counted[0], x / np.sqrt(x @ x)))
    return fit(rows, classes, WIDTH, rate=2.0, l1=0.02, l2=0.01, passes=3), idf


def grams_packed(text: str) -> bytes:
    """n-gram numbers and their counts as one array of bytes."""
    counts = np.bincount(grams(text), minlength=WIDTH)
    at = np.flatnonzero(counts)
    return np.stack([at, counts[at]]).astype(np.int32).tobytes()


def identify(docs: DataFrame, labelled: DataFrame, sample: int = 4000) -> DataFrame:
    """``docs`` with a column ``language``: lang_pred, a language of ``labelled``, and score, its chance.

    Every row comes back once with all its columns. Null texts and texts without a letter are ``und`` with score
    0, and so is everything when there is nothing to learn from.
    """
    model, idf = train(labelled, sample)
    weights = (model.weights / model.temperature).astype(np.float32)
    classes, idf = model.classes, idf.astype(np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        def one(text: str | None) -> tuple[str, float]:
            if not classes or text is None or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            x = np.bincount(grams(text), minlength=WIDTH).astype(np.float32) * idf
            logits = (x @ weights / np.sqrt(x @ x)).astype(np.float64)
            e = np.exp(logits - logits.max())
            best = int(e.argmax())
            return classes[best], float(e[best] / e.sum())

        return pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("language", predicted("text"))
