"""Quality classifier: a document's own evidence, corrected by what is known about its host and path.

A sparse classifier reads the words and the shape of each text and gives the chance that it is good, poor or
toxic. Sites differ, so the chances are averaged per host and, inside a host, per path. Small sites say little:
each host mean is shrunk towards the mean of the corpus, and each path mean towards its host, by beta priors
whose strength comes from how much hosts (and paths) really differ (empirical Bayes). A document's odds are then
multiplied by the odds of its path against those of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.shared import bounded_sample
from filmlake.llm.sparse_softmax import SparseSoftmax, fit
from filmlake.store import stored

CLASSES = ["good", "poor", "toxic"]
WIDTH = 1 << 20
LETTERS = re.compile(r"[^\W\d_]+")


@lru_cache(1 << 17)
def _number(feature: str) -> int:
    return crc32(feature.encode("utf-8", "replace")) % WIDTH


def features(text: str | None) -> np.ndarray:
    """Feature numbers of a text: its distinct lower-cased words, their stems and a few facts about its shape."""
    text = text or ""
    words = LETTERS.findall(text)
    n = len(words) or 1
    letters = sum(map(len, words))
    marks = len(text) - letters - sum(map(text.count, " \n\t"))
    shape = {
        f"\0marks {min(int(4 * marks / n), 20)}",
        f"\0capitals {int(5 * sum(map(str.isupper, words)) / n)}",
        f"\0length {min(int(2 * letters / n), 40)}",
        f"\0words {len(words).bit_length()}",
        f"\0repeats {int(10 * sum(map(str.__eq__, words, words[1:])) / n)}",
        f"\0distinct {int(10 * len(set(words)) / n)} of {len(words).bit_length()}",
        "\0",
    }
    distinct = {w.lower() for w in set(words)}
    found = shape | distinct | {f"{w[:5]}-" for w in distinct if len(w) > 5}
    return np.unique(np.fromiter(map(_number, found), np.int32, len(found)))


def train(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> SparseSoftmax:
    """Fit the text classifier on at most about ``sample`` labelled documents.

    ``labels`` has doc_id, quality and toxic: toxic 1 means toxic, else quality 0 means poor and 1 good. Rows
    without any such value are left out. Only the ids of the sample are broadcast, so no text is shuffled.
    """
    kind = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    known = labels.select("doc_id", kind.alias("kind")).where("kind is not null and doc_id is not null")
    chosen = F.broadcast(bounded_sample(known, sample, F.col("doc_id")))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes())

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "kind", packed("text").alias("f"))
    got = rows.toArrow().sort_by("doc_id").to_pydict()
    found = [np.frombuffer(f, np.int32) for f in got["f"]]
    return fit([(k, f, np.ones(len(f))) for k, f in zip(got["kind"], found)], CLASSES, WIDTH, rate=1.0, l1=2.5, passes=6)


def _strength(groups: DataFrame, by: list[str], mean: str) -> DataFrame:
    """How many documents the prior counts for, by the method of moments over groups with 2 documents or more.

    The spread of group means beyond what sampling explains is the real spread. Without any, the prior counts
    for 1,000 documents; it never counts for less than 1.
    """
    rate, n, m = F.col("good") / F.col("docs"), F.col("docs"), F.col(mean)
    many = groups.where("docs > 1")
    spread = F.sum(n * F.pow(rate - m, 2)) / F.sum(n)
    noise = F.sum(m * (1 - m)) / F.sum(n)
    room = F.sum(n * m * (1 - m)) / F.sum(n)
    fitted = F.when(spread > noise, F.least(F.greatest(room / (spread - noise) - 1, F.lit(1.0)), F.lit(1000.0)))
    return many.groupBy(*by).agg(F.coalesce(fitted, F.lit(1000.0)).alias("strength"))


def path_odds(scored: DataFrame) -> DataFrame:
    """For each (host, path): the factor by which its documents' odds of being good differ from the corpus.

    ``scored`` has host, path and good (a chance). Null hosts and null paths are groups of their own. Every
    step is a grouped sum that is combined before the shuffle, so one host may hold most documents.
    """
    paths = stored(scored.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("docs")))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("docs").alias("docs"))
    corpus = paths.agg((F.sum("good") / F.sum("docs")).alias("mean"), F.sum("docs").alias("docs")).first()
    mean = min(max(corpus["mean"] or 0.5, 1e-6), 1 - 1e-6)
    strength = _strength(hosts.withColumn("mean", F.lit(mean)), [], "mean").first()
    hosts = hosts.select(
        F.col("host").alias("h"),
        ((F.col("good") + strength["strength"] * mean) / (F.col("docs") + strength["strength"])).alias("host_mean"),
    )
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h")
    inner = _strength(paths, [], "host_mean").first()["strength"]
    rate = (F.col("good") + inner * F.col("host_mean")) / (F.col("docs") + inner)
    rate = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    return stored(paths.select("host", "path", (rate / (1 - rate) * ((1 - mean) / mean)).alias("factor")))


def judge_texts(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> DataFrame:
    """``docs`` with a column ``judged``: the chances good, poor and toxic of each text alone.

    Every row comes back once with all its columns. Null and empty texts are judged by their shape (no words).
    Without labels nothing is known, and every text is good.
    """
    if labels.where("toxic = 1 or quality in (0, 1)").isEmpty():
        return docs.withColumn("judged", F.struct(*[F.lit(float(c == "good")).alias(c) for c in CLASSES]))
    model = train(docs, labels, sample)
    weights = {i: model.weights[i] / model.temperature for i in np.flatnonzero(model.weights.any(axis=1)).tolist()}

    @F.pandas_udf("good double, poor double, toxic double")
    def chances(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        none = np.zeros(len(CLASSES))
        for texts in batches:
            logits = np.array([sum((weights[i] for i in features(t).tolist() if i in weights), none) for t in texts])
            logits = logits.reshape(-1, len(CLASSES))
            e = np.exp(logits - logits.max(axis=1, keepdims=True))
            yield pd.DataFrame(e / e.sum(axis=1, keepdims=True), columns=CLASSES)

    return docs.withColumn("judged", chances("text"))


def weigh_sites(judged: DataFrame, host: str = "source", path: str = "lang", least: float = 0.5) -> DataFrame:
    """``judged`` rows with factor, score and kept added to their column ``judged``.

    factor is what the site changes the odds by, score the chance that the document is good, and kept says whether
    it is at least ``least``. ``judged`` is read twice, so it should be a stored table.
    """
    sites = path_odds(judged.select(F.col(host).alias("host"), F.col(path).alias("path"), F.col("judged.good").alias("good")))
    sites = sites.select(F.struct("host", "path").alias("site"), "factor")
    p = F.least(F.greatest(F.col("judged.good"), F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = p / (1 - p) * F.col("factor")
    score = odds / (1 + odds)
    joined = judged.join(sites, F.struct(F.col(host).alias("host"), F.col(path).alias("path")) == F.col("site"), "left")
    return joined.withColumn(
        "judged", F.struct("judged.*", "factor", score.alias("score"), (score >= least).alias("kept"))
    ).select(*judged.columns)
