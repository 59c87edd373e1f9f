"""The corpus operators with production parameters, each over the whole of its table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.decontamination import mark_contaminated
from filmlake.llm.hard_negatives import mine
from filmlake.llm.language import identify
from filmlake.llm.line_dedup import drop_repeated_lines
from filmlake.llm.mixing import mix
from filmlake.llm.near_duplicates import near_duplicate_groups
from filmlake.llm.neighbours import nearest
from filmlake.llm.ngram_model import score
from filmlake.llm.periodic_runs import find_runs
from filmlake.llm.personal_data import KINDS, find_personal_data
from filmlake.llm.quality import judge_texts, weigh_sites
from filmlake.llm.shared import read_table
from filmlake.store import stored


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chances that each document is good, poor or toxic, its score after weighing its site, and the verdict."""
    judged = judge_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return weigh_sites(stored(judged.drop("text"))).select("doc_id", "judged.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: its lines, those dropped because they repeat in 10 documents, a digest of the rest."""
    out = drop_repeated_lines(read_table(spark, folder, "documents"))
    return out.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words the training mix takes from each document, with its source's size and target."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", taken, "copies")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: words that lie in ten-word windows of benchmark items, and which items."""
    out = mark_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    found = [f"found.{c}" for c in ("n_words", "n_hit", "n_items", "items_sha256")]
    return out.select("doc_id", *found, (F.col("found.n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the documents; the rest is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    out = identify(docs.withColumn("held_out", held_out), docs.where(~held_out))
    return out.select("doc_id", "held_out", "language.lang_pred", "language.score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is under a language model learned from six sevenths of the documents."""
    docs = read_table(spark, folder, "documents")
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out")
    return score(docs, part != 2, part == 5).select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_report(docs: DataFrame) -> DataFrame:
    """For each text: how many periodic runs it has, the one with the most periods, and digests of runs and other words.

    Of runs with equally many periods the first counts, then the one with the shorter period.
    """
    runs = F.col("periodic.runs")
    first = F.get(runs, F.lit(0))
    # Cross products compare the fractions length / period exactly.
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    out = find_runs(docs).withColumn("most", F.reduce(runs, first, more))
    return out.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(runs, line), ""), 256).alias("runs_sha256"),
        F.sha2("periodic.text", 256).alias("collapsed_sha256"),
    )


def negative_report(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every 50th vector; vectors hold whole numbers, and so do the scores."""
    whole = {c: F.col(c).cast("long") for c in ("positive_score", "negative_score")}
    return mine(vectors.where("vec_id % 50 = 0"), vectors).withColumns(whole)


def personal_data_report(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """For each document: how many spans of each kind the strict rules found, a digest of them, and all spans."""
    strict = F.filter("spans", lambda s: s["strict"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")
    counts = [of(kind).alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs, labelled).select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
