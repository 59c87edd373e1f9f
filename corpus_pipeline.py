"""From raw documents to a training mix: five stages, each over all that the one before kept.

``run`` writes the documents of every stage to the cluster's shared folder and reads them back for the next, so
a lost executor costs at most part of one stage. Each stage is a function of (spark, documents, folder of the
other tables) and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.decontamination import mark_contaminated
from filmlake.llm.line_dedup import drop_repeated_lines
from filmlake.llm.mixing import with_copies
from filmlake.llm.near_duplicates import near_duplicate_groups
from filmlake.llm.quality import judge_texts, weigh_sites
from filmlake.llm.shared import WORD, only_without, read_table
from filmlake.store import stored


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``row``: a number of its own for each row, in the order of doc_id, null last.

    Where every row has its own doc_id, that is the number. Else the rows are sorted and stored, so that all later
    jobs see the same numbers.
    """
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null")
    if shared.isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return stored(ordered.withColumn("row", F.monotonically_increasing_id()))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts: neither poor nor toxic."""
    judged = stored(judge_texts(docs, read_table(spark, folder, "labels")))
    return weigh_sites(judged).where("judged.kept").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that 10 or more of them share; those that had nothing else go.

    The first document with such a line keeps it, so that no text is lost with all its copies. n_chars, where there
    is one, is brought up to date.
    """
    out = drop_repeated_lines(docs, keep_first=True).where(F.expr("lines.n_dropped = 0") | F.col("lines.text").rlike(WORD))
    text = F.when(F.col("lines.n_dropped") == 0, F.col("text")).otherwise(F.col("lines.text"))
    fresh = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return out.withColumns(fresh).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.

    Texts alone decide: of equal rows one stays, and different texts under one doc_id, or without any, all stay.
    """
    rows = numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"))
    gone = stored(groups.where("not kept").select(F.col("doc_id").alias("row")))
    return only_without(rows, gone, "row").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any ten-word window of a benchmark item."""
    marked = mark_contaminated(docs, read_table(spark, folder, "benchmark"))
    return marked.where("found.n_hit = 0").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for, numbered in ``copy``."""
    rows = numbered(docs)
    # The mix goes by doc_id, so the row number stands in for it meanwhile.
    copies = with_copies(rows.withColumn("own_id", F.col("doc_id")).withColumn("doc_id", F.col("row"))).where("copies > 0")
    copies = copies.withColumn("doc_id", F.col("own_id")).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return copies.select(*docs.columns, "copy")


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
