"""Data-derived defaults for reports that need a name, a title, ids or a person to start from.

Each picks one representative value with a Spark aggregate and a top-1, so a report can be run over any
catalogue without knowing its contents. Only the single chosen value reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from filmlake.plans.title_catalog import TitleCatalog


def _first(df, column):
    row = df.select(column).limit(1).collect()
    return row[0][column] if row else None


def most_shared_name(cat: TitleCatalog) -> str | None:
    """The primaryName carried by the most people rows (namesakes), ties by smallest name."""
    g = cat.people.where(F.col("primaryName").isNotNull()).groupBy("primaryName").agg(F.count(F.lit(1)).alias("n"))
    return _first(g.orderBy(F.col("n").desc(), F.col("primaryName").asc()), "primaryName")


def unique_name_with_most_titles(cat: TitleCatalog) -> str | None:
    """A name held by exactly one people row, choosing the one with the most known-for tokens."""
    p = cat.people.where(F.col("primaryName").isNotNull())
    single = p.groupBy("primaryName").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 1)
    tokens = F.size(F.split(F.coalesce(F.col("knownForTitles"), F.lit("")), ",", -1))
    ranked = p.join(single.select("primaryName"), "primaryName").select("primaryName", tokens.alias("k"))
    return _first(ranked.orderBy(F.col("k").desc(), F.col("primaryName").asc()), "primaryName")


def ids_of_name(cat: TitleCatalog, name: str | None):
    """The ids of the people rows named ``name``, as a one-column DataFrame (nConst)."""
    people = cat.people.select("nConst", "primaryName")
    cond = (F.col("primaryName") == F.lit(name)) if name is not None else F.lit(False)
    return people.where(cond).select("nConst").distinct()


def busiest_title(cat: TitleCatalog, after: int) -> str | None:
    """The primaryTitle shared by the most title rows that started after ``after``, ties by text."""
    t = cat.titles.where((F.col("startYear") > F.lit(after)) & F.col("primaryTitle").isNotNull())
    g = t.groupBy("primaryTitle").agg(F.count(F.lit(1)).alias("n"))
    return _first(g.orderBy(F.col("n").desc(), F.col("primaryTitle").asc()), "primaryTitle")


def most_linked_person(links) -> str | None:
    """The person linked to the most distinct titles, ties by smallest id."""
    g = links.groupBy("person").agg(F.count(F.lit(1)).alias("n"))
    return _first(g.orderBy(F.col("n").desc(), F.col("person").asc()), "person")
