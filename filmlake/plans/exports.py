"""Self-contained documents for search engines and other systems outside the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.merge import latest_per_key
from filmlake.plans.title_catalog import TitleCatalog


def title_documents(cat: TitleCatalog) -> DataFrame:
    """One row per modelled title row with its genres, directors, writers, number of credited people and rating.

    Lists are distinct, sorted by code point, and empty where nothing is known. Every part is reduced to one row per
    title before it is joined, so a title with very many credits meets one row of each.
    """
    names = cat.people.select(F.col("nConst").alias("person"), "primaryName").distinct()

    def people(layer: DataFrame, column: str, alias: str) -> DataFrame:
        listed = layer.select("tConst", F.col(column).alias("person")).distinct().join(names, "person")
        return listed.groupBy("tConst").agg(F.array_sort(F.collect_set("primaryName")).alias(alias))

    credited = cat.credits.groupBy("tConst").agg(F.count_distinct("nConst").alias("n_credited"))
    ratings = latest_per_key(cat.raw.title_ratings, "tconst", ["numVotes", "averageRating"]).withColumnRenamed("tconst", "tConst")
    titles = cat.titles.join(people(cat.title_directors, "director", "directors"), "tConst", "left")
    titles = titles.join(people(cat.title_writers, "writer", "writers"), "tConst", "left")
    titles = titles.join(credited, "tConst", "left").join(ratings, "tConst", "left")
    listed = lambda c: F.coalesce(c, F.array().cast("array<string>"))
    genres = F.array_sort(F.array_distinct(F.filter(F.split("genres", ","), lambda g: g != "")))
    return titles.select(
        "tConst", "titleType", "primaryTitle", "startYear", "runtimeMinutes", listed(genres).alias("genres"),
        listed(F.col("directors")).alias("directors"), listed(F.col("writers")).alias("writers"),
        F.coalesce("n_credited", F.lit(0)).cast("long").alias("n_credited"), "averageRating", "numVotes",
    )
