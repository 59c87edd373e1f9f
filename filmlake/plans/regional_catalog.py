"""Modelled and normalised layers of the regional film catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake import schemas
from filmlake.functions.dates import assemble_date
from filmlake.functions.text import first_token
from filmlake.operators.normalize import explode_list, tagged_union
from filmlake.plans.layers import Layer, LayerStack
from filmlake.store import REGIONAL

# Placeholders the regional catalogue uses for a missing genre or cast.
NO_GENRE = "None"
NO_MONTH = "None"
NO_CAST = "unknown"
UNKNOWN_GENRE = "unknown"


def model_regional_titles(films: DataFrame) -> DataFrame:
    """Distinct title, month text, day, year and gross; day rounded half away from zero, gross exact."""
    return films.select(
        F.col("Title").alias("title"),
        F.col("Release_Month").alias("MMM"),
        F.round("Release_Date", 0).cast("long").alias("DD"),
        F.col("Year").cast("long").alias("YYYY"),
        F.col("Highest_Grosser_By_Year_in_crores_").cast(schemas.MONEY).alias("croresGrossed"),
    ).distinct()


def model_regional_directs(films: DataFrame) -> DataFrame:
    """Distinct (director text, title) pairs, unsplit and unpadded."""
    return films.select(F.col("Director").alias("director"), F.col("Title").alias("title")).distinct()


def model_regional_genres(films: DataFrame) -> DataFrame:
    """Distinct (title, genre text) pairs without NULL or the exact ``None`` placeholder."""
    g = F.col("Genre")
    return (
        films.where(g.isNotNull() & (g != NO_GENRE))
        .select(F.col("Title").alias("title"), g.alias("genre"))
        .distinct()
    )


def model_regional_cast(films: DataFrame) -> DataFrame:
    """Title and raw cast text of every row whose cast is not NULL or the exact ``unknown``."""
    c = F.col("Cast")
    return films.where(c.isNotNull() & (c != NO_CAST)).select(F.col("Title").alias("title"), c.alias("names"))


def model_regional_acts(actresses: DataFrame, actors: DataFrame) -> DataFrame:
    """Actresses and actors in one performer table labelled with their job; no row dropped or merged."""
    parts = {
        "actress": actresses.select(F.col("Name").alias("actor"), F.col("Height_in_cm_").alias("height_cm")),
        "actor": actors.select(F.col("Name").alias("actor"), F.col("Height_in_cm_").alias("height_cm")),
    }
    return tagged_union(parts, "job").select("actor", F.col("height_cm").cast("long"), "job")


def split_regional_cast(cast: DataFrame) -> DataFrame:
    """One row per cast token (name fragments, numbers and empty tokens kept)."""
    return explode_list(cast, "names", "name", keep=["title"])


def split_regional_directors(directs: DataFrame) -> DataFrame:
    """One row per director name; tokens are not trimmed, NULL gives nothing."""
    return explode_list(directs, "director", "director", keep=["title"])


def primary_regional_genre(genres: DataFrame) -> DataFrame:
    """Primary genre: drop the exact ``unknown``, strip, cut before the first comma, then the first slash."""
    g = F.col("genre")
    return genres.where(g != UNKNOWN_GENRE).select("title", first_token(g, ",", "/").alias("genre"))


def build_release_date(titles: DataFrame) -> DataFrame:
    """Release date from year, month name and day, with missing gross as 0."""
    return titles.select(
        "title",
        assemble_date("YYYY", "MMM", "DD").alias("releaseDate"),
        F.coalesce(F.col("croresGrossed"), F.lit(0).cast(schemas.MONEY)).alias("croresGrossed"),
    )


class RegionalCatalog(LayerStack):
    """The regional catalogue's layers over one set of raw tables."""

    namespace = REGIONAL
    layers = {
        "regional_acts": Layer("regional_acts", "model_regional_acts"),
        "regional_titles": Layer("regional_titles", "model_regional_titles"),
        "regional_directs": Layer("regional_directs", "model_regional_directs"),
        "regional_genres": Layer("regional_genres", "model_regional_genres"),
        "regional_cast": Layer("regional_cast", "model_regional_cast"),
        "regional_title_cast": Layer(
            "regional_title_cast", "split_regional_cast", schemas.REGIONAL_TITLE_CAST, "regional_cast"
        ),
        "regional_releases": Layer(
            "regional_releases", "build_release_date", schemas.REGIONAL_RELEASES, "regional_titles"
        ),
        "regional_title_directors": Layer(
            "regional_title_directors",
            "split_regional_directors",
            schemas.REGIONAL_TITLE_DIRECTORS,
            "regional_directs",
        ),
        "regional_title_genre": Layer(
            "regional_title_genre", "primary_regional_genre", schemas.REGIONAL_TITLE_GENRE, "regional_genres"
        ),
    }

    def build_regional_acts(self):
        return model_regional_acts(self.raw.regional_actresses, self.raw.regional_actors)

    def build_regional_titles(self):
        return model_regional_titles(self.raw.regional_films)

    def build_regional_directs(self):
        return model_regional_directs(self.raw.regional_films)

    def build_regional_genres(self):
        return model_regional_genres(self.raw.regional_films)

    def build_regional_cast(self):
        return model_regional_cast(self.raw.regional_films)

    def build_regional_title_cast(self):
        return split_regional_cast(self.get("regional_cast"))

    def build_regional_releases(self):
        return build_release_date(self.get("regional_titles"))

    def build_regional_title_directors(self):
        return split_regional_directors(self.get("regional_directs"))

    def build_regional_title_genre(self):
        return primary_regional_genre(self.get("regional_genres"))
