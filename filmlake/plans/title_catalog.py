"""Modelled and normalised layers of the title catalogue.

Modelling names and types the raw columns and removes repeated rows; normalisation turns the list-valued
columns (directors, writers, known-for titles, professions, character lists) into one row per item.
Foreign keys are enforced with semi-joins against key sets, never by joining whole parent rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake import schemas
from filmlake.functions.text import first_json_string, safe_int
from filmlake.operators.normalize import explode_list, keep_with_parent, key_set
from filmlake.plans.layers import Layer, LayerStack
from filmlake.store import TITLE_MODEL

NULL_MARKER = "\\N"


def model_people(name_basics: DataFrame) -> DataFrame:
    """Distinct person rows with birth and death years safe-cast to bigint."""
    return name_basics.select(
        F.col("nconst").alias("nConst"),
        "primaryName",
        safe_int("birthYear").alias("birthYear"),
        safe_int("deathYear").alias("deathYear"),
        "primaryProfession",
        "knownForTitles",
    ).distinct()


def model_titles(title_basics: DataFrame) -> DataFrame:
    """Distinct title rows without originalTitle and isAdult; endYear and runtime safe-cast."""
    return title_basics.select(
        F.col("tconst").alias("tConst"),
        "titleType",
        "primaryTitle",
        F.col("startYear").cast("long").alias("startYear"),
        safe_int("endYear").alias("endYear"),
        safe_int("runtimeMinutes").alias("runtimeMinutes"),
        "genres",
    ).distinct()


def _crew_lists(title_crew: DataFrame, title_keys: DataFrame, column: str) -> DataFrame:
    crew = keep_with_parent(title_crew, "tconst", title_keys, "tConst")
    return crew.select(column, F.col("tconst").alias("tConst")).distinct()


def model_writes(title_crew: DataFrame, title_keys: DataFrame) -> DataFrame:
    """Distinct (writers, tConst) of crew rows whose title exists; the list stays unsplit."""
    return _crew_lists(title_crew, title_keys, "writers")


def model_directs(title_crew: DataFrame, title_keys: DataFrame) -> DataFrame:
    """Distinct (directors, tConst) of crew rows whose title exists; the list stays unsplit."""
    return _crew_lists(title_crew, title_keys, "directors")


def model_ratings(title_ratings: DataFrame, title_keys: DataFrame) -> DataFrame:
    """Distinct rating rows of titles present in the raw title table."""
    r = keep_with_parent(title_ratings, "tconst", title_keys, "tConst")
    return r.select(F.col("tconst").alias("tConst"), "averageRating", "numVotes").distinct()


def model_credits(title_principals: DataFrame, people_keys: DataFrame) -> DataFrame:
    """Distinct (tConst, nConst, job, characters) of credits of known people; titles are not checked."""
    c = title_principals.select(
        F.col("tconst").alias("tConst"), F.col("nconst").alias("nConst"), "job", "characters"
    ).distinct()
    return keep_with_parent(c, "nConst", people_keys, "nConst")


def model_persons(people: DataFrame) -> DataFrame:
    """People without the list columns, one row per people row (no further de-duplication)."""
    return people.select("nConst", "primaryName", "birthYear", "deathYear")


def _split_people_list(lists: DataFrame, column: str, alias: str, people_keys: DataFrame) -> DataFrame:
    # Split first, then keep known ids: a list naming several people keeps each known one.
    tokens = explode_list(lists, column, alias, keep=["tConst"], skip_first=NULL_MARKER)
    return keep_with_parent(tokens, alias, people_keys, "nConst").select(alias, "tConst")


def split_directors(directs: DataFrame, people_keys: DataFrame) -> DataFrame:
    """One row per known director token of each director list; ``\\N`` lists give nothing."""
    return _split_people_list(directs, "directors", "director", people_keys)


def split_writers(writes: DataFrame, people_keys: DataFrame) -> DataFrame:
    """One row per known writer token of each writer list; ``\\N`` lists give nothing."""
    return _split_people_list(writes, "writers", "writer", people_keys)


def split_known_for(people: DataFrame) -> DataFrame:
    """One row per known-for token of each people row; ``\\N`` stays a value, titles are not checked."""
    return explode_list(people, "knownForTitles", "tConst", keep=["nConst"])


def split_professions(people: DataFrame) -> DataFrame:
    """One row per profession token; NULL gives nothing and the empty string one empty token."""
    return explode_list(people, "primaryProfession", "primaryProfession", keep=["nConst"])


def first_character(credits: DataFrame) -> DataFrame:
    """Each credit (rows of the distinct modelled credits) with its JSON character list cut to the first name.

    ``\\N`` passes through.
    """
    chars = F.col("characters")
    first = F.when(chars == NULL_MARKER, chars).otherwise(first_json_string(chars))
    # The modelled credits are distinct already, so no second de-duplication (and shuffle) is needed.
    return credits.select("tConst", "nConst", "job", first.alias("characters"))


def model_roles(credit_roles: DataFrame) -> DataFrame:
    """Distinct (nConst, tConst, characters) of the first-character credits."""
    return credit_roles.select("nConst", "tConst", "characters").distinct()


def primary_title_genre(titles: DataFrame) -> DataFrame:
    """Titles with genres cut to the first listed genre; NULL becomes ''."""
    return titles.withColumn("genres", F.coalesce(F.substring_index("genres", ",", 1), F.lit("")))


class TitleCatalog(LayerStack):
    """The title catalogue's layers over one set of raw tables."""

    namespace = TITLE_MODEL
    layers = {
        "people": Layer("people", "model_people"),
        "titles": Layer("titles", "model_titles"),
        "writes": Layer("writes", "model_writes"),
        "directs": Layer("directs", "model_directs"),
        "ratings": Layer("ratings", "model_ratings"),
        "credits": Layer("credits", "model_credits"),
        "persons": Layer("persons", "model_persons"),
        "title_directors": Layer("title_directors", "split_directors", schemas.TITLE_DIRECTORS, "directs"),
        "title_writers": Layer("title_writers", "split_writers", schemas.TITLE_WRITERS, "writes"),
        "known_for": Layer("known_for", "split_known_for", schemas.KNOWN_FOR, "people"),
        "professions": Layer("professions", "split_professions", schemas.PROFESSIONS, "people"),
        "credit_roles": Layer("credit_roles", "first_character", schemas.CREDIT_ROLES, "credits"),
        "roles": Layer("roles", "model_roles"),
        "titles_flat": Layer("titles_flat", "primary_title_genre"),
    }

    # Key sets. The distinct step of modelling keeps every id, so the raw id columns give the same sets
    # as the modelled tables and the semi-joins need not wait for the de-duplication.
    @property
    def title_keys(self) -> DataFrame:
        return key_set(self.raw.title_basics, "tconst", "tConst")

    @property
    def people_keys(self) -> DataFrame:
        return key_set(self.raw.name_basics, "nconst", "nConst")

    def build_people(self):
        return model_people(self.raw.name_basics)

    def build_titles(self):
        return model_titles(self.raw.title_basics)

    def build_writes(self):
        return model_writes(self.raw.title_crew, self.title_keys)

    def build_directs(self):
        return model_directs(self.raw.title_crew, self.title_keys)

    def build_ratings(self):
        return model_ratings(self.raw.title_ratings, self.title_keys)

    def build_credits(self):
        return model_credits(self.raw.title_principals, self.people_keys)

    def build_persons(self):
        return model_persons(self.get("people"))

    def build_title_directors(self):
        return split_directors(self.get("directs"), self.people_keys)

    def build_title_writers(self):
        return split_writers(self.get("writes"), self.people_keys)

    def build_known_for(self):
        return split_known_for(self.get("people"))

    def build_professions(self):
        return split_professions(self.get("people"))

    def build_credit_roles(self):
        return first_character(self.get("credits"))

    def build_roles(self):
        return model_roles(self.get("credit_roles"))

    def build_titles_flat(self):
        return primary_title_genre(self.get("titles"))
