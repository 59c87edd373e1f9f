"""Declared schemas of the raw catalogue tables and of the normalised sinks."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
MONEY = T.DecimalType(38, 9)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw title catalogue: every column is text except the flag, start year, ordering, votes and rating.
NAME_BASICS = _struct(
    ("nconst", S), ("primaryName", S), ("birthYear", S), ("deathYear", S),
    ("primaryProfession", S), ("knownForTitles", S),
)
TITLE_BASICS = _struct(
    ("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S), ("isAdult", L),
    ("startYear", L), ("endYear", S), ("runtimeMinutes", S), ("genres", S),
)
TITLE_CREW = _struct(("tconst", S), ("directors", S), ("writers", S))
TITLE_PRINCIPALS = _struct(
    ("tconst", S), ("ordering", L), ("nconst", S), ("category", S), ("job", S), ("characters", S),
)
TITLE_RATINGS = _struct(("tconst", S), ("averageRating", D), ("numVotes", L))

# Raw regional catalogue, with header names made identifier-safe.
REGIONAL_FILMS = _struct(
    ("Year", L), ("Title", S), ("Director", S), ("Cast", S), ("Genre", S), ("Release_Month", S),
    ("Release_Date", D), ("Highest_Grosser_By_Year_in_crores_", D),
)
REGIONAL_ACTORS = _struct(("Name", S), ("Height_in_cm_", L))
REGIONAL_ACTRESSES = _struct(("Name", S), ("Height_in_cm_", L), ("Debut_aslead_role", S))

TITLE_TABLES = {
    "name_basics": NAME_BASICS,
    "title_basics": TITLE_BASICS,
    "title_crew": TITLE_CREW,
    "title_principals": TITLE_PRINCIPALS,
    "title_ratings": TITLE_RATINGS,
}
REGIONAL_TABLES = {
    "regional_films": REGIONAL_FILMS,
    "regional_actors": REGIONAL_ACTORS,
    "regional_actresses": REGIONAL_ACTRESSES,
}
RAW_TABLES = {**TITLE_TABLES, **REGIONAL_TABLES}
# Tables that single reports read beside the two catalogues.
SIDE_TABLES = {"regional_actor_debuts": _struct(("Name", S), ("Debut_aslead_role", S))}

# Declared schemas of the normalised sinks (replace-on-write tables).
TITLE_DIRECTORS = _struct(("director", S), ("tConst", S))
TITLE_WRITERS = _struct(("writer", S), ("tConst", S))
KNOWN_FOR = _struct(("nConst", S), ("tConst", S))
PROFESSIONS = _struct(("nConst", S), ("primaryProfession", S))
CREDIT_ROLES = _struct(("tConst", S), ("nConst", S), ("job", S), ("characters", S))
REGIONAL_TITLE_CAST = _struct(("title", S), ("name", S))
REGIONAL_TITLE_DIRECTORS = _struct(("title", S), ("director", S))
REGIONAL_TITLE_GENRE = _struct(("title", S), ("genre", S))
REGIONAL_RELEASES = _struct(("title", S), ("releaseDate", T.DateType()), ("croresGrossed", MONEY))


def ident(header: str) -> str:
    """Column name from a CSV header: every character other than a letter, digit or _ becomes _."""
    return "".join(ch if (ch.isalnum() and ch.isascii()) or ch == "_" else "_" for ch in header)
