"""Ranking, aggregate and lookup reports over the raw and modelled title catalogue.

Top-k reports order by their measure and then by every other output column, so that ties at the cut are
resolved the same way on every run; Spark plans ``orderBy().limit()`` as a per-partition top-k followed by
a merge of k rows per partition, never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.merge import latest_per_key
from filmlake.operators.ranking import top_k_per_group
from filmlake.plans.title_catalog import NULL_MARKER, TitleCatalog
from filmlake.sources.raw import RawTables


class AmbiguousName(ValueError):
    """More than one person carries the name a single-person report was asked for."""


def _asc(c: str):
    return F.col(c).asc_nulls_first()


def _desc(c: str):
    return F.col(c).desc_nulls_last()


def top_k(df: DataFrame, by: str, k: int, descending: bool = False) -> DataFrame:
    """The first k rows of ``df`` by column ``by``, ties broken by all other columns ascending."""
    first = _desc(by) if descending else _asc(by)
    rest = [_asc(c) for c in df.columns if c != by]
    return df.orderBy(first, *rest).limit(k)


# ---------------------------------------------------------------- raw-table reports

def top_rated_by_votes(raw: RawTables, rating: float = 9.9, k: int = 10) -> DataFrame:
    """Raw rating rows above the bar (strict), most votes first."""
    r = raw.title_ratings.where(F.col("averageRating") > F.lit(rating))
    return r.orderBy(_desc("numVotes"), _desc("averageRating"), _asc("tconst")).limit(k)


def most_credited_people(raw: RawTables, k: int = 10) -> DataFrame:
    """People ids with the most raw credit rows, repeats counted."""
    counts = raw.title_principals.groupBy("nconst").agg(F.count(F.lit(1)).alias("num"))
    return counts.orderBy(_desc("num"), _asc("nconst")).limit(k)


def earliest_born(raw: RawTables, k: int = 10) -> DataFrame:
    """Raw person rows by birth year compared as text (code-point order), NULL first."""
    nb = raw.name_basics
    order = [_asc("birthYear")] + [_asc(c) for c in nb.columns if c != "birthYear"]
    return nb.orderBy(*order).limit(k)


def oldest_adult_titles(raw: RawTables, k: int = 10) -> DataFrame:
    """Raw adult titles with a positive start year, oldest first."""
    tb = raw.title_basics.where((F.col("isAdult") == 1) & (F.col("startYear") > 0))
    order = [_asc("startYear")] + [_asc(c) for c in tb.columns if c != "startYear"]
    return tb.orderBy(*order).limit(k)


def top_director_lists(raw: RawTables, k: int = 10) -> DataFrame:
    """Most frequent raw director-list texts, unsplit, ``\\N`` included."""
    counts = raw.title_crew.groupBy("directors").agg(F.count(F.lit(1)).alias("num"))
    return counts.orderBy(_desc("num"), _asc("directors")).limit(k)


def rating_revisions(raw: RawTables) -> DataFrame:
    """Titles rated in more than one snapshot: earliest and latest rating, by vote count, and the change.

    The earliest snapshot is the row with the fewest votes, the latest the row with the most (ties by
    rating); one aggregate per title, combined map-side.
    """
    r = raw.title_ratings.where(F.col("tconst").isNotNull())
    g = r.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min(F.struct("numVotes", "averageRating")).alias("first"),
        F.max(F.struct("numVotes", "averageRating")).alias("last"),
    )
    return g.where(F.col("n_snapshots") > 1).select(
        "tconst",
        F.col("n_snapshots").cast("long").alias("n_snapshots"),
        F.col("first.averageRating").alias("first_rating"),
        F.col("last.averageRating").alias("latest_rating"),
        F.round(F.col("last.averageRating") - F.col("first.averageRating"), 1).alias("rating_change"),
        (F.col("last.numVotes") - F.col("first.numVotes")).alias("votes_gained"),
    )


# ---------------------------------------------------------------- modelled-catalogue reports

def _rated_titles(cat: TitleCatalog, title_type: str, votes: int) -> DataFrame:
    t = cat.titles.where(F.col("titleType") == title_type).select("tConst", "primaryTitle")
    r = cat.ratings.where(F.col("numVotes") > F.lit(votes)).select("tConst", "averageRating")
    return t.join(r, "tConst").select("primaryTitle", "averageRating")


def best_movies(cat: TitleCatalog, votes: int = 100, k: int = 10) -> DataFrame:
    """Best-rated movies with more than ``votes`` votes."""
    return _rated_titles(cat, "movie", votes).orderBy(_desc("averageRating"), _asc("primaryTitle")).limit(k)


def worst_series(cat: TitleCatalog, votes: int = 100, k: int = 10) -> DataFrame:
    """Worst-rated TV series with more than ``votes`` votes."""
    return _rated_titles(cat, "tvSeries", votes).orderBy(_asc("averageRating"), _asc("primaryTitle")).limit(k)


def people_born_in(cat: TitleCatalog, year: int = 1998, k: int = 10, directors_only: bool = False) -> DataFrame:
    """Up to k people born in ``year``, each repeated once per director-list text equal to their name.

    Matching a name against list text finds nothing in practice, so every person born that year is a
    candidate; ``directors_only=True`` instead keeps people whose id appears among the directors.
    """
    born = cat.people.where(F.col("birthYear") == F.lit(year))
    if directors_only:
        ids = cat.title_directors.select(F.col("director").alias("nConst"))
        return born.join(ids, "nConst", "left_semi").select("primaryName", "primaryProfession").limit(k)
    born = born.select("primaryName", "primaryProfession")
    # Only director lists equal to a candidate's name can match; cut the list table down to those first.
    names = born.select(F.col("primaryName").alias("directors"))
    lists = cat.directs.select("directors").join(names, "directors", "left_semi")
    joined = born.join(lists, born["primaryName"] == lists["directors"], "left")
    return joined.select("primaryName", "primaryProfession").limit(k)


def oldest_title_cast(cat: TitleCatalog, k: int = 10) -> DataFrame:
    """Distinct known people credited on titles with a positive start year, oldest titles first.

    Every (title, start year) pair with at least one known credit yields at least one distinct row, so
    the k-th smallest start year among such pairs bounds the answer. That bound (one value) is found
    with semi-joins first; only titles up to it are then joined with the credits and people, instead of
    de-duplicating the join of every title.
    """
    t = cat.titles.where(F.col("startYear") > 0).select(F.col("tConst").alias("tconst"), "startYear").distinct()
    p = cat.raw.title_principals.select("tconst", "nconst")
    keys = cat.people_keys.select(F.col("nConst").alias("person"))
    known = p.join(keys, p["nconst"] == keys["person"], "left_semi")
    credited = t.join(known.select("tconst"), "tconst", "left_semi")
    bound = credited.orderBy("startYear").limit(k).agg(F.max("startYear").alias("b")).first()["b"]
    keep = F.col("startYear") <= F.lit(bound) if bound is not None else F.lit(False)
    ppl = cat.people.select(F.col("nConst").alias("nconst"), "primaryName")
    rows = t.where(keep).join(p, "tconst").join(ppl, "nconst").select("startYear", "tconst", "nconst", "primaryName")
    return top_k(rows.distinct(), "startYear", k)


def acclaimed_movie_actors(cat: TitleCatalog, rating: float = 8, votes: int = 100) -> DataFrame:
    """How many of each actor's rated movies are rated above ``rating``, and the mean rating of them all.

    A movie counts with its latest rating, if more than ``votes`` people gave it, and once per actor. Credits are cut
    down to these movies before they are made distinct, so a daily show with very many credits never shuffles.
    """
    latest = latest_per_key(cat.raw.title_ratings, "tconst", ["numVotes", "averageRating"]).where(F.col("numVotes") > votes)
    movies = latest.withColumnRenamed("tconst", "tConst").join(cat.titles.where("titleType = 'movie'"), "tConst", "left_semi")
    credits = cat.raw.title_principals.where(F.col("category").isin("actor", "actress")).select(
        F.col("tconst").alias("tConst"), F.col("nconst").alias("nConst")
    )
    seen = credits.join(movies, "tConst").select("nConst", "tConst", "averageRating").distinct()
    counts = seen.groupBy("nConst").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count_if(F.col("averageRating") > rating).alias("n_acclaimed"),
        F.avg("averageRating").alias("mean_rating"),
    )
    share = (F.col("n_acclaimed") / F.col("n_movies")).alias("acclaimed_share")
    known = counts.join(cat.people_keys, "nConst", "left_semi")
    return known.select("nConst", "n_movies", "n_acclaimed", share, "mean_rating")


def best_of_most_voted(cat: TitleCatalog, votes: int = 1_000_000, k: int = 10) -> DataFrame:
    """Best-rated titles with more than ``votes`` votes; a rating without a title keeps a NULL title."""
    # Written as the full outer join it is; the vote filter lets Catalyst narrow it to a left join.
    joined = cat.ratings.join(cat.titles.select("tConst", "primaryTitle"), "tConst", "full")
    rows = joined.where(F.col("numVotes") > F.lit(votes)).select("primaryTitle", "averageRating", "numVotes")
    return top_k(rows.distinct(), "averageRating", k, descending=True)


def cast_of_title(cat: TitleCatalog, title: str, after: int = 2005, k: int = 10) -> DataFrame:
    """Distinct cast of titles named exactly ``title`` that started after ``after``, shortest first.

    A title without credits, or whose credits name no known person, keeps one row with NULL person.
    The few matching titles first cut the credit and person tables down with semi-joins (which Spark
    can broadcast), so the outer joins that keep cast-less titles never shuffle the whole tables.
    """
    t = cat.titles.where((F.col("primaryTitle") == F.lit(title)) & (F.col("startYear") > F.lit(after)))
    t = t.select(F.col("tConst").alias("tconst"), "primaryTitle", "startYear", "runtimeMinutes")
    p = cat.raw.title_principals.select("tconst", "nconst").join(t.select("tconst"), "tconst", "left_semi")
    ppl = cat.people.select(F.col("nConst").alias("nconst"), "primaryName", "knownForTitles")
    ppl = ppl.join(p.select("nconst"), "nconst", "left_semi")
    rows = t.join(p, "tconst", "left").join(ppl, "nconst", "left")
    rows = rows.select("primaryTitle", "primaryName", "knownForTitles", "startYear", "runtimeMinutes")
    return top_k(rows.distinct(), "runtimeMinutes", k)


def genre_ratings(cat: TitleCatalog) -> DataFrame:
    """Unweighted mean rating per non-empty primary genre, best first."""
    t = cat.titles_flat.where(F.col("genres") != "").select("tConst", "genres")
    pairs = t.join(cat.ratings.select("tConst", "averageRating"), "tConst")
    g = pairs.groupBy("genres").agg(F.avg("averageRating").alias("averageGenreRating"))
    return g.orderBy(_desc("averageGenreRating"), _asc("genres"))


def _credit_counts(ids: DataFrame, column: str) -> DataFrame:
    """Credits per person id, counted before joining names so a hot id is combined map-side."""
    return ids.groupBy(F.col(column).alias("nConst")).agg(F.count(F.lit(1)).alias("n"))


def _named_counts(counts: DataFrame, cat: TitleCatalog) -> DataFrame:
    """Attach names: each persons row of an id contributes that id's count to its (id, name) group."""
    persons = cat.persons.select("nConst", "primaryName")
    return counts.join(persons, "nConst").groupBy("nConst", "primaryName").agg(F.sum("n").cast("long").alias("n"))


def prolific_directors(cat: TitleCatalog, n: int = 2000, k: int = 30) -> DataFrame:
    """Directors with more than ``n`` (director, persons row) pairs, most first."""
    counts = _named_counts(_credit_counts(cat.title_directors, "director"), cat)
    out = counts.where(F.col("n") > F.lit(n)).select(
        F.col("nConst").alias("director"), "primaryName", F.col("n").alias("numberOfFilms")
    )
    return out.orderBy(_desc("numberOfFilms"), _asc("director"), _asc("primaryName")).limit(k)


def prolific_directors_by_decade(cat: TitleCatalog, k: int = 3) -> DataFrame:
    """The k directors with the most distinct titles in each start decade, most first.

    A director's titles are counted per decade first (combined map-side), then ranked per decade.
    """
    years = cat.titles.where(F.col("startYear").isNotNull()).select(
        "tConst", (F.floor(F.col("startYear") / 10) * 10).cast("long").alias("decade")
    )
    pairs = cat.title_directors.join(years, "tConst").select("decade", "director", "tConst").distinct()
    counts = pairs.groupBy("decade", "director").agg(F.count(F.lit(1)).alias("n_titles"))
    ranked = top_k_per_group(counts, ["decade"], [F.col("n_titles").desc(), F.col("director").asc()], k)
    return ranked.select("decade", F.col("rank").cast("int").alias("rank"), "director", "n_titles").orderBy(
        "decade", "rank"
    )


def writer_director_credits(cat: TitleCatalog, n: int = 3000) -> DataFrame:
    """People with more than ``n`` writing plus directing credits; both on one title count twice."""
    ids = cat.title_writers.select(F.col("writer").alias("id")).unionAll(
        cat.title_directors.select(F.col("director").alias("id"))
    )
    counts = _named_counts(_credit_counts(ids, "id"), cat)
    out = counts.where(F.col("n") > F.lit(n)).select("nConst", "primaryName", F.col("n").alias("numberOfMovies"))
    return out.orderBy(_desc("numberOfMovies"), _asc("nConst"), _asc("primaryName"))


def small_cast_hits(cat: TitleCatalog, votes: int = 100_000, size: int = 30, k: int = 50) -> DataFrame:
    """People known for popular titles that fewer than ``size`` known-for rows name, best first."""
    # Few titles are popular, so they come first: only the known-for rows that name them are counted.
    popular = cat.ratings.where(F.col("numVotes") > F.lit(votes)).join(cat.titles_flat.select("tConst", "primaryTitle"), "tConst")
    known = cat.known_for.join(popular.select("tConst"), "tConst", "left_semi")
    crowded = known.groupBy("tConst").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= F.lit(size))
    rows = (
        popular.join(known, "tConst")
        .join(crowded, "tConst", "left_anti")
        .join(cat.persons.select("nConst", "primaryName"), "nConst")
        .select("primaryTitle", "averageRating", "numVotes", "nConst", "primaryName")
        .distinct()
    )
    return top_k(rows, "averageRating", k, descending=True)


def known_titles_of(cat: TitleCatalog, ids: Sequence[str] | DataFrame | None) -> DataFrame:
    """tConst values that any of ``ids`` is known for (duplicates allowed).

    ``ids`` is a list of nConst values or a DataFrame with an ``nConst`` column; a DataFrame stays on
    the executors and becomes a semi-join.
    """
    kf = cat.known_for
    if isinstance(ids, DataFrame):
        return kf.join(ids.select("nConst"), "nConst", "left_semi").select("tConst")
    cond = F.col("nConst").isin(list(ids)) if ids else F.lit(False)
    return kf.where(cond).select("tConst")


def resolve_person(cat: TitleCatalog, name: str) -> str | None:
    """The nConst of the single people row named ``name``, None if absent; fails for namesakes.

    At most two ids reach the Spark driver, whatever the size of the table.
    """
    rows = cat.people.where(F.col("primaryName") == F.lit(name)).select("nConst").limit(2).collect()
    if len(rows) > 1:
        raise AmbiguousName(f"more than one person is named {name!r}")
    return rows[0]["nConst"] if rows else None


def person_longest_title(cat: TitleCatalog, name: str) -> DataFrame:
    """Longest runtime among the known-for titles of the one person named ``name``."""
    p = resolve_person(cat, name)
    titles = cat.titles.join(known_titles_of(cat, [p] if p else None), "tConst", "left_semi")
    return titles.agg(F.max("runtimeMinutes").cast("long").alias("minutes"))


def person_avg_rating(cat: TitleCatalog, name: str) -> DataFrame:
    """Mean rating of the known-for titles of the one person named ``name``."""
    p = resolve_person(cat, name)
    rated = cat.ratings.join(known_titles_of(cat, [p] if p else None), "tConst", "left_semi")
    return rated.agg(F.avg("averageRating").alias("averageRating"))


def runtime_by_rating(cat: TitleCatalog) -> DataFrame:
    """Per rating rounded up to a whole number: exact mean runtime to 2 places, and pair count."""
    t = cat.titles_flat.where(F.col("runtimeMinutes").isNotNull()).select("tConst", "runtimeMinutes")
    pairs = t.join(cat.ratings.select("tConst", "averageRating"), "tConst")
    g = pairs.groupBy(F.ceil("averageRating").cast("double").alias("rating")).agg(
        F.sum("runtimeMinutes").alias("s"), F.count(F.lit(1)).alias("numTitles")
    )
    # Exact half-away-from-zero rounding of s / numTitles to two places, in integer arithmetic.
    hundredths = F.expr("(abs(s) * 200 + numTitles) div (2 * numTitles)") * F.signum("s")
    return g.select(
        "rating", (hundredths / F.lit(100.0)).alias("averageRuntime"), "numTitles"
    ).orderBy(_desc("rating"))


def person_filmography(cat: TitleCatalog, name: str) -> DataFrame:
    """Known-for titles of everyone named ``name``, by start year; namesakes and repeats kept."""
    who = cat.persons.where(F.col("primaryName") == F.lit(name)).select("nConst", "primaryName")
    rows = who.join(cat.known_for, "nConst").join(
        cat.titles_flat.select("tConst", "primaryTitle", "startYear"), "tConst"
    )
    return rows.select("primaryName", "primaryTitle", "startYear").orderBy(
        _asc("startYear"), _asc("primaryTitle")
    )


def person_ids_by_name(cat: TitleCatalog, name: str) -> DataFrame:
    """Every nConst of a people row named ``name``; an id with two versions appears twice."""
    return cat.people.where(F.col("primaryName") == F.lit(name)).select("nConst")


def titles_for_people(cat: TitleCatalog, ids: Sequence[str] | DataFrame) -> DataFrame:
    """Title rows any of ``ids`` is known for, once per title row, by start year."""
    rows = cat.titles_flat.join(known_titles_of(cat, ids), "tConst", "left_semi")
    return rows.select("primaryTitle", "genres", "startYear").orderBy(_asc("startYear"), _asc("primaryTitle"))


def avg_rating_for_people(cat: TitleCatalog, ids: Sequence[str] | DataFrame) -> DataFrame:
    """Mean rating over ratings rows of titles any of ``ids`` is known for; each row counts once."""
    rated = cat.ratings.join(known_titles_of(cat, ids), "tConst", "left_semi")
    return rated.agg(F.avg("averageRating").alias("averageRating"))
