"""Runnable jobs: each takes a Spark session and the folder of raw tables, and returns a DataFrame.

Jobs that produce a table store it in its namespace (replacing earlier contents) and return the stored
table; report jobs return their lazy result. Parameters have the defaults of the catalogue's reports;
reports that need a name, title or ids pick a representative one from the data when none is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmlake import schemas
from filmlake.operators import merge
from filmlake.plans import checks, cross_catalog, exports, links, params, refresh, reports, title_versions, views
from filmlake.plans.regional_catalog import RegionalCatalog
from filmlake.plans.title_catalog import TitleCatalog
from filmlake.sources import round_trips, staging
from filmlake.sources.raw import RawTables
from filmlake.store import TITLE_MODEL, TableStore, new_run_id
from filmlake.streaming import streams


def _title(spark: SparkSession, src_dir: str) -> TitleCatalog:
    return TitleCatalog(RawTables(spark, src_dir), TableStore(spark))


def _regional(spark: SparkSession, src_dir: str) -> RegionalCatalog:
    return RegionalCatalog(RawTables(spark, src_dir), TableStore(spark))


def _both(spark: SparkSession, src_dir: str) -> tuple[TitleCatalog, RegionalCatalog]:
    raw = RawTables(spark, src_dir)
    store = TableStore(spark)
    return TitleCatalog(raw, store), RegionalCatalog(raw, store)


# ---------------------------------------------------------------- title catalogue layers

def model_people(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store the distinct, typed person rows as table ``people``."""
    return _title(spark, src_dir).publish("people")


def model_titles(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store the distinct, typed title rows as table ``titles``."""
    return _title(spark, src_dir).publish("titles")


def model_writes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store the writer lists of known titles as table ``writes``."""
    return _title(spark, src_dir).publish("writes")


def model_directs(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store the director lists of known titles as table ``directs``."""
    return _title(spark, src_dir).publish("directs")


def model_ratings(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store the distinct ratings of known titles as table ``ratings``."""
    return _title(spark, src_dir).publish("ratings")


def model_credits(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store the distinct credits of known people as table ``credits``."""
    return _title(spark, src_dir).publish("credits")


def model_persons(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store people without list columns as table ``persons``."""
    return _title(spark, src_dir).publish("persons")


def model_roles(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store distinct (person, title, first character) rows as table ``roles``."""
    return _title(spark, src_dir).publish("roles")


def split_directors(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store one row per known director and title as ``title_directors``, with text dumps."""
    return _title(spark, src_dir).publish("title_directors")


def split_writers(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store one row per known writer and title as ``title_writers``, with text dumps."""
    return _title(spark, src_dir).publish("title_writers")


def split_known_for(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store one row per person and known-for token as ``known_for``, with text dumps."""
    return _title(spark, src_dir).publish("known_for")


def split_professions(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store one row per person and profession as ``professions``, with text dumps."""
    return _title(spark, src_dir).publish("professions")


def first_character(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store credits with their first character name as ``credit_roles``, with text dumps."""
    return _title(spark, src_dir).publish("credit_roles")


def primary_title_genre(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store titles flattened to their first genre as ``titles_flat``."""
    return _title(spark, src_dir).publish("titles_flat")


# ---------------------------------------------------------------- regional catalogue layers

def model_regional_titles(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store distinct title, date-part and gross rows as ``regional_titles``."""
    return _regional(spark, src_dir).publish("regional_titles")


def model_regional_directs(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store distinct director-text and title pairs as ``regional_directs``."""
    return _regional(spark, src_dir).publish("regional_directs")


def model_regional_genres(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store distinct title and genre-list pairs as ``regional_genres``."""
    return _regional(spark, src_dir).publish("regional_genres")


def model_regional_cast(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store each film's raw cast text as ``regional_cast``."""
    return _regional(spark, src_dir).publish("regional_cast")


def model_regional_acts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store actresses and actors, labelled with their job, as ``regional_acts``."""
    return _regional(spark, src_dir).publish("regional_acts")


def split_regional_cast(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store one row per cast token as ``regional_title_cast``, with text dumps."""
    return _regional(spark, src_dir).publish("regional_title_cast")


def split_regional_directors(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store one row per regional director name as ``regional_title_directors``, with text dumps."""
    return _regional(spark, src_dir).publish("regional_title_directors")


def primary_regional_genre(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store each regional title's primary genre as ``regional_title_genre``, with text dumps."""
    return _regional(spark, src_dir).publish("regional_title_genre")


def build_release_date(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store assembled release dates as ``regional_releases``, with text dumps."""
    return _regional(spark, src_dir).publish("regional_releases")


# ---------------------------------------------------------------- raw-table reports

def top_rated_by_votes(spark: SparkSession, src_dir: str, rating: float = 9.9, k: int = 10) -> DataFrame:
    """Raw rating rows above the bar (strict), most votes first."""
    return reports.top_rated_by_votes(RawTables(spark, src_dir), rating, k)


def most_credited_people(spark: SparkSession, src_dir: str, k: int = 10) -> DataFrame:
    """People ids with the most raw credit rows, repeats counted."""
    return reports.most_credited_people(RawTables(spark, src_dir), k)


def earliest_born(spark: SparkSession, src_dir: str, k: int = 10) -> DataFrame:
    """Raw person rows by birth year compared as text (code-point order), NULL first."""
    return reports.earliest_born(RawTables(spark, src_dir), k)


def oldest_adult_titles(spark: SparkSession, src_dir: str, k: int = 10) -> DataFrame:
    """Raw adult titles with a positive start year, oldest first."""
    return reports.oldest_adult_titles(RawTables(spark, src_dir), k)


def top_director_lists(spark: SparkSession, src_dir: str, k: int = 10) -> DataFrame:
    """Most frequent raw director-list texts, unsplit, ``\\N`` included."""
    return reports.top_director_lists(RawTables(spark, src_dir), k)


def rating_revisions(spark: SparkSession, src_dir: str) -> DataFrame:
    """Titles whose rating was revised by a later snapshot, with the change."""
    return reports.rating_revisions(RawTables(spark, src_dir))


# ---------------------------------------------------------------- catalogue reports

def best_movies(spark: SparkSession, src_dir: str, votes: int = 100, k: int = 10) -> DataFrame:
    """Best-rated movies with more than ``votes`` votes."""
    return reports.best_movies(_title(spark, src_dir), votes, k)


def worst_series(spark: SparkSession, src_dir: str, votes: int = 100, k: int = 10) -> DataFrame:
    """Worst-rated TV series with more than ``votes`` votes."""
    return reports.worst_series(_title(spark, src_dir), votes, k)


def people_born_in(spark: SparkSession, src_dir: str, year: int = 1998, k: int = 10) -> DataFrame:
    """Up to k people born in ``year``, each repeated once per director-list text equal to their name."""
    return reports.people_born_in(_title(spark, src_dir), year, k)


def oldest_title_cast(spark: SparkSession, src_dir: str, k: int = 10) -> DataFrame:
    """Distinct known people credited on titles with a positive start year, oldest titles first."""
    return reports.oldest_title_cast(_title(spark, src_dir), k)


def acclaimed_movie_actors(spark: SparkSession, src_dir: str, rating: float = 8, votes: int = 100) -> DataFrame:
    """How many of each actor's rated movies are rated above ``rating``, and their mean rating."""
    return reports.acclaimed_movie_actors(_title(spark, src_dir), rating, votes)


def best_of_most_voted(spark: SparkSession, src_dir: str, votes: int = 1_000_000, k: int = 10) -> DataFrame:
    """Best-rated titles with more than ``votes`` votes; a rating without a title keeps a NULL title."""
    return reports.best_of_most_voted(_title(spark, src_dir), votes, k)


def cast_of_title(
    spark: SparkSession, src_dir: str, title: str | None = None, after: int = 2005, k: int = 10
) -> DataFrame:
    """Cast of the titles named ``title``; by default the title text most often used after ``after``."""
    cat = _title(spark, src_dir)
    if title is None:
        title = params.busiest_title(cat, after) or ""
    return reports.cast_of_title(cat, title, after, k)


def genre_ratings(spark: SparkSession, src_dir: str) -> DataFrame:
    """Unweighted mean rating per non-empty primary genre, best first."""
    return reports.genre_ratings(_title(spark, src_dir))


def prolific_directors(spark: SparkSession, src_dir: str, n: int = 2000, k: int = 30) -> DataFrame:
    """Directors with more than ``n`` (director, persons row) pairs, most first."""
    return reports.prolific_directors(_title(spark, src_dir), n, k)


def prolific_directors_by_decade(spark: SparkSession, src_dir: str, k: int = 3) -> DataFrame:
    """The k directors with the most titles in each start decade."""
    return reports.prolific_directors_by_decade(_title(spark, src_dir), k)


def small_cast_hits(
    spark: SparkSession, src_dir: str, votes: int = 100_000, size: int = 30, k: int = 50
) -> DataFrame:
    """People known for popular titles that fewer than ``size`` known-for rows name, best first."""
    return reports.small_cast_hits(_title(spark, src_dir), votes, size, k)


def writer_director_credits(spark: SparkSession, src_dir: str, n: int = 3000) -> DataFrame:
    """People with more than ``n`` writing plus directing credits; both on one title count twice."""
    return reports.writer_director_credits(_title(spark, src_dir), n)


def person_longest_title(spark: SparkSession, src_dir: str, name: str | None = None) -> DataFrame:
    """Longest known-for runtime of the one person named ``name`` (default: a unique, well-known name)."""
    cat = _title(spark, src_dir)
    if name is None:
        name = params.unique_name_with_most_titles(cat) or ""
    return reports.person_longest_title(cat, name)


def person_avg_rating(spark: SparkSession, src_dir: str, name: str | None = None) -> DataFrame:
    """Mean known-for rating of the one person named ``name`` (default: a unique, well-known name)."""
    cat = _title(spark, src_dir)
    if name is None:
        name = params.unique_name_with_most_titles(cat) or ""
    return reports.person_avg_rating(cat, name)


def runtime_by_rating(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per rating rounded up to a whole number: exact mean runtime to 2 places, and pair count."""
    return reports.runtime_by_rating(_title(spark, src_dir))


def person_filmography(spark: SparkSession, src_dir: str, name: str | None = None) -> DataFrame:
    """Known-for titles of everyone named ``name`` (default: the most shared name)."""
    cat = _title(spark, src_dir)
    if name is None:
        name = params.most_shared_name(cat) or ""
    return reports.person_filmography(cat, name)


def person_ids_by_name(spark: SparkSession, src_dir: str, name: str | None = None) -> DataFrame:
    """Ids of everyone named ``name`` (default: the most shared name)."""
    cat = _title(spark, src_dir)
    if name is None:
        name = params.most_shared_name(cat) or ""
    return reports.person_ids_by_name(cat, name)


def titles_for_people(spark: SparkSession, src_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Titles any of ``ids`` is known for (default: the ids of the most shared name)."""
    cat = _title(spark, src_dir)
    if ids is None:
        ids = params.ids_of_name(cat, params.most_shared_name(cat))
    return reports.titles_for_people(cat, ids)


def avg_rating_for_people(spark: SparkSession, src_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Mean rating of titles any of ``ids`` is known for (default: the ids of the most shared name)."""
    cat = _title(spark, src_dir)
    if ids is None:
        ids = params.ids_of_name(cat, params.most_shared_name(cat))
    return reports.avg_rating_for_people(cat, ids)


# ---------------------------------------------------------------- regional and cross-catalogue reports

def dated_grossers(spark: SparkSession, src_dir: str) -> DataFrame:
    """Modelled regional titles with a month value other than ``None`` and a known gross."""
    return cross_catalog.dated_grossers(_regional(spark, src_dir))


def releases_per_month(spark: SparkSession, src_dir: str) -> DataFrame:
    """Modelled regional title rows per calendar month; unknown or unreadable months are left out."""
    return cross_catalog.releases_per_month(_regional(spark, src_dir))


def releases_by_month_and_year(spark: SparkSession, src_dir: str) -> DataFrame:
    """Regional releases and their mean gross in each month of each year."""
    return cross_catalog.releases_by_month_and_year(_regional(spark, src_dir))


def values_not_in_parent(spark: SparkSession, src_dir: str) -> DataFrame:
    """Raw key values without a parent by SQL's NOT IN rules, before modelling drops them."""
    return checks.values_not_in_parent(RawTables(spark, src_dir))


def mean_actor_height(spark: SparkSession, src_dir: str) -> DataFrame:
    """Performers, performers with a height, and mean height per job label."""
    return cross_catalog.mean_actor_height(_regional(spark, src_dir))


def performer_height_by_decade(spark: SparkSession, src_dir: str) -> DataFrame:
    """Regional performers and their mean height per job and decade of their first lead role."""
    return cross_catalog.performer_height_by_decade(_regional(spark, src_dir))


def regional_cast_people(spark: SparkSession, src_dir: str) -> DataFrame:
    """The performers of each regional film, put together from the name fragments in its cast."""
    return cross_catalog.regional_cast_people(_regional(spark, src_dir))


def title_overlap(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every pair of a primary-genre title row and a modelled regional title row with equal title and year."""
    return cross_catalog.title_overlap(*_both(spark, src_dir))


def film_crosswalk(spark: SparkSession, src_dir: str) -> DataFrame:
    """The best matching catalogue titles of every regional film, tolerating case, white space and one year."""
    return cross_catalog.film_crosswalk(*_both(spark, src_dir))


def director_comparison(spark: SparkSession, src_dir: str) -> DataFrame:
    """Regional director names beside catalogue director names for every matched film, all combinations."""
    return cross_catalog.director_comparison(*_both(spark, src_dir))


def genre_comparison(spark: SparkSession, src_dir: str) -> DataFrame:
    """Regional primary genre beside the catalogue primary genre for every matched film combination."""
    return cross_catalog.genre_comparison(*_both(spark, src_dir))


def gross_vs_rating(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distinct (title, gross, rating) of matched films that earned something, lowest rating first."""
    return cross_catalog.gross_vs_rating(*_both(spark, src_dir))


def regional_film_ratings(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distinct (title, year, tConst, rating, votes) of matched films with a catalogue rating."""
    return cross_catalog.regional_film_ratings(*_both(spark, src_dir))


def gross_rating_correlation(spark: SparkSession, src_dir: str) -> DataFrame:
    """Pearson correlation of gross and rating over the rows of gross_vs_rating, with counts and means."""
    return cross_catalog.gross_rating_correlation(*_both(spark, src_dir))


# ---------------------------------------------------------------- checks

def profile_candidate_keys(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every column of the eight raw tables profiled as a candidate key."""
    return checks.profile_candidate_keys(RawTables(spark, src_dir))


def approx_candidate_keys(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every raw column profiled with approximate distinct counts (relative error about ``rsd``)."""
    return checks.approx_candidate_keys(RawTables(spark, src_dir))


def check_first_normal_form(spark: SparkSession, src_dir: str) -> DataFrame:
    """String columns of the raw tables that hold comma-separated lists."""
    return checks.check_first_normal_form(RawTables(spark, src_dir))


def _stored_check(spark: SparkSession, src_dir: str, table: str, build) -> DataFrame:
    """Run a multi-claim check with each layer built once, store the report as ``table``, return it."""
    raw = RawTables(spark, src_dir)
    store = TableStore(spark)
    shared = checks.SHARED_LAYERS
    cat, reg = TitleCatalog(raw, store, shared=shared), RegionalCatalog(raw, store, shared=shared)
    return store.save(TITLE_MODEL, table, build(checks.Catalogs(cat, reg)))


def check_primary_key(spark: SparkSession, src_dir: str) -> DataFrame:
    """Test every claimed single-column key; stores the report as ``primary_key_report``."""
    return _stored_check(spark, src_dir, "primary_key_report", checks.check_primary_key)


def check_composite_key(spark: SparkSession, src_dir: str) -> DataFrame:
    """Test every claimed multi-column key; stores the report as ``composite_key_report``."""
    return _stored_check(spark, src_dir, "composite_key_report", checks.check_composite_key)


def check_foreign_key(spark: SparkSession, src_dir: str) -> DataFrame:
    """List the orphans of every claimed foreign key; stores them as ``foreign_key_orphans``."""
    return _stored_check(spark, src_dir, "foreign_key_orphans", checks.check_foreign_key)


def check_dependency(spark: SparkSession, src_dir: str) -> DataFrame:
    """List violations of the claimed functional dependencies; stores them as ``dependency_violations``."""
    return _stored_check(spark, src_dir, "dependency_violations", checks.check_dependency)


def catalog_integrity_report(spark: SparkSession, src_dir: str) -> DataFrame:
    """Run every key and orphan check of both catalogues and store the summary as ``integrity_report``."""
    return _stored_check(spark, src_dir, "integrity_report", checks.catalog_integrity_report)


# ---------------------------------------------------------------- reporting views

def _publish_view_bases(spark: SparkSession, src_dir: str, only: str | None = None) -> None:
    """Store the base tables of every view, or of the one view ``only``, unless they were built from the same files."""
    cat, reg = _both(spark, src_dir)
    title_keys, regional_keys = (views.TITLE_BASES, views.REGIONAL_BASES) if only is None else views.VIEW_BASES[only]
    store = cat.store
    source = store.fingerprint([f"{src_dir.rstrip('/')}/{name}{end}" for name in schemas.RAW_TABLES for end in (".parquet", "")])
    for stack, keys in ((cat, title_keys), (reg, regional_keys)):
        for key in keys:
            table = type(stack).layers[key].table
            if not store.built_from(stack.namespace, table, source):
                stack.publish(key)
                store.mark_source(stack.namespace, table, source)


def create_reporting_views(spark: SparkSession, src_dir: str) -> DataFrame:
    """Build the base tables the views read, then create or replace the six reporting views."""
    _publish_view_bases(spark, src_dir)
    return views.create_reporting_views(spark)


def _view(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    _publish_view_bases(spark, src_dir, only=name)
    return views.create_view(spark, name)


def v_rated_genres(spark: SparkSession, src_dir: str) -> DataFrame:
    """Reporting view: the twenty best-rated primary genres."""
    return _view(spark, src_dir, "v_rated_genres")


def v_most_directings(spark: SparkSession, src_dir: str) -> DataFrame:
    """Reporting view: the most prolific directors by name."""
    return _view(spark, src_dir, "v_most_directings")


def v_avg_runtime_by_rating(spark: SparkSession, src_dir: str) -> DataFrame:
    """Reporting view: mean runtime and title count per whole-number rating bin."""
    return _view(spark, src_dir, "v_avg_runtime_by_rating")


def v_shared_movies_by_year(spark: SparkSession, src_dir: str) -> DataFrame:
    """Reporting view: matched-film director pairings per release year."""
    return _view(spark, src_dir, "v_shared_movies_by_year")


def v_shared_movies_genres(spark: SparkSession, src_dir: str) -> DataFrame:
    """Reporting view: both catalogues' primary genre for matched films."""
    return _view(spark, src_dir, "v_shared_movies_genres")


def v_crores_vs_rating(spark: SparkSession, src_dir: str) -> DataFrame:
    """Reporting view: gross against catalogue rating for matched films."""
    return _view(spark, src_dir, "v_crores_vs_rating")


# ---------------------------------------------------------------- loads, files and refreshes

def load_title_catalog(spark: SparkSession, src_dir: str) -> DataFrame:
    """Copy the five raw title tables into ``title_staging`` under declared schemas."""
    return staging.load_title_catalog(spark, src_dir)


def load_regional_catalog(spark: SparkSession, src_dir: str) -> DataFrame:
    """Copy the three raw regional tables into the regional namespace under declared schemas."""
    return staging.load_regional_catalog(spark, src_dir)


def csv_round_trip(spark: SparkSession, src_dir: str) -> DataFrame:
    """Write every raw table as CSV, read it back, and count lost or altered rows."""
    return round_trips.csv_round_trip(spark, src_dir)


def tsv_to_csv(spark: SparkSession, src_dir: str) -> DataFrame:
    """Convert dump-format TSV of the title tables to CSV and check the read-back."""
    return round_trips.tsv_to_csv(spark, src_dir)


def refresh_title_catalog(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rebuild and store the whole title catalogue with its integrity report."""
    return refresh.refresh_title_catalog(spark, src_dir)


def create_model_tables(spark: SparkSession, src_dir: str, namespace: str | None = None) -> DataFrame:
    """First build of the modelled tables of both catalogues, which fails if one of them exists."""
    return refresh.create_model_tables(spark, src_dir, namespace)


def title_master(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store one settled row per title as ``title_master``, and the values in dispute as ``title_disputes`` for review."""
    cat = _title(spark, src_dir)
    master = cat.store.save(TITLE_MODEL, "title_master", title_versions.title_master(cat.titles))
    cat.store.save(TITLE_MODEL, "title_disputes", title_versions.disputed_values(cat.titles, master))
    return master


def title_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store one document per title as ``title_documents`` and write them as text files, one JSON object per line."""
    store = TableStore(spark)
    documents = store.save(TITLE_MODEL, "title_documents", exports.title_documents(_title(spark, src_dir)))
    store.dump(new_run_id(), "title_documents", "output", documents)
    return documents


def refresh_regional_catalog(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rebuild and store the whole regional catalogue."""
    return refresh.refresh_regional_catalog(spark, src_dir)


# ---------------------------------------------------------------- merges and streams

def upsert_ratings(spark: SparkSession, src_dir: str) -> DataFrame:
    """Merge all rating rows into ``title_model.ratings_current``, one newest row per title.

    The target's files belong to the source folder, so rerunning with the same rows changes nothing
    and merges from another source never mix in.
    """
    store = TableStore(spark)
    rows = RawTables(spark, src_dir).title_ratings
    location = store.source_home("_merges", "ratings_current", src_dir.rstrip("/"))
    return merge.merge_latest(
        store, TITLE_MODEL, "ratings_current", rows, "tconst", ["numVotes", "averageRating"],
        ["tconst", "averageRating", "numVotes"], path=location,
    )


def stream_ratings_upsert(spark: SparkSession, src_dir: str) -> DataFrame:
    """Keep ``title_model.ratings_stream`` current from rating rows read as a file stream."""
    return streams.stream_ratings_upsert(spark, src_dir)


def stream_credits_ingest(spark: SparkSession, src_dir: str) -> DataFrame:
    """Ingest credits of known people from a file stream into ``title_model.credits_stream``, once each."""
    return streams.stream_credits_ingest(spark, src_dir)


# ---------------------------------------------------------------- links between people

def actor_director_links(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distinct shared titles of every (performer, director) pair of different known people."""
    return links.actor_director_links(_title(spark, src_dir))


def related_titles(spark: SparkSession, src_dir: str, k: int = 10) -> DataFrame:
    """For each title the ``k`` others that share the largest part of the people known for them."""
    return links.related_titles(_title(spark, src_dir), k)


def collaboration_distance(spark: SparkSession, src_dir: str, source: str | None = None) -> DataFrame:
    """Degrees of separation from ``source`` (default: the person linked to the most titles)."""
    cat = _title(spark, src_dir)
    if source is None:
        source = params.most_linked_person(links.person_title_links(cat)) or ""
    return links.collaboration_distance(cat, source)


def collaboration_components(spark: SparkSession, src_dir: str) -> DataFrame:
    """Connected collaboration components: smallest member id and member count per linked person."""
    return links.collaboration_components(_title(spark, src_dir))


def director_name_reconciliation(spark: SparkSession, src_dir: str) -> DataFrame:
    """For each regional director spelling, the catalogue director name it most likely denotes."""
    return links.director_name_reconciliation(*_both(spark, src_dir))
