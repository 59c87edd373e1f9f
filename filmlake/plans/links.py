"""People linked through titles: performer-director links, degrees of separation, components, and a
reconciliation of director spellings across the two catalogues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.graph import compact_ids, connected_components, distances_from, per_key
from filmlake.operators.normalize import explode_list
from filmlake.operators.ranking import top_k_per_group
from filmlake.plans.regional_catalog import RegionalCatalog
from filmlake.plans.title_catalog import TitleCatalog
from filmlake.store import stored

PERFORMER_CATEGORIES = ("actor", "actress")


def actor_director_links(cat: TitleCatalog) -> DataFrame:
    """Distinct shared titles of every (performer, director) pair of different known people."""
    performers = (
        cat.raw.title_principals.where(F.col("category").isin(*PERFORMER_CATEGORIES))
        .select(F.col("tconst").alias("tConst"), F.col("nconst").alias("actor"))
        .join(cat.people_keys, F.col("actor") == F.col("nConst"), "left_semi")
        .distinct()
    )
    directors = cat.title_directors.select("tConst", "director").distinct()
    pairs = performers.join(directors, "tConst").where(F.col("actor") != F.col("director"))
    # (tConst, actor) and (tConst, director) are distinct, so each joined row is one shared title.
    return pairs.groupBy("actor", "director").agg(F.count(F.lit(1)).alias("n_titles"))


def person_title_links(cat: TitleCatalog) -> DataFrame:
    """(person, item) links from credits, director rows and writer rows; titles need not be known.

    The credit links are the (person, title) pairs of credits of known people; they are taken from the
    raw credit rows' two id columns directly, which gives the same pairs as the de-duplicated credits
    without carrying their text columns through the shuffle.
    """
    credit_pairs = cat.raw.title_principals.select(F.col("nconst").alias("person"), F.col("tconst").alias("item"))
    parts = [
        credit_pairs.distinct().join(cat.people_keys, F.col("person") == F.col("nConst"), "left_semi"),
        cat.title_directors.select(F.col("director").alias("person"), F.col("tConst").alias("item")),
        cat.title_writers.select(F.col("writer").alias("person"), F.col("tConst").alias("item")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def collaboration_distance(cat: TitleCatalog, source: str) -> DataFrame:
    """Least number of shared-title steps from ``source`` to every reachable person."""
    d = distances_from(person_title_links(cat), source)
    return d.select(F.col("person").alias("nConst"), F.col("hops").cast("int").alias("hops"))


def collaboration_components(cat: TitleCatalog) -> DataFrame:
    """Connected collaboration components: smallest member id and member count per linked person.

    People and titles become numeric nodes first (people >= 0, titles < 0), so every round of the
    component search shuffles 8-byte ids instead of id text.
    """
    links = person_title_links(cat)
    people = compact_ids(links.select("person").distinct(), "person", "p")
    titles = compact_ids(links.select("item").distinct(), "item", "t")
    edges = (
        links.join(per_key(people), "person")
        .join(per_key(titles), "item")
        .select(F.col("p").alias("a"), (-F.col("t") - 1).alias("b"))
    )
    comp = connected_components(edges)
    members = stored(comp.where(F.col("node") >= 0).join(people, F.col("node") == F.col("p")).select(
        F.col("person").alias("nConst"), "component"
    ))
    labels = stored(members.groupBy("component").agg(F.min("nConst").alias("smallest"), F.count(F.lit(1)).alias("size")))
    return members.join(per_key(labels), "component").select(
        "nConst", F.col("smallest").alias("component"), F.col("size").cast("long").alias("size")
    )


def related_titles(cat: TitleCatalog, k: int = 10) -> DataFrame:
    """The ``k`` titles most closely related to each title: those that share the largest part of their people.

    similarity is the number of people known for both titles over those known for either. Pairs come from each person's
    own short list of titles, so the work grows with the people; a title that very many people are known for is counted
    in partial sums before the shuffle.
    """
    known = stored(cat.known_for.join(cat.title_keys, "tConst", "left_semi").select("nConst", "tConst").distinct())
    people = stored(known.groupBy("tConst").agg(F.count(F.lit(1)).alias("n")))
    lists = known.groupBy("nConst").agg(F.collect_list("tConst").alias("b")).where(F.size("b") > 1)
    pairs = lists.select("b", F.explode("b").alias("a")).select("a", F.explode("b").alias("b")).where("a < b")
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    sized = shared.join(people.toDF("a", "n_a"), "a").join(people.toDF("b", "n_b"), "b")
    similarity = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    # Both directions of a pair are ranked, each among the relations of its own title.
    both = F.inline(F.array(*[F.struct(F.col(x).alias("tConst"), F.col(y).alias("related")) for x, y in ("ab", "ba")]))
    rows = sized.select("shared", similarity.alias("similarity"), both)
    ranked = top_k_per_group(rows, ["tConst"], [F.desc("similarity"), F.desc("shared"), F.asc("related")], k)
    return ranked.select("tConst", "related", "rank", "shared", "similarity")


def _words(c: Column) -> Column:
    """Lower-cased words of a name, without marks."""
    return F.filter(F.split(F.lower(c), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _likeness(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length of two names without white space and marks."""
    longer = F.greatest(F.length(a), F.length(b))
    return F.when(longer == 0, F.lit(0.0)).otherwise(1.0 - F.levenshtein(a, b) / longer)


def _same_with_initials(a: Column, b: Column) -> Column:
    """Whether two lists of words end alike and differ only in that one abbreviates the first word."""
    x, y = F.get(a, F.lit(0)), F.get(b, F.lit(0))
    short = (F.length(x) == 1) | (F.length(y) == 1)
    last = F.element_at(F.when(F.size(a) > 1, a), -1) == F.element_at(F.when(F.size(b) > 1, b), -1)
    return F.coalesce(short & last & (F.left(x, F.lit(1)) == F.left(y, F.lit(1))), F.lit(False))


def director_name_reconciliation(cat: TitleCatalog, reg: RegionalCatalog, min_similarity: float = 0.75) -> DataFrame:
    """For each regional director spelling, the catalogue director name it most likely denotes.

    Candidates are only the catalogue directors of the same film, matched on exact title and year, so
    the work grows with the films, not with the product of two name lists. Per (regional, catalogue)
    name pair: n_films = films both are credited on, similarity = 1 - edit distance / longer length over
    the normalised names (lower case, letters and digits only), in the given or in alphabetical word order.
    An initial for the first name counts as a similarity of 0.9. The best candidate per regional spelling is
    exact, then most similar, then has most shared films; ``exact`` tells whether the normalised names agree.
    When no candidate reaches ``min_similarity``, the catalogue name and what describes it are NULL.
    """
    films = reg.raw.regional_films.where(F.col("Director").isNotNull()).select(
        F.col("Title").alias("title"), F.col("Year").cast("long").alias("year"), "Director"
    )
    reg_names = explode_list(films, "Director", "regionalDirector", keep=["title", "year"])
    reg_names = reg_names.select("title", "year", F.btrim("regionalDirector").alias("regionalDirector"))
    reg_names = reg_names.where(F.col("regionalDirector") != "").distinct()
    t = cat.titles_flat.where(F.col("startYear").isNotNull()).select(
        F.col("primaryTitle").alias("title"), F.col("startYear").alias("year"), "tConst"
    )
    cat_names = (
        t.join(reg_names.select("title", "year").distinct(), ["title", "year"], "left_semi")
        .join(cat.title_directors, "tConst")
        .join(cat.people.select(F.col("nConst").alias("director"), F.col("primaryName").alias("catalogDirector")), "director")
        .select("title", "year", "catalogDirector")
        .distinct()
    )
    pairs = reg_names.join(cat_names, ["title", "year"])
    wa, wb = _words(F.col("regionalDirector")), _words(F.col("catalogDirector"))
    ka, kb = F.array_join(wa, ""), F.array_join(wb, "")
    sorted_likeness = _likeness(F.array_join(F.array_sort(wa), ""), F.array_join(F.array_sort(wb), ""))
    likeness = F.greatest(_likeness(ka, kb), sorted_likeness, F.when(_same_with_initials(wa, wb), 0.9).otherwise(0.0))
    scored = (
        pairs.groupBy("regionalDirector", "catalogDirector")
        .agg(F.count(F.lit(1)).alias("n_films"))
        .withColumn("similarity", likeness)
        .withColumn("exact", ka == kb)
    )
    fits = F.col("similarity") >= min_similarity
    best = F.max(F.when(fits, F.struct("exact", "similarity", "n_films", "catalogDirector"))).alias("b")
    top = scored.groupBy("regionalDirector").agg(best, F.count(F.lit(1)).alias("n_candidates"))
    return top.select(
        "regionalDirector",
        F.col("b.catalogDirector").alias("catalogDirector"),
        F.col("b.n_films").cast("long").alias("n_films"),
        F.col("b.similarity").alias("similarity"),
        F.col("n_candidates").cast("long").alias("n_candidates"),
        F.col("b.exact").alias("exact"),
    )
