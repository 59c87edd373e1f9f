"""Key, orphan, normal-form and dependency checks of both catalogues.

The claims are data: each names a layer by the job that produces it. Every check is reported, passing or
failing, so one broken claim never hides the others.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.normalize import values_not_in
from filmlake.operators.quality import (
    approx_profile,
    column_values,
    composite_key_check,
    dependency_violations,
    key_check,
    list_columns,
    orphan_row_count,
    orphan_values,
    profile_columns,
    union_all,
)
from filmlake.plans.regional_catalog import RegionalCatalog
from filmlake.plans.title_catalog import TitleCatalog
from filmlake.schemas import RAW_TABLES

# Claimed single-column primary keys: (producing job, layer, column).
PRIMARY_KEYS = [
    ("model_people", "people", "nConst"),
    ("model_titles", "titles", "tConst"),
    ("model_writes", "writes", "tConst"),
    ("model_directs", "directs", "tConst"),
    ("model_ratings", "ratings", "tConst"),
    ("model_credits", "credits", "tConst"),
    ("model_regional_titles", "regional_titles", "title"),
    ("model_regional_acts", "regional_acts", "actor"),
    ("build_release_date", "regional_releases", "title"),
    ("primary_regional_genre", "regional_title_genre", "title"),
]

# Claimed multi-column keys: (producing job, layer, columns).
COMPOSITE_KEYS = [
    ("split_directors", "title_directors", ("director", "tConst")),
    ("split_writers", "title_writers", ("writer", "tConst")),
    ("split_known_for", "known_for", ("nConst", "tConst")),
    ("split_professions", "professions", ("nConst", "primaryProfession")),
    ("first_character", "credit_roles", ("nConst", "tConst", "characters")),
    ("model_roles", "roles", ("nConst", "tConst", "characters")),
    ("model_regional_directs", "regional_directs", ("director", "title")),
    ("model_regional_genres", "regional_genres", ("title", "genre")),
    ("model_regional_cast", "regional_cast", ("title", "names")),
    ("split_regional_directors", "regional_title_directors", ("title", "director")),
    ("split_regional_cast", "regional_title_cast", ("title", "name")),
]

# Claimed foreign keys: (child job, child layer, child column, parent job, parent layer, parent column).
FOREIGN_KEYS = [
    ("model_writes", "writes", "tConst", "model_titles", "titles", "tConst"),
    ("model_directs", "directs", "tConst", "model_titles", "titles", "tConst"),
    ("model_ratings", "ratings", "tConst", "model_titles", "titles", "tConst"),
    ("split_directors", "title_directors", "tConst", "model_titles", "titles", "tConst"),
    ("split_writers", "title_writers", "tConst", "model_titles", "titles", "tConst"),
    ("model_credits", "credits", "nConst", "model_people", "people", "nConst"),
    ("split_directors", "title_directors", "director", "model_people", "people", "nConst"),
    ("split_writers", "title_writers", "writer", "model_people", "people", "nConst"),
    ("split_known_for", "known_for", "nConst", "model_people", "people", "nConst"),
    ("split_professions", "professions", "nConst", "model_people", "people", "nConst"),
    ("model_roles", "roles", "nConst", "model_people", "people", "nConst"),
    ("model_regional_directs", "regional_directs", "title", "model_regional_titles", "regional_titles", "title"),
    ("model_regional_genres", "regional_genres", "title", "model_regional_titles", "regional_titles", "title"),
    ("model_regional_cast", "regional_cast", "title", "model_regional_titles", "regional_titles", "title"),
    ("primary_regional_genre", "regional_title_genre", "title", "build_release_date", "regional_releases", "title"),
    ("split_regional_directors", "regional_title_directors", "title", "build_release_date", "regional_releases", "title"),
    ("split_regional_cast", "regional_title_cast", "title", "build_release_date", "regional_releases", "title"),
]

# Claimed functional dependencies: (job, layer, determinant, dependents).
DEPENDENCIES = [
    ("model_titles", "titles", "tConst", ("titleType", "primaryTitle", "startYear", "endYear", "runtimeMinutes", "genres")),
    ("model_people", "people", "nConst", ("primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles")),
    ("model_titles", "titles", "primaryTitle", ("tConst",)),
    ("model_people", "people", "primaryName", ("nConst",)),
]


def _reads() -> Counter:
    uses: Counter = Counter()
    uses.update(layer for _, layer, _ in PRIMARY_KEYS)
    uses.update(layer for _, layer, _ in COMPOSITE_KEYS)
    uses.update(layer for _, layer, _, _ in DEPENDENCIES)
    for _, cl, _, _, pl, _ in FOREIGN_KEYS:
        uses.update([cl, pl])
    return uses


# Layers that several claims read; a job running many claims builds each of them once.
SHARED_LAYERS = frozenset(layer for layer, n in _reads().items() if n > 1)


class Catalogs:
    """Both catalogues' layers, looked up by layer name."""

    def __init__(self, cat: TitleCatalog, reg: RegionalCatalog):
        self.cat = cat
        self.reg = reg

    def layer(self, name: str) -> DataFrame:
        if name in TitleCatalog.layers:
            return self.cat.get(name)
        return self.reg.get(name)


def profile_candidate_keys(raw) -> DataFrame:
    """Every column of the eight raw tables profiled as a candidate key."""
    return union_all([profile_columns(raw.table(t), t) for t in RAW_TABLES])


def approx_candidate_keys(raw, rsd: float = 0.01) -> DataFrame:
    """Every raw column profiled with approximate distinct counts (relative error about ``rsd``).

    All tables' values feed one aggregation, so the sketches are built and merged in a single pass.
    """
    return approx_profile(union_all([column_values(raw.table(t), t) for t in RAW_TABLES]), rsd)


def check_first_normal_form(raw) -> DataFrame:
    """String columns of the raw tables that hold comma-separated lists."""
    return union_all([list_columns(raw.table(t), t) for t in RAW_TABLES])


def check_primary_key(cs: Catalogs) -> DataFrame:
    return union_all([key_check(cs.layer(layer), job, col) for job, layer, col in PRIMARY_KEYS])


def check_composite_key(cs: Catalogs) -> DataFrame:
    return union_all([composite_key_check(cs.layer(layer), job, cols) for job, layer, cols in COMPOSITE_KEYS])


def check_foreign_key(cs: Catalogs) -> DataFrame:
    return union_all(
        [
            orphan_values(cs.layer(cl), cj, cc, cs.layer(pl), pj, pc)
            for cj, cl, cc, pj, pl, pc in FOREIGN_KEYS
        ]
    )


def check_dependency(cs: Catalogs) -> DataFrame:
    return union_all(
        [dependency_violations(cs.layer(layer), job, x, ys) for job, layer, x, ys in DEPENDENCIES]
    )


#: Raw child and parent columns whose values should exist in the parent table.
RAW_RELATIONS = (
    ("title_principals.nconst", "name_basics.nconst"),
    ("title_principals.tconst", "title_basics.tconst"),
    ("title_crew.tconst", "title_basics.tconst"),
    ("title_ratings.tconst", "title_basics.tconst"),
    ("regional_actresses.Debut_aslead_role", "regional_films.Title"),
    ("regional_films.Title", "regional_actresses.Debut_aslead_role"),
)


def values_not_in_parent(raw) -> DataFrame:
    """Raw values that SQL's NOT IN finds missing in their parent table, with their child rows.

    One NULL among the parent values leaves a relation without rows; an empty parent lists every child value.
    """
    parts = []
    for child, parent in RAW_RELATIONS:
        (child_table, child_key), (parent_table, parent_key) = child.split("."), parent.split(".")
        missing = values_not_in(raw.table(child_table), child_key, raw.table(parent_table), parent_key)
        parts.append(missing.select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "value", "n_rows"))
    return union_all(parts)


def catalog_integrity_report(cs: Catalogs) -> DataFrame:
    """Pass or fail, with a violation count, for every key and foreign-key claim of both catalogues."""
    pk = check_primary_key(cs).select(
        F.lit("primary").alias("kind"),
        F.concat(F.col("table"), F.lit("("), F.col("column"), F.lit(")")).alias("subject"),
        (F.col("n_rows") - F.col("n_distinct") + F.col("n_null")).alias("n_violations"),
    )
    ck = check_composite_key(cs).select(
        F.lit("composite").alias("kind"),
        F.concat(F.col("table"), F.lit("("), F.col("columns"), F.lit(")")).alias("subject"),
        (F.col("n_rows") - F.col("n_distinct")).alias("n_violations"),
    )
    fks = [
        orphan_row_count(cs.layer(cl), cc, cs.layer(pl), pc).select(
            F.lit("foreign").alias("kind"),
            F.lit(f"{cj}.{cc}->{pj}.{pc}").alias("subject"),
            F.col("n_orphan_rows").alias("n_violations"),
        )
        for cj, cl, cc, pj, pl, pc in FOREIGN_KEYS
    ]
    out = union_all([pk, ck, *fks])
    return out.select(
        "kind", "subject", F.col("n_violations").cast("long").alias("n_violations"), (F.col("n_violations") == 0).alias("ok")
    )
