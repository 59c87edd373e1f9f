"""Title catalogue layers on small invented rows, including odd ones (repeats, NULLs, placeholders)."""

from collections import Counter

from helpers import Raw, person, title

from filmlake.plans.title_catalog import TitleCatalog


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_people_cast_and_dedupe(spark):
    raw = Raw(
        spark,
        name_basics=[
            person("nm1", birth="1931", death="\\N"),
            person("nm1", birth="1931", death="\\N"),
            person("nm1", birth="19xx"),
            person("nm2", birth=" 1950 ", death="1.5"),
        ],
    )
    got = _rows(TitleCatalog(raw).people)
    assert got == Counter(
        {
            ("nm1", "N", 1931, None, None, "\\N"): 1,
            ("nm1", "N", None, None, None, "\\N"): 1,
            ("nm2", "N", 1950, None, None, "\\N"): 1,
        }
    )


def test_split_directors_splits_before_filtering(spark):
    raw = Raw(
        spark,
        name_basics=[person("nm1"), person("nm2")],
        title_basics=[title("tt1"), title("tt2"), title("tt3"), title("tt4"), title("tt5")],
        title_crew=[
            ("tt1", "nm1", "\\N"),
            ("tt2", "nm1,nm2", "\\N"),
            ("tt3", "\\N", "\\N"),
            ("tt4", "nm9", "\\N"),
            ("tt5", "nm1,nm1", "\\N"),
            ("tt9", "nm1", "\\N"),
        ],
    )
    got = _rows(TitleCatalog(raw).title_directors)
    assert got == Counter({("nm1", "tt1"): 1, ("nm1", "tt2"): 1, ("nm2", "tt2"): 1, ("nm1", "tt5"): 2})


def test_known_for_and_professions(spark):
    raw = Raw(
        spark,
        name_basics=[
            person("nm1", known="tt1,tt2,tt1", professions=""),
            person("nm2", known="\\N", professions=None),
            person("nm3", known=None, professions="actor, writer"),
        ],
    )
    cat = TitleCatalog(raw)
    assert _rows(cat.known_for) == Counter({("nm1", "tt1"): 2, ("nm1", "tt2"): 1, ("nm2", "\\N"): 1})
    assert _rows(cat.professions) == Counter({("nm1", ""): 1, ("nm3", "actor"): 1, ("nm3", " writer"): 1})


def test_first_character_and_roles(spark):
    raw = Raw(
        spark,
        name_basics=[person("nm1"), person("nm2")],
        title_principals=[
            ("tt1", 1, "nm1", "actor", "\\N", '["Smith, John"]'),
            ("tt1", 2, "nm1", "self", "\\N", '["Smith, John"]'),
            ("tt2", 1, "nm1", "actor", "\\N", '["Ann","Bo"]'),
            ("tt3", 1, "nm2", "actor", "x", "\\N"),
            ("tt4", 1, "nm2", "actor", "\\N", "[]"),
            ("tt5", 1, "nm2", "self", "\\N", "Himself"),
            ("tt6", 1, "nm9", "actor", "\\N", '["Ghost"]'),
        ],
    )
    cat = TitleCatalog(raw)
    assert _rows(cat.credit_roles) == Counter(
        {
            ("tt1", "nm1", "\\N", "Smith, John"): 1,
            ("tt2", "nm1", "\\N", "Ann"): 1,
            ("tt3", "nm2", "x", "\\N"): 1,
            ("tt4", "nm2", "\\N", None): 1,
            ("tt5", "nm2", "\\N", None): 1,
        }
    )
    assert cat.roles.count() == 5


def test_primary_title_genre(spark):
    raw = Raw(spark, title_basics=[title("tt1", genres="Comedy,Romance"), title("tt2", genres=None), title("tt3", genres="")])
    got = {r["tConst"]: r["genres"] for r in TitleCatalog(raw).titles_flat.collect()}
    assert got == {"tt1": "Comedy", "tt2": "", "tt3": ""}


def test_ratings_keep_snapshots_of_known_titles(spark):
    raw = Raw(
        spark,
        title_basics=[title("tt1")],
        title_ratings=[("tt1", 5.0, 10), ("tt1", 5.1, 20), ("tt9", 7.0, 5)],
    )
    assert _rows(TitleCatalog(raw).ratings) == Counter({("tt1", 5.0, 10): 1, ("tt1", 5.1, 20): 1})
