"""Settled titles, acclaimed actors, related titles and the performers of regional films, on small invented rows."""

from helpers import Raw, person, title

from filmlake.plans import links, reports, title_versions
from filmlake.plans.title_catalog import TitleCatalog


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_of_a_title_settle_or_stay_in_dispute(spark):
    titles = TitleCatalog(Raw(spark, title_basics=[
        title("tt1", runtime="90", genres=""), title("tt1", runtime=None, genres="Drama"), title("tt1", runtime=None, genres="Drama"),
        title("tt2", runtime="90", start=1999), title("tt2", runtime="91", start=2000),
        title("tt3", runtime=None, genres=None),
    ])).titles
    master = title_versions.title_master(titles)
    assert _rows(master.select("tConst", "runtimeMinutes", "startYear", "genres", "disputed", "n_versions")) == [
        ("tt1", 90, 2000, "Drama", [], 2),
        ("tt2", None, None, "Drama", ["runtimeMinutes", "startYear"], 2),
        ("tt3", None, 2000, None, [], 1),
    ]
    assert _rows(title_versions.disputed_values(titles, master)) == [
        ("tt2", "runtimeMinutes", "90"), ("tt2", "runtimeMinutes", "91"), ("tt2", "startYear", "1999"), ("tt2", "startYear", "2000"),
    ]


def test_acclaimed_movies_count_once_with_their_latest_rating(spark):
    credit = lambda t, n, order=1, category="actor": (t, order, n, category, "\\N", "\\N")
    cat = TitleCatalog(Raw(
        spark,
        name_basics=[person("nm1"), person("nm1", birth="1950")],
        title_basics=[title("tt1"), title("tt1", runtime="91"), title("tt2"), title("tt3", "short"), title("tt4")],
        title_ratings=[("tt1", 7.0, 200), ("tt1", 9.0, 300), ("tt2", 8.0, 101), ("tt3", 9.0, 900), ("tt4", 9.0, 100)],
        title_principals=[
            credit("tt1", "nm1"), credit("tt1", "nm1", 2), credit("tt2", "nm1"), credit("tt3", "nm1"), credit("tt4", "nm1"),
            credit("tt1", "nm9"), credit("tt2", "nm1", 3, "writer"),
        ],
    ))
    assert _rows(reports.acclaimed_movie_actors(cat)) == [("nm1", 2, 1, 0.5, 8.5)]


def test_related_titles_rank_by_the_share_of_common_people(spark):
    cat = TitleCatalog(Raw(
        spark,
        name_basics=[
            person("nm1", known="tt1,tt2,tt1"), person("nm2", known="tt1,tt2,tt3"), person("nm3", known="tt3"),
            person("nm4", known="tt4,tt9"), person("nm5", known="\\N"),
        ],
        title_basics=[title(t) for t in ("tt1", "tt2", "tt3", "tt4")],
    ))
    found = _rows(links.related_titles(cat, 1))
    # tt3 is as close to tt1 as to tt2; the smaller id wins. tt4 shares its person with an unknown title only.
    assert found == [("tt1", "tt2", 1, 2, 1.0), ("tt2", "tt1", 1, 2, 1.0), ("tt3", "tt1", 1, 1, 1 / 3)]
