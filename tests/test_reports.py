"""Reports on small invented rows: single-person lookups, rating bins, ties and NULL ordering."""

import pytest
from helpers import Raw, person, title

from filmlake.plans import reports
from filmlake.plans.title_catalog import TitleCatalog


def _cat(spark):
    raw = Raw(
        spark,
        name_basics=[
            person("nm1", "Ann", known="tt1,tt2"),
            person("nm2", "Bo", known="tt2,tt9"),
            person("nm3", "Bo", known="tt3"),
            person("nm4", "Cy", known="\\N"),
        ],
        title_basics=[
            title("tt1", runtime="90", start=2001),
            title("tt2", runtime="120", start=None),
            title("tt3", runtime=None, start=1999),
        ],
        title_ratings=[("tt1", 5.0, 10), ("tt2", 5.1, 10), ("tt3", 6.0, 10), ("tt2", 6.0, 20)],
    )
    return TitleCatalog(raw)


def test_single_person_lookups(spark):
    cat = _cat(spark)
    assert reports.person_longest_title(cat, "Ann").first()["minutes"] == 120
    assert reports.person_avg_rating(cat, "Ann").first()["averageRating"] == pytest.approx((5.0 + 5.1 + 6.0) / 3)
    # An unknown name gives one row holding NULL.
    assert [tuple(r) for r in reports.person_longest_title(cat, "Nobody").collect()] == [(None,)]
    assert [tuple(r) for r in reports.person_avg_rating(cat, "Nobody").collect()] == [(None,)]
    # Namesakes make the single-person lookups fail.
    with pytest.raises(reports.AmbiguousName):
        reports.person_longest_title(cat, "Bo")
    with pytest.raises(reports.AmbiguousName):
        reports.person_avg_rating(cat, "Bo")


def test_namesakes_in_filmography_and_ids(spark):
    cat = _cat(spark)
    assert sorted(r["nConst"] for r in reports.person_ids_by_name(cat, "Bo").collect()) == ["nm2", "nm3"]
    rows = [tuple(r) for r in reports.person_filmography(cat, "Bo").collect()]
    # NULL start year first; tt9 names no title and gives nothing.
    assert rows == [("Bo", "T", None), ("Bo", "T", 1999)]


def test_rating_bins_round_up(spark):
    cat = _cat(spark)
    rows = {r["rating"]: (r["averageRuntime"], r["numTitles"]) for r in reports.runtime_by_rating(cat).collect()}
    # 5.0 stays in bin 5; 5.1 and 6.0 go to bin 6; tt3 has no runtime and is left out.
    assert rows == {5.0: (90.0, 1), 6.0: (120.0, 2)}


def test_exact_half_up_rounding_of_mean_runtime(spark):
    raw = Raw(
        spark,
        title_basics=[title("tt1", runtime="1"), title("tt2", runtime="2"), title("tt3", runtime="2"),
                      title("tt4", runtime="2"), title("tt5", runtime="2"), title("tt6", runtime="2"),
                      title("tt7", runtime="2"), title("tt8", runtime="2")],
        title_ratings=[(f"tt{i}", 7.0, 10) for i in range(1, 9)],
    )
    # Mean of 1 and seven 2s is 1.875 exactly: two places, halves away from zero, give 1.88.
    row = reports.runtime_by_rating(TitleCatalog(raw)).first()
    assert (row["rating"], row["averageRuntime"], row["numTitles"]) == (7.0, 1.88, 8)


def test_top_k_ties_are_broken_by_the_other_columns(spark):
    raw = Raw(
        spark,
        title_basics=[title(f"tt{i}", primary=p) for i, p in enumerate(["b", "a", "c", "a"])],
        title_ratings=[(f"tt{i}", 8.0, 500) for i in range(4)],
    )
    got = [tuple(r) for r in reports.best_movies(TitleCatalog(raw), k=3).collect()]
    assert got == [("a", 8.0), ("a", 8.0), ("b", 8.0)]


def test_director_name_reconciliation(spark):
    from helpers import film

    from filmlake.plans.links import director_name_reconciliation
    from filmlake.plans.regional_catalog import RegionalCatalog

    raw = Raw(
        spark,
        name_basics=[person("nm1", "Halvi Selden"), person("nm2", "Kalli Yardo"), person("nm3", "Osta Lomax")],
        title_basics=[title("tt1", primary="Road", start=1999), title("tt2", primary="Sea", start=2001)],
        title_crew=[("tt1", "nm1,nm2", "\\N"), ("tt2", "nm3", "\\N")],
        regional_films=[
            film("Road", year=1999, director=" halvi selden, Kali Yardo,Selden Halvi,Somebody Else"),
            film("Sea", year=2001, director="O. Lomax"),
            film("Sea", year=1990, director="Nobody Here"),
        ],
    )
    out = {r["regionalDirector"]: r for r in director_name_reconciliation(TitleCatalog(raw), RegionalCatalog(raw)).collect()}
    assert out["halvi selden"]["catalogDirector"] == "Halvi Selden" and out["halvi selden"]["exact"]
    assert out["Kali Yardo"]["catalogDirector"] == "Kalli Yardo" and not out["Kali Yardo"]["exact"]
    assert out["Kali Yardo"]["n_candidates"] == 2
    assert out["O. Lomax"]["catalogDirector"] == "Osta Lomax"
    assert out["Selden Halvi"]["catalogDirector"] == "Halvi Selden"
    assert out["Somebody Else"]["catalogDirector"] is None and out["Somebody Else"]["n_candidates"] == 2
    # The 1990 film matches no catalogue title, so its director has no candidate at all.
    assert "Nobody Here" not in out


def test_oldest_title_cast_bound_keeps_exact_rows(spark):
    raw = Raw(
        spark,
        name_basics=[person("nm1", "Ann"), person("nm2", "Bo")],
        title_basics=[
            title("tt1", start=1900),  # oldest, but only an unknown person is credited
            title("tt2", start=1910, runtime="1"),
            title("tt2", start=1910, runtime="2"),  # a second version with the same year
            title("tt3", start=1920),
            title("tt4", start=None),
            title("tt5", start=0),
        ],
        title_principals=[
            ("tt1", 1, "nm9", "actor", "\\N", "\\N"),
            ("tt2", 1, "nm1", "actor", "\\N", "\\N"),
            ("tt2", 2, "nm1", "self", "\\N", "\\N"),
            ("tt3", 1, "nm2", "actor", "\\N", "\\N"),
            ("tt3", 2, "nm1", "actor", "\\N", "\\N"),
            ("tt4", 1, "nm1", "actor", "\\N", "\\N"),
            ("tt5", 1, "nm1", "actor", "\\N", "\\N"),
        ],
    )
    cat = TitleCatalog(raw)
    assert [tuple(r) for r in reports.oldest_title_cast(cat, k=2).collect()] == [
        (1910, "tt2", "nm1", "Ann"), (1920, "tt3", "nm1", "Ann"),
    ]
    assert len(reports.oldest_title_cast(cat, k=10).collect()) == 3


def test_values_not_in_parent_follow_null_rules(spark):
    from helpers import film

    from filmlake.plans.checks import values_not_in_parent

    raw = Raw(
        spark,
        title_basics=[title("tt1")],
        title_ratings=[("tt1", 5.0, 9), ("tt2", 5.0, 9), ("tt2", 6.0, 10)],
        regional_films=[film("Road")],
        regional_actresses=[("Ann", 170, "Sea"), ("Bo", 160, None)],
    )
    got = {tuple(r) for r in values_not_in_parent(raw).collect()}
    assert got == {
        ("title_ratings.tconst", "title_basics.tconst", "tt2", 2),
        ("regional_actresses.Debut_aslead_role", "regional_films.Title", "Sea", 1),
    }


def test_prolific_people_count_every_version_of_a_person(spark):
    raw = Raw(
        spark,
        # Ann has two versions with the same name, so each of her credits counts twice.
        name_basics=[person("nm1", "Ann", birth="1950"), person("nm1", "Ann", birth="1951"), person("nm2", "Bo"), person("nm3", "Cy")],
        title_basics=[title(f"tt{i}") for i in range(4)],
        title_crew=[("tt0", "nm1", "nm1"), ("tt1", "nm1,nm2", "\\N"), ("tt2", "nm2", "nm3"), ("tt3", "nm2", "nm2")],
    )
    cat = TitleCatalog(raw)
    versions = cat.persons.where("nConst = 'nm1'").count()
    assert [tuple(r) for r in reports.prolific_directors(cat, n=2).collect()] == sorted(
        [("nm1", "Ann", 2 * versions), ("nm2", "Bo", 3)], key=lambda r: (-r[2], r[0])
    )[: 2 if versions == 2 else 1]
    both = [tuple(r) for r in reports.writer_director_credits(cat, n=3).collect()]
    assert ("nm2", "Bo", 4) in both and all(name != "Cy" for _, name, _ in both)


def test_people_born_in(spark):
    people = [person(f"nm{i}", f"P{i}", birth="1998" if i < 12 else "1997", professions="actor") for i in range(20)]
    cat = TitleCatalog(Raw(spark, name_basics=people))
    got = [r["primaryName"] for r in reports.people_born_in(cat).collect()]
    assert len(got) == len(set(got)) == 10 and set(got) <= {f"P{i}" for i in range(12)}
    assert reports.people_born_in(cat, year=1900).count() == 0


def test_most_directings_view(spark, scratch):
    from filmlake import jobs

    raw = Raw(spark, name_basics=[person("nm1", "Ann"), person("nm2", "Bo")])
    ids = spark.range(2100).selectExpr("concat('tt', id) tconst", "if(id < 2001, 'nm1', 'nm2') directors", "'\\\\N' writers")
    titles = ids.selectExpr(
        "tconst", "'movie' titleType", "'T' primaryTitle", "'T' originalTitle", "0L isAdult", "2000L startYear",
        "string(null) endYear", "'90' runtimeMinutes", "'Drama' genres",
    )
    for name, df in {"name_basics": raw.name_basics, "title_basics": titles, "title_crew": ids}.items():
        df.write.parquet(f"{scratch}/{name}")
    assert [tuple(r) for r in jobs.v_most_directings(spark, scratch).collect()] == [("Ann", 2001)]


def test_foreign_key_check_lists_orphans(spark):
    from filmlake.plans.checks import FOREIGN_KEYS, check_foreign_key

    rows = {
        "titles": [{"tConst": "tt1"}],
        "people": [{"nConst": "nm1"}, {"nConst": None}],
        "title_directors": [{"tConst": t, "director": d} for t, d in [("tt1", "nm1"), ("tt2", "nm9"), ("tt2", "nm9"), (None, "nm1")]],
    }
    columns = {}
    for _, child, child_key, _, parent, parent_key in FOREIGN_KEYS:
        columns.setdefault(child, set()).add(child_key)
        columns.setdefault(parent, set()).add(parent_key)

    class Layers:
        def layer(self, name):
            return spark.createDataFrame(rows.get(name, []), ", ".join(f"{c} string" for c in sorted(columns[name])))

    assert {tuple(r) for r in check_foreign_key(Layers()).collect()} == {
        ("split_directors", "tConst", "model_titles", "tConst", "tt2", 2),
        ("split_directors", "director", "model_people", "nConst", "nm9", 2),
    }


def test_small_cast_hits(spark):
    people = [person(f"nm{i}", f"Name {i}", known=k) for i, k in enumerate(["tt1", "tt1,tt2", "tt1,tt2,tt3", "tt3,tt9", "\\N"])]
    raw = Raw(
        spark, name_basics=people, title_basics=[title(t) for t in ("tt1", "tt2", "tt3")],
        title_ratings=[("tt1", 9.0, 500), ("tt2", 7.0, 500), ("tt3", 8.0, 90), ("tt3", 8.5, 100), ("tt9", 9.9, 500)],
    )
    # tt1 has too many people, tt3 never more than 100 votes, and tt9 is no known title.
    got = reports.small_cast_hits(TitleCatalog(raw), votes=100, size=3).collect()
    assert [(r.nConst, r.averageRating, r.numVotes) for r in got] == [("nm1", 7.0, 500), ("nm2", 7.0, 500)]
