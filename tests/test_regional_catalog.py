"""Regional catalogue layers on small invented rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from helpers import Raw, film

from filmlake.plans.regional_catalog import RegionalCatalog


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_cast_and_directors_split(spark):
    raw = Raw(spark, regional_films=[film("A", cast="a,,56", director=" A, B\t"), film("B", cast="unknown", director=None)])
    reg = RegionalCatalog(raw)
    assert _rows(reg.regional_title_cast) == Counter({("A", "a"): 1, ("A", ""): 1, ("A", "56"): 1})
    assert _rows(reg.regional_title_directors) == Counter({("A", "A"): 1, ("A", " B"): 1})


def test_primary_genre(spark):
    raw = Raw(
        spark,
        regional_films=[
            film("A", genre="action,romance"),
            film("B", genre="drama/comedy,war"),
            film("C", genre=None),
            film("D", genre="unknown"),
            film("E", genre=" unknown"),
            film("F", genre="None"),
            film("G", genre="Unknown"),
        ],
    )
    got = _rows(RegionalCatalog(raw).regional_title_genre)
    assert got == Counter({("A", "action"): 1, ("B", "drama"): 1, ("E", "unknown"): 1, ("G", "Unknown"): 1})


def test_release_dates(spark):
    raw = Raw(
        spark,
        regional_films=[
            film("A", year=2012, month="aug", day=5.0, gross=3.25),
            film("B", year=1950, month=None, day=None, gross=None),
            film("C", year=1950, month="MM", day=None, gross=None),
            film("D", year=2001, month="XYZ", day=2.0),
            film("E", year=2001, month="FEB", day=30.0),
            film("F", year=2001, month="JAN", day=2.5),
        ],
    )
    got = {r["title"]: (r["releaseDate"], r["croresGrossed"]) for r in RegionalCatalog(raw).regional_releases.collect()}
    assert got["A"] == (dt.date(2012, 8, 5), Decimal("3.25"))
    assert got["B"] == (dt.date(1950, 1, 1), Decimal("0"))
    assert got["C"] == (dt.date(1950, 1, 1), Decimal("0"))
    assert got["D"][0] is None and got["E"][0] is None
    assert got["F"][0] == dt.date(2001, 1, 3)


def test_acts_keep_every_row(spark):
    raw = Raw(
        spark,
        regional_actresses=[("Ann", 160, None), ("Bo", None, "T")],
        regional_actors=[("Ann", 180), ("Cy", 175)],
    )
    got = _rows(RegionalCatalog(raw).regional_acts)
    assert got == Counter({("Ann", 160, "actress"): 1, ("Bo", None, "actress"): 1, ("Ann", 180, "actor"): 1, ("Cy", 175, "actor"): 1})


def test_cast_is_not_deduplicated(spark):
    raw = Raw(spark, regional_films=[film("A"), film("A")])
    assert RegionalCatalog(raw).regional_cast.count() == 2
    assert RegionalCatalog(raw).regional_titles.count() == 1
