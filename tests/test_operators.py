"""Generic operators: NOT IN semantics, orphans, key checks, lists, dependencies, tagged unions."""

from collections import Counter

from helpers import plan_text
from pyspark.sql import functions as F

from filmlake.operators.normalize import explode_list, missing_values, not_in, tagged_union, values_not_in
from filmlake.operators.quality import (
    composite_key_check,
    dependency_violations,
    key_check,
    list_columns,
    orphan_row_count,
    orphan_values,
    profile_columns,
)


def _ints(spark, values, name="k"):
    return spark.createDataFrame([(v,) for v in values], f"{name} long")


def test_not_in_follows_sql(spark):
    child = _ints(spark, [1, 2, None])
    got = lambda parent: sorted((r["k"] for r in not_in(child, "k", parent, "p").collect()), key=str)
    assert got(_ints(spark, [1], "p")) == [2]
    assert got(_ints(spark, [1, None], "p")) == []
    assert got(_ints(spark, [], "p")) == [1, 2, None]


def test_orphans_ignore_null_parents(spark):
    child = _ints(spark, [1, 2, None, 2])
    parent = _ints(spark, [1, None], "p")
    rows = orphan_values(child, "c", "k", parent, "p", "p").collect()
    assert [(r["orphan"], r["n_rows"]) for r in rows] == [("2", 2)]


def test_composite_key_counts_null_tuples(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (1, None)], "a long, b long")
    r = composite_key_check(df, "t", ["a", "b"]).first()
    assert (r["n_rows"], r["n_distinct"], r["ok"]) == (3, 2, False)


def test_key_check_and_profile(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("b", 2)], "s string, n long")
    r = key_check(df, "t", "s").first()
    assert (r["n_rows"], r["n_distinct"], r["n_null"], r["ok"]) == (3, 2, 0, False)
    prof = {r["column"]: (r["n_distinct"], r["n_null"], r["is_key"]) for r in profile_columns(df, "t").collect()}
    assert prof == {"s": (2, 0, False), "n": (2, 1, False)}


def test_list_columns(spark):
    df = spark.createDataFrame([("a,b,c", 1), ("\\N", 2), (None, 3), ('["x, y"]', 4)], "s string, n long")
    r = list_columns(df, "t").collect()
    assert len(r) == 1
    assert (r[0]["n_values"], r[0]["n_multi"], r[0]["max_items"], r[0]["is_list"]) == (3, 2, 3, True)


def test_dependency_violations(spark):
    df = spark.createDataFrame([("x", 1, None), ("x", 1, None), ("x", 2, None), ("y", 1, 1), (None, 1, 2), (None, 3, 3)], "k string, a long, b long")
    rows = dependency_violations(df, "t", "k", ["a", "b"]).collect()
    assert [(r["value"], r["n_values"]) for r in rows] == [("x", 2)]


def test_explode_list_skip_first(spark):
    df = spark.createDataFrame([("t1", "\\N,nm1"), ("t2", "nm1,\\N"), ("t3", None)], "t string, v string")
    got = Counter(tuple(r) for r in explode_list(df, "v", "x", keep=["t"], skip_first="\\N").collect())
    assert got == Counter({("t2", "nm1"): 1, ("t2", "\\N"): 1})


def test_tagged_union(spark):
    a = spark.createDataFrame([("Ann",)], "n string")
    b = spark.createDataFrame([("Ann",), ("Bo",)], "n string")
    got = Counter(tuple(r) for r in tagged_union({"x": a, "y": b}, "tag").collect())
    assert got == Counter({("Ann", "x"): 1, ("Ann", "y"): 1, ("Bo", "y"): 1})
    assert tagged_union({"x": a}, "tag").where(F.col("tag") == "x").count() == 1


def test_approx_profile_is_within_five_percent(spark):
    from conftest import data_dir

    from filmlake import jobs

    for scale in ("sf0.01", "odd"):
        approx = {(r["table"], r["column"]): r for r in jobs.approx_candidate_keys(spark, data_dir(scale)).collect()}
        exact = {(r["table"], r["column"]): r for r in jobs.profile_candidate_keys(spark, data_dir(scale)).collect()}
        assert set(approx) == set(exact)
        for key, e in exact.items():
            a = approx[key]
            assert (a["n_rows"], a["n_null"]) == (e["n_rows"], e["n_null"])
            if e["n_distinct"] == 0:
                assert a["n_distinct_approx"] == 0
            else:
                assert abs(a["n_distinct_approx"] - e["n_distinct"]) <= 0.05 * e["n_distinct"], key


def test_missing_values_are_counted_without_a_join(spark):
    child = spark.createDataFrame([("a",)] * 50 + [("b",), ("c",), ("c",), (None,)], "k string")
    parent = spark.createDataFrame([("b",), ("b",), (None,)], "p string")
    for found in (missing_values(child, "k", parent, "p"), orphan_values(child, "c", "k", parent, "p", "p").select("orphan", "n_rows")):
        assert sorted(tuple(r) for r in found.collect()) == [("a", 50), ("c", 2)]
        assert "Join" not in plan_text(found)
    assert orphan_row_count(child, "k", parent, "p").first()[0] == 52
    assert orphan_row_count(parent, "p", parent, "p").first()[0] == 0


def test_values_not_in_follow_sql_without_a_join(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    got = lambda parent: sorted((tuple(r) for r in values_not_in(child, "k", parent, "p").collect()), key=str)
    keys = spark.createDataFrame([("b",)], "p string")
    assert got(keys) == [("a", 2)]
    assert got(keys.union(spark.createDataFrame([(None,)], "p string"))) == []
    assert got(keys.limit(0)) == [("a", 2), ("b", 1), (None, 1)]
    assert "Join" not in plan_text(values_not_in(child, "k", keys, "p"))
