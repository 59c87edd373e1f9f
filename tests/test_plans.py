"""Plan shape: no Python evaluation or cartesian products, filters and columns pushed to the scan."""

import pytest
from conftest import data_dir
from helpers import plan_text

from filmlake import jobs
from filmlake.operators.normalize import drop_with_parent

REPORTS = [
    "best_movies", "genre_ratings", "prolific_directors", "small_cast_hits", "writer_director_credits",
    "director_comparison", "genre_comparison", "gross_vs_rating", "runtime_by_rating", "oldest_title_cast",
    "actor_director_links", "check_foreign_key", "profile_candidate_keys", "title_overlap",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(jobs.top_rated_by_votes(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(averageRating), GreaterThan(averageRating,9.9)]" in text
    text = plan_text(jobs.best_movies(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<tconst:string,titleType:string,primaryTitle:string" in text
    assert "originalTitle" not in text.split("ReadSchema")[1].split("\n")[0]


def test_orphan_check_can_sort_merge(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a = spark.range(100).withColumnRenamed("id", "k")
        b = spark.range(50).withColumnRenamed("id", "p")
        text = plan_text(drop_with_parent(a, "k", b, "p"))
        assert "SortMergeJoin" in text and "Broadcast" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffle_partition_sizing():
    from filmlake.session import suggested_shuffle_partitions

    assert suggested_shuffle_partitions(100 * 2**40, 8000) == 819200
    assert suggested_shuffle_partitions(10**6, 8) == 16
