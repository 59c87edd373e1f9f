"""Every job with a DuckDB statement of its result must return exactly those rows.

Runs on the sf0.01 tables and on the small odd tables (NULLs, repeated rows and keys).
"""

import pytest
from compare import diff, duck, rows_of_spark, rows_of_sql
from conftest import data_dir

from filmlake import jobs
from filmlake.plans import expected_sql

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(expected_sql) if n.endswith("_SQL") and hasattr(jobs, n[:-4].lower()))
SLOW = {"csv_round_trip", "tsv_to_csv", "refresh_title_catalog", "refresh_regional_catalog", "create_reporting_views"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    src = data_dir(request.param)
    return request.param, src, duck(src)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, source, name):
    scale, src, con = source
    if scale == "odd" and name in SLOW:
        pytest.skip("covered at sf0.01")
    got = rows_of_spark(getattr(jobs, name)(spark, src))
    want = rows_of_sql(con, getattr(expected_sql, name.upper() + "_SQL"))
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (list(only_spark.items())[:5], list(only_sql.items())[:5])


def test_ordered_reports_keep_their_order(spark, source):
    scale, src, con = source
    for name in ["genre_ratings", "runtime_by_rating", "v_shared_movies_by_year", "best_movies"]:
        got = rows_of_spark(getattr(jobs, name)(spark, src))
        want = rows_of_sql(con, getattr(expected_sql, name.upper() + "_SQL"))
        assert got == want, name
