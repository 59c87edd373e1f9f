"""Refresh jobs rebuild identical tables on rerun; reporting views follow their base tables."""

import os
from collections import Counter
from helpers import Raw, title

from filmlake import jobs
from filmlake.store import  TITLE_MODEL, TableStore


def _table(spark, ns, name):
    return Counter(tuple(r) for r in spark.table(f"{ns}.{name}").collect())


def test_views_build_their_tables_once_per_source(spark, scratch):
    def write(minutes):
        raw = Raw(spark, title_basics=[title("tt1", runtime=minutes)], title_ratings=[("tt1", 5.0, 9)])
        for name, df in raw._frames.items():
            df.write.mode("overwrite").parquet(os.path.join(scratch, name + ".parquet"))

    store = TableStore(spark)
    place = lambda: store._location(TITLE_MODEL, "titles_flat")
    write("90")
    assert jobs.v_avg_runtime_by_rating(spark, scratch).first().averageRuntime == 90
    first = place()
    assert jobs.v_rated_genres(spark, scratch).count() == 1 and place() == first
    write("91")
    assert jobs.v_avg_runtime_by_rating(spark, scratch).first().averageRuntime == 91 and place() != first
    # Another job that replaces the table ends the note, even with the same rows.
    jobs.primary_title_genre(spark, scratch)
    second = place()
    jobs.v_rated_genres(spark, scratch)
    assert place() != second
