"""Films that share one title in both catalogues: all pairs are there, and no single task makes them."""

from helpers import Raw, film, person, title
from pyspark.sql import functions as F

from filmlake import jobs
from filmlake.plans.regional_catalog import RegionalCatalog
from filmlake.plans.title_catalog import TitleCatalog


def _same_title(spark, n_titles, n_films, n_directors):
    raw = Raw(
        spark,
        name_basics=[person("nm1", "A"), person("nm2", "B")],
        title_basics=[title(f"tt{i}", primary="Harbor") for i in range(n_titles)],
        title_crew=[(f"tt{i}", "nm1,nm2", "\\N") for i in range(n_titles)],
        regional_films=[film("Harbor", director=f"D{i % n_directors}", gross=float(i)) for i in range(n_films)],
    )
    return TitleCatalog(raw), RegionalCatalog(raw)


def _largest_share(df):
    parts = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return sum(parts), max(parts) / sum(parts)


def test_genre_view_of_a_common_title_comes_from_many_tasks(spark, scratch):
    cat, _ = _same_title(spark, 2500, 2000, 1)
    for name, df in cat.raw._frames.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    rows, share = _largest_share(jobs.v_shared_movies_genres(spark, scratch))
    assert rows == 2500 * 2000 and share < 0.5
