"""Table store: replace and create-once writes, re-attaching stored folders, pointing names."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from filmlake import store
from filmlake.store import TableStore


def test_save_modes_and_reattach(spark):
    store = TableStore(spark)
    ns, name = "store_tests", "t_" + os.urandom(4).hex()
    first = store.save(ns, name, spark.range(3).toDF("n"))
    assert first.count() == 3
    assert store.save(ns, name, spark.range(5).toDF("n")).count() == 5
    with pytest.raises(Exception):
        store.save(ns, name, spark.range(1).toDF("n"), mode="error")
    # Forget the catalog entry (external, so the files stay) and attach the folder again.
    location = store._location(ns, name)
    spark.sql(f"DROP TABLE {ns}.{name}")
    assert store.register(ns, name, location)
    assert spark.table(f"{ns}.{name}").count() == 5
    assert not store.register(ns, "missing_" + name, store.path(ns + ".db", "missing_" + name))


def test_point_table_switches_location(spark):
    store = TableStore(spark)
    ns, name = "store_tests", "p_" + os.urandom(4).hex()
    a, b = store.source_home("_tests", name, "/src/a"), store.source_home("_tests", name, "/src/b")
    assert a != b and a == store.source_home("_tests", name, "/src/a")
    spark.range(2).toDF("n").write.parquet(a)
    spark.range(7).toDF("n").write.parquet(b)
    store.point_table(ns, name, a)
    assert spark.table(f"{ns}.{name}").count() == 2
    store.point_table(ns, name, b)
    assert spark.table(f"{ns}.{name}").count() == 7
    assert spark.read.parquet(a).count() == 2


def test_earlier_saves_stay_readable_until_clean_up(spark):
    store = TableStore(spark)
    ns, name = "store_tests", "s_" + os.urandom(4).hex()
    first = store.save(ns, name, spark.range(3).toDF("n"))
    second = store.save(ns, name, spark.range(5).toDF("n"))
    other_columns = store.save(ns, name, spark.range(7).toDF("m"))
    assert (first.count(), second.count(), other_columns.count()) == (3, 5, 7)
    assert spark.table(f"{ns}.{name}").columns == ["m"]
    store.clean_up()
    assert spark.table(f"{ns}.{name}").count() == 7
    with pytest.raises(Exception):
        spark.read.parquet(first.inputFiles()[0]).count()


def test_view_jobs_run_side_by_side(spark):
    from conftest import data_dir

    from filmlake import jobs

    names = ["v_rated_genres", "v_shared_movies_by_year", "v_shared_movies_genres", "v_crores_vs_rating", "create_reporting_views"]
    run = lambda name: getattr(jobs, name)(spark, data_dir("sf0.001")).count()
    alone = [run(name) for name in names]
    with ThreadPoolExecutor(len(names)) as pool:
        assert list(pool.map(run, names)) == alone


def test_a_result_survives_the_job_on_another_source(spark):
    from conftest import data_dir

    from filmlake import jobs

    small = jobs.model_people(spark, data_dir("sf0.001"))
    n = small.count()
    jobs.model_people(spark, data_dir("odd")).count()
    assert small.count() == n


def test_a_cluster_needs_a_shared_folder_for_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(store, "checkpoint_dir", lambda _: None)
    assert store.require_checkpoint_dir(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        store.require_checkpoint_dir(spark)
