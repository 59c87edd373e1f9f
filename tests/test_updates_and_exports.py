"""First builds, updates that write only what differs, documents per title, and films matched across catalogues."""

import json
import os

import pytest
from helpers import Raw, person, title

from filmlake import jobs
from filmlake.operators import history
from filmlake.operators.history import TableHistory
from filmlake.plans.exports import title_documents
from filmlake.plans.title_catalog import TitleCatalog
from filmlake.store import TableStore, new_run_id


def _folder(spark, scratch, **rows):
    raw = Raw(spark, **rows)
    for name, df in raw._frames.items():
        df.write.parquet(os.path.join(scratch, name + ".parquet"))
    return scratch


def test_first_build_refuses_existing_tables(spark, scratch):
    src = _folder(spark, scratch, title_basics=[title("tt1"), title("tt1"), title("tt2")])
    made = {r["table"]: r["n_rows"] for r in jobs.create_model_tables(spark, src, "first_build").collect()}
    assert len(made) == 13 and made["model_titles"] == 2 and made["model_people"] == 0
    with pytest.raises(ValueError, match="people"):
        jobs.create_model_tables(spark, src, "first_build")
    # One empty table is enough, also when the session's catalog no longer knows it.
    store = TableStore(spark)
    store.save("half_built", "roles", spark.table("first_build.roles"))
    spark.sql("DROP TABLE half_built.roles")
    with pytest.raises(ValueError, match="roles"):
        jobs.create_model_tables(spark, src, "half_built")
    assert not store.exists("half_built", "people") and spark.table("first_build.titles").count() == 2


def test_history_keeps_the_rows_of_the_last_update(spark, monkeypatch):
    monkeypatch.setattr(history, "FOLD", 2)
    store = TableStore(spark)
    table = TableHistory(store, store.path("_histories", new_run_id()), "k")
    frame = lambda rows: spark.createDataFrame(rows, "k string, v int")
    assert table.read() is None
    steps = [
        ([("a", 1), ("a", None), ("b", 2)], {"a": "added", "b": "added"}),
        ([("a", None), ("a", 1), ("b", 2)], {}),
        ([("a", 1), ("c", None)], {"a": "changed", "b": "removed", "c": "added"}),
        ([("b", 3), ("c", None)], {"a": "removed", "b": "added"}),
        ([], {"b": "removed", "c": "removed"}),
        ([("a", 5)], {"a": "added"}),
    ]
    for rows, changes in steps:
        assert {r["k"]: r["change"] for r in table.update(frame(rows)).collect()} == changes
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(rows, key=str)
    assert table._complete("full")
    # Files of an update that stopped half-way do not count.
    frame([("z", 9)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.home}/changes/99")
    assert [tuple(r) for r in table.read().collect()] == [("a", 5)]
    assert table.update(frame([("a", 6)])).count() == 1 and [tuple(r) for r in table.read().collect()] == [("a", 6)]


def test_title_documents(spark, scratch):
    rows = dict(
        name_basics=[person("nm1", "Zoe"), person("nm2", "Ann"), person("nm1", "Zoë")],
        title_basics=[title("tt1", runtime="90", genres="Drama,,Comedy,Drama"), title("tt1", runtime="91", genres=None), title("tt2", genres="")],
        title_crew=[("tt1", "nm1,nm2,nm9", "\\N"), ("tt2", "\\N", "nm9")],
        title_principals=[("tt1", 1, "nm1", "actor", "\\N", "\\N"), ("tt1", 2, "nm1", "self", "x", "\\N"), ("tt1", 3, "nm9", "self", "x", "\\N")],
        title_ratings=[("tt1", 5.0, 10), ("tt1", 6.0, 20)],
    )
    got = {(r.tConst, r.runtimeMinutes): r for r in title_documents(TitleCatalog(Raw(spark, **rows))).collect()}
    one = got["tt1", 90]
    assert (one.genres, one.directors, one.writers, one.n_credited) == (["Comedy", "Drama"], ["Ann", "Zoe", "Zoë"], [], 1)
    assert (one.averageRating, one.numVotes) == (6.0, 20) and got["tt1", 91].genres == []
    other = next(r for (t, _), r in got.items() if t == "tt2")
    assert (other.genres, other.directors, other.writers, other.n_credited, other.averageRating) == ([], [], [], 0, None)
    stored = jobs.title_documents(spark, _folder(spark, scratch, **rows))
    lines = spark.read.text(TableStore(spark).path("_dumps", "*", "title_documents", "output")).collect()
    documents = [json.loads(r.value) for r in lines]
    assert len(got) == 3 and sum(d["tConst"] == "tt1" and d["directors"] == ["Ann", "Zoe", "Zoë"] for d in documents) == 2 and stored.count() == 3
