"""Newest-row-wins merges and the two streaming jobs: idempotence, order independence, restarts."""

import os
from collections import Counter

from pyspark.sql import functions as F

from filmlake import schemas
from filmlake.operators.merge import latest_per_key, merge_latest
from filmlake.store import TableStore
from filmlake.streaming.streams import stream_credits_ingest, stream_ratings_upsert

COLS = ["tconst", "averageRating", "numVotes"]
ROWS = [("tt1", 5.0, 10), ("tt1", 5.5, 30), ("tt1", 6.0, 30), ("tt2", 7.0, 5), ("tt3", 1.0, 8), ("tt2", 6.0, 4)]
WANT = {("tt1", 6.0, 30), ("tt2", 7.0, 5), ("tt3", 1.0, 8)}


def _rows(df):
    return {tuple(r) for r in df.select(*COLS).collect()}


def test_latest_per_key(spark):
    df = spark.createDataFrame(ROWS, schemas.TITLE_RATINGS)
    assert _rows(latest_per_key(df, "tconst", ["numVotes", "averageRating"])) == WANT


def _brute(rows):
    best = {}
    for t, r, v in rows:
        if t not in best or (v, r) > (best[t][2], best[t][1]):
            best[t] = (t, r, v)
    return set(best.values())


def test_merge_in_batches_any_order_and_again(spark):
    store = TableStore(spark)
    name = "merge_test_" + os.urandom(4).hex()
    seen = []
    for batch in (ROWS[3:4], ROWS[4:], ROWS[:3], ROWS, ROWS[::-1], [("tt9", 1.0, 1)]):
        seen += batch
        out = merge_latest(
            store, "merge_tests", name, spark.createDataFrame(batch, schemas.TITLE_RATINGS),
            "tconst", ["numVotes", "averageRating"], COLS,
        )
        assert out.count() == len(_rows(out))
        assert _rows(out) == _brute(seen)
    assert _rows(out) == WANT | {("tt9", 1.0, 1)}


def _write_files(spark, scratch, table, rows, schema, n_files):
    folder = os.path.join(scratch, "src")
    df = spark.createDataFrame(rows, schema).repartition(n_files)
    df.write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_stream_ratings_upsert_with_restart(spark, scratch):
    rows = ROWS * 3 + [("tt4", 2.0, 1)]
    src = _write_files(spark, scratch, "title_ratings", rows, schemas.TITLE_RATINGS, 5)
    name = "ratings_stream_" + os.urandom(4).hex()
    first = _rows(stream_ratings_upsert(spark, src, name=name, files_per_batch=2))
    assert first == WANT | {("tt4", 2.0, 1)}
    # A restart with nothing new changes nothing.
    again = _rows(stream_ratings_upsert(spark, src, name=name, files_per_batch=2))
    assert again == first


def test_stream_credits_ingest_dedupes_and_filters(spark, scratch):
    people = spark.createDataFrame([("nm1", "A", "\\N", "\\N", None, "\\N")], schemas.NAME_BASICS)
    principals = [
        ("tt1", 1, "nm1", "actor", "\\N", '["A"]'),
        ("tt1", 2, "nm1", "self", "\\N", '["A"]'),
        ("tt2", 1, "nm1", "actor", None, None),
        ("tt2", 1, "nm1", "actor", None, None),
        ("tt3", 1, "nm9", "actor", "\\N", '["B"]'),
    ] * 2
    src = _write_files(spark, scratch, "title_principals", principals, schemas.TITLE_PRINCIPALS, 4)
    people.write.parquet(os.path.join(src, "name_basics.parquet"))
    name = "credits_stream_" + os.urandom(4).hex()
    out = stream_credits_ingest(spark, src, name=name, files_per_batch=1, buckets=4)
    got = Counter(tuple(r) for r in out.collect())
    assert got == Counter({("tt1", "nm1", "\\N", '["A"]'): 1, ("tt2", "nm1", None, None): 1})
    again = stream_credits_ingest(spark, src, name=name, files_per_batch=1, buckets=4)
    assert Counter(tuple(r) for r in again.collect()) == got
    assert again.where(F.col("nConst") == "nm9").count() == 0


def test_stream_resumes_with_files_that_arrive_later(spark, scratch):
    folder = os.path.join(scratch, "src")
    target = os.path.join(folder, "title_ratings.parquet")
    early = [("tt1", 5.0, 10), ("tt2", 7.0, 5)]
    late = [("tt1", 4.0, 50), ("tt2", 9.0, 1), ("tt3", 3.0, 3)]
    spark.createDataFrame(early, schemas.TITLE_RATINGS).write.parquet(target)
    name = "ratings_resume_" + os.urandom(4).hex()
    assert _rows(stream_ratings_upsert(spark, folder, name=name)) == set(early)
    spark.createDataFrame(late, schemas.TITLE_RATINGS).write.mode("append").parquet(target)
    after = _rows(stream_ratings_upsert(spark, folder, name=name))
    assert after == {("tt1", 4.0, 50), ("tt2", 7.0, 5), ("tt3", 3.0, 3)}


def test_merge_passes_over_a_version_that_was_never_finished(spark, scratch):
    store, home = TableStore(spark), os.path.join(scratch, "ratings")
    name = "merge_stopped_" + os.urandom(4).hex()

    def merge(rows):
        updates = spark.createDataFrame(rows, schemas.TITLE_RATINGS)
        return merge_latest(store, "merge_tests", name, updates, "tconst", ["numVotes", "averageRating"], COLS, path=home)

    before = merge(ROWS[:3])
    # A stopped merge leaves files without the marker of a complete write.
    half = os.path.join(home, "00000002")
    spark.createDataFrame(ROWS[3:4], schemas.TITLE_RATINGS).select(COLS).write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert _rows(merge(ROWS[3:])) == WANT
    assert _rows(spark.table(f"merge_tests.{name}")) == WANT
    assert _rows(before) == {("tt1", 6.0, 30)}


def test_credits_written_before_a_stop_are_not_written_again(spark, scratch):
    spark.createDataFrame([("nm1", "A", "\\N", "\\N", None, "\\N")], schemas.NAME_BASICS).write.parquet(
        os.path.join(scratch, "src", "name_basics.parquet")
    )
    src = _write_files(spark, scratch, "title_principals", [("tt1", 1, "nm1", "actor", None, None)], schemas.TITLE_PRINCIPALS, 1)
    name = "credits_stopped_" + os.urandom(4).hex()
    assert stream_credits_ingest(spark, src, name=name).count() == 1
    # The next batch's rows reach the sink, but the run stops before the catalog and the checkpoint know.
    late = [(f"tt{i}", 1, "nm1", "actor", None, None) for i in range(2, 30)]
    home = TableStore(spark).source_home("_streams", name, f"{src}/title_principals.parque[t]")
    rows = spark.createDataFrame([(t, "nm1", None, None) for t, *_ in late], "tConst string, nConst string, job string, characters string")
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(64)).cast("int")
    rows.withColumn("bucket", bucket).write.mode("append").partitionBy("bucket").parquet(f"{home}/table")
    spark.createDataFrame(late, schemas.TITLE_PRINCIPALS).write.mode("append").parquet(f"{src}/title_principals.parquet")
    out = stream_credits_ingest(spark, src, name=name)
    assert out.count() == out.distinct().count() == 29
