"""Streaming upserts and de-duplicated ingestion with foreachBatch.

Both jobs read raw Parquet files as a file stream and apply each micro-batch with an idempotent step, so
a batch replayed after a restart (Spark re-runs the last uncommitted batch) changes nothing:

* ratings: newest-row-wins merge into a new version of the current-rating table (see ``operators.merge``);
* credits: rows not yet in the sink are appended, after a null-safe anti-join against the sink buckets the
  batch touches.

Progress lives in the stream's checkpoint folder under the shared table store, next to its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake import schemas
from filmlake.operators.merge import merge_latest
from filmlake.store import TITLE_MODEL, TableStore

BUCKET = "bucket"
#: Source files in one batch. Every batch costs a merge, so batches should be large.
FILES_PER_BATCH = 1000
RATING_COLUMNS = ["tconst", "averageRating", "numVotes"]
CREDIT_COLUMNS = ["tConst", "nConst", "job", "characters"]
RATING_SINK = "tconst string, averageRating double, numVotes bigint"
CREDIT_SINK = "tConst string, nConst string, job string, characters string"


def _stream_home(store: TableStore, name: str, source: str) -> str:
    """Folder of one stream (its sink and checkpoint), keyed by the source it reads."""
    return store.source_home("_streams", name, source)


def _source(spark: SparkSession, src_dir: str, table: str, files_per_batch: int | None) -> tuple[str, DataFrame]:
    # A one-letter glob lets the file source accept a single Parquet file as well as a folder of them.
    path = f"{src_dir.rstrip('/')}/{table}.parque[t]"
    reader = spark.readStream.schema(schemas.RAW_TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return path, reader.parquet(path)


def stream_ratings_upsert(
    spark: SparkSession,
    src_dir: str,
    name: str = "ratings_stream",
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert rating rows arriving as a stream into ``title_model.<name>``; return the current table."""
    store = TableStore(spark)
    path, rows = _source(spark, src_dir, "title_ratings", files_per_batch)
    home = _stream_home(store, name, path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_latest(
            store, TITLE_MODEL, name, batch, "tconst", ["numVotes", "averageRating"], RATING_COLUMNS,
            path=f"{home}/table",
        )

    q = (
        rows.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    current = store.current_version(f"{home}/table")
    if current is None:
        return spark.createDataFrame([], RATING_SINK)
    store.point_table(TITLE_MODEL, name, current, schema=T.StructType.fromDDL(RATING_SINK))
    return spark.read.schema(RATING_SINK).parquet(current)


def _stored(store: TableStore, name: str, location: str, columns: list[str], ddl: str) -> DataFrame:
    """The stream's sink as this session sees it now (empty, with its schema, before any batch)."""
    spark = store.spark
    if not store.register(TITLE_MODEL, name, location, (BUCKET,)):
        return spark.createDataFrame([], ddl)
    # Batches ran in the stream's own session; drop this session's cached file listing.
    spark.catalog.refreshTable(f"{TITLE_MODEL}.{name}")
    return spark.table(f"{TITLE_MODEL}.{name}").select(*columns)


def _drop_stale(store: TableStore, name: str, location: str) -> None:
    """Point the sink's catalog name at this stream's files (another stream's entry is dropped)."""
    store.point_table(TITLE_MODEL, name, location, (BUCKET,))


def _append_new_credits(store: TableStore, name: str, location: str, batch: DataFrame, buckets: int) -> None:
    spark = batch.sparkSession
    fresh = batch.select(*CREDIT_COLUMNS).distinct()
    fresh = fresh.withColumn(
        BUCKET, F.pmod(F.xxhash64(*[F.col(c) for c in CREDIT_COLUMNS]), F.lit(buckets)).cast("int")
    )
    table = f"`{TITLE_MODEL}`.`{name}`"
    if spark.catalog.tableExists(f"{TITLE_MODEL}.{name}"):
        touched = [r[BUCKET] for r in fresh.select(BUCKET).distinct().collect()]
        seen = spark.table(table).where(F.col(BUCKET).isin(touched))
        cond = [fresh[c].eqNullSafe(seen[c]) for c in [*CREDIT_COLUMNS, BUCKET]]
        fresh = fresh.join(seen, cond, "left_anti")
        # One task per bucket (split when large), so a batch adds few files to each.
        fresh = fresh.select(*CREDIT_COLUMNS, BUCKET).hint("rebalance", F.col(BUCKET))
        fresh.write.mode("append").partitionBy(BUCKET).parquet(location)
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        spark.catalog.refreshTable(table)
    else:
        store.ensure_namespace(TITLE_MODEL)
        fresh.write.mode("append").partitionBy(BUCKET).format("parquet").option("path", location).saveAsTable(table)


def stream_credits_ingest(
    spark: SparkSession,
    src_dir: str,
    name: str = "credits_stream",
    files_per_batch: int | None = FILES_PER_BATCH,
    buckets: int = 64,
) -> DataFrame:
    """Append credits of known people arriving as a stream, each distinct credit once; return the sink."""
    store = TableStore(spark)
    path, rows = _source(spark, src_dir, "title_principals", files_per_batch)
    home = _stream_home(store, name, path)
    people = spark.read.schema(schemas.NAME_BASICS).parquet(f"{src_dir.rstrip('/')}/name_basics.parquet")
    known = people.where(F.col("nconst").isNotNull()).select(F.col("nconst").alias("nConst"))
    credits = rows.select(
        F.col("tconst").alias("tConst"), F.col("nconst").alias("nConst"), "job", "characters"
    ).join(known, "nConst", "left_semi")

    def apply(batch: DataFrame, batch_id: int) -> None:
        _append_new_credits(store, name, f"{home}/table", batch, buckets)

    _drop_stale(store, name, f"{home}/table")
    q = (
        credits.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return _stored(store, name, f"{home}/table", CREDIT_COLUMNS, CREDIT_SINK)
