"""File-format jobs: CSV round trips, dump TSV to CSV conversion, and loading jagged CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake import schemas
from filmlake.operators.quality import union_all
from filmlake.sources.csv_files import (
    CSV_READ_OPTIONS,
    NULL_MARKER,
    cast_text,
    field_count,
    multiset_difference,
    read_csv,
    read_tsv_text,
    text_schema,
    typed_from_text,
    write_csv,
    write_tsv,
)
from filmlake.sources.raw import read_table
from filmlake.store import TITLE_STAGING, TableStore, new_run_id, require_checkpoint_dir


# Short lines are padded with NULL; the raw text of any malformed line lands in column _raw.
PERMISSIVE_OPTIONS = {**CSV_READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_raw"}


def _run_folder(store: TableStore, job: str, run_id: str | None) -> str:
    return store.path("_files", job, run_id or new_run_id())


def csv_round_trip(spark: SparkSession, src_dir: str, run_id: str | None = None) -> DataFrame:
    """Write each raw table as headed CSV, read it back under its schema, and count what changed."""
    store = TableStore(spark)
    base = _run_folder(store, "csv_round_trip", run_id)
    rows = []
    for name, schema in schemas.RAW_TABLES.items():
        src = read_table(spark, src_dir, name)
        path = write_csv(src, f"{base}/{name}")
        back = read_csv(spark, path, schema)
        d = multiset_difference(src, back)
        rows.append(d.select(F.lit(name).alias("table"), F.col("n_a").alias("n_written"), F.col("n_b").alias("n_read"), "n_mismatched"))
    return union_all(rows)


def tsv_to_csv(spark: SparkSession, src_dir: str, run_id: str | None = None) -> DataFrame:
    """Write the title tables in dump TSV format, convert each to CSV, and check the CSV read-back.

    ``\\N`` stays literal text through the conversion and becomes NULL only in numeric columns when the
    CSV is read under the declared schema.
    """
    store = TableStore(spark)
    base = _run_folder(store, "tsv_to_csv", run_id)
    rows = []
    for name, schema in schemas.TITLE_TABLES.items():
        src = read_table(spark, src_dir, name)
        tsv = write_tsv(src, f"{base}/tsv/{name}")
        text = read_tsv_text(spark, tsv, schema.fieldNames())
        csv = write_csv(text, f"{base}/csv/{name}")
        back = typed_from_text(read_csv(spark, csv, text_schema(schema)), schema)
        expected = src.select(
            *[
                F.coalesce(F.col(f.name), F.lit(NULL_MARKER)).alias(f.name)
                if isinstance(f.dataType, T.StringType)
                else F.col(f.name)
                for f in schema.fields
            ]
        )
        d = multiset_difference(expected, back)
        rows.append(d.select(F.lit(name).alias("table"), F.col("n_a").alias("n_rows"), F.col("n_b").alias("n_read"), "n_mismatched"))
    return union_all(rows)


def load_jagged_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse CSV whose lines may be short or long: status ok, padded (NULL filled) or rejected.

    All columns of ``schema`` come back as text, as the values of a long line may stand in the wrong columns. The
    parse is checkpointed once, so the loaded rows, the quarantine and the statuses all come from one pass over the
    files.
    """
    require_checkpoint_dir(spark)
    text = spark.read.schema(text_schema(schema, ("_raw",))).options(**PERMISSIVE_OPTIONS).csv(path)
    n = len(schema.fields)
    status = (
        F.when(F.col("_raw").isNull(), F.lit("ok"))
        .when(field_count(F.col("_raw")) > n, F.lit("rejected"))
        .otherwise(F.lit("padded"))
    )
    return text.withColumn("status", status).checkpoint()


def load_jagged_titles(spark: SparkSession, path: str) -> DataFrame:
    """Load title CSV whose lines may be short or long; returns each line's tconst and status.

    Short lines are padded with NULL and stored with the good ones as ``title_staging.title_basics_jagged``; long
    ones are kept apart with their text, as ``title_staging.title_basics_quarantine``.
    """
    store = TableStore(spark)
    parsed = load_jagged_csv(spark, path, schemas.TITLE_BASICS)
    kept = parsed.where(F.col("status") != "rejected").select(*schemas.TITLE_BASICS.fieldNames())
    store.save(TITLE_STAGING, "title_basics_jagged", cast_text(kept, schemas.TITLE_BASICS))
    store.save(
        TITLE_STAGING,
        "title_basics_quarantine",
        parsed.where(F.col("status") == "rejected").select("tconst", F.col("_raw").alias("raw_line")),
    )
    return parsed.select("tconst", "status")
