"""Read the raw catalogue tables under their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from filmlake import schemas


def read_table(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    """One raw table, ``<src_dir>/<name>.parquet`` (a file or folder) or else ``<src_dir>/<name>``,
    read under its declared schema.

    A stored column whose type does not fit the declared one fails the read instead of becoming NULL.
    """
    schema = (schemas.RAW_TABLES | schemas.SIDE_TABLES)[name]
    base = src_dir.rstrip("/")
    try:
        return spark.read.schema(schema).parquet(f"{base}/{name}.parquet")
    except AnalysisException:
        return spark.read.schema(schema).parquet(f"{base}/{name}")


class RawTables:
    """Lazy handles on the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, src_dir: str):
        self.spark = spark
        self.src_dir = src_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.src_dir, name)

    @cached_property
    def name_basics(self) -> DataFrame:
        return self.table("name_basics")

    @cached_property
    def title_basics(self) -> DataFrame:
        return self.table("title_basics")

    @cached_property
    def title_crew(self) -> DataFrame:
        return self.table("title_crew")

    @cached_property
    def title_principals(self) -> DataFrame:
        return self.table("title_principals")

    @cached_property
    def title_ratings(self) -> DataFrame:
        return self.table("title_ratings")

    @cached_property
    def regional_films(self) -> DataFrame:
        return self.table("regional_films")

    @cached_property
    def regional_actors(self) -> DataFrame:
        return self.table("regional_actors")

    @cached_property
    def regional_actresses(self) -> DataFrame:
        return self.table("regional_actresses")

    @cached_property
    def regional_actor_debuts(self) -> DataFrame:
        return self.table("regional_actor_debuts")


class TableSet:
    """Raw tables taken from a catalog namespace (for example a staging namespace) instead of files."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
