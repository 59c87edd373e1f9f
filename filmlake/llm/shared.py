"""What the corpus operators share: reading a table, sampling by hash and picking rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space of the word and line rules: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def uniform(*columns: Column) -> Column:
    """A fixed pseudo-random number in [0, 1) for each row, from the hash of its columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def bounded_sample(df: DataFrame, rows: int, *by: Column) -> DataFrame:
    """All of ``df`` when it has at most ``rows`` rows, else about that many, chosen by the hash of ``by``."""
    n = df.count()
    return df if n <= rows else df.where(uniform(*by) < rows / n)


def _among(keys: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """One bit per hash of a key, and the condition under which a row's ``column`` has its bit set there.

    There are 32 bits a key, 16 MB at most. Up to 4 million keys, about one other row in 32 has its bit set.
    """
    blocks = min(keys.count() // 1024 + 1, 4096)
    at = F.pmod(F.xxhash64(column), F.lit(blocks << 15))
    bits = keys.select(F.shiftright(at, 15).alias("block"), at.bitwiseAND(F.lit(32767)).alias("bit"))
    bits = bits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(at.bitwiseAND(F.lit(32767)), 3) + 1).cast("int"), F.lit(1))), 16, 10)
    is_set = F.getbit(byte.cast("int"), at.bitwiseAND(F.lit(7)).cast("int")) == 1
    return F.broadcast(bits), (F.shiftright(at, 15) == F.col("block")) & is_set


def maybe_with(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is among ``keys``, and a few others; no row is shuffled.

    ``keys`` is read twice, so it should be a stored table.
    """
    return rows.join(*_among(keys, column), "left_semi")


def only_with(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is among ``keys``, a stored table. Few others are shuffled, however many keys there are."""
    return maybe_with(rows, keys, column).join(keys, column, "left_semi")


def only_without(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is null or not among ``keys``, a stored table without nulls.

    Few of them are shuffled, however many keys there are. ``rows`` is read twice.
    """
    unsure = maybe_with(rows, keys, column).join(keys, column, "left_anti")
    return rows.join(*_among(keys, column), "left_anti").unionByName(unsure)
