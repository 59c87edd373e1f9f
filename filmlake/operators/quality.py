"""Data-quality operators: candidate keys, key claims, orphans, list columns, functional dependencies.

Each returns a small report DataFrame. Every check is one aggregate over its input (one scan, with
partial aggregation before any shuffle); none collects rows to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.operators.normalize import missing_values


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _lit_str(v: str):
    return F.lit(v).cast(T.StringType())


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, exact distinct non-NULL values, NULLs, and whether it could be a key."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_distinct(F.col(c)).alias(f"d{i}"), F.count_if(F.col(c).isNull()).alias(f"z{i}")]
    s = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(_lit_str(c).alias("column"), F.col(f"d{i}").alias("n_distinct"), F.col(f"z{i}").alias("n_null"))
            for i, c in enumerate(cols)
        ]
    )
    out = s.select("n_rows", F.inline(rows))
    return out.select(
        _lit_str(table).alias("table"),
        "column",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        F.col("n_null").cast("long").alias("n_null"),
        ((F.col("n_distinct") == F.col("n_rows")) & (F.col("n_null") == 0)).alias("is_key"),
    )


def column_values(df: DataFrame, table: str) -> DataFrame:
    """Unpivot ``df`` into (table, column, value) rows, values as text."""
    cells = [F.struct(_lit_str(c).alias("column"), F.col(c).cast("string").alias("value")) for c in df.columns]
    return df.select(F.inline(F.array(*cells))).select(_lit_str(table).alias("table"), "column", "value")


def approx_profile(values: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (table, column) of unpivoted values: rows, NULLs and a HyperLogLog++ distinct estimate.

    The aggregation is grouped by column, so every map task sends one small sketch per column to the
    shuffle, however large the tables.
    """
    s = values.groupBy("table", "column").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.approx_count_distinct("value", rsd).alias("d"),
    )
    return s.select(
        "table",
        "column",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_null").cast("long").alias("n_null"),
        F.col("d").cast("double").alias("n_distinct_approx"),
        ((F.col("d") >= F.lit(0.95) * F.col("n_rows")) & (F.col("n_null") == 0)).alias("maybe_key"),
    )


def key_check(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row: does ``column`` hold a distinct, non-NULL value in every row?"""
    c = F.col(column)
    s = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(c).alias("n_distinct"),
        F.count_if(c.isNull()).alias("n_null"),
    )
    return s.select(
        _lit_str(table).alias("table"),
        _lit_str(column).alias("column"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        F.col("n_null").cast("long").alias("n_null"),
        ((F.col("n_distinct") == F.col("n_rows")) & (F.col("n_null") == 0)).alias("ok"),
    )


def composite_key_check(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row: are the tuples of ``columns`` distinct? Tuples holding NULL count; NULL equals NULL."""
    s = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in columns])).alias("n_distinct"),
    )
    return s.select(
        _lit_str(table).alias("table"),
        _lit_str(",".join(columns)).alias("columns"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        (F.col("n_distinct") == F.col("n_rows")).alias("ok"),
    )


def orphan_values(
    child: DataFrame, child_name: str, child_col: str, parent: DataFrame, parent_name: str, parent_col: str
) -> DataFrame:
    """Non-NULL child values equal to no parent value, with the number of child rows holding each."""
    return missing_values(child, child_col, parent, parent_col).select(
        _lit_str(child_name).alias("child"),
        _lit_str(child_col).alias("child_column"),
        _lit_str(parent_name).alias("parent"),
        _lit_str(parent_col).alias("parent_column"),
        F.col("value").cast("string").alias("orphan"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def orphan_row_count(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: the number of child rows whose non-NULL value has no parent."""
    lost = missing_values(child, child_col, parent, parent_col)
    return lost.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_orphan_rows"))


def list_columns(df: DataFrame, table: str, sep: str = ",") -> DataFrame:
    """Per string column: values, values holding more than one ``sep``-separated item, most items."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for i, c in enumerate(cols):
        items = F.length(F.col(c)) - F.length(F.replace(F.col(c), F.lit(sep), F.lit(""))) + 1
        aggs += [
            F.count(F.col(c)).alias(f"v{i}"),
            F.count_if(items > 1).alias(f"m{i}"),
            F.max(items).alias(f"x{i}"),
        ]
    s = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                _lit_str(c).alias("column"),
                F.col(f"v{i}").cast("long").alias("n_values"),
                F.col(f"m{i}").cast("long").alias("n_multi"),
                F.col(f"x{i}").cast("long").alias("max_items"),
            )
            for i, c in enumerate(cols)
        ]
    )
    out = s.select(F.inline(rows))
    return out.select(
        _lit_str(table).alias("table"), "column", "n_values", "n_multi", "max_items", (F.col("n_multi") > 0).alias("is_list")
    )


def dependency_violations(df: DataFrame, table: str, determinant: str, dependents: Sequence[str]) -> DataFrame:
    """Values of ``determinant`` whose rows carry more than one distinct tuple of ``dependents``."""
    x = F.col(determinant)
    g = (
        df.where(x.isNotNull())
        .groupBy(x.alias("__x"))
        .agg(F.count_distinct(F.struct(*[F.col(c) for c in dependents])).alias("n_values"))
        .where(F.col("n_values") > 1)
    )
    return g.select(
        _lit_str(table).alias("table"),
        _lit_str(determinant).alias("determinant"),
        F.col("__x").cast("string").alias("value"),
        F.col("n_values").cast("long").alias("n_values"),
    )
