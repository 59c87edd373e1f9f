"""Normalisation operators: explode list columns, filter by parent keys, label unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.text import split_list


def explode_list(
    df: DataFrame,
    column: str,
    alias: str,
    keep: Iterable[str] = (),
    sep: str = ",",
    skip_first: str | None = None,
) -> DataFrame:
    """One row per token of a delimited text column, next to the ``keep`` columns.

    The whole text is stripped of outer white space and split on every ``sep``; empty, repeated and
    padded tokens are kept. NULL yields no row. With ``skip_first``, a list whose first token equals it
    (for example the ``\\N`` placeholder) yields no rows at all.
    """
    tokens = split_list(column, sep)
    out = df.select(*keep, tokens.alias("__tokens"))
    if skip_first is not None:
        out = out.where(F.get(F.col("__tokens"), 0) != F.lit(skip_first))
    return out.select(*keep, F.explode("__tokens").alias(alias))


def key_set(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """The non-NULL values of one key column (duplicates allowed; semi-joins ignore them)."""
    c = F.col(column)
    return df.where(c.isNotNull()).select(c.alias(alias or column))


def keep_with_parent(child: DataFrame, child_key: str, parent_keys: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key equals at least one parent key: an exact-match left semi-join.

    Spark broadcasts the key side only when its measured size is under the broadcast threshold and
    otherwise sort-merges; adaptive execution splits a hot child key across tasks.
    """
    return child.join(parent_keys, child[child_key] == parent_keys[parent_key], "left_semi")


def drop_with_parent(child: DataFrame, child_key: str, parent_keys: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL key equal to no parent key (orphans); NULL parent keys hide nothing."""
    c = child.where(child[child_key].isNotNull())
    return c.join(parent_keys, c[child_key] == parent_keys[parent_key], "left_anti")


def _rows_and_nulls(parent: DataFrame, key: str) -> tuple[int, int]:
    return tuple(parent.agg(F.count(F.lit(1)), F.count_if(F.col(key).isNull())).first())


def not_in(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """SQL ``child_key NOT IN (SELECT parent_key FROM parent)``, with its NULL rules.

    An empty parent keeps every child row; one NULL among the parent keys empties the result; otherwise
    NULL child keys are dropped along with the matched ones. The NULL test is a one-row aggregate, so the
    anti-join itself can sort-merge instead of broadcasting the parent.
    """
    rows, nulls = _rows_and_nulls(parent, parent_key)
    if rows == 0:
        return child
    if nulls > 0:
        return child.limit(0)
    return drop_with_parent(child, child_key, parent.select(parent_key), parent_key)


def values_not_in(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """The distinct values of the rows that ``not_in`` keeps: (value, n_rows), with the child rows that hold each."""
    rows, nulls = _rows_and_nulls(parent, parent_key)
    if rows > 0 and nulls == 0:
        return missing_values(child, child_key, parent, parent_key)
    values = child.groupBy(F.col(child_key).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return values if rows == 0 else values.limit(0)


def missing_values(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """The non-NULL child values equal to no parent value: (value, n_rows), with the child rows that hold each.

    Both sides are counted together, so no task has to hold or sort all rows of a common value, as in a join.
    """
    mine, theirs = F.lit(1).alias("mine"), F.lit(None).cast("int").alias("mine")
    both = child.select(F.col(child_key).alias("value"), mine).union(parent.select(F.col(parent_key), theirs)).where("value is not null")
    counts = both.groupBy("value").agg(F.count("mine").alias("n_rows"), F.count(F.lit(1)).alias("n_all"))
    return counts.where("n_rows = n_all").select("value", "n_rows")


def tagged_union(parts: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Concatenate DataFrames by column name, labelling each row with the key of its part."""
    frames = [df.withColumn(tag, F.lit(label)) for label, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
