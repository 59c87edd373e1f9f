"""One settled row per title out of versions that contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns on which versions may differ, by code point.
SETTLED = ["endYear", "genres", "primaryTitle", "runtimeMinutes", "startYear", "titleType"]


def _given(column: str):
    """The column's value, NULL where the version says nothing."""
    return F.nullif(F.col(column), F.lit("")) if column == "genres" else F.col(column)


def title_master(titles: DataFrame) -> DataFrame:
    """One row per tConst of the modelled titles, with the values on which all versions that give one agree.

    Where versions hold different values, the result is NULL and ``disputed`` lists the column. Versions agree exactly
    when their smallest value equals their largest, so one aggregate with partial results per task settles all columns.
    """
    ends = [f(_given(c)).alias(f"{end}_{c}") for c in SETTLED for end, f in (("low", F.min), ("high", F.max))]
    found = titles.groupBy("tConst").agg(F.count(F.lit(1)).alias("n_versions"), *ends)
    agreed = [F.when(F.col(f"low_{c}") == F.col(f"high_{c}"), F.col(f"low_{c}")).alias(c) for c in titles.columns if c in SETTLED]
    disputed = F.array_compact(F.array(*[F.when(F.col(f"low_{c}") != F.col(f"high_{c}"), F.lit(c)) for c in SETTLED]))
    return found.select("tConst", *agreed, disputed.alias("disputed"), "n_versions")


def disputed_values(titles: DataFrame, master: DataFrame) -> DataFrame:
    """(tConst, column, value): every value that a version gives for a disputed column, as text, once each."""
    open_titles = master.where(F.size("disputed") > 0).select("tConst", "disputed")
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), _given(c).cast("string").alias("value")) for c in SETTLED]))
    rows = titles.join(open_titles, "tConst").select("tConst", "disputed", values)
    return rows.where(F.col("value").isNotNull() & F.array_contains("disputed", F.col("column"))).drop("disputed").distinct()
