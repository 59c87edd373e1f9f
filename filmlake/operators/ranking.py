"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which should be total), numbered 1..k.

    Spark plans a row-number filter as a window group limit: a partial top-k runs on each input
    partition before the shuffle, so even a group holding a third of all rows sends at most k rows per
    map task to the task that ranks it.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
