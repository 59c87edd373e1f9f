"""Keep one current row per key: reduce update rows by a "newest wins" order and merge them into a table.

Each merge reduces the stored rows and the update rows together, in one shuffle, and writes the result as the next
version of the table. The version counts only once all its files are there, so a merge that is stopped at any point
leaves the one before in force, and running it again loses and doubles nothing. The reduction is a max over a
struct, which is associative, commutative and idempotent: applying the same rows again, in any order or batching,
leaves the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.store import TableStore


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is largest by ``order`` (then by the remaining columns)."""
    others = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *others]])).alias("__best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__best.{c}").alias(c) for c in [*order, *others]])


def merge_latest(
    store: TableStore,
    namespace: str,
    name: str,
    updates: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    path: str | None = None,
) -> DataFrame:
    """Merge ``updates`` into table ``namespace.name`` keeping the newest row per key; return the table.

    New keys are inserted, existing keys keep whichever row is newer. ``path`` is the folder of the table's
    versions (default: the namespace folder). One merge at a time may write to it.
    """
    home = path or store.path(namespace + ".db", name)
    rows = updates.select(*columns)
    current = store.current_version(home)
    if current is not None:
        rows = updates.sparkSession.read.schema(rows.schema).parquet(current).unionByName(rows)
    return store.save_version(namespace, name, latest_per_key(rows, key, order).select(*columns), home)
