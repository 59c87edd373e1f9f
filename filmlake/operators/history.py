"""A table kept as one full version and the changes since, so that an update writes only what differs.

``<home>/full/<n>`` holds all rows as of update n, ``<home>/changes/<n>`` the new rows of every key that update n
changed, or one row without values for a key that is gone. An update counts once its files are complete, so one that
stops half-way leaves the rows before it in force and can be run again. Files of unchanged rows are never rewritten,
until more than ``FOLD`` changes have gathered and the next update folds them into a full version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.store import TableStore

FOLD = 20


class TableHistory:
    """The rows of one table, found and updated by ``key``, which is never null, under the folder ``home``. One update at a time may run."""

    def __init__(self, store: TableStore, home: str, key: str):
        self.store, self.home, self.key = store, home, key

    def _complete(self, kind: str) -> list[int]:
        return sorted(n for n, done in self.store._versions(f"{self.home}/{kind}").items() if done)

    def _read(self, kind: str, version: int) -> DataFrame:
        return self.store.spark.read.parquet(f"{self.home}/{kind}/{version}")

    def read(self) -> DataFrame | None:
        """The current rows; None before the first update."""
        full = self._complete("full")
        base = self._read("full", full[-1]) if full else None
        later = [n for n in self._complete("changes") if not full or n > full[-1]]
        if not later:
            return base
        changes = reduce(DataFrame.unionByName, [self._read("changes", n).withColumn("version", F.lit(n)) for n in later])
        # All rows that the newest change of a key brought.
        newest = F.max("version").over(Window.partitionBy(self.key))
        rows = changes.withColumn("newest", newest).where("version = newest and change != 'removed'").drop("version", "newest", "change")
        return rows if base is None else base.join(changes.select(self.key), self.key, "left_anti").select(*base.columns).unionByName(rows)

    def changed_keys(self, rows: DataFrame) -> DataFrame:
        """(key, change) of every key whose set of rows differs in ``rows``: added, removed or changed."""
        now = rows.select("*", F.lit(False).alias("old"), F.lit(True).alias("new"))
        before = self.read()
        if before is not None:
            now = now.unionByName(before.select("*", F.lit(True).alias("old"), F.lit(False).alias("new")))
        # Grouping takes NULLs as equal; a row in both sets is old and new.
        each = now.groupBy(*rows.columns).agg(F.max("old").alias("old"), F.max("new").alias("new"))
        keys = each.groupBy(self.key).agg(F.max("old").alias("old"), F.max("new").alias("new"), F.max(F.col("old") != F.col("new")).alias("differs"))
        kind = F.when(~F.col("old"), "added").when(~F.col("new"), "removed").otherwise("changed")
        return keys.where("differs").select(self.key, kind.alias("change"))

    def update(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the current rows; returns (key, change) of the keys that differ from before."""
        keys = self.changed_keys(rows)
        full, changes = self._complete("full"), self._complete("changes")
        number = max([0, *self.store._versions(f"{self.home}/changes"), *full]) + 1
        changed = keys.join(rows, self.key, "left").select(*rows.columns, "change")
        changed.write.parquet(f"{self.home}/changes/{number}")
        if len([n for n in changes if not full or n > full[-1]]) >= FOLD:
            self.read().write.parquet(f"{self.home}/full/{number}")
        return self._read("changes", number).select(self.key, "change").distinct()
