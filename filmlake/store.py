"""Where jobs keep their results: catalog namespaces of Parquet tables, text dumps and checkpoints.

Tables live under the session's warehouse folder (``spark.sql.warehouse.dir``, or ``filmlake.warehouse``
when set), which on a cluster is shared storage. Each save writes a new folder and then switches the
catalog entry to it, so a rerun after a failure ends with the same rows, never mixes two runs, and never
takes files away from a job that still reads them.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TITLE_STAGING = "title_staging"
TITLE_MODEL = "title_model"
REGIONAL = "regional_catalog"
REPORTING = "reporting"
CSV_STAGING = "csv_staging"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder: the session's ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is used. On a cluster that fails if the warehouse is a
    local folder, which other machines could not read.
    """
    d = checkpoint_dir(spark)
    if not d:
        d = TableStore(spark).path("_checkpoints")
        files = spark._jvm.org.apache.hadoop.fs.Path(d).getFileSystem(spark._jsc.hadoopConfiguration())
        if files.getUri().getScheme() == "file" and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{d} is local to one machine: set spark.checkpoint.dir to a folder that all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def scratch_path(spark: SparkSession) -> str:
    """A new path for an intermediate table in the cluster's shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and return the stored rows.

    Later jobs read the files instead of computing the rows again, a lost executor loses nothing, and the
    planner knows the true size: it broadcasts a small table by itself and splits skewed joins of a large one.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _plain(location: str) -> str:
    """A location without the scheme of local files, so that two spellings of one folder compare equal."""
    return re.sub("^file:/+", "/", location).rstrip("/")


class TableStore:
    """Save DataFrames as catalog tables and write per-run text dumps."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        root = root or spark.conf.get("filmlake.warehouse", None) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
        self.root = root.rstrip("/")
        self._written: list[tuple[str, str, str]] = []

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def ensure_namespace(self, namespace: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.path(namespace + '.db')}'"
        )

    def exists(self, namespace: str, name: str) -> bool:
        """Whether the table is in the catalog, or was stored by a session whose catalog is gone."""
        if self.spark.catalog.tableExists(f"{namespace}.{name}"):
            return True
        saves = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(namespace + ".db", name, "*", "_SUCCESS"))
        return bool(saves.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(saves))

    def save(
        self,
        namespace: str,
        name: str,
        df: DataFrame,
        schema: T.StructType | None = None,
        mode: str = "overwrite",
    ) -> DataFrame:
        """Write ``df`` as table ``namespace.name`` and return the rows written.

        ``mode="overwrite"`` replaces earlier contents (create or replace); ``mode="error"`` fails when
        the table already exists (create once). Each save writes a folder of its own and then points the
        catalog entry at it, so readers of an earlier save keep their files, and the returned DataFrame
        keeps these rows whatever is saved later. Earlier folders stay until ``clean_up`` is called.
        """
        self.ensure_namespace(namespace)
        if schema is not None:
            df = conform(df, schema)
        if mode == "error" and self.exists(namespace, name):
            raise AnalysisException(f"Table {namespace}.{name} already exists")
        location = self.path(namespace + ".db", name, new_run_id())
        df.write.parquet(location)
        self._written.append((namespace, name, location))
        self.point_table(namespace, name, location, schema=df.schema)
        return self.spark.read.schema(df.schema).parquet(location)

    def _versions(self, home: str) -> dict[int, bool]:
        """The numbered versions in folder ``home``, each with whether all its files were written."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(home)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        done = self.spark._jvm.org.apache.hadoop.fs.Path
        return {int(n): files.exists(done(f"{home}/{n}/_SUCCESS")) for n in names if n.isdigit()}

    def current_version(self, home: str) -> str | None:
        """The folder of the newest complete version in ``home``; None before the first one."""
        complete = [n for n, done in self._versions(home).items() if done]
        return f"{home}/{max(complete):08d}" if complete else None

    def save_version(self, namespace: str, name: str, df: DataFrame, home: str) -> DataFrame:
        """Write ``df`` as the next version in ``home`` and point ``namespace.name`` at it; return its rows.

        A version that an earlier run left unfinished is passed over. Earlier versions stay for their readers until
        ``clean_up``.
        """
        location = f"{home}/{max(self._versions(home), default=0) + 1:08d}"
        df.write.parquet(location)
        self._written.append((namespace, name, location))
        self.point_table(namespace, name, location, schema=df.schema)
        return self.spark.read.schema(df.schema).parquet(location)

    def fingerprint(self, paths: list[str]) -> str:
        """A digest of the names, sizes and times of the files at ``paths`` (files or folders); missing ones count too."""
        found = []
        for path in paths:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            system = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
            files = system.listStatus(folder) if system.exists(folder) else []
            found.append((path, sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)))
        return hashlib.sha1(repr(found).encode()).hexdigest()

    def built_from(self, namespace: str, name: str, source: str) -> bool:
        """Whether the table as it is now was marked with ``mark_source`` as built from ``source``."""
        location = self._location(namespace, name)
        if location is None:
            return False
        kept = self.spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.`{name}`").where("key = 'filmlake.source'").collect()
        return bool(kept) and kept[0]["value"] == f"{source} {location}"

    def mark_source(self, namespace: str, name: str, source: str) -> None:
        """Note that the table as it is now was built from ``source``. The note ends with the next save."""
        value = f"{source} {self._location(namespace, name)}"
        self.spark.sql(f"ALTER TABLE `{namespace}`.`{name}` SET TBLPROPERTIES ('filmlake.source' = '{value}')")

    def clean_up(self) -> None:
        """Delete the folders this store wrote that no catalog entry refers to any more.

        Call it once nothing reads the replaced tables. Folders written by other stores are never touched.
        """
        kept = []
        for namespace, name, location in self._written:
            if self._location(namespace, name) == _plain(location):
                kept.append((namespace, name, location))
                continue
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(location)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._written = kept

    def _location(self, namespace: str, name: str) -> str | None:
        """Where the files of a catalog table lie; None when there is no such table."""
        if not self.spark.catalog.tableExists(f"{namespace}.{name}"):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{namespace}`.`{name}`").where("col_name = 'Location'").collect()
        return _plain(rows[0]["data_type"]) if rows else ""

    def register(self, namespace: str, name: str, location: str, partition_by: tuple[str, ...] = ()) -> bool:
        """Make a table stored earlier at ``location`` known to this session's catalog, if it is missing.

        Returns False when nothing is stored there yet.
        """
        if self.spark.catalog.tableExists(f"{namespace}.{name}"):
            if partition_by:
                # A run that stopped early may have written folders that the catalog does not list yet.
                self.spark.sql(f"ALTER TABLE `{namespace}`.`{name}` RECOVER PARTITIONS")
                self.spark.catalog.refreshTable(f"{namespace}.{name}")
            return True
        try:
            schema = self.spark.read.parquet(location).schema
        except AnalysisException:
            return False
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.ensure_namespace(namespace)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({cols}) USING parquet{part} LOCATION '{location}'"
        )
        if partition_by:
            self.spark.sql(f"ALTER TABLE `{namespace}`.`{name}` RECOVER PARTITIONS")
        return True

    def source_home(self, kind: str, name: str, source: str) -> str:
        """A folder for state that belongs to one (job, source) pair, such as a merge target or a stream."""
        tag = hashlib.sha1(source.encode()).hexdigest()[:10]
        return self.path(kind, f"{name}-{tag}")

    def point_table(
        self,
        namespace: str,
        name: str,
        location: str,
        partition_by: tuple[str, ...] = (),
        schema: T.StructType | None = None,
    ) -> None:
        """Make ``namespace.name`` refer to the files at ``location``.

        An entry with the same columns is switched in one catalog step; one with other columns is made
        anew. Entries made here are external, so dropping one never deletes files.
        """
        full = f"`{namespace}`.`{name}`"
        current = self._location(namespace, name)
        if current is not None and current != _plain(location):
            known = [(f.name, f.dataType) for f in self.spark.table(full).schema.fields]
            if schema is not None and not partition_by and known == [(f.name, f.dataType) for f in schema.fields]:
                self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(full)
                return
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        self.register(namespace, name, location, partition_by)

    def dump(self, run_id: str, step: str, label: str, df: DataFrame) -> str:
        """Write the rows of ``df`` as JSON lines under ``_dumps/<run_id>/<step>/<label>``."""
        out = self.path("_dumps", run_id, step, label)
        df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")).write.mode(
            "overwrite"
        ).text(out)
        return out
