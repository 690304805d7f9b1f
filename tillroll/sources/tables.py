"""Named tables: a namespace of Parquet tables at a location the caller chooses."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import warehouse_dir

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class TableStore:
    """Create, fully replace and scan named tables.

    Each table is ``<database>.<name>`` in the session catalog, stored as
    Parquet (or another file format) under ``<location>/<name>``.  Writing
    always replaces the whole table; nothing is appended.  The explicit path
    lets a table be re-registered by a later session and be overwritten even
    when the catalog has forgotten it.
    """

    def __init__(self, spark: SparkSession, location: str, database: str = "retail_mart",
                 fmt: str = "parquet"):
        for ident in (database,):
            if not _IDENTIFIER.match(ident):
                raise ValueError(f"not a plain identifier: {ident!r}")
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        self.fmt = fmt
        self.made: dict[str, list[str]] = {}  # version folders that this store wrote, by table
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def for_session(cls, spark: SparkSession, database: str = "retail_mart") -> "TableStore":
        """A store under the session's warehouse folder."""
        return cls(spark, f"{warehouse_dir(spark)}/{database}", database)

    def qualified(self, name: str) -> str:
        if not _IDENTIFIER.match(name):
            raise ValueError(f"not a plain table name: {name!r}")
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Create or fully replace table ``name``; returns exactly the rows written.

        Every write makes a new version folder, which counts once it is
        complete, so readers and writers of the same table do not disturb each
        other.  Earlier versions stay until :meth:`remove_earlier`.
        """
        folder = f"{self.path(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.format(self.fmt).partitionBy(*partition_by)
        if self.fmt == "parquet":
            writer = writer.option("compression", "zstd")
        writer.save(folder)
        self.made.setdefault(name, []).append(folder)
        self._point(name, folder)
        return self.spark.read.format(self.fmt).load(folder)

    def _point(self, name: str, folder: str) -> None:
        """Let the catalog's table of this name show the version in ``folder``.

        A table whose columns stay the same moves in one step, so SQL readers
        find the old or the new version.  One that gets other columns or is
        partitioned has to be registered anew.
        """
        table, new = self.qualified(name), self.spark.read.format(self.fmt).load(folder)
        if self.exists(name):
            described = {r["col_name"] for r in self.spark.sql(f"DESCRIBE {table}").collect()}
            if self.spark.table(table).dtypes == new.dtypes and "# Partition Information" not in described:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
                self.spark.catalog.refreshTable(table)
                return
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {self.fmt} LOCATION '{folder}'")
        if self.spark.sql(f"DESCRIBE {table}").where("col_name = '# Partition Information'").count():
            self.spark.catalog.recoverPartitions(f"{self.database}.{name}")

    def versions(self, name: str) -> list[str]:
        """Folders of the complete versions of a table, oldest first."""
        path, files = self._files(self.path(name))
        folders = [v.getPath() for v in files.listStatus(path) if v.isDirectory()] if files.exists(path) else []
        return sorted(v.toString() for v in folders if files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS")))

    def _files(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def latest(self, name: str) -> str:
        """Folder of the newest complete version of a table."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name} has no complete version under {self.path(name)}")
        return versions[-1]

    def remove_earlier(self, name: str) -> list[str]:
        """Remove the versions before the newest one that this store wrote itself.

        Queries that still read them fail, so call it when none do.  Returns the
        earlier versions that other runs wrote; they stay.
        """
        newest = self.latest(name)
        for folder in [f for f in self.made.get(name, []) if f.rsplit("/", 1)[1] != newest.rsplit("/", 1)[1]]:
            path, files = self._files(folder)
            files.delete(path, True)
            self.made[name].remove(folder)
        return [v for v in self.versions(name) if v != newest]

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        """Scan the newest complete version of table ``name``, whoever is writing it."""
        return self.spark.read.format(self.fmt).load(self.latest(name))
