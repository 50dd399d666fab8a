"""Tables that change together, published one version after another.

Every attempt at a version writes to folders of its own, and one empty file names the
attempt that counts. Creating that file is the last step, so readers see all tables of
a version or none of them, and whatever a stopped run left behind is never read.
Nothing is overwritten or deleted.

A table is either written whole with each version, or as a log: each version adds the
rows of the keys that changed, and the newest rows of a key count. Now and then a
version holds the whole log, so that readers need not go back further.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

#: Every so many versions a log is written whole.
WHOLE_EVERY = 50

_PLACE = [StructField("version", IntegerType()), StructField("attempt", StringType())]


class Version(NamedTuple):
    number: int
    attempt: str
    label: str


class VersionedTables:
    """The published versions under one folder; `schemas` gives the columns of each table."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]):
        self.spark, self.root, self.schemas = spark, root, schemas

    def _files(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def versions(self) -> list[Version]:
        """All published versions, oldest first."""
        fs, path = self._files(f"{self.root}/published")
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        found = (name.split("~") for name in names if not name.startswith("."))
        return sorted(Version(int(number), attempt, label) for number, attempt, label in found)

    def current(self) -> Version | None:
        return max(self.versions(), default=None)

    def _read(self, name: str, versions: list[Version]) -> DataFrame:
        """The rows that these versions hold of a table, with their version."""
        schema = StructType([*self.schemas[name].fields, *_PLACE])
        if not versions:
            return self.spark.createDataFrame([], schema).drop("attempt")
        paths = [f"{self.root}/{name}/version={v.number}/attempt={v.attempt}" for v in versions]
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
                .parquet(*paths).drop("attempt"))

    def read(self, name: str) -> DataFrame:
        """A table as the current version has it."""
        return self._read(name, self.versions()[-1:]).drop("version")

    def log(self, name: str, whole: bool = False) -> DataFrame:
        """What the versions since the last whole one (or all, if `whole`) hold of a log, with their version."""
        versions = self.versions()
        since = 0 if whole or not versions else versions[-1].number // WHOLE_EVERY * WHOLE_EVERY
        return self._read(name, [v for v in versions if v.number >= since])

    def begin(self) -> Draft:
        """A new attempt at the version after the current one."""
        current = self.current()
        return Draft(self, Version(current.number + 1 if current else 0, uuid.uuid4().hex[:12], ""))


class Draft:
    """An attempt at one version, unseen by readers until it is published."""

    def __init__(self, tables: VersionedTables, version: Version):
        self.tables, self.version = tables, version

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Store a table of this version and return its stored rows."""
        path = f"{self.tables.root}/{name}/version={self.version.number}/attempt={self.version.attempt}"
        rows = df.select(*self.tables.schemas[name].names)
        writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
        writer.parquet(path)
        return self.tables._read(name, [self.version]).drop("version")

    def write_changes(self, name: str, df: DataFrame, keys: list[str], only: DataFrame | None = None) -> DataFrame:
        """Add the new rows of all keys in `df` to a log, and return the log as it is then.

        `df` must have a row for every key that changed. With `only`, a table of some
        columns' values, just the rows that have them are looked up and returned.
        """
        if not self.version.number:
            return self.write(name, df)
        before = self.tables.log(name)
        versioned = lambda rows: rows.withColumn("version", F.lit(self.version.number))
        if self.version.number % WHOLE_EVERY:
            log = before.unionByName(versioned(self.write(name, df)))
        else:
            log = versioned(self.write(name, newest(before.unionByName(versioned(df)), keys)))
        return newest(log if only is None else log.join(only, only.columns, "left_semi"), keys)

    def publish(self, label: str) -> None:
        """Make this the current version, in one step."""
        number, attempt, _ = self.version
        fs, path = self.tables._files(f"{self.tables.root}/published/{number:08d}~{attempt}~{label}")
        fs.create(path, False).close()


def newest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Of every key the rows of the latest version that has it."""
    last = log.groupBy(*keys).agg(F.max("version").alias("version"))
    return log.join(last, [*keys, "version"]).select(*[c for c in log.columns if c != "version"])
