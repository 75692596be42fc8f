"""Versioned tables with atomic, crash-safe commits.

Every write is a plain Spark write to a new directory, ``<table>/saved=<version>-<attempt>``. It is
committed only once an empty marker file of the same name exists in ``<table>/_commits``. Readers
therefore never see a partial version, a version written twice is read only once, and nothing is ever
deleted or modified in place.
"""

import json
import uuid
from collections.abc import Container, Iterable, Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class VersionedTable:
    """A table of numbered versions, stored as Parquet or, if ``delimited``, as CSV with a header."""

    keys: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        delimited: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._delimited = delimited
        self._format = (
            {"format": "csv", "header": True} if delimited else {"format": "parquet"}
        )
        self._commits = _CommitLog(spark, path)

    def versions(self) -> dict[int, str]:
        """Map each committed version number to its commit ID, oldest first."""
        return {
            int(commit_id.partition("-")[0]): commit_id
            for commit_id in self._commits.names()
        }

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def _commit(self, df: DataFrame, version: int | None) -> DataFrame:
        """Commit ``df`` as ``version`` (the next version by default) and return the saved rows."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        commit_id = f"{version:09d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.partitionBy(self._partition_by)
        writer.save(f"{self.path}/saved={commit_id}", **self._format)
        metadata = {
            "kind": type(self).__name__,
            "keys": self.keys,
            "delimited": self._delimited,
        }
        self._commits.add(commit_id, {**metadata, "schema": df.schema.jsonValue()})
        return self._load([commit_id]).drop("saved")

    def _load(self, commit_ids: Sequence[str]) -> DataFrame:
        """Read the given commits, with each row's commit ID in the ``saved`` column."""
        schema = StructType.fromJson(self._commits.about(commit_ids)["schema"]).add(
            "saved", "string"
        )
        paths = [f"{self.path}/saved={commit_id}" for commit_id in commit_ids]
        df = self.spark.read.load(
            paths, schema=schema, basePath=self.path, **self._format
        )
        return df.select(*schema.names)


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot that replaces the previous one."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the saved rows."""
        return self._commit(df, None)

    def location(self) -> str:
        """Return the latest committed version's directory, which any Parquet or CSV reader can open."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return f"{self.path}/saved={versions[max(versions)]}"

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._load(list(self.versions().values())[-1:]).drop("saved")


class AppendTable(VersionedTable):
    """A table in which each version appends rows."""

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` and return the saved rows. Replaying a version is idempotent."""
        return self._commit(df, version)

    def read(self, versions: Container[int] | None = None) -> DataFrame:
        """Read the given versions, or all versions by default."""
        commit_ids = [
            commit_id
            for v, commit_id in self.versions().items()
            if versions is None or v in versions
        ]
        return self._load(commit_ids).drop("saved")


class KeyedTable(VersionedTable):
    """A table in which each version replaces all rows for the keys it contains. Keys must be non-null.

    Most versions are deltas. Every ``FULL_EVERY``-th version is a full snapshot, which limits the
    number of versions to merge on read.
    """

    FULL_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Iterable[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, partition_by)
        self.keys = list(keys)

    def upsert(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Upsert the changes and return the rows saved in this version. Versions must not decrease."""
        if version % self.FULL_EVERY == 0 and self.exists():
            current_df = self.read().withColumn("saved", F.lit(0))
            changes_df = self._newest(
                current_df.unionByName(changes_df.withColumn("saved", F.lit(1)))
            )
        return self._commit(changes_df, version)

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        versions = self.versions()
        base_version = max((v for v in versions if v % self.FULL_EVERY == 0), default=0)
        commit_ids = [
            commit_id
            for version, commit_id in versions.items()
            if version >= base_version
        ]
        base_df = self._load(commit_ids[:1]).drop("saved")
        if len(commit_ids) == 1:
            return base_df
        # When the deltas are small, Spark broadcasts their keys and avoids shuffling the base snapshot.
        changes_df = self._load(commit_ids[1:])
        return self._newest(changes_df).unionByName(
            base_df.join(changes_df, self.keys, "left_anti")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("saved"))
        )
        return (
            df.withColumn("_age", version_rank).filter("_age = 1").drop("_age", "saved")
        )


def read_current_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a versioned table of any type. Safe while a job is writing to it."""
    commit_log = _CommitLog(spark, path)
    metadata = commit_log.about(commit_log.names())
    if metadata["kind"] == KeyedTable.__name__:
        return KeyedTable(spark, path, metadata["keys"]).read()
    table_class = (
        AppendTable if metadata["kind"] == AppendTable.__name__ else SnapshotTable
    )
    return table_class(spark, path, delimited=metadata["delimited"]).read()


class _CommitLog:
    """A log of a table's committed versions, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self.table_path = table_path
        self._path = partial(spark._jvm.org.apache.hadoop.fs.Path, table_path)
        self._files = self._path().getFileSystem(spark._jsc.hadoopConfiguration())
        self._names: list[str] = []

    def names(self) -> list[str]:
        commits_dir = self._path("_commits")
        entries = (
            self._files.listStatus(commits_dir)
            if self._files.exists(commits_dir)
            else []
        )
        # The log is append-only, so the cached IDs need refreshing only when the commit count changes.
        if len(entries) != len(self._names):
            self._names = [entry.getPath().getName() for entry in entries]
        return sorted(self._names)

    def add(self, commit_id: str, metadata: dict) -> None:
        with closing(
            self._files.create(self._path(f"saved={commit_id}/_about.json"), False)
        ) as file:
            file.write(json.dumps(metadata).encode())
        self._files.createNewFile(self._path(f"_commits/{commit_id}"))
        self._names.append(commit_id)

    def about(self, commit_ids: Sequence[str]) -> dict:
        """Read the table metadata from the last of the given commits."""
        if not commit_ids:
            raise FileNotFoundError(f"no complete table at {self.table_path}")
        with closing(
            self._files.open(self._path(f"saved={commit_ids[-1]}/_about.json"))
        ) as file:
            return json.loads(file.readAllBytes())
