"""Versioned tables with idempotent writes, so a retried or resumed job never duplicates data.

A table is a directory of numbered, immutable versions. ``batch=N`` appends to earlier versions, and
``snapshot=N`` supersedes them all, including ``batch=N``. Writing an existing version is a no-op, and
a job can read a table as it was before the version it is writing. Together these make every
micro-batch safe to replay.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillwork.plans.joins import join_on, union_by_name
from rillwork.sinks.folders import Folder

BATCH = "batch"
SNAPSHOT = "snapshot"

_VERSION_PATTERN = re.compile(rf"({BATCH}|{SNAPSHOT})=(-?\d+)")
_KEYS_FILE = "_keys.json"
_TOMBSTONE_COL = "_removed"
_BUCKET_COL = "_bucket"
_MAX_BUCKETS_IN_FILTER = 1024


class TableVersion(NamedTuple):
    number: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.kind}={self.number}"


class Table:
    """A Parquet table that supports append and overwrite. Any Parquet reader can open it if it is append-only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema: StructType | None = None

    def versions(self, before: int | None = None) -> list[TableVersion]:
        all_versions = [
            TableVersion(int(m[2]), m[1])
            for m in map(_VERSION_PATTERN.fullmatch, self.folder.names())
            if m
        ]
        return sorted(
            version
            for version in all_versions
            if before is None or version.number < before
        )

    def current(self, before: int | None = None) -> list[TableVersion]:
        """Return the active versions: the latest snapshot, if any, and the batches after it."""
        versions = self.versions(before)
        snapshot_indices = [
            index for index, version in enumerate(versions) if version.kind == SNAPSHOT
        ]
        return versions[snapshot_indices[-1] :] if snapshot_indices else versions

    def next_number(self) -> int:
        return max((version.number for version in self.versions()), default=-1) + 1

    def append(self, df: DataFrame, version_number: int) -> bool:
        return self._publish(df, TableVersion(version_number, BATCH))

    def replace(self, df: DataFrame, version_number: int) -> bool:
        """Publish a snapshot, and delete versions written by this instance that predate the previous snapshot.

        The previous snapshot and its batches are retained for in-flight readers and batch replays.
        """
        written = self._publish(df, TableVersion(version_number, SNAPSHOT))
        retained_versions = self.current(before=version_number)
        for version in (
            self.versions(before=retained_versions[0].number)
            if retained_versions
            else []
        ):
            self.folder.discard_own(version.name)
        return written

    def read(self, before: int | None = None) -> DataFrame | None:
        """Return the table's rows, or None if nothing has been written."""
        versions = self.current(before)
        return (
            self._load([self.folder.location(version.name) for version in versions])
            if versions
            else None
        )

    def read_version(self, version: TableVersion) -> DataFrame:
        return self._load([self.folder.location(version.name)])

    def read_batches(self, versions: Sequence[TableVersion] | None = None) -> DataFrame:
        """Return the appended rows, with their version number in the ``batch`` partition column."""
        locations = [
            self.folder.location(version.name) for version in versions or self.current()
        ]
        df = self._reader().option("basePath", self.folder.path).parquet(*locations)
        return df.withColumn(BATCH, F.col(BATCH).cast("bigint"))

    def _publish(self, df: DataFrame, version: TableVersion) -> bool:
        self._schema = df.schema
        return self.folder.publish(
            version.name, lambda location: self._save(df, location)
        )

    def _reader(self):
        return self.spark.read.schema(self._schema) if self._schema else self.spark.read

    def _save(self, df: DataFrame, location: str) -> None:
        df.write.parquet(location)

    def _load(self, locations: list[str]) -> DataFrame:
        return self._reader().parquet(*locations)


class KeyedTable:
    """A merge-on-read table in which upserting a key replaces all of its existing rows.

    An upsert writes only the changed keys. Every ``compact_every`` upserts, the changes are
    compacted into a new snapshot to keep reads cheap. Snapshot files are sorted by a hash of the
    key, so a lookup of a few keys reads only a few Parquet pages per file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 10,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self._table = Table(spark, path)

    def exists(self) -> bool:
        return bool(self._table.versions())

    def next_number(self) -> int:
        return self._table.next_number()

    def upsert(
        self, df: DataFrame, version_number: int, removed: str | None = None
    ) -> bool:
        """Upsert ``df`` as ``version_number``. A row whose ``removed`` column is true deletes its key.

        ``df`` is evaluated once, or not at all if the version already exists. Return whether it was written.
        """
        if any(version.number == version_number for version in self._table.versions()):
            return False
        self._table.folder.publish_json(_KEYS_FILE, {"keys": self.keys})
        changes_df = (
            df.withColumnRenamed(removed, _TOMBSTONE_COL)
            if removed
            else df.withColumn(_TOMBSTONE_COL, F.lit(False))
        )
        changes_df = changes_df.withColumn(_BUCKET_COL, F.hash(*self.keys))
        prior_versions = self._table.current(before=version_number)
        if not prior_versions:
            return self._table.replace(
                changes_df.filter(f"NOT {_TOMBSTONE_COL}").sortWithinPartitions(
                    _BUCKET_COL
                ),
                version_number,
            )
        self._table.append(changes_df, version_number)
        if len(prior_versions) >= self.compact_every:
            self._table.replace(
                self._resolve(
                    [*prior_versions, TableVersion(version_number, BATCH)]
                ).sortWithinPartitions(_BUCKET_COL),
                version_number,
            )
        return True

    def read(self, before: int | None = None) -> DataFrame | None:
        """Return the table's rows, or None if nothing has been written."""
        df = self._resolve(self._table.current(before))
        return None if df is None else df.drop(_TOMBSTONE_COL, _BUCKET_COL)

    def look_up(
        self, keys_df: DataFrame, before: int | None = None
    ) -> DataFrame | None:
        """Return the stored rows for the keys in ``keys_df``, or None if nothing has been written."""
        versions = self._table.current(before)
        if not versions:
            return None
        schema = self._table.read_version(versions[0]).schema
        keys_df = keys_df.select(*self.keys).distinct()
        hashes_df = keys_df.select(
            F.hash(*[F.col(key).cast(schema[key].dataType) for key in self.keys])
        )
        buckets = [bucket for (bucket,) in hashes_df.take(_MAX_BUCKETS_IN_FILTER + 1)]
        use_bucket_filter = 0 < len(buckets) <= _MAX_BUCKETS_IN_FILTER
        df = self._resolve(
            versions,
            (
                f"{_BUCKET_COL} IN ({', '.join(map(str, buckets))})"
                if use_bucket_filter
                else "true"
            ),
        )
        return join_on(df.drop(_TOMBSTONE_COL, _BUCKET_COL), keys_df, self.keys, "semi")

    def _resolve(
        self, versions: list[TableVersion], predicate: str = "true"
    ) -> DataFrame | None:
        if not versions:
            return None
        snapshot, *batches = versions
        snapshot_df = self._table.read_version(snapshot).filter(predicate)
        if not batches:
            return snapshot_df
        recency_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(BATCH))
        )
        changes_df = self._table.read_batches(batches).filter(predicate)
        unchanged_df = join_on(
            snapshot_df, changes_df.select(*self.keys), self.keys, "anti"
        )
        latest_df = changes_df.withColumn("_age", recency_rank).filter(
            f"_age = 1 AND NOT {_TOMBSTONE_COL}"
        )
        return union_by_name(unchanged_df, latest_df.drop("_age", BATCH))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the ``Table`` or ``KeyedTable`` at ``path``."""
    key_metadata = Folder(spark, path).read_json(_KEYS_FILE)
    df = (
        KeyedTable(spark, path, key_metadata["keys"])
        if key_metadata
        else Table(spark, path)
    ).read()
    if df is None:
        raise FileNotFoundError(f"no table has been written to {path}")
    return df
