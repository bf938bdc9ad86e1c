"""Versioned Parquet tables with idempotent writes.

Each version is a plain Parquet directory that is committed once its ``_SUCCESS`` marker exists. Streams use the batch
ID as the version, so a batch replayed after a crash is written exactly once. A table supports one writer at a time
and is permanently tied to a single checkpoint.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditgrove.execution import create_local_dataframe
from creditgrove.operators.groups import latest_per_key
from creditgrove.sources import files
from creditgrove.sources.tables import (
    SUCCESS_MARKER,
    has_success_marker,
    write_with_success_marker,
)

VERSIONS_PER_SNAPSHOT = 100


class VersionedTable:
    """An append-only table that is read as the union of its versions.

    If ``schema`` is given, only its columns are stored and the table can be read before the first write. Each
    version can be partitioned by one of those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def write(self, rows: DataFrame, version: int | None = None) -> int:
        """Write the rows as ``version`` (by default the next version) and return the version number.

        Rewriting the latest version leaves the table unchanged.
        """
        if version is None:
            version = self.newest_version() + 1
        if not self._has(version):
            columns = (
                StructType.fromDDL(self.schema).names if self.schema else rows.columns
            )
            write_with_success_marker(
                rows.select(*columns), self._folder(version), self.partition_by
            )
        elif self._has(version + 1):
            raise ValueError(
                f"{self.path} is already past version {version}; it belongs to another checkpoint"
            )
        else:
            # A stateful stream only commits the state of a replayed batch if the batch is fully consumed.
            rows.write.format("noop").mode("overwrite").save()
        return version

    def read(self, max_version: int | None = None) -> DataFrame:
        """Read the current table, or the table as of ``max_version``."""
        return self._scan(self._finished("version", max_version)).drop("version")

    def read_version(self, version: int) -> DataFrame:
        """Read the rows written in a single version. Version -1 precedes the first write and is empty."""
        return self._scan([version] if version >= 0 else []).drop("version")

    def newest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._finished("version"), default=-1)

    def _folder(self, version: int, kind: str = "version") -> str:
        return f"{self.path}/{kind}={version}"

    def _has(self, version: int, kind: str = "version") -> bool:
        return has_success_marker(self.spark, self._folder(version, kind))

    def _finished(self, kind: str, max_version: int | None = None) -> list[int]:
        marker_paths = files.find(self.spark, f"{self.path}/{kind}=*/{SUCCESS_MARKER}")
        versions = (
            int(re.search(rf"=(\d+)/{SUCCESS_MARKER}$", marker_path)[1])
            for marker_path in marker_paths
        )
        return sorted(
            version
            for version in versions
            if max_version is None or version <= max_version
        )

    def _scan(self, versions: Sequence[int], kind: str = "version") -> DataFrame:
        if not versions:
            if not self.schema:
                raise ValueError(f"nothing has been written to {self.path}")
            return create_local_dataframe(self.spark, [], self.schema)
        reader = (
            self.spark.read.schema(f"{self.schema}, {kind} bigint")
            if self.schema
            else self.spark.read
        )
        return reader.option("basePath", self.path).parquet(
            *(self._folder(version, kind) for version in versions)
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, in which every version is an upsert.

    Each write contains only the changed rows, with unique, non-null keys. Readers merge them into the latest full
    snapshot, which is refreshed periodically to limit the number of versions to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def write(self, rows: DataFrame, version: int | None = None) -> int:
        """Upsert the rows by key and return the version number."""
        version = super().write(rows, version)
        if version and version % VERSIONS_PER_SNAPSHOT == 0:
            self.snapshot(version)
        return version

    def snapshot(self, version: int) -> None:
        """Write a full snapshot as of ``version``, so reads of the current table no longer need earlier versions."""
        if not self._has(version, "snapshot"):
            write_with_success_marker(
                self.read(version), self._folder(version, "snapshot")
            )

    def read(self, max_version: int | None = None) -> DataFrame:
        """Read the latest row for each key, optionally as of ``max_version``."""
        snapshots = self._finished("snapshot", max_version)
        if snapshots and max_version is not None:
            # Streams call this in every micro-batch, so avoid listing the full version history.
            versions = [
                version
                for version in range(snapshots[-1], max_version + 1)
                if self._has(version)
            ]
        else:
            versions = self._finished("version", max_version)
        base_versions, kind = (
            (snapshots[-1:], "snapshot") if snapshots else (versions[:1], "version")
        )
        base_df = self._scan(base_versions, kind).drop(kind)
        later_versions = [version for version in versions if version > base_versions[0]]
        if not later_versions:
            return base_df
        changes_df = self._scan(later_versions)
        latest_df = (
            changes_df
            if len(later_versions) == 1
            else latest_per_key(changes_df, self.keys, ["version"])
        )
        return latest_df.select(*base_df.columns).unionByName(
            base_df.join(changes_df, self.keys, "left_anti")
        )
