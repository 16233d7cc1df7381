"""Versioned tables with atomic commits that are idempotent per batch.

Spark can't overwrite files it is reading, and a partial overwrite destroys the table. Each commit therefore
writes to a new directory and then publishes a small manifest listing the directories in the current
version. An interrupted commit is invisible to readers and safe to retry. Only one writer at a time is
supported. Previous versions remain on disk.
"""

import json
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldobs.sources import filesystem
from fieldobs.sources.delimited import read_written, write_delimited
from fieldobs.sources.outputs import arranged_for, empty_dataframe, replacing

Partition = tuple[int | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Once appends have fragmented a partition across this many directories, the next commit compacts it.
_MOST_FOLDERS = 64


@dataclass(frozen=True)
class _Manifest:
    version: int
    folders: list[str]
    batch_runs: list[tuple[int, int]]


def _add_batch_to_ranges(
    ranges: list[tuple[int, int]], batch: int | None
) -> list[tuple[int, int]]:
    """Merge a batch ID into the inclusive ID ranges. Storing ranges keeps a long-running stream's manifest small."""
    if batch is None:
        return ranges
    first = min([batch, *(start for start, end in ranges if end == batch - 1)])
    last = max([batch, *(end for start, end in ranges if start == batch + 1)])
    return sorted(
        [
            (first, last),
            *((start, end) for start, end in ranges if end < first or start > last),
        ]
    )


def _parse_partition(folder: str) -> Partition:
    values = (name.partition("=")[2] for name in folder.split("/")[1:])
    return tuple(None if value == _NULL_PARTITION else int(value) for value in values)


class VersionedTable:
    """A Parquet table under ``root``, optionally partitioned by integer columns."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return self._manifest.version

    @property
    def batches(self) -> set[int]:
        """The IDs of all committed batches."""
        return {
            batch
            for first, last in self._manifest.batch_runs
            for batch in range(first, last + 1)
        }

    def has_batch(self, batch: int | None) -> bool:
        return batch is not None and any(
            first <= batch <= last for first, last in self._manifest.batch_runs
        )

    def partitions(self) -> list[Partition]:
        """List the non-empty partitions from the manifest, without reading any data files."""
        return list(dict.fromkeys(map(_parse_partition, self._manifest.folders)))

    def paths(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """List active directories, optionally for given partitions. Unreferenced ones under 'data' are obsolete."""
        return [f"{self.root}/data/{folder}" for folder in self._folders_of(partitions)]

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``rows``."""
        return [
            tuple(partition)
            for partition in rows.select(*self.partition_by).distinct().collect()
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        paths = self.paths(partitions)
        return self._read(paths) if paths else empty_dataframe(self.spark, self.schema)

    def append(
        self, rows: DataFrame, *, batch: int | None = None, direct: bool = False
    ) -> None:
        self.replace(rows, partitions=(), batch=batch, direct=direct)

    def replace(
        self,
        rows: DataFrame,
        *,
        partitions: Collection[Partition] | None = None,
        batch: int | None = None,
        direct: bool = False,
    ) -> None:
        """Overwrite ``partitions`` (default: the whole table) with ``rows``, unless ``batch`` is already committed.

        ``direct`` skips the shuffle when writing only a few partitions; see ``arranged_for``.
        """
        if self.has_batch(batch):
            return
        version = self.version + 1
        manifest_path = self._manifest_path(version)
        if filesystem.exists(self.spark, manifest_path):
            raise FileExistsError(
                f"Another writer has changed {self.root} since it was opened"
            )
        retained = set(self._manifest.folders) - set(self._folders_of(partitions))
        if to_compact := [
            partition
            for partition, count in Counter(map(_parse_partition, retained)).items()
            if count >= _MOST_FOLDERS
        ]:
            rows, retained = rows.to(self.schema).union(
                self.read(to_compact)
            ), retained - set(self._folders_of(to_compact))
        self._write(rows, f"{self.root}/data/version={version}", direct)
        folders = sorted(retained) + self._leaves(f"version={version}")
        manifest = _Manifest(
            version, folders, _add_batch_to_ranges(self._manifest.batch_runs, batch)
        )
        filesystem.publish_text(
            self.spark, manifest_path, json.dumps(asdict(manifest), indent=1)
        )
        self._manifest = manifest

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.root}/data"
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def _write(self, rows: DataFrame, path: str, direct: bool) -> None:
        with arranged_for(
            rows.to(self.schema), self.partition_by, direct=direct
        ) as output_df:
            replacing(output_df, path).parquet(
                path, partitionBy=list(self.partition_by) or None
            )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    @cached_property
    def _manifest(self) -> _Manifest:
        if latest_version := filesystem.count_numbered_files(
            self.spark, lambda index: self._manifest_path(index + 1)
        ):
            return _Manifest(
                **json.loads(
                    filesystem.read_text(
                        self.spark, self._manifest_path(latest_version)
                    )
                )
            )
        return _Manifest(version=0, folders=[], batch_runs=[])

    def _folders_of(self, partitions: Collection[Partition] | None) -> list[str]:
        selected_partitions = set(
            self.partitions() if partitions is None else partitions
        )
        return [
            folder
            for folder in self._manifest.folders
            if _parse_partition(folder) in selected_partitions
        ]

    def _leaves(self, version_folder: str) -> list[str]:
        folders = [version_folder]
        for column in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in filesystem.list_names(
                    self.spark, f"{self.root}/data/{folder}"
                )
                if name.startswith(f"{column}=")
            ]
        return folders


class VersionedList(VersionedTable):
    """A human-editable table stored as semicolon-delimited CSV, sorted by its first column and overwritten in full."""

    def _read(self, paths: list[str]) -> DataFrame:
        return read_written(self.spark, paths[0], self.schema, ";")

    def _write(self, rows: DataFrame, path: str, direct: bool) -> None:
        write_delimited(
            rows.to(self.schema), path, self.schema.names[:1], separator=";"
        )
