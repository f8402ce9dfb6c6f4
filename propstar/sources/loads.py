"""Restart-safe tables backed by plain Parquet folders.

Each write goes to its own subfolder and is committed only when Spark creates the ``_SUCCESS`` marker there. Partial
writes are therefore invisible, and committed writes are never repeated. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from propstar.runtime import hadoop_path
from propstar.sources.files import find_files


class _PartitionedFolder:
    """A folder of Hive-style partitions named ``<prefix>=<value>``."""

    prefix: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, partition_value: int | str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", str(partition_value)):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {partition_value!r}"
            )
        return f"{self.path}/{self.prefix}={partition_value}"

    def _begun(self) -> list[str]:
        return [
            folder.rpartition("=")[2]
            for folder in find_files(self.spark, f"{self.path}/{self.prefix}=*")
        ]

    def _last_finished(self) -> int | None:
        return next(
            filter(self.has, sorted(map(int, self._begun()), reverse=True)), None
        )

    def _write_once(self, df: DataFrame, partition_value: int | str) -> None:
        if not self.has(partition_value):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(self._folder(partition_value), mode="overwrite")

    def has(self, partition_value: int | str) -> bool:
        """Return whether the given partition has been committed."""
        return bool(find_files(self.spark, f"{self._folder(partition_value)}/_SUCCESS"))


class AppendTable(_PartitionedFolder):
    """An append-only table partitioned by load ID. Each load is atomic and idempotent."""

    prefix = "load"

    def loads(self, load_ids: Iterable[int] | None = None) -> list[str]:
        """Return the IDs of committed loads, optionally restricted to ``load_ids``."""
        load_glob = "*" if load_ids is None else f"{{{','.join(map(str, load_ids))}}}"
        markers = find_files(
            self.spark, f"{self.path}/{self.prefix}={load_glob}/_SUCCESS"
        )
        return [
            marker.removesuffix("/_SUCCESS").rpartition("=")[2] for marker in markers
        ]

    def next_load(self) -> int:
        """Return the next available load ID. Requires numeric load IDs."""
        return (self._last_finished() or 0) + 1

    def append(self, df: DataFrame, load_id: int | str) -> None:
        """Append the rows unless ``load_id`` is already committed."""
        self._write_once(df, load_id)

    def read(self, load_ids: Iterable[int] | None = None) -> DataFrame | None:
        """Read the loads selected by :meth:`loads`, with a ``load`` column. Return None if there are none."""
        folders = [self._folder(load_id) for load_id in self.loads(load_ids)]
        return (
            self.spark.read.option("basePath", self.path).parquet(*folders)
            if folders
            else None
        )


class VersionedTable(_PartitionedFolder):
    """A table that is updated by writing a new version, which may be derived from the current one.

    Older versions are left in place for the storage retention policy to expire.
    """

    prefix = "version"

    def version(self) -> int | None:
        """Return the latest committed version number."""
        return self._last_finished()

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as a new version. Do nothing if ``version`` is given and already committed."""
        self._write_once(df, (self.version() or 0) + 1 if version is None else version)

    def read(self) -> DataFrame | None:
        """Read the latest committed version, or return None before the first write."""
        version = self.version()
        return (
            None if version is None else self.spark.read.parquet(self._folder(version))
        )


class VersionedFolder(_PartitionedFolder):
    """A set of tables that are updated atomically. Readers see a new version only once all its tables are written."""

    prefix = "version"

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a new version's folder, and commit it as the current version if the block exits without an error."""
        folder = self._folder(max(map(int, self._begun()), default=0) + 1)
        yield folder
        file_system, marker = hadoop_path(self.spark, f"{folder}/_SUCCESS")
        file_system.createNewFile(marker)

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or None if there is none."""
        version = self._last_finished()
        return None if version is None else self._folder(version)


class CompactedLog:
    """A long-lived log of numbered loads, compacted into a single snapshot every ``LOADS_PER_FOLD`` loads.

    An append therefore lists and reads a bounded number of folders, and rewrites nothing unless compaction is due.
    ``compact_fn`` may sort the rows or merge those superseded by later loads; it must preserve the ``load`` column.
    """

    LOADS_PER_FOLD = 50

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self._fold = compact_fn
        self._folded = VersionedTable(spark, f"{path}/folded")

    def last_load(self) -> int | None:
        """Return the latest committed load ID."""
        return max(map(int, self._recent().loads()), default=self._folded.version())

    def next_load(self) -> int:
        """Return the load ID following the latest committed one."""
        return (self.last_load() or 0) + 1

    def append(self, df: DataFrame, load_id: int) -> None:
        """Append the rows unless ``load_id`` or a later load is already committed."""
        recent = self._recent()
        last_load_id = self.last_load()
        if last_load_id is None or load_id > last_load_id:
            recent.append(df, load_id)
            if len(recent.loads()) >= self.LOADS_PER_FOLD:
                self._folded.write(self._fold(self.read()), load_id)

    def read(self) -> DataFrame | None:
        """Read the compacted snapshot and later loads, with a ``load`` column. Return None before the first load."""
        compacted = self._folded.read()
        recent = self._recent().read()
        if compacted is None or recent is None:
            return recent if compacted is None else compacted
        return recent.unionByName(compacted)

    def _recent(self) -> AppendTable:
        last_compacted_id = self._folded.version()
        return AppendTable(
            self.spark,
            f"{self.path}/since={0 if last_compacted_id is None else last_compacted_id + 1}",
        )
