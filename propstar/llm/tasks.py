"""Utilities for running Python in Spark tasks: package distribution, size-bounded Arrow batches and shared files."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import propstar
from propstar.runtime import hadoop_path, scratch_path

# NumPy needs about 20 bytes of working memory per byte of text, so Spark's batches are processed in smaller slices.
SLICE_BYTES = 1 << 20

# A task holds about four off-heap copies of each batch. At Spark's default of 64 MB, this can exhaust executor memory.
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_FILES_PER_TASK = 8

_contexts_with_package = weakref.WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors. If it was imported from an archive, they already have it."""
    sc = spark.sparkContext
    package_dir = Path(propstar.__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    file_system, archive_path = hadoop_path(
        spark, f"{scratch_path(spark, 'package')}.zip"
    )
    with closing(file_system.create(archive_path)) as stream:
        stream.write(archive.getvalue())
    file_system.deleteOnExit(archive_path)
    sc.addPyFile(file_system.makeQualified(archive_path).toString())
    _contexts_with_package.add(sc)


def _configure_session(spark: SparkSession) -> None:
    """Ship this package and lower the Arrow batch size unless it is already configured. Does not affect results."""
    _ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks, and allocators can't share freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices that each hold at most ``SLICE_BYTES`` of text, excluding their last row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the amount of text in each. Individual texts are never split."""
    return (
        batch[rows] for batch in batches for rows in _iter_text_slices(batch[column])
    )


def chunk_by_weight[T](
    items: Iterable[T], weight_func: Callable[[T], int], target_weight: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, ending each chunk once its total weight reaches ``target_weight``."""
    chunk, weight = [], 0
    for item in items:
        chunk.append(item)
        weight += weight_func(item)
        if weight >= target_weight:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples whose values are in schema field order."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""
    _configure_session(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(apply, from_arrow_schema(schema))


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to size-bounded slices of a text column as an Arrow UDF. Other columns stay in the JVM."""
    _configure_session(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [func(texts[rows]) for rows in _iter_text_slices(texts)], return_type
        ).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(return_type))(text)


class SharedFolder:
    """A folder of custom-format files written by tasks, with a Parquet manifest that lists them.

    Only files in the manifest are valid. Spark commits the manifest, so failed or duplicate task attempts add no rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        file_system, location = hadoop_path(spark, path)
        self._manifest = f"{path}/manifest"
        self._uri = (
            file_system.makeQualified(location)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    @classmethod
    def new(cls, spark: SparkSession, path: str) -> Self:
        """Open a folder for writing. Raise ``FileExistsError`` before any task writes if it already has a manifest."""
        folder = cls(spark, path)
        file_system, manifest_path = hadoop_path(spark, folder._manifest)
        if file_system.exists(manifest_path):
            raise FileExistsError(f"{folder._manifest} already exists.")
        return folder

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write to a temporary file and then rename it, so that readers never see a partial file."""
        file_system, folder = fs.FileSystem.from_uri(self._uri)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            stream.writelines(chunks)
        file_system.move(temp_path, f"{folder}/{name}")

    def read(self, name: str) -> bytes:
        """Return the contents of a file."""
        file_system, folder = fs.FileSystem.from_uri(self._uri)
        with file_system.open_input_stream(
            f"{folder}/{name}", compression=None
        ) as stream:
            return stream.read()

    def commit(self, manifest: DataFrame) -> None:
        """Write the manifest, which lists the file names in its ``file`` column."""
        manifest.write.parquet(self._manifest, mode="errorifexists")

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Read the manifest, which has one row per file."""
        return spark.read.parquet(self._manifest)


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest to a few files per task. It is so small that Spark would otherwise use one partition."""
    parallelism = manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.repartition(max(parallelism, manifest.count() // _FILES_PER_TASK))
