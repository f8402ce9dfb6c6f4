"""Write and read web pages as dictionary-compressed WARC files."""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar.llm import warc_format
from propstar.llm.corpus import join_sparse, sample_by_hash, text_or_empty
from propstar.llm.tasks import (
    SLICE_BYTES,
    SharedFolder,
    to_record_batch,
    split_batches_by_size,
    repartition_manifest,
    map_batches,
    chunk_by_weight,
)
from propstar.llm.warc_format import Page
from propstar.operators.joins import skew_safe_join
from propstar.runtime import materialize

# Maximum bytes per sampled page used for dictionary training. Archived pages are never truncated.
_SAMPLE_BYTES = 1 << 14

_FILES = pa.schema({"file": pa.string(), "n_pages": pa.int64(), "n_bytes": pa.int64()})
_CAPTURES = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    sample_size: int = 1000,
    dictionary_bytes: int = 112_640,
    file_bytes: int = 1 << 26,
    level: int = 3,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``.warc.zst`` files in a new folder.

    The payload is the UTF-8 HTML, with null treated as empty. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest id becomes a response record and the others become revisits of it.
    Duplicate rows each get a record of the same type. Rows with a null id are dropped, a missing URL becomes
    ``urn:page:<id>``, and extra columns are ignored. Long pages are not truncated, and empty input produces a readable
    folder with no WARC files.

    The compression dictionary is trained on the records of ``sample_size`` pages. Each task writes its partition to
    files of about ``file_bytes``; only digests and the pages that become revisits are shuffled.
    """
    spark = pages.sparkSession
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.filter(F.isnotnull("page_id")).select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    samples = [
        warc_format.page_record(page, date)
        for page in _sample_pages(pages, sample_size)
    ]
    dictionary = spark.sparkContext.broadcast(
        warc_format.train_dictionary(samples, dictionary_bytes)
    )
    folder = SharedFolder.new(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = warc_format.make_compressor(dictionary.value, level).compress
        rows = (
            row
            for batch in split_batches_by_size(batches, "payload")
            for row in zip(*batch.to_pydict().values())
        )
        all_frames = (
            compress(warc_format.page_record(Page(*row), date)) for row in rows
        )
        for frames in chunk_by_weight(all_frames, len, file_bytes):
            name = f"pages-{hashlib.sha256(b''.join(frames)).hexdigest()[:32]}.warc.zst"
            header = warc_format.dictionary_frame(dictionary.value) + compress(
                warc_format.info_record(name, date)
            )
            folder.write(name, [header, *frames])
            yield to_record_batch(
                [(name, len(frames), len(header) + sum(map(len, frames)))], _FILES
            )

    marked_pages = _mark_revisits(pages, min_revisit_bytes).select(*Page._fields)
    folder.commit(map_batches(marked_pages, write_partition, _FILES))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per archived page: the ``warc_format.Capture`` fields plus its frame's ``file`` and ``offset``."""
    folder = SharedFolder(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            records = warc_format.read_records(folder.read(name))
            for chunk in chunk_by_weight(
                records, lambda entry: len(entry[1]), SLICE_BYTES
            ):
                captures = (
                    (warc_format.parse_capture(record), offset)
                    for offset, record in chunk
                )
                yield to_record_batch(
                    [
                        (*capture, name, offset)
                        for capture, offset in captures
                        if capture
                    ],
                    _CAPTURES,
                )

    return map_batches(
        repartition_manifest(folder.manifest(spark).select("file")),
        read_files,
        _CAPTURES,
    )


def restore_pages(captures: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` per capture, resolving each revisit to its response's payload."""
    responses = captures.filter(F.col("record_type") == "response")
    revisits = captures.filter(F.col("record_type") == "revisit").drop("payload")
    join_keys = ["refers_to", "payload_digest"]
    referenced_ids = materialize(
        revisits.select(F.col("refers_to").alias("page_id")).distinct(), "originals"
    )
    originals = join_sparse(responses, referenced_ids, "page_id", "inner").select(
        "page_id", "payload_digest", "payload"
    )
    resolved_revisits = skew_safe_join(
        revisits,
        originals.toDF(*join_keys, "payload").dropDuplicates(join_keys),
        join_keys,
    )
    return responses.unionByName(resolved_revisits).select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _sample_pages(pages: DataFrame, sample_size: int) -> list[Page]:
    """Sample up to ``sample_size`` pages by id hash, truncating each to ``_SAMPLE_BYTES``."""
    sampled_ids = sample_by_hash(pages.select("page_id"), "page_id", sample_size)
    pages_by_id = pages.join(F.broadcast(sampled_ids), "page_id", "left_semi").groupBy(
        "page_id"
    )
    truncated_pages = pages_by_id.agg(
        *(F.max(F.substring(name, 1, _SAMPLE_BYTES)) for name in ("url", "payload"))
    )
    return [
        Page(page_id, url, bytes(payload))
        for page_id, url, payload in sorted(truncated_pages.collect())
    ]


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original_id`` and ``original_url`` to revisits. Payloads are compared by SHA-256, as SHA-1 can collide."""
    content_hash = F.unhex(F.sha2("payload", 256))
    large_pages = pages.filter(F.length("payload") >= min_revisit_bytes)
    digests = materialize(
        large_pages.select("page_id", "url", content_hash.alias("content")), "digests"
    )
    duplicate_digests = (
        digests.groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.min("page_id").alias("first_id"))
        .filter("first_id < original_id")
    )
    duplicates = skew_safe_join(digests, duplicate_digests, ["content"], "inner")
    original_urls = (
        duplicates.filter("page_id = original_id")
        .groupBy("content")
        .agg(F.max("url").alias("original_url"))
    )
    revisits = skew_safe_join(
        duplicates.filter("page_id < original_id"), original_urls, ["content"], "inner"
    )

    # Rows with the same id may have different payloads, so match each row to its original by content hash.
    originals = F.collect_set(F.struct("content", "original_id", "original_url")).alias(
        "originals"
    )
    pages_with_originals = join_sparse(
        pages,
        materialize(revisits.groupBy("page_id").agg(originals), "revisits"),
        "page_id",
    )
    matching_original = F.get(
        F.filter("originals", lambda original: original["content"] == content_hash), 0
    )
    return pages_with_originals.withColumn("own", matching_original).select(
        *pages.columns, "own.original_id", "own.original_url"
    )
