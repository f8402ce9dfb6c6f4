"""Store a tokenised corpus as wavelet-matrix shards that support reads, counts and search without a separate index.

A shard file consists of ``MAGIC``, an 8-byte header size, the header, and the compressed blocks of all bit planes.
The header is a Zstandard frame of five arrays in NumPy format: document ids, document offsets, the alphabet, and, per
plane and block, the count of preceding set bits and the block size. The manifest records each shard's corpus offset.
"""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propstar.llm.byte_bpe import ByteBpe
from propstar.llm.corpus import select_texts
from propstar.llm.tasks import (
    SharedFolder,
    to_record_batch,
    split_batches_by_size,
    repartition_manifest,
    map_batches,
    chunk_by_weight,
)
from propstar.llm.text_arrays import RaggedArray
from propstar.llm.wavelet import BitPlane, WaveletMatrix
from propstar.llm.word_encoder import WORD_CACHE_SIZE
from propstar.runtime import materialize

MAGIC = b"TOKWAVE1"

_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        (
            "first_doc_id",
            "last_doc_id",
            "n_docs",
            "n_tokens",
            "n_bytes",
            "start",
            "partition",
        ),
        pa.int64(),
    )
)


class Shard(NamedTuple):
    """A shard of whole documents. The tokens of ``doc_ids[i]`` span ``offsets[i]:offsets[i + 1]`` in the matrix."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialise the shard to its file format."""
        planes, buffer = self.matrix.planes, io.BytesIO()
        ranks = [plane.ones_before for plane in planes]
        block_sizes = [list(map(len, plane.blocks)) for plane in planes]
        for array in (
            self.doc_ids,
            self.offsets,
            self.matrix.alphabet,
            ranks,
            block_sizes,
        ):
            np.save(buffer, array)
        header = zstandard.ZstdCompressor(write_checksum=True).compress(
            buffer.getvalue()
        )
        blocks = (block for plane in planes for block in plane.blocks)
        return b"".join([MAGIC, len(header).to_bytes(8, "little"), header, *blocks])

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialise a shard without decompressing its blocks."""
        file = io.BytesIO(content)
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("This is no token shard.")
        header = io.BytesIO(
            zstandard.decompress(file.read(int.from_bytes(file.read(8), "little")))
        )
        doc_ids, offsets, alphabet, ranks, block_sizes = (
            np.load(header) for _ in range(5)
        )
        planes = [
            BitPlane(int(offsets[-1]), list(map(file.read, sizes)), ones_before)
            for sizes, ones_before in zip(block_sizes, ranks)
        ]
        return cls(doc_ids, offsets, WaveletMatrix(alphabet, planes))


def write_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 21,
    word_cache_size: int = WORD_CACHE_SIZE,
) -> None:
    """Tokenise documents, append ``end_id`` to each, and write them as shards to a new folder in ``doc_id`` order.

    A shard is closed after the document that brings it to ``shard_tokens``. Rows with duplicate ids are all written,
    ordered by text. The texts are shuffled once, before tokenisation increases their size. Each worker caches the token
    ids of ``word_cache_size`` words, which speeds up encoding at a cost of about 200 bytes per word.

    Null or empty text produces only ``end_id``, and long documents are never split across shards. Rows with a null id
    are dropped, extra columns are ignored, and empty input produces a readable folder with no shards.
    """
    spark = docs.sparkSession
    folder = SharedFolder.new(spark, path)
    tokenizer = spark.sparkContext.broadcast(ByteBpe(tokenizer_path, word_cache_size))

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        for batch in split_batches_by_size(batches):
            rows = tokenizer.value.encode(batch["text"], end_id).rows()
            yield from zip(
                rows, batch["doc_id"].to_pylist(), batch["partition"].to_pylist()
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for chunk in chunk_by_weight(
            encode_documents(batches), lambda document: len(document[0]), shard_tokens
        ):
            rows, doc_ids, (partition, *_) = zip(*chunk)
            tokens, offsets = RaggedArray.of(rows)
            content = Shard(
                np.array(doc_ids), offsets, WaveletMatrix.of(tokens)
            ).to_bytes()
            name = f"tokens-{doc_ids[0]:020}-{hashlib.sha256(content).hexdigest()[:12]}.wavelet"
            folder.write(name, [content])
            shard_stats = len(doc_ids), len(tokens), len(content)
            yield to_record_batch(
                [(name, doc_ids[0], doc_ids[-1], *shard_stats, start, partition)],
                _MANIFEST_SCHEMA,
            )
            start += len(tokens)

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = map_batches(
        sorted_docs.withColumn("partition", F.spark_partition_id()),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    shards = materialize(shards, "shards")

    # The global window is cheap because its input has only one row per partition.
    partition_sizes = shards.groupBy("partition").agg(F.sum("n_tokens").alias("size"))
    partition_offsets = partition_sizes.withColumn(
        "before", F.sum("size").over(Window.orderBy("partition")) - F.col("size")
    )
    manifest = shards.join(partition_offsets, "partition").withColumn(
        "start", F.col("before") + F.col("start")
    )
    folder.commit(manifest.drop("partition", "size", "before"))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": pa.binary(),
        }
    )

    def read_documents(shard: Shard, shard_start: int) -> list:
        ids = RaggedArray(shard.matrix.tokens(), shard.offsets).as_binary()
        return [
            shard.doc_ids,
            shard_start + shard.offsets[:-1],
            np.diff(shard.offsets),
            ids,
        ]

    return _query_shards(spark, path, read_documents, schema)


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read ``position`` and ``token`` for the corpus range ``[start, end)``, opening only overlapping shards."""

    def read_tokens(shard: Shard, shard_start: int) -> list:
        positions = np.arange(
            max(start - shard_start, 0), min(end - shard_start, shard.matrix.length)
        )
        return [
            shard_start + positions,
            shard.matrix.access(positions).astype(np.int64),
        ]

    overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
    return _query_shards(
        spark,
        path,
        read_tokens,
        pa.schema({"position": pa.int64(), "token": pa.int64()}),
        overlaps,
    )


def count_tokens(spark: SparkSession, path: str, tokens: Iterable[int]) -> DataFrame:
    """Return ``token`` and ``occurrences`` for each given token found, using two rank queries per plane and shard."""
    tokens = sorted(set(tokens))

    def count_in_shard(shard: Shard, _: int) -> list:
        return [tokens, [shard.matrix.frequency(token) for token in tokens]]

    shard_counts = _query_shards(
        spark,
        path,
        count_in_shard,
        pa.schema({"token": pa.int64(), "count": pa.int64()}),
    )
    return (
        shard_counts.filter("count > 0")
        .groupBy("token")
        .agg(F.sum("count").alias("occurrences"))
    )


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Return the ``doc_id``, in-document ``offset`` and corpus ``position`` of every occurrence of a token."""

    def find_in_shard(shard: Shard, shard_start: int) -> list:
        positions = shard.matrix.occurrences(token)
        doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
        return [
            shard.doc_ids[doc_indices],
            positions - shard.offsets[doc_indices],
            shard_start + positions,
        ]

    return _query_shards(
        spark,
        path,
        find_in_shard,
        pa.schema(dict.fromkeys(("doc_id", "offset", "position"), pa.int64())),
    )


def _query_shards(
    spark: SparkSession,
    path: str,
    query_fn: Callable[[Shard, int], Sequence],
    schema: pa.Schema,
    predicate: Column | str = "true",
) -> DataFrame:
    """Build a DataFrame from the columns ``query_fn(shard, start)`` returns for each shard matching ``predicate``."""
    folder = SharedFolder(spark, path)

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*batch.to_pydict().values()):
                yield pa.record_batch(
                    query_fn(Shard.from_bytes(folder.read(name)), start), schema=schema
                )

    return map_batches(
        repartition_manifest(
            folder.manifest(spark).filter(predicate).select("file", "start")
        ),
        query_partition,
        schema,
    )
