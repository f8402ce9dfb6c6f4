"""Sequence packing with the Sum-of-Squares bin packing algorithm (Csirik et al., 2006).

The algorithm counts the open windows (bins) at each fill level and places each document so as to minimise the sum of
the squared counts. This keeps windows open at many fill levels, so most documents can fill one exactly.
The algorithm is online, so each task tokenises and packs its own partition without a shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar.llm.byte_bpe import ByteBpe
from propstar.llm.corpus import select_texts
from propstar.llm.tasks import to_record_batch, split_batches_by_size, map_batches
from propstar.llm.word_encoder import WORD_CACHE_SIZE, TOKEN_ID

_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)

_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token index ``start``."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        """Return a slice of this piece. The ids are copied to avoid keeping the whole batch in memory."""
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end].copy()
        )


class OpenWindows:
    """Partially filled windows by fill level. ``counts`` is their histogram and excludes empty and full windows."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._at_level: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimises the sum of squares; 0 means a new window.

        Ties go to the fullest window.
        """
        source_counts = self.counts[: self.capacity - size + 1]
        target_counts = self.counts[size:]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 1 + 2 * target_counts
        source_delta[0] = target_delta[-1] = 0
        return (
            len(source_counts) - 1 - int(np.argmin((source_delta + target_delta)[::-1]))
        )

    def place(self, piece: Piece, level: int) -> Iterator[list[Piece]]:
        """Add the piece to a window at the given fill level, and yield the window if it is now full."""
        window = [*self._take(level), piece] if level else [piece]
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._at_level[level].append(window)
            self.counts[level] += 1

    def close_emptiest(self, top_up: bool) -> Iterator[list[Piece]]:
        """Yield the emptiest window, or with ``top_up`` split its pieces across the fullest other windows, if any."""
        pieces = self._take(np.flatnonzero(self.counts)[0])
        if not (top_up and self.counts.any()):
            yield pieces
            return
        while pieces:
            max_level = int(np.flatnonzero(self.counts).max(initial=0))
            piece = pieces.pop()
            free_space = self.capacity - max_level
            if len(piece.ids) > free_space:
                pieces.append(piece.part(free_space))
            yield from self.place(piece.part(0, free_space), max_level)

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        return self._at_level[level].pop()


def pack(
    documents: Iterable[Piece], capacity: int, max_open: int, top_up: bool
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into windows. A long document fills whole windows, and its remainder is bin-packed."""
    windows = OpenWindows(capacity)
    for document in documents:
        n_full_windows, remainder = divmod(document.doc_tokens, capacity)
        yield from (
            [document.part(i * capacity, (i + 1) * capacity)]
            for i in range(n_full_windows)
        )
        if remainder:
            yield from windows.place(
                document.part(n_full_windows * capacity), windows.best_level(remainder)
            )
        if windows.counts.sum() > max_open:
            yield from windows.close_emptiest(top_up)
    while windows.counts.any():
        yield from windows.close_emptiest(top_up)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    max_open: int = 4096,
    top_up: bool = True,
    known_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Pack documents into training sequences with ``sequence_id``, ``n_tokens``, ``ids`` and source ``pieces``.

    Each document is tokenised and terminated with ``end_id``, so an empty document is just that token. Every token
    belongs to exactly one piece, and duplicate rows are each packed. ``ids`` holds little-endian 32-bit integers,
    padded with ``end_id`` to ``capacity`` unless ``n_tokens`` is a power of two. Sequence ids are unique but not
    consecutive.

    When a task ends or more than ``max_open`` windows are open, open windows are merged at the cost of one document
    split each, leaving at most one partial sequence per task. Without ``top_up`` they are padded instead. Each worker
    caches the token ids of ``known_words`` words, which saves time and uses about 200 bytes per word.

    Ties go to the fullest window. Null text is treated as empty, and a long text fills whole sequences before its
    remainder is packed. Rows with a null id are dropped, other columns are ignored, and empty input yields no rows.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        ByteBpe(tokenizer_path, known_words)
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches_by_size(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                tokenizer_bc.value.encode(batch["text"], end_id).rows(),
            ):
                yield Piece(doc_id, len(ids), 0, ids)

    def build_sequence_row(sequence_id: int, pieces: list[Piece]) -> tuple:
        *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
        padding = np.full(
            0 if n_tokens.bit_count() == 1 else capacity - n_tokens, end_id, TOKEN_ID
        )
        piece_metadata = [
            (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
            for p, offset in zip(pieces, offsets)
        ]
        return (
            sequence_id,
            n_tokens,
            b"".join([*(piece.ids for piece in pieces), padding]),
            piece_metadata,
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        windows = pack(
            tokenize_batches(chain([first_batch], batches)), capacity, max_open, top_up
        )
        windows_with_ids = enumerate(windows, first_batch["partition"][0].as_py() << 32)
        for chunk in batched(windows_with_ids, _TOKENS_PER_BATCH // capacity + 1):
            yield to_record_batch(
                [build_sequence_row(*window) for window in chunk], _SEQUENCE_SCHEMA
            )

    # Sort within partitions so that a retried task produces the same sequences.
    sorted_df = (
        select_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", F.spark_partition_id())
    )
    return map_batches(sorted_df, pack_partition, _SEQUENCE_SCHEMA)


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its slice of ``ids`` and their checksum ``ids_crc32``.

    A piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and is located at
    ``offset`` in ``sequence_id``.
    """
    bytes_per_id = TOKEN_ID.itemsize
    ids = F.expr(
        f"substring(ids, int({bytes_per_id} * offset + 1), int({bytes_per_id} * length))"
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", ids
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
