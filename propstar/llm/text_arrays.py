"""Vectorised word hashing over the raw bytes of a batch of texts, without creating a Python object per word."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE, _LETTER, _MARK = range(3)
_BYTE_KINDS = bytes(
    (
        _SPACE
        if bytes([byte]).isspace()
        else _LETTER if byte > 0x7F or chr(byte).isalnum() else _MARK
    )
    for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> Self:
        """Build a ragged array from a non-empty sequence of rows."""
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def as_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.offsets) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_block(start: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[start] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
            + bytes_left.view(np.uint64) * _GOLDEN
        )

    hashes = hash_block(starts, lengths)
    long_span_ids = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_span_ids] - 1) // 8
    span_ids = np.repeat(long_span_ids, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_block(starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets),
    )
    return hashes


def _hash_runs(texts: RaggedArray, byte_classes: np.ndarray) -> RaggedArray:
    """Hash each maximal run of same-class bytes in each text, skipping runs of class 0."""
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    run_ids = np.flatnonzero(byte_classes[bounds[:-1]] != 0)
    starts = bounds[run_ids]
    return RaggedArray(
        _hash_spans(texts.values, starts, bounds[run_ids + 1] - starts),
        np.searchsorted(starts, texts.offsets),
    )


def terms(texts: pa.Array, marks: bool = False) -> RaggedArray:
    """Hash the lower-cased alphanumeric tokens of each text. With ``marks``, also hash runs of punctuation.

    Outside ASCII, Latin-1 symbols and the General Punctuation block count as punctuation, and the rest as letters.
    """
    lowercased = encode_utf8(pc.utf8_lower(texts))
    data = lowercased.values
    byte_classes = translate(lowercased.values, _BYTE_KINDS)
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    byte_classes[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = _MARK
    return _hash_runs(lowercased, byte_classes if marks else byte_classes == _LETTER)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's word shingles.

    A text with at least one but fewer than ``shingle_size`` words has a single shingle. Words are split on ASCII
    whitespace, and only A to Z are lower-cased.
    """
    lowercased = encode_utf8(pc.ascii_lower(texts))
    words = _hash_runs(lowercased, translate(lowercased.values, _BYTE_KINDS) != _SPACE)

    # Zero-pad each text so that no shingle crosses into the next one.
    n_words = np.diff(words.offsets)
    starts = lengths_to_offsets(n_words + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words.values
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * _GOLDEN + padded[offset : offset + len(hashes)]

    hashes, n_shingles = mix64(hashes).view(np.int64), np.maximum(
        n_words - shingle_size + 1, n_words > 0
    )
    return [
        distinct(hashes[start : start + count])
        for start, count in zip(starts.tolist(), n_shingles.tolist())
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
