"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a compressed, self-indexed token sequence.

Tokens are assigned codes by descending frequency. Plane 0 stores the most significant bit of each code. Each later
plane stores the next bit, after stably partitioning the codes by the previous bit, zeros first. Rank maps a position to
the next plane and select maps it to the previous one. Planes are stored as compressed blocks with cumulative popcounts,
so a query decompresses only the blocks it reads.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import zstandard

from propstar.llm.text_arrays import lengths_to_offsets
from propstar.llm.word_encoder import TOKEN_ID

BLOCK_BITS = 1 << 16


class BitPlane(NamedTuple):
    """A bit vector in compressed blocks of ``BLOCK_BITS`` bits, with the cumulative popcount at each block boundary."""

    length: int
    blocks: list[bytes]
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        """Build a plane from a boolean array, padding with at least one zero so the end position is inside a block."""
        packed = np.zeros((len(bits) // BLOCK_BITS + 1, BLOCK_BITS // 8), np.uint8)
        packed.reshape(-1)[: (len(bits) + 7) // 8] = np.packbits(
            bits, bitorder="little"
        )
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        popcounts = np.bitwise_count(packed.view("<u8")).sum(axis=1)
        return cls(
            len(bits),
            [compressor.compress(block) for block in packed],
            lengths_to_offsets(popcounts),
        )

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self.ones_before[-1])

    def bits(self) -> np.ndarray:
        """Decompress the plane into a boolean array."""
        packed = np.frombuffer(
            b"".join(map(zstandard.ZstdDecompressor().decompress, self.blocks)),
            np.uint8,
        )
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of set bits before each position and the bit at that position."""
        ranks = np.empty(len(positions), np.int64)
        bits = np.empty(len(positions), bool)
        for block_id, indices, packed in self._visit(positions // BLOCK_BITS):
            words = packed.view("<u8")
            word_idx, bit_offset = np.divmod(positions[indices] % BLOCK_BITS, 64)
            bit_mask = np.uint64(1) << bit_offset.astype(np.uint64)
            ones_before_word = lengths_to_offsets(np.bitwise_count(words))[word_idx]
            ranks[indices] = (
                self.ones_before[block_id]
                + ones_before_word
                + np.bitwise_count(words[word_idx] & (bit_mask - 1))
            )
            bits[indices] = words[word_idx] & bit_mask
        return ranks, bits

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self.ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self.ones_before)) - self.ones_before
        )
        positions = np.empty(len(ranks), np.int64)
        for block_id, indices, packed in self._visit(
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ):
            bit_offsets = np.flatnonzero(
                np.unpackbits(packed, bitorder="little") == bit
            )
            positions[indices] = (
                block_id * BLOCK_BITS
                + bit_offsets[ranks[indices] - block_ranks[block_id]]
            )
        return positions

    def _visit(
        self, block_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each distinct block id with its indices in ``block_ids`` and its decompressed bytes."""
        order = np.argsort(block_ids)
        unique_ids, starts = np.unique(block_ids[order], return_index=True)
        for block_id, (start, end) in zip(
            unique_ids.tolist(), pairwise([*starts, len(order)])
        ):
            yield block_id, order[start:end], np.frombuffer(
                zstandard.decompress(self.blocks[block_id]), np.uint8
            )


class WaveletMatrix(NamedTuple):
    """A token sequence stored as an alphabet, most frequent first, and one plane per bit of the alphabet indices."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, tokens: np.ndarray) -> Self:
        """Build a wavelet matrix from a sequence of token ids."""
        frequencies = np.bincount(tokens)
        alphabet = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ]
        token_to_code = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))

        planes, codes = [], token_to_code[tokens]
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            if shift:
                codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype(TOKEN_ID), planes)

    @property
    def length(self) -> int:
        """The number of tokens in the sequence."""
        return self.planes[0].length

    def tokens(self) -> np.ndarray:
        """Decode the full sequence. Inverting the partitions is much faster than ``access`` on every position."""
        codes = self.planes[-1].bits().astype(np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes[:-1]), start=1):
            bits = plane.bits()
            partitioned = codes
            codes = np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            codes[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            ranks, bits = plane.rank(positions)
            codes = 2 * codes + bits
            positions = np.where(bits, plane.zeros + ranks, positions - ranks)
        return self.alphabet[codes]

    def frequency(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of the token in ``[start, end)``."""
        return len(
            self._descend(self._path(token), start, self.length if end is None else end)
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of the token in ascending order."""
        path = self._path(token)
        leaf_range = self._descend(path, 0, self.length)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the ``(plane, bit)`` pairs for the token's code, or an empty list if the token is absent."""
        shifts = range(len(self.planes) - 1, -1, -1)
        codes = np.flatnonzero(self.alphabet == token).tolist()
        return [
            (plane, code >> shift & 1)
            for code in codes
            for plane, shift in zip(self.planes, shifts)
        ]

    @staticmethod
    def _descend(path: list[tuple[BitPlane, int]], start: int, end: int) -> range:
        """Map matches in ``[start, end)`` to their range after the last partition, where equal tokens are adjacent."""
        bounds = np.array([start, end])
        for plane, bit in path:
            ranks, _ = plane.rank(bounds)
            bounds = plane.zeros + ranks if bit else bounds - ranks
        return range(*bounds) if path else range(0)
