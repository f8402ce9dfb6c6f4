"""Batch tokenisation that encodes each distinct word only once."""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa

from propstar.llm.text_arrays import RaggedArray, encode_utf8

TOKEN_ID = np.dtype("<u4")

# Default cache capacity per worker (about 200 bytes per entry) and the maximum length of a cached word.
WORD_CACHE_SIZE = 800_000
_MAX_CACHED_WORD_BYTES = 32


class WordEncoder(ABC):
    """Splits texts into *words* at boundaries no token can span, so each word can be encoded independently.

    When the encoder is broadcast, each worker reuses it and its word cache across tasks.
    """

    def __init__(self, known_words: int = WORD_CACHE_SIZE):
        self._max_known = known_words
        self._known: dict[bytes, bytes] = {}

    @abstractmethod
    def _word_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return a boolean mask of the bytes before which the texts can be split."""

    @abstractmethod
    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Map each word to its token ids, serialised as ``TOKEN_ID`` bytes."""

    def encode(self, batch: pa.Array, eos_id: int | None = None) -> RaggedArray:
        """Encode each text as token ids, appending ``eos_id`` if given. Nulls are treated as empty strings."""
        texts = encode_utf8(batch)
        is_boundary = np.append(self._word_starts(texts), True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = RaggedArray(texts.values, boundaries).as_binary().dictionary_encode()

        encoded = encode_utf8(
            self._look_up(
                words.dictionary.to_numpy(zero_copy_only=False).tolist()
            ).take(words.indices)
        )
        ids = encoded.values.view(TOKEN_ID)
        offsets = (
            encoded.offsets[np.searchsorted(boundaries, texts.offsets)]
            // TOKEN_ID.itemsize
        )
        if eos_id is None:
            return RaggedArray(ids, offsets)
        return RaggedArray(
            np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
        )

    def _look_up(self, words: list[bytes]) -> pa.Array:
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        new_entries = self._encode_words([words[i] for i in cache_misses])
        for i in cache_misses:
            ids[i] = new_entries[words[i]]

        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        while self._known and len(self._known) + len(new_entries) > self._max_known:
            self._known.popitem()
        self._known.update(
            item
            for item in new_entries.items()
            if len(item[0]) <= _MAX_CACHED_WORD_BYTES
        )
        return pa.array(ids, pa.large_binary())
