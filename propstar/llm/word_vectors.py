"""Train word vectors by random indexing (Kanerva et al., 2000) and pool them into one vector per text.

Each word has a fixed, sparse, random *index vector* derived from its hash. A word's vector is the sum of the index
vectors of its context words over all occurrences. Sums are order-independent, so training takes one pass over the
corpus. Runs of punctuation count as words. Words are hashed into a fixed number of buckets to bound the table size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from propstar.llm import text_arrays
from propstar.llm.corpus import select_texts
from propstar.llm.tasks import to_record_batch, split_batches_by_size, map_batches

_WINDOW = 2
_NONZEROS = 4

# Partial sums are shuffled in compressed stripes of this many rows.
_STRIPE_ROWS = 64
_STRIPES = pa.schema({"stripe": pa.int32(), "sums": pa.binary()})

_WORDS_AT_ONCE = 1 << 14


def learn_word_vectors(
    docs: DataFrame, num_buckets: int = 1 << 16, dim: int = 64
) -> np.ndarray:
    """Train unit-length word embeddings, indexed by word hash modulo ``num_buckets``. Unseen buckets are zero."""

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_buckets, dim), np.int64)
        for batch in split_batches_by_size(batches):
            add_contexts(sums, batch["text"])
        stripes = (
            (start, sums[start : start + _STRIPE_ROWS])
            for start in range(0, num_buckets, _STRIPE_ROWS)
        )
        yield to_record_batch(
            [(start, _pack(stripe)) for start, stripe in stripes if stripe.any()],
            _STRIPES,
        )

    partial_sums = map_batches(select_texts(docs), sum_contexts, _STRIPES)
    embeddings = np.zeros((num_buckets, dim), np.float32)
    for start, packed in map_batches(
        partial_sums.repartition("stripe"), _sum_stripes, _STRIPES
    ).collect():
        embeddings[start : start + _STRIPE_ROWS] = _unpack(packed).reshape(-1, dim)

    # Mean-centre the vectors: every word co-occurs with the most frequent words, and that common component dominates.
    seen = embeddings.any(axis=1)
    if seen.any():
        vectors = _l2_normalize(embeddings[seen])
        embeddings[seen] = _l2_normalize(vectors - vectors.mean(axis=0))
    return embeddings


def add_contexts(sums: np.ndarray, batch: pa.Array) -> None:
    """Add to each word's row of ``sums`` the index vectors of words within ``_WINDOW`` positions in the same text."""
    words, (num_buckets, dim) = text_arrays.terms(batch, marks=True), sums.shape
    row_offsets = (words.values % num_buckets).astype(np.int64) * dim
    text_ids = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
    same_text_masks = {
        lag: text_ids[lag:] == text_ids[:-lag] for lag in range(1, _WINDOW + 1)
    }
    for bits in (
        text_arrays.mix64(words.values).view(np.uint16).reshape(-1, _NONZEROS).T
    ):
        col_indices = (bits >> 1) % dim
        signs = 2 * (bits & 1).astype(np.int64) - 1
        for lag, mask in same_text_masks.items():
            np.add.at(
                sums.reshape(-1),
                row_offsets[lag:] + col_indices[:-lag],
                signs[:-lag] * mask,
            )
            np.add.at(
                sums.reshape(-1),
                row_offsets[:-lag] + col_indices[lag:],
                signs[lag:] * mask,
            )


def pool_word_vectors(embeddings: np.ndarray, batch: pa.Array) -> np.ndarray:
    """Return each text's mean word vector, similarity features for nearby words, and the L2 norm of the mean.

    The similarity features are the mean cosine similarity and the fraction of identical vectors at lags 1 and 2. They
    distinguish repetitive from varied text regardless of vocabulary. A text with no words yields zeros.
    """
    pooled = np.zeros((len(batch), pooled_width(embeddings)))
    dim = embeddings.shape[1]
    for features, words in zip(pooled, text_arrays.terms(batch, marks=True).rows()):
        for start in range(0, len(words), _WORDS_AT_ONCE):
            buckets = (
                words[start : start + _WORDS_AT_ONCE + _WINDOW] % len(embeddings)
            ).view(np.int64)
            vectors = embeddings.take(buckets, axis=0)
            features[:dim] += vectors[:_WORDS_AT_ONCE].sum(axis=0)
            for lag, similarity in enumerate(
                features[dim:-1].reshape(_WINDOW, 2), start=1
            ):
                right = slice(lag, lag + _WORDS_AT_ONCE)
                left = slice(len(buckets[right]))
                similarity += (vectors[left] * vectors[right]).sum(), np.count_nonzero(
                    buckets[left] == buckets[right]
                )
        features /= max(len(words), 1)
    pooled[:, -1] = np.linalg.norm(pooled[:, :dim], axis=1)
    return pooled


def pooled_width(embeddings: np.ndarray) -> int:
    """Return the number of features that ``pool_word_vectors`` produces per text."""
    return embeddings.shape[1] + 2 * _WINDOW + 1


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for stripe, packed in zip(*batch.to_pydict().values()):
            sums[stripe] = sums.get(stripe, 0) + _unpack(packed)
    yield to_record_batch(
        [(stripe, _pack(total)) for stripe, total in sums.items()], _STRIPES
    )


def _pack(sums: np.ndarray) -> bytes:
    return zstandard.compress(sums.tobytes(), level=1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
