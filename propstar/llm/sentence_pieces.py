"""SentencePiece encoding and decoding for BPE models, with output identical to the ``sentencepiece`` library.

The encoder backtracks instead of applying the merges to the whole text. A sequence of pieces is the encoding of a text
if and only if re-encoding each adjacent pair from its characters yields the same pair. The encoder therefore takes the
longest matching piece, checks that it is compatible with the previous one, and otherwise tries shorter pieces or
backtracks. Each prefix has a unique encoding, so failed positions are never revisited and encoding takes linear time.
"""

from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from propstar.llm.corpus import drop_null_ids, select_texts
from propstar.llm.tasks import split_batches_by_size, map_batches
from propstar.llm.text_arrays import RaggedArray
from propstar.llm.word_encoder import WordEncoder

_PAIR_CACHE_SIZE = 1 << 17
_NO_MERGE = float("-inf")


class BacktrackingEncoder:
    """Splits words into BPE pieces. Merges are ranked by descending score, with ties going to the leftmost pair."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._are_compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda *pair: self.merge("".join(pair)) == list(pair)
        )

        # A piece that doesn't encode to itself can never appear in an encoding.
        reachable = {piece for piece in scores if self.merge(piece) == [piece]}
        self._automaton = ahocorasick.Automaton()
        self._next_shorter: dict[str, str] = {}
        for piece in reachable:
            self._automaton.add_word(piece, piece)
            prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
            self._next_shorter[piece] = next(
                (p for p in prefixes if p in reachable or len(p) == 1), None
            )
        self._automaton.make_automaton()

    def merge(self, word: str) -> list[str]:
        """Apply reference BPE: merge the highest-scoring adjacent pair until no pair is in the vocabulary."""
        pieces = list(word)
        while len(pieces) > 1:
            scores = [
                self._scores.get(left + right, _NO_MERGE)
                for left, right in pairwise(pieces)
            ]
            if (best_score := max(scores)) == _NO_MERGE:
                break
            i = scores.index(best_score)
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
        return pieces

    def split(self, word: str) -> list[str]:
        """Return the same pieces as ``merge`` in linear time. Each out-of-vocabulary character is its own piece."""
        longest_match = [*word, None]
        for end, piece in self._automaton.iter(word):
            longest_match[end + 1 - len(piece)] = piece

        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces, position, piece = [], 0, longest_match[0]
        while position < len(word):
            if piece is None:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
            end = position + len(piece)
            if failed_bitset[end >> 3] >> (end & 7) & 1 or (
                pieces and not self._are_compatible(pieces[-1], piece)
            ):
                piece = self._next_shorter.get(piece)
            else:
                pieces.append(piece)
                position, piece = end, longest_match[end]
        return pieces


class SentencePieceTokenizer(WordEncoder):
    """A BPE tokenizer with byte fallback. Uses ``sentencepiece`` only to load the model, normalise and decode."""

    def __init__(self, path: str):
        super().__init__()
        self._model = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        self._ids = {model.id_to_piece(piece_id): piece_id for piece_id in piece_ids}
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

        def is_bpe_piece(piece: str) -> bool:
            splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            return len(piece) == 1 or any(
                left in self._ids and right in self._ids for left, right in splits
            )

        has_byte_fallback = all(map(model.is_byte, self._byte_ids))
        if (
            not has_byte_fallback
            or any(map(model.is_unused, piece_ids))
            or not all(map(is_bpe_piece, self._ids))
        ):
            raise ValueError(
                f"{path} must be a BPE model with byte fallback, whose pieces all come from merges."
            )

    def encode(self, batch: pa.Array, end_id: int | None = None) -> RaggedArray:
        normalised = [
            self._model.normalize(text or b"") or b""
            for text in batch.cast(pa.large_binary()).to_pylist()
        ]
        return super().encode(pa.array(normalised, pa.large_binary()), end_id)

    def decode(self, batch: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. The result is null if the list is null or has a null or out-of-range id."""

        def decode_row(ids: pa.Array | None) -> str | None:
            if ids is None or ids.null_count:
                return None
            ids = ids.to_numpy()
            return (
                self._model.decode(ids.tolist())
                if np.all((ids >= 0) & (ids < len(self._model)))
                else None
            )

        return pa.array([decode_row(row.values) for row in batch], pa.string())

    @cached_property
    def _backtracker(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(
            {
                piece: self._model.get_score(piece_id)
                for piece, piece_id in self._ids.items()
            }
        )

    @cached_property
    def _may_part(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            can_split[first, second] = False
        return can_split

    def _word_starts(self, texts: RaggedArray) -> np.ndarray:
        return self._may_part.take(
            np.roll(texts.values, 1).astype(np.uint16) << 8 | texts.values
        )

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        return {
            word: array(
                "I", self._ids_of(self._backtracker.split(word.decode()))
            ).tobytes()
            for word in words
        }

    def _ids_of(self, pieces: list[str]) -> Iterator[int]:
        for piece in pieces:
            if piece in self._ids:
                yield self._ids[piece]
            else:
                yield from (self._byte_ids[byte] for byte in piece.encode())


def encode_documents(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, without BOS or EOS. ``round_trip`` adds the ``decoded`` text.

    Null or empty text has no tokens, and long texts are not truncated. Tied merges are applied leftmost first.
    Duplicate rows are preserved, rows with a null id are dropped, other columns are ignored, and empty input yields no
    rows. No shuffle is required.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        SentencePieceTokenizer(model_path)
    )
    fields = {"doc_id": pa.int64(), "ids": pa.list_(pa.int32())} | (
        {"decoded": pa.string()} if round_trip else {}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            ids = (
                tokenizer_bc.value.encode(batch["text"]).as_lists().cast(fields["ids"])
            )
            decoded = [tokenizer_bc.value.decode(ids)] if round_trip else []
            yield pa.record_batch([batch["doc_id"], ids, *decoded], list(fields))

    return map_batches(select_texts(docs), encode_partition, pa.schema(fields))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``, which is null if ``ids`` is null or has an invalid id."""
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(
        SentencePieceTokenizer(model_path)
    )
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(
                [batch["doc_id"], tokenizer_bc.value.decode(batch["ids"])], schema
            )
            for batch in batches
        )

    ids_df = drop_null_ids(encoded).select(
        F.col("doc_id").cast("bigint"), F.col("ids").try_cast("array<int>")
    )
    return map_batches(ids_df, decode_partition, schema)
