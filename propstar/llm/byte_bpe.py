"""Byte-level BPE encoding that matches the ``tokenizers`` library's token IDs at a fraction of the per-text cost."""

import json
import string
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from propstar.llm.text_arrays import RaggedArray, translate
from propstar.llm.word_encoder import WORD_CACHE_SIZE, TOKEN_ID, WordEncoder

_IS_ASCII_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PRINTABLE = bytes(0x20 < byte < 0x7F for byte in range(256))
# No Unicode whitespace character starts with one of these bytes in UTF-8.
_STARTS_VISIBLE = bytes(
    _IS_PRINTABLE[byte] or (byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3))
    for byte in range(256)
)

# Latin letters with an optional leading space. The pre-tokenizer regex never splits such a word.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]{1,64}$"
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 32


class ByteBpe(WordEncoder):
    """An encoder loaded from a ``tokenizer.json`` that does not add special tokens.

    Splitting into words is only known to be safe for plain byte-level BPE. Other tokenizers receive whole texts.
    """

    def __init__(self, path: str, known_words: int = WORD_CACHE_SIZE):
        super().__init__(known_words)
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        options = [config[name] for name in ("normalizer", "truncation", "padding")] + [
            pre_tokenizer.get("add_prefix_space")
        ]
        options += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        tokenizer_type = (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
        )
        self._is_plain = tokenizer_type == ("BPE", "ByteLevel", True) and not any(
            options
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _merger(self) -> Tokenizer | None:
        """The tokenizer without regex splitting, or None if it isn't plain BPE or could merge the separator."""
        if not self._is_plain:
            return None
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        [(separator, _)] = tokenizer.pre_tokenizer.pre_tokenize_str(_SEPARATOR)
        return (
            tokenizer
            if [token for token in tokenizer.get_vocab() if separator in token]
            == [separator]
            else None
        )

    def _word_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return a mask of positions where the pre-tokenizer always splits and both sides tokenize independently.

        These are before a word's leading space, between a letter and a comma or period, and around a single newline.
        """
        data = texts.values
        is_start = np.zeros(len(texts.values), bool)
        if not self._is_plain:
            return is_start
        is_letter, is_printable, is_visible = (
            translate(data, table).view(bool)
            for table in (_IS_ASCII_LETTER, _IS_PRINTABLE, _STARTS_VISIBLE)
        )
        ends_line = is_printable[:-1] & (data[1:] == ord("\n"))
        is_start[:-1] = (data[:-1] == ord(" ")) & is_visible[1:]
        is_start[1:] |= ends_line | (
            is_letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
        )
        is_start[2:] |= ends_line[:-1] & is_visible[2:]

        # Lookahead from a text's last byte crosses into the next text. Added tokens are matched before any splitting.
        is_start[texts.offsets[texts.offsets > 0] - 1] = False
        for token in self._added_tokens:
            for row in np.flatnonzero(pc.match_substring(texts.as_binary(), token)):
                is_start[texts.offsets[row] : texts.offsets[row + 1]] = False
        return is_start

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        encoded = self._merge_plain_words(words) if self._merger else {}
        for word in words:
            if word not in encoded:
                ids = self._tokenizer.encode(
                    word.decode(), add_special_tokens=False
                ).ids
                encoded[word] = np.array(ids, TOKEN_ID).tobytes()
        return encoded

    def _merge_plain_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Batch-encode the words that need no splitting, since per-call overhead exceeds the cost of the BPE merges."""
        word_array = pa.array(words, pa.large_string())
        plain_words = (
            word_array.filter(pc.match_substring_regex(word_array, _PLAIN_WORD))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = (
            self._merger.encode(_SEPARATOR.join(batch) + _SEPARATOR)
            for batch in batched(plain_words, _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )
        is_separator = ids == self._merger.encode(_SEPARATOR).ids[0]
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(plain_words))
        ids_per_word = (
            RaggedArray(ids[~is_separator], np.insert(end_offsets, 0, 0))
            .as_binary()
            .to_numpy(zero_copy_only=False)
        )
        return dict(zip(map(str.encode, plain_words), ids_per_word.tolist()))
