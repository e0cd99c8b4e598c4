"""Encode text with the `tokenizers` library, caching the ids of each distinct word."""

import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martwright.llm.support.arrays import binary_column, flat_bytes, lengths_to_offsets
from martwright.llm.tokens.vocabulary import is_plain_byte_level

# The cache is cleared at roughly this size, counting `_ENTRY_BYTES` of overhead per entry.
CACHE_BYTES = 160 * 2**20
_ENTRY_BYTES = 120
# The overhead of a tokenizer call equals the cost of encoding a word, so batch up to this many.
WORDS_PER_CALL = 64

# Bytes that cannot start whitespace. The non-ASCII exclusions are lead bytes of Unicode whitespace.
_IS_NON_SPACE_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)


class CachingTokenizer:
    """Produces the same ids as `tokenizers`, without adding special tokens, truncating or padding.

    A byte-level tokenizer never merges across certain boundaries, such as the end of a word. Texts
    are split there and each part is looked up in a cache. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._specials = {token["content"] for token in config["added_tokens"]}
        self._can_cut = is_plain_byte_level(config) and " " not in "".join(
            self._specials
        )
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, token_id in vocab.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in self._specials else token
            )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __reduce__(self) -> tuple:
        return type(self), (self._tokenizer.to_str(),)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts as one flat array, and the offsets of the texts in it."""
        if not self._can_cut:
            return self._ask_library(texts.to_pylist())
        data, text_offsets = flat_bytes(texts)
        word_offsets = self._cuts(texts, data, text_offsets)
        words = binary_column(data, word_offsets).dictionary_encode()
        packed, packed_offsets = flat_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            packed.view(np.uint32),
            packed_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Find split offsets between an ASCII letter and non-letter, and before a leading space."""
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary = _find_word_boundaries(data, offsets)
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        for special_token in self._specials:
            for row in pc.indices_nonzero(
                pc.match_substring(texts, special_token)
            ).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words, encoding and caching any cache misses."""
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        packed = pa.array(list(map(self._known.get, _as_list(words))), pa.binary())
        new_words = words.filter(packed.is_null())
        new_ids = self._encode_apart(new_words)
        self._known.update(zip(_as_list(new_words), _as_list(new_ids), strict=True))
        self._known_bytes += (
            new_words.nbytes + new_ids.nbytes + len(new_words) * _ENTRY_BYTES
        )
        return pc.replace_with_mask(packed, packed.is_null(), new_ids)

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        """Encode each word independently. One with a leading space can be batched after any other."""
        data, offsets = flat_bytes(words)
        can_append = _find_word_boundaries(data, offsets)[offsets]
        can_append[::WORDS_PER_CALL] = False
        content = data.tobytes()
        batch_offsets = offsets[~can_append].tolist()
        ids, _ = self._ask_library(
            [content[start:end].decode() for start, end in pairwise(batch_offsets)]
        )
        return binary_column(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a `len(data) + 1` mask of the spaces followed by non-whitespace in the same text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & _IS_NON_SPACE_BYTE[data[1:]]
    is_boundary[offsets - 1] = False
    return is_boundary


def _as_list(column: pa.Array) -> list[bytes]:
    return column.to_numpy(zero_copy_only=False).tolist()
