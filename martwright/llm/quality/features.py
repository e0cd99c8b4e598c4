"""Language-agnostic, document-level features for text quality scoring.

The features cover text length, character class ratios and repetition.
"""

import string

import numpy as np
import pyarrow as pa

from martwright.llm.support.arrays import (
    flat_bytes,
    offsets_to_row_indices,
    run_offsets,
)
from martwright.llm.support.words import split_words, window_hashes

# ASCII character classes to count. All other bytes fall into one additional class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "|/\\",
    "<>[]{}=_",
    "#$%&*+@^`~",
)
# Word n-gram sizes used for the repetition features.
PHRASE_LENGTHS = (1, 2, 5)

_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 1
# An n-gram's sort key is its text's row index, followed by this many bits of its hash.
_PHRASE_BITS = 44


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text. Empty texts get all zeros."""
    data, byte_offsets = flat_bytes(texts)
    words = split_words(texts)
    n_bytes = np.diff(byte_offsets)
    n_words = np.diff(words.offsets)
    word_rows = offsets_to_row_indices(words.offsets)

    byte_classes = np.split(_BYTE_TO_CLASS[data], byte_offsets[1:-1])
    class_counts = np.array(
        [
            np.bincount(classes, minlength=_N_CHARACTER_CLASSES)
            for classes in byte_classes
        ]
    )
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    repeat_counts = [
        np.bincount(word_rows[1:][is_adjacent_repeat], minlength=len(texts))
    ]
    for ngram_size in PHRASE_LENGTHS:
        repeat_counts += _count_repeated_phrases(
            words.hashes, word_rows, ngram_size, len(texts)
        )

    ratios = np.column_stack(
        (
            class_counts / np.maximum(n_bytes, 1)[:, None],
            np.column_stack(repeat_counts) / np.maximum(n_words, 1)[:, None],
        )
    )
    log_lengths = np.log1p(np.column_stack((n_words, n_bytes / np.maximum(n_words, 1))))
    return np.column_stack((ratios, np.sqrt(ratios), log_lengths, np.sqrt(log_lengths)))


def _count_repeated_phrases(
    hashes: np.ndarray, word_rows: np.ndarray, ngram_size: int, n_texts: int
) -> list[np.ndarray]:
    """Count n-gram repeats per text, both in total and for its most frequent n-gram."""
    ngram_hashes = window_hashes(hashes, ngram_size)
    start_rows = word_rows[: len(ngram_hashes)]
    keys = start_rows.astype(np.uint64) << _PHRASE_BITS | ngram_hashes >> (
        64 - _PHRASE_BITS
    )
    keys = np.sort(keys[start_rows == word_rows[ngram_size - 1 :]])
    runs = run_offsets(keys)
    run_rows = (keys[runs[:-1]] >> _PHRASE_BITS).astype(np.int64)
    repeat_counts = np.diff(runs) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_rows, repeat_counts)
    return [np.bincount(run_rows, repeat_counts, n_texts), max_repeats]
