"""Binary logistic classifiers over hashed byte n-grams, stored in a single weight matrix."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.support.arrays import ArrowColumn, flat_bytes, lengths_to_offsets

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
# Margins stop growing with text length beyond this many n-grams, so a long text that mixes
# two languages remains as ambiguous as a short one.
NGRAM_SATURATION_COUNT = 600
# Long texts are scored in windows of this many bytes.
WINDOW_BYTES = 2**14

EPOCHS = 4
BATCH_SIZE = 256
LEARNING_RATE = 0.5

# ASCII digits, punctuation and whitespace carry no language signal, so map them all to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte) in string.ascii_letters else 0x20
        for byte in range(256)
    ],
    np.uint8,
)
# 2**32 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def normalize_texts(texts: ArrowColumn) -> list[np.ndarray]:
    """Return each text as lowercase bytes, with a single space before and after each word."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = flat_bytes(pc.binary_join_element_wise("", lowercased, "", " "))
    data = _BYTE_NORMALIZATION_TABLE[data]
    keep_mask = data != 0x20
    keep_mask[1:] |= data[:-1] != 0x20
    keep_mask[offsets[:-1]] = True
    return [
        data[start:stop][keep_mask[start:stop]]
        for start, stop in zip(offsets, offsets[1:])
    ]


def compute_margins(weights: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Compute the log-odds for each normalized text and classifier (column of `weights`)."""
    margins = np.zeros((len(texts), weights.shape[1]))
    for row, text in zip(margins, texts, strict=True):
        ngram_count = 0
        for start in range(0, len(text), WINDOW_BYTES):
            buckets = _ngram_buckets(text[start:], WINDOW_BYTES)
            row += np.einsum("ij->j", weights.take(buckets, axis=0))
            ngram_count += len(buckets)
        row *= _length_scale_factors(ngram_count)
    return margins


def fit_classifiers(texts: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Fit one weight column per +1/-1 column of `targets`, using AdaGrad on short texts."""
    weights = np.zeros((2**BUCKET_BITS, targets.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-2)
    examples = [_ngram_buckets(text, len(text)) for text in texts]
    for _ in range(EPOCHS if targets.size else 0):
        for start in range(0, len(examples), BATCH_SIZE):
            batch, batch_targets = (
                examples[start : start + BATCH_SIZE],
                targets[start : start + BATCH_SIZE],
            )
            counts = np.array([len(example) for example in batch])
            buckets = np.concatenate(batch)
            scale = _length_scale_factors(counts)[:, None]
            margins = (
                np.add.reduceat(weights[buckets], lengths_to_offsets(counts)[:-1])
                * scale
            )
            example_grads = (
                -batch_targets
                * np.exp(-np.logaddexp(0, batch_targets * margins))
                * scale
            )
            active_buckets, inverse = np.unique(buckets, return_inverse=True)
            gradient = np.column_stack(
                [
                    np.bincount(inverse, np.repeat(grads, counts))
                    for grads in example_grads.T
                ]
            )
            squared_grad_sum[active_buckets] += gradient**2
            weights[active_buckets] -= (
                LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[active_buckets])
            )
    return weights


def _ngram_buckets(text: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash buckets of all n-grams that start within the first `window_size` bytes."""
    values = text[: window_size + MAX_NGRAM_LENGTH - 1].astype(np.uint32)
    ngrams = [values]
    for shift in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | values[shift:])
    return np.concatenate(
        [packed[:window_size] for packed in ngrams]
    ) * _HASH_MULTIPLIER >> (32 - BUCKET_BITS)


def _length_scale_factors(counts: np.ndarray | int) -> np.ndarray:
    return np.sqrt(np.minimum(counts, NGRAM_SATURATION_COUNT)) / counts
