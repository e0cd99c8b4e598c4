"""Error-correcting output codes (ECOC): build and decode a +1/-1 codeword for each class."""

import numpy as np

# Up to this many classes, use an exhaustive code with one bit per binary split of the classes.
MAX_EXHAUSTIVE_CLASSES = 5
# With more classes, use the rows of a Hadamard matrix of at least this order.
MIN_HADAMARD_ORDER = 16


def build_codewords(n_classes: int) -> np.ndarray:
    """Build one codeword row per class. Any two rows differ in more than half of their bits."""
    classes = np.arange(n_classes)[:, None]
    if n_classes <= MAX_EXHAUSTIVE_CLASSES:
        bits = np.arange(1, 2**n_classes // 2) >> classes & 1
    else:
        order = max(MIN_HADAMARD_ORDER, 1 << (n_classes - 1).bit_length())
        # Sort row indices by popcount so that all columns are distinct even with only a few rows.
        rows = np.argsort(np.bitwise_count(np.arange(order)), kind="stable")[classes]
        bits = np.bitwise_count(rows & np.arange(1, order)) & 1
    return np.where(bits, 1.0, -1.0)


def compute_bit_reliability(
    codewords: np.ndarray, margins: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Count correct predictions per class and bit, normalized to sum to 1 for each class."""
    n_correct = np.ones_like(codewords)
    np.add.at(n_correct, labels, margins * codewords[labels] > 0)
    return n_correct / n_correct.sum(axis=1, keepdims=True)


def decode_class_probabilities(
    codewords: np.ndarray, reliability: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return class probabilities for each row of `margins` using loss-weighted decoding.

    The distance to a codeword is the logistic loss of its bits, each weighted by its reliability.
    Distances are scaled so that their differences are mean margins, which makes them log-odds.
    """
    distances = np.column_stack(
        [
            (np.logaddexp(0, -codeword * margins) * weights).sum(axis=1)
            for codeword, weights in zip(codewords, reliability, strict=True)
        ]
    )
    hamming_fraction = (
        np.mean(codewords[0] != codewords[1]) if len(codewords) > 1 else 1.0
    )
    odds = np.exp((distances.min(axis=1, keepdims=True) - distances) / hamming_fraction)
    return odds / odds.sum(axis=1, keepdims=True)
