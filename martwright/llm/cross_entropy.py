"""Score documents by the cross-entropy difference between target and background language models.

The target model counts n-grams in the in-domain documents, and the background model counts them in
all documents. Both share the same order, smoothing and vocabulary, so their losses can be
subtracted token by token. Scoring is leave-one-out: a document's own n-grams are removed from both
models, since it would otherwise score better just by being in the target set.

The vocabulary grows with the target set, so it stays in a DataFrame. Each chunk of documents looks
up the IDs of its own words, and then the counts of its own n-grams.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.support.arrays import (
    binary_column,
    to_contiguous_array,
    flat_bytes,
    mix_hashes,
    pack_varints,
    offsets_to_row_indices,
    run_offsets,
    unpack_varints,
)
from martwright.llm.support.key_totals import Occurrences, sum_by_key, with_key_totals
from martwright.llm.support.tasks import (
    rebatch_by_size,
    map_batches,
    map_partitions,
    sanitized_text,
)
from martwright.llm.support.words import split_words
from martwright.operators.windows import with_running_total
from martwright.storage.scratch import ScratchDir

# Minimum count in the target set for a word to enter the vocabulary, regardless of the set's size.
MIN_WORD_COUNT = 2
# Dirichlet smoothing: pseudo-counts added to each context, distributed by the lower-order model.
PRIOR_COUNT = 50.0
MAX_ORDER = 3
CHUNK_BYTES = 3 * 2**20

SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"

# In a document chunk, `tokens` holds indices into its distinct `words`, offset by _FIRST_WORD.
# A vocabulary chunk has no documents, and `tokens` holds the vocabulary IDs of its `words`.
_WORD_CHUNK_SCHEMA = "doc_ids array<long>, in_target array<boolean>, tokens binary, n_keys long, words binary"
_ENCODED_CHUNK_SCHEMA = (
    "doc_ids array<long>, in_target array<boolean>, tokens binary, n_keys long"
)

# IDs start at 1 because key 0 is reserved for the empty n-gram.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3


def cross_entropy_difference(
    docs: DataFrame,
    target_col: str = "in_target",
    order: int = 2,
    min_word_count: int = MIN_WORD_COUNT,
    prior_count: float = PRIOR_COUNT,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `target_loss`, `background_loss` and `score` for each row.

    Losses are in nats per token, and `score` is target loss minus background loss. Lower scores are
    closer to the target set: the rows where `target_col` is true (not false or null). Tokens are a
    text's words plus an end token, so null and empty texts have one token. Words occurring fewer
    than `min_word_count` times in the target set map to one unknown token; the vocabulary size is
    otherwise unbounded.
    Texts are never truncated. Duplicate rows and rows with a null ID are counted and scored
    individually. With no target rows, the vocabulary is empty and the target model is uniform.
    Empty input returns no rows, and other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    is_target = F.col(target_col).eqNullSafe(True).alias("in_target")
    corpus = docs.select(F.col("doc_id").cast("long"), sanitized_text(), is_target)
    with ScratchDir(docs.sparkSession) as scratch:
        vocabulary = build_shared_vocabulary(
            corpus.filter("in_target"), min_word_count, scratch
        )
        n_ids = vocabulary.count() + _FIRST_WORD - 1
        return with_key_totals(
            _build_encoded_chunks(corpus, vocabulary, order, scratch),
            partial(_get_ngram_occurrences, order=order, n_ids=n_ids),
            partial(_compute_losses, n_ids=n_ids, prior_count=prior_count),
            SCHEMA,
            ScratchDir(docs.sparkSession),
        )


def build_shared_vocabulary(
    target_docs: DataFrame, min_word_count: int, scratch: ScratchDir
) -> DataFrame:
    """Return each vocabulary word's hash (`word`) and `id`, numbered by descending frequency."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", CHUNK_BYTES):
            words = np.sort(_hashes_to_keys(split_words(batch["text"]).hashes))
            offsets = run_offsets(words)
            yield pa.record_batch({"word": words[offsets[:-1]], "n": np.diff(offsets)})

    partial_counts = map_partitions(
        target_docs.select("text"), count_words, "word long, n long"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    frequent_words = scratch.materialize(counts.filter(F.col("n") >= min_word_count))
    ranked = with_running_total(frequent_words, "n", [F.desc("n"), F.asc("word")])
    return scratch.materialize(
        ranked.selectExpr("word", f"position + {_FIRST_WORD - 1} AS id")
    )


def _build_encoded_chunks(
    corpus: DataFrame, vocabulary: DataFrame, order: int, scratch: ScratchDir
) -> DataFrame:
    """Split `corpus` into chunks and encode their tokens as vocabulary IDs.

    The lookup is a sum by word: the vocabulary contributes the ID and document chunks contribute 0.
    """

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_chunk, rebatch_by_size(batches, "text", CHUNK_BYTES))

    doc_chunks = map_partitions(corpus, to_chunks, _WORD_CHUNK_SCHEMA)
    vocab_chunks = map_batches(
        vocabulary, _build_vocabulary_chunk, "tokens binary, n_keys long, words binary"
    )
    chunks = doc_chunks.unionByName(vocab_chunks, allowMissingColumns=True)
    return with_key_totals(
        chunks,
        _get_word_occurrences,
        partial(_encode_chunk, order=order),
        _ENCODED_CHUNK_SCHEMA,
        scratch,
    )


def _build_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Pack a batch of documents into one row, concatenating their tokens."""
    words = split_words(docs["text"])
    encoded = pc.dictionary_encode(pa.array(_hashes_to_keys(words.hashes)))
    distinct_words = encoded.dictionary.to_numpy()
    tokens = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _BOUNDARY
    )
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "in_target": pa.ListArray.from_arrays([0, len(docs)], docs["in_target"]),
            **_pack_tokens_and_words(tokens, distinct_words),
        }
    )


def _build_vocabulary_chunk(known: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        _pack_tokens_and_words(known["id"].to_numpy(), known["word"].to_numpy())
    )


def _pack_tokens_and_words(tokens: np.ndarray, words: np.ndarray) -> dict:
    return {
        "tokens": pack_varints(tokens, np.array([0, len(tokens)])),
        "n_keys": [len(words) + _FIRST_WORD],
        "words": binary_column(words, np.array([0, len(words)])),
    }


def _get_word_occurrences(chunk: pa.Table) -> Occurrences:
    """Return word keys by chunk-local index, with their IDs for a vocabulary chunk, otherwise 0."""
    keys = np.pad(flat_bytes(chunk["words"])[0].view(np.int64), (_FIRST_WORD, 0))
    ids = np.zeros((len(keys), 1), np.int64)
    if chunk["doc_ids"].null_count:
        ids[_FIRST_WORD:, 0] = unpack_varints(chunk["tokens"])[0]
    return Occurrences(keys, ids)


def _encode_chunk(
    chunk: pa.Table, own: Occurrences, totals: np.ndarray, order: int
) -> pa.Table:
    """Replace chunk-local indices with vocabulary IDs. Vocabulary chunks produce no rows."""
    if chunk["doc_ids"].null_count:
        return chunk.select(["doc_ids", "in_target", "tokens", "n_keys"])[:0]
    ids = np.maximum(totals[:, 0], _UNKNOWN)
    ids[_BOUNDARY] = _BOUNDARY
    tokens = ids.take(unpack_varints(chunk["tokens"])[0])
    return pa.table(
        {
            "doc_ids": chunk["doc_ids"],
            "in_target": chunk["in_target"],
            "tokens": pack_varints(tokens, np.array([0, len(tokens)])),
            "n_keys": [order * len(tokens)],
        }
    )


def _get_ngram_occurrences(chunk: pa.Table, order: int, n_ids: int) -> Occurrences:
    """Return a chunk's contributions to the target and background n-gram counts.

    The output starts with each document's token count under key 0, followed, for each length, by
    the n-grams ending at each token. Texts are left-padded with boundary tokens. An n-gram's key
    packs its token IDs as digits in base `n_ids + 1`, or hashes them if that could exceed 63 bits.
    """
    tokens, _ = unpack_varints(chunk["tokens"])
    offsets = _document_offsets(tokens)
    keys = [np.zeros(len(offsets) - 1, np.int64), tokens]
    lagged_tokens = tokens
    base = n_ids + 1
    for length in range(2, order + 1):
        lagged_tokens = np.roll(lagged_tokens, 1)
        lagged_tokens[offsets[:-1]] = _BOUNDARY
        if base**length <= 2**63:
            keys.append(lagged_tokens * base ** (length - 1) + keys[-1])
        else:
            keys.append(
                _hashes_to_keys(
                    mix_hashes(
                        mix_hashes(keys[-1].view(np.uint64))
                        + lagged_tokens.view(np.uint64)
                    )
                )
            )
    in_target = (
        to_contiguous_array(chunk["in_target"]).flatten().to_numpy(zero_copy_only=False)
    )
    model_mask = np.column_stack((in_target, np.ones_like(in_target)))
    lengths = np.diff(offsets)
    amounts = [
        model_mask * lengths[:, None],
        *[np.repeat(model_mask, lengths, axis=0)] * order,
    ]
    return Occurrences(np.concatenate(keys), np.concatenate(amounts, dtype=np.int32))


def _compute_losses(
    chunk: pa.Table,
    own: Occurrences,
    totals: np.ndarray,
    n_ids: int,
    prior_count: float,
) -> pa.Table:
    doc_ids = to_contiguous_array(chunk["doc_ids"]).flatten()
    n_docs = len(doc_ids)
    lengths = own.amounts[:n_docs, 1].astype(np.int64)
    n_tokens = lengths.sum()
    offsets = _document_offsets(own.keys[n_docs : n_docs + n_tokens])
    doc_indices = offsets_to_row_indices(offsets)

    def get_leave_one_out_counts(start: int) -> np.ndarray:
        span = slice(start, start + n_tokens)
        doc_ngram_keys = (
            mix_hashes(own.keys[span].view(np.uint64)).view(np.int64) + doc_indices
        )
        _, sums, positions = sum_by_key(doc_ngram_keys, own.amounts[span])
        return totals[span] - sums.take(positions, axis=0)

    counts = get_leave_one_out_counts(n_docs)
    n_other_tokens = totals[:n_docs] - own.amounts[:n_docs]
    n_other_docs = counts[offsets[1:] - 1]
    probs = (counts + 1) / (n_other_tokens.take(doc_indices, axis=0) + n_ids)
    for start in range(n_docs + n_tokens, len(totals), n_tokens):
        context_counts = np.roll(counts, 1, axis=0)
        context_counts[offsets[:-1]] = n_other_docs
        counts = get_leave_one_out_counts(start)
        probs = (counts + prior_count * probs) / (context_counts + prior_count)
    target_loss, background_loss = (
        -np.add.reduceat(np.log(probs), offsets[:-1]).T / lengths
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": lengths,
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }
    )


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 1).view(np.int64)


def _document_offsets(tokens: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(tokens == _BOUNDARY) + 1))
