"""Tests for cross-entropy difference scoring against leave-one-out reference n-gram models."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm.cross_entropy import PRIOR_COUNT, cross_entropy_difference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    collect_dicts,
    with_conflicting_columns,
)

END, UNKNOWN = 0, 1


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def extract_ngrams(tokens, order):
    padded = [END] * (order - 1) + tokens
    return [tuple(padded[start : start + order]) for start in range(len(tokens))]


def compute_reference_loss(tokens, train_docs, order, n_ids):
    probs = [1 / n_ids] * len(tokens)
    for length in range(1, order + 1):
        train_ngrams = [
            ngram for doc in train_docs for ngram in extract_ngrams(doc, length)
        ]
        ngram_counts, context_counts = Counter(train_ngrams), Counter(
            ngram[:-1] for ngram in train_ngrams
        )
        prior = n_ids if length == 1 else PRIOR_COUNT
        probs = [
            (ngram_counts[ngram] + prior * lower_order_prob)
            / (context_counts[ngram[:-1]] + prior)
            for ngram, lower_order_prob in zip(extract_ngrams(tokens, length), probs)
        ]
    return -sum(map(math.log, probs)) / len(tokens)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_leave_one_out_reference(spark, order):
    texts = [
        *(prose(n % 17, 10 * n) for n in range(20)),
        "Twice",
        "Twice",
        *EDGE_CASE_TEXTS[:-1],
    ]
    target_flags = [[True, False, None][n % 3] for n in range(len(texts))]
    target_word_counts = Counter(
        w
        for text, in_target in zip(texts, target_flags)
        if in_target
        for w in split_words(text)
    )
    min_count = math.ceil(max(2, 0.004 * target_word_counts.total()))
    vocab = {word for word, n in target_word_counts.items() if n >= min_count}
    tokens = [
        [*(w if w in vocab else UNKNOWN for w in split_words(text)), END]
        for text in texts
    ]

    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, in_target=target_flags), "score", "chunk"
    )
    rows = collect_dicts(
        cross_entropy_difference(docs_df, order=order, min_word_count=min_count),
        "doc_id",
    )
    for doc_id, row in zip(range(len(texts)), rows, strict=True):
        other_ids = [n for n in range(len(texts)) if n != doc_id]
        target_loss, background_loss = (
            compute_reference_loss(
                tokens[doc_id], [tokens[n] for n in train_ids], order, len(vocab) + 2
            )
            for train_ids in ([n for n in other_ids if target_flags[n]], other_ids)
        )
        expected = [
            doc_id,
            len(tokens[doc_id]),
            target_loss,
            background_loss,
            target_loss - background_loss,
        ]
        assert list(row.values()) == pytest.approx(expected)


def test_large_vocabulary_includes_all_repeated_target_words(spark):
    # With more than 2**21 words, a trigram's three IDs cannot be bit-packed into a single key.
    n_texts, n_words = 22, 100_000
    texts = [
        " ".join(f"{n}-{word:x}" for word in range(n_words)) for n in range(n_texts)
    ] * 2
    docs_df = make_documents_df(spark, texts, in_target=[True] * len(texts))

    def compute_loss(unigram_count, context_count):
        prob = (unigram_count + 1) / (
            n_other_docs * (n_words + 1) + n_texts * n_words + 2
        )
        for _ in ("bigram", "trigram"):
            prob = (1 + PRIOR_COUNT * prob) / (context_count + PRIOR_COUNT)
        return -math.log(prob)

    n_other_docs = len(texts) - 1
    expected = (
        compute_loss(1, n_other_docs)
        + (n_words - 1) * compute_loss(1, 1)
        + compute_loss(n_other_docs, 1)
    ) / (n_words + 1)
    rows = collect_dicts(cross_entropy_difference(docs_df, order=3))
    losses = [
        row[column] for row in rows for column in ("target_loss", "background_loss")
    ]
    assert losses == pytest.approx([expected] * 2 * len(texts), rel=1e-9)


def test_scores_null_and_blank_documents(spark):
    docs_df = make_documents_df(spark, [None, "", " "], in_target=[True, True, False])
    assert [
        row["n_tokens"] for row in collect_dicts(cross_entropy_difference(docs_df))
    ] == [1] * 3


def test_in_domain_text_scores_lower_regardless_of_length_or_duplicates(spark):
    texts = [prose(n, 200, "south" if n < 60 else "west") for n in range(120)]
    texts += [prose("long", 200_000, "west"), *[texts[100]] * 60]
    ids = [*range(121), *[None] * 60]
    docs_df = make_documents_df(spark, texts, ids).withColumn(
        "in_target", F.col("doc_id") < 40
    )
    rows = collect_dicts(cross_entropy_difference(docs_df), "doc_id")
    scores = [row["score"] for row in rows]
    assert max(scores[:60]) < 0 < min(scores[60:])
    assert [row["n_tokens"] for row in rows] == [201] * 120 + [200_001] + [201] * 60


def test_handles_empty_target_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, ["some words", "more words"], in_target=[False, False]
    )
    losses = [
        row["target_loss"] for row in collect_dicts(cross_entropy_difference(docs_df))
    ]
    assert losses == pytest.approx([math.log(2)] * 2)
    assert cross_entropy_difference(docs_df.filter("in_target")).count() == 0
