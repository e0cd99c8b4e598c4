"""Tests for language identification accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.language import codes
from martwright.llm.language.identifier import fit_language_identifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    prose,
    collect_dicts,
    with_conflicting_columns,
)

LANGUAGES = sorted(SYLLABLES)


@pytest.fixture(scope="module")
def identifier(spark):
    labels = LANGUAGES * 15 + ["west"] * 200
    texts = [prose(n, 80, language) for n, language in enumerate(labels)]
    train_df = make_documents_df(
        spark, [*texts, None, "12", "abc"], lang=[*labels, "none", "digits", None]
    )
    return fit_language_identifier(
        with_conflicting_columns(train_df, "name"), passages_per_language=600
    )


def test_identifies_held_out_texts_of_varying_length(spark, identifier):
    labels = LANGUAGES * 30
    texts = [
        prose(f"new {n}", [6, 40, 3000][n % 3], language).upper()
        for n, language in enumerate(labels)
    ]
    rows = collect_dicts(
        identifier.identify(make_documents_df(spark, texts, lang=["wrong"] * 120)),
        "doc_id",
    )
    assert identifier.languages == LANGUAGES
    assert [row["lang_pred"] for row in rows] == labels
    assert all(0.6 < row["score"] <= 1 and not row["ambiguous"] for row in rows)


def test_prediction_is_not_biased_toward_start_of_long_text(identifier):
    text = f"{prose(1, 10_000, 'north')} {prose(2, 40_000, 'south')}"
    assert identifier.predict(pa.array([text]))["lang_pred"].tolist() == ["south"]


def test_flags_only_evenly_mixed_texts_as_ambiguous(identifier):
    mixed_texts = [
        f"{prose(1, n, 'south')} {prose(2, 400 - n, 'west')}" for n in range(401)
    ]
    ambiguous_indices = np.flatnonzero(
        identifier.predict(pa.array(mixed_texts))["ambiguous"]
    )
    assert (
        len(ambiguous_indices)
        and 120 < ambiguous_indices.min()
        and ambiguous_indices.max() < 280
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "score", "ambiguous"
    )
    rows = collect_dicts(identifier.identify(docs_df), "doc_id")
    predictions = [(row["lang_pred"], row["score"], row["ambiguous"]) for row in rows]
    assert predictions[:4] == [("und", 0.0, True)] * 4
    assert {language for language, _, _ in predictions[4:10]} <= set(LANGUAGES)
    assert predictions[:10] == predictions[10:]


def test_language_filter_returns_matching_rows_unchanged(spark, identifier):
    texts = [None, "123", *(prose(5, 50, language) for language in LANGUAGES)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "score", "lang_pred"
    )
    assert (
        collect_dicts(identifier.keep_identified(docs_df), "doc_id")
        == collect_dicts(docs_df, "doc_id")[2:]
    )
    assert [
        row["doc_id"]
        for row in collect_dicts(identifier.keep_identified(docs_df, ["north"]))
    ] == [3]


@pytest.mark.parametrize(
    ("names", "verdict"), [([], ("und", 0.0)), (["west"], ("west", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, names, verdict):
    train_df = make_documents_df(
        spark, ["some words"] * len(names), lang=pa.array(names, pa.string())
    )
    model = fit_language_identifier(train_df, passages_per_language=10)
    [row] = collect_dicts(
        model.identify(make_documents_df(spark, ["other words"], [None]))
    )
    assert (row["lang_pred"], row["score"]) == verdict
    assert model.identify(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("n_classes", [4, 5, 6, 16, 40, 256])
def test_decoding_corrects_up_to_a_quarter_of_the_bits(n_classes):
    codewords = codes.build_codewords(n_classes)
    n_bits = codewords.shape[1]
    rng = np.random.default_rng(0)
    assert (np.abs(codewords.sum(axis=0)) < n_classes).all()
    margins = 3 * codewords
    for row in margins:
        row[rng.choice(n_bits, n_bits // 4, replace=False)] *= -1
    probs = codes.decode_class_probabilities(
        codewords, np.full_like(codewords, 1 / n_bits), margins
    )
    assert probs.argmax(axis=1).tolist() == list(range(n_classes))


def test_downweights_unreliable_bits_per_class():
    codewords = codes.build_codewords(4)
    margins = np.tile(codewords[0], (50, 1))
    margins[:40, 2] *= -1
    reliability = codes.compute_bit_reliability(codewords, margins, np.zeros(50, int))
    assert reliability[0, 2] < reliability[0, 1] / 4
    assert reliability.sum(axis=1) == pytest.approx(1)
