"""Tests for the Bradley-Terry quality ranker, evaluated on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm.quality.features import extract_text_features
from martwright.llm.quality.ranking import (
    fit_to_labels,
    fit_to_preferences,
    strength_threshold,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    collect_dicts,
    with_conflicting_columns,
)

QUALITY_LABELS = [int(n % 5 != 0) for n in range(400)]
TEXTS = [
    (prose if label else junk)(n, 60 + n % 200)
    for n, label in enumerate(QUALITY_LABELS)
]


def make_labelled_df(spark, ids, labels):
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "quality": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def ranker(spark):
    ids = [*range(200), 1, 2, None, 9999]
    labels = [*QUALITY_LABELS[:200], 1, None, 0, 0]
    return fit_to_labels(
        make_documents_df(spark, TEXTS),
        make_labelled_df(spark, ids, labels),
        sample_size=100,
    )


def test_classifies_held_out_documents_and_mean_score_matches_base_rate(spark, ranker):
    scores = [
        row["score"]
        for row in collect_dicts(
            ranker.score(make_documents_df(spark, TEXTS)), "doc_id"
        )
    ]
    assert [int(score >= 0.3) for score in scores[200:]] == QUALITY_LABELS[200:]
    assert np.mean(scores) == pytest.approx(0.8, abs=0.03)


def test_learns_ranking_from_pairwise_preferences(spark):
    def make_partly_uppercase_text(n):
        words = prose(n, 100).split()
        return " ".join([*map(str.upper, words[: n % 5 * 20]), *words[n % 5 * 20 :]])

    docs = make_documents_df(spark, [make_partly_uppercase_text(n) for n in range(200)])
    pairs_df = (
        spark.range(100)
        .filter("id % 5 < 4")
        .selectExpr("id AS winner_id", "id + 1 AS loser_id")
    )
    edge_case_pairs_df = spark.sql("VALUES (0L, 1L), (NULL, 1L), (9999L, 1L)")
    rows = collect_dicts(
        fit_to_preferences(docs, pairs_df.union(edge_case_pairs_df)).score(docs),
        "doc_id",
    )
    strengths = np.reshape([row["strength"] for row in rows[100:]], (-1, 5))
    assert (np.diff(strengths) < 0).all()


def test_threshold_is_exact_quantile_and_keeps_ties(spark, ranker):
    docs = with_conflicting_columns(
        make_documents_df(spark, TEXTS[:60] + [TEXTS[1]] * 80), "score", "strength"
    )
    strengths = np.array(
        [row["strength"] for row in collect_dicts(ranker.score(docs), "doc_id")]
    )
    filtered_rows = collect_dicts(ranker.keep_best(docs, quantile=0.5), "doc_id")
    assert np.median(strengths) == strengths[1]
    assert [row["doc_id"] for row in filtered_rows] == np.flatnonzero(
        strengths >= strengths[1]
    ).tolist()
    assert {(row["score"], row["row"]) for row in filtered_rows} == {
        ("clutter", "clutter")
    }


def test_default_quantile_matches_low_quality_fraction(spark, ranker):
    retained_ids = {
        row["doc_id"]
        for row in collect_dicts(ranker.keep_best(make_documents_df(spark, TEXTS)))
    }
    assert len(retained_ids ^ set(np.flatnonzero(QUALITY_LABELS))) <= 8


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, ranker):
    rows = collect_dicts(
        ranker.score(make_documents_df(spark, EDGE_CASE_TEXTS)), "doc_id"
    )
    assert all(0 <= row["score"] <= 1 for row in rows) and len(rows) == len(
        EDGE_CASE_TEXTS
    )
    assert rows[0]["score"] == rows[1]["score"]


def test_features_use_full_text_and_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a a",
        "a a a",
        prose(0, 20_000),
        prose(0, 20_000) + " ###",
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert np.array_equal(
        batch_features, np.vstack([extract_text_features(pa.array([t])) for t in texts])
    )
    assert not np.array_equal(batch_features[-1], batch_features[-2])


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([1, 1], 0.75)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, marks, score):
    docs = make_documents_df(spark, TEXTS[:10])
    ranker = fit_to_labels(docs, make_labelled_df(spark, range(len(marks)), marks))
    assert [row["score"] for row in collect_dicts(ranker.score(docs))] == pytest.approx(
        [score] * 10
    )
    assert ranker.keep_best(docs).count() == 10


def test_empty_input_returns_no_scores(spark, ranker):
    scored_df = ranker.score(make_documents_df(spark, TEXTS).filter(F.lit(False)))
    assert (scored_df.count(), strength_threshold(scored_df)) == (0, 0.0)
