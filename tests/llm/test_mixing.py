"""Tests for soft-membership mixing, comparing expected and sampled token counts to targets."""

from collections import Counter

import pyarrow as pa
import pytest

from martwright.llm.mixing.domains import fit_domain_classifier
from martwright.llm.mixing.rates import fit_mixture
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    collect_dicts,
    uses_python_udf,
    with_conflicting_columns,
)

SOURCES = ["west"] * 600 + ["south"] * 200 + ["north"] * 100
TEXTS = [prose(n, 20 + n % 60, source) for n, source in enumerate(SOURCES)]
MIXED_DOMAIN_TEXTS = [
    f"{prose(n, 6, 'west')} {prose(n, 6, 'south')}" for n in range(100)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = ["north", "south", "west"] * 30
    texts = [prose(f"labelled {n}", 300, domain) for n, domain in enumerate(labels)]
    train_df = make_documents_df(
        spark, [*texts, None, "text"], source=[*labels, "textless", None]
    )
    return fit_domain_classifier(with_conflicting_columns(train_df, "word"), "source")


def count_tokens_by_domain(rows, weight_column):
    totals = Counter()
    for row in rows:
        totals.update(
            {
                domain: prob * row["n_tokens"] * row[weight_column]
                for domain, prob in row["posteriors"]
            }
        )
    return totals


def test_expected_and_sampled_token_counts_match_targets(
    spark, classifier, as_if_large
):
    docs_df = make_documents_df(spark, TEXTS + MIXED_DOMAIN_TEXTS + [TEXTS[0]] * 500)
    weights = {"west": 1, "south": 2, "north": 1}
    mixture = fit_mixture(docs_df, classifier, weights, token_budget=40_000)
    rates_df = mixture.with_rates(docs_df)
    rows = collect_dicts(rates_df, "doc_id")
    targets = {"north": 10_000, "south": 20_000, "west": 10_000}
    assert mixture.targets == targets
    assert mixture.expected == pytest.approx(targets, rel=1e-3)
    assert count_tokens_by_domain(rows, "rate") == pytest.approx(mixture.expected)
    assert count_tokens_by_domain(rows, "copies") == pytest.approx(targets, rel=0.15)
    assert [row["n_tokens"] for row in rows] == [
        len(row["text"].split()) for row in rows
    ]
    predictions = [max(row["posteriors"], key=lambda entry: entry[1]) for row in rows]
    assert [domain for domain, _ in predictions[:900]] == SOURCES
    assert sum(prob < 0.8 for _, prob in predictions[900:1000]) > 50
    assert not uses_python_udf(rates_df) and not uses_python_udf(
        classifier.memberships(docs_df)
    )


def test_infeasible_target_yields_least_squares_rates(spark, classifier):
    docs_df = make_documents_df(spark, [TEXTS[0], MIXED_DOMAIN_TEXTS[0]])
    mixture = fit_mixture(docs_df, classifier, {"south": 1}, token_budget=100)
    single_domain_row, mixed_domain_row = collect_dicts(
        mixture.with_rates(docs_df), "doc_id"
    )
    # With the other rate at its bound, the weighted squared error is quadratic in this row's rate.
    tokens_by_domain = {
        domain: mixed_domain_row["n_tokens"] * prob
        for domain, prob in mixed_domain_row["posteriors"]
    }
    curvature = sum(
        n_tokens**2 / mixture.available[domain]
        for domain, n_tokens in tokens_by_domain.items()
    )
    optimal_rate = (
        100 * tokens_by_domain["south"] / mixture.available["south"] / curvature
    )
    assert (single_domain_row["rate"], mixed_domain_row["rate"]) == (
        0,
        pytest.approx(optimal_rate, rel=1e-3),
    )
    assert mixture.expected["south"] < 95


def test_sample_replicates_edge_case_rows_unchanged(spark, classifier):
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS + TEXTS[:1] * 2, ids),
        "rate",
        "copies",
        "col",
    )
    mixture = fit_mixture(docs_df, classifier, temperature=1, token_budget=90_000)
    rate_rows = collect_dicts(mixture.with_rates(docs_df), "doc_id")
    assert [(row["n_tokens"], row["rate"]) for row in rate_rows[:3]] == [(0, 0.0)] * 3
    assert {row["copies"] for row in rate_rows[3:]} <= {2, 3}
    pairs = zip(collect_dicts(docs_df, "doc_id"), rate_rows, strict=True)
    expected = [row for row, rate_row in pairs for _ in range(rate_row["copies"])]
    assert collect_dicts(mixture.sample(docs_df), "doc_id") == expected


def test_handles_empty_input_and_no_domains(spark, classifier):
    empty_df = make_documents_df(spark, [], source=pa.array([], pa.string()))
    assert fit_mixture(empty_df, classifier).sample(empty_df).count() == 0
    docs_df = make_documents_df(spark, TEXTS[:5])
    mixture = fit_mixture(docs_df, fit_domain_classifier(empty_df, "source"))
    assert [row["rate"] for row in collect_dicts(mixture.with_rates(docs_df))] == [
        1.0
    ] * 5


@pytest.mark.parametrize(
    "weights", [{"west": -1, "south": 2}, {"west": 0}, {"elsewhere": 1}]
)
def test_rejects_invalid_weights(spark, classifier, weights):
    with pytest.raises(ValueError):
        fit_mixture(make_documents_df(spark, TEXTS[:5]), classifier, weights)
