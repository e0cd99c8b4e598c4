"""Tests for the ML models, using brute-force reference implementations or holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from martwright.learning import queries as learning
from martwright.plain_sql import plain_sql
from martwright.reports import queries as reports
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

pytestmark = pytest.mark.parametrize(
    "data", ["sample", "messy", "scrambled", "shop", "empty"]
)

CUTOFF = pd.Timestamp(learning.TRAINING_CUTOFF)


def model(name, data_dir, select="*", clauses=""):
    return run_sql(
        f"SELECT {select} FROM ({plain_sql(name)}) {clauses}", data_dir
    ).to_pandas()


def split_orders_at_cutoff(data_dir):
    """Split orders into (before cutoff, on or after cutoff), indexed by unique, non-null ID."""
    orders = model("stg_orders", data_dir).dropna(subset="order_id")
    orders = (
        orders.drop_duplicates("order_id", keep=False)
        .set_index("order_id")
        .sort_index()
    )
    purchased_at = orders.order_purchase_timestamp
    delivered_at = orders.order_delivered_customer_date
    orders["days"] = np.trunc((delivered_at - purchased_at) / pd.Timedelta(days=1))
    return orders[purchased_at < CUTOFF], orders[purchased_at >= CUTOFF]


@pytest.mark.parametrize("query", [learning.warehouse_placement])
def test_sites_match_weighted_k_means_in_numpy(result, data_dir, query):
    demand = model(
        "located_order_lines",
        data_dir,
        "customer_zip_code_prefix, customer_lat, customer_lng, sum(price + freight_value) AS value",
        "WHERE customer_lat IS NOT NULL GROUP BY ALL HAVING value > 0 ORDER BY 1",
    )
    if demand.empty:
        assert len(result) == 0
        return
    points = demand[["customer_lat", "customer_lng"]].to_numpy()
    weights = demand.value.to_numpy(float)

    def squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    seed_indices = [weights.argmax()]
    while len(seed_indices) < min(5, len(points)):
        seed_scores = weights * squared_distances(points[seed_indices]).min(axis=1)
        seed_scores[seed_indices] = -1
        seed_indices.append(seed_scores.argmax())
    centroids = points[seed_indices]
    for _ in range(10):
        labels = squared_distances(centroids).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = np.average(
                points, axis=0, weights=weights * (labels == cluster)
            )
    labels = squared_distances(centroids).argmin(axis=1)
    expected = [
        (
            cluster + 1,
            *centroid,
            (labels == cluster).sum(),
            demand.value[labels == cluster].sum(),
        )
        for cluster, centroid in enumerate(centroids)
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("query", [learning.seller_delivery_effects])
def test_seller_effects_match_backfitting_in_pandas(result, data_dir, query):
    columns = (
        "DISTINCT order_id, seller_id, customer_state, delivery_days::DOUBLE AS days"
    )
    deliveries = model("order_enriched", data_dir, columns).dropna().assign(effect=0.0)
    global_mean = deliveries.days.mean()

    def regularized_mean(residuals, key):
        groups = residuals.groupby(deliveries[key])
        return groups.transform("sum") / (groups.transform("size") + 10)

    for _ in range(10):
        state_effect = regularized_mean(
            deliveries.days - global_mean - deliveries.effect, "customer_state"
        )
        deliveries["effect"] = regularized_mean(
            deliveries.days - global_mean - state_effect, "seller_id"
        )
    expected = [
        (seller_id, len(group), group.days.mean(), global_mean + group.effect.iloc[0])
        for seller_id, group in deliveries.groupby("seller_id")
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("query", [learning.seller_segments])
def test_segments_explain_at_least_half_of_variance(result, data, data_dir, query):
    mart = model("seller_performance", data_dir).astype({"total_item_revenue": float})
    sellers = mart.merge(
        result.to_pandas(), on=["seller_id", "seller_state", "total_orders"]
    )
    assert len(sellers) == len(mart) == len(result)
    log_totals = np.log1p(
        sellers[["total_orders", "total_item_revenue"]].where(lambda x: x >= 0)
    )
    features = log_totals.join(
        sellers[["avg_review_score", "avg_delivery_days"]]
    ).dropna()
    assert list(sellers.segment.dropna().index) == list(features.index)
    if data == "sample":
        scaled = (features - features.mean()) / features.std(ddof=0)
        residuals = scaled - scaled.groupby(sellers.segment).transform("mean")
        assert set(sellers.segment.dropna()) == {1, 2, 3, 4, 5}
        assert (residuals**2).to_numpy().sum() <= 0.5 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize("query", [learning.predict_delivery_days])
def test_delivery_predictions_beat_median_baseline(result, data, data_dir, query):
    pre_cutoff, holdout = split_orders_at_cutoff(data_dir)
    training = pre_cutoff[pre_cutoff.order_delivered_customer_date < CUTOFF]
    predictions = result.to_pandas().set_index("order_id").sort_index()
    assert list(predictions.index) == list(holdout.index)
    np.testing.assert_array_equal(predictions.actual_days, holdout.days)
    assert predictions.predicted_days.between(0, np.inf, inclusive="left").all()
    if data == "sample":
        mae = (predictions.predicted_days - holdout.days).abs().mean()
        assert mae <= 0.9 * (training.days.median() - holdout.days).abs().mean()


@pytest.mark.parametrize("query", [learning.predict_low_review])
def test_low_review_risk_meets_auc_threshold(result, data, data_dir, query):
    scores = dict(
        collect_sorted_rows(
            run_sql(plain_sql("order_review_scores"), data_dir).drop_null()
        )
    )
    pre_cutoff, holdout = split_orders_at_cutoff(data_dir)
    labels = {
        order_id: scores[order_id] <= 2 if order_id in scores else None
        for order_id in holdout.index
    }
    assert collect_sorted_rows(result, "order_id", "low_review") == list(labels.items())
    predictions = result.to_pandas()
    has_training_data = pre_cutoff.index.isin(scores).any()
    assert (
        predictions.risk.between(0, 1) if has_training_data else predictions.risk.isna()
    ).all()
    if data == "sample":
        positives, negatives = (
            predictions.risk[predictions.low_review.eq(label)].to_numpy()
            for label in (True, False)
        )
        assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.68


@pytest.mark.parametrize("query", [learning.forecast_state_orders])
def test_forecast_beats_seasonal_naive_baseline(result, data, data_dir, query):
    start_date = pd.Timestamp("2024-06-03").date()
    daily = model(
        "sales_lines",
        data_dir,
        f"customer_state, order_date - DATE '{start_date}' AS day, count(DISTINCT order_id) AS n",
        "WHERE order_id IS NOT NULL GROUP BY ALL",
    )
    counts = {
        (state, day): n for state, day, n in daily.dropna().itertuples(index=False)
    }
    rows = [
        (state, (date - start_date).days, *orders)
        for state, date, *orders in collect_sorted_rows(result)
    ]
    states = sorted({state for state, day in counts if day < 0})
    actuals = [
        (state, day, counts.get((state, day), 0))
        for state in states
        for day in range(28)
    ]
    assert [row[:3] for row in rows] == actuals
    assert all(0 <= row[3] < np.inf for row in rows)
    if data == "sample":
        errors = [actual - forecast for _, _, actual, forecast in rows]
        baseline_errors = [
            actual - counts.get((state, day % 7 - 7), 0)
            for state, day, actual in actuals
        ]
        assert np.linalg.norm(errors) <= 0.95 * np.linalg.norm(baseline_errors)


@pytest.mark.parametrize("query", [learning.review_complaint_themes])
def test_theme_shares_sum_to_one_per_seller(result, data, query):
    themes = result.to_pandas()
    assert not themes.duplicated(["theme", "seller_id"]).any()
    np.testing.assert_allclose(themes.groupby("seller_id").theme_share.sum(), 1)
    if data == "sample":
        assert themes.theme.max() >= 2


@pytest.mark.parametrize("query", [reports.underserved_markets])
def test_markets_are_ranked_by_untapped_gmv(result, query):
    markets = result.to_pandas().sort_values("position")
    assert list(markets.position) == list(range(1, len(markets) + 1))
    assert markets.customer_state.is_unique
    assert markets.untapped_gmv.round(2).is_monotonic_decreasing
    assert markets.underserved.is_monotonic_decreasing
    assert markets.underserved.any() == (markets.untapped_gmv.round(2) > 0).any()
