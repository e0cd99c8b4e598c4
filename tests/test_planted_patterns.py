"""Tests that the exploratory analyses detect or ignore known patterns in synthetic data."""

from datetime import date
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from martwright.concurrency import run_each
from martwright.learning import queries as learning
from martwright.learning.centres import fit_k_means
from martwright.learning.delivery_time import margin_to_days
from martwright.learning.evaluation import area_under_roc
from martwright.learning.forecast import forecast_national_orders
from martwright.learning.segments import assign_segments, fit_segments
from martwright.operators.frames import create_literal_df
from martwright.reports import queries as reports
from martwright.reports.trends import detect_anomalies
from tests import shop
from tests.support import (
    copy_with_transform,
    assert_same_rows,
    collect_sorted_rows,
    write_export,
)


def test_complaint_themes_are_attributed_to_sellers(spark, tmp_path):
    comments = {
        "slow": (
            1,
            [
                "the parcel came late",
                "late again, parcel delayed",
                "the delayed parcel",
            ],
        ),
        "careless": (
            2,
            ["the box was broken", "broken and dented", "dented box, the usual"],
        ),
        "good": (
            5,
            ["the order came, and was as usual", "again the best", "the best again"],
        ),
    }
    reviews, items = [], []
    for seller, (score, texts) in comments.items():
        for i, text in enumerate(texts * (15 if score <= 2 else 60)):
            order_id = f"{seller} {i}"
            reviews.append(shop.make_review(order_id, order_id, str(score), text))
            items.append(shop.make_order_item(order_id, "1", "p", seller, "1", "1"))
    data_dir = write_export(
        tmp_path, raw_order_reviews=reviews * 2, raw_order_items=items
    )
    themes_df = learning.review_complaint_themes(spark, data_dir)
    assert collect_sorted_rows(themes_df, "seller_id", "top_words", "complaints") == [
        ("careless", "box, broken, dented", 45),
        ("slow", "parcel, delayed, late", 45),
    ]


def test_finds_all_complaint_themes_in_large_vocabulary(spark, tmp_path):
    rng = np.random.default_rng(0)
    reviews = []
    items = []
    for seller in "abcdefghijkl":
        words = [
            seller + "".join(letters) for letters in product("mnopqrstuv", repeat=2)
        ]
        for i in range(60):
            order_id = f"{seller} {i}"
            text = " ".join(rng.choice(words, 20))
            reviews.append(shop.make_review(order_id, order_id, "1", text))
            items.append(shop.make_order_item(order_id, "1", "p", seller, "1", "1"))
    data_dir = write_export(tmp_path, raw_order_reviews=reviews, raw_order_items=items)
    themes = collect_sorted_rows(
        learning.review_complaint_themes(spark, data_dir), "theme", "complaints"
    )
    assert themes == [(theme, 60) for theme in range(1, 13)]


def test_k_means_is_independent_of_partitioning(spark):
    points_df = spark.range(500).selectExpr("sin(id) AS x", "cos(id * id) AS y")
    assert fit_k_means(points_df.coalesce(1), 3, starts=2) == fit_k_means(
        points_df.repartition(7), 3, starts=2
    )


def test_predicted_days_are_capped_only_to_avoid_overflow(spark):
    margins_df = create_literal_df(spark, [[None], [-1], [10], [1e6]], "margin double")
    days = [
        days
        for (days,) in collect_sorted_rows(
            margins_df.select(margin_to_days(margins_df.margin))
        )
    ]
    assert days[:3] == [None, 0, pytest.approx(22_025.47)] and days[3] < np.inf


def test_state_with_low_customer_density_and_high_spend_is_underserved(spark, tmp_path):
    buyers = [("AA", n % 2, "10") for n in range(40)] + [
        (" bb", n, "50") for n in range(2, 6)
    ]
    data_dir = write_export(
        tmp_path,
        raw_customers=[
            shop.make_customer(str(n), b[0], str(b[1])) for n, b in enumerate(buyers)
        ],
        raw_orders=[
            shop.make_order(str(n), str(n), "2024-01-01") for n in range(len(buyers))
        ],
        raw_order_items=[
            shop.make_order_item(str(n), "1", "p", "s", b[2], "0")
            for n, b in enumerate(buyers)
        ],
    )
    markets_df = reports.underserved_markets(spark, data_dir)
    assert collect_sorted_rows(
        markets_df, "position", "customer_state", "underserved", "action"
    ) == [
        (1, "BB", True, "market"),
        (2, "AA", False, "hold"),
    ]


def test_anomalies_include_days_without_orders_and_threshold_values(spark):
    gmv_by_day = {1: "0.1", 2: "0.2", 3: "0.3", 5: "0.075", 6: "0.05"}
    rows = [(date(2024, 1, day), gmv) for day, gmv in gmv_by_day.items()]
    daily_df = create_literal_df(
        spark, rows, "order_date date, gross_merchandise_value decimal(38, 9)"
    )
    verdicts = collect_sorted_rows(
        detect_anomalies(daily_df, window_days=2), "order_date", "verdict"
    )
    assert [verdict for _, verdict in verdicts] == ["peak", "drop", "drop", "normal"]


def test_forecast_fits_trend_and_weekly_seasonality_and_ignores_outliers():
    def baseline_orders(day):
        return (1_000 + 2 * day) * (0.6 if day % 7 == 5 else 1.0)

    history = {day: baseline_orders(day) for day in range(-300, 0)} | {
        -3: 9_000,
        -10: 0,
    }
    expected = [baseline_orders(day) for day in range(28)]
    np.testing.assert_allclose(
        forecast_national_orders(history, 28), expected, rtol=0.02
    )


def test_assigns_new_sellers_to_saved_segments(spark, warehouse):
    schema = (
        "seller_id string, seller_state string, total_orders bigint, total_item_revenue double, "
        "avg_review_score double, avg_delivery_days double"
    )
    train_rows = [
        (f"s{size}", None, size, size, 4, 10) for size in (1, 2, 3, 900, 1_000)
    ]
    new_rows = [
        ("a", None, 4, 5, 1, 9),
        ("b", None, 700, 800, 4, 9),
        ("c", None, 2, 2, None, 9),
    ]
    model_table = warehouse.intermediate("segments")
    fit_segments(create_literal_df(spark, train_rows, schema), model_table, segments=2)
    assigned_df = assign_segments(
        create_literal_df(spark, new_rows, schema), model_table
    )
    assert collect_sorted_rows(assigned_df, "seller_id", "segment") == [
        ("a", 1),
        ("b", 2),
        ("c", None),
    ]


@pytest.mark.parametrize("lead", [0.4, 1e-12])
def test_roc_auc_gives_half_credit_only_to_exact_ties(spark, lead):
    scores = [(True, 0.5 + lead), (True, 0.5), (False, 0.5), (False, 0.1), (None, 1.0)]
    auc_df = area_under_roc(
        create_literal_df(spark, scores, "low boolean, risk double"), "low", "risk"
    )
    assert collect_sorted_rows(auc_df) == [(0.875,)]


@pytest.mark.parametrize(
    ("predict", "cutoff", "outcome"),
    [
        (learning.predict_delivery_days, "2024-01-01", "actual_days"),
        (learning.predict_low_review, "2024-01-01", "low_review"),
        (learning.forecast_state_orders, "2024-06-03", "actual_orders"),
    ],
)
def test_outcomes_after_cutoff_do_not_leak_into_models(
    spark, data_dirs, tmp_path, predict, cutoff, outcome
):
    original_dir = data_dirs["messy"]
    orders_df = spark.read.parquet(f"{original_dir}/raw_orders.parquet")
    holdout_keys = collect_sorted_rows(
        orders_df.filter(f"order_purchase_timestamp >= '{cutoff}'"), "order_id"
    )
    table_name, overrides = {
        "actual_days": ("raw_orders", {"order_delivered_customer_date": "2030-01-01"}),
        "low_review": ("raw_order_reviews", {"review_score": "1"}),
        "actual_orders": ("raw_orders", {"order_id": None}),
    }[outcome]

    def is_holdout(row):
        purchased_at = row.get("order_purchase_timestamp") or cutoff
        return (row["order_id"],) in holdout_keys and purchased_at >= cutoff

    def modify_holdout_outcomes(name, table):
        if name != table_name:
            return table
        rows = [
            row | overrides if is_holdout(row) else row for row in table.to_pylist()
        ]
        return pa.Table.from_pylist(rows, table.schema)

    input_dirs = [
        original_dir,
        copy_with_transform(Path(original_dir), tmp_path, modify_holdout_outcomes),
    ]
    original, modified = run_each(
        spark, lambda input_dir: predict(spark, input_dir).toArrow(), input_dirs
    )
    assert collect_sorted_rows(original, outcome) != collect_sorted_rows(
        modified, outcome
    )
    assert_same_rows(
        collect_sorted_rows(original.drop_columns(outcome)),
        collect_sorted_rows(modified.drop_columns(outcome)),
    )
