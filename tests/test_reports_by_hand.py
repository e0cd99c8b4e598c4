"""Test every report against hand-calculated results for four synthetic orders.

    order  purchased  customer, state  items (seller: price + freight)  delivery days  score
    a      Jan 1      P, AA            s1: 10 + 2, s2: 30 + 8           2              5
    b      Jan 2      Q, BB            s2: 20 + 5                       23             1
    d      Jan 8      R, AA            s1: 40 + 5                       canceled
    c      Feb 1      P, AA            s1: 100 + 20                     5              2

Seller s1 is in AA and sells toys; s2 is in BB, 90 degrees east along the equator, and sells books.
"""

import math
from datetime import date, datetime
from functools import partial

import pytest

from martwright.models import queries as models
from martwright.operators.frames import create_literal_df
from martwright.plans import queries as plans
from martwright.quality import queries as quality
from martwright.reports import queries as reports
from martwright.reports.trends import year_over_year
from tests import shop
from tests.support import (
    assert_same_rows,
    make_message,
    collect_sorted_rows,
    write_export,
)

JAN_1, JAN_2, JAN_8, JAN_29 = (date(2024, 1, day) for day in (1, 2, 8, 29))
FEB_1 = date(2024, 2, 1)
UNKNOWN = (None,) * 4


def steps(approved_at, shipped_at):
    return {
        "order_approved_at": approved_at,
        "order_delivered_carrier_date": shipped_at,
    }


def make_customer_with_unique_id(customer_id, unique_id, state):
    return shop.make_customer(customer_id, state, prefix=state) | {
        "customer_unique_id": unique_id
    }


def make_item_with_shipping_limit(shipping_limit, *item_args):
    return shop.make_order_item(*item_args) | {"shipping_limit_date": shipping_limit}


TABLES = {
    "raw_orders": [
        shop.make_order("a", "ca", "2024-01-01", "2024-01-03", estimate="2024-01-05")
        | steps("2024-01-01 02:00:00", "2024-01-01 12:00:00"),
        shop.make_order("b", "cb", "2024-01-02", "2024-01-25", estimate="2024-01-10")
        | steps("2024-01-02 04:00:00", "2024-01-03"),
        shop.make_order("c", "cc", "2024-02-01", "2024-02-06", estimate="2024-02-04"),
        shop.make_order(
            "d", "cd", "2024-01-08", status="canceled", estimate="2024-01-09"
        ),
    ],
    "raw_order_items": [
        make_item_with_shipping_limit("2024-01-02", "a", "1", "p1", "s1", "10", "2"),
        make_item_with_shipping_limit("2024-01-02", "a", "2", "p2", "s2", "30", "8"),
        make_item_with_shipping_limit(
            "2024-01-02 18:00:00", "b", "1", "p2", "s2", "20", "5"
        ),
        make_item_with_shipping_limit(None, "c", "1", "p1", "s1", "100", "20"),
        make_item_with_shipping_limit(None, "d", "1", "p1", "s1", "40", "5"),
    ],
    "raw_order_payments": [
        shop.make_payment("a", "1", "50"),
        shop.make_payment("b", "1", "20", installments="3"),
        shop.make_payment("b", "2", "5") | {"payment_type": "voucher"},
    ],
    "raw_order_reviews": [
        shop.make_review(o, o, score) for o, score in zip("abc", "512", strict=True)
    ],
    "raw_customers": [
        make_customer_with_unique_id("ca", "P", "AA"),
        make_customer_with_unique_id("cb", "Q", "BB"),
        make_customer_with_unique_id("cc", "P", "AA"),
        make_customer_with_unique_id("cd", "R", "AA"),
    ],
    "raw_products": [
        shop.make_product("p1", "brinquedo"),
        shop.make_product("p2", "livro"),
    ],
    "raw_sellers": [
        shop.make_seller("s1", "AA", "AA"),
        shop.make_seller("s2", "BB", "BB"),
    ],
    "raw_category_translation": shop.TABLES["raw_category_translation"][:2],
    "raw_geolocation": [
        {
            "geolocation_zip_code_prefix": prefix,
            "geolocation_lat": "0",
            "geolocation_lng": lng,
        }
        for prefix, lng in {"AA": "0", "BB": "90"}.items()
    ],
}


def part_of(query, condition="true", without=()):
    return (
        lambda spark, data_dir: query(spark, data_dir).filter(condition).drop(*without)
    )


EXPECTED = {
    models.daily_sales: [
        (JAN_1, 1, 2, 40, 10, 50, 5, 2),
        (JAN_2, 1, 1, 20, 5, 25, 1, 23),
        (JAN_8, 1, 1, 40, 5, 45, None, None),
        (FEB_1, 1, 1, 100, 20, 120, 2, 5),
    ],
    models.seller_performance: [
        ("s1", "AA", 3, 150, 27, 3.5, 3.5),
        ("s2", "BB", 2, 50, 13, 3, 12.5),
    ],
    models.state_sales: [("AA", 3, 215, 4, 3), ("BB", 1, 25, 1, 23)],
    reports.daily_gmv_series: [
        (JAN_1, 1, 50, 5),
        (JAN_2, 2, 25, 1),
        (JAN_8, 3, 45, None),
        (FEB_1, 4, 120, 2),
    ],
    reports.gmv_scorecard: [(240, 4, 5, JAN_1, FEB_1, 60)],
    reports.daily_freight_ratio: [
        (JAN_1, 40, 10, 0.25, 0.25),
        (JAN_2, 20, 5, 0.25, 15 / 60),
        (JAN_8, 40, 5, 0.125, 20 / 100),
        (FEB_1, 100, 20, 0.2, 25 / 140),
    ],
    reports.daily_review_vs_delivery: [
        (*day, False, -37 / math.sqrt(258 * 78 / 9), None)
        for day in [(JAN_1, 5, 2), (JAN_2, 1, 23), (FEB_1, 2, 5)]
    ],
    reports.gmv_day_over_day: [
        (JAN_1, 50, *UNKNOWN),
        (JAN_2, 25, 50, -25, -0.5, "down"),
        (JAN_8, 45, *UNKNOWN),
        (FEB_1, 120, *UNKNOWN),
    ],
    reports.sales_week_over_week: [
        (JAN_1, 2, 2, 75, *UNKNOWN),
        (JAN_8, 1, 1, 45, 2, 75, -0.5, -0.4),
        (JAN_29, 1, 1, 120, *UNKNOWN),
    ],
    reports.monthly_sales_growth: [
        (JAN_1, 3, 120, 11 / 3, 9, None, None),
        (FEB_1, 1, 120, 2, 5, 0, None),
    ],
    reports.daily_sales_anomalies: [
        (JAN_29, 0, 120 / 28, 0, "drop"),
        (date(2024, 1, 30), 0, 70 / 28, 0, "drop"),
        (date(2024, 1, 31), 0, 45 / 28, 0, "drop"),
        (FEB_1, 120, 45 / 28, 120 * 28 / 45, "peak"),
    ],
    part_of(
        reports.sales_drilldown, "rolled_up >= 6", ["order_month", "customer_state"]
    ): [
        (6, "books", 2, 2, 63, 3, 12.5),
        (6, "toys", 3, 3, 177, 3.5, 3.5),
        (7, None, 4, 5, 240, 13 / 4, 8),
    ],
    reports.state_order_ranking: [
        ("AA", 1, 3, 0.75, 215, 3),
        ("BB", 2, 1, 0.25, 25, 23),
    ],
    reports.slowest_states: [
        ("BB", 1, 1, 23, 8, 23 / 8, 1),
        ("AA", 2, 3, 3, 8, 3 / 8, 4),
    ],
    reports.state_satisfaction_correlation: [
        ("avg_delivery_days", 2, -1.0, -3 / 20),
        ("gross_merchandise_value", 2, 1.0, 3 / 190),
    ],
    partial(reports.top_sellers, min_score=3.5): [
        (ranking, 1, "s1", "AA", 3, 150, 3.5) for ranking in ("orders", "revenue")
    ],
    partial(reports.underperforming_sellers, min_orders=2, max_delivery_days=12): [
        ("s2", "BB", 2, 50, 3, 12.5, False, True)
    ],
    reports.seller_revenue_contribution: [
        ("s1", "AA", 1, 150, 150, 0.75, 0.75),
        ("s2", "BB", 2, 50, 200, 0.25, 1),
    ],
    reports.seller_state_quality: [
        ("AA", 1, 150, 3.5, 3.5, 0, 0, 0),
        ("BB", 1, 50, 3, 12.5, 0, 0, 0),
    ],
    reports.seller_dispatch_punctuality: [("s1", 1, 0, 0, None), ("s2", 2, 1, 0.5, 6)],
    reports.category_monthly_sales: [
        (JAN_1, "books", 2, 2, 50, 3, 1, 0.5),
        (JAN_1, "toys", 2, 2, 50, 5, 1, 0.5),
        (FEB_1, "toys", 1, 1, 100, 2, 1, 1),
    ],
    reports.shipping_lane_performance: [
        ("AA", "AA", 3, 3, 27, 3.5, 3.5, 0),
        ("BB", "AA", 1, 1, 8, 2, 5, 0),
        ("BB", "BB", 1, 1, 5, 23, 1, 1),
    ],
    part_of(reports.delivery_by_distance, without=["avg_distance_km"]): [
        (0, 4, 4, 32, 10, 8 / 3),
        (10_000, 1, 1, 8, 2, 5),
    ],
    reports.late_delivery_review_impact: [
        ("on_time", 1, 1, 5, 0),
        ("late_1_7", 1, 1, 2, 1),
        ("late_8_plus", 1, 1, 1, 1),
        ("undelivered", 1, 0, None, None),
    ],
    reports.fulfilment_stage_times: [
        (JAN_1, "approval", 2, 3, 3, 3.8),
        (JAN_1, "handling", 2, 15, 15, 19.0),
        (JAN_1, "transit", 2, 282, 282, 478.8),
    ],
    part_of(
        reports.daily_order_backlog, "placed_orders > 0 OR day(day) IN (10, 11, 25)"
    ): [
        (JAN_1, 1, 0, 0, 1, 0),
        (JAN_2, 1, 0, 0, 2, 0),
        (JAN_8, 1, 1, 0, 1, 0),
        (date(2024, 1, 10), 0, 0, 0, 1, 0),
        (date(2024, 1, 11), 0, 0, 0, 1, 1),
        (date(2024, 1, 25), 0, 0, 1, 0, 0),
        (FEB_1, 1, 0, 0, 1, 0),
    ],
    reports.approx_delivery_percentiles: [
        ("AA", 3, 2, 5, 2, 5, 5),
        ("BB", 1, 23, 23, 23, 23, 23),
    ],
    reports.payment_method_mix: [
        (JAN_1, "voucher", 1, 1, 5, 1, 5 / 75),
        (JAN_1, "wallet", 2, 2, 70, 2, 70 / 75),
    ],
    reports.repeat_buyer_cohorts: [(JAN_1, 0, 3, 3, 3, 1), (JAN_1, 1, 3, 1, 1, 1 / 3)],
}


@pytest.fixture(scope="module")
def data_dirs(tmp_path_factory):
    return {"four orders": write_export(tmp_path_factory.mktemp("by hand"), **TABLES)}


@pytest.mark.parametrize("data", ["four orders"])
@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(query, result):
    assert_same_rows(collect_sorted_rows(result), EXPECTED[query])


def test_year_over_year_compares_only_overlapping_date_ranges(spark):
    orders_by_date = {
        "2022-07-01": 4,
        "2023-03-01": 10,
        "2023-09-01": 90,
        "2024-03-01": 15,
    }
    schema = (
        "order_date date, total_orders bigint, gross_merchandise_value decimal(38, 9)"
    )
    yearly_df = year_over_year(
        create_literal_df(
            spark, [(day, n, n) for day, n in orders_by_date.items()], schema
        )
    )
    columns = (
        "total_orders",
        "compared_orders",
        "previous_orders",
        "gmv_growth",
        "is_complete",
    )
    assert collect_sorted_rows(yearly_df, "order_year", *columns) == [
        (2022, 4, None, None, None, False),
        (2023, 100, 90, 4, 21.5, True),
        (2024, 15, 15, 10, 0.5, False),
    ]


def test_update_with_unchanged_status_does_not_reset_status_duration(spark, tmp_path):
    versions = [
        ("new", "created", "00:00"),
        ("new", "created", "09:00"),
        ("new", "approved", "10:00"),
        ("new", "shipped", "13:00"),
        ("d", "canceled", "01:00"),
        ("d", "unavailable", "02:00"),
    ]
    feed = [
        make_message(
            n,
            "raw_orders",
            shop.make_order(order_id, str(n), None, None, status),
            f"2024-07-01 {time}",
        )
        for n, (order_id, status, time) in enumerate(versions)
    ]
    data_dir = write_export(tmp_path, **TABLES, change_feed=feed)
    assert collect_sorted_rows(plans.order_status_transitions(spark, data_dir)) == [
        ("approved", "shipped", 1, 3),
        ("canceled", "unavailable", 1, None),
        ("created", "approved", 1, 10),
    ]
    with pytest.raises(
        ValueError, match="history starts with the export of 2024-07-01"
    ):
        plans.orders_as_of(spark, data_dir, datetime(2024, 1, 5))


def test_seller_with_two_states_fails_mart_key_uniqueness_check(spark, tmp_path):
    sellers = [*TABLES["raw_sellers"], shop.make_seller("s1", "CC")]
    audit_df = quality.dq_mart_keys(
        spark, write_export(tmp_path, **TABLES | {"raw_sellers": sellers})
    )
    assert collect_sorted_rows(
        audit_df, "table_name", "rows_checked", "failures", "passed"
    ) == [
        ("daily_sales", 4, 0, True),
        ("seller_performance", 3, 1, False),
        ("state_sales", 2, 0, True),
    ]


def test_freshness_policy_is_applied_per_table(spark, tmp_path):
    arrivals = [
        ("raw_order_items", "2024-01-31 06:00"),
        ("raw_order_reviews", "2024-01-31 06:00"),
        ("raw_customers", "2024-01-31 05:59"),
        ("raw_sellers", "2024-02-02 00:00"),
    ]
    feed = [
        make_message(n, table, "{}", time) for n, (table, time) in enumerate(arrivals)
    ]
    data_dir = write_export(tmp_path, **TABLES, change_feed=feed)
    audit_df = quality.table_freshness(spark, data_dir, datetime(2024, 2, 1, 6))
    assert collect_sorted_rows(audit_df, "table_name", "age_seconds", "status") == [
        ("raw_customers", 86_460, "error"),
        ("raw_order_items", 86_400, "warn"),
        ("raw_order_payments", None, "error"),
        ("raw_order_reviews", 86_400, "pass"),
        ("raw_orders", 21_600, "pass"),
        ("raw_products", None, "error"),
        ("raw_sellers", None, "error"),
    ]
