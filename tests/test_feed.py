"""Tests for change feed message validation. The malformed payloads are synthetic."""

import pytest

from martwright.schema import SELLERS
from martwright.sources.feed import (
    split_by_arrival,
    parse_table_changes,
    validate_messages,
    extract_unvalidated_rows,
)
from tests import shop
from tests.support import make_feed_df, make_message, collect_sorted_rows

VALIDATION_CASES = [
    (None, "{}", "unknown_table", None),
    ("RAW_ORDERS", "broken", "unknown_table", None),
    ("raw_geolocation", "{}", "unknown_table", None),
    ("raw_orders", None, "bad_json", None),
    ("raw_orders", "", "bad_json", None),
    ("raw_orders", "null", "bad_json", None),
    ("raw_orders", '"text"', "bad_json", None),
    ("raw_orders", '[{"order_id": "a"}]', "bad_json", None),
    ("raw_orders", '{"order_id": "a"', "bad_json", None),
    ("raw_orders", '{"order_id": "a"} and more', "bad_json", None),
    ("raw_orders", '{"order_id": "a"}, {"order_id": "b"}', "bad_json", None),
    ("raw_sellers", '{"seller_id":"a"}, {}]} junk', "bad_json", None),
    ("raw_sellers", '{"seller_id":"a"},{}],"x":[1', "bad_json", None),
    ("raw_sellers", '{}],"objects":[{"seller_id":"a"}', "bad_json", None),
    ("raw_orders", "{'order_id': 'a'}", "bad_json", None),
    (
        "raw_orders",
        '{"ORDER_ID": "a", "order_approved_at": "x"}',
        "missing_key",
        "order_id",
    ),
    (
        "raw_order_items",
        '{"order_id": "a", "order_item_id": null}',
        "missing_key",
        "order_item_id",
    ),
    ("raw_order_reviews", "{}", "missing_key", "review_id"),
    (
        "raw_order_items",
        '{"order_id": "a", "order_item_id": "one"}',
        "bad_value",
        "order_item_id",
    ),
    (
        "raw_orders",
        '{"order_id": "a", "order_approved_at": ""}',
        "bad_value",
        "order_approved_at",
    ),
    (
        "raw_products",
        '{"product_width_cm": "x", "product_name_lenght": "y", "product_id": "a"}',
        "bad_value",
        "product_name_lenght",
    ),
    (
        "raw_orders",
        ' {"order_id": "", "price": "x", "extra": {"deep": [1]}} ',
        None,
        None,
    ),
    (
        "raw_order_items",
        '{"order_id": "a", "order_item_id": 2, "price": 1.5}',
        None,
        None,
    ),
]


def test_validation_reports_first_applicable_rejection_reason(spark):
    feed_df = make_feed_df(
        spark, [make_message(n, *case[:2]) for n, case in enumerate(VALIDATION_CASES)]
    )
    results = collect_sorted_rows(
        validate_messages(feed_df), "message_id", "reason", "column_name"
    )
    assert results == [(n, *case[2:]) for n, case in enumerate(VALIDATION_CASES)]


def test_unvalidated_rows_include_records_with_missing_keys(spark):
    payloads = [{"seller_id": "a"}, {"seller_city": "town"}, "broken"]
    feed_df = make_feed_df(
        spark, [make_message(n, SELLERS.name, p) for n, p in enumerate(payloads)]
    )
    assert collect_sorted_rows(parse_table_changes(feed_df, SELLERS), "seller_id") == [
        ("a",)
    ]
    assert collect_sorted_rows(
        extract_unvalidated_rows(feed_df, SELLERS), "seller_id"
    ) == [(None,), ("a",)]


def test_batches_preserve_arrival_order_and_contain_each_message_once(spark):
    feed_df = make_feed_df(spark, shop.FEED)
    batches = [
        collect_sorted_rows(batch, "arrived_at", "message_id")
        for batch in split_by_arrival(feed_df, 3)
    ]
    assert all(batches)
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        feed_df, "arrived_at", "message_id"
    )
    with pytest.raises(ValueError, match="at least one batch"):
        split_by_arrival(feed_df, 0)
