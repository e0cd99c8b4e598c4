"""Data quality checks and freshness policies declared for the warehouse."""

from dataclasses import replace
from datetime import timedelta

from martwright.models.marts import MARTS
from martwright.quality.checks import Check, Rule, not_null, unique
from martwright.quality.freshness import FreshnessPolicy
from martwright.schema import RAW_TABLES

HOUR, DAY = timedelta(hours=1), timedelta(days=1)

# Any failure here stops the build before the enriched table is written.
STAGING_CHECKS = (
    not_null("stg_orders", "order_id"),
    unique("stg_orders", "order_id"),
    not_null("stg_orders", "customer_id"),
    not_null("stg_order_items", "order_id"),
    not_null("stg_order_items", "product_id"),
    not_null("stg_order_payments", "order_id"),
    not_null("stg_reviews", "review_id"),
    not_null("stg_customers", "customer_id"),
    unique("stg_customers", "customer_id"),
    not_null("stg_products", "product_id"),
    unique("stg_products", "product_id"),
    not_null("stg_sellers", "seller_id"),
    unique("stg_sellers", "seller_id"),
)

# Any failure here marks the run as failed. The marts have no downstream models.
MART_CHECKS = (
    not_null("daily_sales", "order_date"),
    not_null("seller_performance", "seller_id"),
    not_null("state_sales", "customer_state"),
)

# Each mart has one row per key. A seller with two states would have two rows, so uniqueness is
# tested on the seller ID alone.
MART_KEY_CHECKS = tuple(unique(mart.name, mart.keys[0]) for mart in MARTS)

# Warning and error thresholds for how long each table may go without an update.
FRESHNESS_POLICIES = (
    FreshnessPolicy("raw_orders", 6 * HOUR, DAY, "order_purchase_timestamp"),
    FreshnessPolicy("raw_order_items", 6 * HOUR, DAY),
    FreshnessPolicy("raw_order_payments", 6 * HOUR, DAY),
    FreshnessPolicy("raw_customers", 6 * HOUR, DAY),
    FreshnessPolicy("raw_order_reviews", DAY, 3 * DAY, "review_answer_timestamp"),
    FreshnessPolicy("raw_products", 7 * DAY, 30 * DAY),
    FreshnessPolicy("raw_sellers", 7 * DAY, 30 * DAY),
)

# Expected grains that the sources are known to violate. These checks are non-blocking.
GRAIN_CHECKS = (
    unique("stg_order_items", "order_id", "order_item_id"),
    unique("stg_order_payments", "order_id", "payment_sequential"),
    unique("stg_reviews", "review_id"),
    unique("stg_category_translation", "product_category_name"),
)


def get_raw_checks(rule: Rule) -> list[Check]:
    """Return the staging checks for `rule`, retargeted at the underlying raw tables."""
    raw_name_by_model = {table.model: table.name for table in RAW_TABLES}
    return [
        replace(check, relation=raw_name_by_model[check.relation])
        for check in STAGING_CHECKS
        if check.rule is rule
    ]
