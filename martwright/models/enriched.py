"""Join all sources once, at order-line grain, into the enriched table that every mart reads."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_each
from martwright.functions.dates import elapsed_days, utc_date
from martwright.models.staging import Staging
from martwright.operators.frames import is_small
from martwright.operators.keyed import KeySet
from martwright.operators.skew import HotKeyDetector, JoinSide
from martwright.schema import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, SELLERS, RawTable
from martwright.storage.scratch import ScratchDir

ORDER_ENRICHED = "order_enriched"

COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "customer_state",
    "customer_city",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "product_category_name",
    "product_category_name_english",
    "seller_state",
    "seller_city",
    "total_payment_value",
    "avg_payment_installments",
    "avg_review_score",
    "delivery_days",
)

# Orders with these statuses are no longer awaiting delivery.
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")

# The raw table and join keys of each staging model that is joined without pre-aggregation.
_JOIN_KEYS = {
    "orders": (ORDERS, ["order_id", "customer_id"]),
    "items": (ITEMS, ["order_id", "product_id", "seller_id"]),
    "customers": (CUSTOMERS, ["customer_id"]),
    "products": (PRODUCTS, ["product_id"]),
    "sellers": (SELLERS, ["seller_id"]),
}

# The staging models used as lookup tables, and the enriched columns that each provides.
_LOOKUP_COLUMNS = {
    "customers": {"customer_state", "customer_city"},
    "products": {"product_category_name", "product_category_name_english"},
    "sellers": {"seller_state", "seller_city"},
}

HotKeyDetectorFactory = Callable[[RawTable], HotKeyDetector]


class Extension(NamedTuple):
    """An extra source, left-joined on `key`; its other columns are added to the enriched table.

    The join key may be any column of orders, items, customers, products or sellers.
    """

    rows: DataFrame
    key: str


def delivery_days() -> Column:
    """Return the number of whole days from an order's purchase to its delivery."""
    return elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")


def days_late() -> Column:
    """Return calendar days from the estimated to the actual delivery date; negative if early."""
    return F.datediff(
        utc_date("order_delivered_customer_date"),
        utc_date("order_estimated_delivery_date"),
    )


def is_open_order() -> Column:
    """Return whether an order has neither a delivery date nor a closed status."""
    is_closed = F.col("order_status").isin(*CLOSED_STATUSES).eqNullSafe(True)
    return F.isnull("order_delivered_customer_date") & ~is_closed


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Compute total payment value and average installments per order to avoid join fan-out."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.avg("payment_installments").alias("avg_payment_installments"),
    )


def aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Compute the average review score per order to avoid join fan-out."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score")
    )


def enrich_orders(
    staging: Staging,
    extensions: Sequence[Extension] = (),
    detector_factory: HotKeyDetectorFactory | None = None,
) -> DataFrame:
    """Return one row per order line, plus one with null item columns per order without lines.

    Nothing is filtered or deduplicated. Order-level values such as `total_payment_value` repeat
    on each line of the order, so they must not be summed over this table.

    Orders and lines are enriched separately while narrow and joined last, so the wide rows are
    never shuffled. Hot order, customer, product and seller keys are salted; `detector_factory`
    supplies a hot key detector for each raw table to use instead of a scan.
    """
    # Broadcast a small category table to the lines. A large one needs a shuffle, so join it to
    # products instead, which has fewer rows.
    categories = Extension(staging.categories, "product_category_name")
    broadcast_categories = is_small(categories.rows)
    side_extensions = extensions if broadcast_categories else [*extensions, categories]
    orders, items, customers, products, sellers = _build_join_sides(
        staging, side_extensions, detector_factory
    )
    lines = items.left_join(products, "product_id").left_join(sellers, "seller_id")
    if broadcast_categories:
        lines = lines.left_join(F.broadcast(categories.rows), categories.key)
    enriched = (
        orders.left_join(customers, "customer_id")
        .left_join(aggregate_payments_by_order(staging.payments), "order_id")
        .left_join(aggregate_reviews_by_order(staging.reviews), "order_id")
        .left_join(lines, "order_id")
    )
    extra_columns = [
        column for df, key in extensions for column in df.columns if column != key
    ]
    return enriched.rows.withColumn("delivery_days", delivery_days()).selectExpr(
        *COLUMNS, *extra_columns
    )


def enrich_columns(
    staging: Staging, columns: Collection[str], scratch: ScratchDir | None = None
) -> DataFrame:
    """Return all rows of `enrich_orders`, projected to `columns`.

    A lookup table that provides none of these columns affects the result only through join fan-out.
    Large ones are therefore pruned to the rows that fan out, materialized in `scratch` if given.
    If few rows remain they are broadcast, and orders and lines are shuffled only for their own join.
    """

    def prune_lookup(name: str) -> DataFrame:
        return _find_fanout_rows(staging, name, scratch or ScratchDir(spark))

    spark = staging.orders.sparkSession
    unused_lookups = [
        name
        for name, provided in _LOOKUP_COLUMNS.items()
        if provided.isdisjoint(columns)
    ]
    large_lookups = [
        name for name in unused_lookups if not is_small(getattr(staging, name))
    ]
    pruned = dict(
        zip(large_lookups, run_each(spark, prune_lookup, large_lookups), strict=True)
    )
    return enrich_orders(staging._replace(**pruned)).select(
        sorted(columns, key=COLUMNS.index)
    )


def _find_fanout_rows(staging: Staging, name: str, scratch: ScratchDir) -> DataFrame:
    """Return all lookup rows whose join key can fan one order line out into several.

    Keys are counted by hash. A hash collision only causes extra rows to be joined unnecessarily.
    """
    df, (_, [key]) = getattr(staging, name), _JOIN_KEYS[name]
    df = df.select([column for column in df.columns if column in COLUMNS])
    df = matches = df.filter(F.isnotnull(key)).withColumn("_hash", F.xxhash64(key))
    if name == "products":
        category_key = "product_category_name"
        categories = staging.categories
        categories = F.broadcast(categories) if is_small(categories) else categories
        matches = (
            JoinSide.probed(df, category_key).left_join(categories, category_key).rows
        )
    duplicate_hashes = matches.groupBy("_hash").count().filter("count > 1")
    fanout_keys = KeySet(duplicate_hashes, ["_hash"], scratch).prepared()
    return scratch.materialize(fanout_keys.select(df).drop("_hash"))


def _build_join_sides(
    staging: Staging,
    extensions: Sequence[Extension],
    detector_factory: HotKeyDetectorFactory | None,
) -> list[JoinSide]:
    """Detect the hot keys of each model in `_JOIN_KEYS` and join its extensions."""
    target_models = [
        _find_model_with_column(staging, extension.key) for extension in extensions
    ]

    def build_side(name: str) -> JoinSide:
        model_extensions = [
            e
            for e, model in zip(extensions, target_models, strict=True)
            if model == name
        ]
        table, join_keys = _JOIN_KEYS[name]
        keys = dict.fromkeys(
            [*join_keys, *(extension.key for extension in model_extensions)]
        )
        detector = detector_factory(table) if detector_factory else None
        side = JoinSide.probed(getattr(staging, name), *keys, search=detector)
        for df, key in model_extensions:
            side = side.left_join(df, key)
        return side

    return run_each(staging.orders.sparkSession, build_side, _JOIN_KEYS)


def _find_model_with_column(staging: Staging, column: str) -> str:
    for name in _JOIN_KEYS:
        if column in getattr(staging, name).columns:
            return name
    raise ValueError(f"no staging model has a column {column} to join on")
