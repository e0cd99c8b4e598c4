"""Entry points that compute each model directly from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import schema
from martwright.models import marts
from martwright.models.enriched import (
    ORDER_ENRICHED,
    aggregate_payments_by_order,
    aggregate_reviews_by_order,
)
from martwright.models.layers import open_layers
from martwright.models.layouts import BY_MONTH_AND_SELLER, publish
from martwright.models.measures import MERCHANDISE_VALUE, TOTAL_ITEMS, TOTAL_ORDERS
from martwright.models.order_systems import (
    aggregate_daily_sales_by_source,
    build_wholesale_lines,
)
from martwright.quality.results import check_model, store_report
from martwright.sources.export import read_table
from martwright.storage.warehouse import Warehouse


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with their five lifecycle timestamps in UTC."""
    return open_layers(spark, data_dir).staged(schema.ORDERS)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged order lines with monetary amounts as decimals."""
    return open_layers(spark, data_dir).staged(schema.ITEMS)


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged payments with monetary amounts as decimals."""
    return open_layers(spark, data_dir).staged(schema.PAYMENTS)


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged reviews with free-text fields unchanged."""
    return open_layers(spark, data_dir).staged(schema.REVIEWS)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged customers with both the per-order ID and the unique customer ID."""
    return open_layers(spark, data_dir).staged(schema.CUSTOMERS)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged products with integer measurements and two misspelled column names fixed."""
    return open_layers(spark, data_dir).staged(schema.PRODUCTS)


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sellers and their addresses."""
    return open_layers(spark, data_dir).staged(schema.SELLERS)


def stg_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English name of each product category."""
    return open_layers(spark, data_dir).staged(schema.CATEGORIES)


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged geolocation points with numeric coordinates."""
    return open_layers(spark, data_dir).staged(schema.GEOLOCATION)


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment totals per order. Safe to sum, unlike the enriched table's per-line copies."""
    return aggregate_payments_by_order(stg_order_payments(spark, data_dir))


def order_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average review score per order."""
    return aggregate_reviews_by_order(stg_reviews(spark, data_dir))


def order_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched table to the intermediate layer and read it back."""
    table = Warehouse.in_scratch(spark).intermediate(ORDER_ENRICHED)
    return publish(table, open_layers(spark, data_dir).enriched())


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and test the mart of orders, revenue, reviews and delivery time by purchase date."""
    return _publish_mart(spark, data_dir, marts.DAILY_SALES)


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and test the all-time seller performance mart."""
    return _publish_mart(spark, data_dir, marts.SELLER_PERFORMANCE)


def state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and test the mart of all-time sales by customer state."""
    return _publish_mart(spark, data_dir, marts.STATE_SALES)


def publish_partitioned_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched table by purchase month and seller, and summarize each partition."""
    table = Warehouse.in_scratch(spark).intermediate(ORDER_ENRICHED)
    published_df = publish(
        table, open_layers(spark, data_dir).enriched(), BY_MONTH_AND_SELLER
    )
    return published_df.groupBy("order_month").agg(
        TOTAL_ITEMS.named("line_count").column(),
        TOTAL_ORDERS.column(),
        F.countDistinct("seller_id").alias("sellers"),
        MERCHANDISE_VALUE.column(),
    )


def enriched_with_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and seller coordinates, and the distance between them, per order line."""
    geocoded_df = open_layers(spark, data_dir).located()
    return geocoded_df.select(
        "order_id",
        "order_item_id",
        "seller_id",
        "customer_lat",
        "customer_lng",
        "seller_lat",
        "seller_lng",
        "distance_km",
    )


def multi_source_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales for the marketplace and the wholesale system (`orders` and `lineitem`)."""
    wholesale = build_wholesale_lines(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    )
    marketplace = open_layers(spark, data_dir).enriched()
    return aggregate_daily_sales_by_source(
        {"marketplace": marketplace, "wholesale": wholesale}
    )


def _publish_mart(spark: SparkSession, data_dir: str, mart: marts.Mart) -> DataFrame:
    """Publish a mart, then log its data quality results and store them in the audit layer."""
    warehouse = Warehouse.in_scratch(spark)
    published_df = publish(
        warehouse.mart(mart.name), open_layers(spark, data_dir).mart(mart)
    )
    store_report(warehouse, check_model(mart.name, published_df))
    return published_df
