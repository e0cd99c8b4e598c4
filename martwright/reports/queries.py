"""Report queries. `data_dir` is a built warehouse or a directory of raw Parquet tables.

The enriched table and marts are read from the warehouse, or computed first when given raw tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.models.layers import open_layers
from martwright.models.marts import DAILY_SALES, SELLER_PERFORMANCE, STATE_SALES
from martwright.reports import assortment, buyers, logistics, sellers, states, trends
from martwright.schema import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS


def daily_gmv_series(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2023, 1, 1),
    last_date: date = date(2024, 6, 30),
) -> DataFrame:
    """Return daily gross merchandise value (GMV) and review score for a date range."""
    return trends.gmv_series(_load_daily_sales(spark, data_dir), first_date, last_date)


def gmv_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total GMV and orders across all dates."""
    return trends.scorecard(_load_daily_sales(spark, data_dir))


def daily_freight_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of freight to product revenue, daily and over a 28-day window."""
    return trends.freight_ratio(_load_daily_sales(spark, data_dir))


def daily_review_vs_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify days when low review scores coincide with slow delivery."""
    return trends.review_vs_delivery(_load_daily_sales(spark, data_dir))


def gmv_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in GMV from the previous calendar day."""
    return trends.day_over_day(_load_daily_sales(spark, data_dir))


def sales_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly orders and GMV with week-over-week growth."""
    return trends.week_over_week(_load_daily_sales(spark, data_dir))


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly orders and GMV with year-over-year growth."""
    return trends.year_over_year(_load_daily_sales(spark, data_dir))


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, review score and delivery time, with MoM and YoY growth."""
    return trends.monthly_growth(_load_enriched(spark, data_dir))


def daily_sales_anomalies(
    spark: SparkSession,
    data_dir: str,
    window_days: int = 28,
    peak_ratio: float = 2.0,
    drop_ratio: float = 0.5,
) -> DataFrame:
    """Detect spikes and drops in daily sales, including days with no orders."""
    return trends.detect_anomalies(
        _load_daily_sales(spark, data_dir), window_days, peak_ratio, drop_ratio
    )


def state_order_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by order volume."""
    return states.order_ranking(_load_state_sales(spark, data_dir))


def slowest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by delivery time and compare them with the national mean."""
    return states.rank_by_delivery_time(_load_enriched(spark, data_dir))


def state_satisfaction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate review score with GMV and delivery time across states."""
    return states.satisfaction_correlation(_load_state_sales(spark, data_dir))


def underserved_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by untapped GMV to find markets with high spending but low penetration."""
    layers = open_layers(spark, data_dir)
    return states.underserved(layers.enriched(), layers.staged(CUSTOMERS))


def top_sellers(
    spark: SparkSession,
    data_dir: str,
    length: int = 100,
    min_score: float = sellers.GOOD_SCORE,
) -> DataFrame:
    """Return the top well-reviewed sellers by order count and by revenue."""
    return sellers.rank_top_sellers(
        _load_seller_performance(spark, data_dir), length, min_score
    )


def underperforming_sellers(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = sellers.MIN_ESTABLISHED_ORDERS,
    min_score: float = sellers.POOR_SCORE,
    max_delivery_days: float = sellers.SLOW_DELIVERY_DAYS,
) -> DataFrame:
    """Find sellers who need intervention for low review scores or slow delivery."""
    mart = _load_seller_performance(spark, data_dir)
    return sellers.find_underperforming_sellers(
        mart, min_orders, min_score, max_delivery_days
    )


def seller_revenue_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration among the largest sellers."""
    return sellers.revenue_contribution(_load_seller_performance(spark, data_dir))


def seller_state_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of high- and low-rated sellers by state."""
    return sellers.quality_by_state(_load_seller_performance(spark, data_dir))


def sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sales cube over month, state and category, with exact order counts."""
    return assortment.drilldown(_load_enriched(spark, data_dir))


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per product category, with revenue rank and share."""
    return assortment.category_by_month(_load_enriched(spark, data_dir))


def approx_best_selling_products(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Estimate which products account for at least `share` of units sold, in bounded memory."""
    return assortment.best_selling_products(
        open_layers(spark, data_dir).staged(ITEMS), share
    )


def shipping_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, freight and delivery time for each pair of seller and customer states."""
    return logistics.shipping_lanes(_load_enriched(spark, data_dir))


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time, freight and review score by shipping distance."""
    return logistics.metrics_by_distance(open_layers(spark, data_dir).located())


def late_delivery_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how missing the estimated delivery date affects review scores."""
    layers = open_layers(spark, data_dir)
    return logistics.lateness_impact(layers.staged(ORDERS), layers.staged(REVIEWS))


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours orders spend in approval, handling and transit, by month."""
    return logistics.stage_times(open_layers(spark, data_dir).staged(ORDERS))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per day, to identify capacity bottlenecks."""
    return logistics.backlog(open_layers(spark, data_dir).staged(ORDERS))


def seller_dispatch_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each seller misses the deadline for dispatching to the carrier."""
    layers = open_layers(spark, data_dir)
    return logistics.dispatch_punctuality(layers.staged(ORDERS), layers.staged(ITEMS))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and approximate percentiles of delivery days per state."""
    return logistics.delivery_percentiles(_load_enriched(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly amounts and installments per payment method."""
    layers = open_layers(spark, data_dir)
    return buyers.payment_mix(layers.staged(ORDERS), layers.staged(PAYMENTS))


def repeat_buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer retention for each monthly cohort."""
    layers = open_layers(spark, data_dir)
    return buyers.repeat_cohorts(layers.staged(ORDERS), layers.staged(CUSTOMERS))


def approx_buyer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store buyer sketches per state and month, then estimate distinct buyers per rollup level."""
    layers = open_layers(spark, data_dir)
    sketch_table = layers.output().intermediate(buyers.BUYER_SKETCHES)
    sketch_table.replace(
        buyers.build_buyer_sketches(layers.staged(ORDERS), layers.staged(CUSTOMERS))
    )
    return buyers.buyer_rollup(sketch_table.read())


def _load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_layers(spark, data_dir).enriched()


def _load_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_layers(spark, data_dir).mart(DAILY_SALES)


def _load_seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_layers(spark, data_dir).mart(SELLER_PERFORMANCE)


def _load_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_layers(spark, data_dir).mart(STATE_SALES)
