"""Buyer reports: distinct buyer counts, cohort retention and payment mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arithmetic import amount_or_zero, safe_divide
from martwright.functions.dates import month_index
from martwright.models.marts import with_calendar_columns
from martwright.operators.skew import JoinSide

BUYER_SKETCHES = "buyer_sketches"

# 2 ** 14 HyperLogLog buckets: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# Rollup level names, indexed by grouping ID.
_ROLLUP_LEVELS = ["state_month", "state", "month", "all"]


def repeat_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of buyers grouped by first purchase month.

    Purchases are pre-aggregated by buyer and month, so each buyer's window partition has one row
    per month regardless of order volume.
    """
    monthly_purchases = (
        _get_purchases(orders, customers)
        .filter("order_id IS NOT NULL")
        .groupBy("customer_unique_id", "order_month")
        .agg(F.countDistinct("order_id").alias("purchases"))
    )
    first_month = F.min("order_month").over(Window.partitionBy("customer_unique_id"))
    months_since = month_index("order_month") - month_index("cohort_month")
    cohorts = (
        monthly_purchases.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("buyers"), F.sum("purchases").alias("total_orders"))
    )
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "buyers",
        "total_orders",
        safe_divide("buyers", cohort_size).alias("retention"),
    )


def build_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of distinct buyers per state and month."""
    return (
        _get_purchases(orders, customers, "customer_state").groupBy(
            "customer_state", "order_month"
        )
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        .agg(
            F.hll_sketch_agg(F.xxhash64("customer_unique_id"), HLL_LG_CONFIG_K).alias(
                "sketch"
            )
        )
    )


def buyer_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per state and month, per state, per month and overall.

    Filter `sketches` first to restrict the estimates to a region or period.
    """
    rollup = sketches.cube("customer_state", "order_month").agg(
        F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("level"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_buyers"),
    )
    return rollup.select("level", "customer_state", "order_month", "approx_buyers")


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate amounts and installments by purchase month and payment type.

    Each payment is counted once.
    """
    order_months = (
        with_calendar_columns(orders)
        .groupBy("order_id")
        .agg(F.min("order_month").alias("order_month"))
        .filter("order_month IS NOT NULL")
    )
    order_payments = payments.groupBy("order_id", "payment_type").agg(
        F.count("*").alias("payments"),
        F.sum("payment_value").alias("value"),
        F.sum(F.col("payment_installments").cast("double")).alias("installments"),
        F.count("payment_installments").alias("with_installments"),
    )
    monthly_mix = (
        order_payments.join(order_months, "order_id")
        .groupBy("order_month", "payment_type")
        .agg(
            F.sum("payments").alias("payments"),
            F.count("*").alias("total_orders"),
            amount_or_zero(F.sum("value")).alias("total_value"),
            safe_divide(F.sum("installments"), F.sum("with_installments")).alias(
                "avg_installments"
            ),
        )
    )
    month_total = F.sum("total_value").over(Window.partitionBy("order_month"))
    return monthly_mix.withColumn(
        "value_share", safe_divide("total_value", month_total)
    )


def _get_purchases(
    orders: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Join orders to buyers, dropping rows where the month, buyer or any of `attributes` is null."""
    buyers = (
        customers.select("customer_id", "customer_unique_id", *attributes)
        .dropna()
        .distinct()
    )
    orders_side = JoinSide.probed(with_calendar_columns(orders), "customer_id")
    purchases = orders_side.left_join(buyers, "customer_id").rows
    return purchases.filter(
        "order_month IS NOT NULL AND customer_unique_id IS NOT NULL"
    )
