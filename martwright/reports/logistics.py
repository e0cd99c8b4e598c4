"""Delivery reports: lanes, distances, fulfilment stages and the impact of delays on reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import elapsed_hours, utc_date
from martwright.models.enriched import (
    days_late,
    is_open_order,
    aggregate_reviews_by_order,
)
from martwright.models.marts import with_calendar_columns
from martwright.models.measures import (
    DELIVERY_DAYS,
    LOW_SCORE,
    REVIEW_SCORE,
    TOTAL_FREIGHT,
    TOTAL_ITEMS,
    TOTAL_ORDERS,
    to_agg_columns,
)
from martwright.operators.skew import JoinSide
from martwright.operators.windows import (
    compute_exact_quantiles,
    fill_missing_dates,
    unpartitioned_window,
)

# Start and end timestamp columns for each fulfilment stage.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def shipping_lanes(enriched: DataFrame, slow_threshold_days: int = 20) -> DataFrame:
    """Aggregate volume, freight and delivery time by seller state and customer state."""
    return (
        enriched.filter("seller_state IS NOT NULL AND customer_state IS NOT NULL")
        .groupBy("seller_state", "customer_state")
        .agg(
            *to_agg_columns(
                TOTAL_ORDERS, TOTAL_ITEMS, TOTAL_FREIGHT, DELIVERY_DAYS, REVIEW_SCORE
            ),
            _share(F.col("delivery_days") > slow_threshold_days).alias("slow_share"),
        )
    )


def metrics_by_distance(geocoded: DataFrame, band_km: int = 250) -> DataFrame:
    """Aggregate freight, delivery time and review score by seller-to-customer distance band."""
    band_start = F.floor(F.col("distance_km") / band_km) * band_km
    return geocoded.groupBy(band_start.alias("band_start_km")).agg(
        *to_agg_columns(TOTAL_ITEMS, TOTAL_ORDERS, TOTAL_FREIGHT),
        F.avg("distance_km").alias("avg_distance_km"),
        *to_agg_columns(DELIVERY_DAYS, REVIEW_SCORE),
    )


def lateness_impact(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by delay past the estimated date, counting each order row once."""
    outcome = (
        F.when(F.col("order_delivered_customer_date").isNull(), "undelivered")
        .when(F.col("order_estimated_delivery_date").isNull(), "no_estimate")
        .when(days_late() <= 0, "on_time")
        .when(days_late() <= 7, "late_1_7")
        .otherwise("late_8_plus")
    )
    outcomes = JoinSide.probed(
        orders.select("order_id", outcome.alias("outcome")), "order_id"
    )
    with_reviews = outcomes.left_join(
        aggregate_reviews_by_order(reviews), "order_id"
    ).rows
    return with_reviews.groupBy("outcome").agg(
        F.count("*").alias("total_orders"),
        F.count("avg_review_score").alias("reviewed_orders"),
        REVIEW_SCORE.column(),
        _share(F.col("avg_review_score") <= LOW_SCORE).alias("low_score_share"),
    )


def stage_times(orders: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile duration in hours per month and stage."""
    durations = with_calendar_columns(orders).select(
        "order_month",
        *(
            elapsed_hours(*timestamp_cols).alias(name)
            for name, timestamp_cols in STAGES.items()
        ),
    )
    valid_durations = durations.unpivot(
        "order_month", list(STAGES), "stage", "hours"
    ).filter("order_month IS NOT NULL AND hours >= 0")
    summary = compute_exact_quantiles(
        valid_durations,
        ["order_month", "stage"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
    )
    return summary.withColumnsRenamed({"count": "measured", "mean": "avg_hours"})


def backlog(orders: DataFrame) -> DataFrame:
    """Count orders placed and delivered each day, and those open or overdue at end of day.

    The backlog is a running total of deltas, so an order only contributes to the days its state
    changes. `untraced_orders` counts orders placed that day that closed without a delivery
    timestamp. They never count as open because their closing date is unknown.
    """
    purchase_date = utc_date("order_purchase_timestamp")

    def clamp_to_purchase_date(day: Column) -> Column:
        return F.when(day < purchase_date, purchase_date).otherwise(day)

    is_traceable = is_open_order() | F.isnotnull("order_delivered_customer_date")
    overdue_date = F.when(is_traceable, utc_date("order_estimated_delivery_date") + 1)
    order_dates = orders.filter(purchase_date.isNotNull()).select(
        purchase_date.alias("placed"),
        F.when(~is_traceable, purchase_date).alias("untraced"),
        clamp_to_purchase_date(utc_date("order_delivered_customer_date")).alias(
            "delivered"
        ),
        clamp_to_purchase_date(overdue_date).alias("due"),
    )
    event_dates = order_dates.selectExpr(
        "placed",
        "untraced",
        "delivered",
        "if(delivered <= due, NULL, due) AS fell_overdue",
        "if(delivered > due, delivered, NULL) AS caught_up",
    )
    event_types = event_dates.columns
    event_counts = (
        event_dates.unpivot([], event_types, "event", "day")
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            *(F.count_if(F.col("event") == event).alias(event) for event in event_types)
        )
    )
    cumulative_window = unpartitioned_window().orderBy("day")
    last_day = F.max(F.expr("if(placed + delivered > 0, day, NULL)")).over(
        unpartitioned_window()
    )
    daily_counts = (
        fill_missing_dates(event_counts, "day")
        .fillna(0)
        .withColumn("last_day", last_day)
    )
    return daily_counts.filter("day <= last_day").select(
        "day",
        F.col("placed").alias("placed_orders"),
        F.col("untraced").alias("untraced_orders"),
        F.col("delivered").alias("delivered_orders"),
        F.sum(F.expr("placed - untraced - delivered"))
        .over(cumulative_window)
        .alias("open_orders"),
        F.sum(F.expr("fell_overdue - caught_up"))
        .over(cumulative_window)
        .alias("overdue_orders"),
    )


def dispatch_punctuality(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count each seller's orders that reached the carrier late, and compute the average delay.

    Unlike delivery time, dispatch time depends only on the seller. If a seller has several
    deadlines in one order, the latest is used.
    """
    deadlines = (
        items.filter("seller_id IS NOT NULL")
        .groupBy("order_id", "seller_id")
        .agg(F.max("shipping_limit_date").alias("deadline"))
    )
    dispatch_times = orders.groupBy("order_id").agg(
        F.min("order_delivered_carrier_date").alias("sent")
    )
    is_late = F.col("hours_late") > 0
    return (
        JoinSide.probed(deadlines, "order_id")
        .left_join(dispatch_times, "order_id")
        .rows.withColumn("hours_late", elapsed_hours("deadline", "sent"))
        .filter("hours_late IS NOT NULL")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("dispatched_orders"),
            F.count_if(is_late).alias("late_orders"),
            _share(is_late).alias("late_share"),
            F.avg(F.when(is_late, F.col("hours_late"))).alias("avg_hours_late"),
        )
    )


def delivery_percentiles(enriched: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute the range and approximate percentiles of delivery days per state.

    The rank error is at most 1 / `accuracy` of the state's order lines.
    """
    percentiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = F.percentile_approx(
        "delivery_days", list(percentiles.values()), accuracy
    )
    return (
        enriched.filter("customer_state IS NOT NULL AND delivery_days IS NOT NULL")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("line_count"),
            F.min("delivery_days").alias("min_days"),
            F.max("delivery_days").alias("max_days"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def _share(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows where `condition` is true, ignoring nulls."""
    return F.avg(condition.cast("int"))
