"""Sales trend reports. Comparisons use calendar offsets, so missing periods are never skipped."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import (
    amount_or_zero,
    correlation,
    count_or_zero,
    exact_difference,
    growth_rate,
    safe_divide,
    round_for_comparison,
)
from martwright.functions.dates import month_index
from martwright.models.layouts import filter_by_date_range
from martwright.models.marts import with_calendar_columns
from martwright.models.measures import (
    DELIVERY_DAYS,
    MERCHANDISE_VALUE,
    REVIEW_SCORE,
    TOTAL_ORDERS,
    to_agg_columns,
)
from martwright.operators.windows import (
    Lookback,
    fill_missing_dates,
    unpartitioned_window,
    with_lookbacks,
)

GMV = MERCHANDISE_VALUE.name


def gmv_series(daily: DataFrame, first_date: date, last_date: date) -> DataFrame:
    """Return the dashboard's daily GMV and review score for a date range, numbered by date."""
    position = (
        F.row_number().over(unpartitioned_window().orderBy("order_date")).cast("bigint")
    )
    return filter_by_date_range(daily, first_date, last_date).select(
        "order_date", position.alias("position"), GMV, "avg_review_score"
    )


def scorecard(daily: DataFrame) -> DataFrame:
    """Return a single row of all-time totals for the dashboard."""
    totals = daily.agg(
        F.sum(GMV).alias("total_gmv"),
        count_or_zero(F.sum("total_orders")).alias("total_orders"),
        count_or_zero(F.sum("total_items")).alias("total_items"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return totals.withColumn(
        "avg_order_value", safe_divide("total_gmv", "total_orders")
    )


def freight_ratio(daily: DataFrame) -> DataFrame:
    """Compute the daily and trailing 28-day ratios of freight to product revenue."""
    trailing_totals = with_lookbacks(
        _drop_null_dates(daily),
        F.unix_date("order_date"),
        revenue_28d=Lookback("gross_item_revenue", 0, 27),
        freight_28d=Lookback("total_freight", 0, 27),
    )
    return trailing_totals.select(
        "order_date",
        "gross_item_revenue",
        "total_freight",
        safe_divide("total_freight", "gross_item_revenue").alias("freight_ratio"),
        safe_divide("freight_28d", "revenue_28d").alias("freight_ratio_28d"),
    )


def review_vs_delivery(daily: DataFrame) -> DataFrame:
    """Flag days over one standard deviation worse than the mean in both score and delivery time.

    Every row also includes the daily review score's correlation with delivery time and volume.
    """
    score_col = "avg_review_score"
    delivery_col = "avg_delivery_days"
    window = unpartitioned_window()

    def is_outlier(column: str, direction: int) -> Column:
        deviation = direction * (F.col(column) - F.avg(column).over(window))
        return round_for_comparison(deviation - F.stddev_samp(column).over(window)) > 0

    return daily.dropna(subset=["order_date", score_col, delivery_col]).select(
        "order_date",
        score_col,
        delivery_col,
        (is_outlier(score_col, -1) & is_outlier(delivery_col, 1))
        .eqNullSafe(True)
        .alias("delivery_issue"),
        correlation(score_col, delivery_col, window).alias("delivery_correlation"),
        correlation(score_col, "total_orders", window).alias("volume_correlation"),
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Compare each date's GMV with that of the previous calendar day."""
    with_previous = with_lookbacks(
        _drop_null_dates(daily),
        F.unix_date("order_date"),
        previous_gmv=Lookback(GMV, 1, 1),
    )
    change = exact_difference(GMV, "previous_gmv")
    direction = (
        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat")
    )
    return with_previous.select(
        "order_date",
        GMV,
        "previous_gmv",
        change.alias("gmv_change"),
        safe_divide(change, "previous_gmv").alias("growth_rate"),
        direction.alias("direction"),
    )


def week_over_week(daily: DataFrame) -> DataFrame:
    """Compare weekly (Monday to Sunday) orders and GMV with the previous week."""
    week_start = F.date_sub("order_date", F.weekday("order_date")).alias("week_start")
    totals = [F.sum(column).alias(column) for column in ("total_orders", GMV)]
    with_previous = with_lookbacks(
        _drop_null_dates(daily)
        .groupBy(week_start)
        .agg(F.count("*").alias("active_days"), *totals),
        F.floor(F.unix_date("week_start") / 7),
        previous_orders=Lookback("total_orders", 1, 1),
        previous_gmv=Lookback(GMV, 1, 1),
    )
    return with_previous.select(
        "*",
        growth_rate("total_orders", "previous_orders").alias("orders_growth"),
        growth_rate(GMV, "previous_gmv").alias("gmv_growth"),
    )


def year_over_year(daily: DataFrame) -> DataFrame:
    """Compute orders, GMV and like-for-like growth per calendar year.

    A year `is_complete` if the data's date range covers all of it. Growth uses only the calendar
    days within that range in both the current and the previous year: `compared_orders` and
    `compared_gmv` against `previous_orders` and `previous_gmv`.
    """
    # With yyyymmdd date keys, adding 10,000 gives the same day of the next year.
    date_key = F.expr(
        "year(order_date) * 10000 + month(order_date) * 100 + day(order_date)"
    )
    date_bounds = {
        "first": F.min(date_key).over(unpartitioned_window()),
        "last": F.max(date_key).over(unpartitioned_window()),
    }
    with_bounds = _drop_null_dates(daily).withColumns({"day": date_key, **date_bounds})
    yearly = with_bounds.groupBy(
        F.year("order_date").alias("order_year"), *date_bounds
    ).agg(
        F.count("*").alias("active_days"),
        F.sum("total_orders").alias("total_orders"),
        F.sum(GMV).alias(GMV),
        F.expr(
            "sum(total_orders) FILTER (WHERE day - 10000 >= first) AS compared_orders"
        ),
        F.expr(f"sum({GMV}) FILTER (WHERE day - 10000 >= first) AS compared_gmv"),
        F.expr("sum(total_orders) FILTER (WHERE day + 10000 <= last) AS base_orders"),
        F.expr(f"sum({GMV}) FILTER (WHERE day + 10000 <= last) AS base_gmv"),
    )
    with_previous = with_lookbacks(
        yearly,
        F.col("order_year"),
        previous_orders=Lookback("base_orders", 1, 1),
        previous_gmv=Lookback("base_gmv", 1, 1),
    )
    is_complete = F.expr(
        "first <= order_year * 10000 + 101 AND last >= order_year * 10000 + 1231"
    )
    return with_previous.select(
        "*",
        growth_rate("compared_orders", "previous_orders").alias("orders_growth"),
        growth_rate("compared_gmv", "previous_gmv").alias("gmv_growth"),
        is_complete.alias("is_complete"),
    ).drop(*date_bounds, "base_orders", "base_gmv")


def monthly_growth(enriched: DataFrame) -> DataFrame:
    """Compute monthly sales with month-over-month and year-over-year GMV growth.

    Uses the enriched table because monthly averages cannot be derived from daily averages.
    """
    monthly = (
        with_calendar_columns(enriched)
        .filter("order_month IS NOT NULL")
        .groupBy("order_month")
        .agg(
            *to_agg_columns(
                TOTAL_ORDERS, MERCHANDISE_VALUE, REVIEW_SCORE, DELIVERY_DAYS
            )
        )
    )
    with_previous = with_lookbacks(
        monthly,
        month_index("order_month"),
        month_before=Lookback(GMV, 1, 1),
        year_before=Lookback(GMV, 12, 12),
    )
    return with_previous.select(
        *monthly.columns,
        growth_rate(GMV, "month_before").alias("mom_growth"),
        growth_rate(GMV, "year_before").alias("yoy_growth"),
    )


def detect_anomalies(
    daily: DataFrame,
    window_days: int = 28,
    peak_ratio: float = 2.0,
    drop_ratio: float = 0.5,
) -> DataFrame:
    """Classify daily GMV against the mean of the preceding days, including days with no orders."""
    if window_days < 1:
        raise ValueError(f"the window must have at least one day, not {window_days}")
    gap_filled = fill_missing_dates(
        _drop_null_dates(daily).select("order_date", GMV), "order_date"
    )
    trailing_totals = with_lookbacks(
        gap_filled.withColumns({"gmv": amount_or_zero(GMV), "day": F.lit(1)}),
        F.unix_date("order_date"),
        earlier_gmv=Lookback("gmv", 1, window_days),
        earlier_days=Lookback("day", 1, window_days),
    )
    # Divide the exact amounts only once, so that twice the mean gives a ratio of exactly 2.
    scaled_gmv = F.col("gmv").cast("decimal(30, 9)") * window_days
    day_ratio = F.when(F.col("earlier_gmv") > 0, safe_divide(scaled_gmv, "earlier_gmv"))
    anomaly_label = F.when(day_ratio >= peak_ratio, "peak").when(
        day_ratio <= drop_ratio, "drop"
    )
    return trailing_totals.filter(F.col("earlier_days") == window_days).select(
        "order_date",
        "gmv",
        safe_divide("earlier_gmv", "earlier_days").alias("baseline_gmv"),
        day_ratio.alias("ratio"),
        anomaly_label.otherwise("normal").alias("verdict"),
    )


def find_restatements(published: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the dates in a published daily mart whose orders or GMV differ in the latest one."""
    latest_totals = latest.selectExpr(
        "order_date AS date", "total_orders AS orders", f"{GMV} AS gmv"
    )
    joined = published.join(
        latest_totals, F.col("order_date").eqNullSafe(F.col("date")), "left"
    )
    return joined.select(
        "order_date",
        F.col("total_orders").alias("published_orders"),
        (count_or_zero("orders") - F.col("total_orders")).alias("orders_change"),
        F.col(GMV).alias("published_gmv"),
        exact_difference(amount_or_zero("gmv"), amount_or_zero(GMV)).alias(
            "gmv_change"
        ),
    ).filter("orders_change != 0 OR gmv_change != 0")


def _drop_null_dates(daily: DataFrame) -> DataFrame:
    return daily.filter("order_date IS NOT NULL")
