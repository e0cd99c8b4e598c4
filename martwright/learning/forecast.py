"""Top-down forecasting of daily orders per state.

Most states have too few daily orders to show a trend or weekly seasonality, so both are fitted to
the national series. The national forecast is then allocated by each state's recent share of orders.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import safe_divide
from martwright.learning.evaluation import Evaluation, publish_with_metrics
from martwright.models.marts import with_calendar_columns
from martwright.models.measures import TOTAL_ORDERS
from martwright.operators.windows import unpartitioned_window
from martwright.storage.scratch import ScratchDir
from martwright.storage.warehouse import Warehouse

STATE_FORECAST = "state_order_forecast"

DAYS_PER_WEEK = 7
# Half-life of the exponential decay applied to each day's weight in the fit.
HALF_LIFE_DAYS = 120
# Days with residuals above this multiple of the mean are treated as sales or outages and excluded.
OUTLIER_THRESHOLD = 4
REFITS = 4


def daily_state_orders(enriched: DataFrame) -> DataFrame:
    """Compute `total_orders` per state and purchase date, omitting days without orders."""
    return (
        with_calendar_columns(enriched)
        .dropna(subset=["order_id", "customer_state", "order_date"])
        .groupBy("customer_state", "order_date")
        .agg(TOTAL_ORDERS.column())
    )


def forecast_state_orders(
    warehouse: Warehouse, counts: DataFrame, first_day: date, days: int = 28
) -> Evaluation:
    """Forecast `days` days starting at `first_day`, using only earlier `daily_state_orders` rows.

    RMSE is reported for both the forecast and a seasonal naive baseline that repeats the last week.
    """
    with ScratchDir(warehouse.spark) as scratch:
        day_offset = F.datediff("order_date", F.lit(first_day))
        counts = scratch.materialize(counts).withColumn("day", day_offset)
        history = counts.filter("day < 0")
        national_history = dict(
            history.groupBy("day").agg(F.sum("total_orders")).collect()
        )
        national_forecast = F.lit(
            forecast_national_orders(national_history, days).tolist()
        )
        horizon = (
            _compute_state_shares(history)
            .select(
                "*", F.posexplode(national_forecast).alias("day", "national_orders")
            )
            .withColumn("baseline_day", F.col("day") % DAYS_PER_WEEK - DAYS_PER_WEEK)
        )
        actuals = counts.selectExpr(
            "customer_state", "day", "total_orders AS actual_orders"
        )
        baseline = actuals.toDF("customer_state", "baseline_day", "baseline_orders")
        predictions = (
            horizon.join(actuals, ["customer_state", "day"], "left")
            .join(baseline, ["customer_state", "baseline_day"], "left")
            .fillna(0, ["actual_orders", "baseline_orders"])
            .select(
                "customer_state",
                F.date_add(F.lit(first_day), "day").alias("order_date"),
                "actual_orders",
                (F.col("share") * F.col("national_orders")).alias("forecast_orders"),
                "baseline_orders",
            )
        )
        return publish_with_metrics(
            warehouse.mart(STATE_FORECAST), predictions, _compute_error_metrics
        )


def forecast_national_orders(orders_by_day: dict[int, int], days: int) -> np.ndarray:
    """Forecast days 0, 1, ... from days ..., -2, -1 as a linear trend times a weekday factor."""
    if not orders_by_day:
        return np.zeros(days)
    past_days = np.arange(min(orders_by_day), 0)
    orders = np.array(
        [orders_by_day.get(day, 0) for day in past_days.tolist()], dtype=float
    )
    decay = 0.5 ** (-past_days / HALF_LIFE_DAYS)
    weights, seasonal, weekday = (
        decay,
        np.ones(DAYS_PER_WEEK),
        past_days % DAYS_PER_WEEK,
    )
    # Only extrapolate a trend if the history is at least twice as long as the forecast horizon.
    degree = 1 if len(past_days) >= 2 * days else 0
    for _ in range(REFITS):
        design = (
            np.vander(past_days, degree + 1)
            * (seasonal[weekday] * np.sqrt(weights))[:, None]
        )
        coefficients = np.linalg.lstsq(design, orders * np.sqrt(weights), rcond=None)[0]
        trend = np.maximum(np.polyval(coefficients, past_days), 0)
        # Add-one smoothing gives a weekday without data a seasonal factor of 1.
        observed, expected = (
            np.bincount(weekday, weights * y, DAYS_PER_WEEK) + 1
            for y in (orders, trend)
        )
        seasonal = observed / expected
        fitted = trend * seasonal[weekday]
        residuals = np.abs(orders - fitted) / np.sqrt(fitted + 1)
        residual_scale = max(np.average(residuals, weights=decay), 1)
        weights = decay * (residuals <= OUTLIER_THRESHOLD * residual_scale)
    future_days = np.arange(days)
    return (
        np.maximum(np.polyval(coefficients, future_days), 0)
        * seasonal[future_days % DAYS_PER_WEEK]
    )


def _compute_state_shares(history: DataFrame) -> DataFrame:
    weighted_orders = F.sum(
        F.col("total_orders") * F.pow(0.5, -F.col("day") / HALF_LIFE_DAYS)
    )
    share = safe_divide("recent", F.sum("recent").over(unpartitioned_window()))
    return (
        history.groupBy("customer_state")
        .agg(weighted_orders.alias("recent"))
        .select("customer_state", F.coalesce(share, F.lit(0.0)).alias("share"))
    )


def _compute_error_metrics(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "sqrt(avg(pow(actual_orders - forecast_orders, 2))) AS root_mean_squared_error",
        "sqrt(avg(pow(actual_orders - baseline_orders, 2))) AS baseline_error",
    )
