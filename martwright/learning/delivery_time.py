"""Predict an order's delivery time in days from features available at purchase time."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_each
from martwright.functions.dates import utc_date
from martwright.functions.geography import normalize_state_code, great_circle_km
from martwright.learning.evaluation import Evaluation, publish_with_metrics
from martwright.learning.order_model import (
    OrderModel,
    get_order_sellers,
    filter_unique_orders,
)
from martwright.models.enriched import delivery_days
from martwright.models.geolocation import state_locations, zip_locations
from martwright.models.marts import with_calendar_columns
from martwright.models.staging import Staging
from martwright.operators.skew import JoinSide
from martwright.storage.scratch import ScratchDir
from martwright.storage.warehouse import Warehouse

DELIVERY_MODEL = "delivery_days_model"
DELIVERY_PREDICTIONS = "delivery_days_predictions"
# Largest integer exponent for which exp() does not overflow a double.
MAX_EXPONENT = 709

# All features are known at purchase time. Distance is to the farthest seller, whose shipment
# determines when the order arrives.
FEATURES = {
    "distance": "distance_km / 1000",
    "root_distance": "sqrt(distance_km / 1000)",
    "distance_unknown": "distance_km IS NULL",
    "crosses_states": "crosses_states",
    "unknown_distance_across_states": "distance_km IS NULL AND crosses_states",
    "lines": "log1p(lines)",
    "freight_per_line": "log1p(greatest(freight_per_line, 0))",
    "holiday_season": "month(order_date) >= 11",
}


def build_order_features(
    staging: Staging, zips_df: DataFrame, states_df: DataFrame
) -> DataFrame:
    """Return one row per unambiguous order with its purchase-time features and delivery outcome."""
    orders_df = with_calendar_columns(staging.orders).withColumns(
        {
            "actual_days": delivery_days(),
            "delivery_date": utc_date("order_delivered_customer_date"),
        }
    )
    orders_with_location = JoinSide.probed(orders_df, "customer_id").left_join(
        _resolve_locations(staging.customers, "customer", zips_df, states_df),
        "customer_id",
    )
    outcome_columns = ["order_date", "delivery_date", "actual_days"]
    destinations_df = filter_unique_orders(
        orders_with_location.rows,
        *outcome_columns,
        "customer_lat",
        "customer_lng",
        "customer_state",
    )
    lines_df = staging.items.withColumn("is_line", F.lit(True))
    origins = JoinSide.probed(lines_df, "order_id", "seller_id").left_join(
        _resolve_locations(staging.sellers, "seller", zips_df, states_df), "seller_id"
    )
    shipments_df = JoinSide(destinations_df).left_join(origins, "order_id").rows
    distance = great_circle_km(
        "customer_lat", "customer_lng", "seller_lat", "seller_lng"
    )
    return shipments_df.groupBy("order_id", *outcome_columns).agg(
        F.max(distance).alias("distance_km"),
        F.bool_or(F.col("customer_state") != F.col("seller_state")).alias(
            "crosses_states"
        ),
        F.count("is_line").alias("lines"),
        F.avg(F.col("freight_value").cast("double")).alias("freight_per_line"),
    )


def predict_delivery_days(
    warehouse: Warehouse, staging: Staging, geolocation_df: DataFrame, cutoff: date
) -> Evaluation:
    """Train on orders delivered before `cutoff` and score orders purchased on or after it.

    The model is a linear regression on log-transformed days, so it predicts a typical delivery time
    that outliers don't inflate. Its error is reported alongside a training-median baseline.
    """
    model = OrderModel(warehouse.intermediate(DELIVERY_MODEL), FEATURES)
    with ScratchDir(warehouse.spark) as scratch:
        location_dfs = [zip_locations(geolocation_df), state_locations(geolocation_df)]
        zips_df, states_df = run_each(
            warehouse.spark, scratch.materialize, location_dfs
        )
        input_dfs = [
            build_order_features(staging, zips_df, states_df),
            get_order_sellers(staging.items),
        ]
        orders_df, order_sellers_df = run_each(
            warehouse.spark, scratch.materialize, input_dfs
        )
        train_df = orders_df.filter(
            (F.col("order_date") < cutoff) & (F.col("delivery_date") < cutoff)
        )
        labeled_df = train_df.withColumn(
            "label", F.expr("log1p(greatest(actual_days, 0))")
        )
        model.fit(labeled_df, order_sellers_df, LinearRegression(regParam=1e-3))

        median_days = train_df.agg(F.percentile_approx("actual_days", 0.5)).first()[0]
        scored_df = model.score(
            orders_df.filter(F.col("order_date") >= cutoff), order_sellers_df
        )
        predicted_days = margin_to_days(F.col("margin"))
        return publish_with_metrics(
            warehouse.mart(DELIVERY_PREDICTIONS),
            scored_df.select(
                "order_id", "actual_days", predicted_days.alias("predicted_days")
            ),
            lambda df: df.agg(
                _mean_absolute_error(F.col("predicted_days")).alias(
                    "mean_absolute_error"
                ),
                _mean_absolute_error(F.lit(median_days).cast("bigint")).alias(
                    "baseline_error"
                ),
            ),
        )


def margin_to_days(margin: Column) -> Column:
    """Convert the model's log-scale margin to days, clamped to be non-negative and finite."""
    clamped = (
        F.when(margin < 0, 0)
        .when(margin > MAX_EXPONENT, MAX_EXPONENT)
        .otherwise(margin)
    )
    return F.expm1(clamped)


def _mean_absolute_error(prediction: Column) -> Column:
    return F.avg(F.abs(F.col("actual_days") - prediction))


def _resolve_locations(
    entities_df: DataFrame, entity: str, zips_df: DataFrame, states_df: DataFrame
) -> DataFrame:
    """Return one state and location per customer or seller, deduplicated by ID.

    Addresses whose zip prefix has no geocoded point fall back to the center of their state.
    """
    addresses_df = entities_df.select(
        f"{entity}_id",
        F.col(f"{entity}_zip_code_prefix").alias("zip_code_prefix"),
        normalize_state_code(f"{entity}_state").alias("state"),
    )
    geocoded = (
        JoinSide.probed(addresses_df, "zip_code_prefix", "state")
        .left_join(zips_df, "zip_code_prefix")
        .left_join(states_df, "state")
    )
    location = F.struct(
        *(
            F.coalesce(axis, f"state_{axis}").alias(f"{entity}_{axis}")
            for axis in ("lat", "lng")
        ),
        F.col("state").alias(f"{entity}_state"),
    )
    locations_df = geocoded.rows.groupBy(f"{entity}_id").agg(
        F.max(location).alias("place")
    )
    return locations_df.select(f"{entity}_id", "place.*")
