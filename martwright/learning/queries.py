"""Machine learning queries. `data_dir` is a built warehouse or a directory of raw Parquet tables.

When it is a warehouse, the models and their predictions are also published to it as tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.learning import (
    complaint_themes,
    delivery_time,
    forecast,
    placement,
    review_risk,
    segments,
)
from martwright.learning.seller_effects import seller_effects
from martwright.models.layers import open_layers
from martwright.models.marts import SELLER_PERFORMANCE
from martwright.schema import GEOLOCATION, ITEMS, ORDERS, REVIEWS
from martwright.storage.scratch import materialize

TRAINING_CUTOFF = date(2024, 1, 1)


def warehouse_placement(
    spark: SparkSession, data_dir: str, sites: int = 5
) -> DataFrame:
    """Choose fulfilment centre locations close to demand, weighted by merchandise value."""
    layers = open_layers(spark, data_dir)
    points = placement.demand_points(layers.staging(), layers.locations())
    return placement.place_sites(points, sites)


def seller_delivery_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's delivery days, adjusted for customer state."""
    return seller_effects(open_layers(spark, data_dir).enriched())


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into five segments by sales volume, review score and delivery time."""
    layers = open_layers(spark, data_dir)
    sellers = materialize(layers.mart(SELLER_PERFORMANCE))
    model_table = layers.output().intermediate(segments.SEGMENT_MODEL)
    segments.fit_segments(sellers, model_table)
    return segments.assign_segments(sellers, model_table)


def predict_delivery_days(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual delivery days for orders placed on or after `cutoff`."""
    layers = open_layers(spark, data_dir)
    return delivery_time.predict_delivery_days(
        layers.output(), layers.staging(), layers.staged(GEOLOCATION), cutoff
    ).predictions


def predict_low_review(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the low-review risk and actual outcome for orders placed on or after `cutoff`."""
    layers = open_layers(spark, data_dir)
    orders, items, reviews = map(layers.staged, (ORDERS, ITEMS, REVIEWS))
    result = review_risk.predict_low_review(
        layers.output(), orders, items, reviews, cutoff
    )
    return result.predictions


def forecast_state_orders(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 6, 3)
) -> DataFrame:
    """Return four weeks of forecast and actual daily orders per state."""
    layers = open_layers(spark, data_dir)
    counts = forecast.daily_state_orders(layers.enriched())
    result = forecast.forecast_state_orders(layers.output(), counts, first_day)
    return result.predictions.drop("baseline_orders")


def review_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract complaint themes from low-review comments and report their prevalence per seller."""
    layers = open_layers(spark, data_dir)
    return complaint_themes.seller_themes(layers.staged(REVIEWS), layers.staged(ITEMS))
