"""Add customer and seller coordinates to the enriched table as an extra source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.geography import normalize_state_code, great_circle_km
from martwright.models.enriched import Extension, enrich_orders
from martwright.models.staging import Staging


def zip_locations(points: DataFrame) -> DataFrame:
    """Return one (zip_code_prefix, lat, lng) row per prefix, averaging its distinct valid points."""
    return (
        _select_valid_points(points)
        .filter("zip_code_prefix IS NOT NULL")
        .select("zip_code_prefix", "lat", "lng")
        .distinct()
        .groupBy("zip_code_prefix")
        .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    )


def state_locations(points: DataFrame) -> DataFrame:
    """Return (state, state_lat, state_lng) per normalized state code, averaging its valid points."""
    avg_coordinates = [F.avg(axis).alias(f"state_{axis}") for axis in ("lat", "lng")]
    return _select_valid_points(points).groupBy("state").agg(*avg_coordinates)


def build_location_extension(party: str, locations: DataFrame) -> Extension:
    """Build the extension that adds `<party>_lat` and `<party>_lng` for the customer or seller."""
    join_key = f"{party}_zip_code_prefix"
    column_mapping = {
        "zip_code_prefix": join_key,
        "lat": f"{party}_lat",
        "lng": f"{party}_lng",
    }
    return Extension(locations.withColumnsRenamed(column_mapping), join_key)


def locations_of_both(locations: DataFrame) -> list[Extension]:
    return [
        build_location_extension("customer", locations),
        build_location_extension("seller", locations),
    ]


def with_distance(df: DataFrame) -> DataFrame:
    """Add `distance_km`, the great-circle distance between customer and seller."""
    distance = great_circle_km(
        "customer_lat", "customer_lng", "seller_lat", "seller_lng"
    )
    return df.withColumn("distance_km", distance)


def enrich_with_locations(staging: Staging, locations: DataFrame) -> DataFrame:
    """Return the enriched rows, each with customer and seller coordinates and `distance_km`."""
    return with_distance(enrich_orders(staging, locations_of_both(locations)))


def _select_valid_points(points: DataFrame) -> DataFrame:
    return points.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        normalize_state_code("geolocation_state").alias("state"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    ).filter("abs(lat) <= 90 AND abs(lng) <= 180")
