"""State code normalization and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def normalize_state_code(column: str) -> Column:
    """Trim and uppercase a state code, returning null if it is blank."""
    return F.nullif(F.upper(F.trim(column)), F.lit(""))


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute the haversine distance between coordinates given in degrees; null if any is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    # For antipodal points, rounding can push the haversine just above 1, where asin is undefined.
    return F.when(
        F.expr(f"{lat_a} + {lng_a} + {lat_b} + {lng_b} IS NOT NULL"),
        F.expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))"),
    )
