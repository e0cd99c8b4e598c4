"""Registry of optional sources that a build can join to the stored enriched table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from martwright.models.enriched import Extension
from martwright.models.geolocation import locations_of_both, zip_locations
from martwright.schema import GEOLOCATION, RawTable


class ExtraSource(NamedTuple):
    """`lookup` reduces the staged `raw` table to one row per key; `extensions` defines its joins."""

    raw: RawTable
    lookup: Callable[[DataFrame], DataFrame]
    extensions: Callable[[DataFrame], list[Extension]]


EXTRA_SOURCES = {
    "zip_locations": ExtraSource(GEOLOCATION, zip_locations, locations_of_both)
}
