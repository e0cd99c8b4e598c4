"""Business measures over the enriched table, shared by all marts and reports.

All measures aggregate at order line grain. An order without lines counts as one item, averages
are weighted by the number of lines per order, and sums and averages ignore nulls.
"""

from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review score, or an order's average score, at or below this threshold counts as low.
LOW_SCORE = 2


class Aggregate(Enum):
    COUNT = "count"
    SUM = "sum"
    MEAN = "avg"


class Measure(NamedTuple):
    """An output column: `aggregate` applied to the SQL expression `of`."""

    name: str
    aggregate: Aggregate
    of: str

    def named(self, name: str) -> "Measure":
        return self._replace(name=name)

    def column(self) -> Column:
        return F.expr(f"{self.aggregate.value}({self.of}) AS {self.name}")


TOTAL_ORDERS = Measure("total_orders", Aggregate.COUNT, "DISTINCT order_id")
TOTAL_ITEMS = Measure("total_items", Aggregate.COUNT, "*")
ITEM_REVENUE = Measure("item_revenue", Aggregate.SUM, "price")
TOTAL_FREIGHT = Measure("total_freight", Aggregate.SUM, "freight_value")
MERCHANDISE_VALUE = Measure(
    "gross_merchandise_value", Aggregate.SUM, "price + freight_value"
)
REVIEW_SCORE = Measure("avg_review_score", Aggregate.MEAN, "avg_review_score")
DELIVERY_DAYS = Measure("avg_delivery_days", Aggregate.MEAN, "delivery_days")


def to_agg_columns(*measures: Measure) -> list[Column]:
    """Convert measures to column expressions for `agg`."""
    return [measure.column() for measure in measures]
