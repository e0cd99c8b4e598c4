"""Sales marts aggregated by day, by seller and by customer state."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.functions.dates import utc_date, utc_month
from martwright.models.enriched import COLUMNS
from martwright.models.measures import (
    DELIVERY_DAYS,
    ITEM_REVENUE,
    MERCHANDISE_VALUE,
    REVIEW_SCORE,
    TOTAL_FREIGHT,
    TOTAL_ITEMS,
    TOTAL_ORDERS,
    Measure,
    to_agg_columns,
)
from martwright.operators.frames import union_by_name, with_missing_columns


def with_calendar_columns(orders: DataFrame) -> DataFrame:
    """Add `order_date` and `order_month`, the UTC date and month of the purchase."""
    timestamp_col = "order_purchase_timestamp"
    return orders.withColumns(
        {"order_date": utc_date(timestamp_col), "order_month": utc_month(timestamp_col)}
    )


@dataclass(frozen=True)
class Mart:
    """Measures grouped by `keys` over the enriched rows that match `condition`, in any status.

    Marts are declarative so that the full build and the incremental refresh share one definition.
    """

    name: str
    keys: tuple[str, ...]
    measures: tuple[Measure, ...]
    condition: str = "true"

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *(measure.name for measure in self.measures)]

    @property
    def inputs(self) -> set[str]:
        """The columns of the enriched table that the mart reads."""
        sql_text = " ".join(
            [*self.keys, *(m.of for m in self.measures), self.condition]
        )
        return {"order_purchase_timestamp", *re.findall(r"\w+", sql_text)}.intersection(
            COLUMNS
        )

    def lines(self, enriched: DataFrame) -> DataFrame:
        return with_calendar_columns(enriched).filter(self.condition)

    def build(self, enriched: DataFrame, *extra_measures: Measure) -> DataFrame:
        return (
            self.lines(enriched)
            .groupBy(*self.keys)
            .agg(*to_agg_columns(*self.measures, *extra_measures))
        )


DAILY_SALES = Mart(
    name="daily_sales",
    keys=("order_date",),
    measures=(
        TOTAL_ORDERS,
        TOTAL_ITEMS,
        ITEM_REVENUE.named("gross_item_revenue"),
        TOTAL_FREIGHT,
        MERCHANDISE_VALUE,
        REVIEW_SCORE,
        DELIVERY_DAYS,
    ),
)
SELLER_PERFORMANCE = Mart(
    name="seller_performance",
    keys=("seller_id", "seller_state"),
    measures=(
        TOTAL_ORDERS,
        ITEM_REVENUE.named("total_item_revenue"),
        TOTAL_FREIGHT.named("total_freight_value"),
        REVIEW_SCORE,
        DELIVERY_DAYS,
    ),
    condition="seller_id IS NOT NULL",
)
STATE_SALES = Mart(
    name="state_sales",
    keys=("customer_state",),
    measures=(TOTAL_ORDERS, MERCHANDISE_VALUE, REVIEW_SCORE, DELIVERY_DAYS),
    condition="customer_state IS NOT NULL",
)

MARTS = (DAILY_SALES, SELLER_PERFORMANCE, STATE_SALES)

OVERVIEW_SCHEMA = (
    "mart string, group_key string, seller_state string, total_orders bigint, "
    "revenue decimal(38, 9), avg_review_score double, avg_delivery_days double"
)


def build_overview(
    daily_df: DataFrame, seller_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Union the three marts into one table of the measures they have in common."""

    def to_overview_schema(mart: Mart, df: DataFrame, revenue_col: str) -> DataFrame:
        return with_missing_columns(df, {"seller_state": "string"}).selectExpr(
            f"'{mart.name}' AS mart",
            f"string({mart.keys[0]}) AS group_key",
            "seller_state",
            "total_orders",
            f"{revenue_col} AS revenue",
            "avg_review_score",
            "avg_delivery_days",
        )

    return union_by_name(
        [
            to_overview_schema(DAILY_SALES, daily_df, "gross_merchandise_value"),
            to_overview_schema(SELLER_PERFORMANCE, seller_df, "total_item_revenue"),
            to_overview_schema(STATE_SALES, state_df, "gross_merchandise_value"),
        ]
    )
