"""Combine multiple order source systems into one mart.

Each system is staged separately into `LINE_COLUMNS`. Orders are joined to their lines before the
systems are unioned, so IDs that collide across systems never match.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from martwright.models.marts import DAILY_SALES
from martwright.models.measures import Aggregate
from martwright.operators.frames import union_by_name
from martwright.operators.skew import JoinSide

LINE_COLUMNS = ("order_id", "order_purchase_timestamp", "price", "freight_value")

DAILY_SALES_BY_SOURCE = replace(
    DAILY_SALES,
    name="daily_sales_by_source",
    keys=("source_system", *DAILY_SALES.keys),
    measures=tuple(
        m for m in DAILY_SALES.measures if m.aggregate is not Aggregate.MEAN
    ),
)


def stage_wholesale_orders(orders: DataFrame) -> DataFrame:
    """Stage wholesale orders, treating purchase timestamps without a time zone as UTC."""
    purchase_ts = "o_orderdate"
    if not isinstance(orders.schema[purchase_ts].dataType, TimestampType):
        diff_args = f"TIMESTAMP_NTZ'1970-01-01', CAST({purchase_ts} AS timestamp_ntz)"
        purchase_ts = f"timestamp_micros(timestampdiff(MICROSECOND, {diff_args}))"
    return orders.selectExpr(
        "string(o_orderkey) AS order_id", f"{purchase_ts} AS order_purchase_timestamp"
    )


def stage_wholesale_items(line_items: DataFrame) -> DataFrame:
    """Stage wholesale lines, casting floats to decimals and deriving freight as price * rate."""
    amounts = line_items.selectExpr(
        "string(l_orderkey) AS order_id",
        f"{_cast_decimal_sql('l_extendedprice', digits=21)} AS price",
        f"{_cast_decimal_sql('l_tax', digits=16)} AS rate",
    )
    return amounts.selectExpr(
        "order_id",
        "CAST(price AS decimal(28, 9)) AS price",
        "CAST(price * rate AS decimal(28, 9)) AS freight_value",
    )


def build_wholesale_lines(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return one row per wholesale order line, plus one per order without lines."""
    staged_orders = JoinSide.probed(stage_wholesale_orders(orders), "order_id")
    staged_items = JoinSide.probed(stage_wholesale_items(line_items), "order_id")
    return staged_orders.left_join(staged_items, "order_id").rows


def aggregate_daily_sales_by_source(
    lines_by_system: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute the daily mart's count and sum measures by `source_system` and date."""
    return DAILY_SALES_BY_SOURCE.build(
        union_by_name(
            lines.select(F.lit(system).alias("source_system"), *LINE_COLUMNS)
            for system, lines in lines_by_system.items()
        )
    )


def _cast_decimal_sql(column: str, digits: int) -> str:
    is_finite = f"abs({column}) < double('inf')"
    return f"if({is_finite}, CAST({column} AS decimal({digits}, 2)), NULL)"
