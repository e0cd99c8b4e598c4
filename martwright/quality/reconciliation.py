"""Following money through the layers, and comparing what orders cost with what was paid."""

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import (
    MONEY_TOTAL,
    amount_or_zero,
    exact_difference,
)
from martwright.operators.frames import union_by_name
from martwright.operators.windows import unpartitioned_window


class LayerLineage(NamedTuple):
    """The layer that a layer is built from, and where it keeps the two amounts, if it does."""

    parent: str | None
    item_revenue: str | None
    merchandise_value: str | None


LAYER_LINEAGE = {
    "stg_order_items": LayerLineage(None, "price", "price + freight_value"),
    "order_enriched": LayerLineage("stg_order_items", "price", "price + freight_value"),
    "daily_sales": LayerLineage(
        "order_enriched", "gross_item_revenue", "gross_merchandise_value"
    ),
    "seller_performance": LayerLineage("order_enriched", "total_item_revenue", None),
    "state_sales": LayerLineage("order_enriched", None, "gross_merchandise_value"),
}


def reconcile_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Each layer's own totals, and what its joins and filters add to its parent's or lose."""
    totals = union_by_name(
        layers[name].agg(
            F.lit(name).alias("layer"),
            F.lit(trace.parent).cast("string").alias("parent"),
            F.count("*").alias("row_count"),
            _sum_amount(trace.item_revenue).alias("item_revenue"),
            _sum_amount(trace.merchandise_value).alias("merchandise_value"),
        )
        for name, trace in LAYER_LINEAGE.items()
    )

    def gap(amount: str) -> Column:
        entries = F.collect_list(F.struct("layer", amount)).over(unpartitioned_window())
        return exact_difference(amount, F.map_from_entries(entries)[F.col("parent")])

    gaps = {
        "revenue_gap": gap("item_revenue"),
        "merchandise_gap": gap("merchandise_value"),
    }
    return totals.withColumns(gaps).drop("parent")


def reconcile_payments(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """The orders whose payments differ from price plus freight by more than `tolerance`.

    The three tables are stacked and grouped once. No row multiplies another, and an order with
    very many rows is summed up before the shuffle.
    """
    entries = union_by_name(
        [
            orders.selectExpr("order_id", "'order' AS entry"),
            items.selectExpr(
                "order_id", "'item' AS entry", "price + freight_value AS due"
            ),
            payments.selectExpr(
                "order_id", "'payment' AS entry", "payment_value AS paid"
            ),
        ]
    )
    accounts = (
        entries.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            amount_or_zero(F.sum("due")).alias("amount_due"),
            amount_or_zero(F.sum("paid")).alias("amount_paid"),
            *(
                F.expr(f"bool_or(entry = '{e}') AS has_{e}")
                for e in ("order", "item", "payment")
            ),
        )
        .withColumn("difference", exact_difference("amount_paid", "amount_due"))
    )
    finding = (
        F.when(~F.col("has_item"), "no_items")
        .when(~F.col("has_payment"), "no_payment")
        .when(F.col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    return accounts.filter(
        F.col("has_order") & (F.abs("difference") > tolerance)
    ).select(
        "order_id", "amount_due", "amount_paid", "difference", finding.alias("finding")
    )


def _sum_amount(amount: str | None) -> Column:
    return (
        amount_or_zero(F.sum(F.expr(amount)))
        if amount
        else F.lit(None).cast(MONEY_TOTAL)
    )
