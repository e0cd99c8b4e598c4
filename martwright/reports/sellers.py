"""Seller scorecards built on the seller mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import (
    amount_or_zero,
    safe_divide,
    round_for_comparison,
)
from martwright.operators.frames import union_by_name
from martwright.operators.windows import unpartitioned_window, with_running_total

# Minimum number of orders before a seller's performance is evaluated.
MIN_ESTABLISHED_ORDERS = 5
GOOD_SCORE = 4.0
POOR_SCORE = 3.0
SLOW_DELIVERY_DAYS = 20.0

_RANKINGS = {"orders": "total_orders", "revenue": "total_item_revenue"}


def rank_top_sellers(
    sellers: DataFrame, top_n: int = 100, min_score: float = GOOD_SCORE
) -> DataFrame:
    """Return the `top_n` sellers by orders and by revenue, of those rated at least `min_score`."""
    candidates = sellers.filter(round_for_comparison("avg_review_score") >= min_score)
    ranked_dfs = []
    for ranking, measure in _RANKINGS.items():
        sort_keys = _ranking_order(measure)
        top_sellers = candidates.orderBy(*sort_keys).limit(top_n)
        position = F.row_number().over(unpartitioned_window().orderBy(*sort_keys))
        ranked_dfs.append(
            top_sellers.select(
                F.lit(ranking).alias("ranking"),
                position.cast("bigint").alias("position"),
                "seller_id",
                "seller_state",
                "total_orders",
                "total_item_revenue",
                "avg_review_score",
            )
        )
    return union_by_name(ranked_dfs)


def find_underperforming_sellers(
    sellers: DataFrame,
    min_orders: int = MIN_ESTABLISHED_ORDERS,
    min_score: float = POOR_SCORE,
    max_delivery_days: float = SLOW_DELIVERY_DAYS,
) -> DataFrame:
    """Return sellers with at least `min_orders` orders and a low review score or slow delivery."""
    flagged = sellers.drop("total_freight_value").withColumns(
        {
            "low_score": (
                round_for_comparison("avg_review_score") < min_score
            ).eqNullSafe(True),
            "slow_delivery": (
                round_for_comparison("avg_delivery_days") > max_delivery_days
            ).eqNullSafe(True),
        }
    )
    return flagged.filter(F.col("total_orders") >= min_orders).filter(
        "low_score OR slow_delivery"
    )


def revenue_contribution(sellers: DataFrame) -> DataFrame:
    """Compute each seller's revenue share and the cumulative share by descending revenue."""
    revenues = sellers.select(
        "seller_id",
        "seller_state",
        amount_or_zero("total_item_revenue").alias("revenue"),
    )
    return with_running_total(revenues, "revenue", _ranking_order("revenue")).select(
        "seller_id",
        "seller_state",
        "position",
        "revenue",
        F.col("running_total").alias("cumulative_revenue"),
        safe_divide("revenue", "grand_total").alias("revenue_share"),
        safe_divide("running_total", "grand_total").alias("cumulative_share"),
    )


def quality_by_state(sellers: DataFrame) -> DataFrame:
    """Aggregate seller quality metrics by state. Means weight every seller equally."""
    is_established = F.col("total_orders") >= MIN_ESTABLISHED_ORDERS
    score = round_for_comparison("avg_review_score")
    return sellers.groupBy("seller_state").agg(
        F.count("*").alias("sellers"),
        F.sum("total_item_revenue").alias("total_item_revenue"),
        F.avg("avg_review_score").alias("mean_seller_score"),
        F.avg("avg_delivery_days").alias("mean_seller_delivery_days"),
        F.count_if(is_established).alias("established_sellers"),
        F.count_if(is_established & (score >= GOOD_SCORE)).alias("strong_sellers"),
        F.count_if(is_established & (score < POOR_SCORE)).alias("weak_sellers"),
    )


def _ranking_order(measure: str) -> list[Column]:
    return [
        F.desc_nulls_last(measure),
        F.asc("seller_id"),
        F.asc_nulls_last("seller_state"),
    ]
