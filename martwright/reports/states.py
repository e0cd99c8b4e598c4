"""Sales, delivery and satisfaction by customer state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import (
    correlation,
    safe_divide,
    round_for_comparison,
    slope,
)
from martwright.functions.geography import normalize_state_code
from martwright.models.marts import STATE_SALES
from martwright.models.measures import (
    DELIVERY_DAYS,
    MERCHANDISE_VALUE,
    REVIEW_SCORE,
    TOTAL_ORDERS,
    Aggregate,
    Measure,
    to_agg_columns,
)
from martwright.operators.windows import unpartitioned_window

GMV = MERCHANDISE_VALUE.name

# Prior weight, in buyers, for smoothing a state's spending toward the national mean, so that a
# few large orders cannot inflate a small state's average.
PRIOR_BUYERS = 30
# Above this multiple of the national delivery time, delivery is too slow to satisfy new buyers.
SLOW_DELIVERY_INDEX = 1.5


def order_ranking(state_sales: DataFrame) -> DataFrame:
    """Rank states by order count for the dashboard's bar chart."""
    return state_sales.select(
        "customer_state",
        _rank_position(F.desc("total_orders")),
        "total_orders",
        safe_divide("total_orders", _national_total("total_orders")).alias(
            "order_share"
        ),
        GMV,
        "avg_delivery_days",
    )


def rank_by_delivery_time(enriched: DataFrame) -> DataFrame:
    """Rank states by delivery time, slowest first, relative to the mean over all order lines."""
    state_sales = STATE_SALES.build(
        enriched,
        Measure("days", Aggregate.SUM, "delivery_days"),
        Measure("deliveries", Aggregate.COUNT, "delivery_days"),
    )
    national_avg_days = safe_divide(
        _national_total("days"), _national_total("deliveries")
    )
    return state_sales.filter("avg_delivery_days IS NOT NULL").select(
        "customer_state",
        _rank_position(round_for_comparison("avg_delivery_days").desc()),
        "total_orders",
        "avg_delivery_days",
        national_avg_days.alias("national_delivery_days"),
        safe_divide("avg_delivery_days", national_avg_days).alias("delivery_index"),
        "avg_review_score",
    )


def satisfaction_correlation(state_sales: DataFrame) -> DataFrame:
    """Correlate review score with GMV and delivery time, weighting every state equally."""
    measures = (GMV, "avg_delivery_days")
    pair_exprs, statistics = [], []
    for index, measure in enumerate(measures):
        x, y = f"x{index}", f"y{index}"
        both_not_null = f"{measure} IS NOT NULL AND avg_review_score IS NOT NULL"
        pair_exprs.append(f"if({both_not_null}, double({measure}), NULL) AS {x}")
        pair_exprs.append(f"if({both_not_null}, avg_review_score, NULL) AS {y}")
        statistics.append(
            F.struct(
                F.lit(measure).alias("measure"),
                F.count(x).alias("states"),
                correlation(x, y).alias("correlation"),
                slope(x, y).alias("slope"),
            )
        )
    results = state_sales.selectExpr(*pair_exprs).agg(
        F.array(*statistics).alias("results")
    )
    return results.select(F.inline("results"))


def underserved(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank states by the GMV they would gain at the national buyer density.

    There is no population data, so the number of zip areas with a customer is a proxy for state
    size. `penetration_index` is buyers per area and `spending_index` is smoothed GMV per buyer, both
    relative to the national figure. States with at least average untapped GMV rank first and are
    flagged `underserved`. `action` indicates whether delivery there is ready for more orders.
    Areas with no customers are missing from the data, so low-coverage states are underestimated.

    Unlike the marts, this normalizes case and whitespace in state codes, so spelling variants are
    not treated as separate markets.
    """
    state = normalize_state_code("customer_state").alias("customer_state")
    sales = enriched.groupBy(state).agg(
        *to_agg_columns(TOTAL_ORDERS, MERCHANDISE_VALUE, REVIEW_SCORE, DELIVERY_DAYS),
        F.sum("delivery_days").alias("days"),
        F.count("delivery_days").alias("deliveries"),
    )
    coverage = customers.groupBy(state).agg(
        F.countDistinct(F.coalesce("customer_unique_id", "customer_id")).alias(
            "buyers"
        ),
        F.countDistinct("customer_zip_code_prefix").alias("zip_areas"),
    )
    national_density = safe_divide(
        _national_total("buyers"), _national_total("zip_areas")
    )
    national_spending = safe_divide(_national_total(GMV), _national_total("buyers"))
    smoothed_spending = safe_divide(
        F.coalesce(F.col(GMV).cast("double"), F.lit(0.0))
        + PRIOR_BUYERS * national_spending,
        F.col("buyers") + PRIOR_BUYERS,
    )
    buyer_shortfall = F.greatest(
        national_density * F.col("zip_areas") - F.col("buyers"), F.lit(0.0)
    )
    markets = sales.join(coverage, "customer_state").withColumns(
        {
            "penetration_index": safe_divide(
                safe_divide("buyers", "zip_areas"), national_density
            ),
            "spending_index": safe_divide(smoothed_spending, national_spending),
            "delivery_index": safe_divide(
                "avg_delivery_days",
                safe_divide(_national_total("days"), _national_total("deliveries")),
            ),
            "untapped_gmv": buyer_shortfall * smoothed_spending,
        }
    )
    untapped = F.round("untapped_gmv", 2)
    is_underserved = (untapped > 0) & (
        untapped >= F.round(F.avg(untapped).over(unpartitioned_window()), 2)
    )
    action = (
        F.when(~F.col("underserved"), "hold")
        .when(F.col("delivery_index") > SLOW_DELIVERY_INDEX, "fix_delivery_first")
        .otherwise("market")
    )
    ranked = markets.drop("days", "deliveries").select(
        _rank_position(untapped.desc()),
        "*",
        is_underserved.eqNullSafe(True).alias("underserved"),
    )
    return ranked.withColumn("action", action)


def _national_total(column: str) -> Column:
    return F.sum(column).over(unpartitioned_window())


def _rank_position(order: Column) -> Column:
    rank_window = unpartitioned_window().orderBy(order, "customer_state")
    return F.row_number().over(rank_window).cast("bigint").alias("position")
