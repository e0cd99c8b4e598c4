"""Category and product sales reports, and a drill-down by month, state and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.arithmetic import amount_or_zero, safe_divide
from martwright.models.marts import with_calendar_columns
from martwright.models.measures import (
    ITEM_REVENUE,
    MERCHANDISE_VALUE,
    REVIEW_SCORE,
    TOTAL_ITEMS,
    TOTAL_ORDERS,
    to_agg_columns,
)
from martwright.operators.frames import estimate_input_bytes
from martwright.operators.frequent import find_frequent_values

# Drill-down dimensions and the bit each sets in the `rolled_up` grouping ID when rolled up.
DIMENSION_BITS = {"order_month": 4, "customer_state": 2, "category": 1}
# Target input size per sort task.
INPUT_BYTES_PER_SORT = 16 * 2**20


def category_by_month(enriched: DataFrame) -> DataFrame:
    """Return monthly sales, rank and share per category, using English names where available."""
    category_name = F.coalesce(
        "product_category_name_english", "product_category_name", F.lit("unknown")
    )
    sales = (
        with_calendar_columns(enriched)
        .filter("product_id IS NOT NULL AND order_month IS NOT NULL")
        .groupBy("order_month", category_name.alias("category"))
        .agg(*to_agg_columns(TOTAL_ORDERS, TOTAL_ITEMS, ITEM_REVENUE, REVIEW_SCORE))
        .withColumn("item_revenue", amount_or_zero("item_revenue"))
    )
    month_window = Window.partitionBy("order_month")
    return sales.withColumns(
        {
            "revenue_rank": F.rank()
            .over(month_window.orderBy(F.desc("item_revenue")))
            .cast("bigint"),
            "revenue_share": safe_divide(
                "item_revenue", F.sum("item_revenue").over(month_window)
            ),
        }
    )


def drilldown(enriched: DataFrame) -> DataFrame:
    """Aggregate sales for every grouping set of month, state and category.

    `rolled_up` is a bitmask that distinguishes a rolled-up dimension from a null value: 4 for
    month, 2 for state and 1 for category.

    A cube with a distinct count would shuffle every order eight times. Instead, each order is
    flagged once per group, so the counts are additive and only the small pre-aggregate is cubed.
    """
    lines = with_calendar_columns(enriched).withColumnRenamed(
        "product_category_name_english", "category"
    )
    order_aggregates = lines.groupBy("order_id", *DIMENSION_BITS).agg(
        *to_agg_columns(TOTAL_ITEMS, MERCHANDISE_VALUE),
        F.sum("avg_review_score").alias("score_sum"),
        F.count("avg_review_score").alias("scores"),
        F.sum("delivery_days").alias("day_sum"),
        F.count("delivery_days").alias("deliveries"),
    )
    order_count_cols = [
        f"orders_{grouping_id}" for grouping_id in range(2 ** len(DIMENSION_BITS))
    ]
    flagged = _with_distinct_order_flags(order_aggregates).drop("order_id")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in flagged.columns
        if name not in DIMENSION_BITS
    ]
    totals = flagged.groupBy(*DIMENSION_BITS).agg(*sum_exprs)
    cube = totals.cube(*DIMENSION_BITS).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sum_exprs
    )
    return cube.select(
        "rolled_up",
        *DIMENSION_BITS,
        F.get(F.array(*order_count_cols), "rolled_up").alias("total_orders"),
        TOTAL_ITEMS.name,
        MERCHANDISE_VALUE.name,
        safe_divide("score_sum", "scores").alias("avg_review_score"),
        safe_divide("day_sum", "deliveries").alias("avg_delivery_days"),
    )


def best_selling_products(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all products that account for at least `min_share` of units sold.

    The result may include false positives, but none below half of `min_share`.
    """
    units = items.filter("product_id IS NOT NULL")
    return find_frequent_values(units, "product_id", min_share).toDF(
        "product_id", "approx_units", "total_units"
    )


def _with_distinct_order_flags(df: DataFrame) -> DataFrame:
    """Add `orders_<rolled_up>` flags: 1 on an order's first row in each group, otherwise 0.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts are
    enough. Each sort adds only its flag columns to the next one's input. The partition count scales
    with the input to keep task size bounded.
    """
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(
        max(min_partitions, estimate_input_bytes(df) // INPUT_BYTES_PER_SORT),
        "order_id",
    )
    dimensions = list(DIMENSION_BITS)
    for offset in range(len(dimensions)):
        sort_keys, flags = dimensions[offset:] + dimensions[:offset], {}
        order_window = Window.partitionBy("order_id").orderBy(*sort_keys)
        for prefix_len in range(len(dimensions) + 1):
            is_first = F.row_number().over(order_window) == 1
            for name in sort_keys[:prefix_len]:
                is_first |= ~F.col(name).eqNullSafe(F.lag(name).over(order_window))
            grouping_id = sum(DIMENSION_BITS[name] for name in sort_keys[prefix_len:])
            flags[f"orders_{grouping_id}"] = (
                is_first & F.col("order_id").isNotNull()
            ).cast("int")
        df = df.withColumns(flags)
    return df
