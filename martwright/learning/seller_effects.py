"""Estimate each seller's effect on delivery time, controlling for customer state.

Delivery days are modelled as the global mean plus a customer state effect plus a seller effect.
The two effects are fitted alternately, each shrunk toward 0 where it has few observations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.storage.scratch import ScratchDir, materialize


def seller_effects(
    enriched: DataFrame, iterations: int = 10, shrinkage: float = 10.0
) -> DataFrame:
    """Return each seller's observation count and raw and state-adjusted mean delivery days.

    An observation is an (order, seller) pair. These are pre-aggregated by seller and state, so the
    iterations never scan order-level data and even the largest seller has at most one row per state.
    """
    if iterations < 1:
        raise ValueError(f"there must be at least one iteration, not {iterations}")
    seller_window = Window.partitionBy("seller_id")
    with ScratchDir(enriched.sparkSession) as scratch:
        totals = scratch.materialize(_aggregate_by_seller_state(enriched))
        global_mean = F.lit(totals.selectExpr("sum(days) / sum(n)").first()[0]).cast(
            "double"
        )
        # Cache partitioned by seller so that each iteration only shuffles the per-state sums.
        by_seller = (
            totals.withColumn("excess", F.col("days") - global_mean * F.col("n"))
            .withColumn("weight", F.sum("n").over(seller_window) + shrinkage)
            .persist()
        )
        try:
            fitted = by_seller.withColumn("seller_effect", F.lit(0.0))
            for _ in range(iterations):
                state_effect = F.expr(
                    f"sum(excess - n * seller_effect) / (sum(n) + {shrinkage})"
                )
                state_effects = fitted.groupBy("customer_state").agg(
                    state_effect.alias("state_effect")
                )
                residual_sum = F.sum(F.expr("excess - n * state_effect")).over(
                    seller_window
                )
                joined = by_seller.join(
                    scratch.materialize(state_effects), "customer_state", "left"
                )
                fitted = joined.withColumn(
                    "seller_effect", residual_sum / F.col("weight")
                )
            return materialize(
                fitted.groupBy("seller_id").agg(
                    F.sum("n").alias("observations"),
                    F.expr("sum(days) / sum(n)").alias("raw_delivery_days"),
                    (global_mean + F.max("seller_effect")).alias(
                        "adjusted_delivery_days"
                    ),
                )
            )
        finally:
            by_seller.unpersist()


def _aggregate_by_seller_state(enriched: DataFrame) -> DataFrame:
    observations = enriched.select(
        "order_id", "seller_id", "customer_state", "delivery_days"
    )
    return (
        observations.dropna()
        .distinct()
        .groupBy("seller_id", "customer_state")
        .agg(F.count("*").alias("n"), F.sum("delivery_days").alias("days"))
    )
