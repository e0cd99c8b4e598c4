"""Segment sellers by sales volume, review score and delivery time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.learning.centres import fit_k_means, nearest_centroid
from martwright.operators.frames import create_literal_df
from martwright.storage.scratch import ScratchDir
from martwright.storage.table import Table

SEGMENT_MODEL = "seller_segment_model"

# Round the means to nine decimals so that floating-point summation order cannot change a segment.
FEATURES = {
    "orders": "log1p(total_orders)",
    "revenue": "log1p(total_item_revenue)",
    "review_score": "round(avg_review_score, 9)",
    "delivery_days": "round(avg_delivery_days, 9)",
}
ELIGIBILITY_FILTER = (
    "total_item_revenue >= 0 AND avg_review_score + avg_delivery_days IS NOT NULL"
)


def fit_segments(
    sellers: DataFrame, model_table: Table, segments: int = 5, n_init: int = 3
) -> None:
    """Cluster the seller mart and publish each feature's scaling and centroid coordinates.

    K-means runs from `n_init` initializations in parallel, and the lowest-cost result is kept.
    """
    eligible = sellers.filter(ELIGIBILITY_FILTER)
    stat_exprs = [
        f"array(avg({expr}), stddev_pop({expr}))" for expr in FEATURES.values()
    ]
    count, *scaling = eligible.selectExpr("count(*)", *stat_exprs).first()
    rows = []
    if count:
        scaling = [(round(mean, 9), round(stddev, 9)) for mean, stddev in scaling]
        with ScratchDir(sellers.sparkSession) as scratch:
            points = scratch.materialize(
                eligible.select(*_standardize_features(scaling)).toDF(*FEATURES)
            )
            centroids = sorted(fit_k_means(points, segments, n_init))
        rows = [
            (name, *scaling[axis], [centroid[axis] for centroid in centroids])
            for axis, name in enumerate(FEATURES)
        ]
    schema = "feature string, mean double, spread double, centres array<double>"
    model_table.replace(create_literal_df(sellers.sparkSession, rows, schema))


def assign_segments(sellers: DataFrame, model_table: Table) -> DataFrame:
    """Assign sellers, including new ones, to the nearest stored segment; null if ineligible.

    Segments are numbered from 1 by ascending order volume. A missing feature makes a seller
    ineligible.
    """
    params_by_feature = {row.feature: row for row in model_table.read().collect()}
    segment = F.lit(None).cast("int")
    if params_by_feature:
        features = [params_by_feature[name] for name in FEATURES]
        point = _standardize_features(
            [(feature.mean, feature.spread) for feature in features]
        )
        centroids = list(zip(*(feature.centres for feature in features), strict=True))
        segment = F.when(
            F.expr(ELIGIBILITY_FILTER), nearest_centroid(point, centroids)["number"]
        )
    return sellers.select(
        "seller_id", "seller_state", "total_orders", segment.alias("segment")
    )


def _standardize_features(scaling: Sequence[tuple[float, float]]) -> list[Column]:
    return [
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(FEATURES.values(), scaling, strict=True)
    ]
