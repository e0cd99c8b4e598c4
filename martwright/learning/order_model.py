"""Order-level linear models with target-encoded seller history features.

Seller cardinality is too high for one coefficient each. Instead, each order gets two features: the
mean and maximum of its sellers' target encodings. An encoding measures how far the labels of the
seller's other training orders exceed the mean label, shrunk toward 0 for sellers with few orders.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import create_literal_df
from martwright.operators.skew import JoinSide
from martwright.storage.scratch import ScratchDir
from martwright.storage.segment import Segment
from martwright.storage.table import Table

# Smooth each seller's target encoding with this many pseudo-orders at the mean label.
PRIOR_ORDERS = 10

_SELLER_HISTORY_FEATURES = {
    "mean_seller_record": "mean_seller_record",
    "worst_seller_record": "worst_seller_record",
}


@dataclass(frozen=True)
class OrderModel:
    """A linear model stored in `table`, with seller history as rows and coefficients as notes.

    `features` are SQL expressions over one row per order; nulls are treated as 0. `order_sellers`
    must contain distinct (`order_id`, `seller_id`) pairs.
    """

    table: Table
    features: Mapping[str, str]

    def fit(
        self, training: DataFrame, order_sellers: DataFrame, estimator: Predictor
    ) -> None:
        """Fit the model to the `label` column of `training` and publish it."""
        spark = self.table.spark
        mean_label = training.agg(F.avg("label")).first()[0]
        if mean_label is None:
            self.table.replace(
                create_literal_df(
                    spark, [], "seller_id string, excess double, n bigint"
                )
            )
            return
        residuals = training.select(
            "order_id", (F.col("label") - mean_label).alias("own_excess")
        )
        seller_residuals = (
            JoinSide.probed(order_sellers, "order_id")
            .left_join(residuals, "order_id")
            .rows
        )
        with ScratchDir(spark) as scratch:
            seller_residuals = scratch.materialize(
                seller_residuals.filter("own_excess IS NOT NULL")
            )
            seller_history = seller_residuals.groupBy("seller_id").agg(
                F.sum("own_excess").alias("excess"), F.count("*").alias("n")
            )
            history_segment = Segment.write(seller_history, scratch.path("records"))
            # Exclude each order's own label from its features to avoid target leakage.
            leave_one_out = _join_seller_history(
                seller_residuals, history_segment.read(spark)
            ).selectExpr("order_id", "excess - own_excess AS excess", "n - 1 AS n")
            inputs_expr = f"array({', '.join(self._inputs.values())}) AS inputs"
            examples = _with_seller_history_features(
                training, leave_one_out
            ).selectExpr("label", inputs_expr)
            examples = scratch.materialize(examples)
            model = estimator.fit(
                examples.withColumn("features", array_to_vector("inputs"))
            )
            weights = dict(
                zip(self._inputs, model.coefficients.toArray().tolist(), strict=True)
            )
            self.table.replace(
                history_segment,
                notes={"intercept": model.intercept, "weights": weights},
            )

    def score(self, orders: DataFrame, order_sellers: DataFrame) -> DataFrame:
        """Add the stored model's linear predictor as `margin`; null if it had no training data."""
        version = self.table.version()
        seller_history = _join_seller_history(
            order_sellers, self.table.read(version.number)
        )
        margin = F.lit(version.notes.get("intercept")).cast("double")
        for name, weight in version.notes.get("weights", {}).items():
            margin += F.expr(f"{weight!r}D * {self._inputs[name]}")
        return _with_seller_history_features(orders, seller_history).withColumn(
            "margin", margin
        )

    @property
    def _inputs(self) -> dict[str, str]:
        features = {**self.features, **_SELLER_HISTORY_FEATURES}
        return {
            name: f"coalesce(double({expr}), 0D)" for name, expr in features.items()
        }


def filter_unique_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return `order_id` and `columns` for orders whose ID is non-null and occurs exactly once."""
    return (
        orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("copies"),
            *(F.max(column).alias(column) for column in columns),
        )
        .filter("copies = 1")
        .drop("copies")
    )


def get_order_sellers(items: DataFrame) -> DataFrame:
    return items.select("order_id", "seller_id").dropna().distinct()


def _join_seller_history(
    order_sellers: DataFrame, seller_history: DataFrame
) -> DataFrame:
    return (
        JoinSide.probed(order_sellers, "seller_id")
        .left_join(seller_history, "seller_id")
        .rows
    )


def _with_seller_history_features(
    orders: DataFrame, seller_history: DataFrame
) -> DataFrame:
    encoding = F.col("excess") / (F.col("n") + PRIOR_ORDERS)
    order_features = seller_history.groupBy("order_id").agg(
        F.avg(encoding).alias("mean_seller_record"),
        F.max(encoding).alias("worst_seller_record"),
    )
    return orders.join(order_features, "order_id", "left")
