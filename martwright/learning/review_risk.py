"""Score orders by their risk of a low review so that support can intervene early."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_each
from martwright.learning.evaluation import (
    Evaluation,
    area_under_roc,
    publish_with_metrics,
)
from martwright.learning.order_model import (
    OrderModel,
    get_order_sellers,
    filter_unique_orders,
)
from martwright.models.enriched import (
    days_late,
    delivery_days,
    aggregate_reviews_by_order,
)
from martwright.models.marts import with_calendar_columns
from martwright.models.measures import LOW_SCORE
from martwright.storage.scratch import ScratchDir
from martwright.storage.warehouse import Warehouse

RISK_MODEL = "low_review_model"
RISK_SCORES = "low_review_risk"

FEATURES = {
    "undelivered": "delivery_days IS NULL",
    "delivery_days": "log1p(greatest(delivery_days, 0))",
    "late": "days_late > 0",
    "days_late": "log1p(greatest(days_late, 0))",
}


def build_order_features(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build delivery features and the `low_review` label for each order with a unique ID."""
    delivery_features = with_calendar_columns(orders).withColumns(
        {"delivery_days": delivery_days(), "days_late": days_late()}
    )
    labels = aggregate_reviews_by_order(reviews).select(
        "order_id", (F.col("avg_review_score") <= LOW_SCORE).alias("low_review")
    )
    unique_orders = filter_unique_orders(
        delivery_features, "order_date", "delivery_days", "days_late"
    )
    return unique_orders.join(labels, "order_id", "left")


def predict_low_review(
    warehouse: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    cutoff: date,
) -> Evaluation:
    """Train on reviewed orders purchased before `cutoff`, and score all orders on or after it.

    Reviews of the scored orders are held out from training and used only to compute ROC AUC.
    """
    model = OrderModel(warehouse.intermediate(RISK_MODEL), FEATURES)
    with ScratchDir(warehouse.spark) as scratch:
        inputs = [build_order_features(orders, reviews), get_order_sellers(items)]
        features, order_sellers = run_each(warehouse.spark, scratch.materialize, inputs)
        training = features.filter(
            (F.col("order_date") < cutoff) & F.col("low_review").isNotNull()
        )
        labelled = training.withColumn("label", F.col("low_review").cast("double"))
        model.fit(labelled, order_sellers, LogisticRegression(regParam=1e-3, tol=1e-4))

        scored = model.score(
            features.filter(F.col("order_date") >= cutoff), order_sellers
        )
        return publish_with_metrics(
            warehouse.mart(RISK_SCORES),
            scored.selectExpr(
                "order_id", "low_review", "1 / (1 + exp(-margin)) AS risk"
            ),
            lambda df: area_under_roc(df, "low_review", "risk"),
        )
