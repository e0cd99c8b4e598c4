"""Publish predictions together with their evaluation metrics."""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.windows import with_running_total
from martwright.storage.scratch import ScratchDir
from martwright.storage.segment import Segment
from martwright.storage.table import Table

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    predictions: DataFrame
    metrics: Mapping[str, float | None]


def publish_with_metrics(
    table: Table,
    predictions: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
) -> Evaluation:
    """Overwrite `table` with the predictions, storing the `compute_metrics` row as its notes."""
    with ScratchDir(table.spark) as scratch:
        segment = Segment.write(predictions, scratch.path(table.name))
        metrics = compute_metrics(segment.read(table.spark)).first().asDict()
        table.replace(segment, notes=metrics)
    log.info("%s: %s", table.name, metrics)
    return Evaluation(table.read(), metrics)


def area_under_roc(scored: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the ROC AUC: the probability that a positive outscores a negative."""
    by_score = scored.filter(F.isnotnull(score_col)).groupBy(score_col)
    counts = by_score.agg(
        F.count_if(label_col).cast("double").alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    ranked = with_running_total(counts, "negatives", [F.asc(score_col)])
    return ranked.withColumn(
        "beaten", F.expr("running_total - negatives / 2")
    ).selectExpr(
        "try_divide(sum(positives * beaten), sum(positives) * sum(negatives)) AS area_under_roc"
    )
