"""Bounded stratified sampling of labelled texts for training classifiers."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.support.tables import uniform_draw
from martwright.operators.frames import create_literal_df

# A column with more distinct values than this is rejected as a class label.
MAX_LABELS = 256


class LabelledSample(NamedTuple):
    """Rows of `text` and `label` (an index into `labels`), about `sizes[label]` per label."""

    rows: DataFrame
    labels: list[str]
    sizes: list[int]


def sample_per_label(examples: DataFrame, label_col: str, size: int) -> LabelledSample:
    """Sample about `size` distinct texts per value of `label_col`, or all if there are fewer.

    Rows with a null label or a null or empty text are dropped. Sampling is by text hash, so the
    result does not depend on partitioning or duplicates.
    """
    valid_df = examples.select(
        F.col("text").cast("string"), F.col(label_col).cast("string").alias("name")
    ).filter("name IS NOT NULL AND text != ''")
    counts_df = (
        valid_df.groupBy("name").agg(F.approx_count_distinct("text")).orderBy("name")
    )
    label_counts = counts_df.take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    fractions = create_literal_df(
        examples.sparkSession,
        [(name, i, size / count) for i, (name, count) in enumerate(label_counts)],
        "name string, label int, share double",
    )
    sampled = valid_df.join(F.broadcast(fractions), "name").filter(
        uniform_draw("text") < F.col("share")
    )
    return LabelledSample(
        sampled.select("text", "label").distinct(),
        [name for name, _ in label_counts],
        [min(size, count) for _, count in label_counts],
    )
