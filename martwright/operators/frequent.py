"""Find the frequent values (heavy hitters) of a column in one pass with bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-task sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 64
# A frequent-items sketch with n counters has a maximum error of SKETCH_ERROR * rows / n.
SKETCH_ERROR = 3.5


def find_frequent_values(
    df: DataFrame, column: str, support: float, per: Sequence[str] = ()
) -> DataFrame:
    """Find the values, including null, that make up at least a `support` fraction of the rows.

    Returns `value`, its `approx_rows` and the exact `total_rows`. The estimation error is at most
    `support` / 4 times the total, so no value below `support` / 2 is reported and the result has
    at most 2 / `support` rows. With grouping columns in `per`, these guarantees apply per group.
    """
    if not 0 < support <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {support}")
    tolerance = support / 4
    num_counters = math.ceil(SKETCH_ERROR / tolerance)
    sketches = df.groupBy(*per, F.spark_partition_id() % MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate({column}, {num_counters})").alias("sketch"),
        F.count("*").alias("sketched_rows"),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = sketches.groupBy(*per, F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("sketched_rows").alias("total_rows"),
    )
    return merged.selectExpr(
        *per,
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / support)})) AS (value, approx_rows)",
        "total_rows",
    ).filter(F.col("approx_rows") >= (support - tolerance) * F.col("total_rows"))
