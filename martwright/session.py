"""Spark session setup for the CLI and for sorting large tables.

Results do not depend on these settings: timestamps are handled as UTC and casts are strict in any
session, so the library also works with an externally configured session.
"""

import math
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# In a sort, rows take about eight times their size in Parquet, so a whole file split would spill.
SORTS_PER_SPLIT = 4

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorts by using a shuffled hash join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Without this, a shuffle of over 2,000 partitions reports average block sizes, hiding skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # One batch of changes uses more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default encoding, this one has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by `settings`."""
    builder = SparkSession.builder.appName("martwright")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def get_small_split_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session for sorting or joining `input_bytes` of Parquet with bounded task sizes.

    The session copies the configuration of `spark` without modifying it, but uses smaller file
    splits and at least one shuffle partition per split. Returns `spark` if one split is enough.
    """
    task_bytes = math.ceil(spark._jconf.filesMaxPartitionBytes() / SORTS_PER_SPLIT)
    if input_bytes <= task_bytes:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Configs that cannot be set are application-level, so both sessions already share them.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set(
        "spark.sql.shuffle.partitions",
        max(num_partitions, math.ceil(input_bytes / task_bytes)),
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
    return session
