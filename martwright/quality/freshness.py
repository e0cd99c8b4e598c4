"""Source freshness checks and arrival latency metrics for the change feed."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.conversions import LogicalType, cast_or_null
from martwright.functions.dates import (
    elapsed_hours,
    elapsed_micros,
    elapsed_seconds,
    to_micros,
)
from martwright.operators.frames import create_literal_df, union_by_name
from martwright.operators.windows import compute_exact_quantiles
from martwright.schema import FEED_TABLES, RawTable
from martwright.sources.feed import filter_messages_by_table


class FreshnessPolicy(NamedTuple):
    """Age thresholds for a table's latest update: a change message or a row's `time_column`."""

    table_name: str
    warn_after: timedelta
    error_after: timedelta
    time_column: str | None = None


def check_policies(
    raw_tables: Mapping[str, DataFrame],
    feed_df: DataFrame,
    policies: Sequence[FreshnessPolicy],
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the age of the latest update and a `status` (pass, warn or error) for each policy.

    Freshness is evaluated at `as_of` (UTC if naive), which defaults to the feed's latest event
    time. Later and unparseable timestamps are ignored, and a table with no updates is an error.
    """
    check_time = (
        F.lit(as_of.replace(tzinfo=as_of.tzinfo or UTC))
        if as_of
        else _get_latest_event_time(feed_df)
    )
    thresholds_df = create_literal_df(
        feed_df.sparkSession,
        [
            (name, warn.total_seconds(), error.total_seconds())
            for name, warn, error, _ in policies
        ],
        "table_name string, warn_after_seconds double, error_after_seconds double",
    )
    update_dfs = [
        feed_df.selectExpr("source_table AS table_name", "arrived_at AS time")
    ]
    for name, _, _, column in policies:
        if column:
            timestamp = cast_or_null(column, LogicalType.TIMESTAMP).alias("time")
            update_dfs.append(
                raw_tables[name].select(F.lit(name).alias("table_name"), timestamp)
            )
    updates_as_of_df = union_by_name(update_dfs).filter(F.col("time") <= check_time)
    latest_df = updates_as_of_df.groupBy("table_name").agg(
        F.max("time").alias("latest_at")
    )
    age = F.col("age_seconds")
    status = (
        F.when(age <= F.col("warn_after_seconds"), "pass")
        .when(age <= F.col("error_after_seconds"), "warn")
        .otherwise("error")
    )
    return (
        thresholds_df.join(latest_df, "table_name", "left")
        .withColumn("checked_at", check_time)
        .withColumn("age_seconds", elapsed_seconds("latest_at", "checked_at"))
        .withColumn("status", status)
    )


def check_source_freshness(
    feed_df: DataFrame,
    tables: Sequence[RawTable] = FEED_TABLES,
    cadence: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return each table's message counts and whether its last message arrived within `cadence`.

    Freshness is evaluated at the feed's latest event time, so it is reproducible on stored data.
    A message is late if it took longer than `cadence` to arrive.
    """
    check_time = _get_latest_event_time(feed_df)
    arrived_df = filter_messages_by_table(feed_df, tables).filter(
        F.col("arrived_at") <= check_time
    )
    # Add a placeholder row per table so that tables with no messages appear in the result.
    placeholder_df = create_literal_df(
        feed_df.sparkSession, [[t.name] for t in tables], "source_table string"
    )
    is_late = elapsed_micros("event_time", "arrived_at") > to_micros(cadence)
    is_fresh = F.col("age_seconds") <= cadence.total_seconds()
    return (
        union_by_name([arrived_df, placeholder_df])
        .groupBy("source_table")
        .agg(
            F.count("arrived_at").alias("messages"),
            F.count_if(is_late).alias("late_messages"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .withColumn("check_time", check_time)
        .withColumn("age_seconds", elapsed_seconds("last_arrived_at", "check_time"))
        .withColumn("status", F.when(is_fresh, "fresh").otherwise("stale"))
        .drop("check_time")
    )


def compute_arrival_delays(
    feed_df: DataFrame, tables: Sequence[RawTable] = FEED_TABLES
) -> DataFrame:
    """Return each table's mean, median, p99 and maximum event-to-arrival latency in hours."""
    hours = elapsed_hours("event_time", "arrived_at")
    delays_df = filter_messages_by_table(feed_df, tables).select(
        "source_table", hours.alias("hours")
    )
    quantiles = {"median_hours": 0.5, "p99_hours": 0.99, "max_hours": 1.0}
    summary_df = compute_exact_quantiles(
        delays_df, ["source_table"], "hours", quantiles
    )
    return summary_df.withColumnsRenamed({"count": "messages", "mean": "avg_hours"})


def _get_latest_event_time(feed_df: DataFrame) -> Column:
    latest_micros = feed_df.agg(F.unix_micros(F.max("event_time"))).first()[0]
    return F.timestamp_micros(F.lit(latest_micros).cast("bigint"))
