"""Data quality audits. `data_dir` is a built warehouse or a directory of raw Parquet tables.

Change feed audits read `change_feed.parquet` from that directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.models.enriched import ORDER_ENRICHED
from martwright.models.layers import open_layers
from martwright.models.marts import MARTS
from martwright.operators.frames import union_by_name
from martwright.quality import freshness
from martwright.quality.audits import (
    ENRICHMENT_FOREIGN_KEYS,
    build_grain_report,
    build_orphan_report,
    find_spelling_variants,
    find_timeline_violations,
)
from martwright.quality.checks import run_checks
from martwright.quality.declared import (
    FRESHNESS_POLICIES,
    GRAIN_CHECKS,
    MART_KEY_CHECKS,
)
from martwright.quality.profile import profile_columns
from martwright.quality.reconciliation import reconcile_layers, reconcile_payments
from martwright.schema import (
    CORE_TABLES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    RAW_TABLES,
    SELLERS,
)
from martwright.sources.export import read_feed
from martwright.sources.feed import (
    FEED_QUARANTINE,
    validate_messages,
    get_rejected_messages,
)
from martwright.storage.warehouse import Warehouse


def dq_grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys with duplicate or conflicting order lines, payments, reviews or translations."""
    layers = open_layers(spark, data_dir)
    checked_models = {check.relation for check in GRAIN_CHECKS}
    staged = {
        table.model: layers.staged(table)
        for table in CORE_TABLES
        if table.model in checked_models
    }
    return build_grain_report(staged, GRAIN_CHECKS)


def dq_mart_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys (dates, sellers or states) in each mart."""
    layers = open_layers(spark, data_dir).joined_once()
    return run_checks({mart.name: layers.mart(mart) for mart in MARTS}, MART_KEY_CHECKS)


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with an orphaned foreign key for each join in the enriched table."""
    layers = open_layers(spark, data_dir)
    return build_orphan_report(
        {table.name: layers.raw(table) for table in CORE_TABLES},
        ENRICHMENT_FOREIGN_KEYS,
    )


def dq_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lifecycle timestamps are out of sequence."""
    return find_timeline_violations(open_layers(spark, data_dir).staged(ORDERS))


def dq_address_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List variant spellings of customer and seller states and cities, with the usual spelling."""
    layers = open_layers(spark, data_dir)
    return union_by_name(
        find_spelling_variants(
            layers.raw(table), [f"{prefix}_state", f"{prefix}_city"]
        ).select(F.lit(table.name).alias("table_name"), "*")
        for prefix, table in {"customer": CUSTOMERS, "seller": SELLERS}.items()
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue across the staged order lines, the enriched table and each mart."""
    layers = open_layers(spark, data_dir).joined_once()
    line_tables = {ITEMS.model: layers.staged(ITEMS), ORDER_ENRICHED: layers.enriched()}
    return reconcile_layers(
        line_tables | {mart.name: layers.mart(mart) for mart in MARTS}
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments do not match price plus freight."""
    load_staged = open_layers(spark, data_dir).staged
    return reconcile_payments(
        load_staged(ORDERS), load_staged(ITEMS), load_staged(PAYMENTS)
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed messages and return them with their rejection reason."""
    quarantine = Warehouse.in_scratch(spark).audit(FEED_QUARANTINE)
    quarantine.replace(
        get_rejected_messages(validate_messages(read_feed(spark, data_dir)))
    )
    return quarantine.read().select(
        "message_id", "source_table", "reason", "column_name"
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source table's freshness and whether it missed the daily cadence."""
    return freshness.check_source_freshness(read_feed(spark, data_dir))


def table_freshness(
    spark: SparkSession, data_dir: str, moment: datetime | None = None
) -> DataFrame:
    """Check each raw table's freshness policy as of `moment` (default: the last feed event)."""
    layers = open_layers(spark, data_dir)
    raw_tables = {table.name: layers.raw(table) for table in CORE_TABLES}
    return freshness.check_policies(
        raw_tables, read_feed(spark, data_dir), FRESHNESS_POLICIES, moment
    )


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays per table, to tune how long the stream monitors wait for late data."""
    return freshness.compute_arrival_delays(read_feed(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, lengths and approximate distinct counts for every raw column."""
    layers = open_layers(spark, data_dir)
    return profile_columns({table.name: layers.raw(table) for table in RAW_TABLES})
