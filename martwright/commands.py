"""Job entry points for schedulers and operators, taking plain paths and values as arguments.

`warehouse` is always the root directory of the warehouse.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from enum import StrEnum
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.models.enriched import ORDER_ENRICHED
from martwright.models.layouts import filter_by_date_range
from martwright.models.marts import DAILY_SALES, MARTS
from martwright.operators.frames import create_literal_df
from martwright.plans import backfill as backfilling
from martwright.plans import history, incremental
from martwright.plans.build import build_models
from martwright.plans.ingest import (
    LOAD_AUDIT_SCHEMA,
    LoadMode,
    LoadOptions,
    WriteMode,
    load_drops,
    load_folder,
)
from martwright.plans.load_audit import audit_columns, audit_tables
from martwright.plans.merge import merge_feed
from martwright.plans.refresh import DailyRun, default_staging_path
from martwright.quality import failures
from martwright.quality.checks import Check, Rule
from martwright.quality.declared import get_raw_checks
from martwright.quality.landed import find_cast_failures, infer_schemas
from martwright.reports import trends
from martwright.schema import ORDERS, RAW_TABLES, TABLES_BY_NAME
from martwright.sources.discovery import discover_drops, inventory, selected_files
from martwright.sources.export import register_raw_tables
from martwright.sources.feed import read_messages
from martwright.storage.segment import Layout
from martwright.storage.warehouse import Warehouse
from martwright.streaming import ingestion, monitors
from martwright.streaming.landing import LandingWatcher
from martwright.streaming.runner import read_feed_stream

log = logging.getLogger(__name__)


class StreamJob(StrEnum):
    APPEND = "append"
    MERGE = "merge"
    MARTS = "marts"
    HOURLY_VOLUME = "hourly-volume"
    PAYMENT_MATCHES = "payment-matches"
    OVERDUE_ORDERS = "overdue-orders"


_STREAM_JOBS = {
    StreamJob.APPEND: ingestion.append_feed,
    StreamJob.MERGE: ingestion.merge_feed,
    StreamJob.MARTS: ingestion.maintain_marts,
    StreamJob.HOURLY_VOLUME: monitors.count_hourly_orders,
    StreamJob.PAYMENT_MATCHES: monitors.match_payments,
    StreamJob.OVERDUE_ORDERS: monitors.list_overdue_orders,
}


def refresh(
    spark: SparkSession,
    source: str,
    warehouse: str,
    write_mode: WriteMode = WriteMode.REPLACE,
    load_mode: LoadMode = LoadMode.STAGED,
    staging: str | None = None,
    table_modes: Mapping[str, WriteMode] | None = None,
    file_names: Mapping[str, str] | None = None,
    run_id: str | None = None,
    until: str | None = None,
    only: str | None = None,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    further_sources: Sequence[str] | None = None,
) -> DataFrame:
    """Run the daily pipeline: load a directory of CSV files, then build and test all models.

    Pass the ID of a stopped run to resume it. `until` stops after a step, and `only` reruns one
    step: load, staging, order_enriched or a mart. Specify layout columns as <table>.<column>.
    `table_modes` and `file_names` override the write mode and source file per raw table.
    `further_sources` are joined to the enriched table, as in the build command.
    """
    if only and (until or not run_id):
        raise ValueError(
            "to do only one step, give the id of its run and no step to stop after"
        )
    options = LoadOptions(
        write_mode,
        load_mode,
        staging or default_staging_path(warehouse),
        table_modes=table_modes or {},
        file_names=file_names or {},
    )
    store = Warehouse(spark, warehouse)
    layouts = _build_layouts(partition_by, cluster_by)
    run = DailyRun(
        store, source, options, run_id or uuid4().hex, layouts, further_sources
    )
    log.info("run id: %s", run.run_id)
    return (run.rerun(only) if only else run.run(until)).frame(spark)


def load(
    spark: SparkSession,
    source: str,
    warehouse: str,
    write_mode: WriteMode = WriteMode.REPLACE,
    load_mode: LoadMode = LoadMode.STAGED,
    staging: str | None = None,
    tables: Sequence[str] = (),
    table_modes: Mapping[str, WriteMode] | None = None,
    file_names: Mapping[str, str] | None = None,
    drops: bool = False,
) -> DataFrame:
    """Load a directory of CSV files into the raw tables and report row counts per table.

    A staged load requires a `staging` directory. With `drops`, the source has one subdirectory per
    drop, and drops that have not been loaded yet are processed in name order.
    `table_modes` and `file_names` override the write mode and source file per raw table.
    """
    options = LoadOptions(
        write_mode,
        load_mode,
        staging,
        tables or None,
        table_modes or {},
        file_names or {},
    )
    load_results = (load_drops if drops else load_folder)(
        Warehouse(spark, warehouse), source, options
    )
    return create_literal_df(spark, load_results, LOAD_AUDIT_SCHEMA)


def adopt(spark: SparkSession, source: str, warehouse: str) -> None:
    """Register a directory of raw Parquet tables as the raw layer without copying the data."""
    register_raw_tables(Warehouse(spark, warehouse), source, RAW_TABLES)


def build(
    spark: SparkSession,
    warehouse: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    further_sources: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild and test all models from the raw tables without loading new data.

    Specify layout columns as <table>.<column>, for example order_enriched.order_month.
    `further_sources`, such as zip_locations, are joined to the enriched table from this run onward.
    """
    layouts = _build_layouts(partition_by, cluster_by)
    report = build_models(Warehouse(spark, warehouse), layouts, further_sources)
    report.raise_on_failure()
    return report.frame(spark)


def update(
    spark: SparkSession, warehouse: str, feed: str | None = None, batches: int = 1
) -> None:
    """Incrementally rebuild the orders and mart rows affected by appended or merged raw rows.

    The stored change messages in `feed` are merged first, in `batches` of similar size.
    """
    if feed:
        incremental.replay_feed(
            Warehouse(spark, warehouse), read_messages(spark, feed), batches
        )
    else:
        incremental.update(Warehouse(spark, warehouse))


def merge(spark: SparkSession, feed: str, warehouse: str) -> DataFrame:
    """Merge stored change messages into the raw tables only, and audit each merge."""
    return merge_feed(Warehouse(spark, warehouse), read_messages(spark, feed))


def backfill(
    spark: SparkSession, warehouse: str, first_date: date, last_date: date
) -> DataFrame:
    """Rebuild a date range in the daily mart from the current raw tables."""
    store = Warehouse(spark, warehouse)
    backfilling.backfill(store, first_date, last_date)
    return filter_by_date_range(
        store.mart(DAILY_SALES.name).read(), first_date, last_date
    )


def restatements(spark: SparkSession, warehouse: str, since_version: int) -> DataFrame:
    """List the dates in the daily mart whose metrics have changed since the given version."""
    mart = Warehouse(spark, warehouse).mart(DAILY_SALES.name)
    return trends.find_restatements(mart.read(since_version), mart.read())


def order_history(
    spark: SparkSession,
    feed: str,
    warehouse: str,
    export_version: int = 1,
    exported_at: datetime | None = None,
) -> DataFrame:
    """Write the order history table and summarize status transitions.

    The initial snapshot is the version of raw_orders that holds the export preceding the feed. Its
    timestamp is `exported_at`, which defaults to the latest purchase time in the export.
    """
    store = Warehouse(spark, warehouse)
    snapshot_df = store.raw(ORDERS.name).read(export_version)
    messages_df = read_messages(spark, feed)
    history_table = history.publish_order_history(
        store, snapshot_df, messages_df, exported_at
    )
    return history.summarize_status_transitions(history_table.read())


def orders_as_of(spark: SparkSession, warehouse: str, moment: datetime) -> DataFrame:
    """Query the order history for the state of all orders at a point in time since the export."""
    history_table = Warehouse(spark, warehouse).intermediate(history.ORDER_HISTORY)
    return history.get_orders_as_of(history_table, moment)


def stream(
    spark: SparkSession,
    job: StreamJob,
    inbox: str,
    warehouse: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job on Parquet files of change messages as they arrive in a directory.

    With an `interval` such as "5 minutes" it runs until stopped, otherwise until it has caught up.
    """
    messages_df = read_feed_stream(spark, inbox, files_per_batch)
    _STREAM_JOBS[job](
        Warehouse(spark, warehouse), messages_df, interval
    ).awaitTermination()


def watch(
    spark: SparkSession,
    landing: str,
    table: str,
    warehouse: str,
    interval: str | None = None,
    build: bool = False,
) -> None:
    """Watch a landing directory and append each new CSV file for one raw table exactly once.

    With `build`, new data is then tested and propagated to the enriched table and the marts.
    """
    if table not in TABLES_BY_NAME:
        raise ValueError(
            f"unknown table {table}; the tables are {', '.join(TABLES_BY_NAME)}"
        )
    LandingWatcher(
        Warehouse(spark, warehouse), landing, TABLES_BY_NAME[table], build
    ).run(interval)


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Show which files in each drop would be loaded, would be ignored, or are missing."""
    return inventory(spark, discover_drops(spark, landing))


def landed_types(spark: SparkSession, landing: str) -> DataFrame:
    """Infer the column types of the landed files and report drift from the declared schemas."""
    return infer_schemas(spark, selected_files(spark, landing))


def landed_errors(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Find landed values that would fail to cast in staging, and quarantine their records."""
    return find_cast_failures(
        Warehouse(spark, warehouse), selected_files(spark, landing)
    )


def raw_tables(spark: SparkSession, warehouse: str, columns: bool = False) -> DataFrame:
    """Report row and null counts as control totals per raw table, or per column with `columns`."""
    return (audit_columns if columns else audit_tables)(Warehouse(spark, warehouse))


def null_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the not-null tests on the raw tables and store the failing rows in the audit layer."""
    store = Warehouse(spark, warehouse)
    checks = get_raw_checks(Rule.NOT_NULL)
    return failures.audit_not_null(
        store, _read_tables_for_checks(store, checks), checks
    )


def repeated_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """List duplicate primary keys in the raw tables."""
    checks = get_raw_checks(Rule.UNIQUE)
    return failures.find_duplicate_keys(
        _read_tables_for_checks(Warehouse(spark, warehouse), checks), checks
    )


def sql(spark: SparkSession, warehouse: str, query: str) -> DataFrame:
    """Run Spark SQL on warehouse views, e.g. shop_marts_daily_sales in a warehouse named shop."""
    Warehouse(spark, warehouse).register_views()
    return spark.sql(query)


def share_marts(spark: SparkSession, warehouse: str) -> None:
    """Create Spark catalog views for dashboards. All subsequent jobs keep them up to date."""
    Warehouse(spark, warehouse).share_marts()


def compact(spark: SparkSession, warehouse: str, tables: Sequence[str] = ()) -> None:
    """Compact tables (all by default) into one directory each, for plain Parquet readers."""
    for table in Warehouse(spark, warehouse).tables():
        if not tables or table.name in tables:
            table.compact()


def unused_folders(
    spark: SparkSession, warehouse: str, keep_versions: int = 7
) -> DataFrame:
    """List the directories referenced only by older table versions. Nothing is deleted."""
    tables = Warehouse(spark, warehouse).tables()
    rows = [
        (t.name, folder) for t in tables for folder in t.unused_folders(keep_versions)
    ]
    return create_literal_df(spark, rows, "table_name string, folder string")


def _read_tables_for_checks(
    warehouse: Warehouse, checks: Sequence[Check]
) -> dict[str, DataFrame]:
    return {check.relation: warehouse.raw(check.relation).read() for check in checks}


def _build_layouts(
    partition_by: Sequence[str], cluster_by: Sequence[str]
) -> dict[str, Layout]:
    tables = [ORDER_ENRICHED, *(mart.name for mart in MARTS)]
    for column in (*partition_by, *cluster_by):
        if column.rpartition(".")[0] not in tables:
            raise ValueError(
                f"{column} is not <table>.<column> for one of {', '.join(tables)}"
            )

    def get_table_columns(table: str, columns: Sequence[str]) -> tuple[str, ...]:
        return tuple(
            name.rpartition(".")[2] for name in columns if name.startswith(f"{table}.")
        )

    return {
        table: Layout(
            get_table_columns(table, partition_by), get_table_columns(table, cluster_by)
        )
        for table in tables
    }
