"""Build the models from the raw tables, using the declared tests as quality gates."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from martwright.concurrency import run_each
from martwright.models.enriched import ORDER_ENRICHED
from martwright.models.key_statistics import record_unique_columns
from martwright.models.layouts import publish
from martwright.models.marts import MARTS, Mart
from martwright.models.snapshot import Snapshot
from martwright.models.staging import build_select_exprs
from martwright.operators.frames import create_literal_df
from martwright.quality.checks import not_null, unique
from martwright.quality.declared import MART_CHECKS, STAGING_CHECKS
from martwright.quality.results import (
    Outcome,
    Report,
    Status,
    check_model,
    store_report,
)
from martwright.schema import CORE_TABLES, RawTable
from martwright.storage.segment import DEFAULT_LAYOUT, Layout
from martwright.storage.table import CommitMetadata, Table
from martwright.storage.warehouse import Warehouse

REBUILD_AUDIT_SCHEMA = "table_name string, failed_tests bigint, status string, rows_before bigint, rows_after bigint"


def build_models(
    warehouse: Warehouse,
    layouts: Mapping[str, Layout] | None = None,
    sources: Collection[str] | None = None,
) -> Report:
    """Rebuild all models from one snapshot of the raw tables, then store and return the report.

    If a staging test fails, the enriched table and the marts are skipped and keep their existing
    rows. Rows that arrive after the snapshot are neither tested nor built. `layouts` maps table
    names to partitioned or clustered layouts. `sources` names additional sources to join and
    defaults to those of the previous build.
    """
    layouts, snapshot = layouts or {}, Snapshot.latest(warehouse, sources)
    outcomes = build_staging(snapshot)
    if Report(outcomes).failures:
        return store_report(warehouse, [*outcomes, *get_skipped_outcomes()])
    outcomes += build_enriched(snapshot, layouts.get(ORDER_ENRICHED, DEFAULT_LAYOUT))
    enriched_df = warehouse.intermediate(ORDER_ENRICHED).read()

    def build(mart: Mart) -> list[Outcome]:
        return build_mart(
            warehouse, mart, enriched_df, layouts.get(mart.name, DEFAULT_LAYOUT)
        )

    for mart_outcomes in run_each(warehouse.spark, build, MARTS):
        outcomes += mart_outcomes
    warehouse.repoint_shared_marts()
    return store_report(warehouse, outcomes)


def audit_rebuild(warehouse: Warehouse) -> DataFrame:
    """Rebuild all models and return each output table's row count before and after.

    `status` is `built`, or `skipped` if any staging tests failed. `failed_tests` counts those.
    """
    spark = warehouse.spark
    tables = get_output_tables(warehouse)
    counts_before = run_each(spark, Table.row_count, tables)
    status_by_node = {
        outcome.node: outcome.status for outcome in build_models(warehouse).outcomes
    }
    counts_after = run_each(spark, Table.row_count, tables)
    failed_tests = sum(
        status_by_node[check.name] is Status.FAIL for check in STAGING_CHECKS
    )
    rows = [
        (table.name, failed_tests, status_by_node[table.name], *counts)
        for table, *counts in zip(tables, counts_before, counts_after, strict=True)
    ]
    return create_literal_df(spark, rows, REBUILD_AUDIT_SCHEMA)


def get_output_tables(warehouse: Warehouse) -> list[Table]:
    """Return the tables that a build writes."""
    return [
        warehouse.intermediate(ORDER_ENRICHED),
        *(warehouse.mart(mart.name) for mart in MARTS),
    ]


def build_staging(snapshot: Snapshot) -> list[Outcome]:
    """Define the staging views and run their tests against `snapshot`."""

    def build(table: RawTable) -> list[Outcome]:
        view = snapshot.warehouse.staging(table.model)
        version = snapshot.versions[table.name]
        view.define(table.name, build_select_exprs(table))
        outcomes = check_model(table.model, view.read(version))
        record_unique_columns(
            snapshot.warehouse.raw(table.name),
            version,
            _get_validated_keys(table, outcomes),
        )
        return outcomes

    results = run_each(snapshot.warehouse.spark, build, CORE_TABLES)
    return [outcome for outcomes in results for outcome in outcomes]


def build_enriched(
    snapshot: Snapshot,
    layout: Layout = DEFAULT_LAYOUT,
    notes: CommitMetadata | None = None,
) -> list[Outcome]:
    """Rebuild the enriched table from the same snapshot that passed the staging tests."""
    table = snapshot.warehouse.intermediate(ORDER_ENRICHED)
    notes = {**snapshot.notes, **(notes or {})}
    return check_model(table.name, publish(table, snapshot.enrich_all(), layout, notes))


def build_mart(
    warehouse: Warehouse,
    mart: Mart,
    enriched_df: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    notes: CommitMetadata | None = None,
) -> list[Outcome]:
    """Rebuild one mart from a stored version of the enriched table, and test it."""
    mart_df = publish(warehouse.mart(mart.name), mart.build(enriched_df), layout, notes)
    return check_model(mart.name, mart_df)


def get_skipped_outcomes() -> list[Outcome]:
    """Return a skipped outcome for every node downstream of the staging tests."""
    nodes = [ORDER_ENRICHED, *(node.name for node in (*MARTS, *MART_CHECKS))]
    return [Outcome(node, Status.SKIPPED) for node in nodes]


def _get_validated_keys(table: RawTable, outcomes: Collection[Outcome]) -> list[str]:
    """Return the columns that passed both a not-null test and a uniqueness test."""
    passed = {outcome.node for outcome in outcomes if outcome.status is Status.PASS}
    return [
        column
        for column in table.columns
        if {not_null(table.model, column).name, unique(table.model, column).name}
        <= passed
    ]
