"""Incrementally update the enriched table and marts, at a cost that scales with the changes.

Only orders affected by new or changed raw rows are re-enriched. Large tables are bucketed by key,
and a batch reads and rewrites only the buckets that contain its keys.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_concurrently, run_each
from martwright.models.enriched import COLUMNS, ORDER_ENRICHED, enrich_orders
from martwright.models.layouts import with_layout_columns
from martwright.models.marts import MARTS, Mart
from martwright.models.snapshot import Snapshot
from martwright.models.staging import CAST_FAILED_COLUMN, Staging, stage_leniently
from martwright.operators.frames import union_by_name
from martwright.operators.keyed import KeySet, KeyBloomFilter
from martwright.plans import mart_totals, order_index
from martwright.plans.build import (
    build_staging,
    get_output_tables,
    get_skipped_outcomes,
)
from martwright.plans.merge import merge_messages
from martwright.quality.results import Report, check_model, store_report
from martwright.schema import (
    CATEGORIES,
    CUSTOMERS,
    FEED_TABLES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    RawTable,
)
from martwright.sources.feed import split_by_arrival
from martwright.storage.scratch import ScratchDir
from martwright.storage.split import choose_bucketing
from martwright.storage.warehouse import Warehouse


def update(warehouse: Warehouse, marts: Sequence[Mart] = MARTS) -> None:
    """Propagate all raw table appends and merges to the enriched table and `marts`.

    Runs a full refresh the first time and after a raw table is replaced. The update is idempotent,
    and rerunning it completes a failed run. It is not gated by tests.
    """
    _update_to_snapshot(_ensure_bucketed_snapshot(warehouse), marts)


def update_if_tests_pass(warehouse: Warehouse) -> Report:
    """Like `update`, but gated by the declared tests. Store and return the build report."""
    snapshot = _ensure_bucketed_snapshot(warehouse)
    outcomes = build_staging(snapshot)
    if Report(outcomes).failures:
        return store_report(warehouse, [*outcomes, *get_skipped_outcomes()])
    _update_to_snapshot(snapshot, MARTS)
    for table in get_output_tables(warehouse):
        outcomes += check_model(table.name, table.read())
    return store_report(warehouse, outcomes)


def apply_changes(
    warehouse: Warehouse, feed: DataFrame, marts: Sequence[Mart] = MARTS
) -> None:
    """Merge one batch of messages into the raw tables, then `update` the downstream models."""
    merge_messages(warehouse, feed)
    update(warehouse, marts)


def replay_feed(
    warehouse: Warehouse, feed: DataFrame, batches: int, marts: Sequence[Mart] = MARTS
) -> None:
    """Replay a stored feed in arrival order, publishing at the start and after each batch.

    The models are built from pinned raw table versions, so the next batch is merged concurrently.
    A merge buckets the tables that it rewrites, so before the last batch only the tables untouched
    by the first batch need a separate bucketing rewrite.
    """
    initial = Snapshot.latest(warehouse)
    for batch_index, batch_df in enumerate(split_by_arrival(feed, batches)):
        latest = Snapshot.latest(warehouse)
        unmerged = [
            t
            for t in FEED_TABLES
            if latest.versions[t.name] == initial.versions[t.name]
        ]
        snapshot = (
            _ensure_bucketed_snapshot(warehouse, unmerged) if batch_index else latest
        )
        run_concurrently(
            warehouse.spark,
            partial(_update_to_snapshot, snapshot, marts),
            partial(merge_messages, warehouse, batch_df),
        )
    update(warehouse, marts)


def prune_staging(
    snapshot: Snapshot,
    order_ids: KeySet,
    scratch: ScratchDir,
    extra_columns: Sequence[str] = (),
    *,
    exact_orders: bool = True,
) -> Staging:
    """Return the staging models pruned to the rows and columns needed to enrich `order_ids`.

    Rows are pruned with Bloom filters to avoid a shuffle; the joins drop the false positives.
    Orders are filtered exactly, unless the caller filters them anyway and disables `exact_orders`.

    Regardless of data size, an invalid value in another order's rows never fails the job, while
    one in the required rows always does. `extra_columns` names additional columns to keep.
    """
    required_columns = {
        *COLUMNS,
        "payment_value",
        "payment_installments",
        "review_score",
        *extra_columns,
    }

    def stage_by_keys(table: RawTable, keys: KeySet) -> DataFrame:
        df = snapshot.staged(table, keys)
        return scratch.materialize(
            df.select([name for name in df.columns if name in required_columns])
        )

    def try_stage_by_bloom_filter(
        table: RawTable, keys: KeyBloomFilter
    ) -> DataFrame | None:
        """Return None if a cast fails, since only exact keys can tell if that row is required."""
        df = scratch.materialize(
            stage_leniently(snapshot.raw(table, keys), table, required_columns)
        )
        casts_succeeded = (
            CAST_FAILED_COLUMN not in df.columns
            or df.filter(CAST_FAILED_COLUMN).isEmpty()
        )
        return df.drop(CAST_FAILED_COLUMN) if casts_succeeded else None

    def prune_fact(table: RawTable) -> DataFrame:
        df = (
            None
            if exact_orders and table is ORDERS
            else try_stage_by_bloom_filter(table, order_ids.sieve())
        )
        return stage_by_keys(table, order_ids) if df is None else df

    def prune_dimension(table: RawTable) -> DataFrame:
        fact_df = orders_df if table is CUSTOMERS else items_df
        if (
            df := try_stage_by_bloom_filter(
                table, KeyBloomFilter.of(fact_df, table.key, scratch)
            )
        ) is not None:
            return df
        return stage_by_keys(
            table, KeySet(order_ids.select(fact_df), table.key, scratch)
        )

    spark = snapshot.warehouse.spark
    facts = (ORDERS, ITEMS, PAYMENTS, REVIEWS)
    orders_df, items_df, payments_df, reviews_df = run_each(spark, prune_fact, facts)
    dimension_dfs = run_each(spark, prune_dimension, (CUSTOMERS, PRODUCTS, SELLERS))
    return Staging(
        orders_df,
        items_df,
        payments_df,
        reviews_df,
        *dimension_dfs,
        snapshot.staged(CATEGORIES),
    )


def _ensure_bucketed_snapshot(
    warehouse: Warehouse, tables: Sequence[RawTable] = FEED_TABLES
) -> Snapshot:
    """Bucket any large, unbucketed `tables`, then return the latest snapshot of the raw tables."""

    def bucket(table: RawTable) -> None:
        # If a concurrent job publishes the table first, its version is kept and read as is.
        with suppress(FileExistsError):
            warehouse.raw(table.name).bucket(table.bucket_column)

    run_each(warehouse.spark, bucket, tables)
    return Snapshot.latest(warehouse)


def _update_to_snapshot(target: Snapshot, marts: Sequence[Mart]) -> None:
    warehouse = target.warehouse
    enriched = warehouse.intermediate(ORDER_ENRICHED)
    previous = Snapshot.enriched(warehouse)
    changes_by_table = target.written_since(previous) if previous else None
    if changes_by_table is None:
        _build_bucketed_enriched(target)
    enriched.bucket("order_id")
    mart_syncs = [partial(mart_totals.bring_in_step, warehouse, mart) for mart in marts]
    run_concurrently(
        warehouse.spark, partial(order_index.bring_in_step, warehouse), *mart_syncs
    )
    if changes_by_table:
        with warehouse.scratch() as scratch:
            order_ids_df = _find_affected_orders(
                changes_by_table, previous, target, scratch
            )
            _rebuild_orders(
                target,
                KeySet(order_ids_df, ["order_id"], scratch).prepared(),
                marts,
                scratch,
            )
    warehouse.repoint_shared_marts()


def _build_bucketed_enriched(target: Snapshot) -> None:
    """Enrich all orders directly into buckets, sized from the orders and their line items."""
    warehouse = target.warehouse
    enriched = warehouse.intermediate(ORDER_ENRICHED)
    size_bytes = target.order_bytes
    layout = enriched.version().layout
    bucketing = choose_bucketing(warehouse.spark, "order_id", size_bytes, None)
    enriched_df = with_layout_columns(target.in_small_tasks().enrich_all(), layout)
    enriched.replace(enriched_df, layout=layout, split=bucketing, notes=target.notes)


def _rebuild_orders(
    target: Snapshot, order_ids: KeySet, marts: Sequence[Mart], scratch: ScratchDir
) -> None:
    """Re-enrich the given orders and apply the delta to the order index and the marts."""
    warehouse = target.warehouse
    spark = warehouse.spark
    enriched = warehouse.intermediate(ORDER_ENRICHED)
    base_version = enriched.version()
    extensions = target.extensions()

    def upsert_enriched_orders() -> DataFrame:
        staging = prune_staging(
            target, order_ids, scratch, [extension.key for extension in extensions]
        )
        enriched_df = with_layout_columns(
            enrich_orders(staging, extensions), base_version.layout
        )
        enriched.upsert(enriched_df, ["order_id"], gather=False, notes=target.notes)
        return enriched.written(after=base_version.number)

    input_columns = sorted(
        {"order_id", *order_index.ENTITY_KEYS}.union(*(mart.inputs for mart in marts))
    )
    stale_df = enriched.read(keys=order_ids).select(input_columns)
    old_and_new_dfs = run_concurrently(
        spark, partial(scratch.materialize, stale_df), upsert_enriched_orders
    )
    mart_updates = [
        partial(mart_totals.correct, warehouse, mart, *old_and_new_dfs)
        for mart in marts
    ]
    run_concurrently(
        spark, partial(order_index.extend, warehouse, *old_and_new_dfs), *mart_updates
    )


def _find_affected_orders(
    changes_by_table: Mapping[RawTable, DataFrame],
    previous: Snapshot,
    target: Snapshot,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the `order_id`s that appear in changed rows or whose enriched rows reference one.

    Orders without an id are treated as a single order with a null id.
    """
    order_id_dfs, changed_keys = [], {}
    for table, changes_df in changes_by_table.items():
        if "order_id" in table.key:
            order_id_dfs.append(changes_df.select("order_id"))
            continue
        relevant_df = _find_relevant_changes(
            table, KeySet(changes_df, table.key, scratch), previous, target
        )
        if table is CATEGORIES:
            table, relevant_df = PRODUCTS, target.raw(
                PRODUCTS, KeySet(relevant_df, table.key, scratch)
            )
        changed_keys.setdefault(table.key[0], []).append(relevant_df.select(*table.key))
    if changed_keys:
        entity_keys = {name: union_by_name(dfs) for name, dfs in changed_keys.items()}
        order_id_dfs.append(
            order_index.lookup_order_ids(target.warehouse, entity_keys, scratch)
        )
    return union_by_name(order_id_dfs)


def _find_relevant_changes(
    table: RawTable, keys: KeySet, before: Snapshot, after: Snapshot
) -> DataFrame:
    """Return rows added or removed for `keys`, comparing only columns the enriched table uses.

    This avoids rebuilding every order of a best-selling product when its weight or photo changes.
    """
    relevant_columns = {*COLUMNS, *(extension.key for extension in after.extensions())}
    before_df = before.raw(table, keys).withColumn("copies", F.lit(-1))
    after_df = after.raw(table, keys).withColumn("copies", F.lit(1))
    grouped = union_by_name([before_df, after_df]).groupBy(
        [name for name in table.columns if name in relevant_columns]
    )
    return grouped.agg(F.sum("copies").alias("net")).filter("net != 0")
