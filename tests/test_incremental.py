from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.models.enriched import ORDER_ENRICHED, enrich_orders
from martwright.models.layers import open_layers
from martwright.models.layouts import filter_by_date_range
from martwright.models.marts import DAILY_SALES, MARTS, STATE_SALES
from martwright.models.snapshot import Snapshot
from martwright.models.staging import build_select_exprs
from martwright.operators import keyed
from martwright.operators.keyed import KeySet
from martwright.operators.skew import JoinSide
from martwright.plain_sql import plain_sql
from martwright.plans.backfill import backfill, read_backfilled
from martwright.plans.build import build_models, get_output_tables
from martwright.plans.incremental import (
    apply_changes,
    replay_feed,
    prune_staging,
    update,
)
from martwright.plans.ingest import LoadMode, LoadOptions, WriteMode, load_folder
from martwright.plans.merge import merge_changes, merge_messages, read_merged
from martwright.plans.order_index import ORDER_INDEX
from martwright.plans.queries import backfill_daily_sales
from martwright.schema import (
    CORE_TABLES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    REVIEWS,
    SELLERS,
)
from martwright.sources.export import register_raw_tables
from martwright.sources.feed import FEED_QUARANTINE
from martwright.storage.scratch import ScratchDir
from martwright.storage.segment import Layout
from martwright.storage.split import PARTITION_BYTES_SETTING
from martwright.storage.table import Table
from tests import shop
from tests.support import (
    assert_matches_sql,
    assert_same_frames,
    make_feed_df,
    make_message,
    make_raw_df,
    collect_sorted_rows,
    write_files,
)


def assert_equals_full_build(warehouse, shop_dir):
    for table in filter(Table.exists, get_output_tables(warehouse)):
        df = table.read().drop("order_month")
        assert_matches_sql(df, plain_sql(f"{table.name}_after_feed"), shop_dir)


def last_written(table):
    return table.written(after=table.version().number - 1)


def test_merge_is_idempotent_and_order_independent(spark, stocked, shop_dir):
    for batch in (shop.FEED[12:], shop.FEED[:12], shop.FEED[8:20]):
        merge_messages(stocked, make_feed_df(spark, batch))
    items_df = read_merged(stocked.raw(ITEMS.name), ITEMS).drop("event_time")
    assert_matches_sql(items_df, plain_sql("merged_order_items"), shop_dir)
    states = dict(
        collect_sorted_rows(
            stocked.raw("raw_customers").read(), "customer_id", "customer_state"
        )
    )
    assert states["c2"] == "AA"
    quarantined = collect_sorted_rows(
        stocked.audit(FEED_QUARANTINE).read(), "reason", "payload"
    )
    assert [reason for reason, _ in quarantined] == [
        "bad_json",
        "bad_value",
        "unknown_table",
    ]
    assert quarantined[0][1] == '{"order_id": "o1"'


def test_merge_requires_declared_key(spark, stocked):
    with pytest.raises(ValueError, match="no key is declared"):
        merge_changes(
            stocked.raw(GEOLOCATION.name),
            GEOLOCATION,
            make_raw_df(spark, GEOLOCATION, []),
        )


def test_late_review_rewrites_only_affected_order_and_mart_rows(spark, stocked):
    update(stocked)
    late_review = make_message(
        1, "raw_order_reviews", shop.make_review("r9", "o5", "3")
    )
    apply_changes(stocked, make_feed_df(spark, [late_review]))
    enriched_df, daily_df, sellers_df, states_df = map(
        last_written, get_output_tables(stocked)
    )
    assert collect_sorted_rows(enriched_df, "order_id", "avg_review_score") == [
        ("o5", 3)
    ]
    assert collect_sorted_rows(daily_df, "order_date", "avg_review_score") == [
        (date(2023, 6, 10), 3)
    ]
    assert collect_sorted_rows(sellers_df, "seller_id", "avg_review_score") == [
        ("s1", 4.5)
    ]
    assert collect_sorted_rows(states_df, "customer_state", "avg_review_score") == [
        ("aa", 3)
    ]


@pytest.mark.parametrize("failing_table", [ORDER_ENRICHED, DAILY_SALES.name])
def test_retry_completes_failed_batch(
    spark, stocked, shop_dir, monkeypatch, failing_table
):
    update(stocked, [DAILY_SALES])
    feed_df = make_feed_df(spark, shop.FEED)
    original_upsert = Table.upsert

    def failing_upsert(table, *args, **kwargs):
        if table.name == failing_table:
            raise OSError("storage unreachable")
        return original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(Table, "upsert", failing_upsert)
        apply_changes(stocked, feed_df, [DAILY_SALES])
    apply_changes(stocked, feed_df, [DAILY_SALES])
    assert last_written(stocked.raw(ORDERS.name)).isEmpty()
    assert_equals_full_build(stocked, shop_dir)


def test_rebuild_skips_changes_that_do_not_affect_enriched_rows(
    spark, stocked, at_any_size
):
    stocked.raw(SELLERS.name).append(
        make_raw_df(spark, SELLERS, [shop.make_seller("s2", "BB")])
    )
    update(stocked, marts=[])
    updated_product = shop.make_product("p1", "brinquedo") | {"product_weight_g": "9"}
    deduplicated_seller = shop.make_seller("s2", "BB")
    feed = [
        make_message(1, "raw_products", updated_product),
        make_message(2, SELLERS.name, deduplicated_seller),
    ]
    apply_changes(stocked, make_feed_df(spark, feed), marts=[])
    assert collect_sorted_rows(
        last_written(stocked.intermediate(ORDER_ENRICHED)), "order_id"
    ) == [("o2",)]


def test_update_propagates_file_loads_and_fully_rebuilds_after_replace(
    spark, stocked, tmp_path
):
    enriched = stocked.intermediate(ORDER_ENRICHED)
    state_sales = stocked.mart(STATE_SALES.name)

    def load_files(mode, files):
        folder = write_files(tmp_path / mode, files)
        load_folder(stocked, folder, LoadOptions(mode, LoadMode.DIRECT))

    update(stocked, [STATE_SALES])
    load_files(
        WriteMode.APPEND, {"raw_orders.csv": "order_id,customer_id\no6,c2\n,c2\n"}
    )
    load_files(
        WriteMode.MERGE,
        {"raw_category_translation.csv": "product_category_name\nlivro\n"},
    )
    stocked.raw(ORDERS.name).compact()
    update(stocked, [STATE_SALES])
    assert collect_sorted_rows(last_written(enriched), "order_id") == [
        (None,),
        ("o4",),
        ("o6",),
    ]
    assert collect_sorted_rows(
        last_written(state_sales), "customer_state", "total_orders"
    ) == [("BB", 2)]

    version = enriched.version()
    update(stocked, [STATE_SALES])
    assert enriched.version() == version

    load_files(
        WriteMode.REPLACE,
        {"raw_customers.csv": ",".join(CUSTOMERS.columns) + "\nc1,,,,ZZ\n"},
    )
    update(stocked, [STATE_SALES])
    assert collect_sorted_rows(
        state_sales.read(), "customer_state", "total_orders"
    ) == [("ZZ", 1)]


def test_backfill_is_idempotent(spark, stocked):
    update(stocked, [DAILY_SALES])
    merge_messages(stocked, make_feed_df(spark, shop.FEED), [ORDERS])
    for _ in range(2):
        backfill(stocked, date(2023, 1, 1), date(2024, 1, 1))
    assert collect_sorted_rows(
        read_backfilled(stocked), "order_date", "total_orders", "backfilled"
    ) == [
        (date(2023, 8, 1), 1, True),
        (date(2024, 1, 1), 2, True),
        (date(2024, 1, 2), 1, False),
        (date(2024, 1, 8), 1, False),
    ]
    with pytest.raises(ValueError, match="is empty"):
        backfill(stocked, date(2024, 1, 2), date(2024, 1, 1))


def test_build_before_backfill_scales_task_count_with_input_size(
    spark, stocked, shop_dir, set_conf, tasks_of_writes
):
    input_bytes = sum(
        stocked.raw(table.name).version().size for table in (ORDERS, ITEMS)
    )
    set_conf("spark.sql.files.maxPartitionBytes", input_bytes // 5)
    result_df = backfill_daily_sales(spark, shop_dir)
    _, join_tasks = tasks_of_writes(DAILY_SALES.name)[0]
    assert join_tasks >= 20
    assert_matches_sql(result_df, plain_sql("backfilled_daily_sales"), shop_dir)


def test_jobs_succeed_after_invalid_value_is_corrected(spark, stocked):
    update(stocked, [DAILY_SALES])
    stocked.raw(ORDERS.name).append(
        make_raw_df(spark, ORDERS, [shop.make_order("o6", "c1", "yesterday")])
    )
    correction = make_message(1, ORDERS.name, shop.make_order("o6", "c1", "2024-03-03"))
    merge_messages(stocked, make_feed_df(spark, [correction]))

    date_range = date(2024, 3, 1), date(2024, 3, 31)
    view = stocked.staging(ORDERS.model)
    layers = open_layers(spark, stocked.base)
    view.define(ORDERS.name, build_select_exprs(ORDERS))
    for orders_df in (view.read(), layers.staged(ORDERS)):
        assert collect_sorted_rows(
            filter_by_date_range(orders_df, *date_range), "order_id"
        ) == [("o6",)]
    backfill(stocked, *date_range)
    assert filter_by_date_range(read_backfilled(stocked), *date_range).count() == 1


def test_backfill_casts_only_orders_in_date_range(spark, stocked, at_any_size):
    date_range = date(2024, 1, 1), date(2024, 1, 1)
    stocked.mart(DAILY_SALES.name).create_if_absent("order_date date")
    stocked.raw(REVIEWS.name).append(
        make_raw_df(spark, REVIEWS, [shop.make_review("r", "o5", "five")])
    )
    backfill(stocked, *date_range)
    assert collect_sorted_rows(
        read_backfilled(stocked), "total_orders", "avg_review_score"
    ) == [(2, 4)]

    invalid_item = shop.make_order_item("o1", "two", "p1", "s1", "1", "1")
    stocked.raw(ITEMS.name).append(make_raw_df(spark, ITEMS, [invalid_item]))
    with pytest.raises(Exception, match=r"cannot convert order_item_id .*\[two\]"):
        backfill(stocked, *date_range)


def test_single_message_scans_one_bucket_per_large_table(
    spark, warehouse, data_dirs, set_conf, monkeypatch
):
    set_conf(PARTITION_BYTES_SETTING, 50_000)
    register_raw_tables(warehouse, data_dirs["sample"], CORE_TABLES)
    update(warehouse, [STATE_SALES])
    customer_id = warehouse.raw(ORDERS.name).read().first().customer_id
    scanned_buckets, original_scan = {}, Table._scan

    def spy_scan(table, state, folders):
        if buckets := {folder.part for folder in folders} - {None}:
            scanned_buckets.setdefault(table.name, set()).update(buckets)
        return original_scan(table, state, folders)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_scan", spy_scan)
        customer_update = make_message(
            1, CUSTOMERS.name, shop.make_customer(customer_id, "ZZ")
        )
        apply_changes(warehouse, make_feed_df(spark, [customer_update]), [STATE_SALES])
    large_tables = {
        table.name for table in warehouse.tables() if table.version().size > 50_000
    }
    assert {
        name: len(buckets) for name, buckets in scanned_buckets.items()
    } == dict.fromkeys(large_tables, 1)
    assert len(large_tables) == 7
    full_build_df = STATE_SALES.build(Snapshot.latest(warehouse).enrich_all())
    assert_same_frames(warehouse.mart(STATE_SALES.name).read(), full_build_df)
    assert ("ZZ",) in collect_sorted_rows(full_build_df, "customer_state")


def test_additional_source_is_persisted_and_updated_on_changes(spark, stocked):
    def read_longitudes():
        df = stocked.intermediate(ORDER_ENRICHED).read().filter("order_id = 'o2'")
        return collect_sorted_rows(df, "customer_lng", "seller_lng")

    build_models(stocked, sources=["zip_locations"])
    assert read_longitudes() == [(None, 90)]
    customer_update = make_message(
        1, CUSTOMERS.name, shop.make_customer("c2", "BB", prefix="01001")
    )
    apply_changes(stocked, make_feed_df(spark, [customer_update]), marts=[])
    assert read_longitudes() == [(0, 90)]
    point = shop.TABLES[GEOLOCATION.name][-1] | {"geolocation_lng": "70"}
    stocked.raw(GEOLOCATION.name).append(make_raw_df(spark, GEOLOCATION, [point]))
    update(stocked, marts=[])
    assert read_longitudes() == [(0, 80)]
    with pytest.raises(ValueError, match="unknown source weather"):
        build_models(stocked, sources=["weather"])


def test_rebuilt_orders_are_bucketed_without_extra_shuffle(
    spark, stocked, set_conf, monkeypatch
):
    set_conf(PARTITION_BYTES_SETTING, 3_000)
    update(stocked, marts=[])
    item = shop.make_order_item("o5", "9", "p1", "s2", "1", "1")
    stocked.raw(ITEMS.name).append(make_raw_df(spark, ITEMS, [item]))
    shuffle_flags = []
    original_arrange = Layout.arrange

    def spy_arrange(layout, df, shuffle):
        if layout.partition_by:
            shuffle_flags.append(shuffle)
        return original_arrange(layout, df, shuffle)

    monkeypatch.setattr(Layout, "arrange", spy_arrange)
    update(stocked, marts=[])
    assert shuffle_flags and not any(shuffle_flags)
    index_entries = collect_sorted_rows(
        stocked.intermediate(ORDER_INDEX).read(), "id", "order_id"
    )
    assert ("s2", "o5") in index_entries


def test_initial_update_writes_enriched_table_once(
    stocked, shop_dir, set_conf, writes_to
):
    set_conf(PARTITION_BYTES_SETTING, 4_000)
    update(stocked, marts=[])
    enriched = stocked.intermediate(ORDER_ENRICHED)
    assert enriched.version().split and len(writes_to(enriched)) == 1
    assert_matches_sql(enriched.read(), plain_sql(ORDER_ENRICHED), shop_dir)


def test_initial_update_scales_task_count_with_input_size(
    stocked, shop_dir, set_conf, tasks_of_writes
):
    input_bytes = sum(
        stocked.raw(table.name).version().size for table in (ORDERS, ITEMS)
    )
    set_conf("spark.sql.files.maxPartitionBytes", input_bytes // 5)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    update(stocked, [STATE_SALES])
    [(_, join_tasks)], [(index_tasks, _)] = map(
        tasks_of_writes, (ORDER_ENRICHED, ORDER_INDEX)
    )
    enriched_df = stocked.intermediate(ORDER_ENRICHED).read()
    assert join_tasks >= 20 and index_tasks >= 3 * enriched_df.rdd.getNumPartitions()
    assert_matches_sql(enriched_df, plain_sql(ORDER_ENRICHED), shop_dir)
    assert_matches_sql(
        stocked.mart(STATE_SALES.name).read(), plain_sql(STATE_SALES.name), shop_dir
    )


def test_orders_are_indexed_without_shuffle(stocked, at_any_size, writes_to):
    update(stocked, marts=[])
    index = stocked.intermediate(ORDER_INDEX)
    enriched_df = stocked.intermediate(ORDER_ENRICHED).read()
    assert writes_to(index) == [0]
    index_entries = collect_sorted_rows(
        index.read().filter("entity = 'seller_id'"), "id", "order_id"
    )
    expected = collect_sorted_rows(
        enriched_df.filter("seller_id IS NOT NULL"), "seller_id", "order_id"
    )
    assert set(index_entries) == set(expected)


def test_replay_does_not_copy_table_before_first_merge(
    spark, stocked, shop_dir, set_conf
):
    orders = stocked.raw(ORDERS.name)
    set_conf(PARTITION_BYTES_SETTING, orders.version().size - 1)
    replay_feed(stocked, make_feed_df(spark, shop.FEED), batches=1, marts=[DAILY_SALES])
    assert orders.version(2).split and orders.version(2).added
    assert_equals_full_build(stocked, shop_dir)


def test_table_exceeding_partition_size_is_bucketed_on_next_merge(
    spark, stocked, set_conf
):
    orders = stocked.raw(ORDERS.name)
    set_conf(PARTITION_BYTES_SETTING, orders.version().size)
    feed = [
        make_message(
            n,
            ORDERS.name,
            shop.make_order(f"o{n}", "c1", "2024-07-01"),
            f"2024-07-0{n} 12:00",
        )
        for n in (6, 7)
    ]
    replay_feed(stocked, make_feed_df(spark, feed), batches=2, marts=[])
    assert not orders.version(2).split and orders.version(3).split
    assert orders.version().number == 3 and orders.row_count() == 7


def test_pruning_by_large_key_set_shuffles_only_orders(
    spark, stocked, as_if_large, monkeypatch
):
    snapshot = Snapshot.latest(stocked)
    shuffled_columns = []
    original_left_join = JoinSide.left_join
    predicate = "order_id IN ('o1', 'o4')"

    def spy_left_join(side, *args):
        shuffled_columns.append(side.rows.drop("_key").columns)
        return original_left_join(side, *args)

    with monkeypatch.context() as patch:
        patch.setattr(JoinSide, "left_join", spy_left_join)
        order_ids = KeySet(
            snapshot.raw(ORDERS).filter(predicate), ["order_id"], ScratchDir(spark)
        )
        staging = prune_staging(snapshot, order_ids, ScratchDir(spark))
    assert shuffled_columns == [list(ORDERS.columns)]
    assert_same_frames(enrich_orders(staging), snapshot.enrich_all().filter(predicate))


def test_bloom_filter_false_positives_do_not_change_results_or_raise(
    spark, stocked, as_if_large, monkeypatch
):
    # Map all keys to the same bit so that every row passes the Bloom filter.
    monkeypatch.setattr(
        keyed, "_sieve_place", lambda key, _: (F.hash(*key) * 0, F.lit(1))
    )
    expected_df = Snapshot.latest(stocked).enrich_all().filter("order_id = 'o1'")
    stocked.raw(REVIEWS.name).append(
        make_raw_df(spark, REVIEWS, [shop.make_review("r", "o5", "five")])
    )
    order_ids = KeySet(
        make_raw_df(spark, ORDERS, [{"order_id": "o1"}]), ORDERS.key, ScratchDir(spark)
    )
    staging = prune_staging(Snapshot.latest(stocked), order_ids, ScratchDir(spark))
    assert staging.items.count() == len(shop.TABLES[ITEMS.name])
    assert_same_frames(enrich_orders(staging), expected_df)
