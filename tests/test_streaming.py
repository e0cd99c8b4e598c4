import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from martwright.plain_sql import plain_sql
from martwright.plans.ingest import read_loaded
from martwright.quality.results import BUILD_RESULTS
from martwright.schema import ITEMS, ORDERS, PAYMENTS
from martwright.storage import table as tables
from martwright.streaming import ingestion, monitors
from martwright.streaming.landing import LandingWatcher
from martwright.streaming.runner import read_feed_stream
from tests import shop
from tests.support import (
    assert_matches_sql,
    make_feed_df,
    make_message,
    collect_sorted_rows,
    write_files,
)


def mart(name):
    return lambda warehouse: warehouse.mart(name).read()


# Maps each SQL statement name to its streaming job and result reader.
JOBS = {
    "append_audit": (ingestion.append_feed, ingestion.append_audit),
    "current_orders": (
        partial(ingestion.merge_feed, tables=[ORDERS]),
        ingestion.current_orders,
    ),
    "hourly_order_volume": (monitors.count_hourly_orders, mart(monitors.HOURLY_VOLUME)),
    "order_payment_matches": (monitors.match_payments, mart(monitors.PAYMENT_MATCHES)),
    "overdue_orders": (monitors.list_overdue_orders, mart(monitors.OVERDUE_ORDERS)),
}


@pytest.fixture
def deliver(spark, stocked, tmp_path):
    """Return a helper that appends messages to the stream source and runs a job to completion."""

    def run(job, messages):
        source_dir = str(tmp_path / "inbox")
        make_feed_df(spark, messages).write.parquet(source_dir, mode="append")
        job(stocked, read_feed_stream(spark, source_dir)).awaitTermination()

    return run


def crash_before_checkpoint_commit(monkeypatch):
    """Make streaming queries fail after writing a micro-batch, so Spark replays it on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("machine lost")

        return original_foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("statement", JOBS)
def test_batch_replay_is_idempotent(stocked, shop_dir, deliver, monkeypatch, statement):
    job, read_result = JOBS[statement]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        crash_before_checkpoint_commit(patch)
        deliver(job, shop.FEED[:8])
    deliver(job, shop.FEED[8:])
    assert_matches_sql(read_result(stocked), plain_sql(statement), shop_dir)


def test_order_becomes_overdue_without_updates_and_is_cleared_on_delivery(
    stocked, deliver
):
    def send_and_get_overdue(sequence_number, order, timestamp):
        deliver(
            monitors.list_overdue_orders,
            [make_message(sequence_number, ORDERS.name, order, timestamp)],
        )
        return collect_sorted_rows(
            stocked.mart(monitors.OVERDUE_ORDERS).read(), "order_id", "days_overdue"
        )

    unrelated = shop.make_order("new", "c1", None)
    delivered = shop.make_order("o4", "c4", None, "2024-07-01")
    assert send_and_get_overdue(1, unrelated, "2024-07-02 23:59") == []
    assert send_and_get_overdue(2, unrelated, "2024-07-04 00:00") == [
        ("o3", 2),
        ("o4", 2),
    ]
    assert send_and_get_overdue(3, delivered, "2024-07-01 00:00") == [("o3", 2)]


def test_each_landed_file_is_loaded_exactly_once(warehouse, tmp_path, monkeypatch):
    def write_and_ingest(files):
        landing_dir = write_files(tmp_path / "landing zone", files)
        LandingWatcher(warehouse, landing_dir, ITEMS).run()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        crash_before_checkpoint_commit(patch)
        write_and_ingest(
            {
                "week 1/raw_order_items.csv": "order_id,price\na,1\n",
                "week 1/other.csv": "x\n1\n",
            }
        )
    write_and_ingest({"week 2/deep/raw_order_items.csv": "PRICE,order_id\n1,a\n2\n"})
    version = warehouse.raw(ITEMS.name).version()
    write_and_ingest({})
    assert warehouse.raw(ITEMS.name).version() == version
    assert collect_sorted_rows(
        read_loaded(warehouse, ITEMS), "drop_name", "price", "order_id"
    ) == [
        ("week 1", "1", "a"),
        ("week 2", "1", "a"),
        ("week 2", "2", None),
    ]


def test_file_with_old_modification_time_is_loaded(warehouse, tmp_path):
    for drop_name, mtime in {
        "recent": 1_700_000_000,
        "restored": 1_600_000_000,
    }.items():
        landing_dir = write_files(
            tmp_path / "landing", {f"{drop_name}/raw_order_items.csv": "price\n1\n"}
        )
        os.utime(f"{landing_dir}/{drop_name}/raw_order_items.csv", (mtime, mtime))
        LandingWatcher(warehouse, landing_dir, ITEMS).run()
    assert collect_sorted_rows(read_loaded(warehouse, ITEMS), "drop_name") == [
        ("recent",),
        ("restored",),
    ]


def test_files_in_hidden_folders_are_loaded_exactly_once(warehouse, tmp_path):
    for folders in (["d1/_resent", "d1/_day=1"], ["d2/.late", "d2"], []):
        files = {
            f"{folder}/raw_order_items.csv": f"order_id\n{folder}\n"
            for folder in folders
        }
        LandingWatcher(warehouse, write_files(tmp_path / "landing", files), ITEMS).run()
    loaded_folders = [
        folder
        for (folder,) in collect_sorted_rows(read_loaded(warehouse, ITEMS), "order_id")
    ]
    assert loaded_folders == ["d1/_day=1", "d1/_resent", "d2", "d2/.late"]


def test_landed_file_updates_marts_only_if_quality_checks_pass(stocked, tmp_path):
    def ingest_and_build(drop_name, record):
        csv_text = f"order_id,customer_id,order_purchase_timestamp\n{record}\n"
        landing_dir = write_files(
            tmp_path / "landing", {f"{drop_name}/raw_orders.csv": csv_text}
        )
        LandingWatcher(stocked, landing_dir, ORDERS, build=True).run()
        return stocked.mart("daily_sales").row_count(), stocked.audit(
            BUILD_RESULTS
        ).note("failed")

    assert ingest_and_build("monday", "o6,c1,2024-03-04") == (5, False)
    assert ingest_and_build("tuesday", "o6,c1,2024-03-05") == (5, True)


def test_files_scanned_per_batch_stay_bounded(stocked, deliver, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SMALL_FOLDERS", 2)
    original_read_since = tables.Table.read_since
    file_counts = []

    def spy_read_since(*args):
        df = original_read_since(*args)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(tables.Table, "read_since", spy_read_since)
    for n in range(7):
        payment = shop.make_payment("o1", str(n), "1")
        timestamp = f"2024-07-0{1 + n // 4} 0{n}:00"
        deliver(
            ingestion.append_feed, [make_message(n, PAYMENTS.name, payment, timestamp)]
        )
    # Every count includes the file from the initial export.
    assert file_counts == [2, 3, 2, 1, 2, 3]
    assert stocked.raw(PAYMENTS.name).row_count() == 2 + 7
