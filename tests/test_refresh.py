import pytest

from martwright.models.marts import MARTS, build_overview
from martwright.plain_sql import plain_sql
from martwright.plans.ingest import LoadMode, LoadOptions, WriteMode
from martwright.plans.refresh import DailyRun, refresh
from martwright.quality.results import RunFailed, Status
from martwright.schema import ORDERS
from martwright.storage.table import Table
from tests import shop
from tests.support import (
    assert_matches_sql,
    make_raw_df,
    collect_sorted_rows,
    write_csv_export,
)


@pytest.fixture
def source(tmp_path):
    return write_csv_export(tmp_path / "export", shop.TABLES)


@pytest.fixture
def appending_run(warehouse, source):
    return DailyRun(
        warehouse, source, LoadOptions(WriteMode.APPEND, LoadMode.DIRECT), "monday"
    )


def test_refresh_builds_marts_from_csv_files(spark, warehouse, source, shop_dir):
    report = refresh(spark, source, warehouse.base)
    assert len(report.outcomes) == 9 + 28
    mart_dfs = [warehouse.mart(mart.name).read() for mart in MARTS]
    for mart, df in zip(MARTS, mart_dfs, strict=True):
        assert_matches_sql(df, plain_sql(mart.name), shop_dir)
    assert ("daily_sales", "2024-01-01", None, 2, 33, 4, 2) in collect_sorted_rows(
        build_overview(*mart_dfs)
    )


def test_failed_quality_check_raises_and_skips_downstream_nodes(
    spark, warehouse, tmp_path
):
    tables = {**shop.TABLES, "raw_sellers": [shop.make_seller("s1", "AA")] * 2}
    with pytest.raises(RunFailed, match="unique:stg_sellers.seller_id") as exc_info:
        refresh(spark, write_csv_export(tmp_path / "export", tables), warehouse.base)
    assert [o.status for o in exc_info.value.report.outcomes].count(Status.SKIPPED) == 7
    assert not warehouse.intermediate("order_enriched").exists()


def test_interrupted_run_resumes_without_duplicate_loads(appending_run, monkeypatch):
    original_append = Table.append

    def append_failing_on_orders(table, *args, **kwargs):
        if table.name == "raw_orders":
            raise OSError("storage unreachable")
        original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(Table, "append", append_failing_on_orders)
        appending_run.run()
    appending_run.run(until="order_enriched")
    assert not appending_run.warehouse.mart("daily_sales").exists()
    report = appending_run.run()
    loaded_counts = {
        node: n for node, status, n in report.outcomes if status is Status.LOADED
    }
    assert loaded_counts == {name: len(rows) for name, rows in shop.TABLES.items()}
    appending_run.rerun("state_sales")

    expected = {name: (1, len(rows)) for name, rows in shop.TABLES.items()} | {
        "raw_orders": (2, 5),
        "order_enriched": (2, 8),
        "daily_sales": (3, 4),
        "seller_performance": (3, 3),
        "state_sales": (4, 3),
    }
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(appending_run.published_tables())
    } == expected


def test_rerun_rejects_unmet_dependencies_and_unknown_steps(appending_run):
    with pytest.raises(ValueError, match="before load, staging"):
        appending_run.rerun("order_enriched")
    with pytest.raises(ValueError, match="unknown step"):
        appending_run.rerun("dashboard")


def test_resumed_run_builds_only_from_validated_rows(spark, warehouse, appending_run):
    appending_run.run(until="staging")
    unvalidated_df = make_raw_df(
        spark, ORDERS, [shop.make_order("o1", None, "2024-05-05")]
    )
    warehouse.raw(ORDERS.name).append(unvalidated_df)
    appending_run.run(until="order_enriched")
    enriched_table = warehouse.intermediate("order_enriched")
    assert enriched_table.row_count() == 8
    enriched_table.append(enriched_table.read())
    appending_run.run()
    assert (
        sum(
            n
            for (n,) in collect_sorted_rows(
                warehouse.mart("daily_sales").read(), "total_items"
            )
        )
        == 8
    )


def test_rerunning_load_requires_revalidation(warehouse, source, tmp_path):
    options = LoadOptions(WriteMode.REPLACE, LoadMode.DIRECT)
    DailyRun(warehouse, source, options, "monday").run(until="staging")
    tables = {**shop.TABLES, "raw_sellers": [shop.make_seller("s1", "AA")] * 2}
    run = DailyRun(
        warehouse, write_csv_export(tmp_path / "resent", tables), options, "monday"
    )
    run.rerun("load")
    with pytest.raises(ValueError, match="before staging"):
        run.rerun("order_enriched")
    with pytest.raises(RunFailed, match="unique:stg_sellers.seller_id"):
        run.run()
    assert not warehouse.intermediate("order_enriched").exists()
