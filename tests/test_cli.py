from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from martwright.cli import build_parser, main
from martwright.plain_sql import plain_sql
from martwright.schema import SELLERS
from tests import shop
from tests.support import (
    assert_matches_sql,
    make_feed_df,
    make_raw_df,
    collect_sorted_rows,
    write_csv_export,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command, asserts success and returns any output table."""
    output_paths = (tmp_path / f"output-{index}" for index in count())

    def run_command(*args, **options):
        output_path = next(output_paths)
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([*args, *flags, f"--output={output_path}"], spark) == 0
        return pq.read_table(output_path) if output_path.exists() else None

    return run_command


def test_options_are_parsed_to_parameter_types():
    argv = "report daily-gmv-series --data-dir x --first-date 2024-02-01".split()
    options = build_parser().parse_args(argv)
    assert (options.first_date, options.last_date) == (
        date(2024, 2, 1),
        date(2024, 6, 30),
    )
    argv = "load --source a --warehouse b --conf x=1 y=a=b --conf z=3".split()
    assert build_parser().parse_args(argv).conf == {"x": "1", "y": "a=b", "z": "3"}


@pytest.mark.parametrize("option", ["--write-mode upsert", "--file-names orders.csv"])
def test_rejects_malformed_option(option):
    with pytest.raises(SystemExit):
        build_parser().parse_args(f"load --source a --warehouse b {option}".split())


def test_warehouse_lifecycle_end_to_end(spark, run, warehouse, shop_dir, tmp_path):
    base = warehouse.base
    feed_path = f"{shop_dir}/change_feed.parquet"
    source = write_csv_export(tmp_path / "export", shop.TABLES)
    run(
        "refresh", source=source, warehouse=base, partition_by="daily_sales.order_month"
    )
    series = run("report", "daily-gmv-series", data_dir=base)
    assert_matches_sql(series, plain_sql("daily_gmv_series"), shop_dir)
    reconciliation = run("audit", "mart-reconciliation", data_dir=base)
    assert_matches_sql(reconciliation, plain_sql("mart_reconciliation"), shop_dir)

    run("share-marts", warehouse=base)
    run("update", feed=feed_path, warehouse=base)
    restatements = run("restatements", warehouse=base, since_version=1)
    assert_matches_sql(restatements, plain_sql("daily_sales_restatements"), shop_dir)
    run("compact", warehouse=base, tables="raw_orders")
    order_count = run(
        "sql", warehouse=base, query="SELECT count(*) AS n FROM shop_staging_stg_orders"
    )
    assert collect_sorted_rows(order_count) == [(8,)]
    unused_folders = run("unused-folders", warehouse=base, keep_versions=1)
    assert ("raw_orders",) in collect_sorted_rows(unused_folders, "table_name")

    shared_df = spark.table("shop_marts.daily_sales").drop("order_month")
    assert_matches_sql(shared_df, plain_sql("daily_sales_after_feed"), shop_dir)


def test_failed_check_exits_with_status_1_and_can_be_audited(
    spark, run, stocked, capsys
):
    sellers = [shop.make_seller(None, "AA"), shop.make_seller("s1", "BB")]
    stocked.raw(SELLERS.name).append(make_raw_df(spark, SELLERS, sellers))
    base = stocked.base
    assert main(["build", "--warehouse", base], spark) == 1
    assert "skipped" in capsys.readouterr().out
    assert (SELLERS.name, "seller_id", 5, 1, False) in collect_sorted_rows(
        run("null-keys", warehouse=base)
    )
    assert collect_sorted_rows(run("repeated-keys", warehouse=base)) == [
        (SELLERS.name, "seller_id", "s1", 2)
    ]
    assert len(run("raw-tables", warehouse=base)) == 9


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("load", "needs a staging location"),
        ("refresh", "absent does not exist"),
        ("refresh --only staging", "give the id of its run"),
        ("refresh --partition-by order_month", "is not <table>.<column>"),
    ],
)
def test_invalid_request_exits_with_status_2(
    spark, warehouse, caplog, command, complaint
):
    path_args = ["--source", f"{warehouse.base}/absent", "--warehouse", warehouse.base]
    assert main([*command.split(), *path_args], spark) == 2
    assert complaint in caplog.text


def test_streams_change_feed_and_builds_order_history(
    spark, run, warehouse, shop_dir, tmp_path
):
    base = warehouse.base
    inbox = str(tmp_path / "inbox")
    make_feed_df(spark, shop.FEED).write.parquet(inbox)
    run("adopt", source=shop_dir, warehouse=base)
    run("stream", job="merge", inbox=inbox, warehouse=base, files_per_batch=5)
    assert warehouse.raw("raw_orders").row_count() == 8
    run("order-history", feed=inbox, warehouse=base)
    orders = run("orders-as-of", warehouse=base, moment="2024-07-01T10:59")
    assert (
        dict(collect_sorted_rows(orders, "order_id", "order_status"))["o3"] == "created"
    )
    assert (
        main(["orders-as-of", "--warehouse", base, "--moment", "2024-01-08"], spark)
        == 2
    )


def test_landed_files_are_inspected_and_loaded(run, warehouse, tmp_path):
    files = {
        "1/raw_order_items.csv": "order_id,price\na,free\n",
        "1/raw_sellers.csv": "a\n1\n",
    }
    base = warehouse.base
    landing_dir = write_files(tmp_path / "landing", files)
    assert len(run("landed-files", landing=landing_dir)) == 9
    assert len(run("landed-types", landing=landing_dir)) == 12
    assert len(run("landed-errors", landing=landing_dir, warehouse=base)) == 1
    load_options = {"load_mode": "direct", "tables": "raw_sellers"}
    load_results = run(
        "load", "--drops", source=landing_dir, warehouse=base, **load_options
    )
    assert collect_sorted_rows(load_results) == [("1", "raw_sellers", 1, 0)]
    run("watch", landing=landing_dir, table="raw_order_items", warehouse=base)
    assert collect_sorted_rows(warehouse.raw("raw_order_items").read()) == [
        ("a", "free")
    ]
