"""Tests for CSV ingestion. The malformed files are synthetic test data."""

import pytest

from martwright.plans.ingest import (
    LoadMode,
    LoadOptions,
    TableLoad,
    WriteMode,
    load_drops,
    load_folder,
    quarantine_name,
    read_loaded,
)
from martwright.plans.load_audit import audit_columns, audit_tables
from martwright.quality.landed import find_cast_failures, infer_schemas
from martwright.schema import ITEMS, SELLERS
from tests.support import collect_sorted_rows, write_files


@pytest.fixture
def options(tmp_path):
    return lambda *modes: LoadOptions(
        *modes, staging_location=str(tmp_path / "staging")
    )


@pytest.fixture
def land(tmp_path):
    return lambda files: write_files(tmp_path / "landing zone é", files)


def test_staged_load_requires_staging_location():
    with pytest.raises(ValueError, match="needs a staging location"):
        LoadOptions()


def test_folder_without_csv_files_raises(warehouse, land, options):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        load_folder(warehouse, land({"notes.txt": "soon"}), options())


@pytest.mark.parametrize("load_mode", LoadMode)
def test_replace_is_idempotent(warehouse, land, options, load_mode):
    folder = land({"Carriers.csv": "Code,Remark\n007,é🙂\n007,N/A\n"})
    for _ in range(2):
        (load,) = load_folder(warehouse, folder, options(WriteMode.REPLACE, load_mode))
    assert (load.table_name, load.rows_loaded) == ("carriers", 2)
    assert collect_sorted_rows(audit_columns(warehouse)) == [
        ("carriers", "code", 2, 0, 6),
        ("carriers", "remark", 2, 1, 2),
    ]


def test_file_drop_replaces_only_tables_it_contains(warehouse, land, options):
    files = {
        "1/raw_orders.csv": "order_id,x\na,\n",
        "1/raw_sellers.csv": "seller_id\ns\n",
        "2/raw_sellers.csv": "z,a\n",
        "3/upload.log": "",
    }
    load_drops(warehouse, land(files), options())
    assert collect_sorted_rows(audit_tables(warehouse)) == [
        ("raw_orders", "1", 1, "order_id,x", 1),
        ("raw_sellers", "2", 0, "a,z", 0),
    ]


def test_malformed_file_fails_entire_file_drop(warehouse, land, options):
    files = {
        "1/raw_sellers.csv": "seller_id\nold\n",
        "2/raw_sellers.csv": "seller_id\nnew\n",
        "2/raw_orders.csv": "order_id\na,surplus\n",
        "3/raw_sellers.csv": "seller_id\nnewer\n",
    }
    with pytest.raises(Exception, match="surplus fields"):
        load_drops(warehouse, land(files), options())
    assert collect_sorted_rows(warehouse.raw("raw_sellers").read()) == [("old",)]
    assert not warehouse.raw("raw_orders").exists()


def test_append_handles_schema_drift_and_loads_each_file_drop_once(
    warehouse, land, options
):
    append_options = options(WriteMode.APPEND)
    load_drops(
        warehouse,
        land({"1/raw_sellers.csv": "seller_id,seller_city\na,x\n"}),
        append_options,
    )
    landing_dir = land({"2/raw_sellers.csv": "extra,SELLER_STATE,seller_id\n?,AA,a\n"})
    assert load_drops(warehouse, landing_dir, append_options) == [
        TableLoad("2", "raw_sellers", 1)
    ]
    assert collect_sorted_rows(read_loaded(warehouse, SELLERS)) == [
        ("1", "a", None, "x", None),
        ("2", "a", None, None, "AA"),
    ]


def test_files_spark_treats_as_hidden_are_loaded_once(warehouse, land, options):
    files = {
        "1/_extra.csv": 'a\n"two\nlines"\n',
        "1/.late/.dotted.csv": "a\n2\n",
        "1/_parts.csv/part-0.csv": "a\n3\n",
        "1/_parts.csv/_SUCCESS": "done",
        "1/ok.csv": "a\n4\n",
    }
    for _ in range(2):
        load_drops(warehouse, land(files), options(WriteMode.APPEND))
    assert {
        table.name: collect_sorted_rows(table.read()) for table in warehouse.tables()
    } == {
        "_extra": [("two\nlines",)],
        ".dotted": [("2",)],
        "_parts": [("3",)],
        "ok": [("4",)],
    }


def test_late_file_drop_is_appended_but_never_overwrites_newer_rows(warehouse, land):
    def make_drop_files(name):
        return {
            f"{name}/raw_{entity}s.csv": f"{entity}_id\n{name}\n"
            for entity in ("seller", "order")
        }

    options = LoadOptions(
        load_mode=LoadMode.DIRECT, table_modes={"raw_orders": WriteMode.APPEND}
    )
    load_drops(warehouse, land(make_drop_files("2")), options)
    with pytest.raises(ValueError, match="later drops already are: 1/raw_sellers.csv$"):
        load_drops(
            warehouse, land(make_drop_files("1") | make_drop_files("3")), options
        )
    assert collect_sorted_rows(warehouse.raw("raw_orders").read()) == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert collect_sorted_rows(warehouse.raw("raw_sellers").read()) == [("3",)]


def test_merge_keeps_last_record_and_quarantines_null_keys(warehouse, land, options):
    header = "order_id,order_item_id,price\n"
    files = {
        "1/raw_order_items.csv": header + "a,1,10\na,2,20\na,2,21\nNA,3,30\n",
        "2/raw_order_items.csv": header + "a,1.0\n",
    }
    loads = load_drops(warehouse, land(files), options(WriteMode.MERGE))
    assert [load[2:] for load in loads] == [(3, 1), (1, 0)]
    merged = collect_sorted_rows(
        read_loaded(warehouse, ITEMS), "order_item_id", "price", "drop_name"
    )
    assert merged == [("1.0", None, "2"), ("2", "21", "1")]
    assert collect_sorted_rows(warehouse.audit(quarantine_name(ITEMS.name)).read()) == [
        (None, "3", "30", "1")
    ]


def test_file_name_and_write_mode_can_be_overridden_per_table(warehouse, land):
    folder = land({"Points 2024.csv": "a\n1\n", "raw_sellers.csv": "seller_id\ns\n"})
    options = LoadOptions(
        WriteMode.MERGE,
        LoadMode.DIRECT,
        table_modes={"raw_geolocation": WriteMode.APPEND},
        file_names={"raw_geolocation": "Points 2024.csv"},
    )
    for _ in range(2):
        load_folder(warehouse, folder, options)
    assert {table.name: table.row_count() for table in warehouse.tables()} == {
        "raw_geolocation": 2,
        "raw_sellers": 1,
    }


def test_merge_requires_declared_key(warehouse, land, options):
    with pytest.raises(ValueError, match="no key is declared"):
        load_folder(
            warehouse, land({"raw_geolocation.csv": "a\n1\n"}), options(WriteMode.MERGE)
        )


def test_inspecting_empty_file_list_returns_no_rows(spark, warehouse):
    assert infer_schemas(spark, []).isEmpty()
    assert find_cast_failures(warehouse, []).isEmpty()
