"""Tests that hot key detection runs once per raw table version and skips keys validated as unique."""

import pytest

from martwright.models import key_statistics
from martwright.models.key_statistics import stored_hot_keys
from martwright.models.snapshot import Snapshot
from martwright.operators.skew import find_hot_keys
from martwright.plans.build import build_models
from martwright.schema import ORDERS
from martwright.storage.table import Table
from tests import shop
from tests.support import make_raw_df


@pytest.fixture
def scans(monkeypatch):
    """Record the key columns of each hot key scan."""
    scanned_columns = []

    def spy_find_hot_keys(df, keys):
        scanned_columns.append(list(keys))
        return find_hot_keys(df, keys)

    monkeypatch.setattr(key_statistics, "find_hot_keys", spy_find_hot_keys)
    return scanned_columns


def test_stored_hot_keys_match_fresh_scan(spark, tmp_path, scans, set_conf):
    table = Table(spark, str(tmp_path / "lines"))
    skewed_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS skewed"
    table.replace(spark.range(30_000).selectExpr(skewed_expr, "string(id) AS even"))
    df, keys = table.read(), ["skewed", "even"]
    expected = find_hot_keys(df, keys)
    assert {key: set(hot_keys) for key, hot_keys in expected.items()} == {
        "skewed": {"hot", None}
    }

    assert stored_hot_keys(table, 1, df, keys) == expected
    assert stored_hot_keys(Table(spark, table.path), 1, df, keys) == expected
    assert scans == [keys] and table.unused_folders() == []

    set_conf("spark.sql.shuffle.partitions", 16)
    assert stored_hot_keys(table, 1, df, keys) == find_hot_keys(df, keys) != expected


def test_build_scans_only_unvalidated_keys_of_new_versions(stocked, as_if_large, scans):
    assert not build_models(stocked).failures
    assert sorted(scans) == [
        ["customer_id"],
        ["order_id", "product_id", "seller_id"],
        ["product_category_name"],
    ]

    scans.clear()
    duplicate_df = make_raw_df(
        stocked.spark, ORDERS, [shop.make_order("o1", "c1", "2024-05-05")]
    )
    stocked.raw(ORDERS.name).append(duplicate_df)
    assert build_models(stocked).failures
    Snapshot.latest(stocked).enrich_all()
    assert scans == [["order_id", "customer_id"]]
