import pytest
from pyspark.errors import AnalysisException

from martwright.operators.frames import create_literal_df
from martwright.plans import build
from martwright.plans.build import audit_rebuild, build_models
from martwright.quality.checks import not_null, run_checks, unique
from martwright.quality.failures import (
    NULL_FAILURES,
    audit_not_null,
    find_duplicate_keys,
)
from martwright.quality.results import BUILD_RESULTS, RunFailed, Status
from martwright.schema import ITEMS, ORDERS
from tests import shop
from tests.support import make_raw_df, collect_sorted_rows


def append(warehouse, table, *rows):
    warehouse.raw(table.name).append(make_raw_df(warehouse.spark, table, rows))


def test_checks_count_nulls_and_duplicate_keys(spark, warehouse):
    values = [("a", 1), ("a", 2), ("a", 2), ("A", 1), ("", None), (None, 1), (None, 1)]
    relations = {"t": create_literal_df(spark, values, "k string, n int")}
    null_check = not_null("t", "k")
    unique_check = unique("t", "k")
    composite_check = unique("t", "k", "n")
    results = run_checks(relations, [null_check, unique_check, composite_check])
    assert collect_sorted_rows(results, "test", "rows_checked", "failures") == [
        ("not_null:t.k", 7, 2),
        ("unique:t.k", 7, 1),
        ("unique:t.k,n", 7, 1),
    ]
    assert collect_sorted_rows(find_duplicate_keys(relations, [unique_check])) == [
        ("t", "k", "a", 3)
    ]
    assert collect_sorted_rows(audit_not_null(warehouse, relations, [null_check])) == [
        ("t", "k", 7, 2, False)
    ]
    failed_rows = collect_sorted_rows(warehouse.audit(NULL_FAILURES).read())
    assert failed_rows == [("not_null:t.k", '{"k":null,"n":1}')] * 2


def test_failed_staging_check_preserves_last_good_tables(stocked, tmp_path):
    initial_report = build_models(stocked)
    assert len(initial_report.outcomes) == 28 and not initial_report.failures
    assert not list((tmp_path / "shop" / "shop_staging").rglob("*.parquet"))

    append(stocked, ORDERS, shop.make_order("o1", None, "2024-05-05"))
    assert stocked.staging(ORDERS.model).read().count() == 6
    assert collect_sorted_rows(audit_rebuild(stocked)) == [
        ("daily_sales", 2, "skipped", 4, 4),
        ("order_enriched", 2, "skipped", 8, 8),
        ("seller_performance", 2, "skipped", 3, 3),
        ("state_sales", 2, "skipped", 3, 3),
    ]
    results_table = stocked.audit(BUILD_RESULTS)
    assert results_table.note("failed")
    assert collect_sorted_rows(
        results_table.read().filter("status = 'fail'"), "node"
    ) == [
        ("not_null:stg_orders.customer_id",),
        ("unique:stg_orders.order_id",),
    ]


def test_failed_mart_check_fails_run_without_dropping_rows(stocked):
    append(stocked, ORDERS, shop.make_order("undated", "c1", None))
    report = build_models(stocked)
    assert report.failures == [("not_null:daily_sales.order_date", Status.FAIL, 1)]
    assert stocked.mart("daily_sales").row_count() == 5
    with pytest.raises(RunFailed, match="daily_sales.order_date"):
        report.raise_on_failure()


def test_conversion_error_fails_build(stocked):
    append(stocked, ITEMS, shop.make_order_item("o1", "9", "p1", "s1", "ten", "1"))
    with pytest.raises(Exception, match=r"cannot convert price to decimal: \[ten\]"):
        build_models(stocked)
    assert not stocked.intermediate("order_enriched").exists()


def test_missing_declared_column_fails_build(stocked):
    items_table = stocked.raw(ITEMS.name)
    items_table.replace(items_table.read().drop("price"))
    with pytest.raises(AnalysisException, match="`price` cannot be resolved"):
        build_models(stocked)


def test_row_appended_during_build_is_not_published_unvalidated(stocked, monkeypatch):
    original_build_staging = build.build_staging

    def build_staging_then_append(snapshot):
        outcomes = original_build_staging(snapshot)
        append(stocked, ORDERS, shop.make_order("o1", None, "2024-05-05"))
        return outcomes

    monkeypatch.setattr(build, "build_staging", build_staging_then_append)
    assert not build_models(stocked).failures
    assert stocked.intermediate("order_enriched").row_count() == 8
