"""Non-blocking audits of grain, referential integrity, timestamp order and spelling variants."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.concurrency import run_each
from martwright.functions.dates import elapsed_seconds
from martwright.operators.frames import union_by_name
from martwright.operators.keyed import KeySet
from martwright.quality.checks import Check, find_duplicate_values
from martwright.storage.scratch import ScratchDir


class ForeignKey(NamedTuple):
    """A column `key` in the `child` table that should reference a row in the `parent` table."""

    child: str
    key: str
    parent: str


# The foreign keys used in the joins that build the enriched table.
ENRICHMENT_FOREIGN_KEYS = (
    ForeignKey("raw_order_items", "order_id", "raw_orders"),
    ForeignKey("raw_order_payments", "order_id", "raw_orders"),
    ForeignKey("raw_order_reviews", "order_id", "raw_orders"),
    ForeignKey("raw_orders", "customer_id", "raw_customers"),
    ForeignKey("raw_order_items", "product_id", "raw_products"),
    ForeignKey("raw_order_items", "seller_id", "raw_sellers"),
    ForeignKey("raw_products", "product_category_name", "raw_category_translation"),
)

# Maps each rule to two timestamp columns, of which the second must not precede the first.
TIMELINE_RULES = {
    "approved_before_purchase": ("order_purchase_timestamp", "order_approved_at"),
    "shipped_before_approval": ("order_approved_at", "order_delivered_carrier_date"),
    "delivered_before_shipping": (
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
    "delivered_before_purchase": (
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    ),
}


def find_grain_violations(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return the duplicate grain keys, with `row_count` and `distinct_rows`.

    One distinct row means exact duplicates; more than one means conflicting rows. Duplicate keys
    are found from the grain columns alone, so only their rows are shuffled with all columns.
    """
    duplicate_keys = KeySet(
        find_duplicate_values(df, grain), grain, ScratchDir(df.sparkSession)
    )
    return (
        duplicate_keys.select(df)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*grain)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def build_grain_report(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Report grain violations. Each grain is a string column plus at most one integer column."""

    def report_violations(check: Check) -> DataFrame:
        text_key, numeric_key = (*check.columns, "bigint(NULL)")[:2]
        return find_grain_violations(models[check.relation], check.columns).selectExpr(
            f"'{check.relation}' AS model",
            f"{text_key} AS key_text",
            f"{numeric_key} AS key_number",
            "row_count",
            "distinct_rows",
        )

    return union_by_name(
        run_each(models[checks[0].relation].sparkSession, report_violations, checks)
    )


def build_orphan_report(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Count the null keys, orphan rows and distinct orphan keys for each foreign key."""
    return union_by_name(
        _count_orphans(tables[fk.child], tables[fk.parent], fk) for fk in foreign_keys
    )


def find_timeline_violations(orders_df: DataFrame) -> DataFrame:
    """Return one row per order row and violated `rule`, with the gap between the timestamps."""
    violations = [
        F.when(
            F.col(end_column) < F.col(start_column),
            F.struct(
                F.lit(rule).alias("rule"),
                elapsed_seconds(end_column, start_column).alias("gap_seconds"),
            ),
        )
        for rule, (start_column, end_column) in TIMELINE_RULES.items()
    ]
    missing_delivery_date = F.when(
        F.expr("order_status = 'delivered' AND order_delivered_customer_date IS NULL"),
        F.expr("struct('delivered_without_date' AS rule, bigint(NULL) AS gap_seconds)"),
    )
    return (
        orders_df.select(
            "order_id",
            F.explode(F.array(*violations, missing_delivery_date)).alias("finding"),
        )
        .filter("finding IS NOT NULL")
        .select("order_id", "finding.*")
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the values that are spelling variants of a more frequent value.

    Variants differ only in case, accents, Unicode normalization form or surrounding spaces. The
    marts compare strings exactly, so each variant ends up in a separate group.
    """
    spellings_df = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
    )
    collation_key = F.collate(F.trim("spelling"), "UNICODE_CI_AI")
    window = Window.partitionBy("column_name", collation_key).orderBy(
        F.desc("row_count"), "spelling"
    )
    return spellings_df.select(
        "*",
        F.first("spelling").over(window).alias("usual_spelling"),
        F.first("row_count").over(window).alias("usual_rows"),
    ).filter("spelling != usual_spelling")


def _count_orphans(
    child_df: DataFrame, parent_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    # Union and group instead of joining, so that hot keys are partially aggregated in each task.
    keys_df = union_by_name(
        [
            child_df.selectExpr(f"{fk.key} AS key", "1 AS children", "false AS known"),
            parent_df.selectExpr(f"{fk.key} AS key", "0 AS children", "true AS known"),
        ]
    )
    key_counts_df = keys_df.groupBy("key").agg(
        F.sum("children").alias("children"), F.bool_or("known").alias("known")
    )
    is_orphan = "key IS NOT NULL AND NOT known"
    return key_counts_df.selectExpr(
        f"'{fk.child}' AS child_table",
        f"'{fk.key}' AS key_column",
        f"'{fk.parent}' AS parent_table",
        "coalesce(sum(children), 0) AS rows_checked",
        "coalesce(sum(children) FILTER (WHERE key IS NULL), 0) AS null_keys",
        f"coalesce(sum(children) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
    )
