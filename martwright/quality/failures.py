"""Collect the rows and values that fail data tests, to help with fixing the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from martwright.operators.frames import union_by_name
from martwright.quality.checks import (
    Check,
    find_null_rows,
    find_duplicate_values,
    run_checks,
)
from martwright.storage.warehouse import Warehouse

NULL_FAILURES = "not_null_failures"


def audit_not_null(
    warehouse: Warehouse, relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run not-null checks, write the failing rows to the audit layer, and return the results."""
    failure_dfs = [
        find_null_rows(
            relations[name], [check for check in checks if check.relation == name]
        )
        for name in dict.fromkeys(check.relation for check in checks)
    ]
    warehouse.audit(NULL_FAILURES).replace(union_by_name(failure_dfs))
    return run_checks(relations, checks).drop("test")


def find_duplicate_keys(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return the values that fail single-column unique checks, with their occurrence counts."""
    return union_by_name(
        find_duplicate_values(relations[check.relation], check.columns).selectExpr(
            f"'{check.relation}' AS table_name",
            f"'{check.column_name}' AS column_name",
            f"string({check.column_name}) AS key_value",
            "occurrences",
        )
        for check in checks
    )
