"""Declarative data tests: not-null, and uniqueness of single or composite keys."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.arithmetic import count_or_zero
from martwright.operators.frames import union_by_name


class Rule(StrEnum):
    NOT_NULL = "not_null"
    UNIQUE = "unique"


@dataclass(frozen=True)
class Check:
    """A rule that the `columns` of the model or table named `relation` must satisfy."""

    rule: Rule
    relation: str
    columns: tuple[str, ...]

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    @property
    def name(self) -> str:
        return f"{self.rule}:{self.relation}.{self.column_name}"


def not_null(relation: str, column: str) -> Check:
    """Create a check that counts one failure per row in which the column is null."""
    return Check(Rule.NOT_NULL, relation, (column,))


def unique(relation: str, *columns: str) -> Check:
    """Create a check that counts one failure per duplicate key, ignoring keys containing nulls."""
    return Check(Rule.UNIQUE, relation, columns)


def run_checks(
    relations: Mapping[str, DataFrame], checks: Iterable[Check]
) -> DataFrame:
    """Return one row per check: test, table_name, column_name, rows_checked, failures and passed.

    A relation is scanned once per unique check, with its null counts computed in the first scan.
    Only the tested columns are read, so no other column is cast.
    """
    checks = list(checks)
    result_dfs = []
    for name in dict.fromkeys(check.relation for check in checks):
        not_null_checks = [
            c for c in checks if c.relation == name and c.rule is Rule.NOT_NULL
        ]
        unique_checks = [
            c for c in checks if c.relation == name and c.rule is Rule.UNIQUE
        ]
        first_check, *remaining_checks = unique_checks or [None]
        result_dfs.append(
            _count_failures(relations[name], not_null_checks, first_check)
        )
        result_dfs.extend(
            _count_failures(relations[name], [], check) for check in remaining_checks
        )
    return union_by_name(result_dfs).withColumn("passed", F.col("failures") == 0)


def find_null_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return (test, row as JSON) for each not-null check and each row that fails it."""
    failure_exprs = [
        f"if({check.column_name} IS NULL, '{check.name}', NULL)" for check in checks
    ]
    return df.filter(
        " OR ".join(f"{check.column_name} IS NULL" for check in checks)
    ).select(
        F.expr(f"explode(array_compact(array({', '.join(failure_exprs)})))").alias(
            "test"
        ),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the values that fail a unique check on `columns`, with their `occurrences`."""
    counts_df = (
        df.filter(_not_null_predicate(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts_df.filter("occurrences > 1")


def _count_failures(
    df: DataFrame, not_null_checks: Sequence[Check], unique_check: Check | None
) -> DataFrame:
    failure_columns = {
        check: f"nulls_{index}" for index, check in enumerate(not_null_checks)
    }
    counts = [F.count("*").alias("rows_checked")]
    counts += [
        F.count_if(F.isnull(c.column_name)).alias(name)
        for c, name in failure_columns.items()
    ]
    totals_df = df.groupBy(*(unique_check.columns if unique_check else ())).agg(*counts)
    if unique_check:
        sums = [
            count_or_zero(F.sum(name)).alias(name)
            for name in ["rows_checked", *failure_columns.values()]
        ]
        duplicate_count = F.expr(
            f"count_if(rows_checked > 1 AND {_not_null_predicate(unique_check.columns)}) AS repeated"
        )
        totals_df = totals_df.agg(*sums, duplicate_count)
        failure_columns[unique_check] = "repeated"
    stack_args = ", ".join(
        f"'{check.name}', '{check.relation}', '{check.column_name}', rows_checked, {failure_column}"
        for check, failure_column in failure_columns.items()
    )
    columns = "test, table_name, column_name, rows_checked, failures"
    return totals_df.selectExpr(
        f"stack({len(failure_columns)}, {stack_args}) AS ({columns})"
    )


def _not_null_predicate(columns: Sequence[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)
