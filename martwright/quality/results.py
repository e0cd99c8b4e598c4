"""Run results: the tables loaded, the models built and the status of each declared test."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from martwright.operators.frames import create_literal_df
from martwright.quality.checks import run_checks
from martwright.quality.declared import MART_CHECKS, STAGING_CHECKS
from martwright.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILD_RESULTS = "build_results"


class Status(StrEnum):
    LOADED = "loaded"
    BUILT = "built"
    PASS = "pass"
    FAIL = "fail"
    SKIPPED = "skipped"


class Outcome(NamedTuple):
    """The result for a table, model or test. `n` is the row count, or a test's failure count."""

    node: str
    status: Status
    n: int | None = None


@dataclass(frozen=True)
class Report:
    outcomes: Sequence[Outcome]

    @property
    def failures(self) -> list[Outcome]:
        return [outcome for outcome in self.outcomes if outcome.status == Status.FAIL]

    def frame(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark, self.outcomes, "node string, status string, n bigint"
        )

    def raise_on_failure(self) -> None:
        if self.failures:
            raise RunFailed(self)


class RunFailed(RuntimeError):
    """Raised when at least one data test fails."""

    def __init__(self, report: Report):
        super().__init__(
            "failed tests: " + ", ".join(f"{o.node} ({o.n})" for o in report.failures)
        )
        self.report = report


def check_model(name: str, df: DataFrame) -> list[Outcome]:
    """Count a model's rows and run its declared tests in one pass, then log the outcomes."""
    checks = [
        check for check in (*STAGING_CHECKS, *MART_CHECKS) if check.relation == name
    ]
    results = run_checks({name: df}, checks).collect() if checks else []
    row_count = results[0].rows_checked if results else df.count()
    outcomes = [Outcome(name, Status.BUILT, row_count), *map(_test_outcome, results)]
    for outcome in outcomes:
        level = logging.ERROR if outcome.status is Status.FAIL else logging.INFO
        log.log(level, "%s: %s (%d)", *outcome)
    return outcomes


def store_report(warehouse: Warehouse, outcomes: Iterable[Outcome]) -> Report:
    """Write the outcomes to the audit layer. Earlier builds are retained as table versions."""
    report = Report(list(outcomes))
    warehouse.audit(BUILD_RESULTS).replace(
        report.frame(warehouse.spark), notes={"failed": bool(report.failures)}
    )
    return report


def _test_outcome(result: Row) -> Outcome:
    return Outcome(
        result.test, Status.PASS if result.passed else Status.FAIL, result.failures
    )
