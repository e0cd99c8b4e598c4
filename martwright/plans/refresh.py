"""The daily run: load the export, test staging, build the enriched table, build the marts."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_each
from martwright.models.enriched import ORDER_ENRICHED
from martwright.models.marts import MARTS
from martwright.models.snapshot import Snapshot
from martwright.operators.frames import create_literal_df
from martwright.plans.build import (
    build_enriched,
    build_mart,
    build_staging,
    get_output_tables,
    get_skipped_outcomes,
)
from martwright.plans.ingest import LoadOptions, CommitMarker, WriteMode, load_folder
from martwright.quality.results import Outcome, Report, Status, store_report
from martwright.storage.journal import CommitLog
from martwright.storage.segment import DEFAULT_LAYOUT, Layout
from martwright.storage.warehouse import Layer, Warehouse

LOAD, STAGING = "load", "staging"
_MARTS = {mart.name: mart for mart in MARTS}

# Steps grouped by phase. A phase's steps run concurrently once the previous phase has succeeded.
PHASES = ((LOAD,), (STAGING,), (ORDER_ENRICHED,), tuple(_MARTS))
STEPS = tuple(step for phase in PHASES for step in phase)


def refresh(
    spark: SparkSession,
    source_folder: str,
    output_base: str,
    write_mode: WriteMode = WriteMode.REPLACE,
    run_id: str | None = None,
    table_modes: Mapping[str, WriteMode] | None = None,
) -> Report:
    """Run the full daily pipeline, or resume the run identified by `run_id`.

    Returns the row counts and test results, and raises `RunFailed` if a test failed. In merge
    mode, the geolocation table needs an override in `table_modes` because it has no merge key.
    """
    options = LoadOptions(
        write_mode,
        staging_location=default_staging_path(output_base),
        table_modes=table_modes or {},
    )
    warehouse = Warehouse(spark, output_base)
    return DailyRun(warehouse, source_folder, options, run_id or uuid4().hex).run()


def default_staging_path(output_base: str) -> str:
    """Return the default staging directory, located alongside the warehouse layers."""
    return f"{output_base}/incoming"


@dataclass(frozen=True)
class DailyRun:
    """A run that can stop at any point and be resumed by another process with the same `run_id`.

    All progress is persisted in the warehouse: the run's ledger records completed steps, and each
    table's metadata records the attempt that wrote it. The ledger also pins the table versions
    that were tested. Later steps read only those versions, so rows that arrive mid-run are left
    for the next run. See `build_models` for `layouts` and `sources`.
    """

    warehouse: Warehouse
    source_folder: str
    options: LoadOptions
    run_id: str
    layouts: Mapping[str, Layout] = field(default_factory=dict)
    sources: Collection[str] | None = None

    def run(self, until: str | None = None) -> Report:
        """Run the pending steps, stopping after the phase that contains `until` if it is given."""
        phases = PHASES[: _get_phase_index(until) + 1] if until else PHASES
        ledger = self._start_attempt()
        for phase in phases:
            pending_steps = [step for step in phase if step not in ledger.steps]
            run_each(
                self.warehouse.spark, lambda step: self._do(step, ledger), pending_steps
            )
            if ledger.report(phase).failures:
                break
        return self._conclude(ledger)

    def rerun(self, step: str) -> Report:
        """Rerun a single step. All upstream phases must have succeeded.

        Downstream phases are reset to pending because they depend on the step's previous output.
        """
        upstream_steps = [
            s for phase in PHASES[: _get_phase_index(step)] for s in phase
        ]
        ledger = self._start_attempt()
        if pending_steps := [s for s in upstream_steps if s not in ledger.steps]:
            raise ValueError(f"cannot run {step} before {', '.join(pending_steps)}")
        ledger.report(upstream_steps).raise_on_failure()
        ledger.reopen(
            [
                step,
                *(s for phase in PHASES[_get_phase_index(step) + 1 :] for s in phase),
            ]
        )
        self._do(step, ledger)
        return self._conclude(ledger)

    def published_tables(self) -> DataFrame:
        """Return the tables written by this run, each with its attempt number and row count."""
        spark = self.warehouse.spark
        tables = [
            *self.warehouse.contents(Layer.RAW).values(),
            *get_output_tables(self.warehouse),
        ]
        rows = run_each(
            spark,
            lambda table: (table.name, table.note(self._note_name), table.row_count()),
            [table for table in tables if table.note(self._note_name)],
        )
        return create_literal_df(
            spark, rows, "table_name string, attempt int, row_count bigint"
        )

    @property
    def _note_name(self) -> str:
        return f"run:{self.run_id}"

    def _start_attempt(self) -> "_Ledger":
        run_dir = f"{self.warehouse.folder(Layer.AUDIT)}/runs/{self.run_id}"
        commit_log = CommitLog(self.warehouse.spark, run_dir)
        state = commit_log.latest() or {"attempt": 0, "steps": {}, "versions": {}}
        ledger = _Ledger(
            commit_log, state["attempt"] + 1, state["steps"], state["versions"]
        )
        ledger.save()
        return ledger

    def _do(self, step: str, ledger: "_Ledger") -> None:
        commit_marker = CommitMarker(self._note_name, ledger.attempt)
        layout = self.layouts.get(step, DEFAULT_LAYOUT)
        enriched = self.warehouse.intermediate(ORDER_ENRICHED)
        versions = {}
        if step == LOAD:
            loads = load_folder(
                self.warehouse, self.source_folder, self.options, commit_marker
            )
            outcomes = [
                Outcome(load.table_name, Status.LOADED, load.rows_loaded)
                for load in loads
            ]
        elif step == STAGING:
            snapshot = Snapshot.latest(self.warehouse, self.sources)
            outcomes = build_staging(snapshot)
            versions = snapshot.versions
        elif step == ORDER_ENRICHED:
            validated_snapshot = Snapshot(self.warehouse, ledger.versions[STAGING])
            outcomes = build_enriched(validated_snapshot, layout, commit_marker.notes)
            versions = {enriched.name: enriched.version().number}
        else:
            enriched_df = enriched.read(ledger.versions[ORDER_ENRICHED][enriched.name])
            outcomes = build_mart(
                self.warehouse, _MARTS[step], enriched_df, layout, commit_marker.notes
            )
        ledger.finish(step, outcomes, versions)

    def _conclude(self, ledger: "_Ledger") -> Report:
        if ledger.report([STAGING]).failures:
            outcomes = [
                *ledger.report([LOAD, STAGING]).outcomes,
                *get_skipped_outcomes(),
            ]
        else:
            outcomes = ledger.report(STEPS).outcomes
        self.warehouse.repoint_shared_marts()
        report = store_report(self.warehouse, outcomes)
        report.raise_on_failure()
        return report


@dataclass
class _Ledger:
    """Run state: the attempt number, and each completed step's outcomes and pinned versions."""

    journal: CommitLog
    attempt: int
    steps: dict[str, Sequence[Sequence]]
    versions: dict[str, Mapping[str, int]]
    lock: Lock = field(default_factory=Lock)

    def finish(
        self, step: str, outcomes: Sequence[Outcome], versions: Mapping[str, int]
    ) -> None:
        with self.lock:
            self.steps[step], self.versions[step] = outcomes, versions
            self.save()

    def reopen(self, steps: Sequence[str]) -> None:
        for step in self.steps.keys() & steps:
            del self.steps[step], self.versions[step]
        self.save()

    def save(self) -> None:
        progress = {"steps": self.steps, "versions": self.versions}
        self.journal.append({"attempt": self.attempt, **progress})

    def report(self, steps: Sequence[str]) -> Report:
        outcomes = [outcome for step in steps for outcome in self.steps.get(step, [])]
        return Report(
            [Outcome(node, Status(status), count) for node, status, count in outcomes]
        )


def _get_phase_index(step: str) -> int:
    for index, phase in enumerate(PHASES):
        if step in phase:
            return index
    raise ValueError(f"unknown step {step}; the steps are {', '.join(STEPS)}")
