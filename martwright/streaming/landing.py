"""Streaming ingestion of CSV files from a landing directory, with downstream mart updates."""

import logging
from collections.abc import Sequence
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.concurrency import run_each
from martwright.models.snapshot import Snapshot
from martwright.operators.frames import union_by_name
from martwright.plans.incremental import update_if_tests_pass
from martwright.plans.ingest import DROP_COLUMN
from martwright.schema import RawTable
from martwright.sources.csv_files import read_csv
from martwright.sources.discovery import CSV_SUFFIX
from martwright.storage.files import FileSystem, is_hidden, escape_glob
from martwright.storage.scratch import ScratchDir
from martwright.storage.table import CommitMetadata
from martwright.storage.warehouse import Warehouse
from martwright.streaming.runner import UNLIMITED_FILE_AGE, BatchMarker, start

log = logging.getLogger(__name__)

MAX_FILES_PER_BATCH = 32
# How often a running watcher polls the hidden directories that Spark's file source ignores.
LISTING_INTERVAL_SECONDS = 60


class LandingWatcher:
    """Appends every `<table>.csv` file that arrives at any depth under `landing` exactly once.

    Each file is read in parallel with its own header, as in a batch load. Files must be placed
    atomically, by rename. With `build`, new rows are then tested and propagated to the marts; if a
    test fails, the marts are left unchanged and the stored report records the failure.

    The stream contains only file paths. It ignores hidden directories such as `_resent` or `.late`,
    so those are listed separately and their loaded files are tracked in the commit metadata.
    """

    def __init__(
        self, warehouse: Warehouse, landing: str, table: RawTable, build: bool = False
    ):
        self._warehouse = warehouse
        self._stored = warehouse.raw(table.name)
        self._build = build
        self._files = FileSystem(warehouse.spark, landing)
        self._root = self._files.qualified(landing)
        self._file_name = table.name + CSV_SUFFIX
        self._refused: Snapshot | None = None
        self._writing = RLock()

    def run(self, interval: str | None = None) -> None:
        """Run until stopped or, if no `interval` is given, until all available files are loaded."""
        query = self.start(interval)
        try:
            while not query.awaitTermination(LISTING_INTERVAL_SECONDS):
                self.load_overlooked()
        finally:
            query.stop()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Load the files in hidden directories, then start the streaming query."""
        self.load_overlooked()
        paths_df = (
            self._warehouse.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp_ltz, length bigint, content binary"
            )
            .options(
                recursiveFileLookup=True,
                pathGlobFilter=self._file_name,
                maxFilesPerTrigger=MAX_FILES_PER_BATCH,
                maxFileAge=UNLIMITED_FILE_AGE,
            )
            .load(escape_glob(self._root))
            .select("path")
        )
        return start(
            self._warehouse,
            f"landing_{self._stored.name}",
            paths_df,
            self._handle,
            interval,
        )

    def load_overlooked(self) -> None:
        metadata_key = f"overlooked:{self._root}"
        matching_paths = (
            e.path for e in self._files.walk(self._root) if e.name == self._file_name
        )
        hidden_paths = set(filter(self._is_overlooked, matching_paths))
        with self._writing:
            while pending := sorted(
                hidden_paths.difference(loaded := self._stored.note(metadata_key, []))
            ):
                paths = pending[:MAX_FILES_PER_BATCH]
                self._append(paths, {metadata_key: [*loaded, *paths]})
            self._carry_on()

    def _handle(self, batch_df: DataFrame, mark: BatchMarker) -> None:
        paths = [
            row.path for row in batch_df.collect() if not self._is_overlooked(row.path)
        ]
        with self._writing:
            if paths and not mark.is_in(self._stored):
                self._append(paths, mark.notes)
            self._carry_on()

    def _append(self, paths: Sequence[str], commit_metadata: CommitMetadata) -> None:
        spark = self._warehouse.spark

        def read_file(path: str) -> DataFrame:
            drop_name = F.lit(self._names_in(path)[0])
            return read_csv(spark, path, scratch).withColumn(DROP_COLUMN, drop_name)

        with ScratchDir(spark) as scratch:
            self._stored.append(
                union_by_name(run_each(spark, read_file, paths)), notes=commit_metadata
            )

    def _carry_on(self) -> None:
        """Update stale models, including after a crash, once all source tables exist."""
        if not self._build:
            return
        latest_snapshot = Snapshot.latest(self._warehouse)
        is_processed = latest_snapshot in (
            Snapshot.enriched(self._warehouse),
            self._refused,
        )
        if all(latest_snapshot.versions.values()) and not is_processed:
            if failures := update_if_tests_pass(self._warehouse).failures:
                log.error(
                    "tests failed after a landing: %s",
                    ", ".join(f.node for f in failures),
                )
                self._refused = latest_snapshot

    def _is_overlooked(self, path: str) -> bool:
        return any(map(is_hidden, self._names_in(path)))

    def _names_in(self, path: str) -> list[str]:
        return path.removeprefix(f"{self._root}/").split("/")
