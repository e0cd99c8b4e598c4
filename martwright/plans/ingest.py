"""Ingest delivered CSV files into the raw layer."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently, run_each
from martwright.operators.frames import create_literal_df, with_missing_columns
from martwright.operators.keyed import get_latest_per_key
from martwright.schema import TABLES_BY_NAME, RawTable
from martwright.sources.csv_files import RECORD_ORDER, read_csv
from martwright.sources.discovery import Drop, SourceFile, discover, discover_drops
from martwright.storage.files import FileSystem
from martwright.storage.scratch import ScratchDir
from martwright.storage.segment import Segment
from martwright.storage.table import CommitMetadata, Table
from martwright.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Hidden column and commit metadata key that record which folder rows were loaded from.
DROP_COLUMN = "__drop"
LAST_DROP_KEY = "last_drop"

LOAD_AUDIT_SCHEMA = (
    "drop_name string, table_name string, rows_loaded bigint, rows_set_aside bigint"
)


class WriteMode(StrEnum):
    """How a file is written to its table. A merge upserts the last record for each key."""

    REPLACE = "replace"
    APPEND = "append"
    MERGE = "merge"


class LoadMode(StrEnum):
    """A staged load first converts all files in a folder to Parquet in a staging location, so
    one bad file blocks the whole folder. A direct load publishes each table as soon as it is read.
    """

    STAGED = "staged"
    DIRECT = "direct"


@dataclass(frozen=True)
class LoadOptions:
    """Load configuration. `tables` restricts the load to the named tables.

    `table_modes` and `file_names` override the write mode and file name per table.
    """

    write_mode: WriteMode = WriteMode.REPLACE
    load_mode: LoadMode = LoadMode.STAGED
    staging_location: str | None = None
    tables: Collection[str] | None = None
    table_modes: Mapping[str, WriteMode] = field(default_factory=dict)
    file_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.staged and not self.staging_location:
            raise ValueError("a staged load needs a staging location")

    @property
    def staged(self) -> bool:
        return LoadMode(self.load_mode) is LoadMode.STAGED

    def mode_of(self, table_name: str) -> WriteMode:
        return WriteMode(self.table_modes.get(table_name, self.write_mode))


class TableLoad(NamedTuple):
    """Audit record for one file. `rows_set_aside` counts rows quarantined for a null merge key."""

    drop_name: str
    table_name: str
    rows_loaded: int
    rows_set_aside: int = 0


class CommitMarker(NamedTuple):
    """Idempotency marker that a run commits to each table together with its rows."""

    name: str
    attempt: int

    @property
    def notes(self) -> CommitMetadata:
        return {self.name: self.attempt}

    @property
    def audit_note(self) -> str:
        """The commit metadata key under which a raw table stores this run's audit record."""
        return f"{self.name}:loaded"


def load_folder(
    warehouse: Warehouse,
    folder: str,
    options: LoadOptions,
    receipt: CommitMarker | None = None,
) -> list[TableLoad]:
    """Load each source file in `folder` into the raw table of the same name.

    Appends are skipped for tables that already have the `receipt` marker from any attempt, so an
    interrupted load can be retried safely and still reports all its tables.
    """
    drop = discover(warehouse.spark, folder, options.file_names)
    if not drop.selected:
        raise FileNotFoundError(f"no CSV file to load in {folder}")
    table_names, loads = [file.table_name for file in drop.selected], {}
    for name in table_names:
        if receipt and options.mode_of(name) is WriteMode.APPEND:
            if audit := warehouse.raw(name).note(receipt.audit_note):
                loads[name] = TableLoad(*audit)

    def should_load(file: SourceFile) -> bool:
        return file.table_name not in loads

    def build_commit_metadata(audit: TableLoad) -> CommitMetadata:
        return {**receipt.notes, receipt.audit_note: audit} if receipt else {}

    with ScratchDir(warehouse.spark) as scratch:
        loader = _Loader(
            warehouse, options, scratch, should_load, build_commit_metadata
        )
        loads |= {load.table_name: load for load in loader.load([drop])}
    return [loads[name] for name in table_names if name in loads]


def load_drops(
    warehouse: Warehouse, landing: str, options: LoadOptions
) -> list[TableLoad]:
    """Load the drop folders under `landing` in name order.

    Each table tracks the drops it has loaded from that location, so later calls load only new ones.
    A drop without source files is logged and skipped. A late-arriving drop is still appended, but
    must not replace or be merged over newer rows: such files are rejected and listed in a
    `ValueError` raised after all other files are loaded.
    """
    metadata_key = f"drops:{FileSystem(warehouse.spark, landing).qualified(landing)}"
    late_files = []

    def should_load(file: SourceFile) -> bool:
        loaded_drops = warehouse.raw(file.table_name).note(metadata_key, [])
        if file.drop_name in loaded_drops:
            return False
        is_newest = file.drop_name > max(loaded_drops, default="")
        if is_newest or options.mode_of(file.table_name) is WriteMode.APPEND:
            return True
        late_files.append(f"{file.drop_name}/{file.relative_path}")
        return False

    def build_commit_metadata(audit: TableLoad) -> CommitMetadata:
        return {
            metadata_key: [
                *warehouse.raw(audit.table_name).note(metadata_key, []),
                audit.drop_name,
            ]
        }

    with ScratchDir(warehouse.spark) as scratch:
        loader = _Loader(
            warehouse, options, scratch, should_load, build_commit_metadata
        )
        loads = loader.load(
            discover_drops(warehouse.spark, landing, options.file_names)
        )
    if late_files:
        raise ValueError(
            f"not loaded, as later drops already are: {', '.join(late_files)}"
        )
    return loads


def read_loaded(warehouse: Warehouse, table: RawTable) -> DataFrame:
    """Read a raw table's declared columns along with each row's `drop_name`."""
    stored_table = warehouse.raw(table.name)
    columns = [DROP_COLUMN, *table.columns]
    if stored_table.exists():
        df = stored_table.read(hidden=True)
    else:
        df = create_literal_df(warehouse.spark, [], table.text_schema)
    df = with_missing_columns(df, dict.fromkeys(columns, "string"))
    return df.select(*columns).withColumnRenamed(DROP_COLUMN, "drop_name")


def quarantine_name(table_name: str) -> str:
    """Return the name of the audit table for records quarantined by a merge into `table_name`."""
    return f"{table_name}_without_key"


class _ConvertedFile(NamedTuple):
    segment: Segment
    audit: TableLoad


@dataclass(frozen=True)
class _Loader:
    """Converts each drop's pending files to Parquet and publishes them using their write mode."""

    warehouse: Warehouse
    options: LoadOptions
    scratch: ScratchDir
    is_due: Callable[[SourceFile], bool]
    notes_for: Callable[[TableLoad], CommitMetadata]

    def load(self, drops: Sequence[Drop]) -> list[TableLoad]:
        spark = self.warehouse.spark
        files_per_drop = [self._due_files(drop) for drop in drops]
        loads = []
        if self.options.staged:
            # Later drops are converted while earlier ones are published.
            convert_all = partial(run_each, spark, self._convert)
            for converted in map_concurrently(spark, convert_all, files_per_drop):
                loads += run_each(spark, self._publish, converted)
        else:
            for files in files_per_drop:
                loads += run_each(
                    spark, lambda file: self._publish(self._convert(file)), files
                )
        return loads

    def _due_files(self, drop: Drop) -> list[SourceFile]:
        if not drop.selected:
            log.error("drop %s holds no source file", drop.name)
        elif drop.missing:
            log.warning("drop %s lacks %s", drop.name, ", ".join(drop.missing))
        table_filter = self.options.tables
        files = [
            f
            for f in drop.selected
            if table_filter is None or f.table_name in table_filter
        ]
        for name in (file.table_name for file in files):
            if self.options.mode_of(name) is WriteMode.MERGE and not _merge_key(name):
                raise ValueError(f"cannot merge into {name}: no key is declared")
        return [file for file in files if self.is_due(file)]

    def _convert(self, file: SourceFile) -> _ConvertedFile:
        """Write a file as Parquet, counting its records in the same pass."""
        is_merge = self.options.mode_of(file.table_name) is WriteMode.MERGE
        df = read_csv(self.warehouse.spark, file.path, self.scratch, ordered=is_merge)
        if is_merge:
            key = TABLES_BY_NAME[file.table_name].key
            df = with_missing_columns(df, dict.fromkeys(key, "string"))
        observation = Observation()
        df = df.withColumn(DROP_COLUMN, F.lit(file.drop_name)).observe(
            observation,
            F.count("*").alias("records"),
            F.count_if(
                F.expr(_null_key_predicate(file.table_name) if is_merge else "false")
            ).alias("keyless"),
        )
        segment = Segment.write(df, self._parquet_folder(file.table_name, is_merge))
        record_count = observation.get["records"]
        null_key_count = observation.get["keyless"]
        audit = TableLoad(
            file.drop_name,
            file.table_name,
            record_count - null_key_count,
            null_key_count,
        )
        return _ConvertedFile(segment, audit)

    def _parquet_folder(self, table_name: str, is_merge: bool) -> str:
        name = f"{table_name}-{uuid4().hex}"
        if self.options.staged:
            return f"{self.options.staging_location}/{name}"
        if is_merge:
            return self.scratch.path(name)
        return f"{self.warehouse.raw(table_name).path}/{name}"

    def _publish(self, converted: _ConvertedFile) -> TableLoad:
        segment, audit = converted
        table = self.warehouse.raw(audit.table_name)
        metadata = {LAST_DROP_KEY: audit.drop_name, **self.notes_for(audit)}
        match self.options.mode_of(table.name):
            case WriteMode.REPLACE:
                table.replace(segment, notes=metadata)
            case WriteMode.APPEND:
                table.append(segment, notes=metadata)
            case WriteMode.MERGE:
                self._merge(table, converted, metadata)
        log.info("%s: %s took %d rows, %d set aside", *audit)
        return audit

    def _merge(
        self, table: Table, converted: _ConvertedFile, metadata: CommitMetadata
    ) -> None:
        source_df = converted.segment.read(table.spark)
        key = _merge_key(table.name)
        has_null_key = F.expr(_null_key_predicate(table.name))
        if converted.audit.rows_set_aside:
            null_key_df = source_df.filter(has_null_key).withColumnRenamed(
                DROP_COLUMN, "drop_name"
            )
            quarantine = self.warehouse.audit(quarantine_name(table.name))
            quarantine.upsert(null_key_df.drop(RECORD_ORDER), ["drop_name"])
        latest_df = get_latest_per_key(
            source_df.filter(~has_null_key), key, [RECORD_ORDER]
        )
        bucket_by = TABLES_BY_NAME[table.name].bucket_column
        table.upsert(
            latest_df.drop(RECORD_ORDER), key, bucket_by=bucket_by, notes=metadata
        )


def _merge_key(table_name: str) -> list[str]:
    return TABLES_BY_NAME[table_name].typed_key if table_name in TABLES_BY_NAME else []


def _null_key_predicate(table_name: str) -> str:
    return " OR ".join(f"{key_expr} IS NULL" for key_expr in _merge_key(table_name))
