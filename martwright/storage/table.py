"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory that it is reading, and a failed overwrite loses the table.
Every write therefore goes to new directories, and a commit log entry then lists those that make up
the table. Nothing is ever deleted, so concurrent readers are safe and old versions stay readable.

A read is always a plain scan of these directories. Upserts are copy-on-write: they rewrite the
buckets that contain their keys, and only the changes are shuffled.
"""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.concurrency import run_each
from martwright.functions.conversions import quoted
from martwright.functions.dates import MICROS_PER_DAY
from martwright.operators.frames import (
    is_small,
    create_literal_df,
    get_small_table_threshold,
    union_by_name,
)
from martwright.operators.keyed import KeySet, KeyBloomFilter
from martwright.session import get_small_split_session
from martwright.storage.files import FileSystem, base_name, escape_glob
from martwright.storage.journal import CommitLog
from martwright.storage.scratch import ScratchDir
from martwright.storage.segment import DEFAULT_LAYOUT, Layout, Segment
from martwright.storage.split import PartitionSpec, choose_bucketing, folder_bytes

# Prefix of internal metadata columns, which are excluded from reads by default.
HIDDEN_PREFIX = "__"
# Tombstone flag: an upserted row with true here deletes the rows with its key and is not inserted.
DELETED_COLUMN = "__deleted"
# Appends compact a partition's small directories into one when their count exceeds this limit.
MAX_SMALL_FOLDERS = 8
# Maximum buckets rewritten per job; fewer if their changes are too large to broadcast.
BUCKETS_PER_JOB = 16
# Up to this many buckets, each task writes one file per bucket. More would produce small files.
MAX_DIRECT_BUCKETS = 64

# Directories use Hive-style partition names, so that Spark can scan any number of them at once.
_WRITE, _PART = "__write", "__part"
_COMMIT_LOG_DIR = "_versions"

CommitMetadata = Mapping[str, Any]


class PartitionDir(NamedTuple):
    """A data directory for partition `part`. If `part` is None, it may span any partitions."""

    path: str
    size: int
    part: int | None = None


@dataclass(frozen=True)
class Version:
    """A committed state of a table. Version 0 represents a table that does not exist yet.

    `added` lists the paths of this version's new rows, or is None if they aren't stored separately.
    """

    number: int = 0
    fields: Sequence[dict] = ()
    folders: Sequence[PartitionDir] = ()
    layout: Layout = DEFAULT_LAYOUT
    split: PartitionSpec | None = None
    notes: CommitMetadata = field(default_factory=dict)
    added: Sequence[str] | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.fields})

    @property
    def size(self) -> int:
        return sum(folder.size for folder in self.folders)

    @property
    def needs_gathering(self) -> bool:
        """Whether a bulk write needs a shuffle to produce well-sized files."""
        num_buckets = self.split and self.split.buckets
        return (
            self.layout != DEFAULT_LAYOUT
            or not num_buckets
            or num_buckets > MAX_DIRECT_BUCKETS
        )

    def widened(self, schema: StructType) -> "Version":
        """Return a copy with `schema` merged in. New columns are null for existing rows."""
        types = {column.name: column.dataType.simpleString() for column in self.schema}
        for column in schema:
            if (
                column.name in types
                and types[column.name] != column.dataType.simpleString()
            ):
                raise ValueError(
                    f"column {column.name} must stay of type {types[column.name]}"
                )
        new_fields = [
            column.jsonValue() for column in schema if column.name not in types
        ]
        return replace(self, fields=[*self.fields, *new_fields])

    def folders_for(
        self, keys: KeySet | KeyBloomFilter | None
    ) -> Sequence[PartitionDir]:
        """Return the directories that may contain any of `keys`."""
        partitions = keys.parts(self.split) if keys and self.split else None
        return (
            self.folders if partitions is None else self.folders_of({*partitions, None})
        )

    def folders_of(self, partitions: Collection[int | None]) -> list[PartitionDir]:
        return [folder for folder in self.folders if folder.part in partitions]

    def swapped(
        self, old_dirs: Sequence[PartitionDir], new_dirs: Sequence[PartitionDir]
    ) -> "Version":
        return replace(
            self, folders=[*sorted(set(self.folders).difference(old_dirs)), *new_dirs]
        )


class Table:
    """A table stored at `path` that supports one writer at a time and concurrent readers.

    Each write accepts `notes`, small metadata values committed atomically with the data. A job
    records its run or batch there to check after a crash whether its write was committed. The
    metadata persists until the table is replaced.
    """

    def __init__(self, spark: SparkSession, path: str, codec: str | None = None):
        self.spark = spark
        self.path = path
        self._codec = codec
        self.name = base_name(path)
        self._files = FileSystem(spark, path)
        self._root = self._files.qualified(path)
        self._journal = CommitLog(spark, f"{path}/{_COMMIT_LOG_DIR}")

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the latest by default."""
        number = self._journal.length() if number is None else number
        if number == 0:
            return Version()
        entry = self._journal.read(number)
        entry["folders"] = [PartitionDir(*folder) for folder in entry["folders"]]
        entry["layout"] = Layout(
            **{option: tuple(columns) for option, columns in entry["layout"].items()}
        )
        entry["split"] = entry["split"] and PartitionSpec(**entry["split"])
        return Version(**entry)

    def exists(self) -> bool:
        return self._journal.length() > 0

    def note(self, name: str, default: Any = None) -> Any:
        return self.version().notes.get(name, default)

    def statistics(self, version: int) -> dict[str, Any]:
        """Return the statistics that jobs have recorded for a version since it was committed."""
        return self._statistics(version).latest() or {}

    def add_statistics(self, version: int, new_stats: CommitMetadata) -> None:
        """Cache `new_stats` for later jobs. Best effort: a concurrent write may supersede them."""
        existing_stats = self.statistics(version)
        if (merged_stats := {**existing_stats, **new_stats}) != existing_stats:
            with suppress(FileExistsError):
                self._statistics(version).append(merged_stats)

    def read(
        self,
        version: int | None = None,
        *,
        hidden: bool = False,
        keys: KeySet | KeyBloomFilter | None = None,
    ) -> DataFrame:
        """Read a version, by default the latest. Later writes don't affect the result.

        If `keys` is given, only matching rows are returned and only their buckets are scanned.
        """
        state = self._published(version)
        df = self._scan(state, state.folders_for(keys))
        columns = [
            name for name in df.columns if hidden or not name.startswith(HIDDEN_PREFIX)
        ]
        return (keys.select(df) if keys else df).selectExpr(*map(quoted, columns))

    def in_small_tasks(self) -> "Table":
        """Return this table with small input splits, so full sorts and aggregations don't spill."""
        session = get_small_split_session(self.spark, self.version().size)
        return self if session is self.spark else Table(session, self.path, self._codec)

    def read_since(self, column: str, start_micros: int) -> DataFrame:
        """Read the rows where `column` is at or after `start_micros`, including hidden columns.

        If the table is partitioned by day on that column, earlier partitions are pruned.
        """
        state = self._published()
        folders, first_day = state.folders, start_micros // MICROS_PER_DAY
        if state.split == PartitionSpec(column):
            folders = [f for f in folders if f.part is None or f.part >= first_day]
        return self._scan(state, folders).filter(F.col(column) >= start_micros)

    def written(self, after: int, through: int | None = None) -> DataFrame | None:
        """Read the rows appended or upserted after version `after`, up to `through` or the latest.

        Return None if the changes are unavailable because the table was replaced or they expired.
        """
        end_version = self._published(through)
        added_per_version = [
            self.version(number).added
            for number in range(after + 1, end_version.number + 1)
        ]
        paths = [
            path for added_paths in added_per_version for path in added_paths or ()
        ]
        if None in added_per_version or not all(map(self._files.exists, paths)):
            return None
        return self._scan(
            replace(end_version, layout=DEFAULT_LAYOUT),
            [PartitionDir(path, 0) for path in paths],
        )

    def row_count(self) -> int | None:
        """Return the current row count, or None if the table does not exist."""
        return self.read().count() if self.exists() else None

    def location(self) -> str | None:
        """Return a glob of the current data for external readers, or None if there is none."""
        state = self._published()
        paths = [folder.path for folder in state.folders]
        if len(paths) == 1:
            return escape_glob(paths[0])
        relative_paths = [path.removeprefix(f"{self._root}/") for path in paths]
        if not paths or state.layout.partition_by or set(relative_paths) & set(paths):
            return None
        return f"{escape_glob(self._root)}/{{{','.join(relative_paths)}}}"

    def create_if_absent(self, schema: str) -> None:
        """Create an empty table with the given DDL schema if the table does not exist."""
        if not self.exists():
            self._publish(Version().widened(StructType.fromDDL(schema)))

    def adopt(self, segment: Segment) -> None:
        """Register existing Parquet data as the table's content without copying or modifying it."""
        fs = FileSystem(self.spark, segment.folder)
        size_bytes = fs.size(segment.folder) if fs.exists(segment.folder) else 0
        folders = [PartitionDir(fs.qualified(segment.folder), size_bytes)]
        self._publish(
            Version(self._journal.length(), folders=folders).widened(segment.schema)
        )

    def replace(
        self,
        data: DataFrame | Segment,
        *,
        layout: Layout = DEFAULT_LAYOUT,
        split: PartitionSpec | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the table's rows and schema with `data`. A segment is moved into the table."""
        state = Version(self._journal.length(), layout=layout, split=split).widened(
            data.schema
        )
        folders = self._store(data, state, state.needs_gathering)
        self._publish(replace(state, folders=folders), notes)

    def append(
        self,
        data: DataFrame | Segment,
        *,
        by_day: str | None = None,
        gather: bool = True,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Append `data`. A segment is moved into the table.

        `by_day` names a non-null column of epoch microseconds. A table without a partition spec is
        partitioned by day on that column from this write onward. For `gather`, see `upsert`.
        """
        state = self.version().widened(data.schema)
        if by_day and not state.split:
            state = replace(state, split=PartitionSpec(by_day))
        new_dirs = self._store(data, state, gather or state.needs_gathering)
        added_paths = (
            None if state.layout.partition_by else [folder.path for folder in new_dirs]
        )
        self._publish(self._rolled_up(state.swapped([], new_dirs)), notes, added_paths)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        *,
        bucket_by: str | None = None,
        gather: bool = True,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert `df`, replacing all existing rows that have a matching key.

        `key` is a list of columns or SQL expressions, compared with null-safe equality. A table
        that outgrows one directory is bucketed by `bucket_by`, by default the first item of `key`.
        Set `gather=False` to skip the shuffle when the input partitions are already well sized.
        """
        if not key:
            raise ValueError(f"cannot merge into {self.name}: no key is declared")
        state = self.version().widened(df.drop(DELETED_COLUMN).schema)
        partition_spec = choose_bucketing(
            self.spark, bucket_by or key[0], state.size, state.split
        )
        changes = Version(split=partition_spec).widened(df.schema)
        shuffle = gather or changes.needs_gathering
        changes = replace(changes, folders=self._store(df, changes, shuffle))
        added_paths = [folder.path for folder in changes.folders]
        writer = self.in_small_tasks() if partition_spec else self
        self._publish(writer._merged(state, changes, key), notes, added_paths)

    def bucket(self, column: str) -> None:
        """Bucket a large table by `column`, unless it is suitably bucketed or partitioned by day."""
        state = self.version()
        is_day_partitioned = state.split and not state.split.buckets
        if (
            not is_day_partitioned
            and (bucketed := self._bucketed(state, column)) != state
        ):
            self._publish(bucketed, added=[])

    def compact(self) -> None:
        """Compact the table into a single directory, unless it already has exactly one."""
        state = self._published()
        if len(state.folders) != 1:
            self._publish(self._rewritten(state, None), added=[])

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the directories that none of the latest `keep_versions` versions references.

        They can be safely expired while no job is writing to the table.
        """
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        latest = self._published().number
        retained_versions = [
            self.version(number) for number in range(latest, 0, -1)[:keep_versions]
        ]
        used_paths = {
            folder.path for state in retained_versions for folder in state.folders
        }
        parent_paths, candidates = {path.rpartition("/")[0] for path in used_paths}, []
        for entry in self._files.entries(self._root):
            candidates += (
                self._files.entries(entry.path)
                if entry.path in parent_paths
                else [entry]
            )
        used_paths.add(f"{self._root}/{_COMMIT_LOG_DIR}")
        return sorted(
            entry.path
            for entry in candidates
            if entry.is_folder and entry.path not in used_paths
        )

    def _published(self, number: int | None = None) -> Version:
        state = self.version(number)
        if state.number == 0:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return state

    def _statistics(self, version: int) -> CommitLog:
        return CommitLog(
            self.spark, f"{self.path}/{_COMMIT_LOG_DIR}/statistics/{version}"
        )

    def _scan(self, state: Version, folders: Sequence[PartitionDir]) -> DataFrame:
        schema = state.schema
        if not folders:
            return create_literal_df(self.spark, [], schema.toDDL())
        options = {"basePath": self._root} if state.layout.partition_by else {}
        reader = self.spark.read.schema(schema).options(**options)
        df = reader.parquet(*(escape_glob(folder.path) for folder in folders))
        return df.selectExpr(*map(quoted, schema.names)) if options else df

    def _rolled_up(self, state: Version) -> Version:
        # Skip directories that predate the partition spec: their rows may have no partition value.
        eligible_dirs = [
            folder
            for folder in state.folders
            if folder.part is not None or not state.split
        ]
        target_bytes = folder_bytes(self.spark)
        small_dirs = [folder for folder in eligible_dirs if folder.size < target_bytes]
        counts = Counter(folder.part for folder in small_dirs)
        if dirs_to_compact := [
            folder for folder in small_dirs if counts[folder.part] > MAX_SMALL_FOLDERS
        ]:
            df = self._scan(state, dirs_to_compact).hint("rebalance")
            return state.swapped(dirs_to_compact, self._store(df, state))
        return state

    def _merged(self, state: Version, changes: Version, key: Sequence[str]) -> Version:
        """Merge `changes` into `state` by rewriting the affected buckets, and return the new state.

        If `changes` has a different partition spec, the same rewrite repartitions the whole table.
        """
        target = replace(state, split=changes.split)

        def apply_changes(
            existing_dirs: Sequence[PartitionDir],
            change_dirs: Sequence[PartitionDir],
            scratch: ScratchDir,
        ) -> DataFrame:
            changes_df = self._scan(changes, change_dirs)
            keys = KeySet(changes_df, key, scratch)
            # Spark underestimates the size of the key column in wide, highly compressed rows.
            keys = keys if is_small(changes_df) else keys.prepared()
            unchanged_df = keys.exclude(self._scan(state, existing_dirs))
            if DELETED_COLUMN in changes_df.columns:
                changes_df = changes_df.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(
                    DELETED_COLUMN
                )
            return union_by_name([unchanged_df, changes_df])

        def merge_buckets(change_dirs: Sequence[PartitionDir]) -> list[PartitionDir]:
            with ScratchDir(self.spark, self._codec) as scratch:
                merged_df = apply_changes(
                    state.folders_of({f.part for f in change_dirs}),
                    change_dirs,
                    scratch,
                )
                if len(change_dirs) == 1 and target.split:
                    return [self._store_part(merged_df, target, change_dirs[0].part)]
                return self._store(merged_df, target, shuffle=False)

        if target.split != state.split:
            with ScratchDir(self.spark, self._codec) as scratch:
                merged_df = apply_changes(state.folders, changes.folders, scratch)
                return replace(
                    target,
                    folders=self._store(merged_df, target, target.needs_gathering),
                )
        max_dir_bytes = max([1, *(folder.size for folder in changes.folders)])
        group_size = min(
            max(1, get_small_table_threshold(self.spark) // max_dir_bytes),
            BUCKETS_PER_JOB,
        )
        groups = [
            changes.folders[i : i + group_size]
            for i in range(0, len(changes.folders), group_size)
        ]
        new_dirs = [
            folder
            for group_dirs in run_each(self.spark, merge_buckets, groups)
            for folder in group_dirs
        ]
        return state.swapped(
            state.folders_of({folder.part for folder in changes.folders}), new_dirs
        )

    def _bucketed(self, state: Version, column: str) -> Version:
        partition_spec = choose_bucketing(self.spark, column, state.size, state.split)
        return (
            state
            if partition_spec == state.split
            else self.in_small_tasks()._rewritten(state, partition_spec)
        )

    def _rewritten(self, state: Version, split: PartitionSpec | None) -> Version:
        df = self._scan(state, state.folders)
        state = replace(state, split=split)
        return replace(state, folders=self._store(df, state, state.needs_gathering))

    def _store(
        self, data: DataFrame | Segment, state: Version, shuffle: bool = True
    ) -> list[PartitionDir]:
        """Write `data` using the layout and partition spec of `state`."""
        path, layout = self._new_folder(), state.layout
        if isinstance(data, Segment):
            can_skip_rewrite = layout == DEFAULT_LAYOUT and not state.split
            if can_skip_rewrite and self._files.same_as(
                FileSystem(self.spark, data.folder)
            ):
                self._files.move(data.folder, path)
                return [PartitionDir(path, self._files.size(path))]
            data = data.read(self.spark)
        if state.split:
            data = data.withColumn(
                _PART, state.split.part_of(F.expr(state.split.column))
            )
            layout = replace(layout, partition_by=(_PART, *layout.partition_by))
        Segment.write(data, path, layout, shuffle, self._codec)
        if not state.split:
            return [PartitionDir(path, self._files.size(path))]
        return [
            PartitionDir(
                entry.path,
                self._files.size(entry.path),
                int(entry.name.partition("=")[2]),
            )
            for entry in self._files.entries(path)
            if entry.name.startswith(_PART)
        ]

    def _store_part(self, df: DataFrame, state: Version, part: int) -> PartitionDir:
        """Write `df` as the single partition `part`, avoiding a partition sort that may spill."""
        path = f"{self._new_folder()}/{_PART}={part}"
        Segment.write(df, path, state.layout, False, self._codec)
        return PartitionDir(path, self._files.size(path), part)

    def _new_folder(self) -> str:
        return f"{self._root}/{_WRITE}=w{uuid4().hex}"

    def _publish(
        self,
        state: Version,
        notes: CommitMetadata | None = None,
        added: Sequence[str] | None = None,
    ) -> None:
        notes = {**state.notes, **(notes or {})}
        state = replace(state, number=state.number + 1, notes=notes, added=added)
        self._journal.write(state.number, asdict(state))
