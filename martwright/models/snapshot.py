"""Raw tables pinned to fixed versions. The enriched table records which ones it was built from."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from martwright.models.enriched import ORDER_ENRICHED, Extension, enrich_orders
from martwright.models.further_sources import EXTRA_SOURCES
from martwright.models.key_statistics import stored_hot_keys
from martwright.models.staging import Staging, stage
from martwright.operators.keyed import KeySet, KeyBloomFilter
from martwright.operators.skew import HotKeyDetector
from martwright.schema import CORE_TABLES, ITEMS, ORDERS, RawTable
from martwright.session import get_small_split_session
from martwright.storage.table import CommitMetadata
from martwright.storage.warehouse import Warehouse

_RAW_VERSIONS_KEY = "raw_versions"


@dataclass(frozen=True)
class Snapshot:
    """Pinned versions of the core tables and of the raw tables of any extra sources."""

    warehouse: Warehouse
    versions: Mapping[str, int]

    @classmethod
    def latest(
        cls, warehouse: Warehouse, sources: Collection[str] | None = None
    ) -> Self:
        """Pin the latest versions. Extra `sources` default to those the enriched table uses."""
        if sources is None:
            enriched_snapshot = cls.enriched(warehouse)
            sources = enriched_snapshot.sources if enriched_snapshot else []
        if unknown := set(sources).difference(EXTRA_SOURCES):
            raise ValueError(
                f"unknown source {min(unknown)}; known: {', '.join(EXTRA_SOURCES)}"
            )
        tables = [*CORE_TABLES, *(EXTRA_SOURCES[name].raw for name in sources)]
        return cls(
            warehouse, {t.name: warehouse.raw(t.name).version().number for t in tables}
        )

    @classmethod
    def enriched(cls, warehouse: Warehouse) -> Self | None:
        """Return the snapshot the stored enriched table was built from, if there is one."""
        versions = warehouse.intermediate(ORDER_ENRICHED).note(_RAW_VERSIONS_KEY)
        return cls(warehouse, versions) if versions else None

    @property
    def notes(self) -> CommitMetadata:
        """Commit metadata to publish with enriched rows built from this snapshot."""
        return {_RAW_VERSIONS_KEY: self.versions}

    @property
    def sources(self) -> list[str]:
        return [
            name for name, s in EXTRA_SOURCES.items() if s.raw.name in self.versions
        ]

    @property
    def order_bytes(self) -> int:
        """Stored size of the orders and order lines, which approximates the enriched table size."""
        names = (ORDERS.name, ITEMS.name)
        return sum(
            self.warehouse.raw(name).version(self.versions[name]).size for name in names
        )

    def in_small_tasks(self) -> Self:
        """Return a copy that reads small input splits, to avoid spill when joining all orders."""
        session = get_small_split_session(self.warehouse.spark, self.order_bytes)
        return replace(self, warehouse=Warehouse(session, self.warehouse.base))

    def raw(
        self, table: RawTable, keys: KeySet | KeyBloomFilter | None = None
    ) -> DataFrame:
        return self.warehouse.raw(table.name).read(self.versions[table.name], keys=keys)

    def staged(self, table: RawTable, keys: KeySet | None = None) -> DataFrame:
        return stage(self.raw(table, keys), table)

    def enrich_all(self) -> DataFrame:
        return enrich_orders(
            Staging.of(self.staged), self.extensions(), self.hot_key_search
        )

    def hot_key_search(self, table: RawTable) -> HotKeyDetector:
        """Return a staged table's hot key detector, using its version's statistics if possible."""
        return partial(
            stored_hot_keys, self.warehouse.raw(table.name), self.versions[table.name]
        )

    def extensions(self) -> list[Extension]:
        """Return the joins for the extra sources, rebuilding any stale lookup tables."""
        extensions = []
        for name in self.sources:
            source = EXTRA_SOURCES[name]
            lookup = self.warehouse.intermediate(name)
            raw_versions = {source.raw.name: self.versions[source.raw.name]}
            if lookup.note(_RAW_VERSIONS_KEY) != raw_versions:
                lookup.replace(
                    source.lookup(self.staged(source.raw)),
                    notes={_RAW_VERSIONS_KEY: raw_versions},
                )
            extensions += source.extensions(lookup.read())
        return extensions

    def written_since(self, previous: Self) -> dict[RawTable, DataFrame] | None:
        """Return the rows appended or merged since `previous`, for each changed core table.

        Returns None if a core table was replaced or an extra source has changed.
        """
        changed = {
            name for name, _ in self.versions.items() ^ previous.versions.items()
        }
        deltas = {
            t: self.warehouse.raw(t.name).written(
                previous.versions[t.name], self.versions[t.name]
            )
            for t in CORE_TABLES
            if t.name in changed
        }
        is_complete = len(deltas) == len(changed) and all(
            df is not None for df in deltas.values()
        )
        return deltas if is_complete else None
