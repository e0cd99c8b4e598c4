"""Warehouse layers and their tables and views."""

import re
from collections.abc import Sequence
from enum import StrEnum
from functools import cache, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.conversions import quoted
from martwright.storage.files import FileSystem, base_name
from martwright.storage.journal import CommitLog
from martwright.storage.scratch import ScratchDir
from martwright.storage.table import Table

# Default codec if the session sets none. Tables are mostly random IDs, which Snappy can't compress.
CODEC = "zstd"
CODEC_SETTING = "spark.sql.parquet.compression.codec"


class Layer(StrEnum):
    RAW = "raw"
    STAGING = "staging"
    INTERMEDIATE = "intermediate"
    MARTS = "marts"
    AUDIT = "audit"


class View:
    """A saved projection of a raw table. It stores no data and reflects the latest raw rows."""

    def __init__(self, warehouse: "Warehouse", path: str):
        self.path = path
        self._warehouse = warehouse
        self._journal = CommitLog(warehouse.spark, f"{path}/_versions")

    def exists(self) -> bool:
        return self._journal.length() > 0

    def define(self, source: str, select_exprs: Sequence[str]) -> None:
        definition = {"source": source, "select": list(select_exprs)}
        if self._journal.latest() != definition:
            self._journal.append(definition)

    def read(self, raw_version: int | None = None) -> DataFrame:
        definition = self._journal.latest()
        if definition is None:
            raise FileNotFoundError(f"no view has been defined at {self.path}")
        raw_df = self._warehouse.raw(definition["source"]).read(raw_version)
        return raw_df.selectExpr(*definition["select"])


class Warehouse:
    """The layers under one base directory: `shop` contains `shop_raw`, `shop_staging` and so on."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.base = str(base_path).rstrip("/")
        self.name = base_name(self.base)
        self._codec = spark.conf.get(CODEC_SETTING, CODEC)
        self._open_table = cache(partial(Table, spark, codec=self._codec))

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, ScratchDir(spark).path("analytics"))

    def exists(self) -> bool:
        """Return whether any raw table has been written to this warehouse."""
        return FileSystem(self.spark, self.base).exists(self.folder(Layer.RAW))

    def scratch(self) -> ScratchDir:
        """Return a new scratch directory for intermediate data, using the warehouse's codec."""
        return ScratchDir(self.spark, self._codec)

    def folder(self, layer: Layer) -> str:
        return f"{self.base}/{self.name}_{layer}"

    def raw(self, name: str) -> Table:
        return self._table(Layer.RAW, name)

    def staging(self, name: str) -> View:
        return View(self, f"{self.folder(Layer.STAGING)}/{name}")

    def intermediate(self, name: str) -> Table:
        return self._table(Layer.INTERMEDIATE, name)

    def mart(self, name: str) -> Table:
        return self._table(Layer.MARTS, name)

    def audit(self, name: str) -> Table:
        """Return a table in the audit layer, which holds test results and quarantined rows."""
        return self._table(Layer.AUDIT, name)

    def contents(self, layer: Layer) -> dict[str, Table | View]:
        """Return the published tables or views of a layer, keyed by name."""
        fs = FileSystem(self.spark, self.base)
        if not fs.exists(self.folder(layer)):
            return {}
        relations = {
            name: (
                self.staging(name)
                if layer is Layer.STAGING
                else self._table(layer, name)
            )
            for name in sorted(entry.name for entry in fs.entries(self.folder(layer)))
        }
        return {
            name: relation for name, relation in relations.items() if relation.exists()
        }

    def tables(self) -> list[Table]:
        """Return the published tables of all layers."""
        layers = [layer for layer in Layer if layer is not Layer.STAGING]
        return [table for layer in layers for table in self.contents(layer).values()]

    def register_views(self) -> None:
        """Register the current tables and views as temp views, e.g. `shop_marts_daily_sales`."""
        for layer in Layer:
            for name, relation in self.contents(layer).items():
                relation.read().createOrReplaceTempView(
                    _sanitize_identifier(f"{self.name}_{layer}_{name}")
                )

    def share_marts(self) -> None:
        """Point lasting catalog views, as in `shop_marts.daily_sales`, at the current marts.

        The views read plain Parquet folders, so their readers don't need this library. From now
        on, every job that writes a mart repoints them.
        """
        fs = FileSystem(self.spark, self.base)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.shared_database} LOCATION :folder",
            {"folder": fs.qualified(self._catalog_folder)},
        )
        fs.make_folder(self._catalog_folder)
        for name, table in self.contents(Layer.MARTS).items():
            if table.location() is None:
                table.compact()
            columns = ", ".join(map(quoted, table.read().columns))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.shared_database}.{_sanitize_identifier(name)}"
                f" AS SELECT {columns} FROM parquet.{quoted(table.location())}"
            )

    def repoint_shared_marts(self) -> None:
        """Refresh the catalog views if `share_marts` has previously created them."""
        if FileSystem(self.spark, self.base).exists(self._catalog_folder):
            self.share_marts()

    @property
    def shared_database(self) -> str:
        """The name of the catalog database for the shared marts."""
        return _sanitize_identifier(f"{self.name}_{Layer.MARTS}")

    @property
    def _catalog_folder(self) -> str:
        """The shared database's location, an empty directory that marks the marts as shared."""
        return f"{self.base}/catalog"

    def _table(self, layer: Layer, name: str) -> Table:
        return self._open_table(f"{self.folder(layer)}/{name}")


def _sanitize_identifier(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9]", "_", name)
