"""A common interface for reading models, whether stored in a warehouse or computed on demand."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from martwright.models.enriched import ORDER_ENRICHED, enrich_columns, enrich_orders
from martwright.models.geolocation import enrich_with_locations, zip_locations
from martwright.models.marts import Mart
from martwright.models.staging import Staging, read_staged, stage
from martwright.schema import GEOLOCATION, RawTable
from martwright.sources.export import read_raw
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse


def open_layers(spark: SparkSession, data_dir: str) -> "Layers":
    """Open the models in `data_dir`, either a built warehouse or a folder of raw Parquet tables."""
    layers_cls = StoredLayers if Warehouse(spark, data_dir).exists() else Layers
    return layers_cls(spark, data_dir)


@dataclass(frozen=True)
class Layers:
    """Models over a Parquet export, exposed as lazy query plans that Spark can prune."""

    spark: SparkSession
    data_dir: str
    _joined: DataFrame | None = None

    def raw(self, table: RawTable) -> DataFrame:
        return read_raw(self.spark, self.data_dir, table)

    def staged(self, table: RawTable) -> DataFrame:
        return stage(self.raw(table), table)

    def staging(self) -> Staging:
        return Staging.of(self.staged)

    def enriched(self) -> DataFrame:
        return enrich_orders(self.staging()) if self._joined is None else self._joined

    def mart(self, mart: Mart) -> DataFrame:
        if self._joined is not None:
            return mart.build(self._joined)
        return mart.build(enrich_columns(self.staging(), mart.inputs))

    def locations(self) -> DataFrame:
        """Return the coordinates of each zip prefix, materialized for reuse across joins."""
        return materialize(zip_locations(self.staged(GEOLOCATION)))

    def located(self) -> DataFrame:
        """Return the enriched table with customer and seller locations."""
        return enrich_with_locations(self.staging(), self.locations())

    def joined_once(self) -> Self:
        """Return a copy with the enriched table materialized, for jobs that read it repeatedly."""
        return replace(self, _joined=materialize(self.enriched()))

    def output(self) -> Warehouse:
        """Return the warehouse for a job's fitted models and summaries. Exports are read-only."""
        return Warehouse.in_scratch(self.spark)


class StoredLayers(Layers):
    """Models read from a warehouse, as published by its latest build or refresh."""

    def raw(self, table: RawTable) -> DataFrame:
        return self.output().raw(table.name).read()

    def staged(self, table: RawTable) -> DataFrame:
        return read_staged(self.output(), table)

    def enriched(self) -> DataFrame:
        return self.output().intermediate(ORDER_ENRICHED).read()

    def mart(self, mart: Mart) -> DataFrame:
        return self.output().mart(mart.name).read()

    def joined_once(self) -> Self:
        return self

    def output(self) -> Warehouse:
        return Warehouse(self.spark, self.data_dir)
