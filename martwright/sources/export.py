"""Read Parquet exports, which store each table as a file or directory named `<table>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from martwright.concurrency import run_each
from martwright.schema import RawTable
from martwright.sources.feed import read_messages
from martwright.storage.files import escape_glob
from martwright.storage.segment import Segment
from martwright.storage.warehouse import Warehouse


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table from `data_dir`. Passing `schema` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(escape_glob(_table_path(data_dir, name)))


def read_raw(spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
    return read_table(spark, data_dir, table.name, table.text_schema)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, _table_path(data_dir, "change_feed"))


def register_raw_tables(
    warehouse: Warehouse, data_dir: str, tables: Iterable[RawTable]
) -> None:
    """Register the exported tables as the warehouse's raw tables without copying them.

    Later appends and merges are stored in the warehouse; `data_dir` is never modified.
    """

    def register_table(table: RawTable) -> None:
        schema = StructType(
            [StructField(column, StringType()) for column in table.columns]
        )
        warehouse.raw(table.name).adopt(
            Segment(_table_path(data_dir, table.name), schema)
        )

    run_each(warehouse.spark, register_table, tables)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, tables: Iterable[RawTable]
) -> Warehouse:
    """Create a warehouse in the shared checkpoint directory, seeded with the exported tables."""
    warehouse = Warehouse.in_scratch(spark)
    register_raw_tables(warehouse, data_dir, tables)
    return warehouse


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
