"""Pre-load inspection of landed CSV files: type inference, schema drift and cast failures.

All files are read in one scan. Only per-file and per-column metadata is broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.arithmetic import count_or_zero
from martwright.functions.conversions import (
    INTEGER_PATTERN,
    REAL_PATTERN,
    LogicalType,
    lenient_sql,
    matches_sql,
    cast_failures_sql,
)
from martwright.operators.frames import create_literal_df
from martwright.schema import TABLES_BY_NAME
from martwright.sources.csv_files import Header, read_header, read_records, value_sql
from martwright.sources.discovery import SourceFile
from martwright.storage.scratch import ScratchDir
from martwright.storage.warehouse import Warehouse

CAST_QUARANTINE = "unconvertible_records"

_FILE_SCHEMA = "source int, drop_name string, file_path string, table_name string"


def infer_schemas(spark: SparkSession, files: Sequence[SourceFile]) -> DataFrame:
    """Return one row per file and column with its schema `drift`, inferred type and null count.

    The inferred type is the narrowest that fits every value. As in pandas, integer columns with
    nulls become `double`. A column with no values is reported as `empty`.
    """
    headers = [read_header(spark, file.path) for file in files]
    columns = []
    for file_index, (file, header) in enumerate(zip(files, headers, strict=True)):
        declared_columns = _declared_columns(file)
        for index, name in enumerate(header.columns):
            drift = "declared" if name in declared_columns else "extra"
            columns.append((*_file_metadata_row(file_index, file), index, name, drift))
        missing_columns = [
            name for name in declared_columns if name not in header.columns
        ]
        columns += [
            (*_file_metadata_row(file_index, file), None, name, "missing")
            for name in missing_columns
        ]
    schema = f"{_FILE_SCHEMA}, index int, column_name string, drift string"
    inferred_type = """
        CASE WHEN drift = 'missing' THEN NULL
             WHEN coalesce(filled, 0) = 0 THEN 'empty'
             WHEN integers = filled AND nulls = 0 THEN 'bigint'
             WHEN integers + reals = filled THEN 'double'
             WHEN timestamps = filled THEN 'timestamp'
             ELSE 'string' END"""
    return (
        create_literal_df(spark, columns, schema)
        .join(_count_value_patterns(spark, headers), ["source", "index"], "left")
        .select(
            "drop_name",
            "file_path",
            "column_name",
            "table_name",
            "drift",
            F.expr(inferred_type).alias("inferred_type"),
            F.when(F.col("drift") != "missing", count_or_zero("nulls")).alias(
                "null_count"
            ),
        )
    )


def find_cast_failures(warehouse: Warehouse, files: Sequence[SourceFile]) -> DataFrame:
    """Return values that would fail staging casts, per file and column, with their `occurrences`.

    The full records containing them are quarantined in the audit layer.
    """
    spark = warehouse.spark
    files = [file for file in files if _strict_cast_columns(file)]
    headers = [read_header(spark, file.path) for file in files]
    checks = []
    for file_index, (file, header) in enumerate(zip(files, headers, strict=True)):
        target_types = _strict_cast_columns(file)
        columns = [
            {"index": index, "column_name": name, "kind": target_types[name]}
            for index, name in enumerate(header.columns)
            if name in target_types
        ]
        checks.append((*_file_metadata_row(file_index, file), header.text, columns))
    schema = (
        f"{_FILE_SCHEMA}, header string, "
        "checks array<struct<index: int, column_name: string, kind: string>>"
    )
    value_expr = value_sql("get(fields, c.index)")
    cast_inputs_expr = (
        f"transform(checks, c -> struct(c.column_name, {value_expr} AS value, c.kind))"
    )
    quarantine = warehouse.audit(CAST_QUARANTINE)
    with ScratchDir(spark) as scratch:
        quarantine.replace(
            read_records(spark, headers, scratch)
            .join(F.broadcast(create_literal_df(spark, checks, schema)), "source")
            .withColumn("failures", F.expr(cast_failures_sql(cast_inputs_expr)))
            .where("size(failures) > 0")
            .select(
                "drop_name", "file_path", "table_name", "header", "record", "failures"
            )
        )
    failures_df = quarantine.read().select(
        "drop_name", "file_path", F.inline("failures")
    )
    failures_df = failures_df.withColumnsRenamed(
        {"value": "bad_value", "kind": "target_type"}
    )
    return failures_df.groupBy(*failures_df.columns).agg(
        F.count("*").alias("occurrences")
    )


def _count_value_patterns(spark: SparkSession, headers: Sequence[Header]) -> DataFrame:
    """Count the values of each detected type, per source file and column index."""
    column_count = F.get(
        F.lit([len(header.columns) for header in headers]).cast("array<int>"), "source"
    )
    value_type_expr = f"""
        CASE WHEN value IS NULL THEN 'null'
             WHEN {matches_sql("value", INTEGER_PATTERN)} AND try_cast(value AS bigint) IS NOT NULL
                  THEN 'integer'
             WHEN {matches_sql("value", REAL_PATTERN)} THEN 'real'
             WHEN {lenient_sql("value", LogicalType.TIMESTAMP)} IS NOT NULL THEN 'timestamp' END"""
    value_types = ("null", "integer", "real", "timestamp")
    return (
        read_records(spark, headers, ScratchDir(spark))
        .select(
            "source",
            "fields",
            F.explode(F.sequence(F.lit(0), column_count - 1)).alias("index"),
        )
        .selectExpr("source", "index", f"{value_sql('get(fields, index)')} AS value")
        .withColumn("shape", F.expr(value_type_expr))
        .groupBy("source", "index")
        .agg(
            F.count("value").alias("filled"),
            *(F.expr(f"count_if(shape = '{name}') AS {name}s") for name in value_types),
        )
    )


def _file_metadata_row(file_index: int, file: SourceFile) -> tuple:
    return file_index, file.drop_name, file.relative_path, file.table_name


def _declared_columns(file: SourceFile) -> dict[str, LogicalType]:
    table = TABLES_BY_NAME.get(file.table_name)
    return dict(table.columns) if table else {}


def _strict_cast_columns(file: SourceFile) -> dict[str, LogicalType]:
    table = TABLES_BY_NAME.get(file.table_name)
    return table.strict_columns if table else {}
