"""Helpers for building small test inputs and comparing results."""

import csv
import io
import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import create_literal_df
from martwright.schema import RAW_TABLES, RawTable
from martwright.sources.feed import MESSAGE_SCHEMA

DATA_TABLES = [
    *(table.name for table in RAW_TABLES),
    "change_feed",
    "orders",
    "lineitem",
]
FEED_ARROW_SCHEMA = pa.schema(
    {
        "message_id": pa.int64(),
        "arrived_at": pa.timestamp("us", "UTC"),
        "event_time": pa.timestamp("us", "UTC"),
        "source_table": pa.string(),
        "payload": pa.string(),
    }
)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_raw_df(
    spark: SparkSession, table: RawTable, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame for a raw table, filling omitted columns with null."""
    values = [[row.get(column) for column in table.columns] for row in rows]
    return create_literal_df(spark, values, table.text_schema)


def make_message(
    message_id: int,
    table: str | None,
    payload: Mapping | str | None,
    event_time: str = "2024-07-01 12:00",
    arrived_at: str | None = None,
) -> dict:
    """Build a change feed message. The arrival time defaults to the event time."""
    return {
        "message_id": message_id,
        "arrived_at": parse_utc(arrived_at or event_time),
        "event_time": parse_utc(event_time),
        "source_table": table,
        "payload": json.dumps(payload) if isinstance(payload, Mapping) else payload,
    }


def make_feed_df(spark: SparkSession, messages: Iterable[Mapping]) -> DataFrame:
    return create_literal_df(
        spark, [list(m.values()) for m in messages], MESSAGE_SCHEMA
    )


def write_export(folder: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write the raw tables and change feed as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    schemas = {
        t.name: pa.schema(dict.fromkeys(t.columns, pa.string())) for t in RAW_TABLES
    }
    for name, schema in {**schemas, "change_feed": FEED_ARROW_SCHEMA}.items():
        table = pa.Table.from_pylist(list(rows_by_table.get(name, [])), schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=100)
    return str(folder)


def copy_with_transform(
    source: Path, target: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    """Copy a data directory, applying `transform(name, table)` to each table."""
    for name in DATA_TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(transform(name, table), target / f"{name}.parquet")
    return str(target)


def write_csv_export(
    folder: Path, rows_by_table: Mapping[str, Sequence[Mapping]]
) -> str:
    """Write each of the nine raw tables to its own CSV file."""
    folder.mkdir(parents=True)
    for table in RAW_TABLES:
        with open(
            folder / f"{table.name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, list(table.columns))
            writer.writeheader()
            writer.writerows(rows_by_table[table.name])
    return str(folder)


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    data = data.select(list(columns)) if columns else data
    return _sorted_rows(data if isinstance(data, pa.Table) else data.toArrow())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return pa.table(conn.sql(statement))


def assert_matches_sql(
    actual: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=_sort_key
    )


def _sort_key(row: Sequence) -> list[tuple]:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]
