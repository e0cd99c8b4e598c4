"""Shared fixtures: a Spark session and the datasets for end-to-end query tests."""

import os
import random
import re
import shutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from martwright.operators.frames import SMALL_TABLE_BYTES_CONF
from martwright.schema import RAW_TABLES
from martwright.sources.export import register_raw_tables
from martwright.storage.segment import DEFAULT_LAYOUT, Segment
from martwright.storage.split import PARTITION_BYTES_SETTING
from martwright.storage.table import Table
from martwright.storage.warehouse import Warehouse
from tests import shop
from tests.scrambled import generate_random_tables
from tests.support import copy_with_transform, get_query_plan, write_export

# Query planning dominates the runtime on test-sized data, so several queries run concurrently.
CONCURRENT_QUERIES = 6

# Make the library and Spark treat every input as too large to broadcast or leave unpartitioned.
LARGE_DATA_CONF = {
    SMALL_TABLE_BYTES_CONF: 0,
    PARTITION_BYTES_SETTING: 4_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # These settings only reduce the startup overhead of thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_value(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_value
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf: Callable[[str, object], None]) -> None:
    for key, value in LARGE_DATA_CONF.items():
        set_conf(key, value)


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-table and the large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def writes_to(monkeypatch: pytest.MonkeyPatch) -> Callable[[Table], list[int]]:
    """Return a function that lists the shuffle count of each write to a table during the test."""
    writes, original_write = [], Segment.write

    def spy_write(df, path, layout=DEFAULT_LAYOUT, shuffle=True, *args):
        writes.append(
            (path, get_query_plan(layout.arrange(df, shuffle)).count(") Exchange"))
        )
        return original_write(df, path, layout, shuffle, *args)

    monkeypatch.setattr(Segment, "write", spy_write)
    return lambda table: [
        n_shuffles for path, n_shuffles in writes if f"/{table.name}/" in path
    ]


@pytest.fixture
def tasks_of_writes(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[str], list[tuple[int, int]]]:
    """Return a function that lists (tasks, max shuffle partitions) per write to a named table."""
    writes, original_write = [], Segment.write

    def spy_write(df, path, *args):
        partition_counts = re.findall(
            r"hashpartitioning\(.*, (\d+)\), ", get_query_plan(df)
        )
        writes.append(
            (
                path,
                df.rdd.getNumPartitions(),
                max(map(int, partition_counts), default=0),
            )
        )
        return original_write(df, path, *args)

    monkeypatch.setattr(Segment, "write", spy_write)
    return lambda name: [
        (n_tasks, max_partitions)
        for path, n_tasks, max_partitions in writes
        if f"/{name}/" in path
    ]


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "shop"))


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(
        tmp_path_factory.mktemp("shop"), **shop.TABLES, change_feed=shop.FEED
    )


@pytest.fixture
def stocked(warehouse: Warehouse, shop_dir: str) -> Warehouse:
    """Return a warehouse with the raw tables of the small shop dataset registered."""
    register_raw_tables(warehouse, shop_dir, RAW_TABLES)
    return warehouse


@pytest.fixture(scope="session")
def given() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001 and sf0.01", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(
    given: Path, shop_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Map each dataset name, as used in a test's `data` parameter, to its directory."""
    random_data_dir = tmp_path_factory.mktemp("scrambled")
    for wholesale_table in ("orders", "lineitem"):
        shutil.copy(given / "sf0.001" / f"{wholesale_table}.parquet", random_data_dir)
    return {
        "sample": str(given / "sf0.01"),
        "messy": copy_with_transform(
            given / "sf0.001",
            tmp_path_factory.mktemp("messy"),
            _inject_nulls_and_duplicates,
        ),
        "empty": copy_with_transform(
            given / "sf0.001", tmp_path_factory.mktemp("empty"), _truncate_table
        ),
        "shop": shop_dir,
        "scrambled": write_export(random_data_dir, **generate_random_tables(seed=3)),
    }


@pytest.fixture
def data_dir(data_dirs: dict[str, str], data: str) -> str:
    return data_dirs[data]


@pytest.fixture
def result(
    pending_results: dict[tuple, Future], query: Callable, data: str
) -> pa.Table:
    """Return the result of running the test's `query` on the dataset named by `data`."""
    return pending_results[query, data].result()


@pytest.fixture(scope="module")
def pending_results(
    request: pytest.FixtureRequest, spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[dict[tuple, Future]]:
    """Submit the queries for all of the module's selected tests that use the `result` fixture."""

    def run_query(query: Callable, data: str) -> pa.Table:
        return query(spark, data_dirs[data]).toArrow()

    cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def _inject_nulls_and_duplicates(name: str, table: pa.Table) -> pa.Table:
    """Add synthetic nulls, duplicate rows and duplicate keys to a raw table or `lineitem`."""
    if not name.startswith("raw_") and name != "lineitem":
        return table
    rng = random.Random(name)
    rows, key_column = table.to_pylist(), table.column_names[0]
    n_duplicates = len(rows) // 12
    rows += rng.choices(rows, k=n_duplicates)
    for row in rng.choices(rows, k=n_duplicates):
        rows.append({**rng.choice(rows), key_column: row[key_column]})
    rows_with_nulls = [
        {k: v for k, v in row.items() if rng.random() > 0.04} for row in rows
    ]
    return pa.Table.from_pylist(rows_with_nulls, table.schema)


def _truncate_table(name: str, table: pa.Table) -> pa.Table:
    return table[:0]
