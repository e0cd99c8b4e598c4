import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.functions.dates import MICROS_PER_DAY
from martwright.operators.frames import SMALL_TABLE_BYTES_CONF, create_literal_df
from martwright.operators.keyed import KeySet
from martwright.storage import table as tables
from martwright.storage.journal import CommitLog
from martwright.storage.scratch import CHECKPOINT_SETTING, ScratchDir
from martwright.storage.segment import Layout
from martwright.storage.split import PARTITION_BYTES_SETTING
from martwright.storage.table import DELETED_COLUMN, Table
from martwright.storage.warehouse import Warehouse
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table [a]"))


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, "k string, v int")


def test_reading_missing_table_raises(table):
    assert table.row_count() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reads_have_snapshot_isolation(table, frame):
    table.replace(frame(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("v + 1 AS w"))
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(version=1))
        == [("a", 1)]
    )
    assert collect_sorted_rows(table.read()) == [(2,)]


def test_failed_write_leaves_table_unchanged(table, frame):
    table.replace(frame(("a", 1)), notes={"batch": 1})
    failing_df = frame(("b", 2)).withColumn("v", F.raise_error("disk full").cast("int"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, notes={"batch": 2})
    assert (collect_sorted_rows(table.read()), table.note("batch")) == ([("a", 1)], 1)


def test_append_allows_new_columns_but_rejects_type_changes(table, frame):
    table.append(frame(("a", 1)))
    table.append(frame(("b", 2)).selectExpr("k", "v AS w", "v AS __hidden"))
    assert collect_sorted_rows(table.read()) == [("a", 1, None), ("b", None, 2)]
    with pytest.raises(ValueError, match="must stay of type int"):
        table.append(frame().selectExpr("k AS v"))


def test_upsert_requires_key_and_preserves_previous_version(table, frame):
    table.replace(frame(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    with pytest.raises(ValueError, match="no key is declared"):
        table.upsert(frame(), [])
    table.upsert(frame(("a", 5), (None, 6), ("c", 7)), ["k"])
    assert collect_sorted_rows(table.read()) == [
        (None, 6),
        ("a", 5),
        ("b", 3),
        ("c", 7),
    ]
    assert collect_sorted_rows(table.read(version=1)) == [
        (None, 4),
        ("a", 1),
        ("a", 2),
        ("b", 3),
    ]


def test_partitioned_table_supports_upserts_on_different_keys(
    table, frame, at_any_size
):
    table.replace(
        frame(("a", 1), ("b", 2), ("c", None)), layout=Layout(partition_by=("v",))
    )
    table.upsert(frame(("a", 2)), ["k"])
    table.upsert(frame(("d", 2)), ["v"])
    assert collect_sorted_rows(table.read()) == [("c", None), ("d", 2)]


@pytest.mark.parametrize("folder_bytes", [1_000, 10**9])
def test_write_sequence_matches_in_memory_model(
    table, frame, monkeypatch, set_conf, folder_bytes
):
    monkeypatch.setattr(tables, "MAX_SMALL_FOLDERS", 1)
    set_conf(PARTITION_BYTES_SETTING, folder_bytes)
    rng, keys = random.Random(1), [None, *"abcdefgh"]
    expected = [(key, 0) for key in keys]
    table.replace(frame(*expected))
    operations = [
        "upsert",
        "delete",
        "append",
        "upsert",
        "delete",
        "upsert",
        "append",
        "upsert",
    ]
    for step, operation in enumerate(operations, start=1):
        sampled_keys = rng.choices(keys, k=3)
        rows = [(key, step) for key in sampled_keys]
        if operation == "append":
            table.append(frame(*rows))
        else:
            table.upsert(
                frame(*rows).withColumn(DELETED_COLUMN, F.lit(operation == "delete")),
                ["k"],
            )
            expected = [row for row in expected if row[0] not in sampled_keys]
        expected += [] if operation == "delete" else rows
    assert bool(table.version().split) == (folder_bytes == 1_000)
    assert_same_rows(
        collect_sorted_rows(table.spark.read.parquet(table.location()), "k", "v"),
        expected,
    )
    assert_same_rows(collect_sorted_rows(table.read()), expected)
    table.compact()
    assert len(table.version().folders) == 1
    assert_same_rows(collect_sorted_rows(table.read()), expected)


def test_upsert_rewrites_only_affected_bucket_and_reads_need_no_shuffle(
    spark, table, as_if_large, set_conf
):
    set_conf(PARTITION_BYTES_SETTING, 40_000)
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "id"
    )
    table.replace(df)
    table.bucket("k")
    previous_version = table.version()
    updates_df = df.filter("k = 10").withColumn("id", -F.col("id"))
    table.upsert(updates_df, ["k"])

    [rewritten_folder] = set(previous_version.folders).difference(
        table.version().folders
    )
    assert (
        len(previous_version.folders) > 4
        and rewritten_folder.path in table.unused_folders()
    )
    assert not {folder.path for folder in table.version().folders} & set(
        table.unused_folders()
    )
    filtered_df = table.read().filter("id < 0")
    assert (
        collect_sorted_rows(filtered_df) == [(10, -10)] and table.row_count() == 30_000
    )
    assert "LessThan(id,0)" in get_query_plan(
        filtered_df
    ) and "Exchange" not in get_query_plan(filtered_df)
    assert (
        len(table.version().folders_for(KeySet(updates_df, ["k"], ScratchDir(spark))))
        == 1
    )


def test_large_upsert_shuffles_only_updates(spark, table, set_conf, monkeypatch):
    set_conf(PARTITION_BYTES_SETTING, 40_000)
    set_conf(SMALL_TABLE_BYTES_CONF, 30_000)
    df = spark.range(30_000).selectExpr("id AS k", "id AS v")
    table.replace(df)
    table.bucket("k")
    plans, original_arrange = [], Layout.arrange

    def spy_arrange(*args):
        plans.append(get_query_plan(original_arrange(*args)))
        return original_arrange(*args)

    monkeypatch.setattr(Layout, "arrange", spy_arrange)
    table.upsert(df.filter("k % 3 > 0").withColumn("v", -F.col("v")), ["k"])
    assert [") Exchange" in plan for plan in plans] == [True] + [False] * (
        len(plans) - 1
    )
    assert len(plans) > 4
    assert collect_sorted_rows(
        table.read().selectExpr("count(*)", "count_if(v < 0)")
    ) == [(30_000, 20_000)]


@pytest.mark.parametrize(("most_buckets", "shuffles"), [(64, 0), (2, 1)])
def test_bucketing_shuffles_only_above_max_direct_buckets(
    spark, table, set_conf, monkeypatch, writes_to, most_buckets, shuffles
):
    monkeypatch.setattr(tables, "MAX_DIRECT_BUCKETS", most_buckets)
    set_conf(PARTITION_BYTES_SETTING, 20_000)
    table.replace(spark.range(30_000))
    table.bucket("id")
    assert writes_to(table) == [0, shuffles] and table.row_count() == 30_000
    assert collect_sorted_rows(
        table.read(keys=KeySet(spark.range(7, 8), ["id"], ScratchDir(spark)))
    ) == [(7,)]


def test_upsert_buckets_large_table_in_single_rewrite(
    spark, table, set_conf, writes_to
):
    set_conf(PARTITION_BYTES_SETTING, 40_000)
    df = spark.range(30_000).selectExpr("id AS k", "id AS v")
    table.replace(df)
    updates_df = df.filter("k = 10").withColumn("v", -F.col("v"))
    table.upsert(updates_df, ["k"])
    assert writes_to(table) == [0, 1, 0]
    assert len(table.version().folders) > 4 and table.row_count() == 30_000
    assert collect_sorted_rows(
        table.read(keys=KeySet(updates_df, ["k"], ScratchDir(spark)))
    ) == [(10, -10)]


@pytest.mark.parametrize("by_upsert", [True, False])
def test_bucketing_sort_tasks_are_smaller_than_file_splits(
    spark, table, set_conf, tasks_of_writes, by_upsert
):
    df = spark.range(30_000).selectExpr("id AS k", "id AS v")
    table.replace(df)
    set_conf(PARTITION_BYTES_SETTING, table.version().size // 2)
    set_conf("spark.sql.files.maxPartitionBytes", table.version().size // 10)
    if by_upsert:
        table.upsert(df.filter("k = 10"), ["k"])
    else:
        table.bucket("k")
    num_tasks, _ = tasks_of_writes(table.name)[-1]
    assert num_tasks >= 40 and table.version().split
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_single_bucket_is_rewritten_without_sort(spark, table, set_conf, monkeypatch):
    set_conf(PARTITION_BYTES_SETTING, 40_000)
    df = spark.range(30_000).selectExpr("id AS k", "id AS v")
    table.replace(df)
    table.bucket("k")
    plans, original_arrange = [], Layout.arrange

    def spy_arrange(*args):
        plans.append(get_query_plan(original_arrange(*args)))
        return original_arrange(*args)

    monkeypatch.setattr(Layout, "arrange", spy_arrange)
    updates_df = df.filter("k = 10").withColumn("v", -F.col("v"))
    table.upsert(updates_df, ["k"])
    assert "LeftAnti" in plans[-1] and ") Sort" not in plans[-1]
    assert collect_sorted_rows(
        table.read(keys=KeySet(updates_df, ["k"], ScratchDir(spark)))
    ) == [(10, -10)]
    assert table.row_count() == 30_000


def test_appends_by_day_are_compacted_and_reads_prune_old_partitions(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SMALL_FOLDERS", 2)
    table.replace(create_literal_df(spark, [[None]], "micros bigint"))
    timestamps = [n * MICROS_PER_DAY // 6 for n in range(-6, 6)]
    file_counts = []
    for ts in timestamps:
        table.append(create_literal_df(spark, [[ts]], "micros bigint"), by_day="micros")
        file_counts.append(len(table.read_since("micros", ts).inputFiles()))
    # Every count includes the file written before the table was partitioned by day.
    assert file_counts == [2, 3] * 6
    assert collect_sorted_rows(table.read_since("micros", timestamps[4])) == [
        (ts,) for ts in timestamps[4:]
    ]
    assert table.row_count() == 1 + len(timestamps)


def test_unused_folders_are_listed_but_not_deleted(table, frame):
    for value in range(3):
        table.replace(frame(("a", value)))
    assert table.unused_folders(keep_versions=2) == [table.version(1).folders[0].path]
    assert collect_sorted_rows(table.read(version=1)) == [("a", 0)]


def test_warehouse_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, frame, set_conf
):
    Warehouse(spark, tmp_path).raw("lines").append(frame(("a", 1)))
    set_conf("spark.sql.parquet.compression.codec", "gzip")
    lines_table = Warehouse(spark, tmp_path).raw("lines")
    lines_table.append(frame(("b", 2)))
    assert sorted(file.split(".")[-2] for file in lines_table.read().inputFiles()) == [
        "gz",
        "zstd",
    ]
    assert collect_sorted_rows(lines_table.read()) == [("a", 1), ("b", 2)]


def test_scratch_files_use_warehouse_compression_codec(warehouse, frame):
    with warehouse.scratch() as scratch:
        [file] = scratch.materialize(frame(("a", 1))).inputFiles()
    assert file.endswith(".zstd.parquet")


def test_commit_log_rejects_conflicting_write(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 7):
        commit_log.append({"number": version})
        assert commit_log.length() == version
    with pytest.raises(FileExistsError):
        commit_log.write(6, {"number": "other"})
    assert commit_log.latest() == {"number": 6}


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_its_own_files(
    spark, frame
):
    retained_df = ScratchDir(spark).materialize(frame(("a", 1)))
    with ScratchDir(spark) as scratch:
        scratch.materialize(frame(("b", 2)))
        scratch_path = Path(scratch.path(""))
        assert scratch_path.is_dir() and str(scratch_path.parent) == spark.conf.get(
            CHECKPOINT_SETTING
        )
    assert not scratch_path.exists()
    assert collect_sorted_rows(retained_df) == [("a", 1)]
