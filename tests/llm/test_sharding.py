"""Tests for sharding by extendible hashing, checked against a reference that splits buckets recursively."""

from collections import Counter

from pyspark.sql import functions as F

from martwright.llm.sharding import assign_shards, read_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    collect_dicts,
    uses_python_udf,
    with_conflicting_columns,
)

TEXTS = [prose(n, 5 + n * 7 % 90, "east") for n in range(300)]


def size(row):
    return len((row["text"] or "").encode())


def compute_reference_shards(rows, max_bytes, bucket=1, depth=0):
    if sum(map(size, rows)) <= max_bytes or len(rows) == 1:
        return {row["doc_id"]: (bucket, depth, sum(map(size, rows))) for row in rows}
    assignments = {}
    for bit in (0, 1):
        child_rows = [row for row in rows if row["bits"] >> (63 - depth) & 1 == bit]
        assignments |= compute_reference_shards(
            child_rows, max_bytes, 2 * bucket + bit, depth + 1
        )
    return assignments


def assert_shards_within_limit(rows, max_bytes):
    bytes_per_shard = Counter()
    rows_per_shard = Counter(row["shard"] for row in rows)
    for row in rows:
        bytes_per_shard[row["shard"]] += size(row)
    assert all(row["shard_bytes"] == bytes_per_shard[row["shard"]] for row in rows)
    assert all(
        n_bytes <= max_bytes or rows_per_shard[shard] == 1
        for shard, n_bytes in bytes_per_shard.items()
    )


def test_only_oversized_buckets_are_split(spark, as_if_large):
    docs = make_documents_df(spark, TEXTS + EDGE_CASE_TEXTS).withColumn(
        "bits", F.xxhash64("doc_id")
    )
    sharded_df = assign_shards(docs, max_bytes=1000)
    rows = collect_dicts(sharded_df)
    assignments = {
        row["doc_id"]: (row["shard"], row["depth"], row["shard_bytes"]) for row in rows
    }
    assert assignments == compute_reference_shards(rows, 1000) and len(rows) == len(
        TEXTS + EDGE_CASE_TEXTS
    )
    assert_shards_within_limit(rows, 1000)
    assert not uses_python_udf(sharded_df)


def test_adding_documents_moves_rows_only_to_descendant_shards(spark):
    before = collect_dicts(
        assign_shards(make_documents_df(spark, TEXTS[:200]), 9000), "doc_id"
    )
    after = collect_dicts(
        assign_shards(make_documents_df(spark, TEXTS), 9000), "doc_id"
    )
    assert {new["depth"] > old["depth"] for old, new in zip(before, after)} == {
        True,
        False,
    }
    for old, new in zip(before, after):
        assert new["shard"] >> (new["depth"] - old["depth"]) == old["shard"]


def test_duplicate_and_null_ids_are_split_across_shards_only_on_overflow(spark):
    ids = [1] * 100 + [None] * 100 + [2, 2, *range(3, 50)]
    docs = with_conflicting_columns(
        make_documents_df(spark, ["x" * 50] * len(ids), ids), "shard", "slot", "n_bytes"
    )
    rows = collect_dicts(assign_shards(docs, max_bytes=500))
    assert Counter(row["doc_id"] for row in rows) == Counter(ids)
    assert_shards_within_limit(rows, 500)
    assert len({row["shard"] for row in rows if row["doc_id"] == 2}) == 1
    assert {(row["hash"], row["slot"], row["odd.name"]) for row in rows} == {
        ("clutter",) * 3
    }


def test_output_is_partitioned_by_shard_and_preserves_all_rows(spark, tmp_path):
    write_shards(
        make_documents_df(spark, TEXTS + EDGE_CASE_TEXTS),
        str(tmp_path / "shards"),
        max_bytes=40_000,
    )
    rows = collect_dicts(read_shards(spark, str(tmp_path / "shards")), "doc_id")
    assert [row["text"] for row in rows] == TEXTS + EDGE_CASE_TEXTS
    assert_shards_within_limit(rows, 40_000)
    partition_dirs = {path.name for path in (tmp_path / "shards").glob("shard=*")}
    assert partition_dirs == {f"shard={row['shard']}" for row in rows}


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_shards(make_documents_df(spark, []), str(tmp_path / "shards"))
    assert read_shards(spark, str(tmp_path / "shards")).count() == 0
