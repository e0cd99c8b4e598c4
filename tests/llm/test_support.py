"""Tests for the utilities shared by the LLM operators."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm.support.arrays import (
    lengths_to_offsets,
    pack_varints,
    unpack_varints,
)
from martwright.llm.support.components import connected_components
from martwright.llm.support.key_totals import Occurrences, with_key_totals
from martwright.llm.support.sampling import MAX_LABELS, sample_per_label
from martwright.llm.support.tables import join_lookup
from martwright.llm.support.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    rebatch_by_size,
    map_batches,
)
from martwright.llm.support.words import split_words
from martwright.storage.scratch import ScratchDir, materialize
from tests.llm.corpus import make_documents_df, collect_dicts, with_conflicting_columns


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    decoded_values, decoded_offsets = unpack_varints(pack_varints(values, offsets))
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAéÉ \t\n\x00\xa0", "a" * 7, "a" * 31])), min_size=1
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    expected_words = [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a")) for text in texts
    ]
    actual = split_words(pa.array(texts))
    assert np.diff(actual.offsets).tolist() == [len(words) for words in expected_words]
    word_hash_pairs = set(
        zip(sum(expected_words, []), actual.hashes.tolist(), strict=True)
    )
    assert (
        len(word_hash_pairs)
        == len(set(sum(expected_words, [])))
        == len(set(actual.hashes.tolist()))
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path_nodes = np.random.default_rng(0).permutation(np.arange(100, 140)).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (7, 8),
        (8, 7),
    ]
    with ScratchDir(spark) as scratch:
        edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
        actual = connected_components(edges_df, scratch, links_per_task=40).collect()
    expected = [
        (8, 7),
        *((n, 100) for n in range(101, 140)),
        *((n, 500) for n in range(501, 560)),
    ]
    assert sorted(map(tuple, actual)) == [*expected, (999, 500)]


@pytest.mark.parametrize("parcels_per_group", [3, 23, 24])
def test_key_totals_are_exact_at_any_aggregation_depth(spark, parcels_per_group):
    # Key 0 is in every chunk, so its bucket needs two, one or zero intermediate aggregation levels.
    keys = [[0, 0, 1 + n % 5, 2**62 + n] for n in range(24)]
    chunks_df = spark.createDataFrame(
        pa.table({"keys": keys, "n_keys": [4] * len(keys)})
    )

    def extract_occurrences(chunk):
        chunk_keys = np.array(chunk["keys"][0].as_py())
        return Occurrences(chunk_keys, np.tile([1, 300], (len(chunk_keys), 1)))

    def build_output(chunk, occurrences, totals):
        return pa.table([occurrences.keys, *totals.T], ["key", "n", "amount"])

    with ScratchDir(spark) as scratch:
        schema = "key long, n long, amount long"
        totals_df = with_key_totals(
            chunks_df,
            extract_occurrences,
            build_output,
            schema,
            scratch,
            parcels_per_group,
        )
        rows = sorted(map(tuple, totals_df.collect()))
    counts = Counter(sum(keys, []))
    assert rows == [
        (key, counts[key], 300 * counts[key]) for key in sorted(counts.elements())
    ]


def test_large_lookup_join_with_skewed_key_preserves_rows_and_columns(
    spark, as_if_large
):
    skewed_df = with_conflicting_columns(
        spark.range(30_000).withColumn("of", F.expr("if(id % 3 = 0, 0, id)"))
    )
    lookup_df = materialize(spark.range(100).selectExpr("id AS key", "id + 1 AS label"))
    joined_df = join_lookup(materialize(skewed_df), F.col("of"), lookup_df, "key")
    assert sorted(joined_df.columns) == sorted(skewed_df.columns)
    counts = joined_df.selectExpr(
        "count_if(key = 'clutter')", "count_if(label = of + 1)"
    ).first()
    assert tuple(counts) == (30_000, 10_066)


def test_sample_is_bounded_per_label_and_ignores_duplicates(spark):
    texts = (
        [f"text {n}" for n in range(1000)] + ["copied"] * 500 + [None, "", "unlabelled"]
    )
    labels = ["many"] * 1000 + ["one"] * 500 + ["none", "none", None]
    sample = sample_per_label(make_documents_df(spark, texts, kind=labels), "kind", 100)
    label_counts = Counter(row["label"] for row in collect_dicts(sample.rows))
    assert sample.labels == ["many", "one"]
    assert 60 < label_counts[0] < 140 and label_counts[1] == 1


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="more than"):
        sample_per_label(
            make_documents_df(spark, ["text"] * (MAX_LABELS + 1)), "doc_id", 10
        )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.none() | st.text("ab", max_size=30), max_size=30)))
def test_rebatching_fills_batches_regardless_of_input_batch_sizes(input_batches):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in input_batches
    ]
    output_batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_size(record_batches, "text", 1000)
    ]
    assert sum(output_batches, []) == sum(input_batches, [])
    # Each row counts as 64 to 94 bytes towards the batch size limit.
    assert all(1 <= len(batch) <= 16 for batch in output_batches)
    assert all(len(batch) >= 10 for batch in output_batches[:-1])


@pytest.mark.parametrize("own_limit", [None, 2 * BATCH_BYTES])
def test_arrow_batch_size_uses_default_unless_set_in_session(
    spark, set_conf, own_limit
):
    set_conf(BATCH_BYTES_SETTING, own_limit or 1)
    if own_limit is None:
        spark.conf.unset(BATCH_BYTES_SETTING)
    text_col = F.repeat(F.lit("a"), BATCH_BYTES // 10).alias("text")
    df = spark.range(50, numPartitions=1).select(text_col)
    batch_sizes_df = map_batches(
        df, lambda batch: [pa.record_batch({"n": [len(batch)]})], "n long"
    )
    batch_sizes = [row.n for row in batch_sizes_df.collect()]
    assert sum(batch_sizes) == 50
    assert max(batch_sizes) == pytest.approx(20 if own_limit else 10, abs=1)
