"""Tests for the corpus pipeline and queries, using synthetic and sample data."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martwright.llm import queries
from martwright.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_top_k,
    apply_random_edits,
    junk,
    prose,
    collect_dicts,
)
from tests.llm.test_bpe import ids_of
from tests.llm.test_near_duplicates import brute_force_duplicate_groups

PER_DOCUMENT_QUERIES = [
    queries.document_shards,
    queries.quality_scores,
    queries.token_digests,
    queries.target_likeness,
    queries.mixing_rates,
    queries.near_duplicate_groups,
    queries.document_languages,
    queries.token_file_contents,
]
SEARCH_QUERIES = [queries.nearest_neighbours, queries.top_inner_products]


def parametrize_queries(dataset, *query_fns):
    return pytest.mark.parametrize(
        ("query", "data"), [(query, dataset) for query in query_fns]
    )


def sample(table_name):
    table = pq.read_table(
        Path(os.environ["TEST_DATA_DIR"], "sf0.01", f"{table_name}.parquet")
    )
    return table.sort_by(table.column_names[0])


def sort_by_doc_id(result):
    return result.sort_by("doc_id").to_pylist()


def test_each_stage_produces_expected_rows(spark, library, tmp_path):
    languages = ["west"] * 150 + ["south"] * 50
    clean_texts = [prose(n, 100 + n, language) for n, language in enumerate(languages)]
    duplicates = [
        *clean_texts[:10],
        *(apply_random_edits(text, 0, 1) for text in clean_texts[10:20]),
    ]
    texts = [
        *clean_texts,
        *duplicates,
        *(junk(n, 150) for n in range(40)),
        *EDGE_CASE_TEXTS[:4],
        clean_texts[30],
    ]
    ids = [*range(264), 30]
    columns = {
        "doc_id": ids,
        "text": texts,
        "lang": [*languages, *["west"] * 60, *[None] * 5],
    }
    columns |= dict.fromkeys(
        ["score", "row", "rate", "origin", "n_tokens"], ["clutter"] * 265
    )
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    labels = {"doc_id": list(range(264)), "quality": [1] * 220 + [0] * 40 + [1] * 4}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    docs, id_counts = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(columns)
        docs = materialize(stage(spark, docs, str(tmp_path)))
        id_counts[stage_name] = Counter(row["doc_id"] for row in collect_dicts(docs))

    assert (
        not id_counts["quality"].keys() & set(range(220, 260))
        and id_counts["quality"].total() > 218
    )
    assert id_counts["language"] == {
        doc_id: count for doc_id, count in id_counts["quality"].items() if doc_id < 260
    }
    deduplicated_ids = {
        doc_id
        for doc_id in id_counts["language"]
        if doc_id - 200 not in id_counts["language"]
    }
    assert id_counts["near_duplicates"] == dict.fromkeys(deduplicated_ids, 1)
    assert (
        id_counts["mixing"].keys() < deduplicated_ids
        and max(id_counts["mixing"].values()) == 2
    )
    assert all(
        id_counts["mixing"][doc_id]
        for doc_id in deduplicated_ids
        if 150 <= doc_id < 200
    )
    assert id_counts["encoding"] == id_counts["mixing"]
    for row in collect_dicts(docs):
        assert ids_of(row["token_ids"]) == library.encode(texts[row["doc_id"]]).ids
        assert row["round_trips"]


@parametrize_queries(
    "empty", *PER_DOCUMENT_QUERIES, *SEARCH_QUERIES, corpus_pipeline.run
)
def test_empty_input_returns_empty_result(result):
    assert len(result) == 0


@parametrize_queries("sample", *PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_document(result):
    assert (
        sorted(result["doc_id"].to_pylist())
        == sample("documents")["doc_id"].to_pylist()
    )


@parametrize_queries("sample", queries.quality_scores)
def test_quality_prediction_accuracy_on_held_out_documents(result):
    labels = {row["doc_id"]: row["quality"] for row in sample("labels").to_pylist()}
    rows = sort_by_doc_id(result)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.95
    )


@parametrize_queries("sample", queries.document_languages)
def test_language_prediction_accuracy_on_held_out_documents(result):
    pairs = zip(
        sort_by_doc_id(result), sample("documents")["lang"].to_pylist(), strict=True
    )
    assert (
        np.mean(
            [row["lang_pred"] == language for row, language in pairs if row["held_out"]]
        )
        > 0.97
    )


@parametrize_queries("sample", queries.token_digests)
def test_token_digests_match_reference_tokenizer(result, library):
    for row, text in zip(
        sort_by_doc_id(result), sample("documents")["text"].to_pylist(), strict=True
    ):
        ids = np.array(library.encode(text).ids, "<u4")
        assert row["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


@parametrize_queries("sample", queries.token_file_contents)
def test_token_files_match_reference_tokenizer(result, library):
    offset = 0
    for row, text in zip(
        sort_by_doc_id(result), sample("documents")["text"].to_pylist(), strict=True
    ):
        ids = np.array([*library.encode(text).ids, queries.END_OF_DOCUMENT], "<u4")
        assert list(row.values())[1:] == [offset, len(ids), zlib.crc32(ids)]
        offset += len(ids)


@parametrize_queries("sample", queries.near_duplicate_groups)
def test_duplicate_groups_match_brute_force(result):
    expected = brute_force_duplicate_groups(sample("documents")["text"].to_pylist(), 4)
    assert [tuple(row.values()) for row in sort_by_doc_id(result)] == expected


@parametrize_queries("sample", *SEARCH_QUERIES)
def test_search_queries_return_top_k_by_inner_product(query, result):
    vectors = np.array(sample("embeddings")["embedding"].to_pylist())
    ids = range(len(vectors))
    hits = sorted(tuple(row.values()) for row in result.to_pylist())
    if query is queries.top_inner_products:
        assert hits == brute_force_top_k(np.floor(256 * vectors), ids, ids[::50], 5)
    else:
        expected = {hit[::2] for hit in brute_force_top_k(vectors, ids, ids[::20], 20)}
        assert len(expected.intersection(hit[::2] for hit in hits)) >= 0.9 * len(
            expected
        )
