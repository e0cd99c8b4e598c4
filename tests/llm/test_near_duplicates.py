"""Tests for near-duplicate detection, checked against brute-force pairwise Jaccard similarity."""

import re
from itertools import combinations

import numpy as np
import pytest

from martwright.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_groups,
)
from martwright.llm.dedup.signatures import SignatureScheme
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    collect_dicts,
    with_conflicting_columns,
)


def extract_shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_duplicate_groups(texts, shingle_size):
    shingle_sets, group_ids = [
        extract_shingles(text, shingle_size) for text in texts
    ], list(range(len(texts)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_id, n == group_id)
        for n, group_id in enumerate(group_ids)
    ]


def collect_duplicate_groups(docs, shingle_size, **kwargs):
    rows = collect_dicts(
        find_duplicate_groups(
            docs, SignatureScheme(shingle_words=shingle_size), **kwargs
        ),
        "doc_id",
    )
    return [tuple(row.values()) for row in rows]


def test_groups_match_brute_force_for_duplicates_edit_chains_and_edge_cases(spark):
    originals = [prose(n, 60 + 10 * n) for n in range(25)]
    near_duplicates = [
        apply_random_edits(text, n, 1 + n % 9) for n, text in enumerate(originals * 2)
    ]
    edit_chain = [prose("chain", 100)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    boundary_texts = [" ".join(map(str, range(length))) for length in (83, 103, 129)]
    short_texts = ["Two Words", "two\n\twords", "two words more", "ÉTÉ", "été"]
    texts = [
        *near_duplicates,
        *originals,
        *originals[:5],
        *edit_chain,
        *boundary_texts,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    expected = brute_force_duplicate_groups(texts, 4)
    boundary_group_ids = [group_id for _, _, group_id, _ in expected[93:96]]
    assert boundary_group_ids == [93, 93, 95]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "origin", "node", "kept", "signature"
    )
    assert collect_duplicate_groups(docs, 4) == expected


def test_groups_match_brute_force_when_buckets_span_many_blocks(spark, as_if_large):
    base_text = prose("base", 120)
    shared_prefix = prose("passage", 80)
    texts = [apply_random_edits(base_text, n, 1 + n % 4) for n in range(60)]
    texts += [
        f"{shared_prefix} {prose(n // 2, 14)} {prose(n, 4, 'south')}" for n in range(60)
    ]
    texts += [texts[0]] * 60
    assert collect_duplicate_groups(
        make_documents_df(spark, texts), 5, block_size=6
    ) == brute_force_duplicate_groups(texts, 5)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (prose(n, 200) for n in range(3))
    texts = [
        text_a,
        text_a,
        apply_random_edits(text_a, 0, 1),
        text_b,
        text_b,
        text_c,
        apply_random_edits(text_c, 0, 1),
        None,
        None,
        "",
    ]
    ids = [5, 5, None, None, None, 5, 2, 7, 8, 9]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "origin", "leads"
    )
    deduplicated_rows = collect_dicts(drop_near_duplicates(docs), "doc_id")
    expected = [
        (2, texts[6]),
        (5, text_a),
        (7, None),
        (8, None),
        (9, ""),
        (None, text_b),
    ]
    assert [(row["doc_id"], row["text"]) for row in deduplicated_rows] == expected
    assert (
        list(deduplicated_rows[0]) == docs.columns
        and deduplicated_rows[0]["origin"] == "clutter"
    )


@pytest.mark.parametrize("texts", [[], [None, "alone"]])
def test_handles_input_without_duplicates(spark, texts):
    assert collect_duplicate_groups(
        make_documents_df(spark, texts), 5
    ) == brute_force_duplicate_groups(texts, 5)


@pytest.mark.parametrize(
    "scheme",
    [SignatureScheme(), SignatureScheme(chunks=12, chunk_symbols=8, chunk_errors=2)],
)
def test_pairs_within_max_distance_match_on_exactly_one_index_key(scheme):
    rng = np.random.default_rng(0)
    [signature] = scheme.signatures([rng.integers(0, 2**63, 500).astype(np.uint64)])
    for matching_chunk in [*range(scheme.chunks), None]:
        mutated = signature.copy()
        for chunk in range(scheme.chunks):
            n_errors = scheme.chunk_errors + (chunk != matching_chunk)
            mutated[
                chunk, rng.choice(scheme.chunk_symbols, n_errors, replace=False)
            ] ^= 1
        shared_keys = np.intersect1d(*scheme.index_keys(np.array([signature, mutated])))
        left, right = (
            np.repeat([sig], len(shared_keys), axis=0) for sig in (signature, mutated)
        )
        is_within_distance = (
            np.count_nonzero(signature != mutated) <= scheme.max_distance
        )
        assert (
            scheme.meet_at(shared_keys, left, right).sum()
            == is_within_distance
            == (matching_chunk is not None)
        )


def test_rejects_scheme_with_high_false_negative_rate():
    assert SignatureScheme().miss_chance < 1e-4
    with pytest.raises(ValueError, match="miss many links"):
        SignatureScheme(percent=60)
