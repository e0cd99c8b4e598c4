"""Tests for the streaming BPE transducer, using the `tokenizers` library as a reference."""

import dataclasses
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm.tokens.bpe import decode_documents, encode_documents, round_trip
from martwright.llm.tokens.transducer import (
    LONG_PIECE_THRESHOLD,
    Decoder,
    Encoder,
    Transducer,
)
from martwright.llm.tokens.vocabulary import (
    Vocabulary,
    default_path,
    compute_lookahead_bytes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    collect_dicts,
    with_conflicting_columns,
)

FRAGMENTS = [*"'lrevs t\n!1é🙂　", "<|", "endoftext", "|>", "<|endoftext|>"]
REPEATED_CHAR_RUNS = [char * 70 for char in " a'!7\n"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS + REPEATED_CHAR_RUNS) | st.text(max_size=4)
).map("".join)


@pytest.fixture(scope="module")
def transducer(vocabulary):
    return Transducer(vocabulary)


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None, database=None, max_examples=300)
@given(text=TEXT_STRATEGY, step=st.integers(1, 90))
def test_token_ids_are_independent_of_chunk_size(transducer, library, text, step):
    encoder = Encoder(transducer)
    encoded_chunks = [
        encoder.feed(text[start : start + step]) for start in range(0, len(text), step)
    ]
    encoded_chunks.append(encoder.feed("", final=True))
    assert (
        ids_of(b"".join(encoded_chunks))
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("signs", ["a", "abcdefghé", "0123456789", "=-", " \n", "漢字"])
def test_encodes_long_piece_in_constant_memory(transducer, library, signs):
    text = "".join(random.Random(0).choices(signs, k=8 * transducer.lookahead))
    encoder = Encoder(transducer)
    encoded_chunks = []
    buffer_sizes = []
    for start in range(0, len(text), 100):
        encoded_chunks.append(encoder.feed(text[start : start + 100]))
        buffer_sizes.append(encoder.held_bytes)
    encoded_chunks.append(encoder.feed("", final=True))
    assert ids_of(b"".join(encoded_chunks)) == library.encode(text).ids
    assert max(buffer_sizes) <= 2 * transducer.lookahead + 4 * (
        LONG_PIECE_THRESHOLD + transducer.special_length
    )


def test_full_cache_retains_earliest_entries_without_affecting_ids(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr("martwright.llm.tokens.transducer.REMEMBERED_PIECES", 10)
    small_cache_transducer = Transducer(vocabulary)
    text = "first" + "".join(f" {n % 37}" for n in range(200))
    assert ids_of(small_cache_transducer.encode(text)) == library.encode(text).ids
    assert (
        "first" in small_cache_transducer.known
        and len(small_cache_transducer.known) <= 10
    )


@settings(deadline=None, database=None)
@given(
    pieces=st.lists(
        st.binary(max_size=80) | st.text("an e0=", max_size=80).map(str.encode)
    )
)
def test_batch_merge_matches_individual_merges(transducer, pieces):
    assert list(map(ids_of, transducer.merge_all(pieces))) == list(
        map(transducer.merge, pieces)
    )


def test_batch_encoding_matches_reference_for_each_text(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr("martwright.llm.tokens.transducer.WINDOWS_AT_ONCE", 3)
    monkeypatch.setattr("martwright.llm.tokens.transducer.REMEMBERED_PIECES", 50)
    texts = [
        "twice",
        prose(0, 9000, "east"),
        *(text or "" for text in EDGE_CASE_TEXTS),
        "twice",
    ]
    encoded = Transducer(vocabulary).encode_all(texts)
    assert list(map(ids_of, encoded)) == [library.encode(text).ids for text in texts]


def test_lookahead_equals_merge_chain_length():
    tokens = [b"a", b"b", b"c", b"d", b"cd", b"bc", b"ab"]
    assert compute_lookahead_bytes([(2, 3, 4), (1, 2, 5), (0, 1, 6)], tokens) == 3
    assert compute_lookahead_bytes([(0, 1, 6), (1, 2, 5), (2, 3, 4)], tokens) == 1
    with pytest.raises(ValueError, match="out of order"):
        compute_lookahead_bytes([(6, 4, 5)], tokens)


@pytest.mark.parametrize("seed", range(12))
def test_tokens_before_lookahead_window_are_stable(vocabulary, seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 4:
        left, right = rng.choices(range(len(tokens)), k=2)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    toy_transducer = Transducer(
        dataclasses.replace(vocabulary, token_bytes=tokens, merges=merges)
    )
    for text in map(bytes, itertools.product(b"ab", repeat=9)):
        full_ids = toy_transducer.merge(text)
        for prefix_length in range(toy_transducer.lookahead + 1, len(text)):
            prefix_ids = toy_transducer.merge(text[:prefix_length])
            end_offsets = np.cumsum([len(tokens[token_id]) for token_id in prefix_ids])
            n_stable = np.count_nonzero(
                end_offsets <= prefix_length - toy_transducer.lookahead
            )
            assert prefix_ids[:n_stable] == full_ids[:n_stable]


def test_encoding_matches_reference_across_unicode_planes(transducer, library):
    code_points = [
        code_point
        for code_point in range(1, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert ids_of(transducer.encode(text)) == library.encode(text).ids


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_260)))
def test_incremental_decoding_matches_reference(transducer, library, ids):
    decoder = Decoder(transducer)
    decoded_chunks = [decoder.feed(token_id.to_bytes(4, "little")) for token_id in ids]
    text = "".join([*decoded_chunks, decoder.feed(b"", final=True)])
    assert text == library.decode(ids, skip_special_tokens=False)


def test_edge_case_and_duplicate_documents_round_trip(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, prose(0, 9000, "east"), "twice", "twice"]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [*range(11), None, None]),
        "n_tokens",
        "token_ids",
    )
    rows = collect_dicts(round_trip(docs_df, vocabulary), "doc_id")
    expected = [library.encode(text or "").ids for text in texts]
    assert [ids_of(row["token_ids"]) for row in rows] == expected
    assert [row["n_tokens"] for row in rows] == [len(ids) for ids in expected]
    assert [row["decoded_text"] for row in rows] == [text or "" for text in texts]
    assert [(row["text"], row["odd.name"]) for row in rows] == [
        (t, "clutter") for t in texts
    ]


def test_encode_and_decode_run_as_separate_steps(spark, vocabulary):
    encoded_df = encode_documents(
        make_documents_df(spark, ["one text", "lost"]), vocabulary
    ).drop("text")
    with_nulls_df = encoded_df.withColumn(
        "token_ids", F.expr("if(doc_id = 0, token_ids, NULL)")
    )
    rows = collect_dicts(decode_documents(with_nulls_df, vocabulary), "doc_id")
    assert [row["decoded_text"] for row in rows] == ["one text", ""]
    assert round_trip(make_documents_df(spark, []), vocabulary).count() == 0


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(default_path().replace("byte_bpe_50k", "word_bpe_49k"))
