"""Round-trip tests for rANS-encoded blocks and the token files that store them."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from martwright.llm.tokens import rans
from martwright.llm.tokens.files import read_documents, read_range, write_token_files
from martwright.llm.tokens.vocabulary import default_path
from martwright.llm.tokens.word_cache import CachingTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    collect_dicts,
    with_conflicting_columns,
)
from tests.llm.test_bpe import TEXT_STRATEGY, ids_of

END_TOKEN_ID = 2
CORPUS = [*(prose(n, n % 300, "north") for n in range(400)), *EDGE_CASE_TEXTS]


def encode_token_ids(ids):
    freq_table = rans.FrequencyTable.from_counts(np.bincount(ids))
    return rans.encode_block(ids, freq_table), freq_table


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(0, 70_000), max_size=20), st.integers(1, 60))
def test_arbitrary_token_ids_round_trip(pattern, repeats):
    ids = np.array(pattern * repeats, np.int64)
    assert rans.decode_block(*encode_token_ids(ids)).tolist() == ids.tolist()


def test_block_compresses_near_entropy_bound_and_decodes_from_any_checkpoint():
    checkpoint_interval = rans.MAX_LANES * rans.ROWS_PER_SPAN
    ids = np.random.default_rng(0).zipf(1.3, 2 * checkpoint_interval + 12_345) % 50_000
    block, freq_table = encode_token_ids(ids)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    assert len(block) < 1.04 * len(ids) * -(probabilities @ np.log2(probabilities)) / 8
    for start, stop in [
        (0, None),
        (checkpoint_interval - 5, checkpoint_interval + 5),
        (2 * checkpoint_interval, 3 * checkpoint_interval),
        (7, 7),
    ]:
        assert np.array_equal(
            rans.decode_block(block, freq_table, start, stop), ids[start:stop]
        )


def test_detects_corrupt_blocks_and_mismatched_frequency_tables():
    block, freq_table = encode_token_ids(np.arange(300) % 7)
    # Deliberately corrupt the block by flipping one bit at each byte position.
    bit_flipped_blocks = [
        block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :] for n in range(len(block))
    ]
    for corrupt_block in [*bit_flipped_blocks, block[:-1], b""]:
        with pytest.raises(rans.CorruptBlock):
            rans.decode_block(corrupt_block, freq_table)
    with pytest.raises(rans.CorruptBlock, match="frequency table"):
        rans.decode_block(block, encode_token_ids(np.arange(8))[1])
    with pytest.raises(ValueError, match="lacks an id"):
        rans.encode_block(np.array([1]), encode_token_ids(np.array([0, 2]))[1])


@pytest.fixture(scope="module", params=["byte_bpe_50k", "word_bpe_49k"])
def tokenizers(request):
    reference_tokenizer = Tokenizer.from_file(
        default_path().replace("byte_bpe_50k", request.param)
    )
    return reference_tokenizer, CachingTokenizer(reference_tokenizer.to_str())


@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_caching_tokenizer_matches_reference_tokenizer(tokenizers, texts):
    reference_tokenizer, caching_tokenizer = tokenizers
    ids, offsets = caching_tokenizer.encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_trailing_whitespace_does_not_leak_into_next_text(library):
    config = json.loads(library.to_str())
    config["model"]["vocab"]["ĠĠ"] = library.get_vocab_size()
    config["model"]["merges"].append(["Ġ", "Ġ"])
    config["added_tokens"] = []
    ids, _ = CachingTokenizer(json.dumps(config)).encode(pa.array(["  ", "a"]))
    assert ids.tolist() == [library.get_vocab_size(), library.token_to_id("a")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    docs = make_documents_df(spark, CORPUS[::-1], reversed(range(-5, len(CORPUS) - 5)))
    write_token_files(
        with_conflicting_columns(docs, "start", "part"),
        path,
        END_TOKEN_ID,
        block_text_bytes=20_000,
    )
    return path


def test_documents_round_trip_in_doc_id_order(spark, library, folder):
    rows = collect_dicts(read_documents(spark, folder), "doc_id")
    expected = [[*library.encode(text or "").ids, END_TOKEN_ID] for text in CORPUS]
    lengths = [len(ids) for ids in expected]
    assert [ids_of(row["token_ids"]) for row in rows] == expected
    assert [row["n_tokens"] for row in rows] == lengths
    assert [row["start"] for row in rows] == np.cumsum([0, *lengths[:-1]]).tolist()


def test_reads_token_range_across_blocks(spark, library, folder):
    token_ids = [
        token
        for text in CORPUS[:250]
        for token in [*library.encode(text).ids, END_TOKEN_ID]
    ]
    rows = collect_dicts(read_range(spark, folder, 30_001, 60_002), "start")
    assert len(rows) > 2 and rows[0]["start"] == 30_001
    assert (
        ids_of(b"".join(row["token_ids"] for row in rows)) == token_ids[30_001:60_002]
    )


def test_null_ids_sort_first_and_duplicate_rows_are_preserved(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, ["a"] * 41, [*[3] * 39, None, 1]),
        str(tmp_path),
        END_TOKEN_ID,
    )
    rows = collect_dicts(read_documents(spark, str(tmp_path)), "start")
    assert [row["doc_id"] for row in rows] == [None, 1, *[3] * 39]
    assert [row["start"] for row in rows] == list(range(0, 82, 2))


def test_reading_corrupt_file_raises_checksum_error(spark, folder, tmp_path):
    blocks = pq.read_table(f"{folder}/blocks")
    # Deliberately corrupt the blocks by truncating their payloads.
    truncated_payloads = pa.array(
        [payload[:-9] for payload in blocks["payload"].to_pylist()]
    )
    corrupt_blocks = blocks.drop_columns("payload").append_column(
        "payload", truncated_payloads
    )
    pq.write_to_dataset(corrupt_blocks, tmp_path / "blocks")
    pq.write_to_dataset(
        pq.read_table(f"{folder}/frequencies"), tmp_path / "frequencies"
    )
    with pytest.raises(PythonException, match="checksum"):
        read_documents(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_blocks(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), END_TOKEN_ID)
    assert read_documents(spark, str(tmp_path)).count() == 0
