"""Store a corpus as one compressed sequence of token ids, ordered by document id.

The output directory contains two tables. `frequencies` is the corpus-wide frequency table shared
by all blocks. `blocks` has one row per rANS block: its start offset in the full sequence, its
documents, and its payload. Spark writes both, so a lost executor leaves no partial files, and any
number of tasks can decode in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.support.arrays import binary_column, lengths_to_offsets
from martwright.llm.support.tables import store_large_rows
from martwright.llm.support.tasks import (
    rebatch_by_size,
    map_batches,
    map_partitions,
    sanitized_text,
)
from martwright.llm.tokens.rans import FrequencyTable, decode_block, encode_block
from martwright.llm.tokens.vocabulary import default_path
from martwright.llm.tokens.word_cache import CachingTokenizer
from martwright.storage.files import escape_glob
from martwright.storage.scratch import ScratchDir

# Target text size per block. Documents are never split across blocks.
BLOCK_TEXT_BYTES = 5 * 2**19

_BLOCK_METADATA_FIELDS = "n_tokens long, doc_ids array<long>, doc_tokens array<long>"
_BLOCK_SCHEMA = f"start long, {_BLOCK_METADATA_FIELDS}, payload binary"
_FREQUENCY_SCHEMA = "token_id long, frequency long"
_STAGED_BLOCK_SCHEMA = (
    f"part long, start_in_part long, {_BLOCK_METADATA_FIELDS}, "
    "distinct_ids array<long>, counts array<long>, id_type string, payload binary"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize each full `text`, append `eos_id`, and write all ids to a new directory.

    A null or empty text produces only the EOS id. Documents with a null `doc_id` sort first. Rows
    with a duplicate `doc_id` are all written, ordered by text hash. Other columns are not stored.
    Empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or default_path(), encoding="utf-8") as tokenizer_file:
        tokenizer_bc = spark.sparkContext.broadcast(
            CachingTokenizer(tokenizer_file.read())
        )

    def stage_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in rebatch_by_size(batches, "text", block_text_bytes):
            block = _build_staged_block(batch, tokenizer_bc.value, eos_id)
            location = {
                "part": [TaskContext.get().partitionId()],
                "start_in_part": [offset],
            }
            yield pa.record_batch(location | block)
            offset += block["n_tokens"][0]

    # rANS encoding needs corpus-wide token counts, so stage the blocks first.
    with ScratchDir(spark) as scratch:
        staged = map_partitions(
            _range_partition_and_sort(docs), stage_blocks, _STAGED_BLOCK_SCHEMA
        )
        staged = store_large_rows(staged, scratch.path("drafts"))
        _write_frequencies(staged, f"{path}/frequencies")
        table_bc = _broadcast_frequency_table(spark, path)
        blocks = map_batches(
            _assign_block_offsets(staged),
            lambda batch: _encode_blocks(batch, table_bc.value),
            _BLOCK_SCHEMA,
        )
        store_large_rows(blocks, f"{path}/blocks")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the sequence, `n_tokens` and `token_ids`.

    The ids are little-endian unsigned 32-bit integers and include the EOS id. A corrupt block
    fails the read.
    """
    table_bc = _broadcast_frequency_table(spark, path)

    def decode(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks.to_struct_array():
            ids = decode_block(block["payload"].as_py(), table_bc.value)
            offsets = lengths_to_offsets(block["doc_tokens"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": block["start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": binary_column(ids, offsets),
                }
            )

    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_batches(_read_blocks(spark, path), decode, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range [`start`, `stop`) as one row of `start` and `token_ids` per block.

    Blocks outside the range are skipped. Within a block, decoding begins at the nearest checkpoint.
    """
    table_bc = _broadcast_frequency_table(spark, path)

    def decode(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for offset, payload in zip(*blocks.to_pydict().values(), strict=True):
            ids = decode_block(
                payload, table_bc.value, max(0, start - offset), stop - offset
            )
            yield pa.record_batch(
                {"start": [max(start, offset)], "token_ids": [ids.tobytes()]}
            )

    overlapping = _read_blocks(spark, path).filter(
        f"start < {stop} AND start + n_tokens > {start}"
    )
    min_start = overlapping.agg(F.min("start")).first()[0] or 0
    payloads = overlapping.filter(F.col("start") >= min_start).select(
        "start", "payload"
    )
    return map_batches(payloads, decode, "start long, token_ids binary")


def _range_partition_and_sort(docs: DataFrame) -> DataFrame:
    """Range-partition and sort, breaking ties by input partition id to spread out duplicates."""
    sort_keys = ["doc_id", "fingerprint", "origin"]
    df = docs.select(
        F.col("doc_id").cast("long"),
        sanitized_text(),
        F.xxhash64("text").alias("fingerprint"),
        F.spark_partition_id().alias("origin"),
    )
    return (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _build_staged_block(
    docs: pa.RecordBatch, tokenizer: CachingTokenizer, eos_id: int
) -> dict:
    ids, offsets = tokenizer.encode(docs["text"])
    ids = np.insert(ids, offsets[1:], eos_id)
    counts = np.bincount(ids)
    downcast_ids = ids.astype(np.min_scalar_type(len(counts)))
    return {
        "n_tokens": [len(ids)],
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "doc_tokens": [np.diff(offsets) + 1],
        "distinct_ids": [np.flatnonzero(counts)],
        "counts": [counts[counts > 0]],
        "id_type": [downcast_ids.dtype.str],
        "payload": [zstandard.compress(downcast_ids.tobytes())],
    }


def _write_frequencies(staged: DataFrame, path: str) -> None:
    """Write the frequency table, collecting only one count per vocabulary entry to the driver."""
    per_block = staged.select(F.inline(F.arrays_zip("distinct_ids", "counts")))
    counts = _index_by_token_id(per_block.groupBy("distinct_ids").agg(F.sum("counts")))
    frequencies = FrequencyTable.from_counts(counts).frequencies
    ids = np.flatnonzero(frequencies)
    table = pa.table({"token_id": ids, "frequency": frequencies[ids]})
    staged.sparkSession.createDataFrame(table, _FREQUENCY_SCHEMA).coalesce(
        1
    ).write.parquet(path)


def _assign_block_offsets(staged: DataFrame) -> DataFrame:
    """Compute each block's global `start` offset from the token count of each shuffle partition."""
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_sizes = staged.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    offsets = partition_sizes.select(
        "part", F.zeroifnull(F.sum("n").over(preceding)).alias("offset")
    )
    return staged.join(F.broadcast(offsets), "part").selectExpr(
        "offset + start_in_part AS start",
        "n_tokens",
        "doc_ids",
        "doc_tokens",
        "id_type",
        "payload",
    )


def _encode_blocks(
    staged: pa.RecordBatch, table: FrequencyTable
) -> Iterator[pa.RecordBatch]:
    metadata = staged.drop_columns(["id_type", "payload"])
    for i, (id_type, payload) in enumerate(zip(staged["id_type"], staged["payload"])):
        ids = np.frombuffer(zstandard.decompress(payload.as_py()), id_type.as_py())
        yield metadata[i : i + 1].append_column(
            "payload", pa.array([encode_block(ids, table)])
        )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(escape_glob(f"{path}/blocks"))


def _broadcast_frequency_table(spark: SparkSession, path: str) -> Broadcast:
    df = spark.read.schema(_FREQUENCY_SCHEMA).parquet(
        escape_glob(f"{path}/frequencies")
    )
    return spark.sparkContext.broadcast(FrequencyTable(_index_by_token_id(df)))


def _index_by_token_id(pairs: DataFrame) -> np.ndarray:
    """Collect (token id, value) rows into a dense array indexed by token id."""
    ids, values = (column.to_numpy() for column in pairs.toArrow().columns)
    values_by_id = np.zeros(ids.max(initial=-1) + 1, np.int64)
    values_by_id[ids] = values
    return values_by_id
