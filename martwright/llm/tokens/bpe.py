"""Encode and decode a corpus with the streaming BPE transducer. Neither needs a shuffle.

Ids match those of the `tokenizers` library for the same file, without added BOS or EOS tokens. A
special token that appears literally in a text is encoded as its id. The `token_ids` column stores
ids as little-endian unsigned 32-bit integers, ready for `numpy.frombuffer(ids, "<u4")`.

Texts are never truncated. All rows are preserved, including duplicates and rows with a null id,
and empty input produces empty output. Output columns replace existing columns of the same name.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.support.tasks import map_batches, split_batch
from martwright.llm.tokens.transducer import Transducer
from martwright.llm.tokens.vocabulary import Vocabulary


class _CodecStep(NamedTuple):
    """A step whose `compute` maps the `source` column to those in `results` (name to SQL type)."""

    source: str
    compute: Callable[[Transducer, list[bytes]], Sequence[pa.Array]]
    results: dict[str, str]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each full `text`. Null and empty texts have no tokens."""
    return _apply_codec_steps(docs, vocabulary, _ENCODE)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded_text` column. Null or empty ids give an empty string.

    Special tokens decode to their literal text, unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return _apply_codec_steps(encoded, vocabulary, _DECODE)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode_documents` and then `decode_documents` in a single pass."""
    return _apply_codec_steps(docs, vocabulary, _ENCODE, _DECODE)


def _encode(transducer: Transducer, texts: list[bytes]) -> Sequence[pa.Array]:
    packed = transducer.encode_all([text.decode(errors="replace") for text in texts])
    return pa.array(packed), pa.array([len(ids) // 4 for ids in packed])


def _decode(transducer: Transducer, packed: list[bytes]) -> Sequence[pa.Array]:
    return [pa.array([transducer.decode(ids) for ids in packed])]


_ENCODE = _CodecStep("text", _encode, {"token_ids": "binary", "n_tokens": "long"})
_DECODE = _CodecStep("token_ids", _decode, {"decoded_text": "string"})


def _apply_codec_steps(
    df: DataFrame, vocabulary: Vocabulary, *steps: _CodecStep
) -> DataFrame:
    transducer_bc = df.sparkSession.sparkContext.broadcast(Transducer(vocabulary))
    df = df.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for step in steps
            for name, dtype in step.results.items()
        }
    )
    # Spark cannot pass some column names to Python, so temporarily rename columns by position.
    aliases = {name.lower(): str(i) for i, name in enumerate(df.columns)}
    aliased_df = df.toDF(*map(str, range(len(df.columns))))

    def apply_steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch_slice in split_batch(batch, aliases[steps[0].source]):
            columns = dict(
                zip(batch_slice.column_names, batch_slice.columns, strict=True)
            )
            for source, compute, results in steps:
                values = (
                    columns[aliases[source]]
                    .cast(pa.binary())
                    .fill_null(b"")
                    .to_pylist()
                )
                columns |= zip(
                    map(aliases.get, results), compute(transducer_bc.value, values)
                )
            yield pa.record_batch(columns, schema=batch_slice.schema)

    return map_batches(aliased_df, apply_steps, aliased_df.schema).toDF(*df.columns)
