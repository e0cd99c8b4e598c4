"""Run NumPy code in Spark tasks, on size-limited slices of text to bound memory use."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import martwright
from martwright.llm.support.arrays import iter_spans_by_size
from martwright.storage.files import FileSystem
from martwright.storage.scratch import ScratchDir

SLICE_BYTES = 2**20
# Fixed per-row overhead, so that empty texts also count toward the slice size.
ROW_BYTES = 64
# By default Spark sends Python 64 MB batches, and a task holds several copies off-heap.
BATCH_BYTES = 4 * SLICE_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        root = Path(martwright.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(root.rglob("*.py")):
                archive.writestr(
                    source.relative_to(root.parent).as_posix(), source.read_bytes()
                )
        path = ScratchDir(spark).path("martwright-sources.zip")
        fs = FileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.uri(path))
        _shipped_contexts.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session sets its own limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def split_batch(
    batch: pa.RecordBatch, column: str, target_bytes: int = SLICE_BYTES
) -> list[pa.RecordBatch]:
    """Split a batch at row boundaries into slices with about `target_bytes` bytes in `column`."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
    return [
        batch[start:stop] for start, stop in iter_spans_by_size(sizes, target_bytes)
    ]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Apply `split_batch` across a partition's batches, so only the last slice is undersized."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        slices = split_batch(
            pa.concat_batches([*remainder, batch]), column, target_bytes
        )
        yield from slices[:-1]
        remainder = slices[-1:]
    yield from remainder


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Replace each Arrow batch of `df` with the batches that `func` yields for it."""
    return map_partitions(
        df, lambda batches: (out for batch in batches for out in func(batch)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    ship_library(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns in `schema`, which `func` returns as a dict for each slice of texts.

    Only `text` is sent to Python. Existing columns with the same names are replaced.
    """
    ship_library(docs.sparkSession)
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        slices = split_batch(pa.record_batch({"text": texts}), "text")
        results = [pa.record_batch(func(batch_slice["text"])) for batch_slice in slices]
        return pa.concat_batches(results).to_struct_array()

    result = compute_columns(sanitized_text())
    return docs.withColumns(
        {name: result[name] for name in compute_columns.returnType.names}
    )
