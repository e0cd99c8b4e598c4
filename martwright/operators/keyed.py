"""Filter and deduplicate rows by key.

A key is a list of column names or SQL expressions. Key comparisons are null-safe.
"""

from collections.abc import Sequence
from threading import RLock
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import (
    estimate_input_bytes,
    is_small,
    get_small_table_threshold,
)
from martwright.operators.skew import JoinSide
from martwright.storage.scratch import ScratchDir
from martwright.storage.split import PartitionSpec

# Each key sets four bits in one 64-bit Bloom filter word, for a false positive rate under 2%.
KEYS_PER_WORD = 6
# Caps the broadcast size. A saturated filter sends more false positives to the exact join, but
# never produces false negatives.
MAX_SIEVE_WORDS = 2**21


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the columns in `order`.

    The aggregate is combined map-side, so a key with many versions shuffles only one row
    per task.
    """
    return (
        df.withColumn("_row", F.struct("*"))
        .groupBy(*map(F.expr, key))
        .agg(F.max_by("_row", F.struct(*order)).alias("_row"))
        .select("_row.*")
    )


def alias_key_columns(key: Sequence[str]) -> list[Column]:
    """Alias the key expressions to internal names that do not collide with table columns."""
    return [F.expr(f"{expr} AS _key_{index}") for index, expr in enumerate(key)]


class KeyBloomFilter:
    """Filters large tables by key without shuffling them, allowing some false positives.

    This is sufficient ahead of a join or aggregation on the same key. The keys are not
    materialized, so they should be read directly from files. The filter is built lazily.
    """

    def __init__(self, keys: DataFrame, key: Sequence[str], scratch: ScratchDir):
        """`keys` must have the columns produced by `alias_key_columns(key)`."""
        self._keys = keys
        self._key = list(key)
        self._scratch = scratch
        self._parts: dict[PartitionSpec, set[int]] = {}
        self._words: tuple[DataFrame, Column] | None = None
        self._lock = RLock()

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], scratch: ScratchDir) -> Self:
        return cls(df.select(*alias_key_columns(key)), key, scratch)

    def parts(self, split: PartitionSpec) -> set[int] | None:
        """Return partitions that may hold the keys, or None if not partitioned by a key column."""
        if split.column not in self._key:
            return None
        with self._lock:
            if split not in self._parts:
                partition_id = split.part_of(
                    F.col(f"_key_{self._key.index(split.column)}")
                )
                partition_rows = self._keys.select(partition_id).distinct().collect()
                self._parts[split] = {row[0] for row in partition_rows}
        return self._parts[split]

    def select(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, possibly along with some false positives."""
        # Spark underestimates the key column size of wide rows, so check the full input size too.
        if is_small(self._keys) and estimate_input_bytes(
            self._keys
        ) <= get_small_table_threshold(df.sparkSession):
            return _broadcast_join(df, self._keys, self._key, "semi")
        return self.sifted(df, "semi")

    def sifted(self, df: DataFrame, how: str) -> DataFrame:
        """Apply the Bloom filter to keep possible matches (`semi`) or definite misses (`anti`)."""
        with self._lock:
            if self._words is None:
                key_cols = self._keys.columns
                [count] = self._keys.select(
                    F.approx_count_distinct(F.xxhash64(*key_cols))
                ).first()
                words = min(count // KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
                word, mask = _sieve_place(key_cols, words)
                bloom_df = self._keys.groupBy(word.alias("_word")).agg(
                    F.bit_or(mask).alias("_bits")
                )
                word, mask = _sieve_place(self._key, words)
                might_contain = (word == F.col("_word")) & (
                    mask.bitwiseAND(F.col("_bits")) == mask
                )
                self._words = (
                    F.broadcast(self._scratch.materialize(bloom_df)),
                    might_contain,
                )
        return df.join(*self._words, how)


class KeySet:
    """The keys of a batch, used for exact semi and anti joins against large tables.

    Small key sets are broadcast. For larger ones, a Bloom filter is broadcast instead, and only
    the rows that pass it enter a shuffle join, with hot keys salted. The shuffle therefore scales
    with the batch rather than the table. The keys are computed lazily.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], scratch: ScratchDir):
        self._keys = df.select(*alias_key_columns(key))
        self._key = list(key)
        self._scratch = scratch
        self._is_prepared = False
        self._sieve: KeyBloomFilter | None = None
        self._lock = RLock()

    def prepared(self) -> Self:
        """Deduplicate and materialize the keys once, for reuse across tables."""
        with self._lock:
            if not self._is_prepared:
                self._keys = self._scratch.materialize(self._keys.distinct())
                self._is_prepared = True
        return self

    def sieve(self) -> KeyBloomFilter:
        """Return a Bloom filter over the keys, for callers that tolerate false positives."""
        with self._lock:
            if self._sieve is None:
                self._sieve = KeyBloomFilter(
                    self.prepared()._keys, self._key, self._scratch
                )
        return self._sieve

    def parts(self, split: PartitionSpec) -> set[int] | None:
        """Return partitions that may hold the keys, or None if not partitioned by a key column."""
        return self.sieve().parts(split) if split.column in self._key else None

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._join(df, "semi")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if is_small(self._keys) or is_small(self.prepared()._keys):
            return _broadcast_join(df, self._keys, self._key, how)
        bloom_filter = self.sieve()
        joined_df = self._shuffled_join(bloom_filter.sifted(df, "semi"), how)
        return (
            joined_df
            if how == "semi"
            else bloom_filter.sifted(df, "anti").unionByName(joined_df)
        )

    def _shuffled_join(self, df: DataFrame, how: str) -> DataFrame:
        lookup_df = self._keys.select(F.to_json(F.struct("*")), F.lit(True)).toDF(
            "_key", "_listed"
        )
        keyed_df = df.withColumn(
            "_key", F.to_json(F.struct(*alias_key_columns(self._key)))
        )
        joined_df = JoinSide.probed(keyed_df, "_key").left_join(lookup_df, "_key").rows
        return joined_df.filter(F.isnotnull("_listed") == (how == "semi")).drop(
            "_key", "_listed"
        )


def _broadcast_join(
    df: DataFrame, keys: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    condition = " AND ".join(f"({expr}) <=> _key_{i}" for i, expr in enumerate(key))
    return df.join(F.broadcast(keys), F.expr(condition), how)


def _sieve_place(key: Sequence[str], words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key.

    Keys are hashed as strings so that equal integers of different widths hash identically.
    """
    digest = f"xxhash64({', '.join(f'string({expr})' for expr in key)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({digest}, {n}) & 63))" for n in (0, 6, 12, 18)
    )
    return F.expr(f"shiftrightunsigned({digest}, 24) % {words}"), F.expr(mask)
