"""Salted left joins that handle key skew on either side.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
it never splits the right side of a left join. That excludes joins with an aggregate, chained joins
on the same key, and orders with a huge number of lines. Hot keys are therefore detected up front
and salted. Detection affects only partitioning: regardless of its accuracy, the result is
identical to a plain left join.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import is_small
from martwright.operators.frequent import find_frequent_values

# Fraction of rows sampled for hot key detection.
SAMPLE_FRACTION = 0.02
# Minimum share of rows for a key to count as hot. Limits each column to 2,000 hot keys.
MIN_HOT_KEY_SHARE = 0.001

# Per-row seed from which the salt is derived, present on every join side that has hot keys.
_SPREAD = "_spread"
_RIGHT_SPREAD = "_right_spread"


class HotKeyStats(NamedTuple):
    """The estimated row count and number of salt buckets for a hot key."""

    rows: int
    pieces: int


HotKeys = Mapping[str | None, HotKeyStats]
HotKeyDetector = Callable[[DataFrame, Sequence[str]], Mapping[str, HotKeys]]


class JoinSide:
    """An input or result of a left join, with the hot keys of its join columns."""

    def __init__(
        self,
        rows: DataFrame,
        hot_keys: Mapping[str, HotKeys] | None = None,
        multiplied: bool = False,
    ):
        self._rows = rows
        self.hot = dict(hot_keys or {})
        self._multiplied = multiplied

    @classmethod
    def probed(
        cls, rows: DataFrame, *keys: str, search: HotKeyDetector | None = None
    ) -> Self:
        """Detect hot keys in the string columns `keys` in one pass, skipping small inputs.

        Pass `search` to override `find_hot_keys`, e.g. when the hot keys may already be known.
        """
        hot_keys = (
            {}
            if is_small(rows.select(*keys))
            else (search or find_hot_keys)(rows, keys)
        )
        if hot_keys:
            # The input partition ID spreads even identical rows and is stable across task retries.
            rows = rows.withColumn(
                _SPREAD, F.hash(*keys).cast("bigint") + F.spark_partition_id()
            )
        return cls(rows, hot_keys)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SPREAD)

    def left_join(self, right: "JoinSide | DataFrame", key: str) -> "JoinSide":
        """Left join on `key`, salting each hot key to distribute it across tasks.

        The side with more rows for a hot key is split into salt buckets, and the other side's rows
        for that key are replicated to every bucket. A plain DataFrame is assumed to have no skew.
        """
        if isinstance(right, DataFrame):
            right = JoinSide(right)
        split_left, split_right = _choose_salted_sides(
            self._hot_keys(key), right._hot_keys(key)
        )
        if not split_left and not split_right:
            return JoinSide(
                self._rows.join(right.rows, key, "left"), self.hot, self._multiplied
            )
        left_df = self._rows.withColumn(
            "_salt", _salt_column(key, split_left, copy=split_right)
        )
        right_df = right._rows.withColumn(
            "_salt", _salt_column(key, split_right, copy=split_left)
        )
        joined_df = left_df.join(
            right_df.withColumnRenamed(_SPREAD, _RIGHT_SPREAD), [key, "_salt"], "left"
        )
        if not split_right:
            return JoinSide(
                joined_df.drop("_salt", _RIGHT_SPREAD), self.hot, self._multiplied
            )
        # A replicated left row may land in an empty salt bucket while its key matches in others.
        is_unmatched_replica = F.isnull(_RIGHT_SPREAD) & F.col(key).isin(
            *split_right
        ).eqNullSafe(True)
        salt_seeds = [
            F.zeroifnull(c) for c in (_SPREAD, _RIGHT_SPREAD) if c in joined_df.columns
        ]
        joined_df = joined_df.filter(~is_unmatched_replica).withColumn(
            _SPREAD, sum(salt_seeds)
        )
        return JoinSide(joined_df.drop("_salt", _RIGHT_SPREAD), multiplied=True)

    def _hot_keys(self, key: str) -> HotKeys:
        # A row that matches a hot key on the right fans out, which makes its other keys hot too.
        if self._multiplied and key not in self.hot:
            self.hot[key] = find_hot_keys(self.rows, [key]).get(key, {})
        return self.hot.get(key, {})


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[str, HotKeys]:
    """Find the values, including null, that would fill half a shuffle partition.

    Results are keyed by column name. Columns without hot keys are omitted.
    """
    bucket_share = 0.5 / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # PySpark ignores the `seed` keyword unless `fraction` is also passed by keyword.
    sample_df = rows.select(*keys).sample(fraction=SAMPLE_FRACTION, seed=0)
    unpivoted_df = sample_df.unpivot([], list(keys), "name", "key")
    frequent_df = find_frequent_values(
        unpivoted_df, "key", max(bucket_share, MIN_HOT_KEY_SHARE), per=["name"]
    )
    hot_keys: dict[str, dict] = {}
    for column, value, count, total in frequent_df.collect():
        num_buckets = math.ceil(2 * count / total / bucket_share)
        hot_keys.setdefault(column, {})[value] = HotKeyStats(
            round(count / SAMPLE_FRACTION), num_buckets
        )
    return hot_keys


def _choose_salted_sides(
    hot_left: HotKeys, hot_right: HotKeys
) -> tuple[HotKeys, HotKeys]:
    split_right = {
        key: stats
        for key, stats in hot_right.items()
        if key is not None and (key not in hot_left or stats.rows > hot_left[key].rows)
    }
    return {
        key: stats for key, stats in hot_left.items() if key not in split_right
    }, split_right


def _salt_column(key: str, split: HotKeys, copy: HotKeys) -> Column:
    salt = F.pmod(_SPREAD, _salt_count(key, split)) if split else F.lit(0)
    return (
        F.explode(F.sequence(salt, salt + _salt_count(key, copy) - 1)) if copy else salt
    )


def _salt_count(key: str, hot_keys: HotKeys) -> Column:
    bucket_counts = {
        value: stats.pieces for value, stats in hot_keys.items() if value is not None
    }
    num_buckets = F.when(
        F.col(key).isNull(), hot_keys[None].pieces if None in hot_keys else 1
    )
    if bucket_counts:
        lookup = F.map_from_arrays(
            F.lit(list(bucket_counts)), F.lit(list(bucket_counts.values()))
        )
        num_buckets = num_buckets.when(
            F.col(key).isin(*bucket_counts), lookup[F.col(key)]
        )
    return num_buckets.otherwise(1)
