"""Cache the hot join keys of raw tables in the statistics of each table version.

Versions are immutable, so each column is scanned once, however often it is joined. Columns that
have passed their not-null and uniqueness tests need no scan at all.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from martwright.operators.skew import HotKeys, HotKeyStats, find_hot_keys
from martwright.storage.table import Table

_UNIQUE_COLUMNS_KEY = "unique_columns"


def record_unique_columns(table: Table, version: int, columns: Iterable[str]) -> None:
    """Record that each of `columns` is non-null and unique in this table version."""
    if columns := sorted(columns):
        table.add_statistics(version, {_UNIQUE_COLUMNS_KEY: columns})


def stored_hot_keys(
    table: Table, version: int, rows: DataFrame, keys: Sequence[str]
) -> dict[str, HotKeys]:
    """Return `find_hot_keys` for a version's staged `rows`, scanning only on a cache miss."""
    # Whether a key is hot depends on the number of shuffle partitions.
    num_partitions = table.spark.conf.get("spark.sql.shuffle.partitions")
    stats = table.statistics(version)
    stat_names = {
        k: f"hot_keys:{num_partitions}:{k}"
        for k in keys
        if k not in stats.get(_UNIQUE_COLUMNS_KEY, ())
    }
    if uncached_keys := [key for key, name in stat_names.items() if name not in stats]:
        hot_keys = find_hot_keys(rows, uncached_keys)
        new_stats = {
            stat_names[key]: list(hot_keys.get(key, {}).items())
            for key in uncached_keys
        }
        table.add_statistics(version, new_stats)
        stats |= new_stats
    return {
        key: {value: HotKeyStats(*key_stats) for value, key_stats in stats[name]}
        for key, name in stat_names.items()
        if stats[name]
    }
