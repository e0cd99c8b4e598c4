"""Size-bounded sharding with extendible hashing, using only built-in Spark functions.

A bucket contains the rows whose hash starts with the bucket's bit prefix. All rows start in the
root bucket, whose prefix is empty. Only buckets over the byte limit are split on the next bit, so
when a corpus grows, rows move only out of shards that overflow.

A bucket's id is its prefix with a leading 1 bit. The root is 1, and bucket `n` splits into
`2n` and `2n + 1`.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.support.tables import join_lookup
from martwright.operators.frames import union_by_name
from martwright.storage.files import escape_glob
from martwright.storage.scratch import materialize

SHARD_BYTES = 64 * 2**20
HASH_BITS = 62
# Bits of depth added per pass. The first pass adds them to the depth that uniform data would need.
BITS_PER_PASS = 6

_SPLIT_CONDITION = "n_bytes > {limit} AND n_hashes > 1"


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Add or replace the `shard`, `depth` (in bits) and `shard_bytes` columns.

    A row's size is the UTF-8 byte length of its `text`, or zero if null. Every shard fits within
    `max_bytes`, except that a longer text gets its own shard. Rows with the same key, including
    null, share a shard unless their combined size exceeds the limit, in which case they are hashed
    individually. Empty input produces no shards.
    """
    hash_col = uuid4().hex
    df = docs.withColumn(hash_col, _hash(F.col(key)))
    hash_sizes = _aggregate_sizes_by_hash(df, hash_col)
    oversized = hash_sizes.filter(f"n_bytes > {max_bytes} AND n_rows > 1")
    if not oversized.isEmpty():
        df = _salt_oversized_keys(df, hash_col, materialize(oversized.select("hash")))
        hash_sizes = _aggregate_sizes_by_hash(df, hash_col)
    return _look_up(df, hash_col, build_directory(hash_sizes, max_bytes)).drop(hash_col)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by `shard`."""
    sharded = assign_shards(docs, max_bytes, key)
    if docs.isEmpty():
        # An empty partitioned write would leave no file to infer the schema from.
        sharded.write.parquet(path)
    else:
        sharded.hint("rebalance", "shard").write.parquet(
            path, partitionBy="shard", compression="zstd"
        )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a sharded dataset. Filters on `shard` benefit from partition pruning."""
    df = spark.read.parquet(escape_glob(path))
    return df.withColumn("shard", F.col("shard").cast("long"))


def build_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return the leaf buckets as `shard`, `depth` and `shard_bytes`.

    `sizes` holds `n_bytes` per `hash`. Each pass resolves several levels at once, and only the
    hashes in buckets that are still oversized carry over to the next pass.
    """
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    needs_split = _SPLIT_CONDITION.format(limit=max_bytes)
    min_depth = 0
    max_depth = (total_bytes // max_bytes).bit_length()
    leaves = []
    while True:
        max_depth = min(max_depth + BITS_PER_PASS, HASH_BITS)
        buckets = materialize(
            _expand_split_buckets(sizes, min_depth, max_depth, max_bytes)
        )
        leaves.append(
            buckets.filter(f"NOT ({needs_split})").select("shard", "depth", "n_bytes")
        )
        oversized = buckets.filter(f"{needs_split} AND depth = {max_depth}")
        if oversized.isEmpty():
            return union_by_name(leaves).withColumnRenamed("n_bytes", "shard_bytes")
        in_bucket = (
            _bucket_at_depth(F.col("hash"), F.lit(max_depth)) == oversized["shard"]
        )
        sizes = materialize(sizes.join(oversized, in_bucket, "semi"))
        min_depth = max_depth + 1


def _hash(*columns: Column) -> Column:
    """Hash `columns` to a bucket id at the maximum depth."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS) + 2**HASH_BITS


def _bucket_at_depth(shard_hash: Column, depth: Column) -> Column:
    return F.call_function("shiftright", shard_hash, HASH_BITS - depth)


def _aggregate_sizes_by_hash(df: DataFrame, hash_col: str) -> DataFrame:
    n_bytes = F.sum(F.zeroifnull(F.octet_length("text"))).alias("n_bytes")
    per_hash = df.groupBy(F.col(hash_col).alias("hash"))
    return materialize(per_hash.agg(n_bytes, F.count("*").alias("n_rows")))


def _salt_oversized_keys(
    df: DataFrame, hash_col: str, oversized: DataFrame
) -> DataFrame:
    """Salt the hash of each row whose key has too much data for a single shard."""
    flag_col = uuid4().hex
    flagged = join_lookup(
        df, F.col(hash_col), oversized.withColumn(flag_col, F.lit(True)), "hash"
    )
    salted_hash = _hash(F.col(hash_col), F.monotonically_increasing_id())
    # Row ids are nondeterministic, so materialize the salted hashes to keep them stable.
    salted = materialize(
        flagged.filter(F.col(flag_col)).withColumn(hash_col, salted_hash)
    )
    return flagged.filter(F.isnull(flag_col)).union(salted).drop(flag_col)


def _expand_split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return buckets from `min_depth` to `max_depth` that are the root or have a split parent."""
    deepest = sizes.groupBy(
        _bucket_at_depth(F.col("hash"), F.lit(max_depth)).alias("deepest")
    ).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_hashes"))
    levels = (
        deepest.withColumn(
            "depth", F.expr(f"explode(sequence({min_depth}, {max_depth}))")
        )
        .groupBy(F.expr(f"shiftright(deepest, {max_depth} - depth) AS shard"), "depth")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_hashes").alias("n_hashes"))
    )
    siblings = Window.partitionBy(F.shiftright("shard", 1))
    is_parent_split = (F.sum("n_bytes").over(siblings) > max_bytes) & (
        F.sum("n_hashes").over(siblings) > 1
    )
    return (
        levels.withColumn("is_half", is_parent_split)
        .filter("is_half OR depth = 0")
        .drop("is_half")
    )


def _look_up(df: DataFrame, hash_col: str, directory: DataFrame) -> DataFrame:
    """Look up each row's bucket among the directory entries that share its hash prefix.

    The join key is the prefix at the depth of the shallowest bucket, so one deeply split bucket
    does not multiply the size of the directory.
    """
    min_depth = directory.agg(F.min("depth")).first()[0] or 0
    entries_col = uuid4().hex
    slots = directory.groupBy(
        F.expr(f"shiftright(shard, depth - {min_depth}) AS slot")
    ).agg(F.collect_list(F.struct(*directory.columns)).alias(entries_col))
    joined = join_lookup(
        df,
        _bucket_at_depth(F.col(hash_col), F.lit(min_depth)),
        materialize(slots),
        "slot",
    )
    entry = F.filter(
        entries_col,
        lambda e: _bucket_at_depth(F.col(hash_col), e["depth"]) == e["shard"],
    )[0]
    return joined.withColumns({name: entry[name] for name in directory.columns}).drop(
        entries_col
    )
