"""Skew-resistant joins and key-based filter, delete and upsert operations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Blocked Bloom filter: each key sets one bit per word of one block. The bitset is at most 16 MiB.
_BLOOM_FILTER_BLOCKS = 2**19
_BLOOM_FILTER_WORDS = 4


def spread_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join that lets AQE split skewed keys in ``df``.

    Spark splits a skewed partition only when both sides come directly from a shuffle and nothing
    downstream relies on the partitioning. Aggregating by the join keys just before or after the
    join therefore silently disables skew join optimization. Joining on a derived key keeps it
    enabled. A lookup table below Spark's broadcast threshold is still broadcast.
    """
    join_key = "_join_key"
    while join_key in map(str.lower, df.columns):
        join_key += "_"
    if len(keys) == 1 and isinstance(df.schema[keys[0]].dataType, IntegralType):
        # A single integer key lets Spark use radix sort and its fastest hash table.
        key_expr = F.bitwise_not(keys[0])
        join_columns = [join_key]
        lookup_df = lookup_df.withColumn(join_key, key_expr).drop(*keys)
    else:
        key_expr = F.hash(*keys)
        join_columns = [join_key, *keys]
        cast_keys = (F.col(name).try_cast(df.schema[name].dataType) for name in keys)
        lookup_df = lookup_df.withColumn(join_key, F.hash(*cast_keys))
    return (
        df.withColumn(join_key, key_expr)
        .join(lookup_df, join_columns, how)
        .drop(join_key)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_by_key(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys_df``. A key containing a null never matches."""
    return spread_join(df, keys_df.select(*keys).distinct(), keys, "semi").select(
        *df.columns
    )


def delete_by_key(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``."""
    return spread_join(df, keys_df.select(*keys).distinct(), keys, "anti").select(
        *df.columns
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys_df`` and non-matches.

    The first DataFrame contains every match plus the false positives of a bounded-size Bloom
    filter, so only it needs an exact join. No key should be heavily duplicated in ``keys_df``.
    """

    def get_block_and_masks(key_hash: Column) -> tuple[Column, list[Column]]:
        positions = (
            F.shiftright(key_hash, 32 + 6 * i) for i in range(_BLOOM_FILTER_WORDS)
        )
        one = F.lit(1).cast("long")
        masks = [
            F.call_function("shiftleft", one, n.bitwiseAND(63).cast("int"))
            for n in positions
        ]
        return key_hash.bitwiseAND(_BLOOM_FILTER_BLOCKS - 1), masks

    cast_keys = (F.col(name).try_cast(df.schema[name].dataType) for name in keys)
    hashes = keys_df.select(F.xxhash64(*cast_keys).alias("hashed"))
    block, masks = get_block_and_masks(F.col("hashed"))
    words = (F.bit_or(mask).alias(f"_word_{i}") for i, mask in enumerate(masks))
    partitioned_hashes = hashes.withColumn("_block", block).repartition("_block")
    bloom_filter = F.broadcast(partitioned_hashes.groupBy("_block").agg(*words))

    block, masks = get_block_and_masks(F.xxhash64(*keys))
    might_contain = block == bloom_filter["_block"]
    for i, mask in enumerate(masks):
        might_contain &= bloom_filter[f"_word_{i}"].bitwiseAND(mask) != 0
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a large table before joining it to ``keys_df``, using ``split_by_bloom_filter``."""
    return split_by_bloom_filter(df, keys_df, keys)[0]


def upsert_by_key(
    df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``df``, replacing existing rows that have the same key."""
    return union_by_name([delete_by_key(df, updates_df, keys), updates_df])


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the latest row per key by ``order``. Unlike a window, this aggregates map-side."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), order).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(*df.columns)
