"""Weighted shard assignment by rendezvous hashing (Thaler and Ravishankar, 1998)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagecurve.functions.numbers import uniform_hash
from wagecurve.functions.text import named_column
from wagecurve.llm.expressions import let
from wagecurve.llm.ranking import assign_group_row_numbers


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the key's top-scoring shard; shard ``i`` is chosen in proportion to ``weights[i]``.

    A score depends only on the key, the shard and its weight. Adding a shard or raising its weight
    therefore only moves records to it, and setting its weight to 0 only moves its own records.
    Keys are hashed as strings, so widening their type does not change the assignment. Null is
    treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Shard weights must be finite, not negative and not all zero")

    def select_shard(hashed_key: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            score = F.try_divide(F.log(uniform_hash(hashed_key, shard)), weight)
            return F.struct(score.alias("amount"), shard.alias("shard"))

        return F.array_max(F.transform(F.lit(list(map(float, weights))), score_shard))[
            "shard"
        ]

    return let(F.xxhash64(key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    key: str,
    weights: Sequence[float],
    distinguish_by: Sequence[str] = (),
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot`` in that shard, numbered consecutively from 0.

    Slots follow a deterministic pseudo-random order, and no task holds an entire shard. Records
    with equal keys, including null keys and duplicate rows, share a shard and get distinct slots.
    For a skewed key, pass columns that distinguish its records in ``distinguish_by`` to spread
    their numbering across tasks too. Existing ``shard`` and ``slot`` columns are replaced, other
    columns are unchanged, and empty input produces an empty result.
    """
    sharded = df.withColumn("shard", rendezvous_shard(named_column(key), weights))
    row_keys = [named_column(name) for name in (key, *distinguish_by)]
    return assign_group_row_numbers(sharded, "shard", row_keys, "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with sorted, consecutive slots per file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
