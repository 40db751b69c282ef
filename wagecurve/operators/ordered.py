"""Skew-resistant running totals, ranks and previous/next value lookups within groups.

A plain window sorts each group in one task. Here a skewed group is split into slices at quantiles
of the order column, windows are partitioned by group and slice, and one carry row per slice holds
the aggregate of the preceding slices. The result is exact, and other groups avoid this overhead.

Each function scans its input more than once, so pass a table or a materialized DataFrame.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from wagecurve.operators.joins import union_by_name
from wagecurve.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"
_MAX_SLICES = 4096
# Hash buckets per slice for skew detection; enough that random collisions do not look like skew.
_BUCKETS_PER_SLICE = 16


def running_sums(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` with its running sum per group, including ties on ``order``.

    Rows with a null order sort first, so they act as the group's initial totals.
    """
    sliced_df = slice_skewed_groups(df, keys, order)
    carry_df = (
        _group_by_slice(sliced_df, keys)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .withColumns(
            {name: F.sum(name).over(_preceding_slices_window(keys)) for name in columns}
        )
    )
    running_window = _within_slice_window(keys, order, Window.currentRow)
    return _apply_with_carry(
        sliced_df,
        carry_df,
        {name: F.sum(name).over(running_window) for name in columns},
    )


def rank_values(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add ``n_below``, the weight of the group's smaller values, and ``n_total``, its total weight.

    ``counts`` must have one row per group and value. Null values sort first.
    """
    sliced_df = slice_skewed_groups(counts, keys, value)
    preceding_window = _preceding_slices_window(keys)
    group_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = (
        _group_by_slice(sliced_df, keys)
        .agg(F.sum(weight).alias(weight))
        .withColumns(
            {
                "n_total": F.sum(weight).over(group_window),
                weight: F.sum(weight).over(preceding_window),
            }
        )
    )
    slice_window = _within_slice_window(keys, value, Window.unboundedFollowing)
    rank_exprs = {
        "n_below": F.sum(weight).over(
            _within_slice_window(keys, value, Window.currentRow)
        )
        - F.col(weight),
        "n_total": F.coalesce(
            F.max("n_total").over(slice_window), F.sum(weight).over(slice_window)
        ),
    }
    return _apply_with_carry(sliced_df, carry_df, rank_exprs).select(
        *counts.columns, *rank_exprs
    )


def last_before(
    df: DataFrame, keys: Sequence[str], order: str, **values: Column
) -> DataFrame:
    """Add each expression's last non-null value in the group at a smaller integer ``order``."""
    sliced_df = slice_skewed_groups(df.withColumns(values), keys, order)
    last_non_null = {name: F.last(name, ignorenulls=True) for name in values}
    order_if_non_null = {
        name: F.when(F.col(name).isNotNull(), F.col(order)) for name in values
    }
    carry_df = (
        _group_by_slice(sliced_df, keys)
        .agg(*(F.max_by(name, order_if_non_null[name]).alias(name) for name in values))
        .withColumns(
            {
                name: last_non_null[name].over(_preceding_slices_window(keys))
                for name in values
            }
        )
    )
    # Cast to decimal because subtracting 1 from the minimum bigint would overflow.
    preceding_window = _within_slice_window(
        keys, F.col(order).cast("decimal(22,0)"), -1
    )
    return _apply_with_carry(
        sliced_df,
        carry_df,
        {name: last_non_null[name].over(preceding_window) for name in values},
    )


def first_after(
    df: DataFrame, keys: Sequence[str], order: str, **values: Column
) -> DataFrame:
    """Add each expression's next non-null value in the group at a greater integer ``order``."""
    reversed_df = df.withColumn("_backwards", F.bitwise_not(order))
    return last_before(reversed_df, keys, "_backwards", **values).drop("_backwards")


def slice_skewed_groups(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add a slice number that increases with ``order`` in skewed groups and is null elsewhere.

    A group is skewed if it has more than half the rows of an average task. Only the sizes of
    a fixed number of hash buckets and the quantiles are collected to the driver.
    """
    num_slices = min(2 * get_shuffle_partitions(df.sparkSession), _MAX_SLICES)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_slices * _BUCKETS_PER_SLICE))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_sizes.values()) / num_slices
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not skewed_buckets:
        return df.withColumn(SLICE_COLUMN, F.lit(None).cast("int"))

    is_skewed = bucket.isin(skewed_buckets)
    with_sort_key = df.withColumn(
        "_at", F.coalesce(F.col(order).cast("double"), F.lit(-1e300))
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    boundaries = sorted(
        set(
            with_sort_key.filter(is_skewed).approxQuantile(
                "_at", probabilities, 0.25 / num_slices
            )
        )
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_at",
        outputCol=SLICE_COLUMN,
    )
    sliced_df = bucketizer.transform(with_sort_key).drop("_at")
    return sliced_df.withColumn(
        SLICE_COLUMN, F.when(is_skewed, F.col(SLICE_COLUMN).cast("int"))
    )


def _group_by_slice(sliced_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return sliced_df.filter(F.col(SLICE_COLUMN).isNotNull()).groupBy(
        *keys, SLICE_COLUMN
    )


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _within_slice_window(
    keys: Sequence[str], order: Column | str, frame_end: int
) -> WindowSpec:
    """Build a per-slice window. The carry row's null order sorts first, so it is in every frame."""
    window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order)
    return window.rangeBetween(Window.unboundedPreceding, frame_end)


def _apply_with_carry(
    sliced_df: DataFrame, carry_df: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    return (
        union_by_name([sliced_df, carry_df.withColumn(_CARRY_COLUMN, F.lit(True))])
        .withColumns(window_exprs)
        .filter(F.col(_CARRY_COLUMN).isNull())
        .drop(SLICE_COLUMN, _CARRY_COLUMN)
    )
