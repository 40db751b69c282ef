"""Distributed row numbering for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagecurve.llm.expressions import get_unused_column_names
from wagecurve.session import get_shuffle_partitions


def assign_group_row_numbers(
    df: DataFrame, group_key: str, row_keys: Sequence[Column], output_column: str
) -> DataFrame:
    """Number the rows of each non-null ``group_key`` from 0, ordered by the hash of ``row_keys``.

    The leading hash bits split each group into evenly sized buckets. A row's number is its index
    in its bucket plus the row count of all preceding buckets, so it is independent of the number
    of buckets. ``df`` is evaluated twice and must be deterministic.
    """
    bucket, offset = get_unused_column_names(df, "slice", "earlier")
    row_hash = F.xxhash64(*row_keys)
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    bucketed = df.withColumn(bucket, F.shiftright(row_hash, 64 - bucket_bits))

    running_total = F.sum("count").over(Window.partitionBy(group_key).orderBy(bucket))
    bucket_sizes = bucketed.groupBy(group_key, bucket).count()
    offsets = bucket_sizes.select(
        group_key, bucket, (running_total - F.col("count")).alias(offset)
    )

    local_index = (
        F.row_number().over(
            Window.partitionBy(group_key, bucket).orderBy(row_hash, *row_keys)
        )
        - 1
    )
    with_offsets = bucketed.join(offsets, [group_key, bucket]).select(
        bucketed["*"], offset
    )
    return with_offsets.withColumn(output_column, F.col(offset) + local_index).drop(
        bucket, offset
    )
