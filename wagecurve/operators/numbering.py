"""Assign global row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecurve.functions.numbers import position_in_partition
from wagecurve.sources.scratch import materialize_partitions


def sort_and_number(
    df: DataFrame, sort_columns: Sequence[str], output_column: str = "row_no"
) -> DataFrame:
    """Sort rows in ascending order across partitions and number them consecutively from 0."""
    sorted_df = materialize_partitions(
        df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {
                "_partition": F.spark_partition_id(),
                output_column: position_in_partition(),
            }
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]"
    )
    return sorted_df.withColumn(
        output_column, partition_offset + F.col(output_column)
    ).drop("_partition")
