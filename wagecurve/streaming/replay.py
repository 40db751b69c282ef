"""Replay historical tables through a streaming job, for backfills and test runs."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagecurve.operators.joins import union_by_name
from wagecurve.sources.folders import Folder
from wagecurve.sources.scratch import new_scratch_path

DEFAULT_NUM_BATCHES = 3


def deliver_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder)


def replay(
    start_query: Callable[..., StreamingQuery],
    feeds: Sequence[DataFrame],
    arrival: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    deliver: Callable[[DataFrame, str], object] = deliver_parquet,
) -> None:
    """Replay all rows of the feeds in similarly sized batches, ordered by the ``arrival`` column.

    ``start_query`` takes one input folder per feed and is called after each batch is written. The
    query resumes from its checkpoint and must terminate once it has processed all available data.
    """
    spark = feeds[0].sparkSession
    input_folders = [new_scratch_path(spark, "inbox") for _ in feeds]
    for input_folder in input_folders:
        Folder(spark, input_folder).create()
    for batch_filter in _build_batch_filters(
        union_by_name(feed_df.select(arrival) for feed_df in feeds),
        arrival,
        num_batches,
    ):
        for feed_df, input_folder in zip(feeds, input_folders):
            deliver(feed_df.filter(batch_filter), input_folder)
        start_query(*input_folders).awaitTermination()


def _build_batch_filters(
    rows: DataFrame, arrival: str, num_batches: int
) -> list[Column]:
    """Return filters that assign each row to exactly one batch; null arrivals go in the first."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = sorted(
        set(rows.agg(F.percentile_approx(arrival, quantiles, 100)).first()[0] or [])
    )[:-1]
    arrival_col = F.col(arrival)
    if not boundaries:
        return [F.lit(True)]
    range_filters = [
        (arrival_col > low) & (arrival_col <= high)
        for low, high in pairwise(boundaries)
    ]
    return [
        arrival_col.isNull() | (arrival_col <= boundaries[0]),
        *range_filters,
        arrival_col > boundaries[-1],
    ]
