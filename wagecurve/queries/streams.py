"""Streaming jobs that run on replayed input tables and restart between input batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wagecurve.models.trend import compute_forecasts
from wagecurve.plans.means import rebuild_means
from wagecurve.schema import (
    GROUP_KEY,
    MEANS_TABLE,
    MODELS_TABLE,
    SALARIES_SCHEMA,
    SALARIES_TABLE,
    SALARY,
)
from wagecurve.sources.csv_archive import unpack_archive
from wagecurve.sources.dataset import Dataset
from wagecurve.streaming import change_feeds, ingest
from wagecurve.streaming.replay import replay
from wagecurve.warehouse import Warehouse


def stream_load_salaries_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest salary CSV files as they arrive and return the resulting table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy()
    start_query = partial(ingest.stream_csv_files, warehouse)
    replay(
        start_query, [dataset["salary_csv"]], arrival="file_id", deliver=unpack_archive
    )
    return warehouse.table(SALARIES_TABLE).select("file_id", *SALARIES_SCHEMA.names)


def stream_mean_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all salary records against static experience levels and return the mean salaries."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("experience_levels")
    replay(
        partial(ingest.stream_salary_rows, warehouse),
        [dataset["salaries"]],
        arrival="id",
    )
    return warehouse.table(MEANS_TABLE).select(*GROUP_KEY, "n_salaries", SALARY)


def stream_answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return a forecast for each streamed trend request, or a status explaining why it is unavailable."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("salaries", "experience_levels")
    rebuild_means(warehouse)
    start_query = partial(ingest.stream_requests, warehouse)
    replay(start_query, [dataset["trend_requests"]], arrival="request_id")
    return warehouse.table(ingest.ANSWERS_TABLE).select(
        "request_id", "status", "forecast"
    )


def stream_maintain_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean salaries after streaming both change feeds, including late and duplicate rows."""
    warehouse = _stream_change_feeds(Dataset(spark, folder), change_feeds.stream_means)
    return warehouse.table(MEANS_TABLE).select(*GROUP_KEY, SALARY)


def stream_trend_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the growth and 2029 forecast for each series after streaming both change feeds."""
    warehouse = _stream_change_feeds(Dataset(spark, folder), change_feeds.stream_trends)
    return compute_forecasts(warehouse.table(MODELS_TABLE))


def stream_pair_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Join new salary records to the experience levels inserted within one day of them."""
    warehouse = _stream_change_feeds(
        Dataset(spark, folder), change_feeds.stream_insert_pairs
    )
    return warehouse.table(change_feeds.PAIRS_TABLE)


def stream_change_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily change counts by feed and operation, with duplicates and the batches involved."""
    warehouse = _stream_change_feeds(
        Dataset(spark, folder), change_feeds.stream_activity
    )
    return warehouse.table(change_feeds.ACTIVITY_TABLE)


def _stream_change_feeds(
    dataset: Dataset, job: Callable[..., StreamingQuery]
) -> Warehouse:
    warehouse = dataset.working_copy("salaries", "experience_levels")
    replay(partial(job, warehouse), dataset.change_feeds(), arrival="batch_no")
    return warehouse
