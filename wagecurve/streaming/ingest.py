"""Streaming ingestion of CSV files, salary rows and trend requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagecurve.models.trend import forecast_requests
from wagecurve.plans.loading import parse_and_validate_records, write_validated_records
from wagecurve.plans.upkeep import BY_SERIES, append_rows, ensure_means
from wagecurve.schema import (
    MEANS_TABLE,
    SALARIES_SCHEMA,
    SALARIES_TABLE,
    TREND_REQUESTS_SCHEMA,
)
from wagecurve.session import empty_dataframe
from wagecurve.sources.csv_reader import read_records, scan_files
from wagecurve.sources.folders import Folder
from wagecurve.sources.scratch import materialize
from wagecurve.sources.tables import Transaction
from wagecurve.streaming.runner import AVAILABLE_NOW, Pace, start_stream
from wagecurve.warehouse import Warehouse

ANSWERS_TABLE = "trend_answers"


def stream_csv_files(
    warehouse: Warehouse,
    folder: str,
    table: str = SALARIES_TABLE,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load each new CSV file exactly once, adding ``file_id`` and quarantining invalid records."""

    def load_files(txn: Transaction, files_df: DataFrame) -> None:
        validated_df = parse_and_validate_records(
            read_records(txn.spark, folder, only=materialize(files_df)), SALARIES_SCHEMA
        )
        with_file_id_df = validated_df.withColumn(
            "row", F.col("row").withField("file_id", F.col("file_id"))
        )
        write_validated_records(txn, table, with_file_id_df)

    with warehouse.transaction() as txn:
        txn.create_if_absent(table, SALARIES_SCHEMA[:].add("file_id", "long"))
    files_df = scan_files(pace.reader(warehouse.spark), Folder(warehouse.spark, folder))
    return start_stream(files_df, warehouse, f"csv_into_{table}", load_files, pace)


def stream_salary_rows(
    warehouse: Warehouse, folder: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append salary rows from incoming Parquet files and update the stored means.

    Running totals are stored in the means table, so the stream is stateless and accepts
    late-arriving data for any year.
    """

    def append_salaries(txn: Transaction, salaries_df: DataFrame) -> None:
        ensure_means(txn)
        append_rows(txn, SALARIES_TABLE, salaries_df)

    with warehouse.transaction() as txn:
        ensure_means(txn)
    salaries_df = pace.reader(warehouse.spark).schema(SALARIES_SCHEMA).parquet(folder)
    return start_stream(salaries_df, warehouse, "salary_rows", append_salaries, pace)


def stream_requests(
    warehouse: Warehouse, folder: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Forecast each new trend request exactly once, using the means stored at processing time."""

    def append_forecasts(txn: Transaction, requests_df: DataFrame) -> None:
        means_df = txn.around(MEANS_TABLE, requests_df, BY_SERIES)
        txn.append(ANSWERS_TABLE, forecast_requests(means_df, requests_df))

    with warehouse.transaction() as txn:
        if ANSWERS_TABLE not in txn:
            empty_requests_df = empty_dataframe(warehouse.spark, TREND_REQUESTS_SCHEMA)
            schema = forecast_requests(txn.table(MEANS_TABLE), empty_requests_df).schema
            txn.create_if_absent(ANSWERS_TABLE, schema)
    requests_df = (
        pace.reader(warehouse.spark).schema(TREND_REQUESTS_SCHEMA).parquet(folder)
    )
    return start_stream(
        requests_df, warehouse, "trend_requests", append_forecasts, pace
    )
