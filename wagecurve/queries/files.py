"""Queries that load, validate and export CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecurve.operators import csv_records
from wagecurve.operators.audits import column_min_max
from wagecurve.operators.joins import union_by_name
from wagecurve.plans import loading, market_rates
from wagecurve.schema import (
    LEVELS_TABLE,
    MARKET_RATE_EDITION_SCHEMA,
    MARKET_RATES_TABLE,
    SALARIES_SCHEMA,
    SALARIES_TABLE,
)
from wagecurve.session import empty_dataframe
from wagecurve.sources.csv_reader import read_records
from wagecurve.sources.csv_writer import export_csv
from wagecurve.sources.dataset import Dataset
from wagecurve.sources.scratch import new_scratch_path


def load_salaries_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the salary CSV files by header and return the table, including any ``note`` values."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy()
    loading.load_csv(warehouse, dataset.csv_folder("salary_csv"))
    snapshot = warehouse.snapshot()
    output_schema = SALARIES_SCHEMA[:].add("note", "string")
    if SALARIES_TABLE not in snapshot:
        return empty_dataframe(spark, output_schema)
    return market_rates.conform_to_schema(snapshot.table(SALARIES_TABLE), output_schema)


def load_tables_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Load the salary files and CSV exports of salaries and levels, then profile each column.

    ``source`` is the exported table's name, or the smallest id of the files sharing a header.
    """
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy()
    sources = loading.load_by_header(
        warehouse, dataset.csv_folder("salary_csv"), "delivery"
    )
    for name in (SALARIES_TABLE, LEVELS_TABLE):
        loading.load_csv(
            warehouse, export_csv(dataset[name], new_scratch_path(spark, "dump")), name
        )
        sources[name] = name
    snapshot = warehouse.snapshot()
    return union_by_name(
        column_min_max(snapshot.table(name)).select(
            F.lit(str(source)).alias("source"), "*"
        )
        for name, source in sources.items()
    )


def append_salaries_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Append the salary CSV files by column position and return the salaries table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy("salaries")
    loading.append_csv(warehouse, dataset.csv_folder("salary_csv"))
    return warehouse.table(SALARIES_TABLE)


def upsert_salaries_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest record per id and return it marked as insert, update or unchanged."""
    dataset = Dataset(spark, folder)
    return loading.upsert_csv(
        dataset.working_copy("salaries"), dataset.csv_folder("salary_csv")
    )


def load_with_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV records, rejecting duplicate ids, and return the outcome of each record."""
    dataset = Dataset(spark, folder)
    report = loading.load_unique_records(
        dataset.working_copy("salaries"), dataset.csv_records("salary_csv")
    )
    return report.drop("file_name")


def salary_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid CSV records with their rejection reasons so senders can correct them."""
    dataset = Dataset(spark, folder)
    rejects = loading.quarantine_invalid_records(
        dataset.working_copy(), dataset.csv_records("salary_csv")
    )
    return rejects.select(
        "file_id", "record_no", "reason", "bad_columns", "csv_text", "file_refused"
    )


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each incoming file's column names and types to detect schema drift before upload."""
    dataset = Dataset(spark, folder)
    records = union_by_name(
        dataset.csv_records(archive).withColumn("source_table", F.lit(archive))
        for archive in ("salary_csv", "market_rate_csv")
    ).withColumn("file_name", F.concat_ws("/", "source_table", "file_name"))
    parsed = csv_records.split_records(records)
    return csv_records.infer_file_schemas(parsed, carried=["source_table"]).drop(
        "file_name"
    )


def upload_market_rates_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the market rates with the new CSV edition and return the table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy(**{MARKET_RATES_TABLE: "market_rates"})
    csv_folder = dataset.csv_folder("market_rate_csv")
    market_rates.upload_csv(
        warehouse, csv_folder, text_columns=["company_location", "job_title"]
    )
    return market_rates.conform_to_schema(
        warehouse.table(MARKET_RATES_TABLE), MARKET_RATE_EDITION_SCHEMA
    )


def upsert_market_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the new CSV edition into the market rates by key and return the table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.working_copy(**{MARKET_RATES_TABLE: "market_rates"})
    market_rates.upsert_rates(warehouse, dataset.csv_folder("market_rate_csv"))
    return warehouse.table(MARKET_RATES_TABLE)


def export_salaries_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the salaries to CSV, then read the files back and return their data records."""
    export_path = export_csv(
        Dataset(spark, folder)["salaries"], new_scratch_path(spark, "export")
    )
    return read_records(spark, export_path).filter("record_no > 0").select("csv_text")
