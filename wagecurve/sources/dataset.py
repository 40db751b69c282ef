"""A read-only folder of input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wagecurve import schema
from wagecurve.sources.csv_archive import read_archive_records, unpack_archive
from wagecurve.sources.scratch import new_scratch_path
from wagecurve.warehouse import Warehouse

INPUT_SCHEMAS = {
    "salaries": schema.SALARIES_SCHEMA,
    "experience_levels": schema.LEVELS_SCHEMA,
    "salary_changes": schema.SALARY_CHANGES_SCHEMA,
    "level_changes": schema.LEVEL_CHANGES_SCHEMA,
    "salary_csv": schema.CSV_ARCHIVE_SCHEMA,
    "market_rate_csv": schema.CSV_ARCHIVE_SCHEMA,
    "market_rates": schema.MARKET_RATES_SCHEMA,
    "trend_requests": schema.TREND_REQUESTS_SCHEMA,
}


class Dataset:
    """Read input tables by name with their declared schemas, e.g. ``dataset["salaries"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def salaries_and_levels(self) -> tuple[DataFrame, DataFrame]:
        return self["salaries"], self["experience_levels"]

    def change_feeds(self) -> tuple[DataFrame, DataFrame]:
        return self["salary_changes"], self["level_changes"]

    def csv_records(self, archive_name: str) -> DataFrame:
        """Read a CSV archive table as a record table."""
        return read_archive_records(self[archive_name])

    def csv_folder(self, archive_name: str) -> str:
        """Unpack a CSV archive table into a scratch folder and return its path."""
        return unpack_archive(
            self[archive_name], new_scratch_path(self.spark, archive_name)
        )

    def working_copy(self, *tables: str, **aliases: str) -> Warehouse:
        """Create a scratch warehouse with the given tables; use ``alias=source`` to rename one."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        with warehouse.transaction() as txn:
            for name, source in {**dict(zip(tables, tables)), **aliases}.items():
                txn.attach(name, self.path(source), INPUT_SCHEMAS[source])
        return warehouse
