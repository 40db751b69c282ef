"""Command-line interface with one subcommand per job, all operating on a single warehouse."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wagecurve import schema
from wagecurve.models.trend import BASE_YEAR, FORECAST_YEAR
from wagecurve.plans import forecast_run, loading, market_rates, means, trends
from wagecurve.queries.catalog import all_queries
from wagecurve.session import build_session
from wagecurve.sources.csv_reader import read_records
from wagecurve.sources.csv_writer import export_csv
from wagecurve.sources.dataset import INPUT_SCHEMAS, Dataset
from wagecurve.streaming import change_feeds, ingest
from wagecurve.streaming.runner import Pace
from wagecurve.warehouse import Warehouse

STREAMS = {
    "csv": ingest.stream_csv_files,
    "salaries": ingest.stream_salary_rows,
    "requests": ingest.stream_requests,
    "means": change_feeds.stream_means,
    "trends": change_feeds.stream_trends,
    "pairs": change_feeds.stream_insert_pairs,
    "activity": change_feeds.stream_activity,
}


def attach(warehouse: Warehouse, table: str, path: str) -> None:
    """Register existing Parquet data as a table. The source files are never modified."""
    with warehouse.transaction() as txn:
        txn.attach(table, path, warehouse.spark.read.parquet(path).schema)


def load(warehouse: Warehouse, folder: str, table: str = schema.SALARIES_TABLE) -> None:
    """Load CSV files into one table, matching columns by header name."""
    loading.load_csv(warehouse, folder, table)


def load_by_header(warehouse: Warehouse, folder: str, table: str) -> str:
    """Load CSV files into new numbered tables, one for each distinct header."""
    return "\n".join(loading.load_by_header(warehouse, folder, table))


def append(
    warehouse: Warehouse, folder: str, table: str = schema.SALARIES_TABLE
) -> None:
    """Append CSV files to an existing table by column position."""
    loading.append_csv(warehouse, folder, table)


def load_unique(
    warehouse: Warehouse, folder: str, table: str = schema.SALARIES_TABLE
) -> DataFrame:
    """Load salary CSV files, skipping records whose id already exists."""
    report_df = loading.load_unique_records(
        warehouse, read_records(warehouse.spark, folder), table
    )
    return report_df.groupBy("outcome").count()


def upsert(
    warehouse: Warehouse, folder: str, table: str = schema.SALARIES_TABLE
) -> DataFrame:
    """Merge salary CSV files into a table by id."""
    return loading.upsert_csv(warehouse, folder, table).groupBy("outcome").count()


def rejects(
    warehouse: Warehouse, folder: str, table: str = schema.SALARIES_TABLE
) -> DataFrame:
    """Quarantine invalid records from salary CSV files without loading anything."""
    return loading.quarantine_invalid_records(
        warehouse, read_records(warehouse.spark, folder), table
    )


def upload(
    warehouse: Warehouse, folder: str, table: str = schema.MARKET_RATES_TABLE
) -> None:
    """Overwrite a table from CSV files, inferring the schema."""
    market_rates.upload_csv(warehouse, folder, table)


def upsert_rates(
    warehouse: Warehouse, folder: str, table: str = schema.MARKET_RATES_TABLE
) -> None:
    """Merge newly published market rates into a table by key."""
    market_rates.upsert_rates(warehouse, folder, table)


def export(warehouse: Warehouse, table: str, folder: str) -> str:
    """Export a table as CSV files."""
    return export_csv(warehouse.table(table), folder)


def sql(warehouse: Warehouse, text: str) -> DataFrame:
    """Run SQL over the stored tables."""
    return warehouse.snapshot().sql(text)


def rebuild_means(
    warehouse: Warehouse,
    salaries: str = schema.SALARIES_TABLE,
    levels: str = schema.LEVELS_TABLE,
    table: str = schema.MEANS_TABLE,
) -> None:
    """Recompute the table of mean salaries."""
    means.rebuild_means(warehouse, salaries, levels, table)


def load_and_update(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load a folder's new salary CSV files and update the means."""
    return means.load_and_update_means(warehouse, folder).filter("n_added > 0")


def apply_changes(
    warehouse: Warehouse, salary_changes: str = "", level_changes: str = ""
) -> DataFrame | None:
    """Apply Parquet change feeds to the salaries, levels and means, and to any stored models."""
    feeds = [
        warehouse.spark.read.schema(INPUT_SCHEMAS[name]).parquet(path) if path else None
        for name, path in (
            ("salary_changes", salary_changes),
            ("level_changes", level_changes),
        )
    ]
    if schema.MODELS_TABLE in warehouse.snapshot():
        return trends.refresh_models(warehouse, *feeds)
    return means.maintain_means(warehouse, *feeds)


def means_at(warehouse: Warehouse, inputs: str, instant: datetime) -> DataFrame:
    """Compute means as of an ISO 8601 timestamp from a folder of input tables and change feeds."""
    dataset = Dataset(warehouse.spark, inputs)
    return means.means_at(
        instant, *dataset.salaries_and_levels(), *dataset.change_feeds()
    )


def fit(warehouse: Warehouse, base_year: int = BASE_YEAR) -> None:
    """Fit and store the trend of every series."""
    trends.fit_models(warehouse, base_year, keep_unfitted=True)


def chart(
    warehouse: Warehouse,
    location: str,
    job_title: str,
    level: str,
    folder: str,
    base_year: int = BASE_YEAR,
) -> str:
    """Export the chart data and image for one series."""
    result = trends.export_series_chart(
        warehouse, location, job_title, level, folder, base_year
    )
    return result.image_path or f"No chart: {trends.NO_FIT_REASONS[result.status]}"


def forecast(
    warehouse: Warehouse,
    csv_folder: str,
    export_folder: str,
    base_year: int = BASE_YEAR,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Run the pipeline from CSV ingestion to forecast export, skipping completed stages."""
    return forecast_run.run_forecast(
        warehouse, csv_folder, export_folder, base_year, year
    )


def stream(
    warehouse: Warehouse,
    job: str,
    folders: list,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Run a streaming job on one folder, or on the salary and level change feed folders."""
    STREAMS[job](
        warehouse, *folders, pace=Pace(every, files_per_batch)
    ).awaitTermination()


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact a table that has accumulated many appends or needs more partitions."""
    with warehouse.transaction() as txn:
        txn.compact(table)


def query(warehouse: Warehouse, name: str, inputs: str) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    return all_queries()[name](warehouse.spark, inputs)


COMMANDS = (
    attach,
    load,
    load_by_header,
    append,
    load_unique,
    upsert,
    rejects,
    upload,
    upsert_rates,
    export,
    sql,
    rebuild_means,
    load_and_update,
    apply_changes,
    means_at,
    fit,
    chart,
    forecast,
    stream,
    compact,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_table = options.pop("into")
    warehouse = Warehouse(build_session(), options.pop("warehouse"))
    result = command(warehouse, **options)
    if isinstance(result, DataFrame) and output_table:
        warehouse.replace(output_table, result)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wagecurve", description="Salary analytics on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    parser.add_argument(
        "--into", help="store a command's rows in this table instead of showing some"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        _add_arguments(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add parameters with defaults as options and required parameters as positional arguments."""
    parser.set_defaults(command=command)
    choices = {"job": list(STREAMS), "name": list(all_queries())}
    kwargs_by_type = {
        int: {"type": int},
        datetime: {"type": datetime.fromisoformat},
        list: {"nargs": "+"},
    }
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        kwargs = {
            **kwargs_by_type.get(parameter.annotation, {}),
            "choices": choices.get(name),
        }
        if parameter.default is parameter.empty:
            parser.add_argument(name, **kwargs)
        else:
            parser.add_argument(
                "--" + name.replace("_", "-"), default=parameter.default, **kwargs
            )
