"""Load CSV files into warehouse tables.

Invalid records go to the table ``<table>_quarantine`` with their file, position, text and rejection
reason. Each load runs in one transaction, which also updates any stored means, so an interruption
never leaves a file partially loaded.
"""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wagecurve.operators import csv_records
from wagecurve.operators.joins import get_latest_by_key, prefilter_by_keys
from wagecurve.operators.repairs import deduplicate_salaries
from wagecurve.plans.upkeep import BY_ID, append_rows, upsert_rows
from wagecurve.schema import CORRECTED_SALARIES_TABLE, SALARIES_SCHEMA, SALARIES_TABLE
from wagecurve.sources.csv_reader import read_records, scan_files
from wagecurve.sources.folders import Folder
from wagecurve.sources.scratch import materialize
from wagecurve.sources.tables import Transaction
from wagecurve.warehouse import Warehouse


def quarantine_table_name(table: str) -> str:
    return f"{table}_quarantine"


def load_csv(warehouse: Warehouse, folder: str, table: str = SALARIES_TABLE) -> None:
    """Append CSV files by header name, creating a missing table with only the header columns.

    New columns are strings unless the salaries schema defines them as integers. A record with the
    wrong field count rejects its entire file, since other fields may be shifted too. The load is
    not idempotent: reloading a file appends its rows again.
    """
    with warehouse.transaction() as tables:
        records = read_records(tables.spark, folder)
        existing_schema = tables.schema(table) if table in tables else StructType()
        headers, new_columns = csv_records.resolve_column_names(
            csv_records.validate_headers(records), existing_schema.names
        )
        schema = StructType([*existing_schema, *_schema_from_names(new_columns)])
        validated = csv_records.validate_records(
            csv_records.split_records(records, headers), schema
        )
        if schema.names:
            write_validated_records(tables, table, validated)
        else:
            _quarantine(tables, table, validated)


def load_by_header(
    warehouse: Warehouse, folder: str, table: str
) -> dict[str, int | None]:
    """Group files by header and load each group into a new table with exactly those columns.

    Return a mapping from each table name (``<table>_1``, ``<table>_2`` and so on) to its first
    ``file_id``. A file with an empty or duplicate column name is rejected and creates no table.
    """
    with warehouse.transaction() as tables:
        records = read_records(tables.spark, folder)
        headers, layouts = csv_records.assign_layout_ids(
            csv_records.validate_headers(records)
        )
        parsed = materialize(
            csv_records.split_records(records, headers), partition_by=["layout"]
        )
        bad_header_records = csv_records.validate_records(
            parsed.filter("layout IS NULL"), StructType()
        )
        _quarantine(
            tables,
            table,
            bad_header_records.withColumn("reason", F.lit(csv_records.BAD_HEADER)),
        )

        candidate_names = (f"{table}_{number}" for number in count(1))
        available_names = (name for name in candidate_names if name not in tables)
        created_tables = {}
        for (layout, header, file_id), name in zip(layouts, available_names):
            layout_records = parsed.filter(F.col("layout") == layout)
            write_validated_records(
                tables,
                name,
                csv_records.validate_records(
                    layout_records, _schema_from_names(header)
                ),
            )
            created_tables[name] = file_id
    return created_tables


def append_csv(warehouse: Warehouse, folder: str, table: str = SALARIES_TABLE) -> None:
    """Append CSV files to an existing table by column position, ignoring header names."""
    with warehouse.transaction() as tables:
        records = read_records(tables.spark, folder)
        write_validated_records(
            tables,
            table,
            parse_and_validate_files(records, tables.schema(table), by_position=True),
        )


def load_new_files(
    tables: Transaction, folder: str, table: str = SALARIES_TABLE
) -> DataFrame | None:
    """Append the files this job has not yet loaded and return any deltas to the stored means.

    File paths are committed to ``<table>_files`` in the same transaction as their rows, so the load
    is idempotent and safe to retry at any point.
    """
    ledger = f"{table}_files"
    files = scan_files(tables.spark.read, Folder(tables.spark, folder))
    tables.create_if_absent(table, SALARIES_SCHEMA)
    tables.create_if_absent(ledger, files.schema)
    new_files = materialize(files.join(tables.table(ledger), "uri", "anti"))
    if new_files.isEmpty():
        return None
    tables.append(ledger, new_files)
    records = read_records(tables.spark, folder, only=new_files)
    return write_validated_records(
        tables, table, parse_and_validate_files(records, tables.schema(table))
    )


def load_unique_records(
    warehouse: Warehouse, records: DataFrame, table: str = SALARIES_TABLE
) -> DataFrame:
    """Append valid records with new ids, reject the rest individually and return each outcome."""
    with warehouse.transaction() as tables:
        tables.create_if_absent(table, SALARIES_SCHEMA)
        validated = materialize(
            parse_and_validate_records(records, tables.schema(table))
        )
        existing = tables.around(table, validated.select("row.id"), BY_ID)
        classified = materialize(csv_records.reject_id_conflicts(validated, existing))
        write_validated_records(tables, table, classified)
    is_unparseable = F.col("reason").isin(
        csv_records.MALFORMED, csv_records.BAD_INTEGER
    )
    return classified.select(
        "file_name",
        "file_id",
        "record_no",
        F.when(is_unparseable, None).otherwise(F.col("row.id")).alias("id"),
        F.expr("nvl(reason, 'loaded') AS outcome"),
    )


def upsert_csv(
    warehouse: Warehouse, folder: str, table: str = SALARIES_TABLE
) -> DataFrame:
    """Upsert the latest valid record for each id and return each one's ``outcome``."""
    with warehouse.transaction() as tables:
        tables.create_if_absent(table, SALARIES_SCHEMA)
        validated = parse_and_validate_records(
            read_records(tables.spark, folder), tables.schema(table)
        )
        validated = csv_records.reject_where(validated, "row.id IS NULL", "null_id")
        _quarantine(tables, table, validated)
        candidates = validated.filter("reason IS NULL").select(
            "row.id", "row", csv_records.arrival_order().alias("arrival")
        )
        latest = materialize(
            get_latest_by_key(candidates, ["id"], "arrival").select("row.*")
        )
        existing = prefilter_by_keys(
            tables.around(table, latest, BY_ID), latest, ["id"]
        )
        report = materialize(csv_records.classify_upserts(latest, existing))
        upsert_rows(
            tables, table, report.filter("outcome != 'unchanged'").drop("outcome")
        )
    return report


def quarantine_invalid_records(
    warehouse: Warehouse, records: DataFrame, table: str = SALARIES_TABLE
) -> DataFrame:
    """Quarantine and return the invalid records without loading anything."""
    validated = parse_and_validate_files(records, SALARIES_SCHEMA)
    report = materialize(
        validated.filter(F.col("reason") != csv_records.FILE_REFUSED).drop("row")
    )
    with warehouse.transaction() as tables:
        tables.append(quarantine_table_name(table), report)
    return report


def deduplicate_table(
    warehouse: Warehouse,
    source: str = SALARIES_TABLE,
    target: str = CORRECTED_SALARIES_TABLE,
) -> None:
    """Overwrite ``target`` with one ``source`` row per id, and its quarantine with ambiguous rows."""
    with warehouse.transaction() as tables:
        deduplicated, ambiguous = deduplicate_salaries(tables.table(source))
        tables.replace(target, deduplicated)
        tables.replace(quarantine_table_name(target), ambiguous)


def parse_and_validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse and validate raw records, rejecting invalid ones individually."""
    return csv_records.validate_records(csv_records.split_records(records), schema)


def parse_and_validate_files(
    records: DataFrame, schema: StructType, by_position: bool = False
) -> DataFrame:
    """Parse and validate raw records, also rejecting the entire file on a field count mismatch."""
    parsed = csv_records.split_records(records, csv_records.validate_headers(records))
    return csv_records.validate_records(parsed, schema, by_position)


def write_validated_records(
    tables: Transaction, table: str, validated: DataFrame
) -> DataFrame | None:
    """Append valid records, quarantine the rest and return any deltas to the stored means."""
    validated = csv_records.materialize_parsed_records(validated)
    _quarantine(tables, table, validated)
    return append_rows(
        tables, table, validated.filter("reason IS NULL").select("row.*")
    )


def _schema_from_names(names: Iterable[str]) -> StructType:
    known_types = {field.name: field.dataType for field in SALARIES_SCHEMA}
    return StructType(
        [StructField(name, known_types.get(name, StringType())) for name in names]
    )


def _quarantine(tables: Transaction, table: str, validated: DataFrame) -> None:
    tables.append(
        quarantine_table_name(table), validated.filter("reason IS NOT NULL").drop("row")
    )
