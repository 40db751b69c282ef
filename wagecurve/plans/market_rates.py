"""Load market rates: average salaries published by third parties."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from wagecurve.functions.numbers import try_cast_text
from wagecurve.functions.text import named_column
from wagecurve.operators import csv_records
from wagecurve.operators.joins import get_latest_by_key, upsert_by_key
from wagecurve.operators.means import has_non_null_keys
from wagecurve.plans.loading import quarantine_table_name
from wagecurve.schema import MARKET_RATE_KEY, MARKET_RATES_SCHEMA, MARKET_RATES_TABLE
from wagecurve.sources.csv_reader import read_records
from wagecurve.sources.scratch import materialize
from wagecurve.sources.tables import Transaction
from wagecurve.warehouse import Warehouse


def upload_csv(
    warehouse: Warehouse,
    folder: str,
    table: str = MARKET_RATES_TABLE,
    text_columns: Collection[str] = (),
) -> None:
    """Overwrite a table's data and schema from CSV files, inferring types from all values.

    ``text_columns`` remain strings even if every value is numeric, preserving codes such as 007.
    """
    with warehouse.transaction() as tables:
        records = read_records(tables.spark, folder)
        headers, names = csv_records.resolve_column_names(
            csv_records.extract_headers(records)
        )
        names += [
            name for name in text_columns if name.lower() not in map(str.lower, names)
        ]
        if not names:
            raise ValueError(f"No file in {folder} has a header")
        valid_records = _quarantine_wide_records(
            tables, table, csv_records.split_records(records, headers)
        )
        raw_values = materialize(
            valid_records.select(
                *(csv_records.get_field(name).alias(name) for name in names)
            )
        )
        type_exprs = (csv_records.inferred_type(named_column(name)) for name in names)
        inferred_types = raw_values.agg(*type_exprs).first()
        typed_columns = (
            named_column(name).cast("string" if name in text_columns else data_type)
            for name, data_type in zip(names, inferred_types)
        )
        tables.replace(table, raw_values.select(*typed_columns))


def upsert_rates(
    warehouse: Warehouse, folder: str, table: str = MARKET_RATES_TABLE
) -> None:
    """Upsert market rates from CSV files; ``origin`` marks each row as incoming or stored.

    The latest incoming row for each key replaces the existing rows. Rows with a null key column
    never conflict, and existing rows with no incoming match are retained.
    """
    with warehouse.transaction() as tables:
        parsed = csv_records.split_records(read_records(tables.spark, folder))
        incoming = materialize(
            _quarantine_wide_records(tables, table, parsed).select(
                *(
                    try_cast_text(
                        csv_records.get_field(field.name), field.dataType
                    ).alias(field.name)
                    for field in MARKET_RATES_SCHEMA
                ),
                F.lit("incoming").alias("origin"),
                csv_records.arrival_order().alias("arrival"),
            )
        )
        has_key = has_non_null_keys(MARKET_RATE_KEY)
        latest = get_latest_by_key(incoming.filter(has_key), MARKET_RATE_KEY, "arrival")
        updates = latest.unionByName(incoming.filter(~has_key)).drop("arrival")

        tables.create_if_absent(table, MARKET_RATES_SCHEMA)
        nan_to_null = {
            field.name: F.nanvl(field.name, F.lit(None))
            for field in MARKET_RATES_SCHEMA
            if field.dataType == DoubleType()
        }
        existing = tables.table(table).withColumns(
            {**nan_to_null, "origin": F.lit("stored")}
        )
        tables.replace(table, upsert_by_key(existing, updates, MARKET_RATE_KEY))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a DataFrame to ``schema``, using null for missing columns and failed casts."""

    def cast_column(name: str, target_type: DataType) -> Column:
        if name not in df.columns:
            return F.lit(None).cast(target_type)
        if df.schema[name].dataType == target_type:
            return named_column(name)
        return try_cast_text(named_column(name).cast("string"), target_type)

    return df.select(
        *(cast_column(field.name, field.dataType).alias(field.name) for field in schema)
    )


def _quarantine_wide_records(
    tables: Transaction, table: str, parsed: DataFrame
) -> DataFrame:
    """Quarantine data records with more fields than their header and return the rest."""
    data = parsed.filter("record_no != 0")
    has_extra_fields = F.size("fields") > F.size("header")
    reason = F.lit(csv_records.MALFORMED).alias("reason")
    tables.append(
        quarantine_table_name(table),
        data.filter(has_extra_fields).select(*csv_records.RECORD_COLUMNS, reason),
    )
    return data.filter(~has_extra_fields)
