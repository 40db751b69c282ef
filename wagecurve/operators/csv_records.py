"""Parse CSV records into typed rows: headers, validation, type inference and id conflicts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wagecurve.functions.csv_text import count_fields, split_fields
from wagecurve.functions.numbers import try_cast_text, is_decimal, parse_integer
from wagecurve.functions.text import named_column
from wagecurve.operators.joins import keep_by_key, spread_join, union_by_name
from wagecurve.sources.csv_archive import get_source_file_name
from wagecurve.sources.scratch import materialize

RECORD_COLUMNS = ("file_name", "file_id", "record_no", "csv_text")
MALFORMED = "malformed_row"
BAD_INTEGER = "bad_integer"
BAD_HEADER = "bad_header"
FILE_REFUSED = "file_refused"

# Exceeding this many distinct column names or headers indicates headerless or non-CSV files.
MAX_COLUMNS = MAX_LAYOUTS = 2000


def arrival_order() -> Column:
    """Return a sort key of file id, file name and record number."""
    return F.struct("file_id", "file_name", "record_no")


def extract_headers(records: DataFrame) -> DataFrame:
    """Return one row per file that has a header, with its column names in ``header``."""
    header_records = records.filter("record_no = 0 AND csv_text != ''")
    header = split_fields(F.col("csv_text")).alias("header")
    return materialize(header_records.select("file_name", "file_id", header))


def validate_headers(records: DataFrame) -> DataFrame:
    """Return each file's ``header``; set ``file_refused`` if it is null or field counts differ."""
    headers = (
        records.filter("csv_text != ''")
        .withColumn("width", count_fields(F.col("csv_text")))
        .groupBy(
            "file_name", "file_id", F.expr("if(record_no = 0, csv_text, NULL) AS first")
        )
        .agg(F.min("width").alias("least"), F.max("width").alias("most"))
        .groupBy("file_name", "file_id")
        .agg(
            F.max("first").alias("header"),
            F.expr("min(least) != max(most) AS is_uneven"),
        )
        .withColumn("header", split_fields(F.col("header")))
    )
    source_file_window = Window.partitionBy(get_source_file_name(F.col("file_name")))
    is_rejected = F.expr("bool_or(is_uneven OR header IS NULL)").over(
        source_file_window
    )
    return materialize(
        headers.withColumn("file_refused", is_rejected).drop("is_uneven")
    )


def resolve_column_names(
    headers: DataFrame, existing: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Return headers with valid, unique column names, and the new names in positional order.

    Blank or duplicate names are suffixed with their position. Spark column names are
    case-insensitive, so case variants except the existing or lowercase one get a ``_`` suffix.
    """
    unique_names_sql = """transform(header, (name, at) ->
        if(name = '' OR array_position(header, name) <= at, concat(name, '_', at), name))"""
    headers = headers.withColumn("header", F.expr(unique_names_sql))
    header_names = _header_names(headers)
    used_names = {name.lower(): name for name in existing}
    renames = {}
    for original in sorted(header_names, key=str.islower, reverse=True):
        name = original
        while used_names.setdefault(name.lower(), name) != name:
            name = renames[original] = name + "_"
    if renames:
        lookup = F.map_from_arrays(F.lit(list(renames)), F.lit(list(renames.values())))
        renamed_header = F.transform(
            "header", lambda old_name: F.nvl(lookup[old_name], old_name)
        )
        headers = headers.withColumn("header", renamed_header)
    resolved_names = dict.fromkeys(renames.get(name, name) for name in header_names)
    return headers, [name for name in resolved_names if name not in existing]


def _header_names(headers: DataFrame) -> list[str]:
    names = (
        headers.select(F.posexplode("header").alias("at", "name"))
        .groupBy("name")
        .agg(F.min("at").alias("at"))
        .orderBy("at", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(names) > MAX_COLUMNS:
        raise ValueError(f"The files' headers name more than {MAX_COLUMNS} columns")
    return [row.name for row in names]


def assign_layout_ids(headers: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Return headers with a ``layout`` hash, and each layout's header and first file id.

    The layout is null if the header is missing or has empty or duplicate names (ignoring case).
    """
    unique_names_sql = (
        "array_remove(array_distinct(transform(header, name -> lower(name))), '')"
    )
    layout_id = F.expr(
        f"if(size({unique_names_sql}) = array_size(header), xxhash64(header), NULL)"
    )
    headers = headers.withColumn("layout", layout_id)
    first_files = (
        headers.filter("layout IS NOT NULL")
        .groupBy("layout", "header")
        .agg(F.min("file_id"))
    )
    layouts = first_files.orderBy("min(file_id)", "header").take(MAX_LAYOUTS + 1)
    if len(layouts) > MAX_LAYOUTS:
        raise ValueError(f"The files have more than {MAX_LAYOUTS} different headers")
    return headers, layouts


def split_records(records: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Split non-blank records, headers included, into ``fields`` and join the file's ``header``."""
    headers = extract_headers(records) if headers is None else headers
    return (
        records.filter("csv_text != ''")
        .join(headers.drop("file_id"), "file_name", "left")
        .withColumns(
            {
                "header": F.expr("nvl(header, array())"),
                "fields": split_fields(F.col("csv_text")),
            }
        )
    )


def get_field(column: str | int) -> Column:
    """Return a split record's field by header name or position, or null if empty or missing."""
    index = (
        F.lit(column)
        if isinstance(column, int)
        else F.array_position("header", column) - 1
    )
    return F.nullif(F.get("fields", index.cast("int")), F.lit(""))


def validate_records(
    records: DataFrame, schema: StructType, by_position: bool = False
) -> DataFrame:
    """Cast split records to a typed ``row``, reporting errors in ``reason`` and ``bad_columns``.

    With ``by_position``, header names are ignored, but the field count must match the schema.
    Otherwise valid records are also rejected if ``validate_headers`` rejected their file.
    """
    flag_cols = [name for name in records.columns if name == "file_refused"]
    is_malformed = F.size("fields") != F.size("header")
    if by_position:
        is_malformed |= F.size("header") != len(schema)
    text_cols = (
        get_field(i if by_position else name).alias(f"text_{i}")
        for i, name in enumerate(schema.names)
    )
    projected = records.filter("record_no != 0").select(
        *RECORD_COLUMNS, *flag_cols, is_malformed.alias("malformed"), *text_cols
    )
    typed = projected.withColumns(
        {
            f"value_{i}": try_cast_text(F.col(f"text_{i}"), field.dataType)
            for i, field in enumerate(schema)
        }
    )
    failures = (
        F.when(F.expr(f"text_{i} IS NOT NULL AND value_{i} IS NULL"), field.name)
        for i, field in enumerate(schema)
        if field.dataType != StringType()
    )
    row = F.struct(
        *(F.col(f"value_{i}").alias(name) for i, name in enumerate(schema.names))
    )
    result = F.struct(
        "malformed", F.concat_ws(",", *failures).alias("failures"), row.alias("row")
    )
    # The inline generator blocks predicate pushdown on the result, which would repeat the parsing.
    validated = typed.select(
        *RECORD_COLUMNS, *flag_cols, F.inline(F.array(result))
    ).selectExpr(
        *RECORD_COLUMNS,
        f"if(malformed, '{MALFORMED}', if(failures != '', '{BAD_INTEGER}', NULL)) AS reason",
        "if(malformed OR failures = '', NULL, failures) AS bad_columns",
        *flag_cols,
        "row",
    )
    return (
        reject_where(validated, "file_refused", FILE_REFUSED)
        if flag_cols
        else validated
    )


def materialize_parsed_records(validated: DataFrame) -> DataFrame:
    """Materialize valid rows and rejected records' details so they can be read separately."""
    is_valid = F.col("reason").isNull()
    output_cols = (
        F.when(is_valid if name == "row" else ~is_valid, F.col(name)).alias(name)
        for name in validated.columns
    )
    return materialize(validated.select(*output_cols))


def reject_where(validated: DataFrame, condition: str, reason: str) -> DataFrame:
    """Set ``reason`` on records that match a SQL condition and are not already rejected."""
    return validated.withColumn(
        "reason", F.coalesce("reason", F.when(F.expr(condition), reason))
    )


def reject_id_conflicts(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Reject records whose id is already stored or appears in an earlier valid record."""
    incoming = validated.withColumns(
        {"id": F.expr("if(reason IS NULL, row.id, NULL)"), "arrival": arrival_order()}
    )
    stored_ids = keep_by_key(stored.select("id").distinct(), incoming, ["id"])
    id_status = (
        union_by_name(
            [
                incoming.select("id", "arrival"),
                stored_ids.withColumn("is_stored", F.lit(True)),
            ]
        )
        .groupBy("id")
        .agg(
            F.min("arrival").alias("first_arrival"),
            F.max("is_stored").alias("is_stored"),
        )
    )
    flagged = reject_where(
        spread_join(incoming, id_status, ["id"], "left"), "is_stored", "id_exists"
    )
    return reject_where(flagged, "arrival > first_arrival", "id_repeated").select(
        *validated.columns
    )


def classify_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Label incoming rows as 'insert', 'update' or 'unchanged'. Incoming ids must be unique."""
    values = F.struct(*map(named_column, incoming.columns))
    incoming_values = incoming.select("id", values.alias("_offered"))
    is_unchanged = (F.count("*") == 1) & F.bool_and(
        values.eqNullSafe(F.col("_offered"))
    )
    matched = (
        spread_join(stored, incoming_values, ["id"])
        .groupBy("id")
        .agg(F.when(is_unchanged, "unchanged").otherwise("update").alias("outcome"))
    )
    return incoming.join(matched, "id", "left").fillna({"outcome": "insert"})


def inferred_type(text: Column) -> Column:
    """Aggregate strings to the narrowest type that fits all: 'bigint', 'double' or 'string'."""
    type_rank = (
        F.when(parse_integer(text).isNotNull(), 0)
        .when(is_decimal(text), 1)
        .when(text.isNotNull(), 2)
    )
    return F.get(
        F.lit(["bigint", "double", "string"]), F.coalesce(F.max(type_rank), F.lit(2))
    )


def infer_file_schemas(records: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Infer a type per file and column from split records whose field count matches the header."""
    value = F.expr("if(record_no != 0 AND text != '', text, NULL)")
    return (
        records.filter("size(fields) = size(header)")
        .select("*", F.posexplode("fields").alias("at", "text"))
        .groupBy(
            *carried,
            "file_name",
            "file_id",
            F.expr("bigint(at) AS column_no"),
            F.expr("header[at] AS column_name"),
        )
        .agg(inferred_type(value).alias("data_type"), F.count(value).alias("n_values"))
    )
