"""Exporting tables as folders of CSV files.

The export is the folder's ``current`` sub-folder. It is written under a hidden name and takes that
place once it is complete, so a failed export never costs the last good one. The export that it
replaces is kept under a hidden name, which readers of the folder skip; nothing is deleted.
"""

import csv
import io
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from wagecurve.functions.csv_text import RECORD_TERMINATOR, join_fields, quote_field
from wagecurve.functions.numbers import position_in_partition
from wagecurve.functions.text import named_column
from wagecurve.sources.folders import Folder

CURRENT_EXPORT_FOLDER = "current"
_EXPORT_MARKER_FILE = "_EXPORT"


def export_csv(rows: DataFrame, folder: str) -> str:
    """Replace the folder's export by UTF-8 CSV files with a header each; return their folder.

    Each partition becomes one file, so sorted rows stay sorted when the files are read in name
    order; coalesce a small table for a single file. An empty table still exports its header.
    """
    target = Folder(rows.sparkSession, folder)
    stamp = uuid.uuid4().hex
    if target.holds(CURRENT_EXPORT_FOLDER) and not target.holds(
        f"{CURRENT_EXPORT_FOLDER}/{_EXPORT_MARKER_FILE}"
    ):
        raise FileExistsError(f"{target.path}/{CURRENT_EXPORT_FOLDER} is not an export")
    _write_files(rows, Folder(rows.sparkSession, f"{target.path}/.draft-{stamp}"))
    if target.holds(CURRENT_EXPORT_FOLDER):
        target.rename(CURRENT_EXPORT_FOLDER, f".replaced-{stamp}")
    target.rename(f".draft-{stamp}", CURRENT_EXPORT_FOLDER)
    return f"{target.path}/{CURRENT_EXPORT_FOLDER}"


def _write_files(rows: DataFrame, draft: Folder) -> None:
    header = _format_header(rows.columns)
    with_header = F.when(
        position_in_partition() == 0, F.array(F.lit(header), "csv_text")
    )
    lines = _to_csv_records(rows).select(
        F.explode(with_header.otherwise(F.array("csv_text")))
    )
    lines.write.option("maxRecordsPerFile", 0).text(
        draft.path, "none", RECORD_TERMINATOR
    )
    # The first partition gets a file even if it has no row to put the header before.
    for name in draft.names("part-00000-*"):
        if draft.size_of(name) == 0:
            draft.write_text(name, header + RECORD_TERMINATOR)
    draft.write_text(_EXPORT_MARKER_FILE, "")


def _to_csv_records(rows: DataFrame) -> DataFrame:
    record = join_fields(map(_format_field, rows.schema))
    if len(rows.columns) == 1:
        # A lone empty field is quoted, or readers would skip it as a blank line.
        record = F.when(record == "", '""').otherwise(record)
    return rows.select(record.alias("csv_text"))


def _format_header(names: list[str]) -> str:
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=RECORD_TERMINATOR).writerow(names)
    return text.getvalue().removesuffix(RECORD_TERMINATOR)


def _format_field(column: StructField) -> Column:
    text = named_column(column.name).cast("string")
    return text if isinstance(column.dataType, NumericType) else quote_field(text)
