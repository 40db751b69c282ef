"""CSV files archived in a table with columns ``file_id``, ``record_no`` and ``csv_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagecurve.functions.csv_text import RECORD_TERMINATOR
from wagecurve.session import get_shuffle_partitions

RECORDS_PER_PART = 100_000

# The partition folder ``archived_part=<file id>.<part>`` identifies the source file of a part.
_ARCHIVE_PART = "archived_part"


def read_archive_records(archive: DataFrame) -> DataFrame:
    """Return the archive as a record table without writing any files."""
    return archive.selectExpr(
        "string(file_id) AS file_name", "file_id", "record_no", "csv_text"
    )


def get_source_file_name(file_name: Column) -> Column:
    """Map all parts of an unpacked file to one source name, leaving other names unchanged."""
    return F.regexp_replace(
        file_name, rf"((?:\A|/){_ARCHIVE_PART}=-?[0-9]+)\.[0-9]+/[^/]*\z", "$1"
    )


def unpack_archive(
    archive: DataFrame, folder: str, records_per_part: int = RECORDS_PER_PART
) -> str:
    """Write the archived files to ``folder`` and return its path.

    Large files are split into parts for parallel writes, with the header repeated in each part.
    Files without a header get a blank one, which defines no columns.
    """
    records_with_part = archive.withColumn(
        "part", F.expr(f"abs(record_no div {int(records_per_part)})")
    )
    headers = (
        records_with_part.select("file_id", "part")
        .distinct()
        .join(archive.filter("record_no = 0"), "file_id", "left")
        .fillna({"record_no": 0, "csv_text": ""})
    )
    (
        headers.unionByName(records_with_part.filter("record_no != 0"))
        .withColumn(_ARCHIVE_PART, F.format_string("%d.%09d", "file_id", "part"))
        .repartition(get_shuffle_partitions(archive.sparkSession), _ARCHIVE_PART)
        .sortWithinPartitions(_ARCHIVE_PART, F.col("record_no") != 0, "record_no")
        .select(_ARCHIVE_PART, "csv_text")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy(_ARCHIVE_PART)
        .text(folder, lineSep=RECORD_TERMINATOR)
    )
    return folder
