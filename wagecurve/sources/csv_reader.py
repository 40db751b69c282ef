"""Read folders of CSV files as numbered records, regardless of file count or size.

A *record table* has ``file_name``, ``file_id``, ``record_no`` and ``csv_text``; record 0 is a
file's header. ``file_name`` is the path relative to the folder and ``file_id`` is its first number.

Spark's built-in reader processes each multiline CSV file in a single task. This reader instead
scans files as lines in regular input splits. A task cannot know whether its split starts inside a
quoted field, so it numbers the records for both cases; the preceding splits then determine which
one applies.

Each line, or whole split, is a *quote state transition*: ``from_closed`` and ``from_open`` give the
end state for each start state, inside quotes (1) or outside (0). A transition preserves, toggles or
resets the state, so the final state is the value of the last reset with all later toggles applied.

The text stays in the JVM and is materialized once. Only lines of multiline records are regrouped.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wagecurve.functions.csv_text import ends_inside_quotes
from wagecurve.sources.folders import Folder
from wagecurve.sources.scratch import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_RECORD_KEY_COLUMNS = ["file_name", "file_id", "record_no"]
_LINE_STATE_SCHEMA = """began_0 byte, began_1 byte, open_0 byte, open_1 byte, ended_0 long, ended_1 long,
    ends_run boolean"""


def read_records(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> DataFrame:
    """Read a folder or single file as a record table, replacing invalid UTF-8 with U+FFFD.

    ``only`` restricts the result to a subset of the files listed by ``scan_files``. Files outside
    that subset's modification time range are not opened.
    """
    source = Folder(spark, folder)
    raw_lines = spark.read.text(source.path, lineSep="\n", recursiveFileLookup=True)
    if only is not None:
        mtime_range = only.selectExpr(
            "unix_micros(min(modified))", "unix_micros(max(modified))"
        ).first()
        min_mtime, max_mtime = (
            F.timestamp_micros(F.lit(micros).cast("long")) for micros in mtime_range
        )
        raw_lines = raw_lines.filter(
            F.col("_metadata.file_modification_time").between(min_mtime, max_mtime)
        )

    lines = materialize(_number_lines_for_both_quote_states(raw_lines))
    start_states = _compute_split_start_states(lines)
    if only is not None:
        start_states = start_states.join(only, "uri", "semi")
    start_states = materialize(
        start_states.select("*", *_build_file_id_columns(source)).drop("uri")
    )
    csv_text_expr = (
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS csv_text"
    )
    return _assemble_records(lines.join(start_states, "split")).selectExpr(
        *_RECORD_KEY_COLUMNS, csv_text_expr
    )


def scan_files(reader: DataFrameReader | DataStreamReader, folder: Folder) -> DataFrame:
    """List the ``uri``, ``file_name`` and ``modified`` time of each non-hidden, non-empty file."""
    files = reader.load(
        folder.path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    file_metadata = files.selectExpr(
        "_metadata.file_path AS uri", "modificationTime AS modified"
    )
    return file_metadata.select("*", _build_file_id_columns(folder)[0])


def _number_lines_for_both_quote_states(raw_lines: DataFrame) -> DataFrame:
    """Add each line's quote state and completed record count per split, for both start states."""
    text = F.col("text")
    stays_open = ~text.contains('"') | ends_inside_quotes(F.concat(F.lit('"'), text))
    lines = raw_lines.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS offset",
        "monotonically_increasing_id() AS position",
        "make_valid_utf8(value) AS text",
    )
    numbering_udf = F.arrow_udf(_make_line_numberer(), _LINE_STATE_SCHEMA)
    numbering = numbering_udf(
        "split", ends_inside_quotes(text).cast("byte"), stays_open.cast("byte")
    )
    numbered_lines = lines.withColumn("numbering", numbering).select(
        *lines.columns, "numbering.*"
    )
    return numbered_lines.withColumn("uri", F.expr("if(ends_run, uri, NULL)"))


def _make_line_numberer() -> Callable:
    """Build the UDF function that tracks quote states and record counts across a task's batches.

    Lines are processed in *runs*: the lines of one split within one batch. The closure is
    serialized by value, so executors do not need this package installed.
    """

    def number_lines(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        field_names = [field.split()[0] for field in _LINE_STATE_SCHEMA.split(",")]
        current_split = None
        for batch in batches:
            split_ids, *transitions = (column.to_numpy() for column in batch)
            boundaries = np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1
            for start, end in pairwise(np.unique([0, *boundaries, len(split_ids)])):
                if split_ids[start] != current_split:
                    current_split = split_ids[start]
                    state = np.int8([[0], [1]])
                    record_counts = np.int64([[0], [0]])
                from_closed, from_open = (
                    transition[start:end] for transition in transitions
                )
                indices = np.arange(end - start)
                toggle_counts = np.cumsum(from_closed > from_open)
                last_reset_idx = np.maximum.accumulate(
                    np.where(from_closed == from_open, indices, -1)
                )
                base_state = np.where(
                    last_reset_idx < 0,
                    state,
                    (from_closed + toggle_counts)[last_reset_idx],
                )
                ends_open = ((base_state + toggle_counts) % 2).astype(np.int8)
                starts_open = np.hstack([state, ends_open[:, :-1]])
                state = ends_open[:, -1:]
                record_counts = record_counts[:, -1:] + np.cumsum(1 - ends_open, axis=1)
                yield pa.StructArray.from_arrays(
                    [*starts_open, *ends_open, *record_counts, indices == indices[-1]],
                    field_names,
                )

    return number_lines


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Derive each split's initial quote state and record number from the splits' last lines."""
    file_window = Window.partitionBy("uri").orderBy("offset", "position")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    is_last = ~F.lead("split").over(file_window).eqNullSafe(F.col("split"))
    base_state = F.last(
        F.expr("if(open_0 = open_1, open_0 + flips, NULL)"), ignorenulls=True
    )
    first_record = F.zeroifnull(
        F.sum(_select_by_start_state("ended")).over(preceding_window)
    )
    return (
        lines.filter("ends_run")
        .withColumn("is_last", is_last)
        .filter("is_last")
        .withColumn("flips", F.expr("count_if(open_0 > open_1)").over(preceding_window))
        .withColumn(
            "start",
            (F.zeroifnull(base_state.over(preceding_window)) + F.col("flips")) % 2,
        )
        .select("split", "uri", "start", first_record.alias("first_record"))
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    record_no = (
        F.col("first_record")
        + _select_by_start_state("ended")
        - 1
        + _select_by_start_state("open")
    )
    numbered_lines = lines.withColumn("record_no", record_no)
    is_single_line = (
        _select_by_start_state("began") + _select_by_start_state("open") == 0
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("offset", "position", "text")))
    record_text = F.array_join(sorted_lines["text"], "\n").alias("text")
    multiline_records = materialize(
        numbered_lines.filter(~is_single_line)
        .groupBy(*_RECORD_KEY_COLUMNS)
        .agg(record_text)
    )
    return (
        numbered_lines.filter(is_single_line)
        .select(*_RECORD_KEY_COLUMNS, "text")
        .unionByName(multiline_records)
    )


def _select_by_start_state(prefix: str) -> Column:
    return F.expr(f"if(start = 0, {prefix}_0, {prefix}_1)")


def _build_file_id_columns(folder: Folder) -> list[Column]:
    """Derive the ``file_name`` and ``file_id`` columns from a file's ``uri``."""
    prefix_pattern = rf"\A[^/]*+(?://[^/]*+)?/(?:[^/]++/){{0,{folder.depth()}}}"
    file_name = F.url_decode(
        F.replace(F.regexp_replace("uri", prefix_pattern, ""), F.lit("+"), F.lit("%2B"))
    )
    file_id = F.regexp_extract(file_name, r"((?<==)-)?[0-9]+", 0).try_cast("long")
    return [file_name.alias("file_name"), file_id.alias("file_id")]
