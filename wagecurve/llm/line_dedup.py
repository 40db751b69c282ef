"""Remove boilerplate lines repeated across documents, such as menus, footers and licences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagecurve.functions.text import named_column
from wagecurve.llm.expressions import (
    WHITE_SPACE,
    ascii_lower,
    let,
    or_empty,
    get_unused_column_names,
)
from wagecurve.llm.staging import materialize_steps
from wagecurve.operators.joins import spread_join
from wagecurve.sources.scratch import materialize


def drop_shared_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_documents: int = 2,
    min_length: int = 10,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines`` (original count) and ``n_dropped``.

    Lines are compared after trimming whitespace and ASCII lowercasing. A line of at least
    ``min_length`` characters that appears in at least ``min_documents`` documents is kept only in
    the one with the smallest id, including any repeats there. Lines are shuffled as 128-bit hashes,
    and each text is shuffled at most once.

    Every row is returned. A null text counts as one empty line and becomes an empty string; long
    texts are not truncated. Rows that share an id count as one document. Rows with a null id are
    not counted and lose all shared lines. Existing ``n_lines`` and ``n_dropped`` columns are
    overwritten. Empty input returns an empty result.
    """
    doc_id = named_column(id_column)
    text = or_empty(named_column(text_column))
    id_hash, text_hash, dropped_column = get_unused_column_names(
        documents, "id_hash", "text_hash", "dropped"
    )
    join_keys = [id_hash, text_hash]
    keyed = documents.withColumns(
        {id_hash: F.xxhash64(doc_id), text_hash: F.xxhash64(text)}
    )
    lines = F.split(text, "\n")

    def find_positions_to_drop() -> DataFrame:
        indexed_lines = F.posexplode(lines).alias("at", "line")
        exploded = keyed.select(*join_keys, doc_id.alias("id"), indexed_lines)
        duplicates = _find_duplicate_lines(
            materialize(_hash_lines(exploded, min_length)), min_documents
        )
        return duplicates.groupBy(*join_keys).agg(
            F.collect_set("at").alias(dropped_column)
        )

    joined = spread_join(
        keyed,
        materialize_steps(documents.sparkSession, find_positions_to_drop),
        join_keys,
        "left",
    )
    drop_positions = F.col(dropped_column)
    cleaned_text = let(
        lines, lambda line_array: _join_remaining_lines(line_array, drop_positions)
    )
    return joined.withColumns(
        {
            text_column: F.when(drop_positions.isNull(), text).otherwise(cleaned_text),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.zeroifnull(F.array_size(drop_positions)).cast("long"),
        }
    ).drop(*join_keys, dropped_column)


def _hash_lines(lines: DataFrame, min_length: int) -> DataFrame:
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    eligible_lines = lines.filter(F.length(trimmed) >= min_length)
    return eligible_lines.withColumn("line", F.unhex(F.md5(ascii_lower(trimmed))))


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    line_stats = lines.groupBy("line").agg(
        F.count_distinct("id").alias("n"), F.min("id").alias("owner")
    )
    shared_lines = line_stats.filter(F.col("n") >= min_documents).select(
        "line", "owner"
    )
    is_duplicate = ~F.col("id").eqNullSafe(F.col("owner"))
    return spread_join(lines, shared_lines, ["line"]).filter(is_duplicate)


def _join_remaining_lines(lines: Column, drop_positions: Column) -> Column:
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
    )
    return F.array_join(
        F.transform(keep_positions, lambda position: lines[position]), "\n"
    )
