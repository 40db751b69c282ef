"""Pack tokenized documents into fixed-length training sequences with little padding."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagecurve.functions.text import named_column
from wagecurve.llm.arrays import lengths_to_bounds, to_binary
from wagecurve.llm.byte_bpe import ByteBpe
from wagecurve.llm.cutting_stock import sort_plan_by_fill, bucket_lengths, plan_patterns
from wagecurve.llm.expressions import or_empty, get_unused_column_names
from wagecurve.llm.ranking import assign_group_row_numbers
from wagecurve.llm.staging import materialize_steps
from wagecurve.sources.scratch import materialize

# Token ids are stored in the format trainers read: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_SEQUENCES_PER_RUN = 1024


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: ByteBpe,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces every ``capacity`` tokens.

    Returns one row per piece with only ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the
    binary ``ids``. A null or empty text yields just ``end_id``. Each row is treated as a separate
    document, even if its id is null or duplicated.
    """

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, ids, bounds in tokenizer.codec().encode(batch):
                terminated_ids = np.insert(ids, bounds[1:], end_id).astype(ID_TYPE)
                yield to_binary(terminated_ids, bounds + np.arange(len(bounds)))

    text = F.make_valid_utf8(or_empty(named_column(text_column)))
    encoded = documents.select(named_column(id_column), tokenize(text)).toDF(
        "doc_id", "ids"
    )
    n_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    start = F.col("start")
    pieces = encoded.withColumn(
        "start", F.explode(F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity)))
    )
    piece_tokens = F.substring(
        "ids", start * ID_TYPE.itemsize + 1, capacity * ID_TYPE.itemsize
    )
    return pieces.select(
        "doc_id",
        "start",
        F.least(n_tokens - start, F.lit(capacity)).alias("length"),
        n_tokens.alias("doc_tokens"),
        piece_tokens.alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length_classes: int = 256,
    tolerance: float = 1e-3,
    max_padding: float = 1.0,
    encode: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Assign each ``tokenize_into_pieces`` row a zero-based ``sequence_id`` and ``offset``.

    Lengths are rounded up into at most ``length_classes`` buckets. A linear program over their
    histogram selects packing patterns within ``tolerance`` of the minimum sequence count. Pieces
    are ranked within their bucket, and each rank maps to a slot in one instance of a pattern. The
    driver holds only the histogram and the plan, both bounded by the capacity, and ranking a
    skewed bucket is spread over many tasks.

    Long pieces leave padding in any pattern when there are no short ones to fill the gaps. If the
    padding ratio would exceed ``max_padding``, the least-filled sequences are compacted: a piece
    that then crosses a sequence boundary is split into two rows, and the freed sequence ids remain
    unused. ``encode`` transforms each final piece's ``ids``, for example into a checksum, as early
    as possible.

    Duplicate pieces each get their own slot. Other columns are preserved unless their names collide
    with the added ones. Empty input returns an empty result. Raises ValueError if a ``length`` is
    null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    piece_key, split_flag = get_unused_column_names(pieces, "piece", "crosses")
    pieces = pieces.drop("sequence_id", "offset")
    keyed_pieces = materialize_steps(
        spark, lambda: pieces.withColumn(piece_key, F.monotonically_increasing_id())
    )
    lengths, demand = bucket_lengths(
        *_compute_length_histogram(keyed_pieces, capacity), length_classes
    )
    plan = plan_patterns(lengths, demand, capacity, tolerance)
    plan, compaction_start = sort_plan_by_fill(plan, lengths, capacity, max_padding)

    def compute_placements() -> DataFrame:
        length_to_bucket = F.lit(np.searchsorted(lengths, np.arange(capacity + 1)))
        bucketed = keyed_pieces.select(
            piece_key,
            "doc_id",
            "start",
            "length",
            length_to_bucket[F.col("length")].alias("class"),
        )
        ranked = assign_group_row_numbers(
            bucketed, "class", [F.col("doc_id"), F.col("start")], "rank"
        )
        instance_index = F.expr("(rank - first_rank) div per_sequence")
        assigned = (
            ranked.join(F.broadcast(_build_rank_ranges(spark, plan)), "class")
            .filter(
                (F.col("rank") >= F.col("first_rank"))
                & (instance_index < F.col("uses"))
            )
            .withColumn("sequence_id", F.col("first_sequence") + instance_index)
        )
        needs_split = (F.col("offset") + F.col("length") > capacity).alias(split_flag)
        with_offsets = _assign_offsets(assigned, capacity, compaction_start)
        return with_offsets.select(piece_key, "sequence_id", "offset", needs_split)

    def encode_ids(df: DataFrame) -> DataFrame:
        return df.withColumn("ids", encode(F.col("ids"))) if encode else df

    placements = materialize_steps(spark, compute_placements)
    packed = encode_ids(keyed_pieces).join(
        placements.filter(~F.col(split_flag)), piece_key
    )
    if sum(n_uses for _, n_uses in plan) > compaction_start + 1:
        pieces_to_split = keyed_pieces.join(
            materialize(placements.filter(F.col(split_flag))), piece_key
        )
        packed = packed.unionByName(
            encode_ids(_split_at_sequence_boundary(pieces_to_split, capacity))
        )
    return packed.drop(piece_key, split_flag)


def assemble_sequences(packed: DataFrame, capacity: int, padding_id: int) -> DataFrame:
    """Return the padded binary ``ids`` and ordered piece ``lengths`` for each ``sequence_id``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(padding_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _assign_offsets(
    assigned: DataFrame, capacity: int, compaction_start: int
) -> DataFrame:
    """Add ``offset``, packing each run of sequences from ``compaction_start`` on without gaps."""
    planned_id = F.col("sequence_id")
    run_start = (
        planned_id
        - F.greatest(planned_id - compaction_start, F.lit(0)) % _SEQUENCES_PER_RUN
    )
    run_window = Window.partitionBy("run").orderBy("sequence_id", "class", "rank")
    return (
        assigned.withColumn("run", run_start)
        .withColumn("before", F.sum("length").over(run_window) - F.col("length"))
        .withColumn("sequence_id", F.expr(f"run + before div {capacity:d}"))
        .withColumn("offset", F.col("before") % capacity)
    )


def _split_at_sequence_boundary(pieces: DataFrame, capacity: int) -> DataFrame:
    """Split each piece into the part that fits its sequence and a remainder starting the next."""
    (remainder_flag,) = get_unused_column_names(pieces, "is_rest")
    is_remainder = F.col(remainder_flag)
    head_length = capacity - F.col("offset")
    part_offset = F.when(is_remainder, head_length).otherwise(0)
    length = F.when(is_remainder, F.col("length") - head_length).otherwise(head_length)
    exploded = pieces.withColumn(remainder_flag, F.explode(F.lit([False, True])))
    return exploded.withColumns(
        {
            "start": F.col("start") + part_offset,
            "length": length,
            "ids": F.substring(
                "ids", part_offset * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
            ),
            "sequence_id": F.col("sequence_id") + is_remainder.cast("int"),
            "offset": (F.col("offset") + part_offset) % capacity,
        }
    ).drop(remainder_flag)


def _compute_length_histogram(
    pieces: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    return tuple(np.array(sorted(counts.items()), dtype=np.int64).reshape(-1, 2).T)


def _build_rank_ranges(
    spark: SparkSession, plan: list[tuple[np.ndarray, int]]
) -> DataFrame:
    """Return the contiguous range of ranks allocated to each length bucket of each pattern."""
    first_sequences = lengths_to_bounds([n_uses for _, n_uses in plan])
    ranges, allocated = [], 0
    for (pattern, n_uses), first_sequence in zip(plan, first_sequences):
        allocated = allocated + n_uses * pattern
        ranges += [
            (
                bucket,
                allocated[bucket] - n_uses * pattern[bucket],
                pattern[bucket],
                n_uses,
                first_sequence,
            )
            for bucket in np.flatnonzero(pattern)
        ]
    names = ["class", "first_rank", "per_sequence", "uses", "first_sequence"]
    columns = np.array(ranges, dtype=np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))
