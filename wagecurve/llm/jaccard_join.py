"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagecurve.functions.text import named_column
from wagecurve.llm import shingles
from wagecurve.llm.arrays import from_binary
from wagecurve.llm.expressions import or_empty, get_unused_column_names
from wagecurve.llm.linking import (
    assign_components,
    compare_in_tiles,
    deduplicate_by_fingerprint,
    split_groups,
)
from wagecurve.llm.prefix_tree import PrefixTree
from wagecurve.llm.staging import partition_into_blocks, materialize_steps, ship_package
from wagecurve.operators.joins import spread_join
from wagecurve.sources.scratch import materialize

_TREE_KEY = ["anchor", "tree"]


def cluster_similar_documents(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 8 * 2**20,
    tree_sets: int = 1024,
    tree_tokens: int = 2**20,
) -> DataFrame:
    """Return ``n_shingles``, ``n_links`` and ``component_id`` for each integer ``doc_id``.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets, hashed
    after ASCII lowercasing, is at least ``threshold``. The join has no false negatives:

    1. Count shingles across the corpus to sort each set by ascending frequency and prune documents
       with too many unique shingles to match any other.
    2. Index each remaining distinct set in one prefix tree, usually with its near duplicates, and
       probe the trees that contain a smaller set sharing a prefix token.
    3. Merge the resulting links into connected components, each identified by its smallest id.

    The last three arguments control task size and do not affect the result.

    A text with fewer than ``width`` words is a single shingle. Null texts and texts without words
    have no links. Duplicate ids count once, using their maximum text, and rows with a null id are
    dropped. Other columns are ignored. Empty input returns an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    ship_package(documents.sparkSession)
    texts = documents.select(
        named_column(id_column).cast("long").alias("id"),
        or_empty(named_column(text_column)).alias("text"),
    ).dropna()

    def compare_sets(members: pa.Table, probes: pa.Table) -> np.ndarray:
        return _find_links_to_smaller_sets(members, probes, exact_threshold)

    def build_clusters() -> DataFrame:
        sets = materialize(
            _build_ordered_sets(texts, width, exact_threshold, block_bytes)
        )
        load = F.greatest(F.col("size") / tree_tokens, F.lit(1 / tree_sets))
        distinct_sets = materialize(
            deduplicate_by_fingerprint(sets).withColumn("load", load)
        )
        routes = materialize(_route_sets_to_trees(distinct_sets, exact_threshold))
        payload = distinct_sets.select("id", "copies", "size", "tokens", "load")
        members, probes = (
            routes.where(F.col("stored") == is_stored).join(payload, "id")
            for is_stored in (True, False)
        )
        links = materialize(compare_in_tiles(members, probes, _TREE_KEY, compare_sets))
        components = assign_components(
            sets.select("id", "size", "fingerprint"), distinct_sets, links
        )
        return components.select("id", "size", "component_id", "n_links")

    result = materialize_steps(documents.sparkSession, build_clusters)
    return result.withColumnsRenamed({"id": "doc_id", "size": "n_shingles"})


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id from each ``cluster_similar_documents`` cluster.

    All columns are preserved. Rows with a null id are not compared and are always kept.
    """
    clusters = cluster_similar_documents(
        documents, width, threshold, id_column, text_column
    )
    doc_id, (key_column, row_column) = named_column(id_column), get_unused_column_names(
        documents, "key", "row"
    )
    canonical_ids = (
        clusters.where(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .toDF(key_column)
    )
    max_text_row = F.max_by(F.struct("*"), or_empty(named_column(text_column))).alias(
        row_column
    )
    unique_by_id = documents.groupBy(doc_id.cast("long").alias(key_column)).agg(
        max_text_row
    )
    deduplicated = unique_by_id.join(canonical_ids, key_column, "semi").select(
        f"{row_column}.*"
    )
    return deduplicated.union(documents.where(doc_id.isNull()))


def _build_ordered_sets(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    partitioned, n_buckets = partition_into_blocks(texts, ["id"], block_bytes)
    blocks = (
        partitioned.groupBy("block", "id")
        .agg(F.max("text").alias("text"))
        .groupBy("block")
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        return shingles.count_block_shingles(block, width, n_buckets)

    def build_block_sets(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return shingles.build_ordered_sets(
            block, frequencies, width, n_buckets, threshold
        )

    counts = blocks.applyInArrow(count_shingles, shingles.MESSAGE_SCHEMA)
    totals = counts.groupBy("bucket").applyInArrow(
        shingles.bucket_totals, shingles.MESSAGE_SCHEMA
    )
    cogrouped = blocks.cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        build_block_sets, from_arrow_schema(shingles.SET_SCHEMA)
    )


def _route_sets_to_trees(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Route each set to the tree that indexes it (``stored``) and the trees it must probe."""
    assignments = split_groups(sets.where(F.col("indexed") > 0), ["anchor"], "tree")
    sort_key = F.struct("size", "id")
    inverted_index = (
        assignments.withColumn(
            "token", F.explode(F.slice("prefix", 1, F.col("indexed")))
        )
        .groupBy("token", *_TREE_KEY)
        .agg(F.min(sort_key).alias("smallest"), F.max("size").alias("largest"))
    )
    prefixes = sets.select("id", "size", F.explode("prefix").alias("token"))
    passes_size_filter = threshold.denominator * F.col(
        "largest"
    ) >= threshold.numerator * F.col("size")
    is_candidate = (F.col("smallest") < sort_key) & passes_size_filter
    candidates = spread_join(prefixes, inverted_index, ["token"]).where(is_candidate)
    probe_routes = candidates.select(
        "id", *_TREE_KEY, F.lit(False).alias("stored")
    ).distinct()
    return probe_routes.union(assignments.select("id", *_TREE_KEY, F.lit(True)))


def _find_links_to_smaller_sets(
    members: pa.Table, probes: pa.Table, threshold: Fraction
) -> np.ndarray:
    """Match probes only to smaller members, by size and then id, so each link is found once."""

    def unpack_sets(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        tokens, bounds = from_binary(table["tokens"], np.int64)
        return (
            np.split(tokens, bounds[1:-1]),
            table["size"].to_numpy(),
            table["id"].to_numpy(),
        )

    member_sets, member_sizes, member_ids = unpack_sets(members)
    probe_sets, probe_sizes, probe_ids = unpack_sets(probes)
    is_similar = PrefixTree(member_sets, member_sizes).similar(
        probe_sets, probe_sizes, threshold
    )
    size_diff = probe_sizes - member_sizes[:, None]
    return is_similar & (
        (size_diff > 0) | (size_diff == 0) & (probe_ids > member_ids[:, None])
    )
