"""Shared helpers for similarity joins: bounded, tiled comparisons and connected components.

An *item* has an ``id`` and a content ``fingerprint``. Identical items are compared only once, and
each tile aggregates its links to one row per item, so duplicates are never expanded into pairs.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecurve.operators.joins import spread_join
from wagecurve.sources.scratch import materialize

type Comparison = Callable[[pa.Table, pa.Table], np.ndarray]


def deduplicate_by_fingerprint(items: DataFrame) -> DataFrame:
    """Return one item per non-null fingerprint, with the smallest ``id`` and a ``copies`` count."""
    payload_columns = [
        name for name in items.columns if name not in ("id", "fingerprint")
    ]
    return (
        items.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in payload_columns),
        )
    )


def split_groups(items: DataFrame, keys: Sequence[str], part_column: str) -> DataFrame:
    """Hash-partition each group into parts of total ``load`` near 1, indexed by ``part_column``."""
    with_part_counts = spread_join(items, _count_parts(items, keys, part_column), keys)
    return with_part_counts.withColumn(
        part_column, F.pmod(F.xxhash64("id", F.lit(part_column)), F.col(part_column))
    )


def compare_in_tiles(
    members: DataFrame, probes: DataFrame, keys: Sequence[str], compare: Comparison
) -> DataFrame:
    """Compare each group's members and probes in tiles with a ``load`` of about 1 per side.

    ``compare`` returns a boolean members-by-probes matrix and must report each link in exactly one
    tile. Large groups are split into a grid of tiles processed by separate tasks. For each linked
    item, a tile returns its ``id``, the smallest id reachable within the tile as ``root``, and
    ``n_links``.
    """
    grid = _count_parts(members, keys, "rows").join(
        _count_parts(probes, keys, "columns"), keys
    )

    def group_by_tile(
        items: DataFrame, partition_axis: str, replication_axis: str
    ) -> DataFrame:
        partition_index = F.pmod(F.xxhash64("id"), F.col(partition_axis))
        replica_index = F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1))
        partitioned = spread_join(items, grid, keys).withColumn(
            partition_axis, partition_index
        )
        tiled = partitioned.withColumn(replication_axis, replica_index)
        return tiled.toDF(*tiled.columns).groupBy(*keys, "rows", "columns")

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return _find_tile_links(left, right, compare)

    tiles = group_by_tile(members, "rows", "columns").cogroup(
        group_by_tile(probes, "columns", "rows")
    )
    return tiles.applyInArrow(compare_tile, "id long, root long, n_links long")


def assign_components(
    items: DataFrame, distinct_items: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to each item, counting exact duplicates as links."""
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links.select("id", "root"))
    components = distinct_items.join(link_counts, "id", "left").join(
        roots, "id", "left"
    )
    components = components.select(
        "fingerprint",
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
    )
    defaults = {
        "n_links": F.zeroifnull("n_links"),
        "component_id": F.coalesce("component_id", "id"),
    }
    return (
        spread_join(items, components, ["fingerprint"], "left")
        .withColumns(defaults)
        .drop("fingerprint")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each id to the smallest id in its component. Edges must satisfy ``root <= id``.

    The smallest id of a component gets no row of its own. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until only stars remain, so even chains converge quickly.
    """
    edges = materialize(edges.filter(F.col("id") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        grandparents = _find_min_roots(edges).toDF("root", "smallest")
        large_star = spread_join(edges, grandparents, ["root"], "left")
        large_star = large_star.select(
            "id", F.coalesce("smallest", "root").alias("root")
        )
        with_min_roots = spread_join(large_star, _find_min_roots(large_star), ["id"])
        source_id = F.when(F.col("root") == F.col("smallest"), F.col("id")).otherwise(
            F.col("root")
        )
        edges = materialize(
            with_min_roots.select(source_id, "smallest").toDF("id", "root").distinct()
        )
    return edges


def _find_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("id", "root")).alias("is_root", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.min("is_root").alias("only_root"), F.count("*").alias("n")
    )
    return node_stats.filter((F.col("only_root") == 0) & (F.col("n") > 1)).count() == 0


def _count_parts(items: DataFrame, keys: Sequence[str], count_column: str) -> DataFrame:
    # Sum integer millionths so the total does not depend on aggregation order.
    load = F.sum(F.ceil(F.least("load", F.lit(1.0)) * 1e6)) / 1e6
    return items.groupBy(*keys).agg(
        F.greatest(F.round(load).cast("long"), F.lit(1)).alias(count_column)
    )


def _find_tile_links(
    members: pa.Table, probes: pa.Table, compare: Comparison
) -> pa.Table:
    is_linked = (
        compare(members, probes)
        if len(members) and len(probes)
        else np.empty((0, 0), bool)
    )
    items = pa.concat_tables(
        table.select(["id", "copies"]) for table in (members, probes)
    )
    ids, first_rows, node_indices = np.unique(
        items["id"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = items["copies"].to_numpy()[first_rows]
    member_rows, probe_rows = np.nonzero(is_linked)
    left = node_indices[member_rows]
    right = node_indices[len(members) + probe_rows]

    n_links = np.bincount(left, copies[right], len(ids))
    n_links += np.bincount(right, copies[left], len(ids))
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    result = pa.table(
        {"id": ids, "root": ids[root], "n_links": n_links.astype(np.int64)}
    )
    return result.filter(pa.array(n_links > 0))
