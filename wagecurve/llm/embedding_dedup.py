"""Near-duplicate embedding detection by comparing vectors within spherical k-means cells."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagecurve.functions.numbers import uniform_hash
from wagecurve.functions.text import named_column
from wagecurve.llm.arrays import lengths_to_bounds, to_lists
from wagecurve.llm.linking import (
    assign_components,
    compare_in_tiles,
    deduplicate_by_fingerprint,
)
from wagecurve.llm.staging import materialize_steps, ship_package
from wagecurve.sources.scratch import materialize

_CELL_KEY = ["dimension", "cell"]
_MAX_PRODUCT_ELEMENTS = 2**21
# The square root in the probe margin amplifies rounding error for cosines near 1.
_ROUNDING_TOLERANCE = 1e-6


def cluster_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_size: int = 500,
    n_probes: int = 6,
    iterations: int = 4,
    max_centroid_values: int = 2**22,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each integer ``vec_id``.

    Spherical k-means partitions the distinct vectors into cells of about ``cell_size``, or larger
    if the broadcast centroids would otherwise exceed ``max_centroid_values`` elements. Each vector
    is assigned to its nearest cell. It probes its ``n_probes`` nearest cells, plus any whose
    boundary is within half the maximum link distance, and is compared with all of their members in
    ``tile_size`` by ``tile_size`` matrix products. Two vectors are linked if their double-precision
    cosine similarity is at least ``threshold``, and no link is missed. The smallest id in each
    connected component is its ``component_id`` and is kept.

    Vectors that are null, empty, zero or contain a null or non-finite value are never linked, and
    others link only to vectors of the same dimension. Identical valid vectors always link. Rows are
    deduplicated by id, keeping the maximum vector, and rows with a null id are dropped. Other
    columns are ignored, and empty input produces empty output.
    """
    ship_package(embeddings.sparkSession)
    # Shuffle float32 vectors as they are and upcast them only for multiplication.
    is_float32 = dict(embeddings.dtypes)[vector_column] == "array<float>"
    vector = named_column(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    by_id = embeddings.groupBy(named_column(id_column).cast("long").alias("id"))
    vectors = by_id.agg(F.max(vector).alias("vector")).filter(F.col("id").isNotNull())

    def compare_tile(members: pa.Table, queries: pa.Table) -> np.ndarray:
        return _find_cosine_links(members, queries, threshold)

    def build_components() -> DataFrame:
        items = materialize(
            vectors.withColumn("fingerprint", _fingerprint(F.col("vector")))
        )
        distinct = materialize(
            deduplicate_by_fingerprint(items).withColumn("dimension", F.size("vector"))
        )
        centroids = fit_centroids(distinct, cell_size, iterations, max_centroid_values)
        assigned = _with_probe_cells(
            distinct.drop("fingerprint"), centroids, n_probes, threshold
        )
        assigned = materialize(assigned).withColumn("load", F.lit(1 / tile_size))
        members = assigned.withColumn("cell", F.col("cells")[0])
        queries = members.withColumnRenamed("cell", "home")
        queries = queries.withColumn("cell", F.explode("cells")).drop("cells")
        links = materialize(compare_in_tiles(members, queries, _CELL_KEY, compare_tile))
        return assign_components(items.drop("vector"), distinct, links)

    return materialize_steps(embeddings.sparkSession, build_components).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def fit_centroids(
    vectors: DataFrame, cell_size: int, iterations: int, max_centroid_values: int
) -> np.ndarray:
    """Fit unit centroids for the most common ``dimension`` using distributed Lloyd iterations."""
    most_common = (
        vectors.groupBy("dimension")
        .count()
        .orderBy(F.desc("count"), "dimension")
        .first()
    )
    if most_common is None:
        return np.empty((0, 0))
    dimension, count = most_common
    train_df = vectors.filter(F.col("dimension") == dimension)
    k = max(1, min(math.ceil(count / cell_size), max_centroid_values // dimension))
    sample_df = train_df.filter(uniform_hash("id") < (2 * k + 50) / count).orderBy(
        uniform_hash("id")
    )
    centroids = _normalize_vectors(
        sample_df.limit(k).select("vector").toArrow()["vector"]
    )
    for _ in range(iterations):
        sums = _sum_vectors_by_cell(train_df, centroids)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _sum_vectors_by_cell(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids_bc.value)
        for batch in batches:
            for unit_vectors, cosines in _iter_centroid_cosines(
                batch["vector"], centroids_bc.value
            ):
                np.add.at(sums, cosines.argmax(axis=1), unit_vectors)
        idx = np.flatnonzero(sums)
        yield pa.record_batch({"at": idx, "amount": sums.flat[idx]})

    partials = vectors.select("vector").mapInArrow(
        compute_partial_sums, "at long, amount double"
    )
    idx, totals = partials.groupBy("at").sum("amount").toArrow().columns
    centroids_bc.destroy()
    return np.bincount(idx.to_numpy(), totals.to_numpy(), centroids.size).reshape(
        centroids.shape
    )


def _with_probe_cells(
    vectors: DataFrame, centroids: np.ndarray, n_probes: int, threshold: float
) -> DataFrame:
    """Add the ``cells`` to probe, nearest first. Any other dimension gets a single cell."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def find_probe_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, cosines in _iter_centroid_cosines(batch, centroids_bc.value):
                yield _select_probe_cells(
                    cosines, centroids_bc.value, n_probes, threshold
                )

    matches_dimension = F.col("dimension") == centroids.shape[1]
    matched_df = vectors.filter(matches_dimension).withColumn(
        "cells", find_probe_cells("vector")
    )
    return matched_df.union(
        vectors.filter(~matches_dimension).withColumn("cells", F.lit([0]))
    )


def _select_probe_cells(
    cosines: np.ndarray, centroids: np.ndarray, n_probes: int, threshold: float
) -> pa.Array:
    """Select enough cells that at least one vector of every linked pair probes the other's cell.

    For unit x nearest to centroid a and y nearest to b, the gaps x.(a - b) and y.(b - a) sum to
    at most |x - y| |a - b|. The smaller gap is thus at most half that: sqrt((1 - x.y) (1 - a.b)).
    """
    nearest = cosines.argmax(axis=1)
    margins = np.sqrt(
        np.maximum((1 - threshold) * (1 - centroids[nearest] @ centroids.T), 0)
    )
    probed = (
        cosines.max(axis=1, keepdims=True) - cosines <= margins + _ROUNDING_TOLERANCE
    )
    count = min(n_probes, len(centroids))
    np.put_along_axis(
        probed, np.argpartition(-cosines, count - 1)[:, :count], True, axis=1
    )
    row, cell = np.nonzero(probed)
    nearest_first = np.lexsort((cell != nearest[row], row))
    return to_lists(
        cell[nearest_first].astype(np.int32), lengths_to_bounds(probed.sum(axis=1))
    )


def _iter_centroid_cosines(
    vectors: pa.Array, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    batch_size = max(1, _MAX_PRODUCT_ELEMENTS // max(centroids.shape))
    for start in range(0, len(vectors), batch_size):
        unit_vectors = _normalize_vectors(vectors[start : start + batch_size])
        yield unit_vectors, unit_vectors @ centroids.T


def _find_cosine_links(
    members: pa.Table, queries: pa.Table, threshold: float
) -> np.ndarray:
    """Return a (member, query) link mask. Mutual probes count only if the query id is larger."""
    is_similar = (
        _normalize_vectors(members["vector"]) @ _normalize_vectors(queries["vector"]).T
        >= threshold
    )
    is_mutual = _build_probe_mask(
        members["cells"].combine_chunks(), queries["home"].to_numpy()
    )
    return is_similar & (
        ~is_mutual | (members["id"].to_numpy()[:, None] < queries["id"].to_numpy())
    )


def _build_probe_mask(cells: pa.Array, home_cells: np.ndarray) -> np.ndarray:
    """Return a mask whose entry (i, j) is true if ``cells[i]`` contains ``home_cells[j]``."""
    distinct, column = np.unique(home_cells, return_inverse=True)
    row = pc.list_parent_indices(cells).to_numpy()
    cell = cells.flatten().to_numpy()
    is_home_cell = np.isin(cell, distinct)
    mask = np.zeros((len(cells), len(distinct)), dtype=bool)
    mask[row[is_home_cell], np.searchsorted(distinct, cell[is_home_cell])] = True
    return mask.take(column, axis=1)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = _to_matrix(vectors).astype(np.float64)
    scaled = values / np.abs(values).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, nonzero vector, or null for any other vector."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    return F.when(is_valid, F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)))
