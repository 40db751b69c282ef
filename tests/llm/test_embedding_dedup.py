import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import compute_expected_components, with_conflicting_columns
from wagecurve.llm import queries
from wagecurve.llm.embedding_dedup import cluster_similar_vectors


def create_embeddings_df(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_clusters_spanning_many_tiles_match_brute_force(spark):
    rng = np.random.default_rng(13)
    centroids = normalize_vectors(rng.normal(size=(60, 16)))
    vectors = centroids[np.maximum(rng.integers(-30, 60, 500), 0)] + rng.normal(
        0, 0.05, (500, 16)
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[:40], 3 * vectors[:9]]))
    is_similar = np.triu(
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95, 1
    )
    expected = compute_expected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )

    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    actual = cluster_similar_vectors(embeddings_df, cell_size=70, tile_size=40)
    assert_same_rows(
        actual,
        [(vec_id, *stats, stats[1] == vec_id) for vec_id, stats in expected.items()],
    )


@pytest.mark.parametrize(
    ("angles", "spread", "directions"),
    [([0], 0.0125, 64), ([0, 0.345], 0.0125, 64), ([0], 0.25, 4), ([0], 0.035, 64)],
    ids=["one clump", "two clumps that barely touch", "flat cloud", "loose clump"],
)
def test_clusters_spanning_many_cells_match_brute_force(
    spark, angles, spread, directions
):
    rng = np.random.default_rng(15)
    thetas = np.resize(angles, 800)
    clustered = np.zeros((800, 64))
    clustered[:, 0], clustered[:, 1] = np.cos(thetas), np.sin(thetas)
    clustered[:, -directions:] += rng.normal(0, spread, (800, directions))
    vectors = rng.permutation(
        np.vstack([clustered, clustered[:30], rng.normal(size=(800, 64))])
    )
    is_similar = np.triu(
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95, 1
    )
    expected = compute_expected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )

    actual = cluster_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist())), cell_size=16
    )
    assert_same_rows(
        actual,
        [(vec_id, *stats, stats[1] == vec_id) for vec_id, stats in expected.items()],
    )


def test_near_threshold_pairs_have_high_recall_across_many_cells(spark):
    rng = np.random.default_rng(14)
    base = normalize_vectors(rng.normal(size=(3000, 64)))
    orthogonal = rng.normal(size=(3000, 64))
    orthogonal = normalize_vectors(
        orthogonal - base * np.sum(base * orthogonal, axis=1, keepdims=True)
    )
    cosines = np.repeat([0.950001, 0.949999], [2500, 500])[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    actual = cluster_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist())), cell_size=6
    )
    dropped = actual.filter("NOT kept").collect()
    assert all(row.component_id == row.vec_id - 3000 < 2500 for row in dropped)
    assert len(dropped) >= 0.97 * 2500


def test_zero_and_invalid_vectors_form_singleton_clusters(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        [1.0, 0.0],
        [1e300, -0.0],
        [1e-300, 0.0],
        [-1.0, 0.0],
        [1.0, 0, 0],
        [2.0, 0, 0.1],
    ]
    rows = [*enumerate(valid + invalid), (0, valid[0]), (3, None), (None, valid[0])]
    actual = cluster_similar_vectors(
        with_conflicting_columns(
            create_embeddings_df(spark, rows), "id", "vector", "kept"
        )
    )
    expected = [(2, 0), (2, 0), (2, 0), (0, 3), (1, 4), (1, 4)] + [
        (0, vec_id) for vec_id in range(6, 18)
    ]
    assert_same_rows(
        actual,
        [(vec_id, *stats, stats[1] == vec_id) for vec_id, stats in enumerate(expected)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_vectors(create_embeddings_df(spark, [])).isEmpty()


def test_query_returns_every_vector_once(spark, sample):
    ids = queries.read_table(spark, sample, "embeddings").select("vec_id").collect()
    assert_same_rows(queries.embedding_classes(spark, sample).select("vec_id"), ids)
