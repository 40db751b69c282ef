import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    compute_expected_components,
    generate_random_text,
    query_documents,
    with_conflicting_columns,
    split_words,
)
from wagecurve.llm import queries, queries_sql
from wagecurve.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from wagecurve.llm.linking import connected_components
from wagecurve.llm.prefix_tree import PrefixTree

SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
)


def generate_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate randomly edited copies, prefixes of increasing length, and texts sharing a passage."""
    texts = []
    for length, n_variants in [(8, 15), (40, 60), (150, 25), (3000, 3)]:
        variants = [generate_random_text(rng, length).split()]
        for _ in range(n_variants):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choice(
                [[], ["THE"], [generate_random_text(rng, 1)]]
            )
            variants.append(words)
        texts += map(" ".join, variants)
    words = generate_random_text(rng, 60).split()
    texts += [" ".join(words[:length]) for length in range(1, 45)]
    texts += [
        " ".join(words) + "\n" + generate_random_text(rng, i % 15) for i in range(40)
    ]
    return rng.sample(texts, len(texts))


@given(stored=SETS_STRATEGY, probes=SETS_STRATEGY, percent=st.integers(1, 100))
def test_prefix_tree_does_not_prune_similar_sets(stored, probes, percent):
    def to_arrays(sets):
        sizes = np.array([len(tokens) + n_unique for tokens, n_unique in sets])
        return [np.array(sorted(tokens)) for tokens, _ in sets], sizes

    actual = PrefixTree(*to_arrays(stored)).similar(
        *to_arrays(probes), Fraction(percent, 100)
    )
    assert actual.tolist() == [
        [
            100 * len(a & b) >= percent * (len(a | b) + n_unique_a + n_unique_b)
            for b, n_unique_b in probes
        ]
        for a, n_unique_a in stored
    ]


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [(4, 85, {}), (5, 80, {"block_bytes": 5000, "tree_sets": 9, "tree_tokens": 900})],
)
def test_links_and_clusters_match_brute_force(spark, width, percent, sizes):
    rows = list(
        enumerate(
            generate_near_duplicate_texts(random.Random(width)) + EDGE_CASE_TEXTS * 2,
            start=-20,
        )
    )
    shingles = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, 1)) if words else []
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    margins = {
        (a, b): 100 * len(shingles[a] & shingles[b])
        - percent * len(shingles[a] | shingles[b])
        for a, b in combinations(filter(shingles.get, shingles), 2)
    }
    assert 0 in margins.values()
    expected = compute_expected_components(
        list(shingles), [pair for pair, margin in margins.items() if margin >= 0]
    )

    ignored_rows = [(None, rows[0][1]), rows[1], (rows[2][0], None)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + ignored_rows),
        "id",
        "block",
        "size",
        "n_links",
    )
    actual = cluster_similar_documents(docs, width, percent / 100, **sizes)
    assert_same_rows(
        actual.select("doc_id", "n_shingles", "n_links", "component_id"),
        [(doc_id, len(shingles[doc_id]), *expected[doc_id]) for doc_id in shingles],
    )


def test_long_shuffled_chain_forms_one_component(spark):
    ids = random.Random(11).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(ids, ids[1:])] + [
        (301, 300),
        (302, 302),
    ]
    actual = connected_components(spark.createDataFrame(edges, "id long, root long"))
    assert_same_rows(actual, [(node, 0) for node in range(1, 200)] + [(301, 300)])


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_random_text(random.Random(12), 80)
    expected = [(1, text), (4, None), (5, ""), (6, "other"), (None, text)]
    rows = [*expected, (1, text), (2, text.upper()), (3, text + " more")]
    actual = drop_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, rows), "_key", "component_id"
        )
    )
    assert_same_rows(actual, [(*row, "mine", "mine", "mine") for row in expected])


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_documents(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = query_documents(data_dir, queries_sql.NEAR_DUPLICATE_CLASSES)
    assert_same_table(
        queries.near_duplicate_classes(spark, data_dir).toArrow(), expected
    )
