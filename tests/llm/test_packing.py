import random
import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_rows, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from wagecurve.llm import cutting_stock, queries
from wagecurve.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)


def validate_and_group_sequences(pieces, capacity: int) -> list[list]:
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    by_id = group_rows(sorted(pieces, key=lambda piece: piece.offset), ["sequence_id"])
    sequences = [by_id[(sequence_id,)] for sequence_id in range(len(by_id))]
    for sequence in sequences:
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
    return sequences


def test_solver_finds_optimal_packing_that_greedy_misses():
    lengths = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6000, 6000, 6000])
    plan = cutting_stock.plan_patterns(lengths, demand, 100, 1e-6)
    assert sum(count for _, count in plan) == 9000


@pytest.mark.parametrize(
    ("pieces", "capacity"), [(1, 1), (40, 17), (900, 512), (10**12, 2048)]
)
def test_plans_meet_demand_exactly_with_little_waste(pieces, capacity):
    weights = np.exp(-3 * np.arange(capacity) / capacity)
    counts = np.random.default_rng(8).multinomial(pieces, weights / weights.sum())
    all_lengths = np.flatnonzero(counts) + 1
    lengths, demand = cutting_stock.bucket_lengths(all_lengths, counts[counts > 0], 200)
    assert (
        len(lengths) <= 200
        and lengths[-1] == all_lengths[-1]
        and demand.sum() == pieces
    )

    plan = cutting_stock.plan_patterns(lengths, demand, capacity, 1e-3)
    assert (
        all(0 < pattern @ lengths <= capacity for pattern, _ in plan)
        and len(plan) <= 500
    )
    assert sum(count * pattern for pattern, count in plan).tolist() == demand.tolist()
    assert (
        sum(count for _, count in plan)
        <= 1.02 * (all_lengths @ counts[counts > 0]) / capacity + 2
    )


def test_pricing_finds_best_pattern_containing_each_length():
    lengths = np.array([3, 4, 7, 11])
    feasible = np.array(
        [pattern for pattern in product(range(8), repeat=4) if pattern @ lengths <= 23]
    )
    for prices in np.random.default_rng(9).normal(0.3, 0.3, (30, 4)):
        for i, candidate in enumerate(
            cutting_stock._generate_knapsack_patterns(lengths, prices, 23)
        ):
            assert candidate @ lengths <= 23
            assert candidate @ prices == pytest.approx(
                (feasible[feasible[:, i] > 0] @ prices).max()
            )


@pytest.mark.parametrize("corpus", ["odd", "empty"])
def test_sequences_contain_every_token_once(spark, tokenizer, plain_tokenizer, corpus):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 4000),
        *(" the" * count for count in (30, 31, 32, 63)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(99, "a hot length")] * 200]
    rows = rows if corpus == "odd" else []
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "ids", "start"),
        tokenizer,
        32,
        1,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "rank", "class", "_piece"), 32, 8
    )
    actual = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = np.array([*plain_tokenizer.encode(text or "").ids, 1], ID_TYPE)
        starts = range(0, len(ids), 32)
        expected += [
            (doc_id, start, len(ids), ids[start : start + 32].tobytes())
            for start in starts
        ]
    actual_tuples = [
        (row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in actual
    ]
    assert sorted(actual_tuples, key=repr) == sorted(expected, key=repr)
    assert all(row.rank == "mine" and len(row.ids) == 4 * row.length for row in actual)

    padding = np.full(32, 7, ID_TYPE).tobytes()
    assembled = sorted(assemble_sequences(packed_df, 32, padding_id=7).collect())
    assert [bytes(row.ids) for row in assembled] == [
        b"".join([*(piece.ids for piece in sequence), padding])[:128]
        for sequence in validate_and_group_sequences(actual, 32)
    ]


def test_splits_pieces_over_half_capacity_to_limit_padding(
    spark, tokenizer, plain_tokenizer
):
    # Including its end token, the repeated text fills just over half of a sequence.
    repeated_text = " a b c d e f g h i j k l m n o p q"
    texts = dict(
        enumerate([repeated_text] * 1500 + [" the" * 15] * 40 + [None, "", " the" * 70])
    )
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, list(texts.items())), tokenizer, 32, 1
    )
    pieces_df = with_conflicting_columns(pieces_df, "_crosses", "_is_rest", "run")
    actual = pack_pieces(pieces_df, 32, max_padding=0.01, encode=F.crc32).collect()

    sequences = group_rows(
        sorted(actual, key=lambda piece: piece.offset), ["sequence_id"]
    )
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= 32
    assert sum(piece.length for piece in actual) > 0.99 * 32 * len(sequences)

    pieces_by_doc = group_rows(
        sorted(actual, key=lambda piece: piece.start), ["doc_id"]
    )
    for doc_id, text in texts.items():
        ids = np.array([*plain_tokenizer.encode(text or "").ids, 1], ID_TYPE)
        sequence = pieces_by_doc[(doc_id,)]
        bounds = list(accumulate((piece.length for piece in sequence), initial=0))
        assert [piece.start for piece in sequence] + [len(ids)] == bounds
        assert [piece.ids for piece in sequence] == [
            *map(zlib.crc32, np.split(ids, bounds[1:-1]))
        ]
        assert len(sequence) == 1 or len(ids) != 16
    assert {piece.run for piece in actual} == {"mine"}


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 33 AS length"), 32)


def test_query_packs_sample_with_little_padding(spark, sample, plain_tokenizer):
    actual = queries.packed_pieces(spark, sample).collect()
    ids_by_doc = {
        row["doc_id"]: np.array([*plain_tokenizer.encode(row["text"]).ids, 1], ID_TYPE)
        for row in read_rows(sample, "documents")
    }
    for piece in actual:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids)
    n_tokens = sum(piece.length for piece in actual)
    assert n_tokens == sum(map(len, ids_by_doc.values()))
    assert n_tokens > 0.99 * 2048 * len(validate_and_group_sequences(actual, 2048))
