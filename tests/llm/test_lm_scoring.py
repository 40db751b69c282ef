import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import read_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from wagecurve.llm import queries
from wagecurve.llm.arrays import lengths_to_bounds
from wagecurve.llm.hidden_markov import HiddenMarkov
from wagecurve.llm.lm_scoring import score_documents


def compute_unigram_scores(rows: list[tuple]) -> list[tuple]:
    """Compute the expected columns through ``base_score`` for each (ID, text, held-out) row."""
    tokenized_docs = [[*split_words(ascii_lower(text)), None] for _, text, _ in rows]
    counts = Counter(
        token
        for tokens, row in zip(tokenized_docs, rows)
        if not row[2]
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for tokens, (doc_id, _, held_out) in zip(tokenized_docs, rows)
    ]


def test_forward_backward_matches_sum_over_all_state_paths():
    rng = np.random.default_rng(15)
    shapes = [(3, None), (3, 3), (4, 3)]
    model = HiddenMarkov(
        *(rng.dirichlet([1] * n_cols, n_rows) for n_cols, n_rows in shapes)
    )
    sequences = [rng.integers(0, 4, length) for length in (3, 1, 6, 3, 2)]
    log_likelihoods, counts = [], model.no_counts()
    for symbols in sequences:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        transition_probs = model.transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        path_probs = (
            model.start[paths[:, 0]]
            * transition_probs
            * model.emission[paths, symbols].prod(axis=1)
        )
        log_likelihoods.append(np.log(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            counts[path[0], 0] += posterior
            np.add.at(counts, (path[:-1], 1 + path[1:]), posterior)
            np.add.at(counts, (path, 4 + symbols), posterior)

    batch = np.concatenate(sequences), lengths_to_bounds(list(map(len, sequences)))
    assert model.log_likelihoods(*batch) == pytest.approx(log_likelihoods)
    assert model.expected_counts(*batch) == pytest.approx(counts)
    assert model.refitted(counts, np.zeros(4)).log_likelihoods(*batch).sum() > sum(
        log_likelihoods
    )


@pytest.mark.parametrize("held_out", ["doc_id % 3 = 0", "true"])
def test_single_state_hmm_matches_unigram_model_on_edge_cases(spark, held_out):
    rng = random.Random(16)
    texts = (
        EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS[::-1]
        + [generate_random_text(rng, count, "abC") for count in (9, 300, 40_000)]
    )
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "block", "score", "word", "held_out"
    )
    flagged_df = docs.withColumn("flag", F.expr(held_out))
    sizes = {"frequent_words": 5, "ending_classes": 3, "block_bytes": 20_000}
    actual = score_documents(flagged_df, "flag", states=1, iterations=1, **sizes)

    flags = [
        held_out == "true" or doc_id is None or doc_id % 3 == 0 for doc_id, _ in rows
    ]
    expected = compute_unigram_scores([(*row, flag) for row, flag in zip(rows, flags)])
    assert_same_rows(actual, [(*row, row[-1]) for row in expected])


def test_empty_input_returns_no_scores(spark):
    docs = create_documents_df(spark, []).withColumn("flag", F.lit(False))
    assert score_documents(docs, "flag", iterations=1).isEmpty()


def test_hmm_outperforms_unigram_model_on_held_out_documents(spark, sample):
    actual = queries.language_model_scores(spark, sample).collect()
    rows = [
        (row["doc_id"], row["text"], zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0)
        for row in read_rows(sample, "documents")
    ]
    assert_same_rows([row[:-1] for row in actual], compute_unigram_scores(rows))
    held_out = [row for row in actual if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.1 * sum(row.n_tokens for row in held_out)
