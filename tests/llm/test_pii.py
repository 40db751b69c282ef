"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import read_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)
from wagecurve.llm import pii, queries
from wagecurve.llm.arrays import lengths_to_bounds
from wagecurve.llm.char_tagger import CharTagger
from wagecurve.llm.pii_decoding import CORE, find_all_spans, predict_spans
from wagecurve.llm.pii_patterns import Span, find_pattern_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@..+ -(_é😀٣",
    "a",
    "b.c",
    "1.",
    "0",
    "256",
    "0255.",
    "4242",
    "42424242",
    "+1",
]


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, matched_text: str) -> bool:
        digits = [int(char) for char in reversed(matched_text) if char.isdigit()]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, sample) -> CharTagger:
    return pii.train_tagger(
        pii.label_by_patterns(queries.read_table(spark, sample, "documents"))
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_patterns_take_linear_time_on_long_character_runs():
    assert find_pattern_spans("a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(17)
    model = CharTagger(
        *(weights.astype(float) for weights in CharTagger.initial(3, 4, 2))
    )
    model = model._replace(gates=2 * model.gates)
    batch = rng.integers(0, 5, (9, 4)), rng.integers(0, 3, (9, 4))
    loss, gradients = model.loss_and_gradients(*batch)
    for name, weights in model._asdict().items():
        step = 1e-7 * rng.normal(size=weights.shape)
        perturbed_loss, _ = model._replace(**{name: weights + step}).loss_and_gradients(
            *batch
        )
        assert perturbed_loss - loss == pytest.approx(
            np.sum(getattr(gradients, name) * step), rel=1e-3
        )


def test_viterbi_decoding_matches_brute_force():
    rng = np.random.default_rng(18)
    model = CharTagger.initial(3)._replace(transition=rng.normal(size=(3, 3)))
    sequences = [
        rng.normal([1, 0, 0], size=(length, 3)) for length in rng.integers(1, 6, 40)
    ]
    best_paths = []
    for scores in sequences:
        paths = np.array(list(np.ndindex(*[3] * len(scores))))
        transition_scores = model.transition[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        best_paths.append(
            paths[
                np.argmax(
                    transition_scores + scores[range(len(scores)), paths].sum(axis=1)
                )
            ]
        )
        assert model.tags_anything(scores[:, :, None]) == best_paths[-1].any()
    actual = model.best_tags(
        np.vstack(sequences), lengths_to_bounds(list(map(len, sequences)))
    )
    assert actual.tolist() == np.concatenate(best_paths).tolist()


def test_tagger_recalls_unseen_matches_and_ignores_plain_text(tagger, data_root):
    texts = [
        row["text"] for row in read_rows(f"{data_root}/sf0.1", "documents")[-2000:]
    ]
    predictions = predict_spans(tagger, texts)
    recalled = [
        span in predicted
        for text, predicted in zip(texts, predictions)
        for span in find_pattern_spans(text)
    ]
    assert len(recalled) > 100 and fmean(recalled) > 0.95
    assert not any(
        find_all_spans(
            tagger, [text for text in texts if not re.search("[0-9@]", text)]
        )
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    secret = "9f84c612aa5cba46ca" * 2
    filler = generate_random_text(random.Random(19), 400)
    starts = range(CORE - 45, CORE + 5)
    actual = predict_spans(
        tagger, [f"{filler[: start - 1]} {secret} {filler}" for start in starts]
    )
    assert actual == [[Span("secret", start, start + len(secret))] for start in starts]


def test_redacts_irregular_formats_and_preserves_non_pii_numbers(spark, tagger):
    cases = {
        "write to jo.doe@mail.example.com today": "write to [EMAIL] today",
        "write to someone [at] example [dot] org today": "write to [EMAIL] today",
        "😀 call (202) 555-0143 or 10.0.0.1": "😀 call [PHONE] or [IP]",
        "then password=5ebe2294ecd0e0f08eab works": "then password=[SECRET] works",
        "pay +4242 4242 4242 42 now": "pay [PHONE] now",
    }
    non_pii_texts = [
        "in 2024 version 3.1.4 cost $25.99",
        "no card 4242424242424241 or 300.1.2.3 here",
    ]
    cases |= {text: text for text in [*non_pii_texts, *EDGE_CASE_TEXTS]}
    docs = create_documents_df(spark, [(None, text) for text in cases] * 2)
    actual = pii.redact_personal_data(with_conflicting_columns(docs, "spans"), tagger)
    expected = [(text, "mine") for text in cases.values()]
    assert_same_rows(actual.select("text", "spans"), expected * 2)


def test_very_long_text_is_not_truncated(spark, tagger):
    text = generate_random_text(random.Random(20), 1000) * 400 + " call (202) 555-0143"
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, text), (2, None)]), "spans"
    )
    actual = dict(
        pii.find_personal_data(docs, tagger).select("doc_id", "spans").collect()
    )
    assert actual == {1: [("phone", len(text) - 14, len(text), True)], 2: []}
    assert pii.find_personal_data(create_documents_df(spark, []), tagger).isEmpty()


@pytest.mark.parametrize("count", [0, 4])
def test_training_handles_missing_and_invalid_labels(spark, count):
    rows = [
        (None, None),
        ("a", None),
        ("b", [None, ("name", 0, 1)]),
        ("c d", [("ip", 2, 99)]),
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = pii.train_tagger(spark.createDataFrame(rows[:count], schema), steps=3)
    assert all(np.isfinite(weights).all() for weights in model)


def test_query_preserves_pattern_spans_and_adds_tagger_spans(spark, sample):
    actual = {
        row.doc_id: row for row in queries.personal_data_spans(spark, sample).collect()
    }
    n_docs_with_extra_spans = 0
    for document in read_rows(sample, "documents"):
        row, spans = actual.pop(document["doc_id"]), find_reference_spans(
            document["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        n_docs_with_extra_spans += row.spans != ",".join(serialized_spans)
    assert n_docs_with_extra_spans and not actual
