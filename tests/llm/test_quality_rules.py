import random
from collections import Counter
from statistics import fmean

import numpy as np

from tests.brute_force import read_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_query_plan,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from wagecurve.llm import queries
from wagecurve.llm.decision_list import Condition, Rule, learn_rules
from wagecurve.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    learn_quality_rules,
)


def compute_reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(2)
    tokens = ["a", "A", "b", "#<", " ", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=length)) for length in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_random_text(rng, 150_000),
        generate_random_text(rng, 50),
        generate_random_text(rng, 49),
    ]
    rows = [(None, texts[30]), (0, texts[0]), *enumerate(texts)]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "n_words", "kept", "_counts"
    )
    result_df = apply_quality_rules(documents, [])
    actual_df = result_df.select("doc_id", *REPORTED_COUNTS, "base_failed", "_counts")
    assert_same_rows(
        actual_df,
        [(doc_id, *compute_reference_counts(text), "mine") for doc_id, text in rows],
    )


def test_reports_first_matching_rule_and_computes_counts_once(spark, capsys):
    rng = random.Random(3)
    texts = [
        generate_random_text(rng, 60),
        generate_random_text(rng, 60).upper(),
        generate_random_text(rng, 60).upper() + " #" * 20,
    ]
    rules = [
        Rule((Condition("symbol_share", ">", 0.01), Condition("word_length", "<=", 9))),
        Rule((Condition("capital_share", ">", 0.5),)),
    ]
    result_df = apply_quality_rules(create_documents_df(spark, enumerate(texts)), rules)
    assert_same_rows(
        result_df.select("doc_id", "kept", "rejected_by"),
        [
            (0, True, None),
            (1, False, "capital_share > 0.5"),
            (2, False, "symbol_share > 0.01 and word_length <= 9"),
        ],
    )
    plan = get_query_plan(result_df.filter("kept"), capsys)
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("array_distinct(flatten") == 1


def test_learn_rules_finds_conjunctions_despite_label_noise():
    rng = np.random.default_rng(4)

    def generate_examples():
        features = {name: rng.random(6000) for name in "xyzw"}
        return features, (features["x"] > 0.6) & (features["y"] <= 0.4) | (
            features["z"] > 0.9
        )

    features, is_bad = generate_examples()
    rules = learn_rules(features, is_bad ^ (rng.random(6000) < 0.05), 0.8, 5)
    features, is_bad = generate_examples()
    assert (
        np.mean(np.any([rule.covers(features) for rule in rules], axis=0) == is_bad)
        > 0.99
    )
    assert len(rules) <= 3 and max(len(rule.conditions) for rule in rules) <= 4


def test_learned_rules_generalize_to_holdout_documents(spark, data_root):
    documents, labels = (
        queries.read_table(spark, f"{data_root}/sf0.1", name).filter("doc_id < 4000")
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(documents, labels.filter("doc_id % 2 = 0"))
    holdout_df = documents.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    rows = (
        apply_quality_rules(holdout_df, rules)
        .filter("NOT base_failed")
        .drop("text")
        .collect()
    )
    assert fmean(row.kept for row in rows if row.quality) > 0.99
    assert fmean(row.kept for row in rows if not row.quality) < 0.1


def test_learns_no_rules_without_usable_labels(spark):
    labels = spark.createDataFrame(
        [(None, 0), (0, None), (1, 1), (1, 1)], ["doc_id", "quality"]
    )
    for texts in ([], [generate_random_text(random.Random(5), 60)] * 2):
        documents = create_documents_df(spark, enumerate(texts))
        assert learn_quality_rules(documents, labels) == []
        assert apply_quality_rules(documents, []).filter("kept").count() == len(texts)


def test_quality_verdicts_match_reference_counts_on_sample(spark, sample):
    actual = queries.quality_verdicts(spark, sample).collect()
    documents = read_rows(sample, "documents")
    expected = [
        (row["doc_id"], *compute_reference_counts(row["text"])) for row in documents
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    outcomes = {(row.base_failed, row.kept) for row in actual}
    assert outcomes == {(True, False), (False, False), (False, True)}
