"""Tests for the URL filter. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.brute_force import read_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    get_query_plan,
    generate_random_text,
    with_conflicting_columns,
)
from wagecurve.llm import queries, url_filter
from wagecurve.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_rules, filter_urls

RULE_MATCH_CASES = [
    (
        "https://M.Example.ORG/en/12?x=/es/",
        "m.example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://example.org/en/2#top", "example.org", "/en/2", "org/", ALLOW),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("a://com/de/b://org/", "com", "/de/b://org/", "com/de/", BLOCK),
    ("x://É.com/FR/\n1", "É.com", "/FR/\n1", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def create_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)


def log_likelihood(url: str, examples: list[str], order: int) -> float:
    def iter_ngrams(text: str):
        padded = url_filter.START * (order - 1) + ascii_lower(text) + url_filter.END
        for i in range(order - 1, len(padded)):
            yield [padded[i - length : i] for length in range(order)], padded[i]

    counts_by_context = defaultdict(Counter)
    for example in examples:
        for contexts, character in iter_ngrams(example):
            for context in contexts:
                counts_by_context[context][character] += 1
    log_probs = []
    for contexts, character in iter_ngrams(url):
        prob = url_filter.UNSEEN
        for counts in filter(None, map(counts_by_context.get, contexts)):
            prob = (counts[character] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(prob))
    return fmean(log_probs)


def test_longest_matching_rule_takes_precedence(spark):
    pages = create_pages_df(spark, [row[0] for row in RULE_MATCH_CASES])
    assert_same_rows(apply_rules(pages, queries.URL_RULES), RULE_MATCH_CASES)


def test_log_ratios_match_reference_model_on_edge_cases_and_duplicates(spark, capsys):
    urls = [row[0] for row in RULE_MATCH_CASES] * 2 + [
        "http://long.net/" + "ab😀" * 5000
    ]
    pages = with_conflicting_columns(
        create_pages_df(spark, urls), "host", "verdict", "_url_key", "_score", "key"
    )
    result_df = filter_urls(pages, queries.URL_RULES, order=3, calibration_share=0)
    assert "Python" not in get_query_plan(result_df, capsys)

    allowed, blocked = (
        [row[0] for row in RULE_MATCH_CASES if row[4] == verdict]
        for verdict in (ALLOW, BLOCK)
    )
    rule_verdicts = {row[0]: row[4] for row in RULE_MATCH_CASES}
    expected = []
    for url in urls:
        ratio = log_likelihood(url, blocked, 3) - log_likelihood(url, allowed, 3)
        expected.append(
            (
                url,
                ratio,
                rule_verdicts.get(url) or (BLOCK if ratio > 0 else ALLOW),
                "mine",
            )
        )
    assert_same_rows(
        result_df.select("url", "log_ratio", "verdict", "_url_key"), expected
    )


def test_ngrams_are_not_broadcast_even_for_small_input_files(spark, tmp_path, capsys):
    labeled_df = apply_rules(
        create_pages_df(spark, [row[0] for row in RULE_MATCH_CASES]), queries.URL_RULES
    )
    labeled_df.write.parquet(str(tmp_path / "urls"))
    urls = spark.read.parquet(str(tmp_path / "urls"))
    ratios = url_filter.log_likelihood_ratios(urls, url_filter.count_ngrams(urls, 3), 3)
    assert "Broadcast" not in get_query_plan(ratios, capsys)


def test_ngram_model_classifies_urls_without_a_matching_rule(spark):
    rng = random.Random(1)
    alphabets = {ALLOW: "etaoinsh", BLOCK: "xqz-7ao"}
    expected = {
        f"http://{generate_random_text(rng, 1, alphabet)}.{tld}/{generate_random_text(rng, 3, alphabet)}": verdict
        for verdict, alphabet in alphabets.items()
        for tld in [{ALLOW: "org", BLOCK: "biz"}[verdict], "net"] * 150
    }
    result_df = filter_urls(
        create_pages_df(spark, expected), [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "biz")]
    )
    unmatched_rows = result_df.filter("rule IS NULL").collect()
    assert len(unmatched_rows) == 300
    assert fmean(row.verdict == expected[row.url] for row in unmatched_rows) > 0.95


def test_calibration_recovers_true_ratio_despite_class_imbalance(spark):
    examples = spark.range(100_000).selectExpr(
        "if(id % 10 = 0, 2, 0) + randn(1) AS log_ratio",
        "if(id % 10 = 0, 'block', 'allow') verdict",
    )
    assert url_filter.calibrate(examples) == pytest.approx((2, -2), abs=0.1)


@pytest.mark.parametrize("urls", [[], ["http://a.org/", "http://b.net/"]])
def test_allows_all_urls_without_blocked_examples(spark, urls):
    result_df = filter_urls(create_pages_df(spark, urls), queries.URL_RULES)
    assert_same_rows(
        result_df.select("verdict", "block_probability"), [(ALLOW, None)] * len(urls)
    )


def test_every_sample_page_gets_one_verdict(spark, sample):
    actual = queries.url_verdicts(spark, sample).collect()
    pages = read_rows(sample, "pages")
    assert sorted(row.page_id for row in actual) == [row["page_id"] for row in pages]
    assert {row.verdict for row in actual if row.rule is None} == {ALLOW, BLOCK}
