"""URL filtering by host and path rules, with a fallback classifier trained on the matched URLs.

Two character-level Markov models with Witten-Bell smoothing are trained, one on allowed URLs and
one on blocked URLs. A URL's score is the difference between their per-character log-likelihoods.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagecurve.functions.numbers import uniform_hash
from wagecurve.functions.text import named_column
from wagecurve.llm.expressions import ascii_lower, or_empty, get_unused_column_names
from wagecurve.llm.staging import materialize_steps
from wagecurve.operators.joins import spread_join
from wagecurve.sources.scratch import materialize

VERDICTS = ALLOW, BLOCK = "allow", "block"
# Start and end markers for each URL, and the base probability of an unseen character.
START, END, UNSEEN = "\x02", "\x03", 1 / 256

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule matching URLs on a lower-case ``host`` or its subdomains, with a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    order: int = 5,
    calibration_share: float = 0.2,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add the ``apply_rules`` columns, ``log_ratio`` and ``block_probability`` to every row.

    Distinct URLs that match a rule serve as labelled examples. A ``calibration_share`` fraction is
    held out to calibrate the ratio into a probability, and the rest train the models on contexts
    of up to ``order - 1`` characters. A URL that matches no rule is blocked if its probability
    exceeds ``block_threshold``.

    Null URLs are treated as empty, long URLs are not truncated, and duplicate URLs count once and
    share a verdict. Unless both verdicts occur in the training data, the probability is null and
    unmatched URLs are allowed. Existing columns with the same names as the added ones are replaced,
    and empty input produces an empty result.
    """
    url = or_empty(named_column(url_column))
    join_key, score = get_unused_column_names(pages, "url_key", "score")

    def compute_scores() -> DataFrame:
        labelled_urls = apply_rules(pages.select(url.alias("url")).distinct(), rules)
        is_calibration = uniform_hash("url") < calibration_share
        urls = materialize(
            labelled_urls.select("url", "verdict", is_calibration.alias("calibrates"))
        )
        training = urls.filter(F.col("verdict").isNotNull() & ~F.col("calibrates"))
        counts = materialize(count_ngrams(training, order))
        ratios = materialize(log_likelihood_ratios(urls, counts, order))

        probability = F.lit(None).cast("double")
        if all(counts.agg(*map(F.max, VERDICTS)).first()):
            held_out = urls.filter("calibrates").select(
                F.xxhash64("url").alias("key"), "verdict"
            )
            slope, intercept = calibrate(
                held_out.dropna().join(ratios.hint("merge"), "key")
            )
            probability = 1 / (1 + F.exp(-slope * F.col("log_ratio") - intercept))
        score_struct = F.struct("log_ratio", probability.alias("probability"))
        return ratios.select(F.col("key").alias(join_key), score_struct.alias(score))

    labelled_pages = apply_rules(
        pages.withColumn(join_key, F.xxhash64(url)), rules, url_column
    )
    scored = spread_join(
        labelled_pages,
        materialize_steps(pages.sparkSession, compute_scores),
        [join_key],
        "left",
    )
    model_verdict = F.when(
        F.col(score)["probability"] > block_threshold, BLOCK
    ).otherwise(ALLOW)
    return scored.withColumns(
        {
            "verdict": F.coalesce("verdict", model_verdict),
            "log_ratio": F.col(score)["log_ratio"],
            "block_probability": F.col(score)["probability"],
        }
    ).drop(join_key, score)


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Ties are broken by rule order. If the URL has no ``://``, host and path are empty.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict is one of {VERDICTS}")
    url = or_empty(named_column(url_column))
    url_parts = {
        "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
    }
    host, path = F.col("host"), F.col("path")

    def matches(rule: UrlRule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    null = F.lit(None).cast("string")
    rule_name = F.coalesce(
        *(F.when(matches(rule), rule.name) for rule in longest_first), null
    )
    verdict = F.coalesce(
        *(F.when(matches(rule), rule.verdict) for rule in longest_first), null
    )
    return pages.withColumns(url_parts).withColumns(
        {"rule": rule_name, "verdict": verdict}
    )


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count the n-grams of 1 to ``order`` characters in ``url``, per ``verdict``."""
    highest_order_counts = (
        examples.select("verdict", F.explode(_extract_ngrams(order)).alias("gram"))
        .groupBy("gram")
        .agg(
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
    )
    suffixes = highest_order_counts.withColumn(
        "gram", F.explode(_ngram_suffixes(order))
    )
    return suffixes.groupBy("gram").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )


def log_likelihood_ratios(urls: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Return the per-character mean of ``ln(P(blocked) / P(allowed))`` for each hashed URL ``key``.

    Smoothing runs once per distinct n-gram, so the occurrences need only one join. All joins are
    sort-merge joins: Spark estimates the n-grams' size from their compressed source files, and
    would otherwise collect hundreds of times its broadcast threshold in one process.
    """
    ngrams = urls.select(
        F.xxhash64("url").alias("key"), F.explode(_extract_ngrams(order)).alias("gram")
    )
    suffixes = (
        ngrams.select("gram")
        .distinct()
        .select("*", F.posexplode(_ngram_suffixes(order)))
    )
    suffixes = suffixes.toDF("gram", "depth", "ending").withColumn(
        "context", _ngram_context("ending")
    )
    contexts = counts.groupBy(_ngram_context("gram").alias("context")).agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
        *(
            F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in VERDICTS
        ),
    )
    suffix_counts = counts.withColumnRenamed("gram", "ending")
    joined = spread_join(suffixes, suffix_counts.hint("merge"), ["ending"], "left")
    joined = spread_join(joined, contexts.hint("merge"), ["context"], "left").fillna(0)
    stats = F.struct("depth", *VERDICTS, *contexts.columns[1:])
    ngram_stats = joined.groupBy("gram").agg(
        F.sort_array(F.collect_list(stats)).alias("evidence")
    )
    log_ratio = F.log(_smoothed_probability(BLOCK)) - F.log(
        _smoothed_probability(ALLOW)
    )
    ratios = ngram_stats.select("gram", log_ratio.alias("log_ratio"))
    scored = spread_join(ngrams, ratios.hint("merge"), ["gram"])
    return scored.groupBy("key").agg(F.avg("log_ratio").alias("log_ratio"))


def calibrate(examples: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that map ``log_ratio`` to log-odds of blocking (Platt scaling).

    Both classes are weighted equally, since the number of URLs the rules cover says nothing about
    unmatched URLs. The fit uses a histogram of the ratios with a bin width of 0.01. A weak prior
    regularizes it towards the uncalibrated ratio, which keeps the coefficients finite when
    examples are few or perfectly separated.
    """
    bins = examples.groupBy(F.round("log_ratio", 2), F.col("verdict") == BLOCK).count()
    ratio, is_blocked, count = (
        np.array(sorted(bins.collect()), dtype=float).reshape(-1, 3).T
    )
    blocked_share = count @ is_blocked / max(count.sum(), 1)
    weight = count * np.where(is_blocked, 1 - blocked_share, blocked_share)
    design = np.column_stack([ratio, np.ones_like(ratio)])
    prior, l2_penalty = np.array([1.0, 0.0]), 0.1

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        log_loss = weight @ (np.logaddexp(0, logits) - is_blocked * logits)
        return log_loss + l2_penalty * np.sum((coefficients - prior) ** 2) / 2

    coefficients = prior
    while True:
        probs = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (weight * (probs - is_blocked)) + l2_penalty * (
            coefficients - prior
        )
        hessian = (
            design.T * weight * probs * (1 - probs)
        ) @ design + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) >= loss(coefficients):
            step /= 2
            if np.abs(step).max() < 1e-9:
                return float(coefficients[0]), float(coefficients[1])
        coefficients = coefficients - step


def _extract_ngrams(order: int) -> Column:
    padded = F.concat(F.lit(START * (order - 1)), ascii_lower(F.col("url")), F.lit(END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."), 1)


def _ngram_suffixes(order: int) -> Column:
    return F.array(*(F.right("gram", F.lit(length)) for length in range(1, order + 1)))


def _ngram_context(ngram_column: str) -> Column:
    return F.left(ngram_column, F.length(ngram_column) - 1)


def _smoothed_probability(verdict: str) -> Column:
    """Apply Witten-Bell interpolation from the shortest context to the longest.

    The more distinct characters follow a context, the less weight it gets.
    """

    def interpolate(acc: Column, stats: Column) -> Column:
        total = stats[f"{verdict}_total"]
        n_distinct = stats[f"{verdict}_kinds"]
        return F.coalesce(
            F.try_divide(stats[verdict] + n_distinct * acc, total + n_distinct), acc
        )

    return F.aggregate("evidence", F.lit(UNSEEN), interpolate)
