"""Document quality filtering with interpretable rules learned from labelled text statistics."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagecurve.functions.text import named_column
from wagecurve.llm.decision_list import Rule, first_match, learn_rules
from wagecurve.llm.expressions import WORD, let, or_empty, get_unused_column_names

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_WINDOW_SIZE = 3
_POSITION_BITS = 32


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_size: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn a decision list that rejects documents similar to those labelled 0 or false.

    Training uses at most ``sample_size`` labelled documents, sampled by id hash, and excludes
    those that already fail the fixed checks. Null ids and labels are ignored. If an id has
    conflicting labels, the lowest is used. The list is empty if there are no bad examples.
    """
    doc_id = named_column(id_column).alias("id")
    targets = labels.select(
        doc_id, named_column(label_column).cast("double").alias("label")
    ).dropna()
    targets = targets.groupBy("id").agg((F.min("label") == 0).alias("is_bad"))
    matched_targets = targets.join(documents.select(doc_id).distinct(), "id", "semi")
    sampled_targets = matched_targets.orderBy(F.xxhash64("id")).limit(sample_size)

    texts = documents.select(doc_id, named_column(text_column).alias("text"))
    text_stats = _with_counts(
        texts.join(F.broadcast(sampled_targets), "id"), "text", "counts"
    )
    features = _build_features(F.col("counts"))
    examples = text_stats.filter(~_fails_fixed_checks(F.col("counts"))).withColumns(
        features
    )
    examples = examples.select("id", "is_bad", *features).distinct()
    rows = examples.orderBy("id", *features).limit(sample_size).drop("id").collect()
    is_bad, *values = np.array(rows, dtype=float).reshape(-1, len(features) + 1).T
    return learn_rules(
        dict(zip(features, values)), is_bad > 0, min_precision, min_support
    )


def apply_quality_rules(
    documents: DataFrame, rules: Sequence[Rule], text_column: str = "text"
) -> DataFrame:
    """Add the ``REPORTED_COUNTS``, ``base_failed``, ``rejected_by`` and ``kept`` to every row.

    ``base_failed`` flags texts with fewer than 50 words, or with over half of their words in
    repeated trigrams. ``rejected_by`` is the first matching rule. A text with neither is kept.

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows get
    the same verdict. A null text has no words. Existing columns with the same names as the added
    ones are replaced, and empty input produces an empty result.
    """
    (counts_column,) = get_unused_column_names(documents, "counts")
    counts = F.col(counts_column)
    new_columns = {
        **{name: counts[name] for name in REPORTED_COUNTS},
        "base_failed": _fails_fixed_checks(counts),
        "rejected_by": first_match(rules, _build_features(counts)),
    }
    result = (
        _with_counts(documents, text_column, counts_column)
        .withColumns(new_columns)
        .drop(counts_column)
    )
    return result.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def _with_counts(
    documents: DataFrame, text_column: str, output_column: str
) -> DataFrame:
    text = or_empty(named_column(text_column))

    def build_counts(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_punctuation": F.regexp_count(text, F.lit("[.,;:!?]")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )
    # The explode blocks predicate pushdown, which would make later filters recompute the counts.
    return documents.withColumn(output_column, F.explode(F.array(counts)))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting hashes packed with their positions finds the few candidates that need a full comparison.
    """

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_SIZE)]

    def pack_hash(start: Column) -> Column:
        return (
            F.shiftleft(F.hash(*get_window(start)).cast("long"), _POSITION_BITS) + start
        )

    def resolve_window(entry: Column) -> Column:
        start = F.pmod(entry, 2**_POSITION_BITS).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    def get_positions(entry: Column) -> Column:
        return F.array(*(entry["start"] + offset for offset in range(_WINDOW_SIZE)))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW_SIZE), pack_hash)
    candidates = _filter_repeated_entries(
        hashes, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    repeated = _filter_repeated_entries(
        F.transform(candidates, resolve_window), lambda entry: entry["words"]
    )
    covered_positions = F.array_distinct(
        F.flatten(F.transform(repeated, get_positions))
    )
    return F.when(F.size(words) > _WINDOW_SIZE, F.size(covered_positions)).otherwise(0)


def _filter_repeated_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with duplicate keys. Entries must sort by their key first."""

    def filter_sorted(ordered: Column) -> Column:
        def matches_neighbour(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            )

        return F.filter(ordered, matches_neighbour)

    return let(F.sort_array(entries), filter_sorted)


def _fails_fixed_checks(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _build_features(counts: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }
