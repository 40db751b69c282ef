"""Ordered threshold rules, learned by sequential covering with pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISONS = {"<=": operator.le, ">": operator.gt}
_PRUNING_FRACTION = 1 / 3
_MAX_FAILED_RULES = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    comparison: str
    threshold: float

    def holds[T: (np.ndarray, Column)](self, features: Mapping[str, T]) -> T:
        return _COMPARISONS[self.comparison](features[self.feature], self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects rows matching all of its conditions."""

    conditions: tuple[Condition, ...]

    def covers[T: (np.ndarray, Column)](self, features: Mapping[str, T]) -> T:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none match."""
    cases = F.when(F.lit(False), "")
    for rule in rules:
        cases = cases.when(rule.covers(features), str(rule))
    return cases


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    min_precision: float,
    min_support: int,
) -> list[Rule]:
    """Learn rules that cover the bad examples, fitting each on the examples not yet covered.

    Each rule is grown on two thirds of them and pruned on the rest. It is accepted if it covers
    at least ``min_support`` held-out bad examples with a precision of at least ``min_precision``.
    """
    rng = np.random.default_rng(0)
    uncovered = np.ones(len(is_bad), dtype=bool)
    rules, failures = [], 0
    while failures < _MAX_FAILED_RULES and (uncovered & is_bad).any():
        held_out = uncovered & (rng.random(len(uncovered)) < _PRUNING_FRACTION)
        conditions = _grow_rule(features, is_bad, uncovered & ~held_out)
        rule = _prune_rule(
            conditions, features, is_bad, held_out, min_precision, min_support
        )
        if rule is None:
            failures += 1
        else:
            rules.append(rule)
            uncovered &= ~rule.covers(features)
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest information gain while the gain is positive."""
    conditions = []
    while 0 < is_bad[covered].sum() < covered.sum():
        splits = (
            _find_best_split(name, comparison, values[covered], is_bad[covered])
            for name, values in features.items()
            for comparison in _COMPARISONS
        )
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_split(
    feature: str, comparison: str, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition | None]:
    levels, codes = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return 0.0, None
    n_bad, n_covered = (
        np.bincount(codes, weights).cumsum()[:-1] for weights in (is_bad, None)
    )
    if comparison == ">":
        n_bad = is_bad.sum() - n_bad
        n_covered = len(values) - n_covered
    gain = n_bad * np.log(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
    best = gain.argmax()
    threshold = min(
        (levels[best] + levels[best + 1]) / 2, np.nextafter(levels[best + 1], -np.inf)
    )
    return gain[best], Condition(feature, comparison, float(threshold))


def _prune_rule(
    conditions: Sequence[Condition],
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    held_out: np.ndarray,
    min_precision: float,
    min_support: int,
) -> Rule | None:
    """Return the rule prefix that most reduces held-out errors, or None if none qualifies."""
    best_rule, best_reduction = None, 0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        hits = is_bad[held_out & rule.covers(features)]
        reduction = hits.sum() - (~hits).sum()
        if reduction > best_reduction and hits.sum() >= max(
            min_support, min_precision * len(hits)
        ):
            best_rule, best_reduction = rule, reduction
    return best_rule
