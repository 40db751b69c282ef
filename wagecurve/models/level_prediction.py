"""Level prediction for salary records that are excluded from the means because they lack one.

Bayes' rule combines a prior (the frequency of each assessed level given the self-reported one) with
the likelihood of the salary at that level in the same job.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagecurve.models.effects import fit_effects
from wagecurve.models.prediction import (
    JOB_FACTORS,
    LAST_TRAINING_YEAR,
    PAY_TOLERANCE,
    with_expected_log_pay,
)
from wagecurve.operators.joins import spread_join
from wagecurve.schema import SALARY, STANDARD_LEVELS
from wagecurve.sources.scratch import materialize

_MISSING_CATEGORY = ""
_PAY_FACTORS = (*JOB_FACTORS, "known_level")

# Log pay residuals follow a Student's t distribution, whose heavy tails tolerate mistyped salaries.
_DEGREES_OF_FREEDOM = 8
_MEDIAN_DEVIATION_TO_SCALE = 1.42
_MIN_SCALE = 0.01


@dataclass(frozen=True)
class _Classifier:
    """Fitted Bayes classifier for the four levels; its size is independent of the data volume."""

    counts: dict[tuple[str, str], int]
    premiums: dict[str, float]
    scale: float

    def likeliest(self) -> Column:
        scores = (
            F.struct(
                self._log_prior(level) - self._misfit(level),
                F.lit(level).alias("level"),
            )
            for level in STANDARD_LEVELS
        )
        return F.greatest(*scores)["level"]

    def _log_prior(self, level: str) -> Column:
        """Return the unnormalised log prior, smoothed to default to the self-reported level."""
        prior = F.lit(None)
        for reported in (_MISSING_CATEGORY, *STANDARD_LEVELS):
            count = self.counts.get((reported, level), 0) + (
                2 if reported == level else 1
            )
            prior = F.when(F.col("reported") == reported, math.log(count)).otherwise(
                prior
            )
        return prior

    def _misfit(self, level: str) -> Column:
        z = (
            F.log(SALARY) - F.col("expected") - self.premiums.get(level, 0.0)
        ) / self.scale
        return F.zeroifnull(
            (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z * z / _DEGREES_OF_FREEDOM)
        )


def predict_levels(
    salaries: DataFrame, levels: DataFrame, last_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return non-training salary rows with their ``known_level``, if any, and ``predicted_level``.

    The training set is the rows up to ``last_year`` whose id has exactly one standard level.
    """
    reported = F.upper(F.trim("experience_level"))
    records = materialize(_with_known_level(salaries, levels)).withColumns(
        {
            "reported": F.when(reported.isin(*STANDARD_LEVELS), reported).otherwise(
                _MISSING_CATEGORY
            ),
            "trains": F.expr(
                f"known_level IS NOT NULL AND (work_year <= {last_year:d}) IS TRUE"
            ),
        }
    )
    training = records.filter("trains")
    positive_salaries = training.filter(F.col(SALARY) > 0)
    factors = [*_PAY_FACTORS, "work_year"]
    pay_model = fit_effects(
        positive_salaries, factors, F.log(SALARY), F.lit(1), PAY_TOLERANCE
    )
    predicted = (
        _train_classifier(training, pay_model).likeliest().alias("predicted_level")
    )
    scored = with_expected_log_pay(records.filter("NOT trains"), pay_model, JOB_FACTORS)
    return scored.select(*salaries.columns, "known_level", predicted)


def _with_known_level(salaries: DataFrame, levels: DataFrame) -> DataFrame:
    known_levels = (
        levels.filter(F.col("level").isin(*STANDARD_LEVELS))
        .groupBy("id")
        .agg(F.expr("if(min(level) = max(level), min(level), NULL) AS known_level"))
    )
    return spread_join(salaries, known_levels.hint("merge"), ["id"], "left")


def _train_classifier(training: DataFrame, pay_model: DataFrame) -> _Classifier:
    """Fit the classifier, counting distinct ids so duplicate records do not skew the priors."""
    premiums = (
        pay_model.filter("factor = 'known_level'")
        .select("factor_value", "effect")
        .collect()
    )
    median_error = F.percentile_approx(
        F.abs(F.log(SALARY) - F.col("expected")), 0.5, 100
    )
    level_stats = (
        with_expected_log_pay(training, pay_model, _PAY_FACTORS)
        .groupBy("reported", "known_level")
        .agg(
            F.approx_count_distinct("id").alias("n"),
            F.zeroifnull(median_error).alias("miss"),
        )
        .collect()
    )
    counts = {(row.reported, row.known_level): row.n for row in level_stats}
    pooled_error = sum(row.n * row.miss for row in level_stats) / max(
        sum(counts.values()), 1
    )
    scale = max(_MEDIAN_DEVIATION_TO_SCALE * pooled_error, _MIN_SCALE)
    return _Classifier(counts, dict(premiums), scale)
