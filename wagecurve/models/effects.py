"""Ridge regression on categorical factors: the overall mean plus one additive effect per factor.

A model is a table of ``factor``, ``factor_value``, ``n``, ``overall_mean`` and ``effect``. Null is
treated as its own category, and categories not seen in training have zero effect.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagecurve.models.errors import NotConvergedError
from wagecurve.operators.joins import spread_join, union_by_name
from wagecurve.sources.scratch import materialize


def fit_effects(
    rows: DataFrame,
    factors: Sequence[str],
    target: Column,
    weight: Column,
    tolerance: float = 8e-4,
    max_iterations: int = 300,
) -> DataFrame:
    """Fit effects by minimising the weighted sum of squared residuals plus an L2 penalty.

    One aggregation builds the sparse normal equations, which are solved by conjugate gradient on
    DataFrames, so factors may have any cardinality. The fit converges once each category's weighted
    residual sum minus its effect is within ``tolerance * (n + 1)`` of zero. Raises
    NotConvergedError if that takes more than ``max_iterations``.
    """
    terms = (
        _term(F.lit(name), F.col(name).cast("string")).alias(name) for name in factors
    )
    grouped = rows.groupBy(*terms).agg(
        F.sum(weight).alias("n"), F.sum(weight * target).alias("total")
    )
    term_pairs = (
        F.struct(F.col(first).alias("term"), F.col(second).alias("other"))
        for first, second in combinations_with_replacement(factors, 2)
    )
    pair_sums = materialize(
        grouped.select("n", "total", F.inline(F.array(*term_pairs)))
        .groupBy("term", "other")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    diagonal = pair_sums.filter("term = other")
    overall_mean = diagonal.selectExpr("nvl(sum(total) / sum(n), 0)").first()[0]
    residual = (F.col("total") - F.col("n") * overall_mean).alias("residual")
    off_diagonal = pair_sums.filter("term != other").selectExpr(
        "stack(2, term, other, other, term) AS (term, other)", "n"
    )
    solution = _solve_conjugate_gradient(
        diagonal.select("term", "n", residual), off_diagonal, tolerance, max_iterations
    )
    factor, value = (F.get(F.split("term", "=", 2), i) for i in range(2))
    return solution.select(
        factor.alias("factor"),
        value.alias("factor_value"),
        "n",
        F.lit(overall_mean).alias("overall_mean"),
        "effect",
    )


def with_effect_sum(
    rows: DataFrame, effects: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Add ``effect_sum``, the sum of the effects of each row's factor values.

    All factors but the first share one lookup table, so Spark builds it once and reuses it.
    """
    lookups = [
        effects.filter(F.col("factor").isin(list(subset))).select(
            _term().alias("_term"), "effect"
        )
        for subset in (factors[:1], factors[1:])
    ]
    rows = rows.withColumn("effect_sum", F.lit(0.0))
    for i, name in enumerate(factors):
        rows = (
            rows.withColumn("_term", _term(F.lit(name), F.col(name).cast("string")))
            .join(lookups[min(i, 1)], "_term", "left")
            .withColumn("effect_sum", F.expr("effect_sum + nvl(effect, 0)"))
            .drop("_term", "effect")
        )
    return rows


def _solve_conjugate_gradient(
    terms: DataFrame, off_diagonal: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient, with one reduction per iteration.

    This variant (Chronopoulos and Gear, 1989) tracks the search ``direction`` together with its
    ``response``, the product of the system matrix and that direction.
    """
    state = terms.withColumns(
        dict.fromkeys(["effect", "direction", "response"], F.lit(0.0))
    )
    prev_norm_sq = prev_curvature = None
    for _ in range(max_iterations + 1):
        state = materialize(_with_correction(state, off_diagonal))
        error, norm_sq, curvature = state.selectExpr(
            "nvl(max(abs(correction)), 0)",
            "sum(correction * residual)",
            "sum(correction * pull)",
        ).first()
        if error <= tolerance:
            return state
        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        curvature -= beta**2 * (prev_curvature or 0.0)
        direction = F.col("correction") + beta * F.col("direction")
        response = F.col("pull") + beta * F.col("response")
        state = state.select(
            "term",
            "n",
            (F.col("residual") - norm_sq / curvature * response).alias("residual"),
            (F.col("effect") + norm_sq / curvature * direction).alias("effect"),
            direction.alias("direction"),
            response.alias("response"),
        )
        prev_norm_sq, prev_curvature = norm_sq, curvature
    raise NotConvergedError(
        f"Effects are still off by {error:.2g} after {max_iterations} steps"
    )


def _with_correction(state: DataFrame, off_diagonal: DataFrame) -> DataFrame:
    """Add the preconditioned residual (``correction``) and its matrix-vector product (``pull``)."""
    state = state.selectExpr(
        "*", "residual / (n + 1) AS correction", "residual AS pull"
    )
    joined = spread_join(
        off_diagonal, state.selectExpr("term AS other", "correction"), ["other"]
    )
    products = joined.selectExpr("term", "n * correction AS pull")
    totals = (F.sum(name).alias(name) for name in state.columns[1:])
    return union_by_name([state, products]).groupBy("term").agg(*totals)


def _term(
    factor: Column | str = "factor", value: Column | str = "factor_value"
) -> Column:
    """Build a non-null join key from a factor and value, so that null values match each other."""
    return F.concat_ws("=", factor, value)
