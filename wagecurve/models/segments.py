"""Market segmentation: clustering series by pay and growth."""

from collections.abc import Iterable, Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagecurve.models.errors import NotConvergedError
from wagecurve.models.trend import growth_factor
from wagecurve.schema import SERIES_KEY
from wagecurve.sources.scratch import materialize

# A standard deviation below this is floating-point noise on a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-12
# Stop restarting k-means once at most this fraction of the variance is unexplained.
_ACCEPTABLE_COST_RATIO = 0.45


def segment_series(
    models: DataFrame,
    segments: int = 5,
    min_points: int = 3,
    seeds: Sequence[int] = range(4),
    max_iterations: int = 200,
) -> DataFrame:
    """Assign series to a ``cluster`` by k-means on their standardised slope and mean log salary.

    Each seed gives one initialisation. Raises NotConvergedError if no run converges within
    ``max_iterations``.
    """
    feature_cols = ["a", "y_mean"]
    series = materialize(
        models.filter(F.col("n") >= min_points).select(*SERIES_KEY, *feature_cols)
    )
    output_cols = [
        *SERIES_KEY,
        growth_factor(),
        F.exp("y_mean").alias("typical_salary"),
    ]
    stat_exprs = (F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    count, *feature_stats = series.agg(F.count("*"), *stat_exprs).first()
    if count == 0:
        return series.select(*output_cols, F.lit(0).cast("long").alias("cluster"))

    standardised = (
        (
            (F.col(name) - mean) / stddev
            if stddev > _CONSTANT_FEATURE_TOLERANCE
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(feature_cols, feature_stats)
    )
    features = series.withColumn("features", array_to_vector(F.array(*standardised)))
    estimators = (
        KMeans(k=segments, seed=seed, maxIter=max_iterations, tol=5e-3)
        for seed in seeds
    )
    kmeans = _fit_kmeans(
        features, estimators, _ACCEPTABLE_COST_RATIO * count * len(feature_cols)
    )
    return kmeans.transform(features).select(
        *output_cols, F.expr("bigint(prediction) AS cluster")
    )


def _fit_kmeans(
    features: DataFrame, estimators: Iterable[KMeans], target_cost: float
) -> KMeansModel:
    """Return the lowest-cost converged model, stopping early once one reaches ``target_cost``.

    Restarts are needed because a poor initialisation can place centroids on outliers.
    """
    converged_models = []
    for estimator in estimators:
        model = estimator.fit(features)
        if model.summary.numIter < estimator.getMaxIter():
            converged_models.append(model)
            if model.summary.trainingCost <= target_cost:
                break
    if not converged_models:
        raise NotConvergedError(
            "The cluster centres were still moving after every start"
        )
    return min(converged_models, key=lambda model: model.summary.trainingCost)
