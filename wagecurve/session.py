"""SparkSession setup for wagecurve jobs and general session utilities."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join partition is worth an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default codegen cache is too small to reuse compiled plans across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

ROWS_PER_TASK = 1_000_000
_BYTES_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Per (session, setting): the original value under None, then active overrides in entry order.
_overrides: dict[tuple[SparkSession, str], dict[object, object]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("wagecurve")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. Concurrent contexts may exit in any order."""
    block = object()
    try:
        with _overrides_lock:
            for name, value in settings.items():
                original = {None: spark.conf.get(name, None)}
                spark.conf.set(name, value)
                _overrides.setdefault((spark, name), original)[block] = value
        yield
    finally:
        with _overrides_lock:
            for name in settings:
                if block in _overrides.get((spark, name), ()):
                    _remove_override(spark, name, block)


def _remove_override(spark: SparkSession, name: str, block: object) -> None:
    values = _overrides[spark, name]
    del values[block]
    *previous_values, value = values.values()
    if not previous_values:
        del _overrides[spark, name]
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)


@contextmanager
def small_tasks(spark: SparkSession, *tables: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so that larger inputs get more tasks, not larger ones.

    Spark sizes tasks by compressed bytes, but narrow rows of IDs take about 40 times as much space
    in a sort or hash table. Smaller sizes already configured on the session are preserved. The rows
    of ``tables`` are counted to allocate enough shuffle partitions.
    """
    settings = {
        name: min(
            max_bytes, _parse_byte_size(spark.conf.get(name, None) or str(max_bytes))
        )
        for name, max_bytes in _BYTES_PER_TASK.items()
    }
    required_partitions = sum(table.count() for table in tables) // ROWS_PER_TASK
    if required_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or get_shuffle_partitions(spark)
    ):
        settings[_INITIAL_PARTITIONS] = required_partitions
    with temporary_settings(spark, settings):
        yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*([0-9]+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, assumed to be tuned for the data and the cluster."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)
