"""Helpers for materializing operator results, partitioning text and shipping code to executors."""

import io
import math
import threading
from collections.abc import Callable
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import wagecurve
from wagecurve.session import get_shuffle_partitions, temporary_settings
from wagecurve.sources.folders import TemporaryFolder
from wagecurve.sources.scratch import (
    new_scratch_path,
    scratch_scope,
    get_checkpoint_folder,
)

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap, once in the JVM and again in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_shipped_application_ids: set[str] = set()
_ship_package_lock = threading.Lock()


def materialize_steps(
    spark: SparkSession, run_steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``run_steps`` on shared storage and delete intermediate tables.

    Each step ends by writing a table, so its shuffle files are freed as soon as it finishes.
    """
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark), temporary_settings(spark, _STEP_SETTINGS):
        result = run_steps()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def partition_into_blocks(
    df: DataFrame, keys: list[str], block_bytes: int
) -> tuple[DataFrame, int]:
    """Hash-partition rows by ``keys`` into blocks of about ``block_bytes`` bytes of ``text``.

    Return the rows with a ``block`` column, and the number of blocks. Block assignment is
    deterministic, so a retried task sees the same blocks.
    """
    total_bytes = (
        df.agg(F.sum(F.octet_length("text") + F.lit(64).cast("long"))).first()[0] or 0
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), get_shuffle_partitions(df.sparkSession)
    )
    block_id = F.pmod(F.xxhash64(*keys), n_blocks).cast("int")
    return df.withColumn("block", block_id).repartition("block"), n_blocks


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors via shared storage, unless it was imported from an archive."""
    package_dir = Path(wagecurve.__file__).parent
    context = spark.sparkContext
    with _ship_package_lock:
        if (
            context.applicationId in _shipped_application_ids
            or not package_dir.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
        folder.remove_on_exit()
        folder.write_bytes("wagecurve-tasks.zip", buffer.getvalue())
        context.addPyFile(f"{folder.path}/wagecurve-tasks.zip")
        _shipped_application_ids.add(context.applicationId)
