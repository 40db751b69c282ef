"""Write a stream to a warehouse with exactly-once semantics."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wagecurve.session import is_local_mode, get_shuffle_partitions, temporary_settings
from wagecurve.sources.scratch import scratch_scope
from wagecurve.sources.tables import Transaction
from wagecurve.warehouse import Warehouse

# State never expires because arbitrarily late changes are accepted, so it must be kept off-heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream, which by default processes all available data and stops.

    ``every`` is a processing-time interval, such as '1 minute', that keeps the stream running.
    ``files_per_batch`` limits the number of files read in each micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader


AVAILABLE_NOW = Pace()


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    trigger_config: Pace = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a stream that commits each micro-batch in a single transaction.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    detected and skipped. The checkpoint is stored in the warehouse to keep it with the tables.
    """
    batch_id_key = f"stream:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
            last_committed_id = txn.mark(batch_id_key, -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"The checkpoint of stream {name!r} is older than its tables"
                )
            if batch_id > last_committed_id:
                apply_batch(txn, batch_df)
                txn.set_mark(batch_id_key, batch_id)
            else:
                # Stateful operators save their state only when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    with _STREAM_START_LOCK, temporary_settings(
        warehouse.spark, _get_state_store_config(warehouse.spark)
    ):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
            .trigger(**trigger_options)
            .foreachBatch(commit_batch)
            .start()
        )


def _get_state_store_config(spark: SparkSession) -> dict[str, object]:
    """Return the settings that a stream copies at startup.

    State store settings already set on the session take precedence over the RocksDB defaults.
    """
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _ROCKSDB_STATE_CONFIG.items()
    }
    if is_local_mode(spark):
        # State partitions are never coalesced, and each writes its own files in every batch.
        num_cores = spark.sparkContext.defaultParallelism
        settings["spark.sql.shuffle.partitions"] = min(
            get_shuffle_partitions(spark), num_cores
        )
    return settings
