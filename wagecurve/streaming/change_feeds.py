"""Streaming jobs over the salary and level change feeds, each a folder of incoming Parquet files.

None of the jobs uses a watermark, so late-arriving changes are never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagecurve.operators.joins import union_by_name
from wagecurve.plans.means import apply_changes
from wagecurve.plans.trends import apply_changes_to_models, ensure_models
from wagecurve.plans.upkeep import ensure_means, overwrite_by_key
from wagecurve.schema import (
    COHORT_KEY,
    GROUP_KEY,
    LEVEL_CHANGES_SCHEMA,
    SALARY,
    SALARY_CHANGES_SCHEMA,
)
from wagecurve.session import small_tasks
from wagecurve.sources.scratch import materialize
from wagecurve.sources.tables import Transaction
from wagecurve.streaming.runner import AVAILABLE_NOW, Pace, start_stream
from wagecurve.warehouse import Warehouse

PAIRS_TABLE = "paired_inserts"
ACTIVITY_TABLE = "change_activity"

FEED_SCHEMAS = {
    "salary_changes": SALARY_CHANGES_SCHEMA,
    "level_changes": LEVEL_CHANGES_SCHEMA,
}

_MICROS_PER_HOUR = 3_600_000_000


def stream_means(
    warehouse: Warehouse,
    salary_folder: str,
    level_folder: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Apply all types of change from both feeds to the stored salaries, levels and means."""
    with warehouse.transaction() as txn:
        ensure_means(txn)
    feeds = _read_feeds(warehouse.spark, salary_folder, level_folder, pace)
    return start_stream(
        union_by_name(feeds),
        warehouse,
        "means",
        _make_feed_batch_handler(apply_changes),
        pace,
    )


def stream_trends(
    warehouse: Warehouse,
    salary_folder: str,
    level_folder: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Apply changes like ``stream_means`` and refit affected series' models in the same commit."""
    with warehouse.transaction() as txn:
        ensure_means(txn)
        ensure_models(txn)
    feeds = _read_feeds(warehouse.spark, salary_folder, level_folder, pace)
    return start_stream(
        union_by_name(feeds),
        warehouse,
        "trends",
        _make_feed_batch_handler(apply_changes_to_models),
        pace,
    )


def stream_insert_pairs(
    warehouse: Warehouse,
    salary_folder: str,
    level_folder: str,
    pace: Pace = AVAILABLE_NOW,
    hours_apart: int = 24,
    spread: int = 4,
) -> StreamingQuery:
    """Join salary and level inserts that share an ID and were committed within ``hours_apart``.

    Each pair is appended exactly once. To mitigate skew, each ID is salted across tasks on a
    ``spread`` by ``spread`` grid: a salary is replicated along one row and a level along one
    column. ``spread`` must not change between restarts.
    """
    salary_inserts_df, level_inserts_df = (
        feed_df.filter("op = 'insert' AND new_id IS NOT NULL")
        for feed_df in _read_feeds(warehouse.spark, salary_folder, level_folder, pace)
    )
    # Adding a time bucket to the join key splits a hot ID over time. Buckets are twice as wide as
    # the tolerance, so the window on both sides of a timestamp spans two of them.
    tolerance_micros = hours_apart * _MICROS_PER_HOUR
    first_period, event_period, last_period = (
        F.floor((F.col("micros") + offset) / max(2 * tolerance_micros, 1))
        for offset in (-tolerance_micros, 0, tolerance_micros)
    )
    salaries_df = (
        salary_inserts_df.selectExpr(
            "seq AS salary_seq",
            "new_id AS id",
            "unix_micros(changed_at) AS micros",
            *(f"new_row.{name}" for name in (*COHORT_KEY, SALARY)),
        )
        .dropDuplicates(["salary_seq"])
        .withColumn("period", F.explode(F.sequence(first_period, last_period)))
        .withColumnRenamed("micros", "salary_micros")
    )
    levels_df = (
        level_inserts_df.selectExpr(
            "seq AS level_seq",
            "new_id AS id",
            "unix_micros(changed_at) AS micros",
            "new_level AS level",
        )
        .dropDuplicates(["level_seq"])
        .withColumn("period", event_period)
    )
    join_keys = ["id", "period", "row", "column"]
    pairs_df = (
        _salt_and_replicate(salaries_df, "salary_seq", "row", "column", spread)
        .join(
            _salt_and_replicate(levels_df, "level_seq", "column", "row", spread),
            join_keys,
        )
        .filter(f"abs(salary_micros - micros) <= {tolerance_micros:d}")
        .select("salary_seq", "level_seq", "id", *GROUP_KEY, SALARY)
    )

    def append_pairs(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(PAIRS_TABLE, batch_df)

    with warehouse.transaction() as txn:
        txn.create_if_absent(PAIRS_TABLE, pairs_df.schema)
    return start_stream(pairs_df, warehouse, PAIRS_TABLE, append_pairs, pace)


def stream_activity(
    warehouse: Warehouse,
    salary_folder: str,
    level_folder: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain counts of changes and redeliveries per feed, UTC commit date and operation."""
    key_columns = ["feed", "change_day", "op"]
    day_expr = f"date_from_unix_date(int(floor(unix_micros(changed_at) / {24 * _MICROS_PER_HOUR})))"
    changes_df = union_by_name(
        _read_feeds(warehouse.spark, salary_folder, level_folder, pace)
    ).selectExpr("feed", f"{day_expr} AS change_day", "op", "seq", "batch_no")
    deduplicated_df = changes_df.dropDuplicates(["feed", "seq"]).withColumn(
        "is_first", F.lit(True)
    )
    activity_df = (
        union_by_name(
            [deduplicated_df, changes_df.withColumn("is_first", F.lit(False))]
        )
        .groupBy(*key_columns)
        .agg(
            F.expr("count_if(is_first) AS n_changes"),
            F.expr("count_if(NOT is_first) - count_if(is_first) AS n_repeats"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
    )

    def upsert_counts(txn: Transaction, batch_df: DataFrame) -> None:
        counts_df = materialize(batch_df)
        overwrite_by_key(
            txn, ACTIVITY_TABLE, counts_df, counts_df, key_columns, "change_day"
        )

    with warehouse.transaction() as txn:
        txn.create_if_absent(ACTIVITY_TABLE, activity_df.schema)
    return start_stream(
        activity_df,
        warehouse,
        ACTIVITY_TABLE,
        upsert_counts,
        pace,
        output_mode="update",
    )


def _salt_and_replicate(
    df: DataFrame,
    hash_column: str,
    salt_column: str,
    replica_column: str,
    num_salts: int,
) -> DataFrame:
    salted_df = df.withColumn(salt_column, F.pmod(F.hash(hash_column), num_salts))
    return salted_df.withColumn(
        replica_column, F.explode(F.lit(list(range(num_salts))))
    )


def _read_feeds(
    spark: SparkSession, salary_folder: str, level_folder: str, pace: Pace
) -> list[DataFrame]:
    return [
        pace.reader(spark)
        .schema(schema)
        .parquet(folder)
        .withColumn("feed", F.lit(name))
        for (name, schema), folder in zip(
            FEED_SCHEMAS.items(), (salary_folder, level_folder)
        )
    ]


def _make_feed_batch_handler(
    apply_feeds: Callable[[Transaction, DataFrame, DataFrame], object],
) -> Callable[[Transaction, DataFrame], object]:
    """Return a handler that splits a micro-batch by feed and passes both to ``apply_feeds``."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # A micro-batch belongs to the stream's cloned session, so configure both sessions.
        with small_tasks(txn.spark), small_tasks(batch_df.sparkSession):
            apply_feeds(
                txn, *(batch_df.filter(F.col("feed") == name) for name in FEED_SCHEMAS)
            )

    return apply_batch
