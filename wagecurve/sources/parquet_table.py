"""A copy-on-write table backed by a list of immutable Parquet folders."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagecurve.operators.joins import split_by_bloom_filter, union_by_name
from wagecurve.session import empty_dataframe, temporary_settings
from wagecurve.sources.folders import Folder

ROWS_PER_PARTITION = 8_000_000
FEWEST_PARTITIONS = 8
MOST_OPEN_FILES = 64

_PARTITION = "_partition"
# Concurrent writers, one per partition, let a task write rows without sorting them first.
_UNSORTED_WRITE = {
    "spark.sql.maxConcurrentOutputFileWriters": MOST_OPEN_FILES,
    "spark.sql.files.maxPartitionBytes": "64m",
}


@dataclass(frozen=True)
class ParquetTable:
    """An immutable table snapshot. Writes return a new instance.

    Rows are hash-partitioned by the SQL expressions in ``partitioned_by``, if set.
    """

    schema: dict
    folders: list[str]
    partitioned_by: str | None
    partitions: int

    @classmethod
    def empty(
        cls, schema: StructType, partition_by: str | None = None, expected_rows: int = 0
    ) -> Self:
        """Create an empty table with enough partitions for ``expected_rows``."""
        partitions = max(
            math.ceil(expected_rows / ROWS_PER_PARTITION), FEWEST_PARTITIONS
        )
        return cls(schema.toNullable().jsonValue(), [], partition_by, partitions)

    def read(
        self, spark: SparkSession, partitions: list[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        if not self.folders:
            return empty_dataframe(spark, schema)
        if self.partitioned_by is None:
            return spark.read.schema(schema).parquet(*self.folders)
        # Partition discovery must skip the <write> level in <table>/<write>/<partition>.
        base_path = self.folders[0].rsplit("/", 2)[0]
        reader = spark.read.options(
            basePath=base_path, ignoreInvalidPartitionPaths=True
        )
        df = reader.schema(schema.add(_PARTITION, "long")).parquet(*self.folders)
        if partitions is not None:
            df = df.filter(F.col(_PARTITION).isin(partitions))
        return df.drop(_PARTITION)

    def partitions_of(self, keys: DataFrame, partition_by: str) -> list[int] | None:
        """Return the IDs of the partitions that may contain ``keys``.

        Return None (all partitions) if the table has no folders or uses a different partition key.
        """
        if self.partitioned_by != partition_by or not self.folders:
            return None
        return [
            partition_id
            for (partition_id,) in keys.selectExpr(self._partition())
            .distinct()
            .collect()
        ]

    def append(
        self, df: DataFrame, path: str, passthrough_dfs: Sequence[DataFrame] = ()
    ) -> Self:
        """Append ``df`` in a new folder, merging schemas. Missing columns read as null.

        Rows in ``passthrough_dfs`` are also written, by the tasks that read them, with no shuffle.
        """
        schema = self._schema_with(df).jsonValue()
        if self.partitioned_by is None:
            union_by_name([df, *passthrough_dfs]).write.parquet(path)
            return replace(self, schema=schema, folders=[*self.folders, path])
        partition_id = F.expr(self._partition())
        rebalanced_df = df.withColumn(_PARTITION, partition_id).hint(
            "rebalance", _PARTITION
        )
        output_df = union_by_name(
            [
                rebalanced_df,
                *(
                    part.withColumn(_PARTITION, partition_id)
                    for part in passthrough_dfs
                ),
            ]
        )
        with temporary_settings(output_df.sparkSession, _UNSORTED_WRITE):
            output_df.write.partitionBy(_PARTITION).parquet(path, compression="zstd")
        new_folders = [
            f"{path}/{name}"
            for name in Folder(df.sparkSession, path).names(f"{_PARTITION}=*")
        ]
        return replace(self, schema=schema, folders=self.folders + new_folders)

    def rewrite(
        self,
        keys: DataFrame,
        partition_by: str,
        transform: Callable[[DataFrame], DataFrame],
        path: str,
        key: Sequence[str] = (),
    ) -> Self:
        affected_partitions = self.partitions_of(keys, partition_by)
        existing_df = self.read(keys.sparkSession, affected_partitions)
        candidate_df, *passthrough_dfs = (
            split_by_bloom_filter(existing_df, keys, key)
            if key and self.folders
            else [existing_df]
        )
        if self.partitioned_by != partition_by:
            table = self.empty(existing_df.schema, partition_by, existing_df.count())
            if table.partitions > MOST_OPEN_FILES:
                # Without a shuffle, every task would write a small file to every partition.
                candidate_df, passthrough_dfs = existing_df, []
            return table.append(transform(candidate_df), path, passthrough_dfs)
        affected_names = {
            f"{_PARTITION}={partition_id}" for partition_id in affected_partitions or ()
        }
        unaffected_folders = [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] not in affected_names
        ]
        return replace(self, folders=unaffected_folders).append(
            transform(candidate_df), path, passthrough_dfs
        )

    def compact(self, spark: SparkSession, path: str) -> Self:
        existing_df = self.read(spark)
        return self.empty(
            existing_df.schema, self.partitioned_by, existing_df.count()
        ).append(existing_df, path)

    def _schema_with(self, df: DataFrame) -> StructType:
        """Merge the table schema with the schema of ``df``.

        Type changes are rejected because existing files keep the types they were written with.
        """
        table_schema = StructType.fromJson(self.schema)
        fields_by_name = {field.name.lower(): field for field in table_schema} | dict(
            zip(table_schema.names, table_schema)
        )
        for field in df.schema.toNullable():
            existing_field = fields_by_name.get(field.name) or fields_by_name.get(
                field.name.lower(), field
            )
            if existing_field.dataType != field.dataType:
                raise TypeError(
                    f"The table stores {existing_field}, but was given {field}"
                )
        empty_df = df.sparkSession.createDataFrame([], table_schema)
        return empty_df.unionByName(df, allowMissingColumns=True).schema.toNullable()

    def _partition(self) -> str:
        return f"pmod(xxhash64({self.partitioned_by}), {self.partitions})"
