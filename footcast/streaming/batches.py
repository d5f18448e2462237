"""Streaming output partitioned by micro-batch ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footcast.runtime import create_local_dataframe
from footcast.sources.storage import STATIC_OVERWRITE_OPTIONS, Storage


class BatchPartitionedTable:
    """A Parquet table partitioned by ``batch_id``. A batch replayed after a restart overwrites its own partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._storage = Storage(spark)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.options(**STATIC_OVERWRITE_OPTIONS).parquet(
            f"{self.folder}/batch_id={batch_id}", mode="overwrite"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        if not self._storage.exists(self.folder):
            return create_local_dataframe(self.spark, self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
            self.folder
        )
        return (df if before is None else df.where(col("batch_id") < before)).drop(
            "batch_id"
        )

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest completed batch, optionally restricted to IDs less than ``before``."""
        batch_ids = sorted(
            (int(name.partition("=")[2]) for name in self._storage.names(self.folder)),
            reverse=True,
        )
        for batch_id in batch_ids:
            path = f"{self.folder}/batch_id={batch_id}"
            if (before is None or batch_id < before) and self._storage.is_finished(
                path
            ):
                return self.spark.read.schema(self.schema).parquet(path)
        return create_local_dataframe(self.spark, self.schema)
