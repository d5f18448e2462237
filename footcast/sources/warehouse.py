"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from footcast.runtime import parallelism, repartition_for_compute
from footcast.sources.storage import Storage

# Spark assigns each task at least a few megabytes of input. Tables much smaller than that are not worth a shuffle.
_MIN_TASK_BYTES = 8 * 2**20
_SMALL_TABLE_BYTES = 2**19

_CELL_KEY_SCHEMA = "calendar_dt date, hour_local int, poi_id bigint, provider_id bigint, target_group_id bigint"

SCHEMAS = {
    "trackings": f"{_CELL_KEY_SCHEMA}, num_tracking bigint, reported_at timestamp_ntz",
    "predictions": f"model_name string, {_CELL_KEY_SCHEMA}, prediction double",
    "pois": "poi_id bigint, provider_id bigint, site_id bigint, inactive int",
    "sites": "site_id bigint, provider_id bigint, batch_import_dt date",
    "poi_mapping": (
        "poi_id bigint, provider_id bigint, inactive int, batch_import_dt date, poi_name string, "
        "provider_name string, site_name string, state_code string, country_code string, poi_id_name string"
    ),
    "target_groups": "target_group_id bigint, desc_gender string, desc_age string, min_age int",
    "opening_hours": "poi_id bigint, provider_id bigint, dayofweek int, open_hours array<int>",
    "special_opening_hours": "poi_id bigint, provider_id bigint, calendar_dt date",
    "public_holidays": "calendar_dt date, country_code string, state_code string, holiday_name string",
    "daily_customers": "poi_id bigint, provider_id bigint, calendar_dt date, customers bigint",
    "census_lines": "line_id bigint, dataset string, file_name string, line_no bigint, line string",
    "example_shards": "shard_path string, content binary",
}


class Warehouse:
    """A folder with one Parquet file or folder per table, named ``<table>.parquet``.

    ``warehouse["trackings"]`` reads a table with its declared schema, avoiding a schema inference job. If
    ``published_dir`` (a forecaster's output folder) is set, ``predictions`` also includes the models published there,
    which override existing models of the same name.
    """

    def __init__(
        self, spark: SparkSession, folder: str, published_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        if published_dir:
            published = Warehouse(spark, published_dir)
            published_models = [
                name.partition("=")[2]
                for name in Storage(spark).names(published.path("predictions"))
            ]
            base_predictions = self["predictions"].where(
                ~col("model_name").isin(published_models)
            )
            self._tables["predictions"] = base_predictions.unionByName(
                published["predictions"]
            )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._tables[name]

    def for_costly_rows(self, name: str, key: str) -> DataFrame:
        """Read a table for compute-heavy work, repartitioning by ``key`` if its files are too small to use all cores."""
        size = Storage(self.spark).size(self.path(name))
        df = self[name]
        return (
            repartition_for_compute(df, key)
            if _SMALL_TABLE_BYTES < size < parallelism(self.spark) * _MIN_TASK_BYTES
            else df
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def check(self, table_names: Iterable[str]) -> None:
        """Validate table schemas, raising on missing columns or type mismatches. Extra columns are allowed."""
        errors = []
        for name in table_names:
            actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
            for field in StructType.fromDDL(SCHEMAS[name]):
                expected_type = field.dataType.simpleString()
                actual_type = actual_types.get(field.name, "missing")
                if actual_type != expected_type:
                    errors.append(
                        f"{name}.{field.name} should be {expected_type} but is {actual_type}"
                    )
        if errors:
            raise ValueError("; ".join(errors))
