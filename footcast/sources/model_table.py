"""Long-format prediction tables, with one partition per model."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from footcast.sources.storage import Storage


def validate_model_name(model_name: str) -> str:
    """Validate and return a model name. The name is used in paths, so it must not allow path traversal."""
    if not re.fullmatch(r"\w[\w.-]*", model_name):
        raise ValueError(
            f"a model name may hold letters, digits, '_', '.' and '-', got {model_name!r}"
        )
    return model_name


def publish_model(
    predictions_df: DataFrame, table_dir: str, model_name: str
) -> DataFrame:
    """Overwrite only this model's partition and return its predictions with a ``model_name`` column.

    Rows are written to a staging directory and committed once complete, so a failed run preserves the model's
    existing predictions. Empty input also preserves them, and raises ``ValueError`` if any exist.
    """
    spark = predictions_df.sparkSession
    partition_dir = f"{table_dir}/model_name={validate_model_name(model_name)}"
    storage = Storage(spark)
    model_column = lit(model_name).alias("model_name")
    previous_files = storage.names(partition_dir)
    # Add the model name as the last step so Spark recognizes it as a constant and skips sorting by it.
    writer = predictions_df.select(model_column, "*").write.partitionBy("model_name")
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        table_dir, mode="overwrite"
    )
    # Each write generates new file names, so comparing listings detects written rows without the cost of a count.
    if storage.names(partition_dir) != previous_files:
        return (
            spark.read.schema(predictions_df.schema)
            .parquet(partition_dir)
            .select(model_column, "*")
        )
    if storage.exists(partition_dir):
        raise ValueError(
            f"there are no predictions to publish; {partition_dir} keeps the earlier ones"
        )
    return predictions_df.limit(0).select(model_column, "*")
