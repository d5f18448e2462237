"""Export the daily training table as example shards for trainers that consume that format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofyear

from footcast.feature_spec import FeatureSpec
from footcast.functions.dates import date_ordinal
from footcast.functions.seasons import SEASONS
from footcast.keys import POI_KEY
from footcast.operators.closed_days import DISTANCE_COLUMNS, ENCODING_COLUMNS
from footcast.plans.census import preprocess_rows
from footcast.plans.examples import export_examples
from footcast.plans.training_data import forecast_training_table
from footcast.runtime import new_output_dir, releasing_tables
from footcast.sources.csv_reports import read_report
from footcast.sources.warehouse import Warehouse

_KEY = [*POI_KEY, "day_ordinal"]
_CATEGORIES = ["site_name", "country_code"]

STORE_DAY = FeatureSpec(
    fields=(
        *_KEY,
        *SEASONS,
        "day_of_year",
        *ENCODING_COLUMNS,
        *_CATEGORIES,
        "customers",
    ),
    numeric=("day_of_year",),
    optional_numeric=ENCODING_COLUMNS,
    categories=_CATEGORIES,
    missing_token="?",
    label="customers",
    passed_through=dict.fromkeys([*_KEY, "customers"], "INT")
    | dict.fromkeys(SEASONS, "FLOAT"),
)


@releasing_tables()
def store_day_examples(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "*_transformed/*_part*",
    features: Sequence[str] = (
        *_KEY,
        "site_name",
        "day_of_year",
        *DISTANCE_COLUMNS,
        *SEASONS,
    ),
    labels: Sequence[str] = ("customers",),
    sample_size: float = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Encode the daily training table and each store's site and country as shards, and export selected features to CSV.

    Returns the contents of the exported CSV files.
    """
    output_dir = output_dir or new_output_dir(spark, "store-examples")
    training_table = (
        forecast_training_table(spark, data_dir, output_dir=output_dir)
        .join(
            Warehouse(spark, data_dir)["poi_mapping"].select(*POI_KEY, *_CATEGORIES),
            POI_KEY,
            "left",
        )
        .withColumns(
            {
                "day_ordinal": date_ordinal("calendar_dt"),
                "day_of_year": dayofyear("calendar_dt"),
            }
        )
    )
    preprocess_rows(training_table, output_dir, STORE_DAY)
    export_options = {
        "pattern": pattern,
        "features": features,
        "labels": labels,
        "sample_size": sample_size,
    }
    export_examples(spark, work_dir=output_dir, output_dir=output_dir, **export_options)
    return read_report(spark, f"{output_dir}/examples_csv")
