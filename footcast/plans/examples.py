"""Jobs that validate, sample and export stored examples.

The jobs read the ``example_shards`` table in ``data_dir``. If ``data_dir`` is not set, they read the shard files that
``census_preprocess`` wrote to ``work_dir``. In both cases, records are decoded with the schema saved in ``work_dir``
and corrupt records are skipped. Sampling is deterministic for a given seed, regardless of shard order or partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, get, lit

from footcast import defaults
from footcast.feature_spec import CENSUS
from footcast.operators import sampling
from footcast.plans.census import census_preprocess
from footcast.runtime import (
    ScratchSpace,
    new_output_dir,
    materialize,
    get_observed_metrics,
    run_concurrently,
)
from footcast.sources import tfrecord
from footcast.sources.csv_reports import read_report, write_report
from footcast.sources.storage import Storage
from footcast.sources.tfrecord import RECORD_KEY, ExampleSchema, ExampleStore
from footcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def export_examples(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    work_dir: str | None = None,
    mode: str = "train",
    pattern: str | None = None,
    features: Sequence[str] | None = None,
    labels: Sequence[str] | None = None,
    sample_size: float = 0,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the examples for ``mode`` to CSV, optionally sampling them.

    A ``sample_size`` of 0 exports all rows, a value below 1 is a fraction, and any other value is a row count.
    ``pattern`` selects files in ``work_dir`` and overrides ``mode``. The CSV files are written to ``examples_csv`` and
    contain ``features`` followed by ``labels``, under their stored names. By default, the last stored feature is the
    label and all others are features. Counts of record and end-of-shard statuses are written to ``record_counts.json``.

    Returns the exported rows with their source shard and record identifiers. Missing shards and unknown feature names
    raise an error before any existing export is modified.
    """
    output_dir = output_dir or new_output_dir(spark, "export")
    records, stored_schema = load_records(spark, data_dir, work_dir, [mode], pattern)
    feature_names = [feature.name for feature in stored_schema.features]
    labels = feature_names[-1:] if labels is None else labels
    features = (
        [name for name in feature_names if name not in labels]
        if features is None
        else features
    )
    schema = stored_schema.select([*features, *labels])
    records = records.select(*RECORD_KEY, "status", *schema.columns)

    def sample_examples(df: DataFrame) -> DataFrame:
        return flatten_features(
            sampling.sample(tfrecord.good_records(df), sample_size, RECORD_KEY, seed),
            schema,
        )

    def write_csv(df: DataFrame) -> None:
        output_df = df.select(schema.columns).toDF(*features, *labels)
        write_report(
            output_df, f"{output_dir}/examples_csv", "overwrite", compress=False
        )

    if sample_size:
        # Decoding is expensive, so materialize the small subset needed for the sample and the status counts once.
        is_valid = col("status") == tfrecord.GOOD
        records = materialize(
            sampling.prefilter_for_sample(
                records, is_valid, sample_size, RECORD_KEY, seed
            ),
            "records",
        )
        examples = sample_examples(records)
        _, counts = run_concurrently(
            spark,
            [lambda: write_csv(examples), lambda: tfrecord.count_statuses(records)],
        )
    else:
        observation = Observation()
        write_csv(
            sample_examples(records.observe(observation, *tfrecord.status_counts()))
        )
        examples, counts = sample_examples(records), get_observed_metrics(
            observation, dict.fromkeys(tfrecord.STATUSES, 0)
        )
    Storage(spark).write_json(f"{output_dir}/record_counts.json", counts)
    logger.info(
        "exported %s examples to %s; records and shard endings read: %s",
        mode,
        output_dir,
        counts,
    )
    return examples


def example_export_fixed(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a fixed-size random sample of training examples for inspecting model inputs."""
    return export_examples(
        spark, data_dir, mode="train", sample_size=sample_size, output_dir=output_dir
    )


def example_export_fraction(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a random fraction of the training examples for experiments in CSV-only tools."""
    return export_examples(
        spark, data_dir, mode="train", sample_size=sample_size, output_dir=output_dir
    )


def example_export_full(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all test examples so that experiments can be evaluated on the full test set."""
    return export_examples(
        spark, data_dir, mode="test", sample_size=0, output_dir=output_dir
    )


def example_sample_large(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    work_dir: str | None = None,
    one_in: int = 3,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Sample exactly ``count // one_in`` training examples. The sample does not need to fit on a single machine."""
    records, schema = load_records(spark, data_dir, work_dir, ["train"])
    examples = materialize(
        flatten_features(tfrecord.good_records(records), schema), "examples"
    )
    return sampling.sample_fixed(examples, examples.count() // one_in, RECORD_KEY, seed)


def example_shard_audit(
    spark: SparkSession, data_dir: str | None = None, *, work_dir: str | None = None
) -> DataFrame:
    """Validate every shard against its checksums and the schema before sampling or training."""
    audit = tfrecord.audit_shards(
        load_records(spark, data_dir, work_dir, tfrecord.MODES)[0]
    )
    return audit.select(
        "shard_path", tfrecord.mode_of_shard().alias("mode"), *audit.columns[1:]
    )


def example_shard_rewrite(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    work_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rewrite valid records from skewed or corrupt shards into evenly sized shards and return the written records."""
    records, schema = load_records(spark, data_dir, work_dir, tfrecord.MODES)
    store = ExampleStore(spark, output_dir or new_output_dir(spark, "shards"))
    store.write(tfrecord.good_records(records), schema, mode=tfrecord.mode_of_shard())
    return tfrecord.good_records(store.read()).select(
        tfrecord.mode_of_shard().alias("mode"), *schema.columns
    )


def census_to_sampled_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: float = 0.1,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Preprocess raw census lines into example shards, export a training sample to CSV and return the CSV rows.

    Preprocessing is skipped if ``output_dir`` already contains complete shards for the same input.
    """
    output_dir = output_dir or new_output_dir(spark, "census")
    Storage(spark).claim(output_dir, {"data": data_dir})
    store = ExampleStore(spark, output_dir)
    if not store.is_complete():
        census_preprocess(spark, data_dir, output_dir=output_dir)
    export_examples(
        spark,
        work_dir=output_dir,
        sample_size=sample_size,
        seed=seed,
        output_dir=output_dir,
    )
    return read_report(spark, f"{output_dir}/examples_csv").toDF(
        *store.schema().columns
    )


def load_records(
    spark: SparkSession,
    data_dir: str | None,
    work_dir: str | None,
    modes: Sequence[str],
    pattern: str | None = None,
) -> tuple[DataFrame, ExampleSchema]:
    """Load the records for ``modes`` and their schema.

    Reads the table in ``data_dir``, or the shard files in ``work_dir`` if ``data_dir`` is unset or ``pattern`` is set.
    """
    if pattern or not data_dir:
        if not work_dir:
            raise ValueError(
                "give the folder of the tables or a working folder with shards"
            )
        store = ExampleStore(spark, work_dir)
        return store.read(modes, pattern), store.schema()
    mode_filter = lit(False)
    for mode in modes:
        mode_filter |= col("shard_path").startswith(f"{tfrecord.mode_folder(mode)}/")
    schema = load_example_schema(spark, work_dir)
    return (
        tfrecord.read_table_records(
            Warehouse(spark, data_dir)["example_shards"].where(mode_filter), schema
        ),
        schema,
    )


def load_example_schema(spark: SparkSession, work_dir: str | None) -> ExampleSchema:
    """Load the schema from ``work_dir``. If unset, save the census schema to a scratch directory and load that."""
    storage = Storage(spark)
    with ScratchSpace() as scratch:
        if not work_dir:
            work_dir = scratch.folder(spark, "example-schema")
            CENSUS.example_schema().save(storage, work_dir)
        return ExampleSchema.load(storage, work_dir)


def flatten_features(examples: DataFrame, schema: ExampleSchema) -> DataFrame:
    """Reduce multi-valued features to their first element and cast bytes to strings.

    This is lossless for a one-hot encoded binary label, since the first element determines the second.
    """
    first_values = {
        feature.column: get(feature.column, 0)
        for feature in schema.features
        if feature.num_values > 1
    }
    bytes_columns = [
        feature.column for feature in schema.features if feature.value_type == "BYTES"
    ]
    return examples.withColumns(first_values).withColumns(
        {column: col(column).cast("string") for column in bytes_columns}
    )
