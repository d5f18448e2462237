"""Streaming jobs that encode census lines and sample training examples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from footcast import defaults
from footcast.feature_spec import CENSUS
from footcast.models.feature_transform import FittedTransform
from footcast.operators.parsing import validate_lines, parse_lines, rejected_lines
from footcast.operators.sampling import sample_per_group
from footcast.plans.census import fit_and_save, load_transform
from footcast.plans.examples import flatten_features, load_example_schema
from footcast.runtime import new_output_dir, run_concurrently
from footcast.sources import tfrecord
from footcast.sources.storage import Storage
from footcast.sources.tfrecord import RECORD_KEY, ExampleSchema
from footcast.sources.warehouse import Warehouse
from footcast.streaming.batches import BatchPartitionedTable
from footcast.streaming.replay import run_available_now, replay


def build_parquet_writer(
    stream_df: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    """Build a writer that appends to the Parquet directory ``name``. Spark's file sink writes each row exactly once."""
    return stream_df.writeStream.format("parquet").options(
        path=f"{output_dir}/{name}",
        checkpointLocation=f"{output_dir}/checkpoints/{name}",
    )


def encode_lines(lines: DataFrame, transform: FittedTransform) -> DataFrame:
    """Encode the valid lines of a stream with an already fitted transform. This operation is stateless."""
    return transform.transform(parse_lines(lines, transform.spec)).drop("dataset")


def stream_census_encode(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = defaults.REPLAY_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Encode incoming test lines into ``encoded_lines`` and quarantine invalid ones in ``invalid_lines``.

    The transform is fitted on the training set before the stream first starts. Restarts load it without refitting, so
    all batches are encoded consistently.
    """
    output_dir = output_dir or new_output_dir(spark, "stream")
    tables = Warehouse(spark, data_dir)

    def load_or_fit_transform() -> FittedTransform:
        try:
            return load_transform(spark, output_dir)
        except FileNotFoundError:
            if Storage(spark).exists(f"{output_dir}/checkpoints"):
                raise
            return fit_and_save(
                parse_lines(tables.for_costly_rows("census_lines", "line_id"), CENSUS),
                output_dir,
            )

    replay_test_lines = partial(
        replay,
        tables,
        "census_lines",
        output_dir,
        batches,
        where=col("dataset") == "test",
    )
    transform, lines = run_concurrently(
        spark, [load_or_fit_transform, replay_test_lines]
    )
    encoded_df = encode_lines(lines, transform)
    run_available_now(
        build_parquet_writer(encoded_df, output_dir, "encoded_lines"),
        build_parquet_writer(
            rejected_lines(validate_lines(lines, transform.spec)),
            output_dir,
            "invalid_lines",
        ),
    )
    return spark.read.schema(encoded_df.schema).parquet(f"{output_dir}/encoded_lines")


class ReservoirSample:
    """A uniform sample of ``size`` examples per mode across all shards processed so far, saved after each batch."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schema: ExampleSchema,
        size: int,
        seed: int,
    ) -> None:
        self.folder = f"{output_dir}/running_sample"
        self.schema = schema
        self.size = size
        self.seed = seed
        Storage(spark).claim(self.folder, {"size": size, "seed": seed})
        sample_ddl = f"mode string, shard_path string, record_no bigint, {schema.ddl}"
        self._samples = BatchPartitionedTable(
            spark, f"{self.folder}/samples", sample_ddl
        )

    def follow(self, shards: DataFrame) -> DataStreamWriter:
        """Build a writer that samples an ``example_shards`` stream. Callers set a trigger and start it."""
        return shards.writeStream.foreachBatch(self.add).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def add(self, shards: DataFrame, batch_id: int) -> None:
        new_records = tfrecord.good_records(
            tfrecord.read_table_records(shards, self.schema)
        )
        previous_sample = self._samples.read_latest(before=batch_id)
        candidates = previous_sample.unionByName(
            new_records.withColumn("mode", tfrecord.mode_of_shard())
        )
        self._samples.write(
            sample_per_group(candidates, "mode", self.size, RECORD_KEY, self.seed),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._samples.read_latest()


def stream_example_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    sample_size: int = 500,
    seed: int = defaults.SEED,
    batches: int = defaults.REPLAY_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a fixed-size sample per mode as shards arrive. Selection probability is independent of arrival order.

    For shards of non-census examples, pass a ``work_dir`` that contains their saved schema.
    """
    output_dir = output_dir or new_output_dir(spark, "stream")
    schema = load_example_schema(spark, work_dir)
    sample = ReservoirSample(spark, output_dir, schema, sample_size, seed)
    run_available_now(
        sample.follow(
            replay(Warehouse(spark, data_dir), "example_shards", output_dir, batches)
        )
    )
    return flatten_features(sample.read(), schema)
