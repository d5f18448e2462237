"""Preprocess raw census lines into encoded training examples. Transforms are fitted on valid training lines only."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, isnull, lit

from footcast.feature_spec import CENSUS, FeatureSpec
from footcast.models.feature_transform import FeatureTransform, FittedTransform
from footcast.operators import vocabulary
from footcast.operators.parsing import (
    check_every_line,
    validate_lines,
    drop_headers,
    parse_lines,
    rejected_lines,
    select_valid_lines,
)
from footcast.runtime import (
    new_output_dir,
    materialize,
    releasing_tables,
    run_concurrently,
    save_table,
)
from footcast.sources.storage import Storage
from footcast.sources.text_files import read_lines
from footcast.sources.tfrecord import ExampleSchema, ExampleStore
from footcast.sources.tfrecord.schema import column_name
from footcast.sources.warehouse import Warehouse


def census_preprocess(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Encode the training and test lines as TFRecord shards, and save the fitted transform and the rejected lines."""
    return preprocess(
        _read_census_lines(spark, data_dir),
        output_dir or new_output_dir(spark, "census"),
    )


def preprocess_files(
    spark: SparkSession,
    *,
    train_files: str,
    test_files: str,
    output_dir: str,
    spec: FeatureSpec | None = None,
) -> DataFrame:
    """Run the ``census_preprocess`` pipeline on text files. Each split can be a file, directory or glob pattern.

    Pass a ``spec`` if the fields differ from the census schema.
    """
    spec = spec or CENSUS
    paths = {"train": train_files, "test": test_files}
    validated_df = read_lines(
        spark, paths, partial(check_every_line, spec=spec, place="piece")
    )
    return _preprocess_validated(drop_headers(validated_df), output_dir, spec)


def preprocess(
    lines_df: DataFrame, output_dir: str, spec: FeatureSpec = CENSUS
) -> DataFrame:
    """Fit on the training split and return all valid lines encoded. Raw lines are parsed and materialized only once.

    Writes the same outputs to ``output_dir`` as ``preprocess_rows``, plus the invalid lines under ``rejected_lines``.
    """
    return _preprocess_validated(
        materialize(validate_lines(lines_df, spec), "checked-lines"), output_dir, spec
    )


def preprocess_rows(df: DataFrame, output_dir: str, spec: FeatureSpec) -> DataFrame:
    """Fit on the materialized rows whose ``dataset`` is train, encode all rows directly into shards, and return them.

    Writes the shards of both splits and their schema to ``output_dir``, and the fitted state under ``transform``. Each
    output overwrites that of any previous run; the shards are written last.
    """
    return _write_examples(df, fit_and_save(df, output_dir, spec), output_dir)


@releasing_tables()
def fit_and_save(
    parsed: DataFrame, output_dir: str, spec: FeatureSpec = CENSUS
) -> FittedTransform:
    """Fit the transform on the parsed training rows, save it under ``transform`` and return the reloaded copy."""
    FeatureTransform(spec).fit(_filter_dataset(parsed, "train")).save(
        f"{output_dir}/transform"
    )
    return load_transform(parsed.sparkSession, output_dir)


def load_transform(spark: SparkSession, work_dir: str) -> FittedTransform:
    return FittedTransform.load(spark, f"{work_dir}/transform")


def encode_test_lines(
    spark: SparkSession, data_dir: str, *, work_dir: str
) -> DataFrame:
    """Encode the test lines with the transform previously saved in ``work_dir``, without reading training lines."""
    transform = load_transform(spark, work_dir)
    return transform.transform(
        parse_lines(
            _filter_dataset(_read_census_lines(spark, data_dir), "test"), transform.spec
        )
    ).drop("dataset")


def census_apply_saved_transform(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the transform, then encode the test lines using only the saved artifacts, as a later run would."""
    output_dir = output_dir or new_output_dir(spark, "census")
    _fit_transform(_load_parsed_lines(spark, data_dir)).save(f"{output_dir}/transform")
    return encode_test_lines(spark, data_dir, work_dir=output_dir)


def census_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines into a typed DataFrame."""
    parsed = _load_parsed_lines(spark, data_dir)
    return parsed.withColumns(
        {
            column: col(column).cast("float")
            for column in map(column_name, CENSUS.numeric)
        }
    )


def census_rejected_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines with their rejection reason so that they can be fixed at the source."""
    return _quarantine_rejected_lines(
        validate_lines(_read_census_lines(spark, data_dir), CENSUS),
        output_dir or new_output_dir(spark, "census"),
    )


def census_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of each numeric feature on the training split."""
    ranges_df = vocabulary.fit_ranges(
        _filter_dataset(_load_parsed_lines(spark, data_dir), "train"), CENSUS.numeric
    )
    return ranges_df.withColumns(
        {bound: col(bound).cast("float") for bound in ("min_value", "max_value")}
    )


def census_vocabulary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rank the training tokens by frequency and write one vocabulary file per categorical feature."""
    transform = _fit_transform(_load_parsed_lines(spark, data_dir))
    transform.save_vocabulary_files(output_dir or new_output_dir(spark, "census"))
    return transform.tokens


def census_transformed_schema(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save and describe the schema of the encoded examples, which a trainer uses to size its embeddings."""
    output_dir = output_dir or new_output_dir(spark, "census")
    storage = Storage(spark)
    _fit_transform(_load_parsed_lines(spark, data_dir)).schema.save(storage, output_dir)
    return ExampleSchema.load(storage, output_dir).describe(spark)


def census_scale_optional(
    spark: SparkSession, data_dir: str, *, feature: str = "education-num"
) -> DataFrame:
    """Scale an optional numeric feature. Missing values are imputed as 0 for both fitting and scaling."""
    spec = replace(CENSUS, optional_numeric=(feature,))
    column = column_name(feature)
    parsed = parse_lines(_read_census_lines(spark, data_dir), spec).withColumn(
        "was_missing", isnull(column)
    )
    scaler = FeatureTransform(replace(spec, numeric=(), categories=())).fit(
        _filter_dataset(parsed, "train")
    )
    return scaler.transform(parsed).select("line_id", "dataset", "was_missing", column)


def census_unseen_buckets(
    spark: SparkSession, data_dir: str, *, buckets: int = 8
) -> DataFrame:
    """Return the id of each distinct test token, hashing out-of-vocabulary tokens into multiple buckets."""
    parsed = _load_parsed_lines(spark, data_dir)
    transform = _fit_transform(parsed)
    vocab_df = transform.tokens.select(
        "feature", "token", col("token_id").alias("known_id")
    )
    vocab_sizes = create_map(
        *(
            lit(x)
            for name, size in transform.sizes.items()
            for x in (name, size.num_tokens)
        )
    )
    token_id = coalesce(
        "known_id",
        vocabulary.oov_token_id("token", vocab_sizes[col("feature")], buckets),
    )
    return (
        vocabulary.feature_statistics(
            _filter_dataset(parsed, "test"), [], CENSUS.categories
        )
        .join(vocab_df, ["feature", "token"], "left")
        .select("feature", "token", "num_rows", "known_id", token_id.alias("token_id"))
    )


def census_test_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the test data falls outside each feature's training range or vocabulary."""
    return vocabulary.coverage(
        _load_parsed_lines(spark, data_dir), CENSUS.numeric, CENSUS.categories
    )


def _preprocess_validated(
    validated_df: DataFrame, output_dir: str, spec: FeatureSpec
) -> DataFrame:
    valid_df = select_valid_lines(validated_df)
    transform, _ = run_concurrently(
        validated_df.sparkSession,
        [
            lambda: fit_and_save(valid_df, output_dir, spec),
            lambda: _quarantine_rejected_lines(validated_df, output_dir),
        ],
    )
    return _write_examples(valid_df, transform, output_dir)


def _write_examples(
    df: DataFrame, transform: FittedTransform, output_dir: str
) -> DataFrame:
    encoded_df = transform.transform(df)
    # An empty training split leaves no range to scale by. Examples cannot store nulls, so fill them with NaN.
    examples_df = encoded_df.fillna(
        math.nan, [column_name(name) for name in transform.spec.scaled]
    )
    ExampleStore(df.sparkSession, output_dir).write(
        examples_df, transform.schema, mode=col("dataset")
    )
    return encoded_df


def _read_census_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).for_costly_rows("census_lines", "line_id")


def _filter_dataset(df: DataFrame, dataset: str) -> DataFrame:
    return df.where(col("dataset") == dataset)


def _load_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(_read_census_lines(spark, data_dir), CENSUS)


def _fit_transform(parsed: DataFrame) -> FittedTransform:
    return FeatureTransform(CENSUS).fit(_filter_dataset(parsed, "train"))


def _quarantine_rejected_lines(validated_df: DataFrame, output_dir: str) -> DataFrame:
    return save_table(
        rejected_lines(validated_df), f"{output_dir}/rejected_lines", mode="overwrite"
    )
