"""Scalers and vocabularies that are fitted on training data and then applied unchanged to any dataset."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial
from urllib.parse import quote

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    octet_length,
    when,
)

from footcast.feature_spec import FeatureSpec
from footcast.functions.numbers import scale_min_max, total
from footcast.functions.text import clean_label, label_index, one_hot, strip_token
from footcast.operators import vocabulary
from footcast.operators.vocabulary import VocabularySize
from footcast.runtime import (
    ScratchSpace,
    collect_bounded,
    materialize,
    run_concurrently,
    save_table,
)
from footcast.sources.storage import Storage
from footcast.sources.tfrecord.schema import SCHEMA_FILE, ExampleSchema, column_name

_STATE_FILE = "transform.json"
_TOKEN_TABLE = "tokens"
_TOKEN_FILES = "vocabularies"
_TOKEN_SCHEMA = "feature string, token string, token_id bigint, num_rows bigint"


class FeatureTransform(Estimator):
    """Fits the ranges and vocabularies of a ``FeatureSpec`` in one pass, collecting only one row per feature."""

    def __init__(self, spec: FeatureSpec) -> None:
        super().__init__()
        self.spec = spec

    def _fit(self, train_df: DataFrame) -> FittedTransform:
        spec = self.spec
        statistics = vocabulary.feature_statistics(
            _preprocess_features(train_df, spec), spec.scaled, spec.categories
        )
        statistics = materialize(statistics, "feature-statistics")
        summary = statistics.groupBy("feature").agg(
            F.min("min_value"),
            F.max("max_value"),
            count("token"),
            total(octet_length("token")),
        )
        ranges = dict.fromkeys(spec.scaled, (None, None))
        sizes = dict.fromkeys(spec.categories, VocabularySize())
        for name, min_value, max_value, num_tokens, num_bytes in collect_bounded(
            summary, len(spec.fields), "features"
        ):
            if name in ranges:
                ranges[name] = (min_value, max_value)
            else:
                sizes[name] = VocabularySize(num_tokens, num_bytes)
        tokens = vocabulary.rank_tokens(
            statistics.dropna(subset="token"), _max_vocabulary_size(sizes)
        )
        return FittedTransform(spec, ranges, sizes, tokens)


class FittedTransform(Model):
    """Encodes the feature columns of a DataFrame; other columns pass through."""

    def __init__(
        self,
        spec: FeatureSpec,
        ranges: Mapping[str, tuple[float | None, float | None]],
        sizes: Mapping[str, VocabularySize],
        tokens: DataFrame,
    ) -> None:
        super().__init__()
        self.spec = spec
        self.ranges = ranges
        self.sizes = sizes
        self.tokens = tokens

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedTransform:
        """Load a saved transform. Raises ``FileNotFoundError`` if the save is incomplete or files are missing."""
        storage = Storage(spark)
        state = storage.read_json(f"{path}/{_STATE_FILE}")
        if not state["complete"]:
            raise FileNotFoundError(f"the transform in {path} was not saved to its end")
        sizes = {name: VocabularySize(*size) for name, size in state["sizes"].items()}
        missing = [] if storage.exists(f"{path}/{SCHEMA_FILE}") else [SCHEMA_FILE]
        for subdir, names in state["contents"].items():
            missing += [
                f"{subdir}/{name}"
                for name in sorted({*names} - {*storage.names(f"{path}/{subdir}")})
            ]
        if missing:
            raise FileNotFoundError(f"the transform in {path} lacks {missing}")
        tokens = spark.read.schema(_TOKEN_SCHEMA).parquet(f"{path}/{_TOKEN_TABLE}")
        return cls(FeatureSpec(**state["spec"]), state["ranges"], sizes, tokens)

    def save(self, path: str) -> None:
        """Save the ranges, the vocabularies as a table and as text files, and the output schema."""
        spark = self.tokens.sparkSession
        storage = Storage(spark)
        storage.write_json(f"{path}/{_STATE_FILE}", {"complete": False})
        tokens = save_table(self.tokens, f"{path}/{_TOKEN_TABLE}", mode="overwrite")
        FittedTransform(
            self.spec, self.ranges, self.sizes, tokens
        ).save_vocabulary_files(path)
        self.schema.save(storage, path)
        subdirs = [
            _TOKEN_TABLE,
            *(
                f"{_TOKEN_FILES}/{name}"
                for name in storage.names(f"{path}/{_TOKEN_FILES}")
            ),
        ]
        manifest = {name: storage.names(f"{path}/{name}") for name in subdirs}
        state = {
            "spec": asdict(self.spec),
            "ranges": self.ranges,
            "sizes": self.sizes,
            "contents": manifest,
        }
        storage.write_json(f"{path}/{_STATE_FILE}", {"complete": True, **state})

    def save_vocabulary_files(self, path: str) -> None:
        """Write each vocabulary to a single file in ``vocabularies/feature=<name>``, one token per line in ID order.

        Tasks write shards of consecutive IDs that are then concatenated, so no task has to hold a whole vocabulary.
        """
        spark = self.tokens.sparkSession
        names = list(self.sizes)
        storage = Storage(spark)
        shard_size = vocabulary.MAX_TOKENS_PER_TASK
        feature_idx = (
            array_position(lit(names).cast("array<string>"), col("feature")) - 1
        )
        sharded = self.tokens.withColumn(
            "run", concat_ws("-", feature_idx, floor(col("token_id") / shard_size))
        )
        lines = (
            sharded.repartition("run")
            .sortWithinPartitions("run", "token_id")
            .select("run", "token")
        )
        with ScratchSpace() as scratch:
            parts_dir = scratch.folder(spark, "vocabulary-parts")
            lines.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
                "run"
            ).text(parts_dir)

            def merge_shards(index: int, name: str) -> None:
                shards = [
                    f"{parts_dir}/run={index}-{i}"
                    for i in range(-(-self.sizes[name].num_tokens // shard_size))
                ]
                files = (
                    f"{shard}/{file}"
                    for shard in shards
                    for file in storage.names(shard)
                )
                storage.concatenate(
                    files,
                    f"{path}/{_TOKEN_FILES}/feature={quote(name, safe='')}/part-00000.txt",
                )

            run_concurrently(
                spark,
                [
                    partial(merge_shards, index, name)
                    for index, name in enumerate(names)
                ],
            )

    @property
    def schema(self) -> ExampleSchema:
        return self.spec.example_schema(
            {name: size.num_tokens for name, size in self.sizes.items()}
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        spec = self.spec
        label = column_name(self.spec.label)
        encoded = {
            feature.column: col(feature.column).cast(feature.spark_type)
            for feature in spec.unchanged
        }
        if spec.classes:
            encoded[label] = one_hot(
                label_index(clean_label(label), spec.classes), len(spec.classes)
            )
        for name, bounds in self.ranges.items():
            min_value, max_value = (lit(bound).cast("double") for bound in bounds)
            encoded[column_name(name)] = scale_min_max(
                col(column_name(name)), min_value, max_value
            ).cast("float")
        df = _preprocess_features(df, spec).withColumns(encoded)
        for name, size in self.sizes.items():
            tokens = self.tokens.where(col("feature") == name)
            df = vocabulary.apply_vocabulary(
                df, column_name(name), tokens, size, spec.unseen_buckets
            )
        return df


def _preprocess_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Strip tokens and fill missing values. Applied before both fitting and encoding."""
    exprs = {
        column: strip_token(column) for column in map(column_name, spec.categories)
    }
    if spec.missing_token is not None:
        exprs = {
            column: when(token != "", token).otherwise(spec.missing_token)
            for column, token in exprs.items()
        }
    exprs |= {
        column: coalesce(column, lit(0.0))
        for column in map(column_name, spec.optional_numeric)
    }
    return df.withColumns(exprs)


def _max_vocabulary_size(sizes: Mapping[str, VocabularySize]) -> int:
    return max((size.num_tokens for size in sizes.values()), default=0)
