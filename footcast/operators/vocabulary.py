"""Feature statistics and vocabularies that map tokens to ids.

Cardinality can range from a few tokens to a long tail of billions, so ranking and lookup both check the vocabulary
size and switch strategy for large vocabularies.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    concat,
    count,
    count_if,
    desc,
    isnull,
    lit,
    octet_length,
    pmod,
    stack,
    when,
    xxhash64,
)

from footcast.functions.numbers import total
from footcast.operators.ranking import number_in_one_task, number_in_ranges
from footcast.runtime import create_local_dataframe, materialize
from footcast.sources.tfrecord.schema import column_name

MAX_TOKENS_PER_TASK = 1_000_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Per-entry overhead in a broadcast table, and the maximum size of a token broadcast from a large vocabulary.
_ENTRY_BYTES = 64
_SHORT_TOKEN_BYTES = 192


class VocabularySize(NamedTuple):
    num_tokens: int = 0
    num_bytes: int = 0


def feature_values(
    df: DataFrame, numeric: Sequence[str], categories: Sequence[str], *keep: str
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the feature name and either its ``number`` or ``token``."""
    null_number = lit(None).cast("double")
    null_token = lit(None).cast("string")
    values = [
        (name, F.col(column_name(name)).cast("double"), null_token) for name in numeric
    ]
    values += [(name, null_number, F.col(column_name(name))) for name in categories]
    stacked = stack(
        lit(len(values)),
        *(col for name, *value_cols in values for col in (lit(name), *value_cols)),
    )
    return df.select(*keep, stacked.alias("feature", "number", "token"))


def feature_statistics(
    df: DataFrame, numeric: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Compute the range of each numeric feature and the token counts of each categorical feature in a single pass."""
    return (
        feature_values(df, numeric, categories)
        .groupBy("feature", "token")
        .agg(
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            count("*").alias("num_rows"),
        )
    )


def fit_ranges(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Return the minimum, maximum and row count, with one row per feature even if the input is empty."""
    features_df = create_local_dataframe(
        df.sparkSession, "feature string", feature=list(numeric)
    )
    return (
        features_df.join(feature_statistics(df, numeric, []), "feature", "left")
        .drop("token")
        .fillna(0, "num_rows")
    )


def rank_tokens(counts_df: DataFrame, max_vocab_size: int) -> DataFrame:
    """Add a zero-based ``token_id`` per feature by descending frequency, breaking ties by descending byte order.

    ``max_vocab_size`` is the number of tokens in the highest-cardinality feature.
    """
    rank_fn = (
        number_in_one_task
        if max_vocab_size <= MAX_TOKENS_PER_TASK
        else number_in_ranges
    )
    ranked_df = rank_fn(
        counts_df, "feature", [desc("num_rows"), desc("token")], "token_id"
    )
    return ranked_df.select("feature", "token", "token_id", "num_rows")


def oov_token_id(token: Column | str, num_tokens: Column | int, buckets: int) -> Column:
    """Deterministically hash an out-of-vocabulary token to one of the ``buckets`` ids following the vocabulary."""
    return lit(num_tokens) + pmod(xxhash64(token), lit(buckets))


def apply_vocabulary(
    df: DataFrame, column: str, tokens: DataFrame, size: VocabularySize, buckets: int
) -> DataFrame:
    """Replace a column's tokens with their ids from ``tokens``, the vocabulary of a single feature.

    A small vocabulary is broadcast in full. For a large one, only as many frequent tokens as are guaranteed to fit are
    broadcast. These hot keys would cause skew, so their rows get a salted key in the join for the remaining tokens.
    """
    token = F.col(column)
    ids_df = tokens.select(F.col("token").alias(column), F.col("token_id").alias("_id"))
    if size.num_bytes + size.num_tokens * _ENTRY_BYTES <= MAX_BROADCAST_BYTES:
        joined_df = df.join(broadcast(ids_df), column, "left")
        known_id = F.col("_id")
    else:
        head_size = MAX_BROADCAST_BYTES // (_ENTRY_BYTES + _SHORT_TOKEN_BYTES)
        in_head = (F.col("_id") < head_size) & (
            octet_length(token) <= _SHORT_TOKEN_BYTES
        )
        tail_key = concat(lit("="), token)
        salted_key = xxhash64(*df.columns).cast("string")
        joined_df = (
            df.join(broadcast(ids_df.where(in_head)), column, "left")
            .withColumn("_key", coalesce(when(isnull("_id"), tail_key), salted_key))
            .join(
                ids_df.where(~in_head).select(
                    tail_key.alias("_key"), F.col("_id").alias("_tail_id")
                ),
                "_key",
                "left",
            )
        )
        known_id = coalesce("_id", "_tail_id")
    token_id = coalesce(known_id, oov_token_id(token, size.num_tokens, buckets)).alias(
        column
    )
    return joined_df.select(
        *(token_id if name == column else name for name in df.columns)
    )


def coverage(
    df: DataFrame, numeric: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Count the test rows and distinct test values outside each feature's training range or vocabulary."""
    is_train = F.col("dataset") == "train"
    values_df = materialize(
        feature_values(df, numeric, categories, "dataset")
        .groupBy("feature", "number", "token")
        .agg(
            bool_or(is_train).alias("in_train"), count_if(~is_train).alias("test_rows")
        ),
        "feature-values",
    )
    bounds = F.min("number").alias("low"), F.max("number").alias("high")
    ranges_df = values_df.where("in_train").groupBy("feature").agg(*bounds)
    is_uncovered = ~coalesce(
        F.col("number").between(F.col("low"), F.col("high")), "in_train"
    )
    features_df = create_local_dataframe(
        df.sparkSession, "feature string", feature=[*numeric, *categories]
    )
    return (
        values_df.join(broadcast(ranges_df), "feature", "left")
        .unionByName(features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            total("test_rows").alias("test_rows"),
            total("test_rows", is_uncovered).alias("uncovered_rows"),
            count_if(is_uncovered).alias("uncovered_values"),
        )
    )
