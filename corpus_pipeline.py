"""Five-stage pipeline that converts raw documents to token IDs.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its output is
materialized before the next stage starts, so an executor failure only requires retrying in-flight tasks. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from footcast.llm.chunked_bpe import encode_documents
from footcast.llm.corpus import read_table
from footcast.llm.decontamination import drop_contaminated
from footcast.llm.language_id import fit_language_classifier
from footcast.llm.near_dedup import drop_near_duplicates
from footcast.llm.queries import round_trip_digests
from footcast.llm.substring_dedup import drop_repeated_text
from footcast.runtime import (
    ScratchSpace,
    materialize,
    releasing_shuffles,
    releasing_tables,
)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likely written in one of the corpus's labelled languages.

    Documents whose text is null or contains no letters are dropped. Unlabelled documents are classified as usual.
    """
    return fit_language_classifier(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans after their first occurrence, and drop documents that lose all their words as a result."""
    return drop_repeated_text(docs, min_words=20).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the IDs and decoded text. Null text has no IDs."""
    return encode_documents(docs, decode=True).select(
        "doc_id", *round_trip_digests(), "ids"
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each intermediate table is deleted once the next one is written."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ScratchSpace() as scratch, releasing_shuffles(spark):
        for name, stage in filter_stages:
            with scratch.pop_all(), releasing_tables():
                docs = scratch.table(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
