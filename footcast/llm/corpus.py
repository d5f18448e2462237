"""Corpus table schemas, and helpers for reading the tables and joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    xxhash64,
)

from footcast.runtime import parallelism, repartition_for_compute
from footcast.sources.storage import Storage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key: rows that match on both columns are duplicates. ``doc_id`` alone may be null or non-unique.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_MAX_DOC_ID = 2**63 - 1
_MIN_TASK_BYTES = 4 * 2**20
_SMALL_TABLE_BYTES = 2**19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema, repartitioning if its files are too small for full parallelism."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    needs_repartition = (
        _SMALL_TABLE_BYTES
        < Storage(spark).size(path)
        < parallelism(spark) * _MIN_TASK_BYTES
    )
    return repartition_for_compute(df, df.columns[0]) if needs_repartition else df


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, replacing null text with an empty string."""
    text = col("text").cast("string")
    return documents.select(
        col("doc_id").cast("bigint"),
        xxhash64(text).alias("text_hash"),
        coalesce(text, lit("")).alias("text"),
    )


def doc_id_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def keep_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``DOCUMENT_KEY`` is in ``keys_df``."""
    return _join_on_document_key(documents, keys_df, "left_semi")


def drop_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``DOCUMENT_KEY`` is not in ``keys_df``."""
    return _join_on_document_key(documents, keys_df, "left_anti")


def apply_results(
    documents: DataFrame,
    results: DataFrame,
    keep: Column | bool = True,
    **columns: Column,
) -> DataFrame:
    """Left join ``results``, which must be unique on ``DOCUMENT_KEY``, to the documents and add or replace columns.

    ``columns`` and the ``keep`` filter can reference ``document.*`` and ``result.*`` (null for unmatched rows).
    """
    input_columns = {
        name.lower(): col(f"document.`{name.replace('`', '``')}`")
        for name in documents.columns
    }
    output_columns = input_columns | {
        name: column.alias(name) for name, column in columns.items()
    }
    return (
        _join_on_document_key(documents, results, "left")
        .where(lit(keep))
        .select(*output_columns.values())
    )


def _join_on_document_key(
    documents: DataFrame, results: DataFrame, how: str
) -> DataFrame:
    same_id = col("document.doc_id").eqNullSafe(col("result.doc_id"))
    same_text = xxhash64(col("document.text").cast("string")) == col("result.text_hash")
    return documents.alias("document").join(
        results.alias("result"), same_id & same_text, how
    )
