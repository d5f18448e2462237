"""Jobs that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size

from footcast.llm import simhash
from footcast.llm.chunked_bpe import encode_documents
from footcast.llm.corpus import in_fold, read_table, split_words
from footcast.llm.decontamination import flag_contaminated
from footcast.llm.language_id import fit_language_classifier
from footcast.llm.lm_scoring import fit_corpus_model
from footcast.llm.near_dedup import near_duplicate_groups
from footcast.llm.quality import fit_quality_model, score_quality
from footcast.llm.substring_dedup import remove_repeated_spans
from footcast.llm.token_files import read_token_files, write_token_files
from footcast.runtime import ScratchSpace, new_output_dir


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Export documents to token files, then read them back and return each document's offset, length and checksum."""
    export_dir = output_dir or new_output_dir(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"), export_dir, end_id, tokenizer_path
    )
    exported = read_token_files(spark, export_dir, as_bytes=True)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Predict each document's probability of good quality, holding out a quarter of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_span_removal(
    spark: SparkSession, data_dir: str, min_words: int = 20
) -> DataFrame:
    """Remove repeated spans and return each document's total and removed word counts and remaining-word digest."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"), min_words)
    normalized_text = concat_ws(" ", split_words(col("text")))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path, decode=True
    )
    return encoded.select("doc_id", *round_trip_digests())


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", simhash.as_hex(col("fingerprint")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    predictions = fit_language_classifier(documents.where(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus model and a unigram baseline, holding out a fifth."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 1)
    with ScratchSpace() as scratch:
        model = fit_corpus_model(documents.where(~held_out), keep_in=scratch)
        scores = model.score(documents.where(held_out), with_training=True)
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def round_trip_digests() -> list[Column]:
    """Return columns for ``n_tokens`` and the SHA-256 of the space-separated decimal ``ids`` and of ``decoded``."""
    return [
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
