"""Weighted SimHash fingerprints and near-duplicate search using permuted block tables (Manku et al., 2007).

This module uses only built-in Spark functions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from footcast.llm import simhash
from footcast.llm.corpus import DOCUMENT_KEY, select_texts, apply_results, split_words
from footcast.runtime import materialize, hint_shuffle_join

MAX_TERM_LENGTH = 24
TILE_SIZE = 256


def fingerprint_documents(
    documents: DataFrame, term_words: int = 2, max_repeats: int = 3
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids.

    Texts are never truncated, and a tied vote leaves the bit unset. Other columns are ignored, and empty input returns
    no rows. See ``fingerprint_texts``.
    """
    fingerprints = fingerprint_texts(
        select_texts(documents), DOCUMENT_KEY, term_words, max_repeats
    )
    return apply_results(
        documents, fingerprints, fingerprint=col("result.fingerprint")
    ).select("doc_id", "fingerprint")


def fingerprint_texts(
    df: DataFrame, keys: Sequence[str], term_words: int = 2, max_repeats: int = 3
) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` of ``text`` for each key.

    A term is a lowercase shingle of ``term_words`` words, or all words of a shorter text. Its weight is its length
    (capped at ``MAX_TERM_LENGTH``) times its count (capped at ``max_repeats``). Longer terms are rarer, so this
    approximates IDF weighting while keeping fingerprints independent of the corpus. Null or blank text yields 0.
    """
    words = col("words")
    terms = col("terms")
    pos = col("at")
    term = col("term")
    starts = simhash.shingle_starts(words, term_words)
    sorted_terms = sort_array(
        transform(starts, lambda start: simhash.shingle(words, start, term_words))
    )
    exceeds_max_repeats = term.eqNullSafe(get(terms, pos - max_repeats))
    weight = when(exceeds_max_repeats, 0).otherwise(
        least(length(term), lit(MAX_TERM_LENGTH))
    )
    weighted_hashes = (
        df.select(*keys, split_words(lower(coalesce("text", lit("")))).alias("words"))
        .select(*keys, sorted_terms.alias("terms"))
        # Use posexplode_outer so that Spark does not recompute the terms to check that the array is non-empty.
        .select(*keys, terms, posexplode_outer(terms).alias("at", "term"))
        .select(
            *keys, xxhash64(term).alias("hash"), weight.cast("bigint").alias("weight")
        )
    )
    return simhash.aggregate_fingerprints(weighted_hashes, keys)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - simhash.hamming_distance(left, right) / simhash.BITS


def find_fingerprint_neighbours(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return each distinct ``fingerprint`` that has others within the Hamming radius, listing them in ``neighbours``.

    ``neighbour_rows`` is the number of input rows with a neighbouring fingerprint.

    Neighbours differ in at most ``radius`` blocks. Each combination of matching blocks gets a table keyed by their
    bits, and only fingerprints with the same key are compared. More blocks mean more tables with longer keys. Skewed
    keys are split into tiles to spread the comparisons across tasks. Nulls are ignored.
    """
    masks = lit(_table_masks(radius, blocks)).cast("array<bigint>")
    fingerprint = col("fingerprint")
    bucket_key = ["mask", "key"]
    row_counts = (
        fingerprints.where(fingerprint.isNotNull())
        .groupBy(fingerprint)
        .agg(F.count("*").alias("copies"))
    )
    entries = row_counts.withColumn("mask", explode(masks)).withColumn(
        "key", fingerprint.bitwiseAND(col("mask"))
    )
    shared_keys = materialize(
        entries.groupBy(bucket_key).count().where("count > 1"), "shared-keys"
    )
    # Spark's skew join handling applies only if no aggregate shares the join's shuffle, so materialise both tables.
    candidates = materialize(entries.join(shared_keys, bucket_key), "candidates")
    tiles = (
        candidates.withColumn("n_tiles", ceil(col("count") / TILE_SIZE))
        .groupBy(
            *bucket_key, "n_tiles", pmod(xxhash64(fingerprint), "n_tiles").alias("tile")
        )
        .agg(collect_list(struct(fingerprint, "copies")).alias("members"))
        .select(
            *bucket_key,
            "tile",
            explode(sequence(lit(0), col("n_tiles") - 1)).alias("other_tile"),
            "members",
        )
    )
    other_tiles = hint_shuffle_join(
        tiles.toDF(*bucket_key, "other_tile", "tile", "others")
    )

    def should_emit_pair(other: Column) -> Column:
        """Accept a pair within the radius only in the first table where it shares a key, to avoid duplicates."""
        diff_bits = fingerprint.bitwiseXOR(other.fingerprint)
        first_matching_mask = F.filter(
            masks, lambda mask: mask.bitwiseAND(diff_bits) == 0
        )[0]
        return bit_count(diff_bits).between(1, radius) & (
            first_matching_mask == col("mask")
        )

    n_rows = aggregate(
        "near.copies", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    return (
        tiles.join(other_tiles, [*bucket_key, "tile", "other_tile"])
        .select("mask", explode("members.fingerprint").alias("fingerprint"), "others")
        .groupBy(fingerprint)
        .agg(flatten(collect_list(F.filter("others", should_emit_pair))).alias("near"))
        .where(size("near") > 0)
        .select(
            fingerprint,
            sort_array("near.fingerprint").alias("neighbours"),
            n_rows.alias("neighbour_rows"),
        )
    )


def count_near_documents(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add ``n_near``, the number of other rows within the Hamming radius, including exact duplicates.

    Expects a materialised DataFrame with a ``fingerprint`` column.
    """
    neighbour_counts = find_fingerprint_neighbours(fingerprints, radius, blocks).select(
        "fingerprint", "neighbour_rows"
    )
    with_duplicates = neighbour_counts.union(fingerprints.select("fingerprint", lit(1)))
    totals = with_duplicates.groupBy("fingerprint").agg(
        (F.sum("neighbour_rows") - 1).alias("n_near")
    )
    return fingerprints.drop("n_near").join(
        materialize(totals, "near-counts"), "fingerprint", "left"
    )


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return each table's bitmask. Grouping by the masked bits is equivalent to grouping by the permuted prefix."""
    if not 0 <= radius < blocks <= simhash.BITS:
        raise ValueError(f"{blocks} blocks cannot serve a radius of {radius}")
    boundaries = [simhash.BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    return [
        simhash.to_signed_long(sum(key_masks))
        for key_masks in combinations(block_masks, blocks - radius)
    ]
