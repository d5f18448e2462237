"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``d`` if and only if some *variant* is within ``ceil(d / 2)`` of one and
``floor(d / 2)`` of the other. Each fingerprint therefore emits all variants within half the distance, and matches are
found as collisions on those variants.

At distance 3, each fingerprint has 2,081 variants. They are shuffled by bit prefix, and all of a fingerprint's variants
with the same prefix are represented by one row, a *stem*, which is expanded after the shuffle. Prefixes with too many
variants are lengthened until they fit the limit, which also splits the skewed buckets of large near-duplicate clusters.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    translate,
    xxhash64,
)

from footcast.llm import simhash
from footcast.llm.arrays import run_starts
from footcast.llm.components import connected_components
from footcast.llm.corpus import (
    DOCUMENT_KEY,
    drop_documents,
    doc_id_sort_key,
    keep_documents,
    select_texts,
    split_words,
)
from footcast.runtime import (
    ScratchSpace,
    broadcast_if_small,
    materialize,
    releasing_shuffles,
    union_by_name,
)

MAX_GROUP_VARIANTS = 2**22

_FIRST_BITS = 8
_MORE_BITS = 4
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in the connected component) per row.

    A fingerprint is the bitwise majority of the XXH64 hashes of a text's ASCII-lowercased shingles. A text with fewer
    than ``shingle_words`` words is a single shingle. Null texts and texts without words have fingerprint 0 and are
    matched normally. Duplicate rows are preserved. ``component_id`` is null only if no document in the group has an ID.
    """
    groups_df = _build_duplicate_groups(documents, shingle_words, max_distance)
    exploded_df = groups_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group: the smallest ID (nulls last), then the smallest text hash.

    Other columns pass through. Only exact duplicates, with the same ID and text, go through ``dropDuplicates``.
    """
    groups_df = _build_duplicate_groups(documents, shingle_words, max_distance)
    unique_df = drop_documents(documents, groups_df.where("NOT is_first OR copies > 1"))
    if (exact_duplicates_df := groups_df.where("is_first AND copies > 1")).isEmpty():
        return unique_df
    return unique_df.union(
        keep_documents(documents, exact_duplicates_df).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints verified to be within ``max_distance``.

    Fingerprints that collide on a variant are each paired with one nearby representative. This yields the same
    connected components as emitting every pair within the distance.
    """
    radius, suffix_bits = (max_distance + 1) // 2, simhash.BITS
    stems_df = fingerprints.select("fingerprint", col("fingerprint").alias("stem"))
    finalized_dfs = []
    while True:
        step_bits = _MORE_BITS if finalized_dfs else _FIRST_BITS
        suffix_bits -= step_bits
        flip_masks = [
            [
                simhash.to_signed_long(int(mask) << suffix_bits)
                for mask in _hamming_ball_masks(step_bits, remaining)
            ]
            for remaining in range(radius + 1)
        ]
        stems_df = stems_df.withColumn(
            "flip",
            explode(_lookup_by_remaining_flips(radius, flip_masks, "array<bigint>")),
        )
        stems_df = stems_df.select(
            "fingerprint", col("stem").bitwiseXOR(col("flip")).alias("stem")
        )
        stems_df = stems_df.withColumns(
            {"free": lit(suffix_bits), "lead": shiftrightunsigned("stem", suffix_bits)}
        )

        variant_counts = [
            sum(comb(suffix_bits, n_flipped) for n_flipped in range(remaining + 1))
            for remaining in range(radius + 1)
        ]
        bucket_sizes_df = stems_df.groupBy("lead").agg(
            F.sum(_lookup_by_remaining_flips(radius, variant_counts, "bigint")).alias(
                "load"
            )
        )
        skewed_df = scratch.table(
            bucket_sizes_df.where(
                (col("load") > MAX_GROUP_VARIANTS) & lit(suffix_bits > 0)
            ),
            "crowded",
        )
        if not (n_skewed := skewed_df.count()):
            break
        skewed_df = broadcast_if_small(skewed_df, n_skewed)
        finalized_dfs.append(stems_df.join(skewed_df, "lead", "left_anti"))
        stems_df = stems_df.join(skewed_df, "lead", "left_semi")

    buckets = union_by_name([*finalized_dfs, stems_df]).groupBy("free", "lead")
    pairs_df = buckets.applyInArrow(
        lambda group: _find_variant_collisions(group, max_distance),
        "a bigint, b bigint",
    )
    return pairs_df.where(simhash.hamming_distance(col("a"), col("b")) <= max_distance)


def _build_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Materialize one row per distinct document, with its ``copies`` count and whether it ``is_first`` in its group."""
    if shingle_words < 1 or not 0 <= max_distance <= 6:
        raise ValueError("a shingle needs a word, and the distance must be from 0 to 6")
    with ScratchSpace() as scratch, releasing_shuffles(documents.sparkSession):
        fingerprints_df = scratch.table(
            _compute_fingerprints(documents, shingle_words), "fingerprints"
        )
        distinct_df = scratch.table(
            fingerprints_df.select("fingerprint").distinct(), "distinct-fingerprints"
        )
        components_df = connected_components(
            find_near_duplicate_edges(distinct_df, max_distance, scratch), scratch
        )
        labelled_df = fingerprints_df.join(
            components_df.toDF("fingerprint", "label"), "fingerprint", "left"
        )
        labelled_df = scratch.table(
            labelled_df.withColumn("label", coalesce("label", "fingerprint")),
            "labelled",
        )
        sort_key = struct(doc_id_sort_key().alias("place"), "text_hash")
        canonical_df = labelled_df.groupBy("label").agg(
            F.min("doc_id").alias("component_id"), F.min(sort_key).alias("first")
        )
        # Materialize first: Spark only splits skewed join partitions if no aggregate shares the join's shuffle.
        groups_df = labelled_df.join(
            scratch.table(canonical_df, "firsts"), "label"
        ).withColumn("is_first", sort_key == col("first"))
        return materialize(groups_df.drop("label", "first"), "near-duplicates")


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    words, position = col("words"), col("at")
    lowercase_text = translate("text", _UPPER, _UPPER.lower())
    shingles_df = (
        select_texts(documents)
        .select(*DOCUMENT_KEY, split_words(lowercase_text).alias("words"))
        .withColumn("at", explode(simhash.shingle_starts(words, shingle_words)))
        .withColumn("hash", xxhash64(simhash.shingle(words, position, shingle_words)))
        .withColumn("weight", (size(words) > 0).cast("bigint"))
    )
    return simhash.aggregate_fingerprints(
        shingles_df, DOCUMENT_KEY, count_if(position == 0).alias("copies")
    )


def _lookup_by_remaining_flips(radius: int, values: list, value_type: str) -> Column:
    """Index ``values`` by the number of bit flips each stem has left within ``radius``."""
    remaining_flips = radius - simhash.hamming_distance(col("fingerprint"), col("stem"))
    return array(*(lit(value).cast(value_type) for value in values))[remaining_flips]


def _hamming_ball_masks(bits: int, radius: int) -> np.ndarray:
    """Return all bitmasks of width ``bits`` with at most ``radius`` bits set."""
    single_bit_masks = [1 << bit for bit in range(bits)]
    return np.array(
        [
            sum(subset)
            for n in range(radius + 1)
            for subset in combinations(single_bit_masks, n)
        ],
        np.int64,
    )


def _find_variant_collisions(group: pa.Table, max_distance: int) -> pa.Table:
    """Expand a group's stems into variants and return the colliding fingerprint pairs.

    Each variant's source fingerprint is paired with the smallest one within ``max_distance // 2`` of that variant.
    """
    fingerprints = group["fingerprint"].to_numpy()
    stems = group["stem"].to_numpy()
    n_flipped = np.bitwise_count((fingerprints ^ stems).view(np.uint64))
    get_suffix_masks = partial(_hamming_ball_masks, group["free"][0].as_py())

    def expand_stems(radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (
                fingerprints[n_flipped == n],
                stems[n_flipped == n, None] ^ get_suffix_masks(radius - n),
            )
            for n in range(radius + 1)
        ]

    build_side = expand_stems(max_distance // 2)
    join_keys = np.concatenate([variants.ravel() for _, variants in build_side])
    representatives = np.concatenate(
        [np.repeat(sources, variants.shape[1]) for sources, variants in build_side]
    )
    order = np.lexsort((representatives, join_keys))
    order = order[run_starts(join_keys[order])]
    join_keys = pd.Index(join_keys[order])
    representatives = representatives[order]
    pairs = []
    for sources, variants in expand_stems((max_distance + 1) // 2):
        match_indices = join_keys.get_indexer(variants.ravel())
        hits = np.flatnonzero(match_indices >= 0)
        pairs.append(
            pd.DataFrame(
                {
                    "a": sources[hits // variants.shape[1]],
                    "b": representatives[match_indices[hits]],
                }
            )
        )
    pairs_pdf = pd.concat(pairs)
    return pa.Table.from_pandas(
        pairs_pdf[pairs_pdf.a != pairs_pdf.b].drop_duplicates(), preserve_index=False
    )
