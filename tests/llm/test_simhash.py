"""Tests for SimHash fingerprints and both near-duplicate searches, against per-bit and all-pairs references."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from footcast.llm import components, fingerprints, near_dedup, queries
from footcast.llm.components import connected_components
from footcast.llm.simhash import to_signed_long
from footcast.runtime import ScratchSpace
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_same_rows,
    documents,
    generate_text,
    with_edge_case_rows,
    words,
)
from tests.support import (
    make_dataframe,
    physical_plan,
    collect_sorted_rows,
    read_table_rows,
)

BASE_TEXT = generate_text(0, 900)
ROWS = with_edge_case_rows(
    [
        (n, f"{BASE_TEXT} {generate_text(n, n % 7)}" if n % 2 else generate_text(n, 40))
        for n in range(1, 40)
    ]
)


def weighted_simhash(weights):
    hashes = [
        (xxhash.xxh64_intdigest(term, 42), weight) for term, weight in weights.items()
    ]
    return to_signed_long(
        sum(
            1 << bit
            for bit in range(64)
            if sum(w if h >> bit & 1 else -w for h, w in hashes) > 0
        )
    )


def count_shingles(tokens, size):
    return Counter(
        " ".join(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
        if tokens
    )


def reference_fingerprint(text):
    return weighted_simhash(
        count_shingles(words((text or "").encode().lower().decode()), 3)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def partition(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return set(groups.values())


def make_clustered_fingerprints():
    """Generate fingerprints from random walks that flip one to five bits per step, plus a dense cluster around 0."""
    rng = random.Random(2)
    simhashes = {0, -1, -(2**63)}
    for simhash in (rng.getrandbits(64) for _ in range(12)):
        for _ in range(25):
            simhash ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            simhashes.add(to_signed_long(simhash))
    dense_cluster = {
        to_signed_long(
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        )
        for _ in range(150)
    }
    return sorted(simhashes | dense_cluster)


def expected_groups(rows):
    simhashes = [reference_fingerprint(row[1]) for row in rows]
    edges = [
        pair for pair in combinations(set(simhashes), 2) if hamming_distance(*pair) <= 3
    ]
    return [
        [(row, simhash) for row, simhash in zip(rows, simhashes) if simhash in group]
        for group in partition(simhashes, edges)
    ]


def expected_components(rows):
    return [
        (
            row[0],
            simhash,
            min((other[0] for other, _ in group if other[0] is not None), default=None),
        )
        for group in expected_groups(rows)
        for row, simhash in group
    ]


@pytest.mark.parametrize(
    ("radius", "max_variants"), [(0, 2**22), (2, 2**22), (3, 30_000), (4, 2**22)]
)
def test_ball_hashing_components_match_all_pairs_search(
    spark, monkeypatch, radius, max_variants
):
    monkeypatch.setattr(near_dedup, "MAX_GROUP_VARIANTS", max_variants)
    simhashes = make_clustered_fingerprints()
    with ScratchSpace() as scratch:
        df = make_dataframe(
            spark, "fingerprint bigint", [(simhash,) for simhash in simhashes]
        )
        pairs = collect_sorted_rows(
            near_dedup.find_near_duplicate_edges(df, radius, scratch)
        )
    assert partition(simhashes, pairs) == partition(
        simhashes,
        (p for p in combinations(simhashes, 2) if hamming_distance(*p) <= radius),
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *((n, n + 1) for n in range(120)),
        *((1000, n) for n in range(1001, 1200)),
        (7, 6),
        (5000, 5000),
    ]
    with ScratchSpace() as scratch:
        labels = collect_sorted_rows(
            connected_components(
                make_dataframe(spark, "a bigint, b bigint", edges), scratch
            )
        )
    assert [node for node, _ in labels] == [*range(121), *range(1000, 1200)]
    assert (
        len({(node < 1000, label) for node, label in labels})
        == len({label for _, label in labels})
        == 2
    )


def test_physical_plan_stays_small_for_long_chain(spark):
    with ScratchSpace() as scratch:
        labels_df = connected_components(
            make_dataframe(
                spark, "a bigint, b bigint", [(n, n + 1) for n in range(5000)]
            ),
            scratch,
        )
        assert physical_plan(labels_df).count("Join") <= 2
        assert [
            size
            for _, size in collect_sorted_rows(labels_df.groupBy("component").count())
        ] == [5001]


def test_connected_components_span_multiple_edge_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "BLOCK_EDGES", 16)
    rng = random.Random(3)
    nodes = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(to_signed_long(rng.getrandbits(64)) for _ in range(600)),
    ]
    edges = [
        *zip(nodes[:80], nodes[1:]),
        *(tuple(rng.sample(nodes, 2)) for _ in range(300)),
    ]
    with ScratchSpace() as scratch:
        labels = collect_sorted_rows(
            connected_components(
                make_dataframe(spark, "a bigint, b bigint", edges), scratch
            )
        )
    groups = {
        label: frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    connected_nodes = {node for edge in edges for node in edge}
    assert set(groups.values()) == partition(connected_nodes, edges) and len(
        labels
    ) == len(connected_nodes)
    assert all(label in group for label, group in groups.items())


def test_groups_near_duplicates_with_edge_case_rows(spark):
    assert_same_rows(
        near_dedup.near_duplicate_groups(documents(spark, ROWS)),
        expected_components(ROWS),
    )


def test_dedup_keeps_exactly_one_row_per_group(spark):
    groups = [[row for row, _ in group] for group in expected_groups(ROWS)]
    canonical_rows = [
        min(group, key=lambda row: (row[0] is None, row[0])) for group in groups
    ]
    extra = ("extra",) * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        near_dedup.drop_near_duplicates(documents(spark, ROWS)),
        [(*row, *extra) for row in canonical_rows],
    )


def test_deduplicates_repeated_canonical_non_canonical_and_null_id_rows(spark):
    canonical_row = (1, BASE_TEXT)
    null_id_row = (None, generate_text(1, 40))
    unique_row = (3, generate_text(2, 40))
    rows = [
        *[canonical_row] * 50,
        *[(2, BASE_TEXT)] * 2,
        *[null_id_row] * 2,
        *[(None, None)] * 2,
        unique_row,
    ]
    deduped_df = near_dedup.drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [canonical_row, null_id_row, unique_row, (None, None)],
    )


def test_job_returns_fingerprints_as_hex(spark, sample):
    expected = expected_components(read_table_rows(sample, "documents"))
    assert_same_rows(
        queries.near_duplicates(spark, sample),
        [(n, f"{simhash % 2**64:016x}", c) for n, simhash, c in expected],
    )


def test_terms_are_weighted_by_length_and_capped_count(spark):
    def compute_weighted_fingerprint(text):
        counts = count_shingles(words((text or "").lower()), 2)
        return weighted_simhash(
            {
                term: min(len(term), fingerprints.MAX_TERM_LENGTH) * min(n, 3)
                for term, n in counts.items()
            }
        )

    result = fingerprints.fingerprint_documents(documents(spark, ROWS))
    assert_same_rows(
        result, [(doc_id, compute_weighted_fingerprint(text)) for doc_id, text in ROWS]
    )
    assert physical_plan(result).count("sort_array") == 1


@pytest.mark.parametrize(
    ("radius", "blocks", "tile_size"), [(3, 6, 256), (3, 4, 8), (5, 7, 16)]
)
def test_block_tables_find_all_fingerprints_within_hamming_radius(
    spark, monkeypatch, radius, blocks, tile_size
):
    monkeypatch.setattr(fingerprints, "TILE_SIZE", tile_size)
    distinct = make_clustered_fingerprints()
    simhashes = [*distinct, *[0] * 200]
    df = make_dataframe(
        spark, "fingerprint bigint", [(simhash,) for simhash in (*simhashes, None)]
    )
    expected_neighbours = {
        simhash: [
            other
            for other in distinct
            if 0 < hamming_distance(simhash, other) <= radius
        ]
        for simhash in distinct
    }
    neighbours_df = fingerprints.find_fingerprint_neighbours(df, radius, blocks).drop(
        "neighbour_rows"
    )
    assert collect_sorted_rows(neighbours_df) == [
        row for row in expected_neighbours.items() if row[1]
    ]

    counts_df = fingerprints.count_near_documents(df, radius, blocks)
    expected_counts = [
        (
            simhash,
            sum(hamming_distance(simhash, other) <= radius for other in simhashes) - 1,
        )
        for simhash in simhashes
    ]
    assert_same_rows(counts_df, [*expected_counts, (None, None)])
    assert not any(
        operator in physical_plan(neighbours_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
