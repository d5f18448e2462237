"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from footcast.llm.arrays import hash_columns
from footcast.llm.tasks import Batches
from footcast.runtime import ScratchSpace, coalesce_for_write

BLOCK_EDGES = 2**18


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with a representative node of its ``component``.

    Each iteration ranks the nodes randomly and contracts each into the lowest-ranked of itself and its neighbours.
    This shrinks any graph, including long chains, by a constant fraction. Nodes connected within one block of edges
    are treated as neighbours. This saves iterations, each of which adds several jobs to track and a join to the query
    plan. Isolated nodes are their own components and are omitted. The result is backed by tables in ``scratch``.
    """
    edges = scratch.table(_normalize_edges(edges), "edges")
    mappings = []
    while n_edges := edges.count():
        mapping = _compute_contraction_mapping(
            coalesce_for_write(edges, n_edges), len(mappings)
        )
        mappings.append(
            scratch.table(coalesce_for_write(mapping, 2 * n_edges), "moves")
        )
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mappings[-1].toDF(endpoint, "moved"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("moved", endpoint)
            )
        edges = scratch.table(
            coalesce_for_write(_normalize_edges(edges), n_edges), "edges"
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        component = coalesce("final", "component").alias("component")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", component
        )
    return labels


def _compute_contraction_mapping(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the lowest-ranked node reachable within any single block, using this iteration's ranks."""
    block_edges = BLOCK_EDGES

    def contract_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_edges):
            endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
            # The hash is injective, so distinct nodes have distinct ranks.
            hashes = hash_columns(np.array([iteration]), endpoints).view(np.int64)
            ranks, first_indices, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = _find_local_components(len(ranks), *inverse.reshape(2, -1))
            yield pa.record_batch(
                {"node": nodes, "component": nodes[roots], "rank": ranks[roots]}
            )

    local_labels = edges.mapInArrow(
        contract_blocks, "node bigint, component bigint, rank bigint"
    )
    return local_labels.groupBy("node").agg(
        min_by("component", "rank").alias("component")
    )


def _iter_blocks(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows. The last table may be smaller."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= size:
            yield table.slice(0, size)
            table = table.slice(size)
        buffered = list(filter(len, table.to_batches()))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each node in ``range(n_nodes)``, using union-find."""
    parents = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        a, b = parents[a], parents[b]
        a, b = a[a != b], b[a != b]
    return parents


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order the endpoints so that ``a < b``, and deduplicate."""
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
