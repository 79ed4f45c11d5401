"""Group near-duplicates into connected components without shuffling every pair in a group."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callcycle.graph import connected_components
from callcycle.skew import salted_join
from callcycle.storage.scratch import keep

EDGE_SCHEMA = "node long, lower long"
EDGES_PER_TASK = 500_000


def find_local_components(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([first, second]), return_inverse=True)
    first, second = np.split(endpoints, 2)
    parents = np.arange(len(nodes))
    while len(first):
        np.minimum.at(parents, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[first] != parents[second]
        first = parents[first[roots_differ]]
        second = parents[second[roots_differ]]
    return nodes, nodes[parents]


def find_tile_components(
    rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`find_local_components` on an adjacency matrix between two lists of nodes.

    The first edge of each node is nearly always enough to connect a dense tile, so other edges are
    only materialized if their endpoints are still in different components.
    """
    linked_rows = adjacency.any(axis=1)
    linked_columns = adjacency.any(axis=0)
    rows, columns = rows[linked_rows], columns[linked_columns]
    if not len(rows):
        return find_local_components(rows, columns)
    adjacency = adjacency[linked_rows].compress(linked_columns, axis=1)
    first = np.append(rows, rows[adjacency.argmax(axis=0)])
    second = np.append(columns[adjacency.argmax(axis=1)], columns)
    nodes, roots = find_local_components(first, second)
    row_roots, column_roots = (
        roots[np.searchsorted(nodes, side)] for side in (rows, columns)
    )
    row_indices, column_indices = np.nonzero(
        adjacency & (row_roots[:, None] != column_roots)
    )
    return find_local_components(
        np.append(nodes, rows[row_indices]), np.append(roots, columns[column_indices])
    )


def build_spanning_edges(first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to at most one edge per node, preserving its connected components."""
    nodes, roots = find_local_components(first, second)
    return pa.record_batch(
        {"node": nodes[nodes != roots], "lower": roots[nodes != roots]}
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in materialized edges to ``lower``, its component's smallest node.

    Each task first contracts its edges locally, so few shuffle iterations are needed.
    """
    edges_per_task = EDGES_PER_TASK

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, edges_per_task):
            yield build_spanning_edges(
                table["node"].to_numpy(), table["lower"].to_numpy()
            )

    coalesced = edges.coalesce(max(1, math.ceil(edges.count() / edges_per_task)))
    return connected_components(
        keep(coalesced.mapInArrow(contract_edges, EDGE_SCHEMA), "contracted_edges")
    )


def with_component_id(members: DataFrame, id_column: str) -> DataFrame:
    """Replace ``root`` with ``component_id``, the smallest id among the rows sharing that root."""
    members = keep(members, "members")
    component_ids = members.groupBy("root").agg(F.min(id_column).alias("component_id"))
    return salted_join(members, component_ids, ["root"], [id_column]).drop("root")


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
