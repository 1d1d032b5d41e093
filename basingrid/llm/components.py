"""Connected components of an edge list, computed by graph contraction."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.kernels.batches import coalesce_batches
from basingrid.operators.joins import adaptive_join
from basingrid.schemas import build_columns_ddl
from basingrid.workspace import IterationCheckpoint, materialize_as_parquet

# Approximate number of edges that a task holds in memory at a time.
LINKS_PER_TASK = 500_000


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_leaf = nodes != nodes[parents]
    return nodes[is_leaf], nodes[parents][is_leaf]


def _find_local_roots(edges: DataFrame, task_links: int, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node in its task-local components, using random ranks."""
    # An odd multiplier permutes the 64-bit integers, and its modular inverse recovers the node ids.
    odd = random.Random(seed).getrandbits(64) | 1
    factor, inverse = np.array([odd, pow(odd, -1, 1 << 64)], np.uint64).view(np.int64)

    def find_candidate_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, task_links):
            for start in range(0, len(batch), task_links):
                endpoints = batch.slice(start, task_links).columns
                leaves, roots = reduce_to_star_edges(
                    *(col.to_numpy() * factor for col in endpoints)
                )
                nodes, ranks = (
                    np.append(ids, np.unique(roots)) for ids in (leaves, roots)
                )
                yield pa.record_batch(
                    [nodes * inverse, ranks * inverse, ranks], column_names
                )

    column_names = ["node", "root", "rank"]
    candidates = edges.mapInArrow(
        find_candidate_roots, build_columns_ddl(column_names, "bigint")
    )
    return candidates.groupBy("node").agg(F.min_by("root", "rank").alias("root"))


def _relabel_nodes(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    mapping = roots.select(F.col("node").alias(column), F.col("root").alias("renamed"))
    joined = adaptive_join(df, mapping, [column], "left", spread_by=[spread_by])
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")


def connected_components(
    edges: DataFrame, task_links: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for ``edges(a, b)``, where ``root`` is a component's representative.

    Every node with an edge to another node gets a row. In each iteration, tasks compute components
    over their local edges, and each node is contracted into the connected node with the lowest
    random rank. This shrinks the graph by at least a constant factor regardless of its diameter
    (Lacki et al., 2018), and the edges of high-degree nodes are combined before the shuffle.
    """
    mappings, checkpoint = [], IterationCheckpoint()
    edges = checkpoint.advance(edges.filter("a != b").select("a", "b"))
    while not edges.isEmpty():
        mappings.append(
            mapping := materialize_as_parquet(
                _find_local_roots(edges, task_links, len(mappings))
            )
        )
        edges = checkpoint.advance(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping, "b"), "b", mapping, "a")
            .filter("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = _relabel_nodes(mapping, "root", roots, "node")
    return roots.select("node", "root")
