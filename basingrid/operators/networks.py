"""Upstream totals, terminal nodes and spill levels for drainage networks stored as edge tables.

The ``by`` columns identify a network, and node IDs are local to it. A network of at most
``TASK_ROWS`` rows is solved in a single task. Larger ones are solved by pointer jumping: iterative
joins that double the distance each row covers and checkpoint the result. No task ever holds a large
network, and the number of iterations is logarithmic in the length of the longest flow path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.kernels.graphs import (
    Edges,
    accumulate_upstream,
    compute_spill_levels,
    trace,
)
from basingrid.operators.joins import adaptive_join, salted_join
from basingrid.workspace import IterationCheckpoint, materialize, materialize_as_parquet

TASK_ROWS = 2_000_000

# Sentinel ``next`` value for a node with no successor. Also represents the outside of the basin.
SINK_NODE = -1


def _solve_networks(
    rows: DataFrame,
    by: list[str],
    columns: Sequence[str],
    local_solver: Callable[[pa.Table], dict],
    distributed_solver: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Choose a solver for each network by size and run it. ``columns`` sets the output schema."""

    def solve_group(group):
        result = pa.table(local_solver(group))
        keys = group.select(by).take(np.zeros(result.num_rows, np.int64))
        return pa.table([*keys.columns, *result.columns], [*by, *result.column_names])

    def solve_locally(networks: DataFrame) -> DataFrame:
        return networks.groupBy(*by).applyInArrow(solve_group, schema)

    rows = materialize(rows)
    schema = rows.selectExpr(*by, *columns).schema.toNullable()
    large_networks = rows.groupBy(*by).count().filter(F.col("count") > TASK_ROWS)
    if large_networks.isEmpty():
        return solve_locally(rows)
    with_counts = adaptive_join(rows, large_networks, by, "left", spread_by=["node"])
    return solve_locally(with_counts.filter("count is null").drop("count")).unionByName(
        distributed_solver(with_counts.filter("count is not null").drop("count"), by)
    )


def _index_nodes(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted node IDs (``SINK_NODE`` first) and each row's source and target index."""
    endpoints = np.concatenate(
        [group["node"].to_numpy(), group["next"].to_numpy(), [SINK_NODE]]
    )
    nodes, index = np.unique(endpoints, return_inverse=True)
    return nodes, index[: group.num_rows], index[group.num_rows : -1]


def compute_upstream_totals(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``total`` of ``weight`` over each ``node`` and all nodes upstream of it.

    ``links`` has ``node``, ``next`` and ``weight``. A node may have several rows, of which at most
    one has a successor.
    """
    return _solve_networks(
        links,
        list(by),
        ["node", "weight as total"],
        _upstream_totals_local,
        _upstream_totals_distributed,
    )


def _upstream_totals_local(group: pa.Table) -> dict:
    nodes, source, target = _index_nodes(group)
    successor = np.full(nodes.size, -1)
    successor[source[target > 0]] = target[target > 0]
    total = accumulate_upstream(
        successor, np.bincount(source, group["weight"].to_numpy(), nodes.size)
    )
    return {"node": nodes[1:], "total": total[1:]}


def _upstream_totals_distributed(links: DataFrame, by: list[str]) -> DataFrame:
    checkpoint = IterationCheckpoint()
    while True:
        nodes = checkpoint.advance(
            links.groupBy(*by, "node").agg(
                F.max("next").alias("next"), F.sum("weight").alias("weight")
            )
        )
        active = nodes.filter(F.col("next") != SINK_NODE)
        if active.isEmpty():
            return nodes.selectExpr(*by, "node", "weight as total")
        successors = active.selectExpr(*by, "node as next", "next as onward")
        two_hop = salted_join(
            active, successors, [*by, "next"], "inner", spread_by=["node"]
        )
        links = (
            nodes.selectExpr(*by, "node", f"{SINK_NODE}L as next", "weight")
            .unionByName(
                active.selectExpr(
                    *by, "next as node", f"{SINK_NODE}L as next", "weight"
                )
            )
            .unionByName(
                two_hop.selectExpr(*by, "node", "onward as next", "0D as weight")
            )
        )


def find_terminal_nodes(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each ``node``, the summed ``length`` of its path and the other columns of its last node.

    ``links`` has one row per node, with ``node``, ``next``, ``length`` and any other columns.
    """
    attr_cols = [
        name for name in links.columns if name not in (*by, "node", "next", "length")
    ]

    def solve_local(group: pa.Table) -> dict:
        nodes, source, target = _index_nodes(group)
        node_to_row = np.full(nodes.size, -1)
        node_to_row[source] = np.arange(source.size)
        length = group["length"].to_numpy()
        terminal, distance = trace(node_to_row[target], length)
        terminal_attrs = {name: group[name].take(terminal) for name in attr_cols}
        return {
            "node": group["node"],
            "length": distance + length[terminal],
            **terminal_attrs,
        }

    def solve_distributed(rows: DataFrame, keys: list[str]) -> DataFrame:
        checkpoint = IterationCheckpoint()
        while not (active := rows.filter(F.col("next") != SINK_NODE)).isEmpty():
            paths = active.selectExpr(
                *keys, "node as start", "next as node", "length as walked"
            )
            extended = salted_join(
                paths, rows, [*keys, "node"], "inner", spread_by=["start"]
            )
            extended = extended.selectExpr(
                *keys, "start as node", "next", "walked + length as length", *attr_cols
            )
            finished = rows.filter(F.col("next") == SINK_NODE)
            rows = checkpoint.advance(finished.unionByName(extended).hint("rebalance"))
        return rows.drop("next")

    return _solve_networks(
        links, list(by), ["node", "length", *attr_cols], solve_local, solve_distributed
    )


def spill_levels(passes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the lowest water ``level`` at which each ``node`` is connected to ``SINK_NODE``.

    ``passes`` holds undirected edges between ``node`` and ``next``, each with a ``height``.
    """
    return _solve_networks(
        passes,
        list(by),
        ["node", "height as level"],
        _spill_levels_local,
        _spill_levels_distributed,
    )


def _spill_levels_local(group: pa.Table) -> dict:
    nodes, src, dst = _index_nodes(group)
    _, level, _ = compute_spill_levels(
        Edges(src, dst, group["height"].to_numpy()), nodes == SINK_NODE
    )
    return {"node": nodes[1:], "level": level[1:]}


def _spill_levels_distributed(passes: DataFrame, by: list[str]) -> DataFrame:
    """Contract each node's lowest edge (a Boruvka step), then recurse on the graph of pools.

    The contracted graph has at most half as many nodes, so it soon fits in a single task.
    """
    node_key = [*by, "node"]
    edge_cols = ["node", "next"]
    min_edges = materialize_as_parquet(
        passes.selectExpr(
            *by, "stack(2, node, next, next, node) as (node, next)", "height"
        )
        .filter(F.col("node") != SINK_NODE)
        .groupBy(*node_key)
        .agg(F.min(F.struct("height", "next")).alias("lowest"))
        .select(*node_key, "lowest.*")
    )
    # Break two-node cycles: the node with the smaller ID becomes the root and gives the pool ID.
    successors = min_edges.selectExpr(*by, "node as next", "next as reply")
    links = salted_join(
        min_edges, successors, [*by, "next"], "left", spread_by=edge_cols
    ).selectExpr(
        *node_key,
        f"if(reply = node and node < next, {SINK_NODE}, next) as next",
        "0D as length",
        f"if(next = {SINK_NODE}, next, node) as pool",
    )
    pools = materialize_as_parquet(
        find_terminal_nodes(links, by).select(*node_key, "pool")
    )
    for _ in edge_cols:
        passes = salted_join(
            passes, pools, node_key, "left", spread_by=edge_cols
        ).selectExpr(
            *by, "next as node", f"coalesce(pool, {SINK_NODE}) as next", "height"
        )
    pool_edges = materialize_as_parquet(
        passes.filter("node != next")
        .selectExpr(
            *by, "greatest(node, next) as node", "least(node, next) as next", "height"
        )
        .groupBy(*by, *edge_cols)
        .agg(F.min("height").alias("height"))
    )
    pool_levels = spill_levels(pool_edges, by).withColumnRenamed("node", "pool")
    members = min_edges.join(pools, node_key)
    return salted_join(
        members, pool_levels, [*by, "pool"], "left", spread_by=edge_cols
    ).selectExpr(*node_key, "greatest(height, level) as level")
