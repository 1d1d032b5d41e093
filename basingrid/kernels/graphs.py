"""Drainage graphs that fit in one task. Nodes are array indexes, and -1 means no successor."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Edges(NamedTuple):
    """Undirected edges weighted by spill height, the water level needed to cross each one."""

    a: np.ndarray
    b: np.ndarray
    height: np.ndarray


def accumulate_upstream(successor: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Return each node's weight plus the weights of all nodes upstream of it.

    Uses pointer doubling: pass k propagates each total 2**k nodes downstream, so the number of
    passes is logarithmic in the length of the longest path.
    """
    total = weight.astype(np.float64)
    pointer = successor.copy()
    active = np.flatnonzero(pointer >= 0)
    while active.size:
        target = pointer[active]
        total += np.bincount(target, total[active], total.size)
        pointer[active] = next_target = pointer[target]
        active = active[next_target >= 0]
    return total


def trace(
    successor: np.ndarray, length: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terminal node and total length of each node's downstream path."""
    is_terminal = successor < 0
    terminal = np.where(is_terminal, np.arange(successor.size), successor)
    distance = np.where(is_terminal, 0.0, length)
    while not np.array_equal(next_terminal := terminal[terminal], terminal):
        distance += distance[terminal]
        terminal = next_terminal
    return terminal, distance


def _deduplicate_edges(edges: Edges, n_nodes: int) -> Edges:
    """Drop self-loops and keep the lowest edge per node pair, sorted by ascending height."""
    order = np.flatnonzero(edges.a != edges.b)
    order = order[np.argsort(edges.height[order])]
    a, b = edges.a[order], edges.b[order]
    unique_idx = np.sort(
        np.unique(np.minimum(a, b) * n_nodes + np.maximum(a, b), return_index=True)[1]
    )
    return Edges(a[unique_idx], b[unique_idx], edges.height[order[unique_idx]])


def _iter_boruvka_merges(
    edges: Edges, pinned: np.ndarray
) -> Iterator[tuple[Edges, np.ndarray, Edges]]:
    """Repeatedly contract the lowest edge of every unpinned node, as in Boruvka's algorithm.

    Each pass at least halves the number of unpinned nodes. It yields each unpinned node's lowest
    edge, the root that each node was merged into, and the remaining edges.
    """
    edges = _deduplicate_edges(edges, pinned.size)
    while True:
        a, b, height = edges
        min_edge_idx = np.full(pinned.size, a.size)
        np.minimum.at(min_edge_idx, a, np.arange(a.size))
        np.minimum.at(min_edge_idx, b, np.arange(a.size))
        free = np.flatnonzero((min_edge_idx < a.size) & ~pinned)
        if not free.size:
            return
        min_edges = Edges(
            free,
            a[min_edge_idx[free]] + b[min_edge_idx[free]] - free,
            height[min_edge_idx[free]],
        )
        successor = np.full(pinned.size, -1)
        successor[free] = min_edges.b
        successor[free[(successor[min_edges.b] == free) & (free < min_edges.b)]] = -1
        roots, _ = trace(successor)
        edges = _deduplicate_edges(Edges(roots[a], roots[b], height), pinned.size)
        yield min_edges, roots, edges


def compute_spill_levels(
    edges: Edges, pinned: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Edges]:
    """Compute the water level at which each node spills to a pinned node.

    Returns the pinned outlet of each node, the level it must fill to in order to reach that
    outlet, and the edges that remain between pinned nodes.
    """
    outlet = np.arange(pinned.size)
    level = np.full(pinned.size, -np.inf)
    remaining = edges
    for min_edges, roots, remaining in _iter_boruvka_merges(edges, pinned):
        spill_height = np.full(pinned.size, -np.inf)
        spill_height[min_edges.a] = min_edges.height
        outlet, level = roots[outlet], np.maximum(level, spill_height[outlet])
    return outlet, level, remaining


def minimum_spanning_edges(edges: Edges) -> Edges:
    """Return a minimum spanning forest, which preserves the spill level between any two nodes."""
    nodes, endpoints = np.unique([edges.a, edges.b], return_inverse=True)
    passes = _iter_boruvka_merges(
        Edges(*endpoints.reshape(2, -1), edges.height), np.zeros(nodes.size, bool)
    )
    edges_per_pass = [min_edges for min_edges, _, _ in passes]
    if not edges_per_pass:
        return edges
    a, b, height = _deduplicate_edges(
        Edges(*map(np.concatenate, zip(*edges_per_pass))), nodes.size
    )
    return Edges(nodes[a], nodes[b], height)
