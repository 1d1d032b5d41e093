"""Properties of the in-task graph and optimization helpers, on generated inputs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basingrid.kernels.graphs import (
    Edges,
    accumulate_upstream,
    minimum_spanning_edges,
    compute_spill_levels,
    trace,
)
from basingrid.kernels.newton import solve_lasso

N_NODES = 9

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)
nodes = st.integers(0, N_NODES - 1)
forests = st.tuples(*(st.integers(-1, node - 1) for node in range(N_NODES))).map(
    np.array
)
graphs = st.lists(st.tuples(nodes, nodes, st.integers(-3, 3)), min_size=1).map(
    lambda edges: Edges(*np.array(edges).T)
)


def reference_minimax_levels(edges):
    """For every two nodes, the lowest level that connects them, by trying all detours."""
    levels = np.full((N_NODES, N_NODES), np.inf)
    np.minimum.at(levels, (edges.a, edges.b), edges.height)
    levels = np.minimum(levels, levels.T)
    np.fill_diagonal(levels, -np.inf)
    for via in range(N_NODES):
        levels = np.minimum(levels, np.maximum.outer(levels[via], levels[via]))
    return levels


@deterministic_settings
@given(forests)
def test_doubling_equals_walking_step_by_step(successor):
    paths = [[node] for node in range(N_NODES)]
    for path in paths:
        while successor[path[-1]] >= 0:
            path.append(successor[path[-1]])
    end, distance = trace(successor, 1.0)
    assert list(zip(end, distance)) == [(path[-1], len(path) - 1) for path in paths]
    visits = np.bincount(np.concatenate(paths))
    np.testing.assert_array_equal(
        accumulate_upstream(successor, np.ones(N_NODES)), visits
    )


@deterministic_settings
@given(graphs, st.integers(1, 3))
def test_nodes_spill_at_the_lowest_level_that_reaches_a_pinned_one(edges, n_pinned):
    expected = reference_minimax_levels(edges)[:n_pinned]
    _, level, remaining = compute_spill_levels(edges, np.arange(N_NODES) < n_pinned)
    connected = expected.min(axis=0) < np.inf
    np.testing.assert_array_equal(level[connected], expected.min(axis=0)[connected])
    between_pinned = reference_minimax_levels(remaining)[:n_pinned, :n_pinned]
    np.testing.assert_array_equal(between_pinned, expected[:, :n_pinned])


@deterministic_settings
@given(graphs)
def test_spanning_edges_keep_every_water_level(edges):
    kept = minimum_spanning_edges(edges)
    assert np.count_nonzero(kept.a != kept.b) < N_NODES
    np.testing.assert_array_equal(
        reference_minimax_levels(kept), reference_minimax_levels(edges)
    )


@deterministic_settings
@given(st.integers(0, 10**6), st.floats(0, 3))
def test_the_lasso_step_is_optimal_from_any_start(seed, penalty):
    rng = np.random.default_rng(seed)
    terms = rng.normal(size=(8, 12)).cumsum(axis=0)
    curvature = terms @ terms.T
    linear = rng.normal(0, 3, 8)
    l1 = np.append(0, [penalty] * 7)
    solution = solve_lasso(curvature, linear, l1, rng.normal(size=8).round())
    slope = curvature @ solution + linear + l1 * np.sign(solution)
    assert np.all(np.abs(slope) <= 1e-8 + l1 * (solution == 0))
