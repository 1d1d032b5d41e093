"""A square patch of a basin's elevation raster, with a one-cell halo from adjacent patches."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any

import numpy as np

from basingrid.kernels.graphs import (
    Edges,
    accumulate_upstream,
    compute_spill_levels,
    trace,
)

# Ordered so that ties between equally steep neighbours resolve to the lowest row, then column.
NEIGHBOUR_OFFSETS = (
    (-1, -1),
    (-1, 0),
    (-1, 1),
    (0, -1),
    (0, 1),
    (1, -1),
    (1, 0),
    (1, 1),
)

# A cell's node id within its basin is row * ROW_STRIDE + column.
ROW_STRIDE = 1 << 32


def _iter_patch_overlaps(
    offset: int, size: int, side: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(patch index, start, end)`` for a block's overlaps on one axis, including halos."""
    for patch_idx in range(max(offset - 1, 0) // side, (offset + size) // side + 1):
        yield patch_idx, max(offset, patch_idx * side - 1), min(
            offset + size, (patch_idx + 1) * side + 1
        )


def split_block_by_patch(
    elevation: np.ndarray, row_off: int, col_off: int, side: int
) -> Iterator[dict]:
    """Split a block into one piece per overlapping patch, including halos."""
    for idx_0, top, bottom in _iter_patch_overlaps(row_off, elevation.shape[0], side):
        for idx_1, left, right in _iter_patch_overlaps(
            col_off, elevation.shape[1], side
        ):
            values = elevation[
                top - row_off : bottom - row_off, left - col_off : right - col_off
            ]
            piece = dict(
                top=top, left=left, bottom=bottom, right=right, values=values.tobytes()
            )
            yield dict(idx_0=idx_0, idx_1=idx_1, piece=piece)


class Patch:
    """Flow routing within one patch. Arrays are flattened and include the halo.

    ``own`` holds the patch's valid (non-NaN) cells, excluding the halo. ``rim`` holds the boundary
    cells, those adjacent to a valid halo cell. All flow into or out of the patch crosses them.
    """

    def __init__(self, row: Mapping[str, Any], side: int) -> None:
        pieces: Sequence[Mapping[str, Any]] = row["pieces"]
        first_row = row["idx_0"] * side
        first_col = row["idx_1"] * side
        self.cell_size = row["cell_size"]
        self.top = max(min(piece["top"] for piece in pieces), first_row) - 1
        self.left = max(min(piece["left"] for piece in pieces), first_col) - 1
        self.height = (
            min(max(piece["bottom"] for piece in pieces), first_row + side)
            + 1
            - self.top
        )
        self.width = (
            min(max(piece["right"] for piece in pieces), first_col + side)
            + 1
            - self.left
        )

        grid = np.full((self.height, self.width), np.nan)
        for piece in pieces:
            window = grid[
                piece["top"] - self.top : piece["bottom"] - self.top,
                piece["left"] - self.left : piece["right"] - self.left,
            ]
            window[:] = np.frombuffer(piece["values"], np.float32).reshape(window.shape)
        halo = ~np.isnan(grid)
        halo[1:-1, 1:-1] = False
        self.elevation = grid.ravel()
        self.halo = halo.ravel()
        self.own = np.flatnonzero(~np.isnan(self.elevation) & ~self.halo)
        self._shifts = np.array(
            [d_row * self.width + d_col for d_row, d_col in NEIGHBOUR_OFFSETS]
        )

    def position(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert local cell indices to basin rows and columns."""
        rows, columns = np.divmod(cells, self.width)
        return rows + self.top, columns + self.left

    def nodes(self, cells: np.ndarray) -> np.ndarray:
        """Convert local cell indices to node ids."""
        rows, columns = self.position(cells)
        return rows * ROW_STRIDE + columns

    def cells(self, nodes: Sequence[int]) -> np.ndarray:
        """Convert node ids to local cell indices; the inverse of ``nodes``."""
        rows, columns = np.divmod(np.asarray(nodes, np.int64), ROW_STRIDE)
        return (rows - self.top) * self.width + columns - self.left

    @cached_property
    def rim(self) -> np.ndarray:
        """Indices of the ``own`` cells adjacent to a valid cell of another patch."""
        is_border = np.zeros(self.elevation.size, bool)
        is_border[self.own] = True
        is_border.reshape(self.height, self.width)[2:-2, 2:-2] = False
        cells = np.flatnonzero(is_border)
        return cells[self.halo[cells[:, None] + self._shifts].any(axis=1)]

    @property
    def flow(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flow directions from ``descent``, so paths terminate in pits and on flats."""
        return self.descent

    @cached_property
    def descent(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The D8 receiver (steepest strictly lower neighbour), step length and slope of each cell.

        Sinks and cells outside ``own`` have no receiver (-1) and a slope of NaN.
        """
        distances = self.cell_size * np.array(
            [math.sqrt(r * r + c * c) for r, c in NEIGHBOUR_OFFSETS]
        )
        elevation = self.elevation[self.own]
        max_slope = np.zeros(elevation.size)
        flow_dir = np.zeros(elevation.size, np.int8)
        for direction, (shift, distance) in enumerate(zip(self._shifts, distances)):
            gradient = (elevation - self.elevation[self.own + shift]) / distance
            flow_dir[gradient > max_slope] = direction
            np.fmax(max_slope, gradient, out=max_slope)
        has_receiver = max_slope > 0
        cells = self.own[has_receiver]
        flow_dir = flow_dir[has_receiver]

        size = self.elevation.size
        receiver = np.full(size, -1)
        step_length = np.zeros(size)
        slope = np.full(size, np.nan)
        receiver[cells], step_length[cells] = (
            cells + self._shifts[flow_dir],
            distances[flow_dir],
        )
        slope[cells] = max_slope[has_receiver]
        return receiver, step_length, slope

    def accumulation(self, inflows: Mapping[str, Sequence] | None = None) -> np.ndarray:
        """Compute flow accumulation in cells, including ``inflows`` at boundary nodes."""
        weight = np.zeros(self.elevation.size)
        weight[self.own] = 1
        if inflows:
            weight[self.cells(inflows["node"])] += inflows["total"]
        return accumulate_upstream(self.flow[0], weight)

    def follow(
        self,
        stop_mask: np.ndarray | None,
        attributes: Mapping[str, np.ndarray],
        resolved: Mapping[str, Sequence] | None = None,
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Trace each cell downstream to a cell in ``stop_mask``, a sink or the halo.

        Returns the terminal cell, and its ``attributes`` plus the path ``length``. ``resolved``
        supplies the final length and attributes of boundary nodes whose paths continue in other
        patches.
        """
        receiver, step_length, _ = self.flow
        receiver = (
            receiver.copy() if stop_mask is None else np.where(stop_mask, -1, receiver)
        )
        attributes = {"length": np.zeros(receiver.size), **attributes}
        if resolved:
            resolved_cells = self.cells(resolved["node"])
            receiver[resolved_cells] = -1
            attributes = {name: values.copy() for name, values in attributes.items()}
            for name, values in attributes.items():
                values[resolved_cells] = np.array(resolved[name], values.dtype)
        terminal, distance = trace(receiver, step_length)
        terminal_attributes = {
            name: values[terminal] for name, values in attributes.items()
        }
        terminal_attributes["length"] += distance
        return terminal, terminal_attributes

    def overflow(self) -> tuple[np.ndarray, np.ndarray, Edges]:
        """Fill depressions until every cell drains to the patch boundary or out of the basin.

        Returns each cell's outlet, its spill level, and the remaining spill edges between boundary
        cells, halo cells and the outside. The outside is a virtual node at ``elevation.size``.
        """
        elevation = self.elevation
        outside = self.elevation.size
        is_outlet = np.append(self.halo, True)
        is_outlet[self.rim] = True
        # Cells that drain to the same pit fill together, so only the pits need to be merged.
        pit, _ = trace(np.where(is_outlet, -1, np.append(self.flow[0], -1)))
        is_pit = pit == np.arange(pit.size)
        pits = np.flatnonzero(is_pit)
        label = (np.cumsum(is_pit) - 1)[pit]

        neighbour = self.own[:, None] + self._shifts
        neighbour[np.isnan(elevation[neighbour])] = outside
        source, direction = np.nonzero(label[neighbour] != label[self.own, None])
        a = self.own[source]
        b = neighbour[source, direction]
        spill_edges = Edges(
            label[a],
            label[b],
            np.maximum(elevation[a], np.append(elevation, -np.inf)[b]),
        )

        outlet, level, remaining = compute_spill_levels(spill_edges, is_outlet[pits])
        return (
            pits[outlet[label]],
            level[label],
            Edges(pits[remaining.a], pits[remaining.b], remaining.height),
        )
