"""Flow routing across the flats of a depression-filled raster, towards the nearest outlet."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import Any

import numpy as np

from basingrid.kernels.patches import NEIGHBOUR_OFFSETS, Patch


class FilledPatch(Patch):
    """A depression-filled patch that also assigns flow directions to flat cells.

    A cell is *flat* if all eight neighbours have an elevation and none is lower. Its *steps* are
    the hop count to the nearest non-flat cell through cells of equal elevation. The row's
    ``shores`` hold the step counts of halo cells, as computed so far by the neighbouring patches.
    """

    def __init__(self, row: Mapping[str, Any], side: int) -> None:
        super().__init__(row, side)
        self._shores = row.get("shores")

    def _level_with(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the neighbours of non-halo cells and a mask of those at the same elevation."""
        neighbours = cells[:, None] + self._shifts
        return neighbours, self.elevation[neighbours] == self.elevation[cells, None]

    @cached_property
    def flats(self) -> np.ndarray:
        """Indexes of the flat cells, excluding the halo."""
        sinks = self.own[self.descent[0][self.own] < 0]
        return sinks[
            ~np.isnan(self.elevation[sinks[:, None] + self._shifts]).any(axis=1)
        ]

    @cached_property
    def steps(self) -> np.ndarray:
        """Each cell's step count along the shortest known path, or infinity if none is known."""
        steps = np.full(self.elevation.size, np.inf)
        is_flat = np.zeros(self.elevation.size, bool)
        steps[self.own], steps[self.flats], is_flat[self.flats] = 0, np.inf, True
        if self._shores:
            steps[self.cells(self._shores["source"])] = self._shores["steps"]
        frontier = self.flats
        while frontier.size:
            neighbours, same_elevation = self._level_with(frontier)
            min_steps = (
                np.where(same_elevation, steps[neighbours], np.inf).min(axis=1) + 1
            )
            improved = min_steps < steps[frontier]
            steps[frontier[improved]] = min_steps[improved]
            reached = neighbours[improved][same_elevation[improved]]
            frontier = np.unique(reached[is_flat[reached]])
        return steps

    def shores(self) -> dict[str, np.ndarray]:
        """Return border cell step counts for other patches, per equal-elevation halo ``node``."""
        neighbours, same_elevation = self._level_with(self.rim)
        cells, directions = np.nonzero(same_elevation & self.halo[neighbours])
        return {
            "node": self.nodes(neighbours[cells, directions]),
            "source": self.nodes(self.rim[cells]),
            "steps": self.steps[self.rim[cells]],
        }

    @cached_property
    def flow(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``descent``, with flats routed to the equal-elevation neighbour with the fewest steps."""
        receiver, step_length, slope = (values.copy() for values in self.descent)
        neighbours, same_elevation = self._level_with(self.flats)
        directions = np.where(same_elevation, self.steps[neighbours], np.inf).argmin(
            axis=1
        )
        receiver[self.flats], slope[self.flats] = (
            self.flats + self._shifts[directions],
            0,
        )
        step_length[self.flats] = (
            self.cell_size * np.hypot(*np.transpose(NEIGHBOUR_OFFSETS))[directions]
        )
        return receiver, step_length, slope
