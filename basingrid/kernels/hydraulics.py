"""Flood indexes that compare a stream's flow with a cell's position above it.

Both are based on Manning's formula for open channels, v = R**(2/3) * sqrt(S) / n. They use the
terrain layers of one stream network, are NaN where a cell's flow path reaches no stream, and
increase with the cell's flood susceptibility.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Manning's n of a natural channel with vegetated banks.
ROUGHNESS = 0.05

# Lower bounds that keep the indexes finite on stream cells and on flat reaches.
MIN_HEIGHT = 0.1
MIN_SLOPE = 1e-4

METRES_PER_INCH = 0.0254
STORM_SECONDS = 24 * 3600


def index_formula(roughness: float = ROUGHNESS) -> str:
    """Return the metadata tag that records how a stored tile's flash-flood index was derived."""
    return f"ln(stream area / Manning discharge of a V-shaped valley), n={roughness:g}"


class BankCells(NamedTuple):
    """Per-cell height above and flow distance to the stream in metres, plus its area and slope."""

    height: np.ndarray
    distance: np.ndarray
    stream_cells: np.ndarray
    stream_slope: np.ndarray
    cell_size: float
    roughness: float = ROUGHNESS

    def _stream_area(self) -> np.ndarray:
        return self.stream_cells * self.cell_size**2

    def _unit_velocity(self) -> np.ndarray:
        """Return the velocity at a 1 m hydraulic radius. Streams ending in a sink count as flat."""
        return np.sqrt(np.fmax(self.stream_slope, MIN_SLOPE)) / self.roughness

    def geomorphic_flood_index(self) -> np.ndarray:
        """Compute ln(contributing area / valley discharge at which water reaches the cell).

        The valley is modelled as a V whose bank passes through the cell, so exp(-index) is the
        runoff rate, in metres per second, at which the cell starts to flood.
        """
        height = np.maximum(self.height, MIN_HEIGHT)
        half_width = np.maximum(self.distance, self.cell_size / 2)
        flow_area = height * half_width
        radius = flow_area / (2 * np.hypot(height, half_width))
        return np.log(
            self._stream_area()
            / (np.cbrt(radius**2) * self._unit_velocity() * flow_area)
        )

    def riverine_flood_index(self, runoff: float | None) -> np.ndarray:
        """Compute ln(stream depth / cell height above the stream), after Samela et al. (2017).

        The stream is one cell wide and carries ``runoff`` inches per day from its contributing
        area. A positive index means the cell is below the resulting water level. The index is NaN
        if runoff is missing or not positive.
        """
        runoff_metres = runoff * METRES_PER_INCH if runoff and runoff > 0 else np.nan
        unit_discharge = (
            runoff_metres * self._stream_area() / STORM_SECONDS / self.cell_size
        )
        depth = (unit_discharge / self._unit_velocity()) ** (3 / 5)
        return np.log(depth / np.maximum(self.height, MIN_HEIGHT))
