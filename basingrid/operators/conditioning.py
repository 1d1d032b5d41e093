"""Hydrological conditioning: fill depressions and resolve flats so that every cell drains."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.kernels.batches import select_columns, build_layer_columns
from basingrid.kernels.flats import FilledPatch
from basingrid.kernels.graphs import minimum_spanning_edges
from basingrid.kernels.patches import Patch
from basingrid.layers import TILE_SIDE
from basingrid.operators.networks import SINK_NODE, spill_levels
from basingrid.operators.patches import Patches
from basingrid.operators.terrain import get_interior_cells, with_inflows
from basingrid.workspace import IterationCheckpoint

_CELL_SCHEMA = "cell_row bigint, cell_col bigint, filled double"
_EXTENT_COLUMNS = ("row_off", "col_off", "height", "width")
_BLOCK_SCHEMA = (
    "huc string, cell_size double, row_off bigint, col_off bigint, height bigint, width bigint, "
    "elevation array<float>"
)


def _add_spill_levels(blocks: DataFrame, side: int) -> Patches:
    """Build patches with ``levels``, the water level at which each border cell drains the basin."""

    def compute_spill_edges(patch: Patch, _: Mapping) -> Iterator[dict]:
        src, dst, height = minimum_spanning_edges(patch.overflow()[2])
        nodes = np.append(patch.nodes(np.arange(patch.elevation.size)), SINK_NODE)
        yield {"node": nodes[src], "next": nodes[dst], "height": height}

    patches = Patches.from_blocks(blocks, side).stored()
    spill_graph = patches.with_neighbours().map(
        compute_spill_edges, "node bigint, next bigint, height double"
    )
    return patches.attach("levels", spill_levels(spill_graph, ["huc"]))


def _compute_filled_elevation(patch: Patch, row: Mapping) -> np.ndarray:
    outlet, local_level, _ = patch.overflow()
    border_level = np.full(local_level.size, -np.inf)
    if row["levels"]:
        border_level[patch.cells(row["levels"]["node"])] = row["levels"]["level"]
    return np.maximum(
        np.maximum(local_level, border_level[outlet])[:-1], patch.elevation
    )


def fill_depressions(blocks: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Fill each ground cell to the lowest level at which it drains out of the basin."""

    def fill_patch(patch: Patch, row: Mapping) -> Iterator[dict]:
        filled = _compute_filled_elevation(patch, row)
        yield get_interior_cells(
            patch, filled=filled, fill_depth=filled - patch.elevation
        )

    return _add_spill_levels(blocks, side).map(
        fill_patch, f"{_CELL_SCHEMA}, fill_depth double"
    )


def filled_blocks(blocks: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Return the depression-filled elevation as a block table, with one block per patch."""

    def build_block(row: Mapping) -> tuple[tuple, np.ndarray]:
        patch = Patch(row, side)
        interior = _compute_filled_elevation(patch, row).reshape(
            patch.height, patch.width
        )[1:-1, 1:-1]
        return (patch.top + 1, patch.left + 1, *interior.shape), interior.astype(
            np.float32
        )

    def fill_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extents, rasters = zip(*map(build_block, batch.to_pylist()))
            columns = select_columns(batch, ["huc", "cell_size"]) | dict(
                zip(_EXTENT_COLUMNS, zip(*extents))
            )
            yield pa.record_batch(columns | build_layer_columns(["elevation"], rasters))

    filled = _add_spill_levels(blocks, side).rows.mapInArrow(
        fill_batches, _BLOCK_SCHEMA
    )
    return filled.withColumn("quality", F.lit(None).cast("array<int>"))


def _propagate_flat_distances(patches: Patches) -> Patches:
    """Propagate distances across flats between neighbouring filled patches until convergence.

    After the first iteration, a patch is recomputed only if it has a flat touching its border and
    received a shorter distance. The number of iterations equals the number of patches that a path
    across a flat touches.
    """

    def compute_border_distances(subset: Patches) -> DataFrame:
        return subset.map(
            lambda patch, _: [patch.shores()], "node long, source long, steps double"
        )

    connected_patches = patches.with_neighbours()
    checkpoint = IterationCheckpoint()
    updates = distances = checkpoint.advance(
        compute_border_distances(connected_patches)
    )
    flat_patches = connected_patches.holding(
        distances.filter("steps > 0").selectExpr("huc", "source as node")
    )
    flat_patches = flat_patches.stored()
    while not updates.isEmpty():
        recomputed = compute_border_distances(
            flat_patches.holding(updates).attach("shores", distances)
        )
        merged = checkpoint.advance(
            recomputed.unionByName(
                distances.selectExpr("*", "steps as known"), allowMissingColumns=True
            )
            .groupBy("huc", "node", "source")
            .agg(F.min("steps").alias("steps"), F.min("known").alias("known"))
        )
        distances = merged.drop("known")
        updates = merged.filter("steps < known")
    return patches.attach("shores", distances)


def compute_conditioned_flow(blocks: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Compute each ground cell's ``filled`` elevation, downstream cell and flow accumulation.

    Flow runs downhill on the filled surface and takes the shortest path across flats, so every
    flow path ends at the edge of the basin's ground cells, where ``to_row`` and ``to_col`` are null.
    """

    def route_flow(patch: Patch, row: Mapping) -> Iterator[dict]:
        to_row, to_col = patch.position(patch.flow[0])
        yield get_interior_cells(
            patch,
            filled=patch.elevation,
            to_row=to_row,
            to_col=to_col,
            accumulation=patch.accumulation(row["inflows"]).astype(np.int64),
            drains=patch.flow[0] >= 0,
        )

    filled_patches = replace(
        Patches.from_blocks(filled_blocks(blocks, side), side), kind=FilledPatch
    )
    cells = with_inflows(_propagate_flat_distances(filled_patches.stored())).map(
        route_flow,
        f"{_CELL_SCHEMA}, to_row bigint, to_col bigint, accumulation bigint, drains boolean",
    )
    downstream_columns = {
        name: F.when(F.col("drains"), F.col(name)) for name in ("to_row", "to_col")
    }
    return cells.withColumns(downstream_columns).drop("drains")
