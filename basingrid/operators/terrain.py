"""Flow routing and derived terrain layers, computed exactly over whole basins.

Each ground cell drains to the steepest strictly lower of its eight neighbours (D8 routing,
O'Callaghan and Mark 1984); a cell with no lower neighbour is a sink. Flow paths of any length are
resolved in three steps, following Barnes (2016, 2017):

1. reduce each patch's interior to links between its border cells,
2. solve the resulting link graph, one or two percent of the cells, across patches,
3. compute each patch's interior cells from the resolved border values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.functions.coordinates import WEB_MERCATOR_CRS
from basingrid.kernels.batches import (
    select_columns,
    split_batch_by_size,
    build_layer_columns,
    count_tile_cells,
)
from basingrid.kernels.hydraulics import ROUGHNESS, BankCells
from basingrid.kernels.patches import ROW_STRIDE, Patch
from basingrid.layers import TILE_GEOMETRY_COLUMNS, TILE_KEY, TILE_SIDE
from basingrid.operators.blocks import filter_mercator_blocks
from basingrid.operators.joins import adaptive_join
from basingrid.operators.networks import (
    SINK_NODE,
    find_terminal_nodes,
    compute_upstream_totals,
)
from basingrid.operators.patches import Patches
from basingrid.operators.tiling import tile_dims, tile_edges
from basingrid.schemas import build_columns_ddl, build_schema_ddl

# Minimum flow accumulation, in cells, for a cell to belong to each stream network.
STREAM_THRESHOLDS = {"local": 25, "nonlocal": 250}

# Measures from a cell to the first stream cell downstream: height above it (Renno et al. 2008),
# flow path length, and the difference in flow accumulation.
STREAM_MEASURES = ("finalelevationstream", "distancestream", "finalcontribarea")

_POSITION_SCHEMA = "cell_row bigint, cell_col bigint"
_LINK_SCHEMA = "node bigint, next bigint, length double"


def stream_layer_names(networks: Mapping[str, int] = STREAM_THRESHOLDS) -> list[str]:
    """Return the layer name for each combination of stream network and measure."""
    return [
        f"{measure}_{network}" for network in networks for measure in STREAM_MEASURES
    ]


def get_interior_cells(patch: Patch, **columns: np.ndarray) -> dict[str, np.ndarray]:
    """Return the row, column and given values of a patch's cells, excluding the halo."""
    rows, cols = patch.position(patch.own)
    return {
        "cell_row": rows,
        "cell_col": cols,
        **{n: v[patch.own] for n, v in columns.items()},
    }


def _build_border_links(
    patch: Patch, path_ends: np.ndarray, path_values: Mapping[str, np.ndarray]
) -> dict:
    """Link each border cell to the halo cell its path exits through, or to ``SINK_NODE``."""
    border_ends = path_ends[patch.rim]
    return {
        "node": patch.nodes(patch.rim),
        "next": np.where(patch.halo[border_ends], patch.nodes(border_ends), SINK_NODE),
        **{name: values[patch.rim] for name, values in path_values.items()},
    }


def flow_direction(blocks: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Return each ground cell's downstream cell and the slope to it; both are null at sinks."""

    def compute_directions(patch: Patch, _: Mapping) -> Iterator[dict]:
        receiver, _, slope = patch.flow
        to_row, to_col = patch.position(receiver)
        yield get_interior_cells(patch, to_row=to_row, to_col=to_col, slope=slope)

    cells = Patches.from_blocks(blocks, side).map(
        compute_directions,
        f"{_POSITION_SCHEMA}, to_row bigint, to_col bigint, slope double",
    )
    has_receiver = F.col("slope").isNotNull()
    return cells.withColumns(
        {name: F.when(has_receiver, F.col(name)) for name in ("to_row", "to_col")}
    )


def with_inflows(patches: Patches) -> Patches:
    """Add ``inflows`` to stored patches: each border cell's accumulation from other patches."""

    def build_links(patch: Patch, _: Mapping) -> Iterator[dict]:
        local_accumulation = patch.accumulation()
        path_ends, _ = patch.follow(None, {})
        yield _build_border_links(
            patch, path_ends, {"weight": np.zeros_like(local_accumulation)}
        )
        halo_receivers = np.flatnonzero(patch.halo & (local_accumulation > 0))
        yield {
            "node": patch.nodes(halo_receivers),
            "next": np.full_like(halo_receivers, SINK_NODE),
            "weight": local_accumulation[halo_receivers],
        }

    links = patches.with_neighbours().map(
        build_links, "node bigint, next bigint, weight double"
    )
    totals = compute_upstream_totals(
        links.filter(f"next != {SINK_NODE} or weight > 0"), ["huc"]
    )
    return patches.attach("inflows", totals.filter("total > 0"))


def _build_inflow_patches(blocks: DataFrame, side: int) -> Patches:
    return with_inflows(Patches.from_blocks(blocks, side).stored())


def flow_accumulation(blocks: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Count the cells that drain through each ground cell, including the cell itself."""

    def compute_accumulation(patch: Patch, row: Mapping) -> Iterator[dict]:
        accumulation = patch.accumulation(row["inflows"]).astype(np.int64)
        yield get_interior_cells(
            patch, accumulation=accumulation, is_sink=patch.flow[0] < 0
        )

    schema = f"{_POSITION_SCHEMA}, accumulation bigint, is_sink boolean"
    return _build_inflow_patches(blocks, side).map(compute_accumulation, schema)


def _compute_wetness_index(patch: Patch, accumulation: np.ndarray) -> np.ndarray:
    return np.log(accumulation * patch.cell_size / patch.flow[2])


def wetness_index(blocks: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Compute ln(accumulation * cell size / slope) per ground cell (Beven and Kirkby 1979)."""

    def compute_twi(patch: Patch, row: Mapping) -> Iterator[dict]:
        yield get_interior_cells(
            patch, twi=_compute_wetness_index(patch, patch.accumulation(row["inflows"]))
        )

    return _build_inflow_patches(blocks, side).map(
        compute_twi, f"{_POSITION_SCHEMA}, twi double"
    )


def _trace_to_stream(
    patch: Patch,
    accumulation: np.ndarray,
    threshold: int,
    resolved_links: Mapping | None = None,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Trace each cell to its first stream cell; stream attributes are NaN if none is reached."""
    is_stream = accumulation >= threshold
    attributes = {
        "elevation": patch.elevation,
        "accumulation": accumulation,
        "slope": patch.flow[2],
    }
    if resolved_links:
        matches_threshold = np.array(resolved_links["threshold"]) == threshold
        resolved_links = {
            name: np.array(values)[matches_threshold]
            for name, values in resolved_links.items()
        }
    stream_attributes = {
        name: np.where(is_stream, values, np.nan) for name, values in attributes.items()
    }
    return patch.follow(is_stream, stream_attributes, resolved_links)


def _build_stream_patches(
    blocks: DataFrame, networks: Mapping[str, int], side: int
) -> Patches:
    """Build patches with ``inflows`` and ``streams``, the stream cells of outgoing paths."""
    if min(networks.values()) < 1:
        raise ValueError("A stream needs an accumulation of at least one cell")

    def build_links(patch: Patch, row: Mapping) -> Iterator[dict]:
        accumulation = patch.accumulation(row["inflows"])
        for threshold in set(networks.values()):
            border_links = _build_border_links(
                patch, *_trace_to_stream(patch, accumulation, threshold)
            )
            yield {"threshold": np.full(patch.rim.size, threshold), **border_links}

    patches = _build_inflow_patches(blocks, side)
    links = patches.with_neighbours().map(
        build_links,
        f"threshold bigint, {_LINK_SCHEMA}, elevation double, accumulation double, slope double",
    )
    return patches.attach("streams", find_terminal_nodes(links, ["huc", "threshold"]))


def _compute_patch_layers(
    patch: Patch,
    row: Mapping[str, Any],
    layer_names: Sequence[str],
    networks: Mapping[str, int],
    roughness: float,
) -> dict[str, np.ndarray]:
    accumulation = patch.accumulation(row["inflows"])
    layers = {
        "accumulation": accumulation,
        "twi": _compute_wetness_index(patch, accumulation),
    }
    for network, threshold in networks.items():
        _, stream = _trace_to_stream(patch, accumulation, threshold, row["streams"])
        height = patch.elevation - stream["elevation"]
        distance = np.where(np.isnan(stream["elevation"]), np.nan, stream["length"])
        measures = (height, distance, stream["accumulation"] - accumulation)
        layers |= {
            f"{name}_{network}": values
            for name, values in zip(STREAM_MEASURES, measures)
        }
        bank_cells = BankCells(
            height,
            distance,
            stream["accumulation"],
            stream["slope"],
            patch.cell_size,
            roughness,
        )
        for name in layer_names:
            if name == f"geofloodindex_{network}":
                layers[name] = bank_cells.geomorphic_flood_index()
            elif riverine_match := re.fullmatch(
                rf"riverinefloodindex_(\d+)_{network}", name
            ):
                layers[name] = bank_cells.riverine_flood_index(
                    row[f"runoff_{riverine_match[1]}"]
                )
    return {name: layers[name] for name in layer_names}


def compute_terrain_cells(
    blocks: DataFrame,
    layers: Sequence[str],
    networks: Mapping[str, int] = STREAM_THRESHOLDS,
    side: int = TILE_SIDE,
    *,
    runoffs: DataFrame | None = None,
    roughness: float = ROUGHNESS,
) -> DataFrame:
    """Compute the requested terrain layers per ground cell as doubles, null where undefined.

    Supported layers are ``accumulation``, ``twi``, those from ``stream_layer_names``, and for each
    network ``geofloodindex_<network>`` and ``riverinefloodindex_<years>_<network>``. The last
    requires ``runoffs``, with one row per ``huc`` and its design depth in ``runoff_<years>``.
    """
    patches = _build_stream_patches(blocks, networks, side)
    if runoffs is not None:
        patch_rows = adaptive_join(
            patches.rows, runoffs, ["huc"], "left", spread_by=TILE_KEY
        )
        patches = Patches(patch_rows, side)

    def compute_cells(patch: Patch, row: Mapping) -> Iterator[dict]:
        yield get_interior_cells(
            patch, **_compute_patch_layers(patch, row, layers, networks, roughness)
        )

    return patches.map(
        compute_cells, f"{_POSITION_SCHEMA}, {build_columns_ddl(layers, 'double')}"
    )


def compute_raster_extents(blocks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each basin's grid size, origin, cell size and CRS, from (0,0) to its last block."""
    return (
        filter_mercator_blocks(blocks)
        .groupBy("huc", *keep)
        .agg(
            F.expr("max(bigint(row_off) + height) as n_rows"),
            F.expr("max(bigint(col_off) + width) as n_cols"),
            F.expr("min(west - col_off * cell_size) as west"),
            F.expr("max(north + row_off * cell_size) as north"),
            F.expr("min(cell_size) as cell_size"),
            F.lit(WEB_MERCATOR_CRS).alias("crs"),
        )
    )


def _build_tile_extents(blocks: DataFrame, side: int, keep: Sequence[str]) -> DataFrame:
    """Return the key, size and extent of every tile in the ``compute_raster_extents`` grids."""
    edges = tile_edges((side, side), "cell_size", "cell_size")
    return (
        compute_raster_extents(blocks, keep)
        .withColumn(
            "idx_0", F.expr(f"explode(sequence(0, int((n_rows - 1) div {side})))")
        )
        .withColumn(
            "idx_1", F.expr(f"explode(sequence(0, int((n_cols - 1) div {side})))")
        )
        .select("*", tile_dims("n_rows", "n_cols", (side, side)))
        .select(*TILE_KEY, "dims", *edges, "crs", *keep)
    )


def terrain_tiles(
    blocks: DataFrame,
    networks: Mapping[str, int] = STREAM_THRESHOLDS,
    side: int = TILE_SIDE,
    keep: Sequence[str] = (),
    *,
    layers: Sequence[str] = (),
    roughness: float = ROUGHNESS,
) -> DataFrame:
    """Compute terrain layers as float tiles covering each basin's whole grid.

    ``layers`` defaults to the wetness index and the stream layers. Patches align with tiles, so
    each tile is built in the task that computes its layers. ``keep`` lists columns that are
    constant across a basin's blocks and are passed through to its tiles.
    """
    layers = layers or ["twi", *stream_layer_names(networks)]
    metadata_columns = [*TILE_KEY, *TILE_GEOMETRY_COLUMNS, *keep]

    def rasterize_tile(row: Mapping) -> np.ndarray:
        tile = np.full((len(layers), *row["dims"]), np.nan, np.float32)
        if row["pieces"]:
            patch = Patch(row, side)
            values = _compute_patch_layers(patch, row, layers, networks, roughness)
            rows, cols = patch.position(patch.own)
            tile[:, rows % side, cols % side] = [
                values[layer][patch.own] for layer in layers
            ]
        return tile

    def rasterize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(
                batch, count_tile_cells(batch) * len(layers)
            ):
                arrays = build_layer_columns(
                    layers, [rasterize_tile(row) for row in chunk.to_pylist()]
                )
                yield pa.record_batch(
                    {**select_columns(chunk, metadata_columns), **arrays}
                )

    patch_rows = _build_stream_patches(blocks, networks, side).rows
    tile_patches = _build_tile_extents(blocks, side, keep).join(
        patch_rows.hint("merge"), list(TILE_KEY), "left"
    )
    schema = build_schema_ddl(
        tile_patches, metadata_columns, **dict.fromkeys(layers, "array<float>")
    )
    return tile_patches.mapInArrow(rasterize_batches, schema)


def catchments(blocks: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Return the cell count, longest flow path and relief of each sink's catchment."""

    def trace_to_sink(
        patch: Patch, resolved_links: Mapping | None = None
    ) -> tuple[np.ndarray, dict]:
        return patch.follow(
            None, {"sink": patch.nodes(np.arange(patch.elevation.size))}, resolved_links
        )

    def build_links(patch: Patch, _: Mapping) -> Iterator[dict]:
        yield _build_border_links(patch, *trace_to_sink(patch))

    def compute_partial_aggregates(patch: Patch, row: Mapping) -> Iterator[dict]:
        _, path_values = trace_to_sink(patch, row["sinks"])
        sorted_cells = patch.own[np.argsort(path_values["sink"][patch.own])]
        sinks, starts, counts = np.unique(
            path_values["sink"][sorted_cells], return_index=True, return_counts=True
        )
        yield {
            "sink": sinks,
            "n_cells": counts,
            "longest_path": np.maximum.reduceat(
                path_values["length"][sorted_cells], starts
            ),
            "highest": np.maximum.reduceat(patch.elevation[sorted_cells], starts),
            "lowest": np.minimum.reduceat(patch.elevation[sorted_cells], starts),
        }

    patches = Patches.from_blocks(blocks, side).stored()
    sinks = find_terminal_nodes(
        patches.with_neighbours().map(build_links, f"{_LINK_SCHEMA}, sink bigint"),
        ["huc"],
    )
    return (
        patches.attach("sinks", sinks)
        .map(
            compute_partial_aggregates,
            "sink bigint, n_cells bigint, longest_path double, highest double, lowest double",
        )
        .groupBy(
            "huc",
            F.expr(f"sink div {ROW_STRIDE} as cell_row"),
            F.expr(f"sink % {ROW_STRIDE} as cell_col"),
        )
        .agg(
            F.expr("sum(n_cells) as n_cells"),
            F.expr("max(longest_path) as longest_path"),
            F.expr("max(highest) - min(lowest) as relief"),
        )
    )
