"""Retile elevation rasters into patches, the unit of work for all terrain operators.

Whatever its input layout, a raster is split into fixed-size squares with a one-cell halo. A task
therefore never holds more than a patch, and a basin of any size is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.kernels.batches import build_basin_batches, flatten_layer
from basingrid.kernels.patches import ROW_STRIDE, Patch, split_block_by_patch
from basingrid.layers import TILE_KEY, TILE_SIDE, NODATA_ELEVATION
from basingrid.operators.blocks import filter_mercator_blocks
from basingrid.operators.joins import fits_broadcast, adaptive_join
from basingrid.schemas import as_arrow
from basingrid.workspace import materialize

# Called with a patch and its table row; yields mappings of equal-length columns.
PatchFunction = Callable[[Patch, Mapping[str, Any]], Iterable[Mapping[str, np.ndarray]]]

_PIECE_SCHEMA = (
    "huc string, cell_size double, idx_0 int, idx_1 int, "
    "piece struct<top: bigint, left: bigint, bottom: bigint, right: bigint, values: binary>"
)


@dataclass(frozen=True)
class Patches:
    """A table with one row per patch, keyed like tiles by ``huc``, ``idx_0`` and ``idx_1``."""

    rows: DataFrame
    side: int
    kind: type[Patch] = Patch

    @classmethod
    def from_blocks(cls, blocks: DataFrame, side: int = TILE_SIDE) -> Patches:
        """Group the valid cells of elevation blocks by patch, in one shuffle of 4 bytes per cell.

        A cell is valid if its elevation is finite, is not the nodata value, and is not masked by a
        quality of 0. Blocks are deduplicated before the shuffle. Only blocks that pass
        ``filter_mercator_blocks`` are included.
        """
        schema = as_arrow(_PIECE_SCHEMA)
        block_cols = ["huc", "cell_size", "row_off", "col_off", "height", "width"]

        def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = (
                    batch["height"].to_numpy().astype(np.int64)
                    * batch["width"].to_numpy()
                )
                elevation = flatten_layer(batch["elevation"], sizes)
                quality_ok = flatten_layer(batch["quality"], sizes) != 0
                is_valid = (
                    np.isfinite(elevation)
                    & (elevation != NODATA_ELEVATION)
                    & quality_ok
                )
                masked = np.where(is_valid, elevation, np.nan).astype(np.float32)
                pieces = [
                    {"huc": block["huc"], "cell_size": block["cell_size"], **piece}
                    for block, values in zip(
                        batch.select(block_cols).to_pylist(),
                        np.split(masked, np.cumsum(sizes)),
                    )
                    for piece in split_block_by_patch(
                        values.reshape(-1, block["width"]),
                        block["row_off"],
                        block["col_off"],
                        side,
                    )
                ]
                yield pa.RecordBatch.from_pylist(pieces, schema)

        top, left = f"idx_0 * {side}L", f"idx_1 * {side}L"
        bottom = f"{top} + {side}"
        right = f"{left} + {side}"
        in_core = f"p.top < {bottom} and p.bottom > {top} and p.left < {right} and p.right > {left}"
        in_halo = f"p.top < {top} or p.bottom > {bottom} or p.left < {left} or p.right > {right}"
        rows = (
            filter_mercator_blocks(blocks)
            .select(*block_cols, "elevation", "quality")
            .mapInArrow(split_blocks, _PIECE_SCHEMA)
            .groupBy(*TILE_KEY)
            .agg(
                F.min("cell_size").alias("cell_size"),
                F.collect_set("piece").alias("pieces"),
            )
            .filter(f"exists(pieces, p -> {in_core})")
            .withColumn("has_neighbours", F.expr(f"exists(pieces, p -> {in_halo})"))
        )
        return cls(rows, side)

    def stored(self) -> Patches:
        """Return the patches checkpointed for reuse across multiple passes."""
        return replace(self, rows=materialize(self.rows))

    def with_neighbours(self) -> Patches:
        """Filter to patches with neighbours. A single-patch basin needs no boundary exchange."""
        return replace(self, rows=self.rows.filter("has_neighbours"))

    def map(self, func: PatchFunction, output_ddl: str) -> DataFrame:
        """Apply ``func`` to each patch, returning ``huc`` and the columns in ``output_ddl``."""
        schema = f"huc string, {output_ddl}"
        arrow_schema = as_arrow(schema)
        side = self.side
        patch_cls = self.kind

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            results = (
                (row["huc"], result)
                for batch in batches
                for row in batch.to_pylist()
                for result in func(patch_cls(row, side), row)
            )
            return build_basin_batches(results, arrow_schema)

        return self.rows.mapInArrow(map_batches, schema)

    def _key_of_node(self) -> list[Column]:
        return [
            F.col("huc"),
            F.expr(f"int(node div {ROW_STRIDE} div {self.side}) as idx_0"),
            F.expr(f"int(node % {ROW_STRIDE} div {self.side}) as idx_1"),
        ]

    def holding(self, nodes: DataFrame) -> Patches:
        """Filter to the patches that contain at least one of the given nodes."""
        keys = nodes.select(*self._key_of_node()).distinct()
        rows = adaptive_join(self.rows, keys, TILE_KEY, "left_semi", spread_by=TILE_KEY)
        return replace(self, rows=rows)

    def attach(self, name: str, boundary_values: DataFrame) -> Patches:
        """Join each patch to the values for its boundary nodes, as a struct of parallel arrays.

        Only those values are materialized, so later passes need no second copy of the elevation.
        """
        fields = [column for column in boundary_values.columns if column != "huc"]
        per_patch = materialize(
            boundary_values.groupBy(*self._key_of_node())
            .agg(F.collect_list(F.struct(*fields)).alias("rim"))
            .select(
                *TILE_KEY,
                F.struct(*(F.col("rim")[f].alias(f) for f in fields)).alias(name),
            )
        )
        per_patch = per_patch.hint(
            "broadcast" if fits_broadcast(per_patch) else "merge"
        )
        return replace(self, rows=self.rows.join(per_patch, list(TILE_KEY), "left"))
