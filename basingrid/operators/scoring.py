"""Apply flood models to tiles and cells. The scoring step itself requires no shuffle.

A single model is applied to a table of cells as a column expression. Tiles are scored in Arrow
batches, because exploding them and regrouping the cells would shuffle every value. Multi-model
scoring also uses Arrow batches, because the generated code is too large for the JVM to compile.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.predictions import prediction, probability
from basingrid.functions.values import all_present
from basingrid.kernels.batches import (
    select_columns,
    flatten_layer,
    concat_ranges,
    unflatten_layer,
    count_tile_cells,
    iter_tile_slices,
)
from basingrid.kernels.logistic import predict_probabilities
from basingrid.layers import FLASH_LAYERS, THRESHOLD_RUNOFF, TILE_KEY
from basingrid.models import FloodModel
from basingrid.operators.features import label_by_runoff
from basingrid.schemas import build_schema_ddl
from basingrid.workspace import spread

_ARRAY_TYPES = {"probability": "array<double>", "prediction": "array<int>"}

# Limits Spark's default 10,000-row Arrow batch to about 5 MB of floats, or two standard tiles.
_VALUES_PER_ROW = 128

_BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _unique_names(*names: str) -> list[str]:
    return list(dict.fromkeys(names))


def _map_tiles(
    tiles: DataFrame,
    columns: Sequence[str],
    layers: Sequence[str],
    transform: _BatchTransform,
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on the given columns and layers in small ``iter_tile_slices`` batches.

    Spark fills a batch up to 10,000 rows or 64 MB, and a worker holds two batches. Both limits are
    set by the caller's session, so rather than change them, each tile is followed by padding rows
    in proportion to its value count. These count toward the row limit and are dropped in the worker.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return transform(
            iter_tile_slices(batch.filter(batch["_is_tile"]) for batch in batches)
        )

    inputs = tiles.select(
        *_unique_names(*columns, "dims", *layers), F.lit(True).alias("_is_tile")
    )
    # Pad with empty arrays, because Arrow takes quadratic time on consecutive null arrays.
    padding_fields = [
        (F.array() if dtype.startswith("array") else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name, dtype in inputs.dtypes
    ]
    n_values = sum(
        F.zeroifnull(F.array_size(layer)) for layer in _unique_names(*layers)
    )
    padding = F.array_repeat(
        F.struct(*padding_fields), (n_values / _VALUES_PER_ROW).cast("int")
    )
    return inputs.select(
        F.inline(F.concat(F.array(F.struct("*")), padding))
    ).mapInArrow(map_batches, schema)


def _extract_complete_cells(
    tiles: pa.RecordBatch, layers: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return tile sizes, a mask of complete cells (all layers finite) and those cells' values."""
    sizes = count_tile_cells(tiles)
    values = {layer: flatten_layer(tiles[layer], sizes) for layer in layers}
    is_complete = np.logical_and.reduce(
        [np.isfinite(layer) for layer in values.values()]
    )
    return (
        sizes,
        is_complete,
        {name: layer[is_complete] for name, layer in values.items()},
    )


def _compute_checksums(
    sizes: np.ndarray, is_complete: np.ndarray, values: Mapping
) -> np.ndarray:
    """Compute a CRC32 of each tile's scoring inputs: the complete-cell mask and cell values."""
    cells = np.column_stack(list(values.values()))
    offsets = np.cumsum(sizes)[:-1]
    tiles = zip(
        np.split(is_complete, offsets),
        np.split(cells, np.cumsum(is_complete)[offsets - 1]),
    )
    return np.array(
        [zlib.crc32(tile_values, zlib.crc32(mask)) for mask, tile_values in tiles],
        np.int64,
    )


def compute_tile_checksums(
    tiles: DataFrame,
    keep: Sequence[str] = TILE_KEY,
    layers: Sequence[str] = FLASH_LAYERS,
) -> DataFrame:
    """Return each tile's ``keep`` columns and the same ``checksum`` as ``score_tiles``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = pa.array(
                _compute_checksums(*_extract_complete_cells(batch, layers))
            )
            yield batch.select(keep).append_column("checksum", checksums)

    return _map_tiles(
        tiles,
        keep,
        layers,
        map_batches,
        build_schema_ddl(tiles, keep, checksum="bigint"),
    )


def lookup_by_level(
    values: Mapping[int, float], level: Column | str = "level"
) -> Column:
    """Look up a per-level constant, such as a model threshold; null if the level is missing."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in values.items() for item in pair)
    )
    return F.try_element_at(lookup_map, level) if values else F.lit(None)


def resolve_model_level(
    runoff: Column | str, models: Mapping[int, FloodModel]
) -> Column:
    """Round runoff half to even to get its level; null if that level has no model (no fallback)."""
    level = F.rint(runoff).try_cast("int")
    return F.when(level.isin(*models), level)


def apply_model(
    cells: DataFrame, model: FloodModel, layers: Sequence[str] = FLASH_LAYERS
) -> DataFrame:
    """Add ``probability`` and ``prediction``, both null unless all ``layers`` are present."""
    flood_probability = F.when(all_present(layers), probability(model))
    return cells.withColumn("probability", flood_probability).withColumn(
        "prediction", prediction(model.threshold)
    )


def score_tiles(
    tiles: DataFrame,
    models: Mapping[int, FloodModel],
    keep: Sequence[str] = TILE_KEY,
    arrays: Sequence[str] = ("probability",),
    layers: Sequence[str] = FLASH_LAYERS,
    with_checksum: bool = False,
) -> DataFrame:
    """Score tiles, returning one row per tile and level.

    An optional ``levels`` array column restricts the levels scored for each tile. The output has
    the ``keep`` columns, ``level``, ``n_scored`` (complete cells), ``n_flooded`` and
    ``expected_flooded`` (the sum of the probabilities). ``arrays`` selects the per-cell outputs,
    ``probability`` and ``prediction``, in which incomplete cells are null to preserve positions.
    """
    output_types = {
        "level": "int",
        "n_scored": "bigint",
        "n_flooded": "bigint",
        "expected_flooded": "double",
        **{name: _ARRAY_TYPES[name] for name in arrays},
        **({"checksum": "bigint"} if with_checksum else {}),
    }
    filter_columns = ["levels"] if "levels" in tiles.columns else []

    def score_batch(
        batch: pa.RecordBatch, levels: Sequence[int]
    ) -> Iterator[pa.RecordBatch]:
        sizes, is_complete, values = _extract_complete_cells(batch, layers)
        starts = np.cumsum(sizes) - sizes
        checksums = (
            [_compute_checksums(sizes, is_complete, values)] if with_checksum else []
        )
        for level, probs in zip(
            levels, predict_probabilities([models[k] for k in levels], values)
        ):
            cell_probs = np.zeros(is_complete.size)
            cell_probs[is_complete] = probs
            flooded = (is_complete & (cell_probs > models[level].threshold)).astype(
                np.int32
            )
            cell_outputs = {"probability": cell_probs, "prediction": flooded}
            columns = [
                np.full(sizes.size, level, np.int32),
                np.add.reduceat(is_complete, starts, dtype=np.int64),
                np.add.reduceat(flooded, starts, dtype=np.int64),
                np.add.reduceat(cell_probs, starts),
                *(
                    unflatten_layer(cell_outputs[name], sizes, ~is_complete)
                    for name in arrays
                ),
                *checksums,
            ]
            yield pa.record_batch(
                batch.select(keep).columns + columns, [*keep, *output_types]
            )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not filter_columns:
                yield from score_batch(batch, list(models))
                continue
            tile_indices = pc.list_parent_indices(batch["levels"])
            tile_levels = batch["levels"].flatten()
            for level in models.keys() & set(tile_levels.unique().to_pylist()):
                yield from score_batch(
                    batch.take(tile_indices.filter(pc.equal(tile_levels, level))),
                    [level],
                )

    schema = build_schema_ddl(tiles, keep, **output_types)
    return _map_tiles(
        spread(tiles, *TILE_KEY), [*keep, *filter_columns], layers, map_batches, schema
    )


def score_tile_cells(
    tiles: DataFrame,
    models: Mapping[str, FloodModel],
    keep: Sequence[str] = TILE_KEY,
    carry: Sequence[str] = (),
    layers: Sequence[str] = FLASH_LAYERS,
) -> DataFrame:
    """Return one row per complete tile cell, with one probability column per key of ``models``.

    Each row also has the tile's ``keep`` columns, ``local_pos`` and the cell's values from the
    float passthrough layers in ``carry`` (null where missing).
    """
    output_types = {
        "local_pos": "int",
        **dict.fromkeys(carry, "float"),
        **dict.fromkeys(models, "double"),
    }

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, is_complete, values = _extract_complete_cells(batch, layers)
            tile_indices = np.repeat(np.arange(sizes.size), sizes)[is_complete]
            passthrough = [
                flatten_layer(batch[name], sizes)[is_complete] for name in carry
            ]
            columns = [
                *batch.select(keep).take(tile_indices).columns,
                concat_ranges(np.zeros_like(sizes), sizes)[is_complete].astype(
                    np.int32
                ),
                *(pa.array(layer, mask=~np.isfinite(layer)) for layer in passthrough),
                *predict_probabilities(list(models.values()), values),
            ]
            yield pa.record_batch(columns, [*keep, *output_types])

    schema = build_schema_ddl(tiles, keep, **output_types)
    return _map_tiles(
        spread(tiles, *TILE_KEY), keep, [*carry, *layers], map_batches, schema
    )


def count_prediction_changes(
    tiles: DataFrame,
    model_pairs: Mapping[int, tuple[FloodModel, FloodModel]],
    keep: Sequence[str],
) -> DataFrame:
    """Count the complete cells where two models disagree, per tile and level, as ``n_changed``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, is_complete, values = _extract_complete_cells(batch, FLASH_LAYERS)
            tile_indices = np.repeat(np.arange(sizes.size), sizes)[is_complete]
            for level, pair in model_pairs.items():
                old, new = (
                    p > m.threshold
                    for m, p in zip(pair, predict_probabilities(pair, values))
                )
                counts = np.bincount(tile_indices[old != new], minlength=sizes.size)
                outputs = {
                    "level": np.full(sizes.size, level, np.int32),
                    "n_changed": counts,
                }
                yield pa.record_batch(select_columns(batch, keep) | outputs)

    schema = build_schema_ddl(tiles, keep, level="int", n_changed="bigint")
    return _map_tiles(spread(tiles, *TILE_KEY), keep, FLASH_LAYERS, map_batches, schema)


def score_cells(
    cells: DataFrame, models: Mapping[str, FloodModel], keep: Sequence[str]
) -> DataFrame:
    """Score complete cells, returning ``keep`` and one probability column per key of ``models``."""
    layers = _unique_names(
        *(layer for model in models.values() for layer in model.layers)
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {
                layer: batch[layer].to_numpy(zero_copy_only=False) for layer in layers
            }
            probs = predict_probabilities(list(models.values()), values)
            yield pa.record_batch(
                [*batch.select(keep).columns, *probs], [*keep, *models]
            )

    schema = build_schema_ddl(cells, keep, **dict.fromkeys(models, "double"))
    return spread(cells.select(*_unique_names(*keep, *layers))).mapInArrow(
        map_batches, schema
    )


def get_models_by_column(models: Mapping[int, FloodModel]) -> dict[str, FloodModel]:
    """Return the models keyed by probability column name, in ascending level order."""
    return {f"level_{level}": models[level] for level in sorted(models)}


def add_flood_onsets(scored: DataFrame, models: Mapping[int, FloodModel]) -> DataFrame:
    """Add ``onset_level``, the lowest level at which each cell is predicted to flood.

    Expects the probability columns named by ``get_models_by_column``. A cell is ``consistent``
    if it also floods at all higher levels.
    """
    flood_flags = [
        F.col(name) > model.threshold
        for name, model in get_models_by_column(models).items()
    ]
    onset = F.coalesce(
        *(
            F.when(is_flooded, level)
            for level, is_flooded in zip(sorted(models), flood_flags)
        )
    )
    is_monotonic = reduce(
        and_, (~lower | higher for lower, higher in pairwise(flood_flags)), F.lit(True)
    )
    return scored.withColumns({"onset_level": onset, "consistent": is_monotonic})


def unpivot_levels(scored: DataFrame, models: Mapping[int, FloodModel]) -> DataFrame:
    """Unpivot scored cells to one row per level, with its probability, prediction and label.

    Expects the probability columns named by ``get_models_by_column`` and the threshold runoff at
    which each cell floods.
    """
    level_structs = [
        F.struct(
            F.lit(level).alias("level"),
            F.col(name).alias("probability"),
            prediction(model.threshold, name).alias("prediction"),
            label_by_runoff(level).alias("label"),
        )
        for level, (name, model) in zip(
            sorted(models), get_models_by_column(models).items()
        )
    ]
    return scored.select("*", F.inline(F.array(*level_structs))).drop(
        *get_models_by_column(models)
    )


def score_levels(
    cells: DataFrame, models: Mapping[int, FloodModel], *keep: str
) -> DataFrame:
    """Score usable flash-flood cells with every level's model, in the ``unpivot_levels`` format."""
    return unpivot_levels(
        score_cells(cells, get_models_by_column(models), [*keep, THRESHOLD_RUNOFF]),
        models,
    )
