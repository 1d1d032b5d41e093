"""Summary statistics for layers, computed in a single pass over the tiles."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.functions.values import quoted, region
from basingrid.kernels.batches import flatten_layer, count_tile_cells
from basingrid.operators.grid import explode_tiles
from basingrid.operators.joins import adaptive_join
from basingrid.schemas import build_schema_ddl
from basingrid.workspace import materialize

# KLL sketch size. At this size the rank error is below 0.0007 with 99% confidence.
SKETCH_SIZE = 4096


def summarize_tiles(
    tiles: DataFrame, keep_cols: Sequence[str], layers: Sequence[str]
) -> DataFrame:
    """Compute one summary row per tile, without a shuffle.

    The output has ``keep_cols``, the number of cells with a value in any layer (``n_data``) and in
    all layers (``n_complete``), and ``<layer>_mean`` for the first layer.
    """
    stat_cols = {
        "n_data": "bigint",
        "n_complete": "bigint",
        f"{layers[0]}_mean": "double",
    }

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = count_tile_cells(batch)
            values = [flatten_layer(batch[layer], sizes) for layer in layers]
            is_finite = np.array([np.isfinite(layer) for layer in values])
            sum_per_tile = partial(np.add.reduceat, indices=np.cumsum(sizes) - sizes)
            n_data, n_complete, n_first_layer = (
                sum_per_tile(mask, dtype=np.int64)
                for mask in (is_finite.any(0), is_finite.all(0), is_finite[0])
            )
            total = sum_per_tile(np.where(is_finite[0], values[0], 0), dtype=np.float64)
            mean = pa.array(
                total / np.maximum(n_first_layer, 1), mask=n_first_layer == 0
            )
            columns = [*batch.select(keep_cols).columns, n_data, n_complete, mean]
            yield pa.record_batch(columns, [*keep_cols, *stat_cols])

    inputs = tiles.select(*dict.fromkeys([*keep_cols, "dims", *layers]))
    return inputs.mapInArrow(summarize, build_schema_ddl(tiles, keep_cols, **stat_cols))


def _aggregate_per_layer(
    tiles: DataFrame, by: str, layers: Sequence[str], agg_sql: str
) -> DataFrame:
    """Aggregate all layers in wide format, then unpivot to one row per group and layer.

    ``agg_sql`` is a SQL template with ``{0}`` for the layer. Layers with no values are dropped.
    """
    layer_structs = [
        F.struct(
            F.lit(layer).alias("layer"),
            F.count(layer).alias("n_values"),
            F.expr(f"struct({agg_sql.format(quoted(layer))}) as statistics"),
        )
        for layer in layers
    ]
    return (
        explode_tiles(tiles, layers, [by])
        .groupBy(by)
        .agg(F.array(*layer_structs).alias("layers"))
        .select(by, F.inline("layers"))
        .filter("n_values > 0")
        .select(by, "layer", "n_values", "statistics.*")
    )


def profile_rollup(tiles: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Compute each layer's count, zero count, range, mean and stddev by basin, region and overall.

    Regional and overall statistics are pooled from the per-basin moments, centred on the pooled
    mean for numerical stability.
    """
    basin_stats = materialize(
        _aggregate_per_layer(
            tiles,
            "huc",
            layers,
            "count_if({0} = 0) as n_zero, double(min({0})) as low, double(max({0})) as high,"
            " avg({0}) as mean, var_pop({0}) as variance",
        )
    )
    keys = ["scope", "code", "layer"]
    by_scope = basin_stats.withColumn("region", region()).selectExpr(
        "* except (region)", "stack(2, 'region', region, 'all', '') as (scope, code)"
    )
    means = by_scope.groupBy(*keys).agg(
        F.expr("sum(mean * n_values) / sum(n_values) as area_mean")
    )
    sum_of_squares = "sum(n_values * (variance + pow(mean - area_mean, 2)))"
    return (
        adaptive_join(by_scope, means, keys, "inner", spread_by=["huc"])
        .unionByName(
            basin_stats.selectExpr(
                "*", "'basin' as scope", "huc as code", "mean as area_mean"
            )
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(n_values) as n_values"),
            F.expr("sum(n_zero) as n_zero"),
            F.expr("min(low) as min_value"),
            F.expr("max(high) as max_value"),
            F.expr("min(area_mean) as mean_value"),
            F.expr(
                f"sqrt(try_divide({sum_of_squares}, sum(n_values) - 1)) as std_value"
            ),
        )
    )


def compute_regional_quantiles(
    tiles: DataFrame, layers: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute approximate quantiles per region and layer, one column per ``quantiles`` entry."""
    sketches = _aggregate_per_layer(
        tiles.withColumn("region", region()),
        "region",
        layers,
        f"kll_sketch_agg_float({{0}}, {SKETCH_SIZE}) as sketch",
    )
    return sketches.select(
        "region",
        "layer",
        "n_values",
        *(
            F.kll_sketch_get_quantile_float("sketch", F.lit(rank))
            .cast("double")
            .alias(name)
            for name, rank in quantiles.items()
        ),
    )
