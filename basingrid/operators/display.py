"""Prepare rasters for web maps: resample to a longitude/latitude grid and apply colour ramps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.coordinates import (
    from_latitude,
    from_longitude,
    to_latitude,
    to_longitude,
)
from basingrid.functions.values import present, quoted
from basingrid.layers import TILE_KEY
from basingrid.operators.grid import explode_tiles
from basingrid.operators.joins import adaptive_join
from basingrid.workspace import spread

Ramp = Sequence[tuple[int, int, int, int]]

PIXELS_PER_DEGREE = 3600
CHANNELS = ("red", "green", "blue", "alpha")


def build_colour_ramp(
    stops: Mapping[float, tuple[int, int, int]], size: int = 256
) -> Ramp:
    """Interpolate an opaque ramp between RGB colour stops at ascending positions from 0 to 1."""
    positions = np.linspace(0, 1, size)
    channels = [
        np.interp(positions, list(stops), channel_values)
        for channel_values in zip(*stops.values())
    ]
    return tuple((*colour, 255) for colour in np.rint(channels).astype(int).T.tolist())


BLUE_TO_YELLOW = build_colour_ramp({0: (0, 0, 255), 1: (255, 255, 0)})


def _add_pixel_indexes(tiles: DataFrame, per_degree: int) -> DataFrame:
    """Add ``pixel_cols`` and ``pixel_rows``, which map a tile's target pixels to source cells.

    Longitude depends only on x and latitude only on y, so each axis is converted independently.
    """

    def compute_pixel_centres(bounds_col: str, to_degrees, from_degrees) -> Column:
        first, last = (
            F.floor(to_degrees(F.col(bounds_col)[i]) * per_degree) for i in (0, 1)
        )
        return F.transform(
            F.sequence(first, last),
            lambda pixel: F.struct(
                pixel.alias("pixel"),
                from_degrees((pixel + 0.5) / per_degree).alias("at"),
            ),
        )

    def map_to_cells(in_bounds: str, fraction: str, size: str, centres: str) -> Column:
        cell_index = f"least(int({fraction} * {size}), {size} - 1)"
        return F.expr(
            f"transform(filter({centres}, c -> {in_bounds}), c -> struct(c.pixel, {cell_index} as cell))"
        )

    return tiles.withColumns(
        {
            "pixel_cols": compute_pixel_centres("lon", to_longitude, from_longitude),
            "pixel_rows": compute_pixel_centres("lat", to_latitude, from_latitude),
        }
    ).withColumns(
        {
            "pixel_cols": map_to_cells(
                "lon[0] <= c.at and c.at < lon[1]",
                "(c.at - lon[0]) / (lon[1] - lon[0])",
                "dims[1]",
                "pixel_cols",
            ),
            "pixel_rows": map_to_cells(
                "lat[0] < c.at and c.at <= lat[1]",
                "(lat[1] - c.at) / (lat[1] - lat[0])",
                "dims[0]",
                "pixel_rows",
            ),
        }
    )


def _downsample_pixels(tiles: DataFrame, step: int) -> DataFrame:
    """Keep every ``step``-th pixel column and row, counted from each basin's north-west pixel."""
    basin_origins = (
        tiles.filter("size(pixel_cols) > 0 and size(pixel_rows) > 0")
        .groupBy("huc")
        .agg(
            F.expr("min(array_min(pixel_cols.pixel)) as west_pixel"),
            F.expr("max(array_max(pixel_rows.pixel)) as north_pixel"),
        )
    )
    return adaptive_join(
        tiles, basin_origins, ["huc"], "inner", spread_by=TILE_KEY
    ).withColumns(
        {
            "pixel_cols": F.expr(
                f"filter(pixel_cols, c -> (c.pixel - west_pixel) % {step} = 0)"
            ),
            "pixel_rows": F.expr(
                f"filter(pixel_rows, r -> (north_pixel - r.pixel) % {step} = 0)"
            ),
        }
    )


def warp_to_lonlat(
    tiles: DataFrame,
    layers: Sequence[str],
    step: int = 1,
    per_degree: int = PIXELS_PER_DEGREE,
) -> DataFrame:
    """Resample tiles by nearest neighbour onto a global grid of pixels (``gx``, ``gy``).

    A pixel's centre is at longitude (gx + 0.5) / per_degree, and likewise for latitude. Each pixel
    takes the values of the cell containing its centre; a cell includes its west and north edges.
    Each tile emits its own pixels, so pixel values are not shuffled, and pixels skipped by
    ``step`` are never generated.
    """
    tiles = _add_pixel_indexes(spread(tiles, *TILE_KEY), per_degree)
    if step > 1:
        tiles = _downsample_pixels(tiles, step)
    quoted_layers = [quoted(layer) for layer in layers]
    row_exprs = ", ".join(
        f"slice({name}, r.cell * dims[1] + 1, dims[1]) as {name}"
        for name in quoted_layers
    )
    pixel_exprs = ", ".join(f"get({name}, c.cell) as {name}" for name in quoted_layers)
    return (
        tiles.selectExpr(
            "huc",
            "pixel_cols",
            f"inline(transform(pixel_rows, r -> struct(r.pixel as gy, {row_exprs})))",
        )
        .selectExpr(
            "huc",
            "gy",
            f"inline(transform(pixel_cols, c -> struct(c.pixel as gx, {pixel_exprs})))",
        )
        .select("huc", "gx", "gy", *map(present, layers))
    )


def _compute_basin_ranges(df: DataFrame, column: str) -> DataFrame:
    value = F.col(column).cast("double")
    return df.groupBy("huc").agg(
        F.min(value).alias("_low"), F.max(value).alias("_high")
    )


def _apply_colour_ramp(
    df: DataFrame, column: str, ramp: Ramp, opacity: float
) -> DataFrame:
    """Add ``shade``, ``colour_index`` and RGBA columns. Constant-valued basins are transparent."""
    if not ramp or any(len(colour) != len(CHANNELS) for colour in ramp):
        raise ValueError("A ramp is a non-empty list of (red, green, blue, alpha)")
    if not 0 <= opacity <= 1:
        raise ValueError(f"The opacity must lie between 0 and 1, not {opacity}")
    ramp_with_opacity = [
        (red, green, blue, round(alpha * opacity)) for red, green, blue, alpha in ramp
    ]
    return df.selectExpr(
        "* except (_low, _high)",
        f"try_divide({quoted(column)} - _low, _high - _low) as shade",
        f"if(shade = 1, {len(ramp) - 1}, int(shade * {len(ramp)})) as colour_index",
        *(
            f"coalesce(get(array({', '.join(map(str, channel_values))}), colour_index), 0) as {channel}"
            for channel, channel_values in zip(CHANNELS, zip(*ramp_with_opacity))
        ),
    )


def colorize_tiles(
    tiles: DataFrame, layer: str, ramp: Ramp = BLUE_TO_YELLOW, opacity: float = 1.0
) -> DataFrame:
    """Colour each non-missing cell of a layer by its value, min-max scaled per basin."""
    basin_ranges = _compute_basin_ranges(explode_tiles(tiles, [layer], ["huc"]), layer)
    with_ranges = adaptive_join(
        tiles, basin_ranges, ["huc"], "inner", spread_by=TILE_KEY
    )
    cells = explode_tiles(with_ranges, [layer], [*TILE_KEY, "_low", "_high"]).dropna(
        subset=[layer]
    )
    return _apply_colour_ramp(cells, layer, ramp, opacity)


def colorize_pixels(
    pixels: DataFrame, column: str, ramp: Ramp = BLUE_TO_YELLOW, opacity: float = 1.0
) -> DataFrame:
    """Colour each pixel by its value, min-max scaled per basin."""
    with_ranges = adaptive_join(
        pixels,
        _compute_basin_ranges(pixels, column),
        ["huc"],
        "inner",
        spread_by=["gx", "gy"],
    )
    return _apply_colour_ramp(with_ranges, column, ramp, opacity)
