"""Spatial joins that match points to their containing basin, tile and cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.arrays import TILE_CELL_COUNT_SQL
from basingrid.functions.coordinates import (
    from_latitude,
    from_longitude,
    to_latitude,
    to_longitude,
)
from basingrid.functions.polygons import (
    find_edge_crossings,
    is_inside,
    extract_ring_edges,
)
from basingrid.functions.values import quoted
from basingrid.layers import TILE_KEY
from basingrid.operators.grid import lookup_tiles
from basingrid.operators.joins import (
    fits_broadcast,
    adaptive_join,
    prune_scan,
    apply_bloom_filter,
    salted_join,
)
from basingrid.workspace import materialize

IS_VALID_POINT = "(abs(lon) <= 180 and abs(lat) <= 90) is true"

# Each basin is indexed on a grid of 4**scale cells per degree, sized for about this many edges
# per cell. Long, complex boundaries therefore get fine grids, and simple ones get coarse grids.
EDGES_PER_CELL = 8
MIN_SCALE, MAX_SCALE = -4, 12

# Number of consecutive scales that share zones, where a zone is a cell at the coarsest of those
# scales. A zone has at most 16 by 16 cells, which limits the bands each point is compared with.
SCALES_PER_ZONE = 3
_ZONE_KEY = ("zone_scale", "zone_row", "zone_column")

# Broadcast the index if its cells list at most this many edges (up to about 50 MB).
BROADCAST_EDGES = 1_000_000

# Shuffling one cell as its own row costs about as much as shuffling this many in tile arrays.
MIN_CELLS_PER_SITE = 4
# Above this many sites, the Bloom filter on their cells has fewer than two bits per site.
MAX_FILTERED_SITES = 16_000_000

_CELL_KEY = (*TILE_KEY, "local_pos")


def transform_coordinates(
    points: DataFrame, x: str, y: str, source: Column, target: Column
) -> DataFrame:
    """Reproject the ``x`` and ``y`` columns from the ``source`` CRS to the ``target`` CRS."""
    longitude = to_longitude(F.col(x), source)
    latitude = to_latitude(F.col(y), source)
    return points.withColumns(
        {
            x: F.when(source == target, F.col(x)).otherwise(
                from_longitude(longitude, target)
            ),
            y: F.when(source == target, F.col(y)).otherwise(
                from_latitude(latitude, target)
            ),
        }
    )


def _grid_index_sql(degrees: str, scale: str = "scale") -> str:
    return f"floor(({degrees}) * pow(4, {scale}))"


def _zone_index_sql(grid_index: str) -> str:
    return f"floor({grid_index} / pow(4, scale - zone_scale))"


def _split_into_bands(boundaries: DataFrame) -> DataFrame:
    """Return one row per boundary and latitude ``band``, with the ``edges`` that intersect it.

    Each boundary is a single row, so sorting its edges by band groups them without a shuffle.
    """
    bands = f"sequence({_grid_index_sql('edge.y0')}, {_grid_index_sql('edge.y1')})"
    band_edges = f"flatten(transform(edges, edge -> transform({bands}, band -> struct(band, edge))))"
    is_new_band = "get(reached, i).band is distinct from get(reached, i - 1).band"
    band_slice = "slice(reached, cuts[n] + 1, next_cut - cuts[n])"
    band_slices = (
        f"transform(slice(cuts, 2, size(cuts)), (next_cut, n) -> {band_slice})"
    )
    return (
        boundaries.selectExpr("huc", "scale", f"sort_array({band_edges}) as reached")
        .selectExpr(
            "*", f"filter(sequence(0, size(reached)), i -> {is_new_band}) as cuts"
        )
        .selectExpr("huc", "scale", f"explode({band_slices}) as run")
        .selectExpr("huc", "scale", "run[0].band as band", "run.edge as edges")
    )


def _group_edges_by_band(basins: DataFrame) -> DataFrame:
    """Group each basin's edges by band (grid row) and add their west and east bounds."""
    cell_size = (
        f"greatest(sqrt(x_span * y_span * {EDGES_PER_CELL} / size(points)),"
        " (x_span + y_span) / size(points))"
    )
    scale = (
        f"least(greatest(int(rint(-log(4, {cell_size}))), {MIN_SCALE}), {MAX_SCALE})"
    )
    bands = _split_into_bands(
        basins.selectExpr("huc", "rings", "flatten(rings) as points")
        .filter("size(points) > 0")
        .selectExpr(
            "*",
            "array_max(points.x) - array_min(points.x) as x_span",
            "array_max(points.y) - array_min(points.y) as y_span",
        )
        .selectExpr("huc", "rings", f"{scale} as scale")
        .select("huc", "scale", extract_ring_edges("rings").alias("edges"))
    )
    # Merge rows with the same HUC into one boundary.
    if not basins.groupBy("huc").count().filter("count > 1").isEmpty():
        edges = F.flatten(F.collect_list("edges")).alias("edges")
        bands = bands.groupBy("huc", "scale", "band").agg(edges)
    return bands.selectExpr(
        "*",
        "array_min(edges.x0 || edges.x1) as west",
        "array_max(edges.x0 || edges.x1) as east",
    )


class BasinIndex:
    """Grid index of basin boundaries that turns point-in-polygon lookups into an equi-join.

    Each cell lists only the basin edges that intersect its latitude band. The join key is the
    zone, a square block of cells, so a band is replicated per zone rather than per cell, and one
    copy of a point covers several scales. The index is checkpointed and can be reused across
    lookups, such as streaming micro-batches.
    """

    def __init__(self, basins: DataFrame) -> None:
        bands = materialize(_group_edges_by_band(basins)).selectExpr(
            "scale",
            "pow(4, scale) as cells_per_degree",
            "band",
            f"{_grid_index_sql('west')} as first_column",
            f"{_grid_index_sql('east')} as last_column",
            "huc as basin",
            "edges",
        )
        scales, modal_scale, n_edges = bands.agg(
            F.collect_set("scale"),
            F.mode("scale", deterministic=True),
            F.expr("sum(size(edges) * (last_column - first_column + 1))"),
        ).first()
        self._is_small = (n_edges or 0) <= BROADCAST_EDGES
        # The most common scale gets zones of 4 by 4 cells, about as wide as a band.
        base_scale = (modal_scale or 0) - 1
        self._zone_scales = sorted(
            {scale - (scale - base_scale) % SCALES_PER_ZONE for scale in scales}
        )
        zone_scale = F.expr(f"scale - pmod(scale - {base_scale}, {SCALES_PER_ZONE})")
        zone_columns = f"sequence({_zone_index_sql('first_column')}, {_zone_index_sql('last_column')})"
        zone_bands = bands.withColumn("zone_scale", zone_scale).selectExpr(
            "*",
            f"{_zone_index_sql('band')} as zone_row",
            f"explode({zone_columns}) as zone_column",
        )
        # Add a null placeholder row per zone so that points outside all its bands are not dropped.
        self._bands = zone_bands.unionByName(
            zone_bands.select(*_ZONE_KEY).distinct(), allowMissingColumns=True
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Deduplicate ``points`` and add the ``huc`` of the basin containing ``lon`` and ``lat``.

        The lowest HUC is used where basins overlap. It is null for points outside every basin.
        """
        columns = points.columns
        scales = F.when(
            F.expr(IS_VALID_POINT), F.lit(self._zone_scales).cast("array<int>")
        )
        probes = (
            (points if self._is_small else points.distinct())
            .withColumn("zone_scale", F.explode_outer(scales))
            .withColumn("zone_row", F.expr(_grid_index_sql("lat", "zone_scale")))
            .withColumn("zone_column", F.expr(_grid_index_sql("lon", "zone_scale")))
        )
        if self._is_small:
            candidates = probes.join(F.broadcast(self._bands), list(_ZONE_KEY), "left")
        else:
            candidates = salted_join(
                probes, self._bands, _ZONE_KEY, "left", spread_by=columns
            )
        row, column = (
            f"floor({degrees} * cells_per_degree)" for degrees in ("lat", "lon")
        )
        in_band = f"{row} = band and {column} between first_column and last_column"
        in_basin = is_inside(find_edge_crossings("edges", F.col("lat")), F.col("lon"))
        return (
            candidates.filter(f"band is null or {in_band}")
            .select(*columns, F.when(in_basin, F.col("basin")).alias("basin"))
            .groupBy(*columns)
            .agg(F.min("basin").alias("huc"))
        )


def _find_candidate_tiles(sites: DataFrame, tiles: DataFrame, key: str) -> DataFrame:
    """Project each site to ``x`` and ``y`` in its basin's CRS and estimate its tile from the grid.

    A site near a tile border gets the tiles on both sides as candidates, to be resolved against
    their stored bounds.
    """

    def tile_spacing(start_edge: str, end_edge: str, index: str) -> Column:
        spacing = f"try_divide(max({start_edge}) - min({start_edge}), max({index}) - min({index}))"
        return F.expr(f"coalesce({spacing}, max(abs({end_edge} - {start_edge})))")

    def explode_indices(first_index: str, offset: str) -> Column:
        low, high = (f"{first_index} + floor({offset} {sign} 1e-3D)" for sign in "-+")
        return F.expr(
            f"explode_outer(sequence(try_cast({low} as int), try_cast({high} as int)))"
        )

    grids = tiles.groupBy("huc").agg(
        F.expr("min(crs) as crs"),
        F.expr("min(idx_0) as first_idx_0"),
        F.expr("min(idx_1) as first_idx_1"),
        F.expr("max(lat[1]) as north"),
        F.expr("min(lon[0]) as west"),
        tile_spacing("lat[1]", "lat[0]", "idx_0").alias("y_step"),
        tile_spacing("lon[0]", "lon[1]", "idx_1").alias("x_step"),
    )
    return (
        adaptive_join(sites, grids, ["huc"], "left", spread_by=[key])
        .withColumns(
            {"x": from_longitude(F.col("lon")), "y": from_latitude(F.col("lat"))}
        )
        .withColumn("idx_0", explode_indices("first_idx_0", "(north - y) / y_step"))
        .withColumn("idx_1", explode_indices("first_idx_1", "(x - west) / x_step"))
        .select(key, *TILE_KEY, "x", "y")
    )


def _match_site_cells(
    pairs: DataFrame, candidates: DataFrame, layers: Sequence[str], key: str
) -> DataFrame:
    """Return one row per site, with the cell and layer values from its containing tile, if any."""
    row = "least(int((lat[1] - y) / (lat[1] - lat[0]) * dims[0]), dims[0] - 1)"
    column = "least(int((x - lon[0]) / (lon[1] - lon[0]) * dims[1]), dims[1] - 1)"
    contains_site = "lon[0] <= x and x < lon[1] and lat[0] < y and y <= lat[1]"
    layer_fields = "".join(
        f", get({name}, local_pos) as {name}" for name in map(quoted, layers)
    )
    return (
        pairs.withColumn(
            "local_pos",
            F.expr(f"if({contains_site}, {row} * dims[1] + {column}, null)"),
        )
        .selectExpr(
            key,
            "huc",
            f"if(local_pos is null, null, struct(idx_0, idx_1, local_pos{layer_fields})) as cell",
        )
        .unionByName(candidates.select(key, "huc"), allowMissingColumns=True)
        .groupBy(key, "huc")
        .agg(F.max("cell").alias("cell"))
        .select(key, "huc", "cell.*")
    )


def _should_shuffle_cells(candidates: DataFrame, tile_bounds: DataFrame) -> bool:
    """Return whether to shuffle single cells instead of whole tiles; never with duplicate tiles."""
    n_cells, has_unique_keys = tile_bounds.agg(
        F.expr(f"zeroifnull(sum({TILE_CELL_COUNT_SQL}))"),
        F.count("*") == F.count_distinct(*TILE_KEY),
    ).first()
    return has_unique_keys and candidates.count() <= min(
        n_cells / MIN_CELLS_PER_SITE, MAX_FILTERED_SITES
    )


def _join_cell_layers(
    site_cells: DataFrame, tiles: DataFrame, layers: Sequence[str], key: str
) -> DataFrame:
    """Join each site to its cell's layer values, Bloom-filtering other cells before the shuffle."""
    names = [quoted(layer) for layer in layers]
    cells = (
        tiles.selectExpr(
            *TILE_KEY, *(f"coalesce({name}, array()) as {name}" for name in names)
        )
        .select(
            *TILE_KEY, F.posexplode(F.arrays_zip(*names)).alias("local_pos", "cell")
        )
        .select(*_CELL_KEY, "cell.*")
    )
    matched = site_cells.filter("local_pos is not null")
    unmatched = site_cells.filter("local_pos is null")
    filtered_cells = apply_bloom_filter(cells, matched, _CELL_KEY)
    return (
        salted_join(matched, filtered_cells, _CELL_KEY, "left", spread_by=[key])
        .select(key, *_CELL_KEY, *names)
        .unionByName(unmatched, allowMissingColumns=True)
    )


def sample_tiles(
    sites: DataFrame, tiles: DataFrame, layers: Sequence[str], key: str
) -> DataFrame:
    """Look up the cell and layer values for each site (``key``, ``huc``, ``lon``, ``lat``).

    A cell includes its west and north edges. ``idx_0``, ``idx_1``, ``local_pos`` and the layers
    are null where the site's basin has no tile at that location.
    """
    candidates = materialize(_find_candidate_tiles(sites, tiles, key))
    if fits_broadcast(candidates):
        pairs = prune_scan(tiles, candidates, TILE_KEY).join(
            F.broadcast(candidates), list(TILE_KEY)
        )
        return _match_site_cells(pairs, candidates, layers, key)
    matched_tiles = lookup_tiles(tiles, candidates)
    tile_bounds = materialize(matched_tiles.select(*TILE_KEY, "dims", "lat", "lon"))
    if not _should_shuffle_cells(candidates, tile_bounds):
        pairs = salted_join(
            candidates, matched_tiles, TILE_KEY, "inner", spread_by=[key]
        )
        return _match_site_cells(pairs, candidates, layers, key)
    # Tile bounds are enough to find each site's cell, which avoids shuffling the layer arrays.
    pairs = salted_join(candidates, tile_bounds, TILE_KEY, "inner", spread_by=[key])
    site_cells = materialize(_match_site_cells(pairs, candidates, (), key))
    filtered_tiles = apply_bloom_filter(
        prune_scan(tiles, tile_bounds, TILE_KEY), tile_bounds, TILE_KEY
    )
    return _join_cell_layers(site_cells, filtered_tiles, layers, key)
