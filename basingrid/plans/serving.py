"""Jobs that process the scoring service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.values import to_utc_date
from basingrid.layers import FLASH_LAYERS, TILE_GEOMETRY_COLUMNS, TILE_KEY
from basingrid.operators import requests
from basingrid.operators.grid import list_basins, lookup_tiles
from basingrid.operators.registry import MODEL_PREFIX, load_level_models
from basingrid.sources.tables import read_table
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import materialize, resolve_output_folder

__all__ = [
    "answer_score_requests",
    "lookup_requested_tiles",
    "request_demand_approx",
    "route_requests",
]

# Each HyperLogLog sketch has 2**SKETCH_BITS registers, giving a standard error of about 0.8%.
SKETCH_BITS = 14


def route_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = MODEL_PREFIX,
    registry: str | None = None,
) -> DataFrame:
    """Return each request with its parsed fields, response type and the model for its runoff."""
    models = load_level_models(
        read_table(spark, data_dir, "model_registry", registry), prefix
    )
    parsed_requests = requests.deduplicate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    return requests.route_to_models(parsed_requests, models).selectExpr(
        "request_id",
        "kind",
        "runoff",
        "huc",
        "idx_0 as tile_row",
        "idx_1 as tile_col",
        "level",
        "model_name",
        "model_version",
    )


def lookup_requested_tiles(
    spark: SparkSession, data_dir: str, *, tiles: str | None = None
) -> DataFrame:
    """Return the model inputs for every requested tile, which form the scorer's working set."""
    parsed_requests = requests.parse_requests(
        read_table(spark, data_dir, "score_requests")
    )
    tile_table = read_table(spark, data_dir, "terrain_tiles", tiles)
    requested_tiles = lookup_tiles(tile_table, parsed_requests.filter("kind = 'score'"))
    return requested_tiles.select(*TILE_KEY, *TILE_GEOMETRY_COLUMNS, *FLASH_LAYERS)


def answer_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    prefix: str = MODEL_PREFIX,
    tiles: str | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Respond to each request with a tile's scores, the basin count, or a basin's extent.

    Models are named ``<prefix>_<level>_0``; ``tiles`` and ``registry`` override the locations of
    those tables. Writes ``responses`` as JSON, one ``basin_list`` shared by all requests for it,
    and ``malformed_requests`` with their bodies.
    """
    models = load_level_models(
        read_table(spark, data_dir, "model_registry", registry), prefix
    )
    tile_table = read_table(spark, data_dir, "terrain_tiles", tiles)
    parsed_requests = materialize(
        requests.deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    )

    output = resolve_output_folder(spark, output, "answer_score_requests")
    VersionedTable(spark, f"{output}/malformed_requests").write(
        requests.malformed_requests(parsed_requests)
    )
    basins = VersionedTable(spark, f"{output}/basin_list", "json").write(
        list_basins(tile_table)
    )
    responses = materialize(
        requests.build_responses(parsed_requests, tile_table, models, basins.count())
    )
    VersionedTable(spark, f"{output}/responses", "json").write(responses)
    return responses


def request_demand_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count score requests per UTC day, with approximate distinct tiles, basins and callers."""
    parsed_requests = requests.deduplicate_requests(
        read_table(spark, data_dir, "score_requests")
    )
    distinct_cols = {
        "n_tiles": F.xxhash64(*TILE_KEY),
        "n_basins": "huc",
        "n_callers": "caller_id",
    }
    return (
        parsed_requests.filter("kind = 'score'")
        .groupBy(to_utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("n_requests"),
            *(
                F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
