"""Parse JSON scoring requests, route them to models and build the responses.

A body looks like ``{"Inputs": {"runoff": 3.2, "huc": "010100310101", "row": 0, "column": 2}}``.
An empty ``huc`` requests the basin list, and a negative row or column requests a basin's extent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.values import all_present
from basingrid.layers import TILE_KEY
from basingrid.models import FloodModel
from basingrid.operators.grid import compute_axis_extents
from basingrid.operators.joins import pruned_join, salted_join
from basingrid.operators.scoring import (
    lookup_by_level,
    score_tiles,
    resolve_model_level,
)

# Numbers are read as strings because they may be quoted. The HUC is read as a variant so we can
# check that it was a JSON string: a numeric HUC would have lost its leading zeros.
REQUEST_SCHEMA = (
    "struct<Inputs: struct<runoff: string, huc: variant, row: string, column: string>>"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
_REQUEST_FIELDS = ("runoff", *TILE_KEY)


def _parse_number(field: str, pattern: str, data_type: str) -> Column:
    text = F.col("inputs")[field]
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``kind`` and its typed ``runoff``, ``huc``, ``idx_0`` and ``idx_1``.

    The kind is the first match among malformed, basins, rows, columns and score. Malformed
    requests have nulls in the four typed fields and are the only ones that retain ``body``.
    An invalid body never fails the job.
    """
    # from_json ignores trailing text, so wrap the body in an array that ends with a sentinel to
    # force a full parse. A body cannot forge the sentinel, as it would have to contain its own hash.
    body_hash = F.md5("body")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(', {"Inputs": {"row": "'), body_hash, F.lit('"}}]')
    )
    is_fully_parsed = (F.size("parsed") == 2) & (
        F.get("parsed", 1)["Inputs"]["row"] == body_hash
    )
    parsed = F.from_json(wrapped_body, f"array<{REQUEST_SCHEMA}>", _STRICT_JSON_OPTIONS)
    # Exploding a one-element array stops the optimizer from re-parsing for each field reference.
    typed = (
        requests.withColumn("parsed", F.explode(F.array(parsed)))
        .withColumn("inputs", F.when(is_fully_parsed, F.get("parsed", 0)["Inputs"]))
        .select(
            *requests.columns,
            _parse_number("runoff", _NUMBER_PATTERN, "double").alias("runoff"),
            F.expr(
                "if(schema_of_variant(inputs.huc) = 'STRING', string(inputs.huc), null) as huc"
            ),
            _parse_number("row", _INTEGER_PATTERN, "int").alias("idx_0"),
            _parse_number("column", _INTEGER_PATTERN, "int").alias("idx_1"),
        )
    )
    has_key = F.expr("huc is not null and idx_0 is not null and idx_1 is not null")
    is_valid = all_present(["runoff"]) & has_key
    kind = F.expr(
        "case when huc = '' then 'basins' when idx_0 < 0 then 'rows' when idx_1 < 0 then 'columns'"
        " else 'score' end"
    )
    return typed.select(
        *requests.drop("body").columns,
        F.when(~is_valid, F.col("body")).alias("body"),
        F.when(is_valid, kind).otherwise("malformed").alias("kind"),
        *(F.when(is_valid, F.col(field)).alias(field) for field in _REQUEST_FIELDS),
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Parse requests and drop duplicates."""
    return parse_requests(requests).distinct()


def malformed_requests(parsed: DataFrame) -> DataFrame:
    """Return the requests that failed to parse, with their original columns."""
    return parsed.filter("kind = 'malformed'").drop("kind", *_REQUEST_FIELDS)


def route_to_models(parsed: DataFrame, models: Mapping[int, FloodModel]) -> DataFrame:
    """Add ``level``, ``model_name`` and ``model_version`` to score requests that have a model."""
    level = F.when(F.col("kind") == "score", resolve_model_level("runoff", models))
    return parsed.withColumn("level", level).withColumns(
        {
            "model_name": lookup_by_level(
                {level: model.name for level, model in models.items()}
            ),
            "model_version": lookup_by_level(
                {level: model.version for level, model in models.items()}
            ),
        }
    )


def score_tile_requests(
    parsed: DataFrame,
    tiles: DataFrame,
    models: Mapping[int, FloodModel],
    arrays: Sequence[str] = ("probability", "prediction"),
) -> DataFrame:
    """Return a ``status`` (no_model, no_tile, scored) and the tile's scores per score request.

    Each tile is scored once per requested level, regardless of the number of requests.
    """
    score_requests = parsed.filter("kind = 'score'").select(
        "request_id", *TILE_KEY, resolve_model_level("runoff", models).alias("level")
    )
    tile_levels = (
        score_requests.dropna()
        .groupBy(*TILE_KEY)
        .agg(F.collect_set("level").alias("levels"))
    )
    scored = score_tiles(
        pruned_join(tiles, tile_levels, TILE_KEY, spread_by=TILE_KEY),
        models,
        keep=(*TILE_KEY, "dims"),
        arrays=arrays,
    )
    responses = salted_join(
        score_requests, scored, [*TILE_KEY, "level"], "left", spread_by=["request_id"]
    )
    return responses.selectExpr(
        "request_id",
        "case when level is null then 'no_model' when dims is null then 'no_tile'"
        " else 'scored' end as status",
        "dims",
        *arrays,
        "n_flooded",
    )


def build_responses(
    parsed: DataFrame, tiles: DataFrame, models: Mapping[int, FloodModel], n_basins: int
) -> DataFrame:
    """Build one ``answer`` row per request of any kind; columns that do not apply are null."""
    static_responses = parsed.filter("kind in ('malformed', 'basins')").selectExpr(
        "request_id",
        "kind as answer",
        f"if(kind = 'basins', {n_basins:d}L, null) as n_choices",
    )
    axis_requests = parsed.filter("kind in ('rows', 'columns')").selectExpr(
        "request_id", "huc", "kind as axis"
    )
    extent_responses = salted_join(
        axis_requests,
        compute_axis_extents(tiles),
        ["huc", "axis"],
        "left",
        spread_by=["request_id"],
    ).selectExpr(
        "request_id",
        "if(choices is null, 'no_basin', axis) as answer",
        "bigint(array_size(choices)) as n_choices",
        "choices",
        "if(choices is null, null, array(low, high)) as extent",
        "n_cells",
        "crs",
    )
    score_responses = score_tile_requests(parsed, tiles, models).selectExpr(
        "* except (status, n_flooded)",
        "if(status = 'scored', 'score', status) as answer",
    )
    return static_responses.unionByName(
        extent_responses, allowMissingColumns=True
    ).unionByName(score_responses, allowMissingColumns=True)
