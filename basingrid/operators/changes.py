"""Versioned change log of the tile table, made up of puts (upserts) and deletes of whole tiles.

Changes to a tile are resolved by last-write-wins, ordered by ``version`` and then ``change_id``.
The result is therefore independent of arrival order and duplicate rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basingrid.layers import TILE_KEY
from basingrid.operators.grid import lookup_tiles
from basingrid.operators.joins import adaptive_join
from basingrid.operators.running import add_running_totals


def _change_ordering_key() -> Column:
    return F.struct("version", "change_id")


def as_version_zero(tiles: DataFrame) -> DataFrame:
    """Convert tiles to puts at version 0 with a null ``change_id``."""
    return tiles.selectExpr(
        "bigint(null) as change_id", "0L as version", "'put' as op", "*"
    )


def get_latest_changes(changes: DataFrame, keys: Sequence[str] = TILE_KEY) -> DataFrame:
    """Return the latest change for each key, which defaults to the tile key."""
    value_columns = [column for column in changes.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), _change_ordering_key()).alias("latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def filter_newer_changes(changes: DataFrame, state: DataFrame) -> DataFrame:
    """Return each tile's latest change, unless ``state`` already has the same or a newer one."""
    current_versions = lookup_tiles(state, changes).select(
        *TILE_KEY, _change_ordering_key().alias("_held")
    )
    return (
        get_latest_changes(changes)
        .join(current_versions, list(TILE_KEY), "left")
        .filter(F.col("_held").isNull() | (_change_ordering_key() > F.col("_held")))
        .drop("_held")
    )


def apply_changes(state: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Upsert one change per tile into the state. Unchanged tiles are not shuffled.

    Deletes are kept as tombstones so that a late-arriving older put cannot restore the tile.
    """
    changed_keys = latest_changes.select(*TILE_KEY)
    unchanged = adaptive_join(
        state, changed_keys, TILE_KEY, "left_anti", spread_by=TILE_KEY
    )
    return unchanged.unionByName(latest_changes.select(*state.columns))


def get_live_tiles(state: DataFrame) -> DataFrame:
    """Return the tiles in the state, excluding tombstones."""
    return state.filter("op = 'put'").drop("op")


def get_latest_version(changes: DataFrame) -> int:
    """Return the highest version in the log, or 0 if the log is empty."""
    return changes.agg(F.max("version")).first()[0] or 0


def snapshot(tiles: DataFrame, changes: DataFrame, version: int) -> DataFrame:
    """Return the tile table as of ``version``, with the version that last wrote each tile."""
    state = as_version_zero(tiles)
    visible_changes = changes.filter(F.col("version") <= version).select(*state.columns)
    return get_live_tiles(apply_changes(state, get_latest_changes(visible_changes)))


def build_snapshots(change_log: DataFrame, versions: Mapping[str, int]) -> DataFrame:
    """Build several snapshots in one pass over a narrow log of version 0 and all later changes.

    The ``wanted`` and ``resolved_version`` columns identify the snapshot each row belongs to.
    """
    snapshot_specs = [
        F.struct(
            F.lit(name).alias("wanted"),
            F.lit(version).cast("bigint").alias("resolved_version"),
        )
        for name, version in versions.items()
    ]
    visible_changes = change_log.select("*", F.inline(F.array(*snapshot_specs))).filter(
        "version <= resolved_version"
    )
    return get_live_tiles(
        get_latest_changes(visible_changes, ("wanted", "resolved_version", *TILE_KEY))
    )


def summarize_version_history(tiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each version's inserts, replacements, deletes, no-op deletes and resulting tiles."""
    events = (
        as_version_zero(tiles.select(*TILE_KEY))
        .unionByName(
            changes.select(*TILE_KEY, "change_id", "version", "op", "committed_at"),
            allowMissingColumns=True,
        )
        .groupBy(*TILE_KEY, "version")
        .agg(
            F.expr("max_by(op = 'put', coalesce(change_id, 0)) as is_put"),
            F.expr("max(committed_at) as committed_at"),
        )
    )
    # After the aggregation a tile has at most one row per version.
    tile_window = Window.partitionBy(*TILE_KEY).orderBy("version")
    version_stats = (
        events.withColumn("existed", F.lag("is_put", 1, False).over(tile_window))
        .groupBy("version")
        .agg(
            F.expr("max(committed_at) as committed_at"),
            F.expr("count_if(is_put and not existed) as n_inserted"),
            F.expr("count_if(is_put and existed) as n_replaced"),
            F.expr("count_if(not is_put and existed) as n_deleted"),
            F.expr("count_if(not is_put and not existed) as n_ignored"),
        )
    )
    tile_count_delta = {"n_tiles": F.expr("n_inserted - n_deleted")}
    return add_running_totals(
        version_stats, [], F.col("version"), tile_count_delta
    ).filter("version > 0")
