"""Jobs that turn tiles and cells into labelled, scaled and split training data.

``tiles`` overrides the location of the tile table. ``version`` is a version number or ``latest``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.functions.values import any_present
from basingrid.layers import (
    DEFAULT_LEVEL,
    FLASH_LAYERS,
    HEATMAPS,
    RIVERINE_FEATURES,
    TILE_KEY,
    TILE_LAYERS,
)
from basingrid.models import monomials, term_name
from basingrid.operators import features
from basingrid.operators.grid import expand_tiles, explode_tiles
from basingrid.sources.datasets import read_labelled
from basingrid.sources.tables import read_table, read_tiles
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import resolve_output_folder, create_small_dataframe

__all__ = [
    "basin_flood_summary",
    "buffer_cells",
    "build_feature_table",
    "build_features_full_grid",
    "feature_correlations",
    "feature_f_scores",
    "flash_training_table",
    "label_by_return_period",
    "polynomial_features",
    "standardize_features",
    "train_test_split",
]


def basin_flood_summary(
    spark: SparkSession, data_dir: str, *, years: float = 10
) -> DataFrame:
    """Compute the share and mean TWI of each basin's cells flooding more than once in ``years``."""
    cells = explode_tiles(
        read_table(spark, data_dir, "terrain_tiles"), TILE_LAYERS, ["huc"]
    )
    is_flooded = features.label_by_return_period(years) == "1"
    n_cells = F.count_if(any_present(TILE_LAYERS))
    n_flooded = F.count_if(is_flooded)
    return cells.groupBy("huc").agg(
        n_cells.alias("n_cells"),
        n_flooded.alias("n_flooded"),
        F.try_divide(n_flooded, n_cells).alias("flooded_share"),
        F.avg(F.when(is_flooded, F.col("twi"))).alias("flooded_twi"),
    )


def label_by_return_period(
    spark: SparkSession, data_dir: str, *, periods: Sequence[int] = (10, 100)
) -> DataFrame:
    """Label every non-empty cell as flooded or dry for each heatmap and return period."""
    cells = explode_tiles(read_table(spark, data_dir, "terrain_tiles"), TILE_LAYERS)
    labels = [
        features.label_by_return_period(years, heatmap).alias(
            f"{heatmap.removeprefix('heatmap_')}_{years}"
        )
        for heatmap in HEATMAPS
        for years in periods
    ]
    return features.drop_buffer_cells(cells, TILE_LAYERS).select(
        *TILE_KEY, "local_pos", *labels
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    heatmap: str = "heatmap_pluvial",
    tiles: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Return non-empty cells with their grid position, 9 layers, 36 interactions and 9 squares."""
    return features.build_features(
        read_tiles(spark, data_dir, tiles, version), heatmap=heatmap
    )


def build_features_full_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    heatmap: str = "heatmap_pluvial",
    tiles: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Build the feature table including empty cells, so predictions can be reshaped into a map."""
    terrain_tiles = read_tiles(spark, data_dir, tiles, version)
    return features.build_features(terrain_tiles, heatmap=heatmap, keep_buffer=True)


def buffer_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    heatmap: str = "heatmap_pluvial",
    tiles: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Return the grid positions of the empty cells excluded from the feature table."""
    layers = (*FLASH_LAYERS, heatmap)
    cells = expand_tiles(read_tiles(spark, data_dir, tiles, version), layers)
    return features.filter_buffer_cells(cells, layers).select(
        "huc", "cell_row", "cell_col", "pos"
    )


def flash_training_table(
    spark: SparkSession, data_dir: str, *, runoff: float = DEFAULT_LEVEL
) -> DataFrame:
    """Return only the features and label of each valid flash cell for the given runoff."""
    return read_labelled(spark, data_dir, "flash", runoff).select(
        *FLASH_LAYERS, "label"
    )


def train_test_split(spark: SparkSession, data_dir: str, *, seed: int = 1) -> DataFrame:
    """Return the 95/5 train/test split of valid flash cells used by both selection and training."""
    cells = read_labelled(spark, data_dir, "flash")
    return cells.select("huc", "pos", features.assign_split(seed).alias("split"))


def polynomial_features(
    spark: SparkSession, data_dir: str, output: str | None = None, *, degree: int = 3
) -> DataFrame:
    """Compute riverine polynomial features up to ``degree`` and write their names to ``terms``."""
    term_rows = [
        {"ordinal": ordinal, "term": term_name(factors)}
        for ordinal, factors in enumerate(monomials(RIVERINE_FEATURES, degree))
    ]
    output = resolve_output_folder(spark, output, "polynomial_features")
    VersionedTable(spark, f"{output}/terms").write(
        create_small_dataframe(spark, term_rows, "ordinal int, term string")
    )
    cells = read_labelled(spark, data_dir, "riverine")
    expanded = features.add_polynomial_terms(cells, RIVERINE_FEATURES, degree)
    return expanded.select("huc", "pos", "label", "terms")


def standardize_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize the riverine features, writing means and standard deviations to ``scaler``."""
    cells = read_labelled(spark, data_dir, "riverine")
    output = resolve_output_folder(spark, output, "standardize_features")
    scaler = VersionedTable(spark, f"{output}/scaler").write(
        features.fit_scaler(cells, RIVERINE_FEATURES)
    )
    return features.standardize(cells, scaler).select("huc", "pos", "label", "features")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the flash features."""
    return features.compute_correlations(
        read_labelled(spark, data_dir, "flash"), FLASH_LAYERS
    )


def feature_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each riverine feature's univariate F-score for separating flooded and dry cells."""
    return features.compute_f_scores(
        read_labelled(spark, data_dir, "riverine"), RIVERINE_FEATURES
    )
