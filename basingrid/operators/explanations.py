"""Shapley attributions of a model's margin (Lundberg and Lee 2017), relative to the feature means.

Shapley values have a closed form for a sum of products, so no sampling is needed: one pass
computes the means, and the attributions are then plain column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basingrid.functions.predictions import (
    margin,
    compute_margin,
    probability,
    shapley_value,
)
from basingrid.models import FloodModel
from basingrid.operators.features import compute_feature_means
from basingrid.workspace import spread


def _build_attributions(model: FloodModel, means: Mapping[str, float]) -> Column:
    return F.array(*(shapley_value(model, layer, means) for layer in means))


def explain_cells(
    cells: DataFrame, model: FloodModel, layers: Sequence[str]
) -> DataFrame:
    """Add ``margin``, ``base_margin`` and ``phi``, each layer's contribution to the difference."""
    means = compute_feature_means(cells, layers)
    return cells.withColumns(
        {
            "margin": margin(model),
            "base_margin": F.lit(compute_margin(model, means)),
            "phi": _build_attributions(model, means),
        }
    )


def compute_feature_importance(
    cells: DataFrame, models: Mapping[int, FloodModel], layers: Sequence[str]
) -> DataFrame:
    """Rank layers by mean absolute attribution at each level, breaking ties by layer order."""
    means = compute_feature_means(cells, layers)
    total_structs = [
        F.struct(
            F.expr(f"{level} as level"),
            F.expr(f"{ordinal} as ordinal"),
            F.sum(F.abs(shapley_value(model, layer, means))).alias("total"),
        )
        for level, model in models.items()
        for ordinal, layer in enumerate(layers)
    ]
    rank_window = Window.partitionBy("level").orderBy(F.desc("importance"), "ordinal")
    return (
        spread(cells.select(*layers))
        .agg(F.array(*total_structs).alias("rows"), F.count("*").alias("n_cells"))
        .select(F.inline("rows"), "n_cells")
        .withColumn("importance", F.try_divide("total", "n_cells"))
        .select(
            "level",
            F.lit(list(layers))[F.col("ordinal")].alias("feature"),
            "importance",
            F.row_number().over(rank_window).alias("importance_rank"),
        )
    )


def find_top_misclassifications(
    cells: DataFrame,
    model: FloodModel,
    layers: Sequence[str],
    key_cols: Sequence[str],
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` most confident false negatives and false positives.

    Each row names the layer that contributed most to the error. ``cells`` must be labelled and have
    no missing values; ``key_cols`` identify a cell and break ties.
    """
    means = compute_feature_means(cells, layers)
    is_flooded = F.col("label") == 1
    confidence = F.when(is_flooded, -F.col("margin")).otherwise(F.col("margin"))
    # Spark applies the rank limit within each partition first, so few rows reach the window.
    rank_window = Window.partitionBy("label").orderBy(F.desc("confidence"), *key_cols)
    return (
        cells.filter((probability(model) > model.threshold) != is_flooded)
        .withColumn("margin", margin(model))
        .withColumn("confidence", confidence)
        .withColumn("miss_rank", F.row_number().over(rank_window))
        .filter(F.col("miss_rank") <= top_n)
        .withColumn("shares", _build_attributions(model, means))
        .withColumn(
            "phi",
            F.when(is_flooded, F.array_min("shares")).otherwise(F.array_max("shares")),
        )
        .select(
            F.when(is_flooded, "missed_flood")
            .otherwise("false_alarm")
            .alias("mistake"),
            "miss_rank",
            *key_cols,
            "margin",
            F.lit(list(layers))[F.expr("array_position(shares, phi) - 1")].alias(
                "feature"
            ),
            "phi",
        )
    )
