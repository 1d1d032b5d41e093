"""Evaluation metrics for scored cells with ``label``, ``probability`` and ``prediction`` columns.

A single group, such as one model's scores, may be as large as the table. Every metric therefore
pre-aggregates counts per score or per bin, so no window has to sort all cells in a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basingrid.functions.values import sql_double_literal
from basingrid.layers import THRESHOLD_RUNOFF
from basingrid.models import FloodModel
from basingrid.operators.joins import adaptive_join
from basingrid.operators.ranking import compute_ranking_metrics
from basingrid.operators.scoring import score_cells
from basingrid.workspace import tree_union, materialize, create_small_dataframe

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")

# Each rate is null when its denominator is 0.
RATE_EXPRESSIONS = {
    "recall": "try_divide(tp, tp + fn)",
    "fnr": "try_divide(fn, tp + fn)",
    "fpr": "try_divide(fp, fp + tn)",
    "tnr": "try_divide(tn, fp + tn)",
    "precision": "try_divide(tp, tp + fp)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
}

# Log-odds bin width for approximate metrics. Probabilities within MIN_PROBABILITY of 0 or 1 are
# not distinguished, which limits the histogram to about 12,000 bins.
BIN_WIDTH = 1 / 128
MIN_PROBABILITY = 1e-20

MODELS_PER_PASS = 128

_PAIR_COUNT_SQL = "double(sum(wet)) * sum(dry)"
_BINNED_ROC_AUC_SQL = f"try_divide(sum(dry * (hits - wet / 2)), {_PAIR_COUNT_SQL})"


def build_rate_columns(*names: str) -> list[Column]:
    """Build the named ``RATE_EXPRESSIONS`` columns for a DataFrame with ``CONFUSION_COLUMNS``."""
    return [F.expr(f"{RATE_EXPRESSIONS[name]} as {name}") for name in names]


def compute_confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str | Column]
) -> DataFrame:
    """Count the true and false positives and negatives in each group."""
    return scored_df.groupBy(*group_cols).agg(
        F.expr("count_if(prediction = 1 and label = 1) as tp"),
        F.expr("count_if(prediction = 1 and label = 0) as fp"),
        F.expr("count_if(prediction = 0 and label = 0) as tn"),
        F.expr("count_if(prediction = 0 and label = 1) as fn"),
    )


def _score_bin() -> Column:
    """Return the probability's log-odds bin, which preserves order and resolution near 0 and 1."""
    odds = f"(probability + {MIN_PROBABILITY}) / (1 - probability + {MIN_PROBABILITY})"
    return F.expr(f"floor(ln({odds}) / {BIN_WIDTH}D) as score")


def compute_exact_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion counts, rates, ``roc_auc`` and ``pr_auc`` for each group.

    The AUCs use every distinct probability and are null unless both classes are present. The
    precision-recall curve starts at recall 0 with the precision of the highest score.
    """
    return compute_ranking_metrics(scored_df, group_cols).select(
        *group_cols,
        *CONFUSION_COLUMNS,
        *build_rate_columns(*RATE_EXPRESSIONS),
        "roc_auc",
        "pr_auc",
    )


def _descending_bin_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over each group's bins, whose size is bounded regardless of cell count."""
    return Window.partitionBy(*group_cols).orderBy(F.desc("score"))


def estimate_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Estimate each group's ``roc_auc`` within ``tolerance``, with ``n_flooded`` and ``n_dry``.

    Only pairs in the same bin can be misranked, each with an error of at most 0.5, so the histogram
    also gives an error bound. The rare groups that exceed the tolerance are recomputed exactly.
    """
    bins = scored_df.groupBy(*group_cols, _score_bin()).agg(
        F.expr("sum(label) as wet"),
        F.expr("count(1) - sum(label) as dry"),
        F.expr("min(probability) < max(probability) as mixed"),
    )
    estimates = materialize(
        bins.withColumn("hits", F.sum("wet").over(_descending_bin_window(group_cols)))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(wet) as n_flooded"),
            F.expr("sum(dry) as n_dry"),
            F.expr(f"{_BINNED_ROC_AUC_SQL} as roc_auc"),
            F.expr(
                f"try_divide(sum(if(mixed, wet / 2 * dry, 0)), {_PAIR_COUNT_SQL}) as error_bound"
            ),
        )
    )
    exceeds_tolerance = F.zeroifnull("error_bound") > tolerance
    accepted_df = estimates.filter(~exceeds_tolerance).drop("error_bound")
    rejected_df = estimates.filter(exceeds_tolerance)
    if rejected_df.isEmpty():
        return accepted_df
    fallback_df = adaptive_join(
        scored_df,
        rejected_df.select(*group_cols),
        group_cols,
        "left_semi",
        spread_by=["probability"],
    )
    return accepted_df.unionByName(
        compute_exact_metrics(fallback_df, group_cols).selectExpr(
            *group_cols, "tp + fn as n_flooded", "fp + tn as n_dry", "roc_auc"
        )
    )


def threshold_sweep(scored_df: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute confusion counts and F1 for each of ``groups`` at every threshold from 1% to 99%.

    ``is_best`` flags each group's highest F1, with ties broken by the lowest threshold.
    """
    group_cols = groups.columns
    # The highest integer percentage that the probability strictly exceeds.
    percent_sql = "int(rint(probability * 100)) - int(probability <= rint(probability * 100) / 100)"
    histogram = scored_df.selectExpr(
        *group_cols, f"{percent_sql} as percent", "label as wet", "1 - label as dry"
    )
    all_thresholds = groups.selectExpr(
        "*", "explode(sequence(1, 99)) as percent", "0 as wet", "0 as dry"
    )
    # Each window partition has at most 101 rows.
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(F.desc("percent"))
    return (
        histogram.unionByName(all_thresholds)
        .groupBy(*group_cols, "percent")
        .agg(F.sum("wet").alias("wet"), F.sum("dry").alias("dry"))
        .select(
            *group_cols,
            "percent",
            F.sum("wet").over(cumulative_window).alias("tp"),
            F.sum("dry").over(cumulative_window).alias("fp"),
            (
                F.sum("dry").over(group_window) - F.sum("dry").over(cumulative_window)
            ).alias("tn"),
            (
                F.sum("wet").over(group_window) - F.sum("wet").over(cumulative_window)
            ).alias("fn"),
        )
        .filter("percent >= 1")
        .select("*", *build_rate_columns("f1"))
        .withColumn(
            "is_best",
            F.row_number().over(group_window.orderBy(F.desc("f1"), "percent")) == 1,
        )
    )


def _compare_in_one_pass(
    cells: DataFrame, versions: Sequence[tuple[int, FloodModel]]
) -> DataFrame:
    """Evaluate a batch of versions, comparing each with the previous one at the same level."""
    models = {}
    prediction_structs = []
    previous_by_level = {}
    for index, (level, model) in enumerate(versions):
        models[f"model_{index}"] = model
        prediction_sql = f"model_{index} > {sql_double_literal(model.threshold)}"
        prediction_structs.append(
            f"struct({index} as place, {level} as level, {model.version} as version,"
            f" {prediction_sql} as said, {previous_by_level.get(level, 'boolean(null)')} as said_before)"
        )
        previous_by_level[level] = prediction_sql
    predictions = (
        score_cells(cells, models, [THRESHOLD_RUNOFF])
        .selectExpr(THRESHOLD_RUNOFF, f"inline(array({', '.join(prediction_structs)}))")
        .withColumn("wet", F.expr(f"{THRESHOLD_RUNOFF} < level"))
    )
    # Placeholder rows keep every version in the result for empty input, without affecting counts.
    levels = [level for level, _ in versions]
    placeholder_rows = [
        dict(
            place=index,
            level=level,
            version=model.version,
            follows=level in levels[:index],
        )
        for index, (level, model) in enumerate(versions)
    ]
    schema = "place int, level int, version int, follows boolean"
    return (
        predictions.unionByName(
            create_small_dataframe(cells.sparkSession, placeholder_rows, schema), True
        )
        .groupBy("place", "level", "version")
        .agg(
            F.expr("count_if(said and wet) as tp"),
            F.expr("count_if(said and not wet) as fp"),
            F.expr("count_if(wet and not said) as fn"),
            F.expr(
                "if(any(follows), count_if(said = wet and said_before != wet), null) n_fixed"
            ),
            F.expr(
                "if(any(follows), count_if(said != wet and said_before = wet), null) n_broken"
            ),
        )
    )


def compare_versions(
    cells: DataFrame, versions: Iterable[tuple[int, FloodModel]]
) -> DataFrame:
    """Evaluate (level, model) pairs, ordered by level and version, on usable flash flood cells.

    ``n_fixed`` and ``n_broken`` count the cells that became correctly and incorrectly classified
    since the level's previous version; both are null for the first version. Each pass over the
    cells evaluates ``MODELS_PER_PASS`` versions, and the number of passes is unbounded.
    """
    batch_results, overlap = [], ()
    for batch in batched(versions, MODELS_PER_PASS):
        metrics = _compare_in_one_pass(cells, overlap + batch)
        batch_results.append(metrics.filter(F.col("place") >= len(overlap)))
        overlap = batch[-1:]
    output_cols = ("level", "version", "tp", "fp", "fn")
    return tree_union(batch_results).select(
        *output_cols, *build_rate_columns("f1"), "n_fixed", "n_broken"
    )
