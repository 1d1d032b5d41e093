"""Jobs that train, tune, save and log flood classifiers.

Training data comes from the input table or, if ``datasets`` is given, from the latest version in
that catalog. Artifacts are written to an ``ExperimentStore`` under ``output``: ``models``, ``runs``
and ``selections``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.layers import DEFAULT_LEVEL, FLASH_LAYERS
from basingrid.models import FloodModel, monomials
from basingrid.operators.evaluation import compute_exact_metrics
from basingrid.operators.features import assign_fold, label_by_runoff, assign_split
from basingrid.operators.registry import MODEL_PREFIX, model_name
from basingrid.operators.scoring import apply_model, score_levels
from basingrid.operators.training import (
    FitSpec,
    Hyperparameters,
    TrainingSet,
    cross_validate,
)
from basingrid.plans.selection import select_polynomial_terms, selection_name
from basingrid.sources.datasets import read_training_data
from basingrid.sources.experiments import ExperimentStore, Run, StoredSelection
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import resolve_output_folder, create_small_dataframe

__all__ = [
    "train_on_selected_terms",
    "train_riverine_model",
    "train_runoff_models",
    "tune_classifier",
]

LEVELS = (1, 2, 3, 4, 5, 6)
RIVERINE_EXPERIMENT = f"{MODEL_PREFIX}_Riverine"

_GRID_SEARCH_SCHEMA = "setting int, degree int, reg_param double, elastic_net double, mean_f1 double, is_best boolean"


def fit_levels(
    cells_df: DataFrame, levels: Sequence[int], hyperparams: Hyperparameters
) -> dict[int, FloodModel]:
    """Fit one model per runoff level, sharing scans of the training split across all levels."""
    label_cols = {f"label_{level}": label_by_runoff(level) for level in levels}
    train_df = cells_df.filter("split = 'train'").withColumns(label_cols)
    with TrainingSet(
        train_df, monomials(FLASH_LAYERS, hyperparams.degree), list(label_cols)
    ) as training_set:
        return dict(
            zip(
                levels,
                training_set.fit_all(
                    [FitSpec(hyperparams, label) for label in label_cols]
                ),
            )
        )


def level_runs(
    cells_df: DataFrame,
    models: Mapping[int, FloodModel],
    hyperparams: Hyperparameters,
    started_at: datetime,
    tags: Mapping[str, object],
) -> list[Run]:
    """Build a ``Run`` per level, computing metrics for all levels and splits in a single pass."""
    metrics = compute_exact_metrics(
        score_levels(cells_df, models, "split"), ["level", "split"]
    ).collect()
    return [
        Run(
            model_name(level),
            model,
            hyperparams,
            started_at,
            {**tags, "runoff": float(level)},
            {row.split: row for row in metrics if row.level == level},
        )
        for level, model in models.items()
    ]


def _save_and_log_run(
    store: ExperimentStore, cells_df: DataFrame, run: Run
) -> DataFrame:
    """Save and reload the run's model, log the run with its metrics, and return the scored cells."""
    model = store.save_and_reload(run.experiment, run.model)
    scored_df = apply_model(cells_df, model, [*model.layers, "label"])
    metrics = {
        row.split: row for row in compute_exact_metrics(scored_df, ["split"]).collect()
    }
    store.log_runs([replace(run, metrics=metrics)])
    return scored_df


def _get_or_create_riverine_selection(
    spark: SparkSession, data_dir: str, output: str, degree: int, **options: object
) -> StoredSelection:
    """Load the feature selection stored under ``output``, creating it first if it is missing."""
    store = ExperimentStore(spark, output)
    name = selection_name("riverine", degree)
    if not store.has_selection(name):
        select_polynomial_terms(spark, data_dir, output, degree=degree, **options)
    return store.load_selection(name)


def train_runoff_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    levels: Sequence[int] = LEVELS,
    degree: int = 2,
    reg_param: float = 0.001,
    elastic_net: float = 0.8,
    standardize: bool = True,
    threshold: float = 0.5,
    tolerance: float = 1e-6,
    seed: int = 1,
    datasets: str | None = None,
) -> DataFrame:
    """Train, save and log one flash-flood classifier per runoff level.

    Returns test-split predictions from each level's reloaded model.
    """
    started_at = datetime.now(UTC)
    hyperparams = Hyperparameters(
        degree, reg_param, elastic_net, standardize, threshold, tolerance
    )
    cells_df, tags = read_training_data(spark, data_dir, "flash", datasets)
    cells_df = cells_df.withColumn("split", assign_split(seed))
    store = ExperimentStore(
        spark, resolve_output_folder(spark, output, "train_runoff_models")
    )
    fitted_models = fit_levels(cells_df, levels, hyperparams)
    store.save_models(
        {model_name(level): model for level, model in fitted_models.items()}
    )

    saved_models = store.load_models(names=map(model_name, levels))
    models = {level: saved_models[model_name(level)] for level in levels}
    store.log_runs(
        level_runs(cells_df, models, hyperparams, started_at, {**tags, "seed": seed})
    )
    scored_test_df = score_levels(
        cells_df.filter("split = 'test'"), models, "huc", "pos"
    )
    return scored_test_df.select(
        "level", "huc", "pos", "label", "probability", "prediction"
    )


def train_riverine_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    count: int = 4,
    seed: int = 1,
    datasets: str | None = None,
) -> DataFrame:
    """Train an unregularised riverine classifier on the selected features.

    Reuses the feature selection stored under ``output`` and its train/test split; ``count`` and
    ``seed`` only apply when a new selection is created. Every valid cell is scored and written to
    ``predictions``.
    """
    started_at = datetime.now(UTC)
    output = resolve_output_folder(spark, output, "train_riverine_model")
    terms, seed = _get_or_create_riverine_selection(
        spark, data_dir, output, degree=1, count=count, seed=seed, datasets=datasets
    )
    cells_df, tags = read_training_data(spark, data_dir, "riverine", datasets)
    cells_df = cells_df.withColumn("split", assign_split(seed))
    hyperparams = Hyperparameters()
    with TrainingSet(cells_df.filter("split = 'train'"), terms) as training_set:
        model = training_set.fit(hyperparams)

    run = Run(
        RIVERINE_EXPERIMENT, model, hyperparams, started_at, {**tags, "seed": seed}
    )
    scored_df = _save_and_log_run(ExperimentStore(spark, output), cells_df, run)
    return VersionedTable(spark, f"{output}/predictions").write(
        scored_df.select("huc", "pos", "label", "split", "probability", "prediction")
    )


def train_on_selected_terms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    degree: int = 3,
    count: int = 30,
    reg_params: Sequence[float] = (0.001, 0.01),
    folds: int = 3,
    seed: int = 1,
    datasets: str | None = None,
) -> DataFrame:
    """Train the riverine classifier on the selected polynomial terms, tuning only ``reg_param``.

    Reuses the feature selection stored under ``output``; ``count`` and ``seed`` only apply when a
    new selection is created. No further polynomial expansion is applied to the terms. Ties are
    broken by the order of ``reg_params``.
    """
    started_at = datetime.now(UTC)
    output = resolve_output_folder(spark, output, "train_on_selected_terms")
    terms, seed = _get_or_create_riverine_selection(
        spark, data_dir, output, degree, count=count, seed=seed, datasets=datasets
    )
    cells_df, tags = read_training_data(spark, data_dir, "riverine", datasets)
    cells_df = cells_df.withColumns(
        {"split": assign_split(seed), "fold": assign_fold(folds, seed)}
    )
    param_grid = [Hyperparameters(degree, reg_param) for reg_param in reg_params]
    scores, models = zip(
        *cross_validate(cells_df.filter("split = 'train'"), terms, param_grid, folds)
    )
    best_idx = scores.index(max(scores))

    tags = {**tags, "seed": seed, "selected_terms": len(terms)}
    run = Run(
        f"{RIVERINE_EXPERIMENT}_terms",
        models[best_idx],
        param_grid[best_idx],
        started_at,
        tags,
    )
    scored_df = _save_and_log_run(ExperimentStore(spark, output), cells_df, run)
    return scored_df.withColumn(
        "reg_param", F.lit(float(run.settings.reg_param))
    ).select("huc", "pos", "label", "split", "reg_param", "probability", "prediction")


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    level: int = DEFAULT_LEVEL,
    degrees: Sequence[int] = (1, 2),
    reg_params: Sequence[float] = (0.001, 0.01),
    elastic_nets: Sequence[float] = (0.0, 0.8),
    folds: int = 3,
    seed: int = 1,
    datasets: str | None = None,
) -> DataFrame:
    """Grid-search the flash-flood classifier's hyperparameters by cross-validated F1.

    The best model, fitted on the full training split, is saved and logged with its test metrics.
    """
    started_at = datetime.now(UTC)
    cells_df, tags = read_training_data(spark, data_dir, "flash", datasets, level)
    cells_df = cells_df.withColumns(
        {"split": assign_split(seed), "fold": assign_fold(folds, seed)}
    )
    param_grid = [
        Hyperparameters(*values)
        for values in product(degrees, reg_params, elastic_nets)
    ]
    terms = monomials(FLASH_LAYERS, max(degrees))
    scores, models = zip(
        *cross_validate(cells_df.filter("split = 'train'"), terms, param_grid, folds)
    )
    best_idx = scores.index(max(scores))

    store = ExperimentStore(
        spark, resolve_output_folder(spark, output, "tune_classifier")
    )
    tags = {**tags, "seed": seed, "runoff": float(level)}
    _save_and_log_run(
        store,
        cells_df,
        Run(
            model_name(level), models[best_idx], param_grid[best_idx], started_at, tags
        ),
    )
    rows = [
        {
            "setting": idx,
            **vars(hyperparams),
            "mean_f1": score,
            "is_best": idx == best_idx,
        }
        for idx, (hyperparams, score) in enumerate(zip(param_grid, scores))
    ]
    return create_small_dataframe(spark, rows, _GRID_SEARCH_SCHEMA)
