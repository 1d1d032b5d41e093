"""Jobs that select the features and polynomial terms used to train the classifiers.

Each job reads the input table, or the latest version in the catalog at ``datasets`` if provided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.models import monomials, term_name
from basingrid.operators.features import get_feature_names, assign_split
from basingrid.operators.selection import fit_path, path_to_dataframe, select_terms
from basingrid.operators.training import TrainingSet
from basingrid.sources.datasets import read_training_data
from basingrid.sources.experiments import ExperimentStore
from basingrid.workspace import resolve_output_folder, create_small_dataframe

__all__ = [
    "regularization_path",
    "select_features",
    "select_features_riverine",
    "select_polynomial_terms",
]

_SELECTION_REPORT_SCHEMA = (
    "term string, degree int, reg_param double, coefficient double, selected boolean"
)


def selection_name(flood_type: str, degree: int) -> str:
    """Return the name under which a feature selection is stored."""
    return f"{flood_type}_degree_{degree}"


def regularization_path(
    spark: SparkSession,
    data_dir: str,
    *,
    flood_type: str = "flash",
    datasets: str | None = None,
) -> DataFrame:
    """Compute each feature's standardized coefficient across regularization strengths."""
    cells, _ = read_training_data(spark, data_dir, flood_type, datasets)
    with TrainingSet(
        cells, monomials(get_feature_names(flood_type), 1)
    ) as training_set:
        return path_to_dataframe(spark, fit_path(training_set))


def select_polynomial_terms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    flood_type: str = "riverine",
    degree: int = 3,
    count: int = 30,
    seed: int = 1,
    datasets: str | None = None,
) -> DataFrame:
    """Select about ``count`` polynomial terms using a two-pass search over the penalty.

    Returns every term with its coefficient at the chosen penalty. The search traces, selected
    terms and seed are saved under ``selections`` so that training can reuse the same split.
    """
    cells, _ = read_training_data(spark, data_dir, flood_type, datasets)
    train = cells.filter(assign_split(seed) == "train")
    selection = select_terms(
        train, monomials(get_feature_names(flood_type), degree), count
    )
    store = ExperimentStore(spark, resolve_output_folder(spark, output, "selection"))
    store.save_selection(selection_name(flood_type, degree), selection, seed)
    rows = [
        {
            "term": term_name(term.factors),
            "degree": len(term.factors),
            "reg_param": selection.chosen.penalty,
            "coefficient": term.weight,
            "selected": term.weight != 0,
        }
        for term in selection.chosen.model.terms
    ]
    return create_small_dataframe(spark, rows, _SELECTION_REPORT_SCHEMA)


def select_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    flood_type: str = "flash",
    count: int = 7,
    seed: int = 1,
    datasets: str | None = None,
) -> DataFrame:
    """Select a flood type's top features by running ``select_polynomial_terms`` at degree 1."""
    report = select_polynomial_terms(
        spark,
        data_dir,
        output,
        flood_type=flood_type,
        degree=1,
        count=count,
        seed=seed,
        datasets=datasets,
    )
    position = F.array_position(
        F.lit(list(get_feature_names(flood_type))), F.col("term")
    )
    return report.select(
        F.col("term").alias("feature"),
        (position - 1).cast("int").alias("ordinal"),
        "reg_param",
        "coefficient",
        "selected",
    )


def select_features_riverine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    count: int = 4,
    seed: int = 1,
    datasets: str | None = None,
) -> DataFrame:
    """Run ``select_features`` for riverine floods, keeping four of eight features by default."""
    return select_features(
        spark,
        data_dir,
        output,
        flood_type="riverine",
        count=count,
        seed=seed,
        datasets=datasets,
    )
