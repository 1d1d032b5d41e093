"""Convert classifiers trained with MLlib to the model registry format."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict
from itertools import batched

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import PolynomialExpansion, StandardScalerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from basingrid.models import FloodModel, Term, monomials
from basingrid.sources.files import HadoopFolder
from basingrid.sources.tables import SCHEMAS
from basingrid.workspace import tree_union, create_small_dataframe

_MODELS_PER_FRAME = 1_000


def from_mllib(pipeline_model: PipelineModel) -> FloodModel:
    """Convert a fitted pipeline to plain coefficients for tile scoring and explainability.

    The stages must be an assembler, an optional polynomial expansion, an optional scaler, and a
    binary logistic regression, in that order.
    """
    stages = list(pipeline_model.stages)
    stage_types = (
        VectorAssembler,
        PolynomialExpansion,
        StandardScalerModel,
        LogisticRegressionModel,
    )
    assembler, expansion, scaler, regression = (
        stages.pop(0) if stages and isinstance(stages[0], stage_type) else None
        for stage_type in stage_types
    )
    if stages or assembler is None or regression is None:
        raise ValueError(
            f"Cannot convert the stages {[type(s).__name__ for s in pipeline_model.stages]}"
        )

    term_factors = monomials(
        assembler.getInputCols(), expansion.getDegree() if expansion else 1
    )
    means = scaler.mean if scaler and scaler.getWithMean() else [0] * len(term_factors)
    stds = scaler.std if scaler and scaler.getWithStd() else [1] * len(term_factors)
    terms = tuple(
        Term(factors, float(mean), float(std or 1), float(weight if std else 0))
        for factors, mean, std, weight in zip(
            term_factors, means, stds, regression.coefficients.toArray()
        )
    )
    return FloodModel(regression.intercept, terms, regression.getThreshold())


def load_mllib_model(path: str) -> FloodModel:
    """Load a saved ``PipelineModel`` as a flood model."""
    return from_mllib(PipelineModel.load(path))


def load_run_pipelines(
    spark: SparkSession, folder: str, run_ids: Iterable[int]
) -> DataFrame:
    """Load the pipelines saved at ``<folder>/<run_id>`` into a table of coefficients per run.

    Runs without a saved pipeline are skipped.
    """
    models_folder = HadoopFolder(spark, folder)
    schema = SCHEMAS["run_models"]
    rows = (
        {"run_id": run_id, **asdict(load_mllib_model(f"{folder}/{run_id}"))}
        for run_id in run_ids
        if models_folder.has(str(run_id))
    )
    batches = [(), *batched(rows, _MODELS_PER_FRAME)]
    return tree_union(create_small_dataframe(spark, batch, schema) for batch in batches)
