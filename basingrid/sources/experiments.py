"""Experiment tracking: feature selections, saved models and the run log."""

from __future__ import annotations

import math
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basingrid.models import Factors, FloodModel, term_name
from basingrid.operators.selection import SelectionResult, path_to_dataframe
from basingrid.operators.training import Hyperparameters
from basingrid.sources.tables import COEFFICIENTS_SCHEMA, SCHEMAS
from basingrid.sources.versions import LATEST, AppendTable, UpsertTable, VersionedTable
from basingrid.workspace import create_small_dataframe, union_all

# Maps each logged parameter name to its Hyperparameters field.
PARAMETERS = {
    "poly_expansion_degree": "degree",
    "ElasticNetParam": "elastic_net",
    "RegParam": "reg_param",
    "Standardization": "standardize",
    "Threshold": "threshold",
    "Tol": "tolerance",
}

# Maps each logged metric name to its source (split, column).
METRICS = {
    "Test AUC": ("test", "roc_auc"),
    "Train AUC": ("train", "roc_auc"),
    "Precision": ("test", "precision"),
    "Recall": ("test", "recall"),
    "F1 score": ("test", "f1"),
    "PR AUC": ("test", "pr_auc"),
    "True positive rate": ("test", "recall"),
    "True negative rate": ("test", "tnr"),
    "False positive rate": ("test", "fpr"),
    "False negative rate": ("test", "fnr"),
}

_RUN_LOG_SCHEMA = f"{SCHEMAS['training_runs']}, {COEFFICIENTS_SCHEMA}"
_SELECTION_SCHEMA = "seed bigint, terms array<struct<ordinal: int, name: string, factors: array<string>>>"


class StoredSelection(NamedTuple):
    """Selected terms and the seed of the train/test split used to select them."""

    terms: list[Factors]
    seed: int


@dataclass(frozen=True)
class Run:
    """A completed training run. ``metrics`` maps each split to its row of metrics."""

    experiment: str
    model: FloodModel
    settings: Hyperparameters
    started_at: datetime
    tags: Mapping[str, object]
    metrics: Mapping[str, Row] = field(default_factory=dict)

    def as_log_row(self, run_id: int) -> dict:
        """Convert the run to a run log row, including the model coefficients.

        F1 is logged as 0 if it is undefined or the model was trained on a single class, so that
        such a run is never selected as the best.
        """
        metrics = {
            name: self.metrics[split][column] if split in self.metrics else None
            for name, (split, column) in METRICS.items()
        }
        if metrics["F1 score"] is None or math.isinf(self.model.intercept):
            metrics["F1 score"] = 0.0
        params = {
            name: getattr(self.settings, field_name)
            for name, field_name in PARAMETERS.items()
        }
        return {
            "run_id": run_id,
            "experiment": self.experiment,
            "status": "Completed",
            "started_at": self.started_at,
            "ended_at": datetime.now(UTC),
            "metrics": [
                {"name": name, "value": value} for name, value in metrics.items()
            ],
            "params": [
                {"name": name, "value": str(value)} for name, value in params.items()
            ],
            "tags": [
                {"name": name, "value": str(value)} for name, value in self.tags.items()
            ],
            **asdict(self.model),
        }


class ExperimentStore:
    """Stores feature selections, models and runs under one root folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self.models = UpsertTable(spark, f"{path}/models", keys=["name"])
        self.runs = AppendTable(spark, f"{path}/runs")

    def _selection(self, name: str, table_name: str) -> VersionedTable:
        return VersionedTable(
            self._spark, f"{self._path}/selections/{name}/{table_name}"
        )

    def save_selection(self, name: str, selection: SelectionResult, seed: int) -> None:
        """Write the coefficient path of each search pass, then the selected terms and the seed."""
        trace_dfs = (
            path_to_dataframe(self._spark, path).withColumn(
                "search_pass", F.lit(pass_number)
            )
            for pass_number, path in enumerate(selection.passes, start=1)
        )
        self._selection(name, "trace").write(union_all(trace_dfs))
        terms = [
            {
                "ordinal": ordinal,
                "name": term_name(term.factors),
                "factors": term.factors,
            }
            for ordinal, term in enumerate(selection.chosen.model.terms)
            if term.weight != 0
        ]
        selection_df = create_small_dataframe(
            self._spark, [{"seed": seed, "terms": terms}], _SELECTION_SCHEMA
        )
        self._selection(name, "choice").write(selection_df)

    def has_selection(self, name: str) -> bool:
        """Return whether a selection with this name exists."""
        return self._selection(name, "choice").exists()

    def load_selection(self, name: str) -> StoredSelection:
        """Load the latest version of the named selection."""
        seed, terms = self._selection(name, "choice").read().first()
        return StoredSelection([tuple(term.factors) for term in terms], seed)

    def save_models(
        self, models: Mapping[str, FloodModel], version: int | None = None
    ) -> None:
        """Upsert models by name, using the same coefficient columns as the registry."""
        rows = [{**asdict(model), "name": name} for name, model in models.items()]
        self.models.upsert(
            create_small_dataframe(
                self._spark, rows, f"name string, {COEFFICIENTS_SCHEMA}"
            ),
            version,
        )

    def load_models(
        self, version: int | str = LATEST, names: Iterable[str] | None = None
    ) -> dict[str, FloodModel]:
        """Load the named models, or all models if ``names`` is None."""
        models_df = self.models.read(version)
        models_df = (
            models_df if names is None else models_df.filter(F.col("name").isin(*names))
        )
        return {row.name: FloodModel.from_row(row) for row in models_df.collect()}

    def save_and_reload(self, name: str, model: FloodModel) -> FloodModel:
        """Save a model and read it back, so the result matches what downstream jobs will load."""
        self.save_models({name: model})
        return self.load_models(names=[name])[name]

    def start_log(self, historical_runs_df: DataFrame) -> None:
        """Initialise the run log with runs logged elsewhere, unless it already exists."""
        empty_df = create_small_dataframe(self._spark, [], _RUN_LOG_SCHEMA)
        self.runs.write_once(
            lambda: empty_df.unionByName(historical_runs_df, allowMissingColumns=True)
        )

    def log_runs(self, runs: Sequence[Run], version: int | None = None) -> DataFrame:
        """Append runs to the log with sequential IDs above the current maximum; return their rows.

        IDs in a new log start at the current time in microseconds to avoid collisions with other
        logs.
        """
        last_id = (
            self.runs.read().agg(F.max("run_id")).first()[0]
            if self.runs.exists()
            else None
        )
        first_id = time.time_ns() // 1000 if last_id is None else last_id + 1
        rows = [run.as_log_row(run_id) for run_id, run in enumerate(runs, first_id)]
        return self.runs.write(
            create_small_dataframe(self._spark, rows, _RUN_LOG_SCHEMA), version
        )
