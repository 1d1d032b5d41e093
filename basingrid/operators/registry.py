"""The run log and the model registry: which run is best, and which model serves which runoff."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.values import all_present, get_entry_value
from basingrid.models import FloodModel
from basingrid.operators.joins import adaptive_join

log = logging.getLogger(__name__)

MODEL_PREFIX = "Inundation"
SELECTION_METRIC = "F1 score"

# A history up to this long is cheaper to fetch than to aggregate.
_MAX_COLLECTED_VERSIONS = 1_000

_COEFFICIENT_COLUMNS = ("intercept", "threshold", "terms")


def model_name(level: int, prefix: str = MODEL_PREFIX) -> str:
    """The name of the experiment and of the model for a whole number of inches of runoff."""
    return f"{prefix}_{level}_0"


def parse_model_level(prefix: str = MODEL_PREFIX) -> Column:
    """The inverse of ``model_name`` for the column ``name``; null for any other name."""
    return F.regexp_extract(
        "name", rf"\A{re.escape(prefix)}_([1-9][0-9]*)_0\z", 1
    ).try_cast("int")


def get_latest_versions(registry: DataFrame) -> DataFrame:
    """The highest version of every name."""
    others = [column for column in registry.columns if column != "name"]
    latest = F.max_by(F.struct(*others), "version").alias("latest")
    return registry.groupBy("name").agg(latest).select("name", "latest.*")


def _filter_runoff_models(registry: DataFrame, prefix: str) -> DataFrame:
    leveled = registry.select(
        parse_model_level(prefix).alias("level"),
        "name",
        "version",
        *_COEFFICIENT_COLUMNS,
    )
    return leveled.filter("level is not null")


def _no_models_error(prefix: str) -> LookupError:
    return LookupError(
        f"No model that can score is registered like {model_name(1, prefix)}"
    )


def load_model_versions(
    registry: DataFrame, prefix: str = MODEL_PREFIX
) -> Iterator[tuple[int, FloodModel]]:
    """Every runoff model that was registered with coefficients, by level and then version."""
    models = _filter_runoff_models(registry, prefix).filter("terms is not null")
    if models.isEmpty():
        raise _no_models_error(prefix)
    rows = models.orderBy("level", "version").toLocalIterator()
    return ((row.level, FloodModel.from_row(row)) for row in rows)


def load_active_models(
    registry: DataFrame, prefix: str = MODEL_PREFIX
) -> dict[int, FloodModel]:
    """The highest version of each runoff level, lowest level first.

    If that version was registered without coefficients, its level has no model. An older version
    never stands in, and the other levels are not affected.
    """
    models = _filter_runoff_models(registry, prefix)
    if len(rows := models.take(_MAX_COLLECTED_VERSIONS + 1)) > _MAX_COLLECTED_VERSIONS:
        rows = get_latest_versions(models).collect()
    latest = {
        row.level: row for row in sorted(rows, key=lambda row: (row.level, row.version))
    }
    for row in latest.values():
        if row.terms is None:
            log.warning(
                "Version %d of %s has no saved model to score with",
                row.version,
                row.name,
            )
    return {
        n: FloodModel.from_row(row)
        for n, row in latest.items()
        if row.terms is not None
    }


def load_level_models(
    registry: DataFrame, prefix: str = MODEL_PREFIX
) -> dict[int, FloodModel]:
    """The ``models_in_force``, for jobs that need at least one."""
    if not (models := load_active_models(registry, prefix)):
        raise _no_models_error(prefix)
    return models


def load_level_model(
    registry: DataFrame, level: int, prefix: str = MODEL_PREFIX
) -> FloodModel:
    """The model in force for one runoff level."""
    name = model_name(level, prefix)
    row = registry.filter(F.col("name") == name).orderBy(F.desc("version")).first()
    if row is None:
        raise LookupError(f"No model is registered as {name}")
    return FloodModel.from_row(row)


def deployable_models(
    registry: DataFrame, exclude: str = "Riverine", prefix: str = MODEL_PREFIX
) -> DataFrame:
    """The latest version of each name without the excluded word, with its runoff and level."""
    tag = get_entry_value("tags", "runoff")
    return get_latest_versions(
        registry.filter(~F.col("name").contains(exclude))
    ).select(
        "name",
        "version",
        "run_id",
        F.array_size("terms").alias("n_terms"),
        F.when(tag.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), tag.try_cast("double")).alias(
            "runoff"
        ),
        parse_model_level(prefix).alias("level"),
    )


def missing_levels(deployable: DataFrame) -> DataFrame:
    """Each gap between level 1 and the highest level, from ``first_level`` to ``last_level``."""
    gaps = (
        "transform(levels, (level, i) -> struct("
        "coalesce(get(levels, i - 1), 0) + 1 as first_level, level - 1 as last_level))"
    )
    return (
        deployable.agg(F.expr("sort_array(collect_set(level)) as levels"))
        .selectExpr(f"inline({gaps})")
        .filter("first_level <= last_level")
    )


def select_best_runs(runs: DataFrame, metric: str = SELECTION_METRIC) -> DataFrame:
    """Per experiment, ``best_run_id``, ``score`` and ``tags`` of its best completed run.

    The metric must be present and above 0, and the earliest listed run wins a tie. The columns
    are null for an experiment without such a run.
    """
    eligible = F.expr("status = 'Completed' and score > 0") & all_present(["score"])
    order = F.when(eligible, F.struct(-F.col("score"), "run_id"))
    run = F.struct(F.col("run_id").alias("best_run_id"), "score", "tags")
    return (
        runs.withColumn("score", get_entry_value("metrics", metric))
        .groupBy("experiment")
        .agg(F.min_by(run, order).alias("best"))
        .select("experiment", "best.*")
    )


def plan_promotions(best: DataFrame, registry: DataFrame) -> DataFrame:
    """``best_runs`` with the ``action`` (none, create, keep, update) and the ``version`` after."""
    registered = get_latest_versions(
        registry.select("name", "version", "run_id")
    ).selectExpr(
        "name as experiment",
        "version as registered_version",
        "run_id as registered_run_id",
    )
    return best.join(registered, "experiment", "left").selectExpr(
        "* except (registered_version, registered_run_id)",
        "case when best_run_id is null then 'none' when registered_version is null then 'create'"
        " when registered_run_id = best_run_id then 'keep' else 'update' end as action",
        "case action when 'create' then 1 when 'keep' then registered_version"
        " when 'update' then registered_version + 1 end as version",
    )


def build_new_versions(plan: DataFrame, saved: DataFrame) -> DataFrame:
    """The registry rows that a plan adds, with the coefficients that ``saved`` has for their run.

    A run without any is registered all the same, with nulls, since it is the best.
    """
    added = plan.filter("action in ('create', 'update')").selectExpr(
        "experiment as name", "version", "best_run_id as run_id", "tags"
    )
    with_model = saved.filter("terms is not null").select(
        "run_id", *_COEFFICIENT_COLUMNS
    )
    coefficients = adaptive_join(
        with_model,
        added.select("run_id"),
        ["run_id"],
        "left_semi",
        spread_by=["run_id"],
    )
    return added.join(
        coefficients.dropDuplicates(["run_id"]), "run_id", "left"
    ).selectExpr(
        "name",
        "version",
        "run_id",
        "now() as registered_at",
        "tags",
        *_COEFFICIENT_COLUMNS,
    )


def versions_without_model(registry: DataFrame) -> DataFrame:
    """The versions that cannot score, because no model of their run was saved."""
    return registry.filter("terms is null").select("name", "version", "run_id")


def build_overfit_report(runs: DataFrame, max_gap: float = 0.03) -> DataFrame:
    """Per experiment and degree, how far its completed runs' train ROC area exceeds the test's."""
    degree = F.coalesce(
        get_entry_value("params", "poly_expansion_degree"), F.lit("unknown")
    )
    areas = runs.filter("status = 'Completed'").select(
        "experiment",
        "run_id",
        degree.alias("degree"),
        get_entry_value("metrics", "Train AUC").alias("train"),
        get_entry_value("metrics", "Test AUC").alias("test"),
    )
    return (
        areas.filter(all_present(["train", "test"]))
        .groupBy("experiment", "degree")
        .agg(
            F.expr("count(1) as n_runs"),
            F.expr("avg(train) as mean_train_auc"),
            F.expr("avg(test) as mean_test_auc"),
            F.expr("max(train - test) as max_gap"),
            F.count_if(F.expr("train - test") > max_gap).alias("n_overfit"),
            F.expr("min_by(run_id, struct(test - train, run_id)) as worst_run_id"),
        )
    )
