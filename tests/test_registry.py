"""Tests for selecting and registering the best runs and listing deployable models."""

from math import inf, nan

import pytest

from basingrid.operators.registry import (
    get_latest_versions,
    load_level_models,
    parse_model_level,
)
from basingrid.plans import maps, registry, serving
from basingrid.sources.versions import VersionedTable
from tests.support import (
    create_df,
    make_registry_row,
    collect_sorted_rows,
    write_tables,
)


def run(run_id, experiment, *scores, status="Completed"):
    return {
        "run_id": run_id,
        "experiment": experiment,
        "status": status,
        "metrics": [{"name": "F1 score", "value": score} for score in scores] or None,
        "tags": [{"name": "run", "value": str(run_id)}],
    }


def test_register_best_runs_is_idempotent_and_keeps_earlier_versions(
    spark, tmp_path, output
):
    runs = [
        run(1, "Inundation_1_0", 0.9),
        run(2, "Inundation_1_0", 0.99, status="Running"),
        run(4, "Inundation_2_0", 0.5),
        run(3, "Inundation_2_0", 0.5),
        run(5, "Inundation_2_0", 0.1, 0.8),
        run(6, "New Inundation", 0.2),
        *(
            run(7 + n, "Inundation_dry", *scores)
            for n, scores in enumerate([[0], [nan], [inf], []])
        ),
        run(11, "inundation", 0.7),
    ]
    models = [
        make_registry_row("Inundation_1_0", run_id=1),
        make_registry_row("Inundation_2_0", 9, run_id=5),
    ]
    input_dir = write_tables(tmp_path, training_runs=runs, model_registry=models)
    assert collect_sorted_rows(
        registry.register_best_runs(spark, input_dir, output)
    ) == [
        ("Inundation_1_0", 1, 0.9, "keep", 1),
        ("Inundation_2_0", 3, 0.5, "update", 10),
        ("Inundation_dry", None, None, "none", None),
        ("New Inundation", 6, 0.2, "create", 1),
    ]
    assert set(
        collect_sorted_rows(
            registry.register_best_runs(spark, input_dir, output), "action"
        )
    ) == {
        ("keep",),
        ("none",),
    }

    registry_table = VersionedTable(spark, f"{output}/registry")
    assert registry_table.versions() == [1]
    assert collect_sorted_rows(
        registry_table.read(), "run_id", "version", "tags.value"
    ) == [
        (1, 1, None),
        (3, 10, ["3"]),
        (5, 9, None),
        (6, 1, ["6"]),
    ]
    assert list(load_level_models(registry_table.read())) == [1]
    missing_models_df = VersionedTable(spark, f"{output}/versions_without_model").read()
    assert collect_sorted_rows(missing_models_df) == [
        ("Inundation_2_0", 10, 3),
        ("New Inundation", 1, 6),
    ]


@pytest.mark.parametrize(
    "job", [registry.register_best_runs, registry.retrain_and_register]
)
def test_scoring_jobs_use_persisted_registry(spark, data_dir, output, job):
    job(spark, data_dir, output)
    registry_path = f"{output}/registry"
    latest_df = get_latest_versions(VersionedTable(spark, registry_path).read()).filter(
        "terms is not null"
    )
    expected = collect_sorted_rows(
        latest_df.select(parse_model_level().alias("level"), "version").dropna()
    )
    scored_df = maps.score_all_basins(spark, data_dir, registry=registry_path)
    assert (
        collect_sorted_rows(scored_df.select("level", "model_version").distinct())
        == expected
    )
    responses_df = serving.answer_score_requests(
        spark, data_dir, registry=registry_path
    )
    assert len(expected) > 4 and not responses_df.filter("answer = 'score'").isEmpty()


@pytest.mark.parametrize("n_versions", [11, 1500])
def test_loads_latest_version_regardless_of_history_length(spark, n_versions):
    history = [
        make_registry_row("Inundation_4_0", version)
        for version in range(n_versions, 0, -1)
    ]
    models = load_level_models(create_df(spark, history, "model_registry"))
    assert {level: model.version for level, model in models.items()} == {4: n_versions}


def test_nonconforming_names_have_no_level_and_missing_levels_are_reported(
    spark, tmp_path, output
):
    names = [
        "Inundation_2_0",
        "Inundation_5_0",
        "Inundation_03_0",
        "Inundation_4_0\n",
        "A Riverine",
    ]
    tags = ["2.0", "5", "1e1", "4\n", "1"]
    models = [
        make_registry_row(n, tags=[{"name": "runoff", "value": t}])
        for n, t in zip(names, tags)
    ]
    deployable_df = registry.deployable_models(
        spark, write_tables(tmp_path, model_registry=models), output
    )
    assert collect_sorted_rows(deployable_df, "level", "runoff") == [
        (2, 2),
        (5, 5),
        (None, None),
        (None, None),
    ]
    assert collect_sorted_rows(
        VersionedTable(spark, f"{output}/missing_levels").read()
    ) == [(1, 1), (3, 4)]
