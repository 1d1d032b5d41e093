"""Tests for the feature selection and training jobs: fitted models and persisted outputs."""

import numpy as np
import pytest

from basingrid.layers import RIVERINE_FEATURES
from basingrid.models import FloodModel, Term
from basingrid.operators.features import assign_split
from basingrid.operators.registry import load_level_models
from basingrid.operators.training import train_classifier
from basingrid.plans import maps, publishing, registry, selection, training
from basingrid.sources.datasets import read_labelled
from basingrid.sources.experiments import METRICS, ExperimentStore
from basingrid.sources.versions import VersionedTable
from tests.support import (
    add_parquet_file,
    create_arrow_table,
    assert_is_optimal,
    chances,
    reference_pr_auc,
    reference_roc_auc,
    collect_sorted_rows,
    tile,
    write_tables,
)

pytestmark = pytest.mark.filterwarnings("ignore:No penalty leaves")


def read_split(spark, data_dir, flood_type, split, seed=1, level=4):
    return read_labelled(spark, data_dir, flood_type, level).where(
        assign_split(seed) == split
    )


def test_regularization_path_is_optimal_at_every_step(spark, data_dir):
    cells = read_labelled(spark, data_dir, "flash").toPandas()
    path = selection.regularization_path(spark, data_dir).toPandas()
    assert len(path) == 81
    steps = path.groupby(["reg_param", "intercept", "n_nonzero"])
    for (reg_param, intercept, n_nonzero), step in steps:
        terms = [
            Term((name,), cells[name].mean(), cells[name].std(), weight)
            for name, weight in zip(step.feature, step.coefficient)
        ]
        assert_is_optimal(FloodModel(intercept, tuple(terms)), cells, reg_param)
        assert n_nonzero == np.count_nonzero(step.coefficient)


@pytest.mark.parametrize(
    ("job", "name", "count"),
    [
        (selection.select_features, "flash_degree_1", 7),
        (selection.select_features_riverine, "riverine_degree_1", 4),
    ],
)
def test_feature_selection_is_saved_with_seed_and_trace(
    spark, data_dir, output, job, name, count
):
    selected_df = job(spark, data_dir, output, seed=7).where("selected")
    selected_terms = [
        (feature,)
        for _, feature in collect_sorted_rows(selected_df, "ordinal", "feature")
    ]
    assert len(selected_terms) == count
    assert ExperimentStore(spark, output).load_selection(name) == (selected_terms, 7)
    trace_df = VersionedTable(spark, f"{output}/selections/{name}/trace").read()
    assert selected_df.join(
        trace_df, ["feature", "reg_param", "coefficient"], "left_anti"
    ).isEmpty()


def test_riverine_model_uses_saved_selection_and_split(spark, data_dir, output):
    selection.select_features_riverine(spark, data_dir, output, count=2, seed=7)
    predictions_df = training.train_riverine_model(spark, data_dir, output)
    train_df = read_split(spark, data_dir, "riverine", "train", seed=7)
    assert collect_sorted_rows(
        predictions_df.where("split = 'train'"), "huc", "pos"
    ) == collect_sorted_rows(train_df, "huc", "pos")

    store = ExperimentStore(spark, output)
    (model,) = store.load_models().values()
    assert [term.factors for term in model.terms] == store.load_selection(
        "riverine_degree_1"
    ).terms
    assert_is_optimal(model, train_df.toPandas(), 0)


def test_selected_terms_match_auc_of_all_features_baseline(spark, data_dir, output):
    terms = selection.select_polynomial_terms(spark, data_dir, output).toPandas()
    assert list(terms) == ["term", "degree", "reg_param", "coefficient", "selected"]
    assert len(terms) == 164 and 20 <= terms.selected.sum() <= 40
    predictions = training.train_on_selected_terms(spark, data_dir, output).toPandas()

    (model,) = ExperimentStore(spark, output).load_models().values()
    assert ["*".join(term.factors) for term in model.terms] == list(
        terms.term[terms.selected]
    )
    train_df = read_split(spark, data_dir, "riverine", "train")
    assert_is_optimal(model, train_df.toPandas(), predictions.reg_param[0])
    cells = read_labelled(spark, data_dir, "riverine").toPandas()
    baseline_auc = reference_roc_auc(
        chances(train_classifier(train_df, RIVERINE_FEATURES), cells), cells.label
    )
    assert (
        reference_roc_auc(predictions.probability, predictions.label)
        > baseline_auc - 0.02
    )


def test_training_saves_model_and_logs_run_per_runoff_level(spark, data_dir, output):
    test_predictions = training.train_runoff_models(spark, data_dir, output).toPandas()
    store = ExperimentStore(spark, output)
    models = store.load_models()
    runs = {run.experiment: run for run in store.runs.read().collect()}
    assert (
        list(runs) == list(models) == [f"Inundation_{level}_0" for level in range(1, 7)]
    )

    for level in (2, 6):
        name = f"Inundation_{level}_0"
        level_predictions = test_predictions[test_predictions.level == level]
        train_cells = read_split(
            spark, data_dir, "flash", "train", level=level
        ).toPandas()
        assert_is_optimal(models[name], train_cells, 0.001)
        metrics = dict(runs[name].metrics)
        assert metrics.keys() == METRICS.keys()
        expected_aucs = {
            "Test AUC": reference_roc_auc(
                level_predictions.probability, level_predictions.label
            ),
            "Train AUC": reference_roc_auc(
                chances(models[name], train_cells), train_cells.label
            ),
            "PR AUC": reference_pr_auc(
                level_predictions.probability, level_predictions.label
            ),
        }
        assert {metric: metrics[metric] for metric in expected_aucs} == pytest.approx(
            expected_aucs, abs=1e-9
        )
        assert metrics["Test AUC"] > 0.85
        assert dict(runs[name].tags)["runoff"] == f"{level}.0"
        assert dict(runs[name].params)["poly_expansion_degree"] == "2"


def test_tuning_refits_and_saves_best_model_on_training_split(spark, data_dir, output):
    grid = training.tune_classifier(spark, data_dir, output).toPandas()
    assert list(
        grid.sort_values(["degree", "reg_param", "elastic_net"]).setting
    ) == list(range(8))
    (best,) = grid[grid.is_best].itertuples()
    assert best.setting == grid.mean_f1.idxmax() and best.mean_f1 > 0.3

    (model,) = ExperimentStore(spark, output).load_models().values()
    assert max(len(term.factors) for term in model.terms) == best.degree
    train_cells = read_split(spark, data_dir, "flash", "train").toPandas()
    assert_is_optimal(model, train_cells, best.reg_param, best.elastic_net)


def test_publish_train_register_and_score_end_to_end(spark, tiny_dir, output):
    publishing.publish_dataset_versions(spark, tiny_dir, output)
    training.train_runoff_models(
        spark, tiny_dir, output, levels=[7], degree=1, datasets=output
    )
    plan_df = registry.register_best_runs(spark, tiny_dir, output, experiments=output)
    assert collect_sorted_rows(plan_df, "experiment", "action") == [
        ("Inundation_7_0", "create")
    ]

    registered_df = (
        VersionedTable(spark, f"{output}/registry")
        .read()
        .where("name = 'Inundation_7_0'")
    )
    assert dict(registered_df.first().tags)["dataset_version"] == "4"
    scored_df = maps.score_all_basins(
        spark, tiny_dir, output, registry=f"{output}/registry"
    )
    assert not scored_df.where("level = 7 and n_flooded > 0").isEmpty()


def test_retraining_resumes_after_failure_and_registers_usable_models(
    spark, data_dir, tmp_path, output, monkeypatch
):
    perfect_run = {"run_id": 900, "experiment": "Inundation_5_0", "status": "Completed"}
    perfect_run["metrics"] = [{"name": "F1 score", "value": 1.0}]
    input_dir = write_tables(tmp_path, data_dir, training_runs=[perfect_run])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(registry, "level_runs", None)
        registry.retrain_and_register(spark, input_dir, output, levels=[5, 6])

    monkeypatch.setattr(registry, "fit_levels", None)
    resumed_rows, rerun_rows = (
        collect_sorted_rows(
            registry.retrain_and_register(spark, input_dir, output, levels=[5, 6])
        )
        for _ in range(2)
    )
    assert resumed_rows == rerun_rows
    assert [row[4:] for row in resumed_rows] == [
        (False, "update", 4),
        (True, "update", 2),
    ]
    assert collect_sorted_rows(
        ExperimentStore(spark, output).runs.read(), "run_id"
    ) == [(900,), (901,), (902,)]

    cells = VersionedTable(spark, f"{output}/training_cells").read().toPandas()
    registry_df = VersionedTable(spark, f"{output}/registry").read()
    model = load_level_models(registry_df.where("name = 'Inundation_6_0'"))[6]
    test_cells = cells[cells.split == "test"]
    y_pred = chances(model, test_cells) > 0.5
    y_true = test_cells.threshold_runoff < 6
    f1 = 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum())
    assert resumed_rows[1][1:4] == (
        len(cells),
        (cells.threshold_runoff < 6).sum(),
        pytest.approx(f1),
    )

    monkeypatch.undo()
    new_change = tile("new", change_id=10**6, version=99, op="put")
    add_parquet_file(
        input_dir, "tile_changes", create_arrow_table([new_change], "tile_changes")
    )
    assert (
        registry.retrain_and_register(spark, input_dir, output, levels=[6]).first()[1]
        == len(cells) + 4
    )
    assert ExperimentStore(spark, output).runs.read().count() == 4
    assert registry_df.exceptAll(
        VersionedTable(spark, f"{output}/registry").read()
    ).isEmpty()
