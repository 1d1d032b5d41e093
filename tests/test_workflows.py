"""Tests comparing multi-stage jobs with their individual stages and with hand-computed results."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from basingrid.layers import FLASH_LAYERS, GRID_KEY, RIVERINE_FEATURES
from basingrid.operators.grid import expand_tiles
from basingrid.operators.registry import load_level_models
from basingrid.plans import frequency, terrain, workflows
from basingrid.sources.datasets import read_labelled
from basingrid.sources.experiments import ExperimentStore
from basingrid.sources.tables import read_table
from basingrid.sources.tile_store import CellStore, TileStore
from tests.support import (
    assert_is_optimal,
    chances,
    create_df,
    make_registry_row,
    reference_roc_auc,
    collect_sorted_rows,
    stored,
    tile,
    write_tables,
)


def join_by_cell(*dfs):
    """Join cell DataFrames on the grid key and return a pandas DataFrame sorted by that key."""
    first, *others = (df.toPandas().set_index(list(GRID_KEY)) for df in dfs)
    return first.join(others).sort_index()


def make_completed_run(run_id, level):
    metrics = [{"name": "F1 score", "value": 0.5}]
    return dict(
        run_id=run_id,
        experiment=f"Inundation_{level}_0",
        status="Completed",
        metrics=metrics,
    )


@pytest.fixture(scope="module")
def derived(spark, tiny_dir):
    """Compute each terrain layer with its standalone job and join the results by cell."""
    jobs = [terrain.wetness_index, terrain.stream_relative_layers]
    jobs += [terrain.geomorphic_flood_index, terrain.riverine_flood_index]
    return join_by_cell(*(job(spark, tiny_dir) for job in jobs))


def test_elevation_to_flood_maps_scores_derived_layers_idempotently(
    spark, tiny_dir, derived, output
):
    maps_df = workflows.elevation_to_flood_maps(spark, tiny_dir, output)
    scored = join_by_cell(
        expand_tiles(maps_df.where("level = 4"), ["probability"]).dropna()
    )
    features = derived[list(FLASH_LAYERS)].dropna().astype(np.float32)
    model = load_level_models(read_table(spark, tiny_dir, "model_registry"))[4]
    assert scored.index.equals(features.index) and len(features) > 500
    np.testing.assert_allclose(
        scored.probability, chances(model, features), 1e-9, 1e-300
    )

    assert (
        workflows.elevation_to_flood_maps(spark, tiny_dir, output).count()
        == maps_df.count()
    )
    for name in ("tiles", "flood_maps"):
        assert TileStore(spark, f"{output}/{name}").versions() == [0]


def test_river_flood_maps_score_derived_features_with_optimal_model(
    spark, tiny_dir, derived, output
):
    flood_map = join_by_cell(workflows.map_river_floods(spark, tiny_dir, output))
    (model,) = ExperimentStore(spark, output).load_models().values()
    assert_is_optimal(model, read_labelled(spark, tiny_dir, "riverine").toPandas(), 0)
    features = derived[list(RIVERINE_FEATURES)]
    assert flood_map.scored.equals(features.notna().all(axis=1).rename("scored"))
    expected = chances(model, features[flood_map.scored])
    np.testing.assert_allclose(flood_map.probability.dropna(), expected, 1e-9, 1e-300)
    assert stored(spark, output, "extents").count() == len(
        flood_map.index.unique("huc")
    )


def test_single_class_training_data_leaves_cells_unscored(
    spark, tiny_dir, tmp_path, output
):
    dry_cells = [
        dict.fromkeys(RIVERINE_FEATURES, value) | {"label": "0"} for value in (1, 2)
    ]
    input_dir = write_tables(tmp_path, tiny_dir, riverine_cells=dry_cells)
    flood_map_df = workflows.map_river_floods(spark, input_dir, output)
    assert collect_sorted_rows(flood_map_df.drop(*GRID_KEY).distinct()) == [
        (False, None, None, None)
    ]


def test_rollout_reports_changes_without_falling_back_to_old_models(
    spark, tmp_path, output
):
    input_dir = write_tables(
        tmp_path,
        training_runs=[make_completed_run(10 + level, level) for level in (1, 2, 3, 4)],
        run_models=[
            make_registry_row("", run_id=run_id, intercept=-2) for run_id in (12, 14)
        ],
        model_registry=[
            make_registry_row("Inundation_1_0", run_id=11),
            make_registry_row("Inundation_2_0", run_id=2),
            make_registry_row("Inundation_3_0", run_id=13),
            make_registry_row("Inundation_3_0", 2, run_id=3),
        ],
        terrain_tiles=[tile("a", 1, 1, twi=[-1, 1, 3, None]), tile("b", twi=None)],
    )
    first_run_df, rerun_df = (
        workflows.roll_out_best_models(spark, input_dir, output) for _ in range(2)
    )
    assert collect_sorted_rows(first_run_df) == collect_sorted_rows(rerun_df)
    assert collect_sorted_rows(first_run_df.drop("mean_probability")) == [
        ("a", 1, 1, 11, "kept", 3, 2, 0),
        ("a", 2, 2, 12, "new", 3, 1, 1),
        ("a", 3, 3, 13, "no_model", None, None, None),
        ("a", 4, 1, 14, "new", 3, 1, None),
        ("b", 1, 1, 11, "kept", 0, 0, 0),
        ("b", 2, 2, 12, "new", 0, 0, 0),
        ("b", 3, 3, 13, "no_model", None, None, None),
        ("b", 4, 1, 14, "new", 0, 0, None),
    ]
    expected_means = [(pytest.approx((1 + 1 / (1 + np.exp(-3))) / 3),), (None,)]
    assert (
        collect_sorted_rows(first_run_df.where("level = 1"), "mean_probability")
        == expected_means
    )


def test_rollout_registers_and_scores_saved_pipeline_and_reports_missing_one(
    spark, tmp_path
):
    train_df = create_df(
        spark, [(0, 0), (1, 1), (2, 0), (3, 1)], "twi double, label int"
    )
    stages = [
        VectorAssembler(inputCols=["twi"], outputCol="features"),
        LogisticRegression(),
    ]
    pipeline_model = Pipeline(stages=stages).fit(train_df)
    tables = {
        "training_runs": [make_completed_run(7, 4)],
        "terrain_tiles": [tile("a", twi=[0, 3, 3, 3])],
    }
    input_dir = write_tables(tmp_path, **tables)
    no_model_df = workflows.roll_out_best_models(spark, input_dir, pipelines=input_dir)
    assert collect_sorted_rows(no_model_df, "status", "n_scored") == [
        ("no_model", None)
    ]

    pipeline_model.save(f"{input_dir}/7")
    low_prob, *_, high_prob = (
        row.probability[1] for row in pipeline_model.transform(train_df).collect()
    )
    rollout_row = workflows.roll_out_best_models(
        spark, input_dir, pipelines=input_dir
    ).first()
    assert rollout_row[4:8] == (
        "new",
        4,
        3,
        pytest.approx((low_prob + 3 * high_prob) / 4),
    )


def test_return_period_map_uses_optimal_fit_on_training_split(spark, tiny_dir, output):
    flood_map = join_by_cell(workflows.learn_return_period_map(spark, tiny_dir, output))
    cells = join_by_cell(stored(spark, output, "features"))
    store = ExperimentStore(spark, output)
    (model,) = store.load_models().values()
    assert len(model.terms) == 54 and set(cells.tile_version) == {6}
    assert_is_optimal(model, cells[cells.split == "train"], 0.001)

    complete_cells = cells.dropna(subset=FLASH_LAYERS)
    assert flood_map.probability.dropna().index.equals(complete_cells.index) and len(
        complete_cells
    ) < len(flood_map)
    np.testing.assert_allclose(
        flood_map.probability.dropna(), chances(model, complete_cells), 1e-6, 1e-300
    )
    is_flooded = complete_cells.heatmap_pluvial.dropna().astype(float) > 0.1
    assert (flood_map.label.dropna() == is_flooded).all()
    test_cells = flood_map[flood_map.split == "test"]
    metrics = dict(store.runs.read().first().metrics)
    assert metrics["Test AUC"] == pytest.approx(
        reference_roc_auc(test_cells.probability, test_cells.label), abs=1e-9
    )
    huc = flood_map.index[0][0]
    assert CellStore(spark, f"{output}/grids").read_basin(huc).count() == len(
        flood_map.loc[huc]
    )


@pytest.mark.parametrize(
    ("version", "chance"), [("0", None), ("6", 1.0), ("latest", 0.0)]
)
def test_probability_is_constant_for_single_class_and_null_without_labels(
    spark, tmp_path, version, chance
):
    changes = [
        tile(
            "a",
            heatmap_pluvial=[value],
            change_id=change_id,
            version=change_id,
            op="put",
        )
        for change_id, value in ((6, 0.1), (7, 0.05))
    ]
    tiles = [tile("a", heatmap_pluvial=None), tile("unplaced", 1, 1)]
    input_dir = write_tables(tmp_path, terrain_tiles=tiles, tile_changes=changes)
    flood_map_df = workflows.learn_return_period_map(spark, input_dir, version=version)
    assert (
        collect_sorted_rows(flood_map_df, "huc", "probability") == [("a", chance)] * 4
    )


def test_refitted_curves_update_design_floods_and_are_reusable_by_other_jobs(
    spark, tmp_path, output
):
    def gumbel_depth(years, mu):
        return mu - 0.5 * np.log(-np.log(1 - 1 / years))

    fixed_params = {"pmp": 99, "atom_prob": 0}
    old_gev_params = {"gev_mu": 2, "gev_sigma": 0.5, "gev_shape": 0}
    input_dir = write_tables(
        tmp_path,
        basins=[
            {"huc": "01", **fixed_params, **old_gev_params},
            {"huc": "02", **fixed_params},
            {"huc": "03", **fixed_params},
        ],
        terrain_tiles=[tile("01", twi=[1, 2, 3, None])],
        model_registry=[
            make_registry_row(f"Inundation_{level}_0", intercept=level - 4)
            for level in (2, 3)
        ],
    )
    published_depths = [
        (years, *[gumbel_depth(years, 1)] * 2) for years in np.geomspace(1.01, 100, 40)
    ]
    wide_df = create_df(
        spark, published_depths, "return_period double, `01` double, `02` double"
    )
    wide_df.write.parquet(f"{input_dir}/wide")
    options = {"depths": f"{input_dir}/wide", "periods": [10, 100]}
    refitted_df = frequency.refit_design_floods(spark, input_dir, output, **options)
    columns = ("huc", "return_period", "level", "n_flooded", "old_level", "old_flooded")
    assert collect_sorted_rows(refitted_df, *columns) == [
        ("01", 10, 2, 1, 3, 2),
        ("01", 100, 3, 2, None, None),
        ("02", 10, 2, 0, None, None),
        ("02", 100, 3, 0, None, None),
    ]
    expected = [[gumbel_depth(years, mu) for mu in (1, 2)] for years in (10, 100)]
    depths = collect_sorted_rows(refitted_df.where("huc = '01'"), "depth", "old_depth")
    np.testing.assert_allclose(depths, expected, 1e-5)
    design_depths_df = frequency.design_depths(
        spark, input_dir, periods=[10, 100], curves=f"{output}/parameters"
    )
    assert collect_sorted_rows(design_depths_df) == collect_sorted_rows(
        refitted_df, *design_depths_df.columns
    )
    assert collect_sorted_rows(stored(spark, output, "unfitted_basins")) == [
        ("03", "too_few_points")
    ]
