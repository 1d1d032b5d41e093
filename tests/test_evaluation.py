"""Tests for scoring, evaluation metrics and SHAP values against reference calculations."""

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from basingrid.functions.predictions import compute_margin
from basingrid.layers import FLASH_LAYERS
from basingrid.models import FloodModel, Term
from basingrid.operators import evaluation, explanations, grid, ranking, scoring
from basingrid.operators.registry import load_level_models
from basingrid.plans.evaluation import regional_auc_approx
from basingrid.sources.tables import read_table
from tests.support import create_df, reference_roc_auc, collect_sorted_rows, tile

SCORED_SCHEMA = "model string, probability double, label int, prediction int"


def scored(spark, *groups):
    rows = [(name, p, int(y), int(p > 0.5)) for name, pairs in groups for p, y in pairs]
    return create_df(spark, rows, SCORED_SCHEMA)


def test_tile_and_cell_scores_match_and_incomplete_cells_are_null(spark):
    terms = (
        Term(("twi",), 1, 2, 3),
        Term(("twi", "twi", "distancestream_local"), 4, 5, -0.5),
    )
    model = FloodModel(-0.3, terms)
    tiles = create_df(
        spark, [tile("a", twi=[1, math.inf, 2]), tile("b", twi=None)], "terrain_tiles"
    )
    expected_prob = pytest.approx(1 / (1 + math.exp(-1.2)))

    tile_scores = scoring.score_tiles(
        tiles, {4: model}, ["huc"], ["probability", "prediction"]
    )
    assert collect_sorted_rows(
        tile_scores, "huc", "n_scored", "n_flooded", "probability", "prediction"
    ) == [
        ("a", 2, 1, [0.5, None, expected_prob, None], [0, None, 1, None]),
        ("b", 0, 0, [None] * 4, [None] * 4),
    ]
    cell_scores = scoring.apply_model(
        grid.explode_tiles(tiles, FLASH_LAYERS), model
    ).dropna()
    assert collect_sorted_rows(
        cell_scores, "local_pos", "probability", "prediction"
    ) == [
        (0, 0.5, 0),
        (2, expected_prob, 1),
    ]


def test_exact_metrics_match_known_values_for_two_class_and_single_class_input(spark):
    pairs = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]
    cells = scored(spark, ("both", pairs), ("dry", [(0.0, 0), (1.0, 0)]))
    two_class, single_class = collect_sorted_rows(
        evaluation.compute_exact_metrics(cells, ["model"])
    )
    assert two_class[1:5] == (2, 1, 2, 1)
    assert two_class[5:] == pytest.approx(
        (2 / 3, 1 / 3, 1 / 3, 2 / 3, 2 / 3, 2 / 3, 5 / 6, 61 / 72)
    )
    assert single_class[1:] == (0, 1, 1, 0, None, None, 0.5, 0.5, 0, 0, None, None)


def test_exact_auc_matches_mllib_with_many_score_ranges(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SCORES_PER_RANGE", 20)
    rng = np.random.default_rng(0)
    probabilities = np.append(rng.random(2000).round(3), [0.25] * 1000)
    cells = scored(spark, ("m", zip(probabilities, rng.random(3000) < probabilities)))
    metrics = evaluation.compute_exact_metrics(cells.repartition(5), ["model"]).first()
    for name, auc in {
        "areaUnderROC": metrics.roc_auc,
        "areaUnderPR": metrics.pr_auc,
    }.items():
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", metricName=name, numBins=0
        )
        assert auc == pytest.approx(evaluator.evaluate(cells), rel=1e-12)


@pytest.mark.parametrize("broadcast_cuts", [5_000, 0])
def test_multi_pass_range_splitting_bounds_cut_array_size(
    spark, monkeypatch, broadcast_cuts
):
    limits = {
        "SCORES_PER_RANGE": 1,
        "PREFERRED_RANGES": 70,
        "MAX_GROWTH": 1,
        "SUBRANGES": 6,
    }
    for name, limit in (limits | {"BROADCAST_CUTS": broadcast_cuts}).items():
        monkeypatch.setattr(ranking, name, limit)
    max_cut_counts = []
    original_with_cuts = ranking._with_cuts

    def spy_with_cuts(*args):
        cuts_df = original_with_cuts(*args)
        max_cut_counts.append(cuts_df.selectExpr("max(size(cuts))").first()[0])
        return cuts_df

    monkeypatch.setattr(ranking, "_with_cuts", spy_with_cuts)
    rng = np.random.default_rng(0)
    probabilities = np.append(rng.random(400), [0.0, 0.25, 1.0] * 50)
    labels = rng.random(probabilities.size) < probabilities
    cells = scored(
        spark, ("m", zip(probabilities, labels)), ("tiny", [(0.1, 0), (0.9, 1)])
    )
    aucs = collect_sorted_rows(
        ranking.compute_ranking_metrics(cells.repartition(3), ["model"]),
        "model",
        "roc_auc",
    )
    assert aucs == [
        ("m", pytest.approx(reference_roc_auc(probabilities, labels), rel=1e-12)),
        ("tiny", 1),
    ]
    assert len(max_cut_counts) == 2 and max(max_cut_counts) < 110


def test_auc_estimate_is_exact_when_scores_share_a_bin(spark):
    near_ties = [(0.3 + n * 1e-9, n >= 7) for n in range(10)]
    cells = scored(spark, ("close", near_ties), ("wide", [(0.1, 1), (0.9, 0)]))
    estimates = evaluation.estimate_roc_auc(cells, ["model"], tolerance=0.002)
    assert collect_sorted_rows(estimates) == [("close", 3, 7, 1), ("wide", 1, 1, 0)]


def test_regional_auc_estimates_are_within_tolerance(spark, data_dir):
    tiles = read_table(spark, data_dir, "terrain_tiles")
    cells = grid.explode_tiles(tiles, [*FLASH_LAYERS, "threshold_runoff"]).dropna()
    expected = []
    for level, model in load_level_models(
        read_table(spark, data_dir, "model_registry")
    ).items():
        scored_pdf = scoring.apply_model(cells, model).toPandas()
        for region, region_pdf in scored_pdf.groupby(scored_pdf.huc.str[:2]):
            labels = region_pdf.threshold_runoff < level
            auc = (
                pytest.approx(
                    reference_roc_auc(region_pdf.probability, labels), abs=0.002
                )
                if labels.any()
                else None
            )
            expected.append((level, region, labels.sum(), (~labels).sum(), auc))
    assert collect_sorted_rows(regional_auc_approx(spark, data_dir)) == expected


def test_threshold_sweep_treats_probability_equal_to_threshold_as_negative(spark):
    cells = scored(spark, ("m", [(percent / 100, 1) for percent in range(101)]))
    sweep = evaluation.threshold_sweep(
        cells, create_df(spark, [("m",), ("unused",)], "model string")
    )
    assert collect_sorted_rows(sweep, "model", "percent", "tp", "is_best") == [
        (name, k, (100 - k) * (name == "m"), k == 1)
        for name in ("m", "unused")
        for k in range(1, 100)
    ]


def test_attributions_match_brute_force_shapley_values(spark):
    term_factors = ["a", "bb", "ab", "aac", "abc", "ccc"]
    model = FloodModel(
        0.5, tuple(Term(tuple(p), n, n + 2, 3 - n) for n, p in enumerate(term_factors))
    )
    values = np.random.default_rng(0).normal(1, 2, (5, 4))
    cells = create_df(spark, values.tolist(), "a double, b double, c double, d double")
    for row in explanations.explain_cells(cells, model, "abcd").collect():
        expected_phi = dict.fromkeys("abcd", 0)
        for order in permutations("abcd"):
            point = dict(zip("abcd", values.mean(axis=0)))
            for layer in order:
                prev_margin, point[layer] = compute_margin(model, point), row[layer]
                expected_phi[layer] += (compute_margin(model, point) - prev_margin) / 24
        assert row.phi == pytest.approx(list(expected_phi.values()))
        assert row.base_margin + sum(row.phi) == pytest.approx(row.margin)
