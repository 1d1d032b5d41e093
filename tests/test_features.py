"""Tests for labels, derived features, train/test splits and scaling."""

from math import nan, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from basingrid.layers import RIVERINE_FEATURES
from basingrid.models import monomials, term_name
from basingrid.operators import features
from basingrid.plans import features as jobs
from basingrid.sources.datasets import read_labelled
from basingrid.sources.versions import VersionedTable
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize("heatmap", ["heatmap_pluvial", "other name"])
def test_positive_label_requires_probability_above_inverse_return_period(
    spark, heatmap
):
    probabilities = [0.1, 0.005, 0.2, 0.05, 0.21, None, nan]
    cells = create_df(spark, enumerate(probabilities), f"id int, `{heatmap}` double")
    labels = collect_sorted_rows(
        cells, "id", features.label_by_return_period(10, heatmap)
    )
    assert "".join(label for _, label in labels) == "0010100"


def test_label_is_negative_when_runoff_equals_threshold(spark):
    cells = create_df(spark, [(3.99,), (4.0,), (4.01,)], "threshold_runoff float")
    assert [row[0] for row in cells.select(features.label_by_runoff(4)).collect()] == [
        1,
        0,
        0,
    ]


def test_interactions_and_squares_are_floats_and_propagate_nulls(spark):
    cells = create_df(spark, [(0.3, 2), (0.5, 4), (None, 3)], "a double, b bigint")
    derived = features.add_squares(
        features.add_interactions(cells, ["a", "b"]), ["a", "b"]
    )
    assert derived.dtypes[2:] == [("a_b", "float"), ("a_2", "float"), ("b_2", "float")]
    assert collect_sorted_rows(derived, "b_2", "a_b", "a_2") == [
        pytest.approx((4, 0.6, 0.09)),
        (9, None, None),
        (16, 2, 0.25),
    ]


def test_derived_column_name_collision_raises(spark):
    with pytest.raises(ValueError, match="a_2"):
        features.add_squares(create_df(spark, [], "a float, a_2 float"), ["a"])


def test_term_names_follow_polynomial_expansion_order(spark):
    names = [term_name(factors) for factors in monomials("abc", 2)]
    assert names == ["a", "a*a", "b", "a*b", "b*b", "c", "a*c", "b*c", "c*c"]
    cells = create_df(spark, [(2, 3, 5)], "a float, b float, c float")
    assert features.add_polynomial_terms(cells, "abc", 2).first().terms == [
        2,
        4,
        3,
        6,
        9,
        5,
        10,
        15,
        25,
    ]
    assert len(monomials(RIVERINE_FEATURES, 3)) == 164


def test_split_depends_only_on_seed_and_cell_key(spark):
    cells = spark.range(40_000).selectExpr("string(id % 2) as huc", "id div 4 as pos")

    def collect_holdout(df, seed):
        return collect_sorted_rows(df.filter(features.assign_split(seed) == "test"))

    holdout = collect_holdout(cells, 1)
    assert holdout == collect_holdout(
        cells.repartition(5).sortWithinPartitions(F.desc("pos")), 1
    )
    assert holdout != collect_holdout(cells, 2)
    assert len(holdout) == 2 * len(set(holdout))
    assert abs(len(set(holdout)) - 1000) < 4 * sqrt(950)


def test_folds_divide_training_rows_evenly(spark):
    cells = spark.range(30_000).selectExpr("'a' as huc", "id as pos")
    train = cells.filter(features.assign_split() == "train")
    fold_sizes = collect_sorted_rows(train.groupBy(features.assign_fold(3)).count())
    assert fold_sizes == [(fold, pytest.approx(9500, abs=350)) for fold in range(3)]


def test_split_holds_out_about_five_percent_per_basin(spark, data_dir):
    split = jobs.train_test_split(spark, data_dir)
    assert split.count() == jobs.flash_training_table(spark, data_dir).count()
    counts = (
        split.distinct()
        .rollup("huc")
        .agg(F.count("*"), F.expr("count_if(split = 'test')"))
    )
    for _, n_cells, n_test in counts.collect():
        assert abs(n_test - 0.05 * n_cells) <= 5 * sqrt(0.0475 * n_cells) + 3


def test_constant_feature_scales_to_zero_with_null_correlation_and_f_score(spark):
    cells = create_df(
        spark, [(1, 0.1, 0), (2, 0.1, 0), (3, 0.1, 1)], "a float, b float, label int"
    )
    scaled = features.standardize(cells, features.fit_scaler(cells, ["a", "b"]))
    assert collect_sorted_rows(scaled, "features") == [([-1, 0],), ([0, 0],), ([1, 0],)]
    assert collect_sorted_rows(features.compute_correlations(cells, ["a", "b"])) == [
        ("a", "b", 3, None)
    ]
    scores = collect_sorted_rows(
        features.compute_f_scores(cells, ["a", "b"]), "feature", "f_score"
    )
    assert scores == [("a", pytest.approx(3)), ("b", None)]


def test_correlations_are_numerically_stable_with_large_offset(spark):
    values = np.random.default_rng(0).normal(size=(200, 2)).cumsum(axis=1)
    cells = create_df(spark, (values + 1e9).tolist(), "a double, b double")
    actual = features.compute_correlations(cells, ["a", "b"]).first().correlation
    assert actual == pytest.approx(np.corrcoef(values.T)[0, 1], rel=1e-6)


def test_saved_scaler_reproduces_scaling_on_subset(spark, tiny_dir, output):
    expected = jobs.standardize_features(spark, tiny_dir, output).filter("label = 1")
    flooded = read_labelled(spark, tiny_dir, "riverine").filter("label = 1")
    actual = features.standardize(
        flooded, VersionedTable(spark, f"{output}/scaler").read()
    )
    assert collect_sorted_rows(actual, "pos", "features") == collect_sorted_rows(
        expected, "pos", "features"
    )
