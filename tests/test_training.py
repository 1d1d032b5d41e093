"""Tests for logistic regression training against optimality conditions and MLlib."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler

from basingrid.models import FloodModel, Term, monomials
from basingrid.operators import sums
from basingrid.operators.scoring import apply_model
from basingrid.operators.selection import (
    PENALTIES,
    PathStep,
    search_penalty,
    select_terms,
)
from basingrid.operators.training import (
    FitSpec,
    Hyperparameters,
    TrainingSet,
    cross_validate,
    train_classifier,
)
from basingrid.sources.mllib import from_mllib, load_mllib_model
from tests.support import assert_is_optimal, chances, create_df

CELLS_SCHEMA = "a double, b double, c double, label int, fold int"


@pytest.fixture(scope="module")
def cells(spark):
    """Return skewed, correlated features on very different scales, with imbalanced labels."""
    rng = np.random.default_rng(0)
    a = rng.normal(7, 2, 3000)
    b = rng.lognormal(a / 2, 1) * 100
    c = rng.exponential(0.01, a.size)
    label = rng.logistic(a - 11 - 50 * c) > 0
    return create_df(
        spark, zip(a, b, c, map(int, label), np.arange(a.size) % 3), CELLS_SCHEMA
    )


def fit_mllib_pipeline(df, settings):
    stages = [
        VectorAssembler(inputCols=list("abc"), outputCol="raw"),
        PolynomialExpansion(degree=settings.degree, inputCol="raw", outputCol="terms"),
        StandardScaler(
            withMean=True,
            withStd=settings.standardize,
            inputCol="terms",
            outputCol="features",
        ),
        LogisticRegression(
            regParam=settings.reg_param,
            elasticNetParam=settings.elastic_net,
            standardization=settings.standardize,
            threshold=settings.threshold,
            tol=1e-10,
            maxIter=300,
        ),
    ]
    return Pipeline(stages=stages).fit(df.coalesce(1))


def test_fit_all_reaches_optimum_for_each_hyperparameter_set(cells):
    param_grid = [
        Hyperparameters(3, 0.0),
        Hyperparameters(3, 0.002),
        Hyperparameters(3, 0.02, 1),
        Hyperparameters(3, 0.1, 0),
        Hyperparameters(3, 9),
    ]
    with TrainingSet(cells, monomials("abc", 3)) as training_set:
        models = training_set.fit_all([FitSpec(settings) for settings in param_grid])
    for settings, model in zip(param_grid, models):
        assert_is_optimal(
            model, cells.toPandas(), settings.reg_param, settings.elastic_net
        )
    assert not models[-1].active_terms


def test_warm_start_does_not_change_optimum(cells):
    bad_initial_model = FloodModel(40, (Term(("b",), 0, 1, -3),))
    with TrainingSet(cells, monomials("abc", 2), pilot_rows=100) as training_set:
        models = [
            training_set.fit(Hyperparameters(2, 0.002)),
            *training_set.fit_all(
                [FitSpec(Hyperparameters(2, 0.002), guess=bad_initial_model)]
            ),
        ]
    for model in models:
        assert_is_optimal(model, cells.toPandas(), 0.002)


@pytest.mark.parametrize(
    "settings", [Hyperparameters(2, 0.01), Hyperparameters(1, 0.01, standardize=False)]
)
def test_fit_matches_mllib(cells, settings):
    model = train_classifier(cells, "abc", settings)
    mllib_model = from_mllib(fit_mllib_pipeline(cells, settings))
    assert [t.factors for t in model.active_terms] == [
        t.factors for t in mllib_model.active_terms
    ]
    cells_pdf = cells.toPandas()
    np.testing.assert_allclose(
        chances(model, cells_pdf), chances(mllib_model, cells_pdf), atol=2e-3
    )


def test_loaded_mllib_model_reproduces_original_scores(cells, output):
    pipeline_model = fit_mllib_pipeline(cells, Hyperparameters(2, 0.05, threshold=0.2))
    pipeline_model.save(output)
    expected = pipeline_model.transform(cells).toPandas()
    actual = apply_model(cells, load_mllib_model(output), "abc").toPandas()
    np.testing.assert_allclose(actual.probability, [p[1] for p in expected.probability])
    np.testing.assert_array_equal(actual.prediction, expected.prediction)


@pytest.mark.parametrize(
    ("rows", "chance"), [("label = 1", 1), ("label = 0", 0), ("false", 0)]
)
def test_single_class_or_empty_input_gives_constant_model(cells, rows, chance):
    model = train_classifier(cells.where(rows), "abc")
    assert {row.probability for row in apply_model(cells, model, "abc").collect()} == {
        chance
    }


def test_fit_handles_separable_classes_and_constant_or_duplicate_features(spark):
    cells = create_df(
        spark, [(n, 0.1, n, int(n > 17), 0) for n in range(20)], CELLS_SCHEMA
    )
    model = train_classifier(cells, "abc")
    assert model.terms[1].weight == 0
    np.testing.assert_allclose(
        chances(model, cells.toPandas()), np.arange(20) > 17, atol=1e-4
    )


def test_cross_validation_evaluates_on_held_out_folds(cells):
    settings = Hyperparameters(threshold=0.3)
    fold_scores = []
    for fold in range(3):
        model = train_classifier(cells.where(f"fold != {fold}"), "abc", settings)
        held_out = cells.where(f"fold = {fold}").toPandas()
        predicted = chances(model, held_out) > 0.3
        fold_scores.append(
            2
            * (predicted & held_out.label).sum()
            / (predicted.sum() + held_out.label.sum())
        )
    (f1, refit_model), (underfit_f1, _) = cross_validate(
        cells, monomials("abc", 2), [settings, Hyperparameters(2, 9)], 3
    )
    assert (f1, underfit_f1) == pytest.approx((np.mean(fold_scores), 0))
    assert [term.factors for term in refit_model.active_terms] == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_sum_vectors_with_multi_level_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 3)
    numbers_df = spark.range(0, 1000, 1, 12)
    total = sums.sum_vectors(
        numbers_df, 12, lambda batch: (np.array([1, n]) for n in batch[0].tolist()), 2
    )
    assert total.tolist() == [1000, 499_500]


def make_stub_search(target_n_terms, coarse_counts, refined_counts=()):
    """Run the penalty search with stub fits that have the given numbers of nonzero terms."""
    counts_per_pass = iter([coarse_counts, refined_counts])

    def stub_fit(penalties, guess=None):
        counts = zip(penalties, next(counts_per_pass), strict=True)
        return [
            PathStep(penalty, FloodModel(0, (Term(("a",), 0, 1, 1),) * n))
            for penalty, n in counts
        ]

    selection = search_penalty(stub_fit, target_n_terms)
    return selection.chosen.penalty, selection.chosen.n_nonzero, len(selection.passes)


@pytest.mark.parametrize(
    ("wanted", "between", "expected"),
    [
        (7, (), (0.01, 7, 1)),
        (4, (6, 5, 4, 4, 3, 3, 3), (0.0375, 4, 2)),
        (4, (6, 5, 5, 3, 3, 3, 3), (0.03125, 5, 2)),
        (10, (), (0, 9, 1)),
        (0, (), (PENALTIES[-1], 1, 1)),
    ],
    ids=[
        "last exact",
        "last exact refined",
        "first nearest",
        "all leave fewer",
        "all leave more",
    ],
)
def test_penalty_search_selects_closest_term_count(wanted, between, expected):
    assert make_stub_search(
        wanted, (9, 8, 7, 7, 6, 3, 1, 1, 1), between
    ) == pytest.approx(expected)


def test_select_terms_finds_informative_features_and_warns_on_count_mismatch(cells):
    chosen = select_terms(cells, monomials("abc", 1), 2).chosen
    assert [term.factors for term in chosen.model.active_terms] == [("a",), ("c",)]
    with pytest.warns(UserWarning, match="selected 3"):
        select_terms(cells, monomials("abc", 1), 5)
