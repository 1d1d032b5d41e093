"""Tests for source mixing against hand-computed token budgets and a sequential sampler."""

import dataclasses
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basingrid.llm import jobs
from basingrid.llm.mixing import MixtureConfig, mix_sources, plan_budgets
from basingrid.operators import joins
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    assert_no_python_udfs,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import create_df, collect_sorted_rows

SIZED_DOCUMENTS_SCHEMA = (
    "doc_id bigint, domain string, lang string, source string, size bigint"
)
HIERARCHICAL_RECIPE = MixtureConfig(("domain", "lang", "source"), tokens="size")


def collect_budgets(spark, token_counts, **overrides):
    config = dataclasses.replace(HIERARCHICAL_RECIPE, **overrides)
    docs = create_df(
        spark,
        [(0, *path.split("/"), size) for path, size in token_counts.items()],
        SIZED_DOCUMENTS_SCHEMA,
    )
    plan = plan_budgets(docs.select(*config.placed()), config)
    return {"/".join(row.path): row.budget for row in plan.collect()}


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    token_counts = {
        "a/en/x": 50,
        "a/en/y": 9000,
        "a/de/x": 9000,
        "b/en/x": 20,
        "b/en/y": 30,
    }
    token_counts |= {"b/de/x": 9000, "c/en/x": 100}
    assert collect_budgets(spark, token_counts, total_tokens=1300) == {
        **{"a/en/x": 50, "a/en/y": 250, "a/de/x": 300},
        **{"b/en/x": 20, "b/en/y": 30, "b/de/x": 550},
        "c/en/x": 100,
    }


def test_most_specific_path_sets_weight_and_zero_weight_excludes_node(spark):
    token_counts = dict.fromkeys(
        ["a/en/x", "a/de/x", "b/en/x", "b/de/x", "b/de/y", "c/en/y"], 900
    )
    weights = {"a": 3, "*/en": 2, "b/en": 9, "*/*/y": 0, "absent": 5}
    budgets = collect_budgets(spark, token_counts, total_tokens=1200, weights=weights)
    assert budgets == dict(zip(token_counts, [600, 300, 270, 30, 0, 0]))


def test_integer_budgets_sum_to_total_and_are_capped_by_max_epochs(spark):
    token_counts = {f"a/en/{n}": 100 for n in range(7)}
    assert (
        sorted(collect_budgets(spark, token_counts, total_tokens=100).values())
        == [14] * 5 + [15] * 2
    )
    assert set(
        collect_budgets(spark, token_counts, share=9, max_epochs=3).values()
    ) == {300}


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_each_leaf_selects_prefix_closest_to_its_budget(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    leaves = [("a", "en", "hot")] * 12 + [
        ("a", "de", "x"),
        ("b", "en", "x"),
        ("b", "en", "y"),
    ]
    rows = [(doc_id, *rng.choice(leaves), rng.randint(1, 90)) for doc_id in range(3000)]
    docs = create_df(spark, rows, SIZED_DOCUMENTS_SCHEMA)
    config = dataclasses.replace(HIERARCHICAL_RECIPE, share=0.6, max_epochs=3)
    doc_sizes = docs.select(*config.placed())
    remaining_budgets = {
        tuple(row.path): row.budget for row in plan_budgets(doc_sizes, config).collect()
    }
    doc_epochs = doc_sizes.withColumn("epoch", F.expr("explode(array(0, 1, 2))"))
    expected = []
    for row in doc_epochs.orderBy("epoch", config.draw("epoch")).collect():
        if row.n_tokens <= 2 * remaining_budgets[tuple(row.path)]:
            expected.append((row.doc_id, row.epoch))
        remaining_budgets[tuple(row.path)] -= row.n_tokens
    assert collect_sorted_rows(
        mix_sources(docs.repartition(5), config), "doc_id", "epoch"
    ) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_keeps_null_keys_and_drops_rows_without_tokens(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, generate_text(50_000), "en", "x"),
    ]
    rows += [(2, None, "en", "x"), (3, " \n", "en", "x"), (4, "", "de", "empty")]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"path": F.lit("p"), "epoch": F.lit("e")}
    )
    config = MixtureConfig(("lang", "source"))
    mixed = mix_sources(docs, config)
    assert collect_sorted_rows(mixed, "doc_id", "path", "epoch") == [
        (1, "p", 0),
        (1, "p", 0),
        (None, "p", 0),
    ]
    assert_no_python_udfs(mixed)
    empty_result = mix_sources(docs.limit(0), config, epoch=None)
    assert empty_result.isEmpty() and empty_result.dtypes == docs.dtypes


def test_config_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixtureConfig(("lang",), {"en": -1})


def test_mix_corpus_matches_target_weights(spark, large_dir):
    mixed = jobs.mix_corpus(spark, large_dir).collect()
    corpus_tokens = sum(
        len(split_words(row["text"]))
        for row in read_stored_rows(large_dir, "documents")
    )
    shares = defaultdict(float)
    for row in mixed:
        shares[row.domain] += (
            100 * row.n_tokens / (jobs.MIXTURE_CONFIG.share * corpus_tokens)
        )
        shares[f"*/{row.lang}"] += (
            100 * row.n_tokens / (jobs.MIXTURE_CONFIG.share * corpus_tokens)
        )
    assert shares == pytest.approx(jobs.MIXTURE_CONFIG.weights, abs=0.5)
    assert (
        max(Counter(row.doc_id for row in mixed).values())
        == jobs.MIXTURE_CONFIG.max_epochs
    )
