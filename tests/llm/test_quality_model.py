"""Test the factorisation machine against its mathematical definition and on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basingrid.llm import jobs
from basingrid.llm.quality_model import (
    FactorisationMachine,
    fit_quality_model,
    score_quality,
)
from basingrid.llm.texts import SparseRows
from tests.llm.samples import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support import (
    add_parquet_file,
    create_arrow_table,
    create_df,
    reference_roc_auc,
    collect_sorted_rows,
)


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(7, 9)) * (rng.random((7, 9)) < 0.5)
    parameters = (rng.normal(size=shape) for shape in (1, 9, (3, 9)))
    model = FactorisationMachine((), np.zeros(9), np.ones(9), *parameters)
    return model, dense, SparseRows(7, *dense.nonzero(), dense[dense.nonzero()])


def test_margins_match_explicit_pairwise_sum(machine_and_rows):
    model, dense, x = machine_and_rows
    interactions = np.einsum(
        "ni,ij,nj->n", dense, np.triu(model.factors.T @ model.factors, 1), dense
    )
    np.testing.assert_allclose(
        model.margins(x)[0], model.bias + dense @ model.weights + interactions
    )


def test_gradients_match_finite_differences(machine_and_rows):
    model, _, x = machine_and_rows
    labels = np.arange(7) % 2

    def compute_loss():
        margins = model.margins(x)[0]
        squared_norm = (model.weights**2).sum() + (model.factors**2).sum()
        return (
            np.mean(np.logaddexp(0, margins) - labels * margins) + 0.05 * squared_norm
        )

    gradients = model.gradients(x, labels, penalty=0.1)
    for parameter, gradient in zip(
        (model.bias, model.weights, model.factors), gradients
    ):
        step = np.random.default_rng(1).normal(size=parameter.shape) * 1e-7
        loss_before = compute_loss()
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    docs = documents(spark, [("alpha ", "beta ")[n % 2] * 3 for n in range(80)])
    docs = docs.withColumn("site", F.expr("if(doc_id div 2 % 2 = 0, 'shop', null)"))
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 in (0, 3)) as label")
    scored_df = score_quality(docs, fit_quality_model(docs, labels, ["site"]))
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == collect_sorted_rows(
        labels
    )


def test_scores_all_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000)]
    docs = documents(spark, texts).withColumn("score", F.lit("theirs"))
    labels = create_df(
        spark,
        [(n, n % 2) for n in range(len(texts))] + [(None, 1), (3, None)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs, labels, ["lang"], n_steps=20)
    scores = collect_sorted_rows(
        score_quality(docs.union(docs), model), "doc_id", "score"
    )
    assert scores[::2] == scores[1::2] and len(scores) == 2 * len(texts)
    assert all(0 <= score <= 1 for _, score in scores) and scores[0][1] == scores[2][1]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_empty_labels_produce_neutral_scores(spark):
    docs = documents(spark, [generate_text(30), None])
    model = fit_quality_model(docs, create_df(spark, [], LABELS_SCHEMA))
    assert (
        collect_sorted_rows(score_quality(docs, model), "score", "predicted")
        == [(0.5, 1)] * 2
    )


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, data_dir, tmp_path
):
    scored_by_id = collect_by_id(jobs.score_document_quality(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    labels = read_stored_rows(data_dir, "labels")
    held_out = [
        (scored_by_id[r["doc_id"]], r["quality"])
        for r in labels
        if scored_by_id[r["doc_id"]].held_out
    ]
    assert (
        reference_roc_auc(
            [row.score for row, _ in held_out], [label for _, label in held_out]
        )
        > 0.97
    )
    assert np.mean([row.predicted == label for row, label in held_out]) > 0.96

    flipped_labels = [
        (r["doc_id"], r["quality"] ^ scored_by_id[r["doc_id"]].held_out) for r in labels
    ]
    texts = [
        (row["doc_id"], row["text"])
        for row in reversed(read_stored_rows(data_dir, "documents"))
    ]
    add_parquet_file(
        tmp_path,
        "labels",
        create_arrow_table(flipped_labels, "doc_id bigint, quality int"),
    )
    add_parquet_file(
        tmp_path, "documents", create_arrow_table(texts, "doc_id bigint, text string")
    )
    assert (
        collect_by_id(jobs.score_document_quality(spark, str(tmp_path))) == scored_by_id
    )
