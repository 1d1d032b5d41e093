"""Test the ordinal regression toxicity model on synthetic grades and held-out documents."""

import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basingrid.llm import jobs
from basingrid.llm.texts import SparseRows, count_hashed_terms
from basingrid.llm.toxicity import (
    fit_cumulative_link,
    fit_toxicity,
    fit_working_set,
    score_toxicity,
)
from tests.llm.samples import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

# Synthetic toxic words indexed by severity grade; grade 0 is non-toxic.
TOXIC_WORDS = ("", "grumbler", "snarlwort", "vileblight")


@pytest.fixture(scope="module")
def graded_model(spark):
    docs = documents(
        spark, [f"{generate_text(30, n)} {TOXIC_WORDS[n % 4]}" for n in range(200)]
    )
    return fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 4 as label"))


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = (rng.random((20_000, 4)) < 0.4).astype(float)
    weights = [2.0, 1.0, 0.0, 0.5]
    thresholds = [0.5, 1.5, 3.5]
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    x = SparseRows(len(dense), *dense.nonzero(), dense[dense.nonzero()])
    fitted = np.concatenate(fit_cumulative_link(x, grades, 4, penalty=0))
    np.testing.assert_allclose(fitted, weights + thresholds, atol=0.1)


def test_thresholds_stay_ordered_when_a_grade_has_no_examples():
    x = SparseRows(4, np.array([2, 3]), np.array([0, 0]), np.ones(2))
    weights, thresholds = fit_cumulative_link(x, np.array([0, 0, 3, 3]), 1, penalty=0.1)
    assert (
        len(thresholds) == 3
        and np.all(np.diff(thresholds) > 0)
        and weights[0] > thresholds[-1]
    )


def test_working_set_fit_converges_to_full_fit():
    rng = np.random.default_rng(0)
    dense = rng.random((6_000, 900)) < 0.01
    margins = dense @ np.repeat([2.0, 0.0], [600, 300]) + rng.logistic(size=len(dense))
    grades = np.searchsorted([10, 14], margins)
    penalties = np.full(900, 1.0)
    x = SparseRows(len(dense), *dense.nonzero(), np.ones(dense.sum()))
    chunks = [SparseRows(x.n_rows, *(array[n::2] for array in x[1:])) for n in range(2)]
    weights, thresholds = fit_working_set(lambda: chunks, grades, penalties)
    expected = np.concatenate(fit_cumulative_link(x, grades, 900, penalties))
    assert np.count_nonzero(weights) > 550
    np.testing.assert_allclose(
        np.concatenate([weights, thresholds]), expected, atol=0.05
    )


def generate_random_words(count, seed):
    letters = np.random.default_rng(seed).choice(
        list(string.ascii_lowercase), (count, 9)
    )
    return ["".join(word) for word in letters]


def fit_model_on_texts(spark, toxic_texts, clean_texts, **options):
    docs = documents(spark, [*toxic_texts, *clean_texts])
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(toxic_texts)}) as label")
    return fit_toxicity(docs, labels, **options)


def flagged_fraction(model, texts):
    return np.mean(model.exceedance(pa.array(texts))[:, 0] > 0.5)


def test_duplicates_of_long_toxic_text_do_not_displace_other_toxic_words(spark):
    toxic_words = generate_random_words(10, 0)
    long_text = " ".join([*generate_random_words(900, 1), "vileblight"])
    duplicates = [long_text] * 150 + [
        f"{long_text} {generate_text(3, n)}" for n in range(150)
    ]
    other_toxic_texts = [
        f"{generate_text(30, n)} {toxic_words[n % 10]}" for n in range(150)
    ]
    model = fit_model_on_texts(
        spark,
        duplicates + other_toxic_texts,
        [generate_text(30, n) for n in range(150, 600)],
    )
    held_out_texts = [generate_text(30, n) for n in range(1000, 1010)]
    assert (
        flagged_fraction(
            model, [long_text, *map(" ".join, zip(held_out_texts, toxic_words))]
        )
        == 1
    )
    assert flagged_fraction(model, held_out_texts) == 0


def test_learns_all_toxic_words_in_large_vocabulary(spark):
    toxic_words = generate_random_words(700, 2)
    toxic_texts = [
        f"{word} {generate_text(2, n)}" for word in toxic_words for n in range(4)
    ]
    clean_texts = [
        f"{number} {generate_text(2, number % 4)}" for number in range(5_600)
    ]
    model = fit_model_on_texts(spark, toxic_texts, clean_texts)
    assert (
        flagged_fraction(model, toxic_words),
        flagged_fraction(model, clean_texts),
    ) == (1, 0)


def test_training_texts_are_deduplicated_before_sampling(spark):
    texts = [f"{generate_text(30, n)} {TOXIC_WORDS[n % 4]}" for n in range(40)]
    docs = documents(spark, texts + [texts[3]] * 200)
    labels = docs.selectExpr("doc_id", "if(doc_id <= 40, doc_id % 4, 3) as label")
    baseline_model = fit_toxicity(docs.filter("doc_id < 40"), labels, max_labelled=40)
    model_with_duplicates = fit_toxicity(docs.union(docs), labels, max_labelled=40)
    assert len(baseline_model.terms) and list(model_with_duplicates.terms) == list(
        baseline_model.terms
    )
    np.testing.assert_allclose(model_with_duplicates.weights, baseline_model.weights)


def test_grades_new_texts_regardless_of_case_and_punctuation(spark, graded_model):
    texts = [f"{generate_text(60, 999)},{word.upper()}!!" for word in TOXIC_WORDS]
    rows = [
        row
        for _, row in sorted(
            collect_by_id(score_toxicity(documents(spark, texts), graded_model)).items()
        )
    ]
    assert [(row.toxic, row.grade) for row in rows] == [
        (grade > 0, grade) for grade in range(4)
    ]
    assert [row.expected_severity for row in rows] == pytest.approx(range(4), abs=0.2)


def test_detects_unseen_variants_of_toxic_stem(spark):
    suffixes = ["ed", "ing", "er", "ish", "y"]
    texts = [
        f"{generate_text(30, n)} {f'snarl{suffixes[n % 5]}' * (n % 2)}"
        for n in range(100)
    ]
    docs = documents(spark, texts)
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 as label"))
    scored_df = score_toxicity(documents(spark, ["you Snarlface", "a sneeze"]), model)
    assert collect_sorted_rows(scored_df, "doc_id", "toxic") == [(0, True), (1, False)]


def test_term_and_stem_counts_match_reference_tokenisation():
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            "Straße, STRASSE! stra strand-stra",
            generate_text(900),
        )
    ]
    doc_indices, hashes, counts = count_hashed_terms(pa.array(texts), (4, 6))
    vocabulary = set()
    for doc_index, text in enumerate(texts):
        words = re.findall(
            f"[^{re.escape(string.whitespace + string.punctuation)}]+", text.casefold()
        )
        term_counts = Counter(
            words + [f"{w[:n]}-" for w in words for n in (4, 6) if len(w) > n]
        )
        assert sorted(counts[doc_indices == doc_index]) == sorted(term_counts.values())
        vocabulary |= term_counts.keys()
    assert len(set(hashes)) == len(vocabulary)


def test_detects_toxic_word_despite_invalid_utf8(spark, graded_model):
    # Use invalid UTF-8 deliberately, since it occurs in web crawl data.
    docs = spark.sql("select 1L as doc_id, string(X'FFC3') || ' vileblight' as text")
    assert collect_sorted_rows(
        score_toxicity(docs, graded_model, ["doc_id"]), "grade"
    ) == [(3,)]


def test_edge_case_rows_are_non_toxic_and_long_texts_are_not_truncated(
    spark, graded_model
):
    docs = documents(spark, [*EDGE_CASE_TEXTS, f"{generate_text(100_000)} vileblight"])
    scored_df = score_toxicity(
        docs.union(docs).withColumn("toxic", F.lit("theirs")), graded_model
    )
    assert (
        collect_sorted_rows(scored_df, "toxic")
        == [(False,)] * 2 * len(EDGE_CASE_TEXTS) + [(True,)] * 2
    )
    assert score_toxicity(documents(spark, []), graded_model).isEmpty()


def test_infers_severity_grades_from_binary_labels(spark):
    texts = [
        " ".join([generate_text(30, n), *TOXIC_WORDS[1 : 1 + n % 4] * (n % 4)])
        for n in range(200)
    ]
    docs = documents(spark, texts)
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 > 0) as label")
    )
    assert collect_sorted_rows(score_toxicity(docs, model), "doc_id", "grade") == [
        (n, n % 4) for n in range(200)
    ]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, None), (None, 1)], [(0, 1), (1, 1)]]
)
def test_flags_nothing_when_trained_on_fewer_than_two_classes(spark, labels):
    docs = documents(spark, [generate_text(20), None])
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert (
        collect_sorted_rows(scored_df, "toxic", "expected_severity")
        == [(False, 0.0)] * 2
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    docs = jobs.read_corpus_table(spark, large_dir)
    labels = jobs.read_labels(spark, large_dir, "toxic")
    model = fit_toxicity(docs, labels.filter("doc_id % 4 > 0"))
    held_out_df = score_toxicity(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    flag_rate_by_label = dict(
        held_out_df.groupBy("label").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert flag_rate_by_label[1] > 0.95 and flag_rate_by_label[0] < 0.01
