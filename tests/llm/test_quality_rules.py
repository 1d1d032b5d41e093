"""Test text statistics against a reference implementation and decision lists on synthetic data."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basingrid.llm import jobs
from basingrid.llm.learning import sample_labelled_docs
from basingrid.llm.quality_rules import (
    BASE_RULE_SQL,
    Condition,
    DecisionList,
    drop_rejected,
    fit_quality_rules,
    judge_quality,
    learn_decision_list,
)
from basingrid.llm.text_statistics import COUNT_COLUMNS, describe_texts
from tests.llm.samples import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "a\n", "b\n", "é#\t", " ", "\n", "\r", "\x1c", "😀"]
)


@settings(deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=60).map("".join), min_size=1, max_size=5)
)
def test_counts_match_reference(texts):
    stats = describe_texts(pa.array(["ahead", *texts])[1:])
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_counts_edge_case_and_long_texts_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(200_000)
        + " "
        + generate_text(30, 1)
        + " "
        + generate_text(30, 1),
    ]
    results_by_id = collect_by_id(
        judge_quality(documents(spark, texts), DecisionList())
    )
    for doc_id, text in enumerate(texts):
        assert tuple(
            results_by_id[doc_id][name] for name in COUNT_COLUMNS
        ) == plain_counts(text)
    assert [row.kept for _, row in sorted(results_by_id.items())] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True]
    assert results_by_id[0].rejected_by == BASE_RULE_SQL


def test_base_rule_boundary_values(spark):
    def make_numbered_words(count, prefix):
        return " ".join(f"{prefix}{n}" for n in range(count))

    passage = make_numbered_words(15, "p")
    texts = [make_numbered_words(19, "w"), make_numbered_words(20, "w")]
    texts += [
        f"{passage} {make_numbered_words(count, 'w')} {passage}" for count in (70, 69)
    ]
    result_df = judge_quality(documents(spark, texts), DecisionList())
    assert collect_sorted_rows(result_df, "doc_id", "base_failed") == list(
        enumerate([True, False, False, True])
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)

    def generate_dataset():
        x = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
        return x, (x["a"] > 0.7) & (x["b"] <= 0.4) | (x["c"] > 0.9)

    (x_train, y_train), (x_test, y_test) = generate_dataset(), generate_dataset()
    rules = learn_decision_list(x_train, y_train ^ (rng.random(6000) < 0.02)).rules
    rejected = np.any(
        [np.all([c.holds(x_test) for c in rule], axis=0) for rule in rules], axis=0
    )
    assert (rejected == y_test).mean() > 0.99
    assert len(rules) <= 6


def test_rejected_by_reports_first_matching_rule(spark):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    long_words = Condition("mean_word_length", True, 1)
    rules = DecisionList(
        ((mostly_uppercase, Condition("digit_share", False, 1e-05)), (long_words,))
    )
    result_df = judge_quality(
        documents(spark, [generate_text(50).upper(), generate_text(50)]), rules
    )
    assert collect_sorted_rows(result_df, "doc_id", "rejected_by") == [
        (0, "capital_share > 0.5 and digit_share <= 1e-05"),
        (1, "mean_word_length > 1"),
    ]


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    docs = documents(spark, [generate_text(40), None]).withColumns(
        {"kept": F.lit("x"), "a.b": F.lit(1)}
    )
    docs = docs.union(docs).withColumns({"row": F.lit(2), "_0": F.lit(3)})
    result_df = judge_quality(docs, DecisionList())
    assert (
        collect_sorted_rows(result_df, "doc_id", "kept", "_0")
        == [(0, True, 3)] * 2 + [(1, False, 3)] * 2
    )
    filtered_df = drop_rejected(docs, DecisionList())
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("doc_id = 0")
    )


def test_degenerate_labels_learn_no_rules_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, [generate_text(40, n) for n in range(5)])
    for labels in (
        [],
        [(0, 1), (1, None), (None, 0), (99, 0)],
        [(n, 0) for n in range(5)],
    ):
        assert (
            fit_quality_rules(docs, create_df(spark, labels, LABELS_SCHEMA))
            == DecisionList()
        )
    assert judge_quality(documents(spark, []), DecisionList()).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, ["text"] * 900)
    labels = create_df(
        spark, [(n, n % 2) for n in range(0, 5000, 2)] + [(0, 1)], LABELS_SCHEMA
    )
    sample = collect_sorted_rows(
        sample_labelled_docs(docs, labels, 50), "doc_id", "label"
    )
    assert len(sample) == 50
    assert sample == collect_sorted_rows(
        sample_labelled_docs(docs, labels.repartition(7), 50), "doc_id", "label"
    )


def test_learned_rules_generalise_to_held_out_documents(spark, data_dir):
    docs = jobs.read_corpus_table(spark, data_dir)
    labels = jobs.read_labels(spark, data_dir, "quality")
    rules = fit_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = judge_quality(docs, rules).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    outcomes = collect_sorted_rows(
        held_out_df.filter("not base_failed"), "kept", "label"
    )
    assert np.mean([kept == bool(label) for kept, label in outcomes]) > 0.98


def test_job_reports_every_document(spark, data_dir):
    results_by_id = collect_by_id(jobs.apply_quality_rules(spark, data_dir))
    expected = {
        row["doc_id"]: plain_counts(row["text"])
        for row in read_stored_rows(data_dir, "documents")
    }
    assert {
        doc_id: tuple(row[name] for name in COUNT_COLUMNS)
        for doc_id, row in results_by_id.items()
    } == expected
    assert any(not row.kept and not row.base_failed for row in results_by_id.values())
