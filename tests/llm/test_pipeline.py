"""End-to-end tests for the corpus pipeline: stage outputs, edge cases and empty input."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basingrid.llm import jobs
from basingrid.llm.simhash import find_near_duplicate_groups
from basingrid.sources.versions import VersionedTable
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import (
    add_parquet_file,
    create_arrow_table,
    create_df,
    collect_sorted_rows,
)

CONTAINS_EMAIL_SQL = r"text rlike '\\w@\\w'"


def test_pipeline_applies_every_stage_and_rerun_skips_completed_stages(
    spark, data_dir, output
):
    tokens = corpus_pipeline.run(spark, data_dir, output)
    tables = [
        VersionedTable(spark, f"{output}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    docs = jobs.read_corpus_table(spark, data_dir)
    filtered, deduplicated, redacted, mixed = (table.read() for table in tables[:-1])
    assert all(
        stage_df.dtypes == docs.dtypes
        for stage_df in (filtered, deduplicated, redacted, mixed)
    )

    low_quality = jobs.read_labels(spark, data_dir, "quality").filter("label = 0")
    assert filtered.join(low_quality, "doc_id").count() < 0.05 * low_quality.count()
    assert filtered.count() > 0.75 * docs.count()
    component_ids = (
        find_near_duplicate_groups(filtered).select("component_id").distinct()
    )
    assert (
        collect_sorted_rows(deduplicated, "doc_id")
        == collect_sorted_rows(component_ids)
        == collect_sorted_rows(redacted, "doc_id")
    )
    assert not deduplicated.filter(CONTAINS_EMAIL_SQL).isEmpty()
    assert redacted.filter(f"{CONTAINS_EMAIL_SQL} or n_chars != length(text)").isEmpty()
    assert mixed.subtract(redacted).isEmpty() and not redacted.subtract(mixed).isEmpty()
    expected_hashes = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in collect_sorted_rows(mixed, "doc_id", "text")
    ]
    assert collect_sorted_rows(tokens, "doc_id", "decoded_sha256") == expected_hashes

    assert corpus_pipeline.run(spark, data_dir, output).count() == len(expected_hashes)
    assert all(table.versions() == [0] for table in tables)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tiny_dir, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, generate_text(30, 1)),
        (None,),
        *[(999, generate_text(30_000))] * 2,
    ]
    conflicting_columns = (
        "kept",
        "fingerprint",
        "spans",
        "epoch",
        "token_ids",
        "label",
        "row",
        "path",
    )
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {column: F.lit("x") for column in conflicting_columns}
    )
    result = stage(spark, docs, tiny_dir)
    assert (999,) in collect_sorted_rows(result, "doc_id")
    assert result.dtypes == docs.dtypes or name == "bpe_encoding"


def test_empty_input_produces_empty_output(spark, tmp_path):
    add_parquet_file(tmp_path, "documents", create_arrow_table([], DOCUMENTS_SCHEMA))
    add_parquet_file(
        tmp_path, "labels", create_arrow_table([], "doc_id bigint, quality int")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_tokenize_encodes_and_decodes_in_separate_tasks(spark, tiny_dir, capsys):
    docs = spark.range(3).selectExpr(
        "id as doc_id",
        "repeat(' river', id) as text",
        "'en' as lang",
        "'web' as source",
    )
    encoded = corpus_pipeline.tokenize(spark, docs, tiny_dir)
    encoded.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert {row.doc_id: row.n_tokens for row in encoded.collect()} == {0: 0, 1: 1, 2: 2}
