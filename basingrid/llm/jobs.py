"""Corpus jobs over the ``documents``, ``labels`` and ``pages`` tables in a data directory.

Each job applies one operator to a full table and returns one row per document or page.
"""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.llm import (
    bpe,
    mixing,
    quality_model,
    quality_rules,
    simhash,
    toxicity,
    warc,
)
from basingrid.llm.pii.candidates import STRICT_GENERATORS
from basingrid.llm.pii.examples import generate_synthetic_annotations
from basingrid.llm.pii.spans import SpanModel, find_pii, fit_span_model
from basingrid.llm.text_statistics import COUNT_COLUMNS
from basingrid.sources.tables import table_path
from basingrid.workspace import materialize, resolve_output_folder

__all__ = [
    "apply_quality_rules",
    "archive_pages",
    "encode_documents",
    "find_personal_data",
    "grade_toxicity",
    "group_near_duplicates",
    "mix_corpus",
    "score_document_quality",
]

RANK_FILE = "byte_bpe_50k.tiktoken"

SOURCE_DOMAIN_SQL = """
    case when source in ('src1', 'src2', 'src3') then 'reference'
         when source in ('src4', 'src5', 'src6', 'src7') then 'news'
         when source in ('src8', 'src9', 'src10', 'src11') then 'forums'
         else 'web' end
"""
MIXTURE_CONFIG = mixing.MixtureConfig(
    levels=(SOURCE_DOMAIN_SQL, "lang", "source"),
    weights={
        **{"web": 45, "reference": 20, "news": 20, "forums": 15},
        **{"*/en": 50, "*/de": 17, "*/fr": 17, "*/es": 16},
    },
    share=0.9,
    max_epochs=2,
)

# DuckDB reference query for the output of ``archive_pages``.
ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN original < page_id THEN original END AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 100 THEN min(page_id) OVER (PARTITION BY html) END AS original
    FROM pages
)
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all columns, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the ``labels`` table as ``(doc_id, label)``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", F.col(column).alias("label"))


def load_vocabulary(rank_file: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from ``rank_file``, by default ``RANK_FILE`` in $TOKENIZER_DIR."""
    return bpe.Vocabulary.load(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def load_span_model(spark: SparkSession, annotations: str | None = None) -> SpanModel:
    """Fit a PII span model on a Parquet table of annotated texts, or on synthetic annotations."""
    annotated = (
        spark.read.parquet(annotations)
        if annotations
        else generate_synthetic_annotations(spark)
    )
    return fit_span_model(annotated)


def round_trip_checksums() -> list[Column]:
    """Return token count and hash columns for comparing encodings without transferring the ids."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit interpretable rules to the quality labels and report which documents pass and why."""
    docs = read_corpus_table(spark, data_dir)
    rules = quality_rules.fit_quality_rules(
        docs, read_labels(spark, data_dir, "quality")
    )
    evaluated = quality_rules.judge_quality(docs, rules, ["doc_id"])
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a factorisation machine.

    A third of the ids are ``held_out`` from training so they can be used for evaluation.
    The size bucket is the only metadata feature, to avoid bias by language or source name.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    train_labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    size_bucket = "int(log2(1 + coalesce(octet_length(text), 0)))"
    model = quality_model.fit_quality_model(docs, train_labels, [size_bucket])
    scored = quality_model.score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model to the toxicity labels and predict each document's grade and expected severity."""
    docs = read_corpus_table(spark, data_dir)
    model = toxicity.fit_toxicity(docs, read_labels(spark, data_dir, "toxic"))
    return toxicity.score_toxicity(docs, model, ["doc_id"])


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's hex-encoded SimHash and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_personal_data(
    spark: SparkSession, data_dir: str, annotations: str | None = None
) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, without exposing the matched text.

    The counts and ``base_sha256`` cover only ``certain`` spans, which do not depend on the model.
    """

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_pii(docs, load_span_model(spark, annotations)).select(
        "doc_id",
        *(
            count_spans(generator.kind).alias(f"n_{generator.kind}")
            for generator in STRICT_GENERATORS
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def mix_corpus(
    spark: SparkSession, data_dir: str, total_tokens: int | None = None, seed: int = 1
) -> DataFrame:
    """Return the training mixture, with one row per document for each epoch that samples it."""
    doc_id, path, n_tokens = MIXTURE_CONFIG.placed()
    level_names = ("domain", "lang", "source")
    doc_sizes = read_corpus_table(spark, data_dir).select(
        doc_id, *(path[i].alias(name) for i, name in enumerate(level_names)), n_tokens
    )
    config = dataclasses.replace(
        MIXTURE_CONFIG,
        levels=level_names,
        tokens="n_tokens",
        total_tokens=total_tokens,
        seed=seed,
    )
    return mixing.mix_sources(materialize(doc_sizes), config)


def encode_documents(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and the hashes of both forms."""
    vocabulary = load_vocabulary(rank_file)
    encoded = bpe.encode(read_corpus_table(spark, data_dir), vocabulary, ["doc_id"])
    return bpe.decode(encoded, vocabulary).select("doc_id", *round_trip_checksums())


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back, and summarise each page's record.

    A revisit record reports the payload size and digest of the response that it refers to.
    """
    warc_dir = f"{resolve_output_folder(spark, output, 'archive_pages')}/warc"
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir).selectExpr(
        "bigint(headers['page-id']) as page_id",
        "bigint(length(payload)) as payload_bytes",
        "sha2(payload, 256) as payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    summary_cols = ["page_id", "payload_bytes", "payload_digest"]
    return warc.resolve_revisits(materialize(records), summary_cols).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) as payload_bytes",
        "coalesce(original.payload_digest, payload_digest) as payload_digest",
        "record_type",
        "original.page_id as refers_to",
    )
