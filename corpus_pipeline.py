"""Pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the previous stage's output and the data folder. All but the last
preserve the input schema. Null and empty texts are dropped in the first stage and duplicate rows
in the second, although every stage handles both. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.llm import bpe, jobs, mixing, quality_rules, simhash
from basingrid.llm.pii.spans import redact_pii
from basingrid.sources.versions import VersionedTable
from basingrid.workspace import materialize, resolve_output_folder


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rule or by rules learned from the quality labels."""
    rules = quality_rules.fit_quality_rules(
        docs, jobs.read_labels(spark, sf_dir, "quality")
    )
    return quality_rules.drop_rejected(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by SimHash Hamming distance <= 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted = redact_pii(docs, jobs.load_span_model(spark))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the source mixture. Upsampled documents appear once per epoch that selects them."""
    return mixing.mix_sources(docs, jobs.MIXTURE_CONFIG, epoch=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids and hash the decoded text for round-trip verification.

    The ids are materialized before decoding so that each core needs one Python worker, not two.
    """
    vocabulary = jobs.load_vocabulary()
    encoded = materialize(bpe.encode(docs, vocabulary, ["doc_id", "lang", "source"]))
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", *jobs.round_trip_checksums(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet.

    Reusing the ``output`` of an interrupted run resumes after its last completed stage.
    """
    folder = resolve_output_folder(spark, output, "corpus")
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{folder}/{name}")
        docs = (
            table.read() if table.exists() else table.write(stage(spark, docs, sf_dir))
        )
    return docs
