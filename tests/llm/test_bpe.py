"""Tests for BPE encoding against tiktoken and for encode/decode round trips."""

import hashlib
import os

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basingrid.llm import bpe, jobs
from basingrid.llm.pretokenize import SPLIT_PATTERN, split_texts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support import create_df, collect_sorted_rows


def build_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding_kwargs = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_reference_encoder(vocabulary)


FRAGMENT_LISTS = st.lists(
    st.sampled_from(["a", "ab", " ", "0", "\n", "=", "é", "'s", "\x1c", "\x85"])
)
TEXTS = st.text(st.characters(exclude_categories=("Cs", "Cn"))) | FRAGMENT_LISTS.map(
    "".join
)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_encode_texts_matches_tiktoken(vocabulary, expected_ids, texts):
    encoded = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert encoded.to_pylist() == list(map(expected_ids, texts))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("'strevmldS 1.\n\u2003\x1cé") | st.text()))
def test_split_texts_matches_regex(texts):
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    for pattern in (SPLIT_PATTERN, f"(?:{SPLIT_PATTERN})"):
        assert split_texts(pa.array(["x", *texts])[1:], pattern).to_pylist() == expected


@pytest.mark.parametrize("name", [jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_each_token_encodes_to_its_own_rank(name):
    vocabulary = bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    expected = [
        [rank] if token else []
        for rank, token in enumerate(vocabulary.tokens.to_pylist())
    ]
    assert bpe.encode_words(vocabulary.tokens, vocabulary).to_pylist() == expected


def test_overlapping_pairs_merge_left_to_right():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"aaaa": 257,
        b"ab": 258,
    }
    words = pa.array(["aaa", "aaaaaaa", "aaab", "aab", ""])
    merged = bpe.encode_words(words, bpe.Vocabulary.from_ranks(ranks)).to_pylist()
    assert merged == [[256, 97], [257, 256, 97], [256, 258], [256, 98], []]


@pytest.mark.parametrize("shard_bytes", [200, 1 << 23])
def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids, shard_bytes):
    texts = [*EDGE_CASE_TEXTS, generate_text(50_000)]
    docs = documents(spark, texts).withColumn("token_ids", F.lit("theirs"))
    encoded = bpe.encode(docs.union(docs), vocabulary, shard_bytes=shard_bytes)
    result = collect_sorted_rows(
        bpe.decode(encoded, vocabulary), "doc_id", "token_ids", "decoded"
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert result[::2] == result[1::2] == expected


def test_multi_slice_shard_matches_tiktoken(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_BYTES", 8)
    texts = [
        "",
        "one river, two rivers",
        "two lakes",
        "",
        "été 2024",
        "one river again",
        "",
    ]
    encoded = bpe.encode_texts(pa.array(texts), vocabulary)
    assert encoded.to_pylist() == list(map(expected_ids, texts))


def test_decode_returns_null_for_unknown_ids_and_handles_empty_input(spark, vocabulary):
    token_id_lists = [None, [], [64], [64, None], [-1], [50_256]]
    decoded = bpe.decode(
        create_df(
            spark, list(enumerate(token_id_lists)), "n int, token_ids array<int>"
        ),
        vocabulary,
    )
    assert collect_sorted_rows(decoded, "n", "decoded") == list(
        enumerate([b"", b"", b"a", None, None, None])
    )
    assert bpe.decode(
        bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_encode_documents_returns_checksums_for_every_document(
    spark, data_dir, expected_ids
):
    def build_expected_row(row):
        ids = expected_ids(row["text"])
        hash_inputs = " ".join(map(str, ids)), row["text"]
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        )

    expected = sorted(map(build_expected_row, read_stored_rows(data_dir, "documents")))
    assert collect_sorted_rows(jobs.encode_documents(spark, data_dir)) == expected
