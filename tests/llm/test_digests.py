"""Tests for quartile digests against a pure-Python reference and for similarity under edits."""

import itertools
import math
import zlib

from pyspark.sql import functions as F

from basingrid.llm.digests import (
    MAX_DIGEST_DISTANCE,
    add_digest,
    digest_distance,
    digest_similarity,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_df, collect_sorted_rows


def plain_digest(text):
    data = (text or "").encode()
    padded, counts = bytes(4) + data, [0] * 256
    for start, pair in itertools.product(
        range(len(data)), itertools.combinations(range(4), 2)
    ):
        triplet = sum(padded[start + offset] << 8 * offset for offset in (*pair, 4))
        counts[triplet * 0x9E3779B97F4A7C15 % 2**64 >> 56] += 1
    q1, q2, q3 = (sorted(counts)[index] for index in (63, 127, 191))
    ratios = (16 * quartile // max(q3, 1) for quartile in (q1, q2))
    header = bytes([zlib.crc32(data) % 256, int(4 * math.log2(1 + len(data))), *ratios])
    codes = "".join(str((count > q1) + (count > q2) + (count > q3)) for count in counts)
    return f"{header.hex()}{int(codes, 4):0128x}"


def reference_difference(a, b):
    checksum_diff, *header_diffs = (
        abs(x - y) for x, y in zip(bytes.fromhex(a[:8]), bytes.fromhex(b[:8]))
    )
    bucket_diffs = (
        abs((int(a, 16) >> shift & 3) - (int(b, 16) >> shift & 3))
        for shift in range(0, 512, 2)
    )
    total = sum((0, 1, 2, 6)[diff] for diff in bucket_diffs) + sum(
        max(diff, 6 * diff - 5) for diff in header_diffs
    )
    return min(total + bool(checksum_diff), MAX_DIGEST_DISTANCE)


def test_digest_matches_reference_for_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(5000)]
    docs = documents(spark, texts).withColumn("fingerprint", F.lit(0))
    digests = collect_sorted_rows(add_digest(docs.union(docs)), "doc_id", "fingerprint")
    assert digests[::2] == digests[1::2] == list(enumerate(map(plain_digest, texts)))
    assert add_digest(documents(spark, [])).isEmpty()


def test_distance_is_bounded_symmetric_and_propagates_null(spark):
    texts = [
        "",
        "a",
        "ab",
        generate_text(50),
        generate_text(51),
        generate_text(50, 1),
        generate_text(900),
        generate_text(900).upper(),
    ]
    pairs = list(itertools.product(map(plain_digest, texts), repeat=2))
    digests = create_df(spark, [*pairs, (pairs[0][0], None)], "a string, b string")
    distances = digests.select("a", "b", digest_distance(F.col("a"), F.col("b")))
    expected = {(a, b): reference_difference(b, a) for a, b in pairs} | {
        (pairs[0][0], None): None
    }
    assert {(a, b): distance for a, b, distance in distances.collect()} == expected
    assert {0, MAX_DIGEST_DISTANCE} < set(expected.values())


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(400)
    replacement = generate_text(450, 1)
    edited_texts = [
        text[: len(text) - n] + replacement[:n] for n in (0, 20, 200, 700, len(text))
    ]
    original_digest = F.lit(plain_digest(text))
    digests = add_digest(documents(spark, edited_texts))
    scores = [
        s
        for _, s in collect_sorted_rows(
            digests, "doc_id", digest_similarity(original_digest, F.col("fingerprint"))
        )
    ]
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[1] > 0.9
    )
