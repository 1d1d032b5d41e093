"""Tests for rule-based PII spans against reference regexes, model-detected spans and redaction.

Every address, number and key in this file is synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from basingrid.llm import jobs
from basingrid.llm.learning import sigmoid
from basingrid.llm.pii.boosting import (
    fit_platt_scaling,
    fit_trees,
    find_threshold_for_precision,
)
from basingrid.llm.pii.examples import generate_synthetic_annotations
from basingrid.llm.pii.spans import find_pii, fit_span_model, redact_pii
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support import create_df, collect_sorted_rows


def is_valid_card_number(digits):
    luhn_sum = sum(
        sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: is_valid_card_number(re.findall("[0-9]", value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return jobs.load_span_model(spark)


def detect_spans(spark, model, texts):
    rows_by_id = collect_by_id(find_pii(documents(spark, texts), model))
    return [rows_by_id[doc_id].spans for doc_id in range(len(texts))]


def test_rule_based_spans_match_reference_regexes(spark, model):
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        " ",
        "-",
        "+1",
        "(555)",
        "255",
        "256",
        "007",
        "1.2",
        "😀é",
        "\n",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+44 20 7946 0000",
        "192.0.2.1",
        "0",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        "a@b.c_d@e.f",
        "0000255.0.00.1",
        "4111111111111111@a.b",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    for text, spans in zip(texts, detect_spans(spark, model, texts)):
        assert [span[:3] for span in spans if span.certain] == reference_pii_spans(
            text
        ), text


REDACTIONS = {
    "😀 mail jo.81@mail.example.com.": "😀 mail [EMAIL].",
    "﻿jo [at] example [dot] org﻿!": "﻿[EMAIL]﻿!",
    "ask jo dot doe at example dot com today": "ask [EMAIL] today",
    "(202) 555-0143 or 202-555-0178": "[PHONE] or [PHONE]",
    "phone: 2025550143": "phone: [PHONE]",
    "paid 4111111111111111 5500005555555559 twice": "paid [CARD] [CARD] twice",
    "both +1 (202) 555-0143 192.0.2.204 here": "both [PHONE] [IP] here",
    "4111111111111111@example.com": "[EMAIL]",
    "from 2001:db8::8a2e:7334 and 192[.]0[.]2[.]7": "from [IP] and [IP]",
    "my ssn is 078-05-1120": "my ssn is [ID_NUMBER]",
    "to DE89 3704 0044 0532 0130 00 soon": "to [IBAN] soon",
    'token = "0123abcd0123abcd0123abcd0123abcd0123abcd"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    "order 2025550143 shipped",
    "invoice 202-555-0178 is due",
    "commit 0123abcd0123abcd0123abcd0123abcd0123abcd",
    "not a card: 4111111111111112 or 4111 1111 1111 1112",
    "version 999.300.1.2 of 2021-03-04 12:30:45, CC BY-NC 4.0",
    "have a look at example.com, pi is 3.14159265358",
    generate_text(3000),
]


def test_redacts_pii_and_preserves_non_pii(spark, model):
    texts = [*REDACTIONS, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    docs = documents(spark, texts).withColumn("spans", F.lit("theirs"))
    redacted = redact_pii(docs.union(docs), model)
    result = [text for _, text in collect_sorted_rows(redacted, "doc_id", "text")]
    assert result[::2] == result[1::2] == [REDACTIONS.get(text, text) for text in texts]
    assert redacted.dtypes == docs.dtypes
    assert_no_python_udfs(redacted)
    assert redact_pii(documents(spark, []), model).isEmpty()


def test_handles_long_runs_and_many_spans_without_truncation(spark, model):
    long_runs = [
        "7" * 300_000,
        "7 " * 150_000,
        "1." * 30_000,
        "a" * 300_000 + " @",
        "+1" + "(" * 300_000,
    ]
    texts = ["a@" + "b." * 100_000 + "c", "é a@b.c " * 30_000, *long_runs]
    spans_per_text = detect_spans(spark, model, texts)
    assert [sum(span.certain for span in spans) for spans in spans_per_text] == [
        1,
        30_000,
        0,
        0,
        7500,
        0,
        0,
    ]
    redacted = redact_pii(documents(spark, texts[:2]), model)
    assert collect_sorted_rows(redacted, "text") == [
        ("[EMAIL]",),
        ("é [EMAIL] " * 30_000,),
    ]


def test_precision_and_recall_on_held_out_annotations(spark, model):
    held_out = generate_synthetic_annotations(spark, 600, seed=2).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_pii(held_out, model).collect()
    predicted = {(i, *span[:3]) for i, row in enumerate(rows) for span in row.spans}
    ground_truth = {(i, *span) for i, row in enumerate(rows) for span in row.truth}
    n_rule_based = sum(span.certain for row in rows for span in row.spans)
    assert (
        len(predicted & ground_truth)
        > 0.93 * max(len(predicted), len(ground_truth))
        > 3 * n_rule_based
    )


def test_fit_span_model_requires_positive_and_negative_examples(spark):
    with pytest.raises(ValueError, match="look-alikes"):
        fit_span_model(generate_synthetic_annotations(spark, 0))


def test_trees_learn_feature_interaction_and_sql_margins_match_numpy(spark):
    x = np.random.default_rng(0).integers(0, 100, (2000, 3))
    labels = (x[:, 0] > 40) ^ (x[:, 1] > 20)
    trees = fit_trees(x[:1500], labels[:1500], n_trees=20, depth=3)
    assert np.mean((trees.margins(x[1500:]) > 0) == labels[1500:]) > 0.99
    features_df = create_df(
        spark, list(enumerate(x[:99].tolist())), "n int, x array<int>"
    )
    margins = [
        margin
        for _, margin in collect_sorted_rows(features_df, "n", trees.margin(F.col("x")))
    ]
    np.testing.assert_allclose(margins, trees.margins(x[:99]))


def test_platt_scaling_recovers_parameters_and_thresholds_meet_target_precision():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)
    probabilities = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    true_labels = np.array([1, 0, 0, 1, 1], bool)
    assert [
        find_threshold_for_precision(probabilities, true_labels, precision)
        for precision in (0.5, 0.6, 1)
    ] == [0.5, 0.6, 0.7]


def test_find_personal_data_reports_every_document(spark, data_dir):
    reports = collect_by_id(jobs.find_personal_data(spark, data_dir))
    for row in read_stored_rows(data_dir, "documents"):
        report, spans = reports[row["doc_id"]], reference_pii_spans(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert report[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            report.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(report.spans.split(","))
        assert re.search("[0-9@]", row["text"]) or not report.spans
