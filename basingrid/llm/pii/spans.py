"""Detect and redact PII spans in text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.llm.expressions import bind_once, prefix_scan
from basingrid.llm.learning import sample_rows_by_hash, sigmoid
from basingrid.llm.pii.boosting import (
    BoostedTrees,
    fit_platt_scaling,
    fit_trees,
    find_threshold_for_precision,
)
from basingrid.llm.pii.candidates import (
    PII_KINDS,
    STRICT_GENERATORS,
    candidates,
    slice_code_points,
    find_candidates,
    wide,
)
from basingrid.workspace import materialize

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: BoostedTrees
    scale: float
    shift: float
    thresholds: Mapping[str, float]

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability that a candidate is PII."""
        return 1 / (1 + F.exp(-self.scale * self.trees.margin(features) - self.shift))

    def accepts(self, span: Column) -> Column:
        """Check whether a span's probability exceeds the threshold for its kind."""
        threshold_map = F.create_map(
            *(F.lit(x) for entry in self.thresholds.items() for x in entry)
        )
        return span["probability"] > F.element_at(threshold_map, span["kind"])


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _span_key_columns(span: Column) -> list[Column]:
    return [span[name].alias(name) for name in ("kind", "start", "end")]


def fit_span_model(
    annotated_docs: DataFrame, *, precision: float = 0.95, max_candidates: int = 50_000
) -> SpanModel:
    """Fit a span model on texts whose PII is annotated as ``spans(kind, start, end)``.

    At most ``max_candidates`` candidates are sampled. Candidates from two thirds of the texts train
    the trees. The rest are held out for calibration and for tuning each kind's threshold to reach
    ``precision``. Raises ``ValueError`` unless the training split has both positives and negatives.
    """
    is_positive = F.exists(
        "spans",
        lambda s: F.struct(*_span_key_columns(s)) == F.struct("kind", "start", "end"),
    )
    examples = materialize(
        annotated_docs.select(
            "spans",
            F.xxhash64(_text_or_empty()).alias("id"),
            F.inline_outer(candidates(_text_or_empty())),
        )
        .filter("kind is not null")
        .withColumns(
            {
                "label": F.coalesce(is_positive, F.lit(False)),
                "held_out": F.pmod("id", F.lit(3)) == 0,
            }
        )
        .drop("spans")
    )
    rows = sample_rows_by_hash(
        examples, max_candidates, "id", "kind", "start", "end"
    ).collect()
    x, labels, held_out, kinds = (
        np.array([row[name] for row in rows])
        for name in ("features", "label", "held_out", "kind")
    )
    if len({row.label for row in rows if not row.held_out}) < 2:
        raise ValueError(
            "The annotated texts must hold both personal data and look-alikes"
        )
    trees = fit_trees(x[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(x[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    scale, shift = fit_platt_scaling(margins, labels)
    probs = sigmoid(scale * margins + shift)
    thresholds = {
        k: find_threshold_for_precision(
            probs[kinds == k], labels[kinds == k], precision
        )
        for k in PII_KINDS
    }
    return SpanModel(trees, scale, shift, thresholds)


def _sort_spans(spans: Column, *key_funcs) -> Column:
    """Sort spans by the given key functions."""
    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            *(key_func(span) for key_func in key_funcs), span.alias("span")
        ),
    )
    return F.sort_array(keyed_spans).getField("span")


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, then the overall maximum."""
    return prefix_scan(F.array_prepend(spans.getField("end"), 0), F.greatest)


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return the PII spans of a non-null text, sorted by start and then in ``PII_KINDS`` order.

    The result has type ``SPANS_SCHEMA``. All valid strict matches are kept, even if they overlap.
    An accepted candidate is included unless it is contained in another span.
    """
    strict_spans = F.transform(
        F.filter(
            find_candidates(text, STRICT_GENERATORS), lambda match: match["valid"]
        ),
        lambda match: F.struct(*_span_key_columns(match), F.lit(True), F.lit(1.0)),
    )
    scored_spans = F.transform(
        candidates(text),
        lambda match: F.struct(
            *_span_key_columns(match),
            F.lit(False),
            model.probability(match["features"]),
        ),
    )
    outermost_first = _sort_spans(
        F.concat(
            strict_spans.cast(SPANS_SCHEMA),
            F.filter(scored_spans.cast(SPANS_SCHEMA), model.accepts),
        ),
        lambda span: span["start"],
        lambda span: -span["end"],
        lambda span: ~span["certain"],
        lambda span: -span["probability"],
    )

    def drop_nested_candidates(spans: Column) -> Column:
        return bind_once(
            _max_preceding_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: s["certain"] | (s["end"] > F.get(max_ends, i))
            ),
        )

    return _sort_spans(
        bind_once(outermost_first, drop_nested_candidates),
        lambda span: span["start"],
        lambda span: F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``; overlapping spans share the first."""

    def build_redacted_text(
        spans: Column, max_ends: Column, utf32_text: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = slice_code_points(utf32_text, F.get(max_ends, i), span["start"])
            segment = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= F.get(max_ends, i), segment)

        trailing_text = slice_code_points(
            utf32_text, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat_ws("", F.transform(spans, build_segment), trailing_text)

    def redact_if_needed(spans: Column) -> Column:
        redacted_text = bind_once(
            _max_preceding_ends(spans),
            lambda max_ends: bind_once(
                wide(text),
                lambda utf32_text: build_redacted_text(spans, max_ends, utf32_text),
            ),
        )
        return F.when(F.size(spans) > 0, redacted_text).otherwise(text)

    return bind_once(spans, redact_if_needed)


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column by running ``detect_pii_spans`` on each full text, without a shuffle.

    Null and empty texts have no spans, and duplicate rows are preserved.
    """
    return docs.withColumn("spans", detect_pii_spans(_text_or_empty(), model))


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Redact PII in the ``text`` column. Null texts and texts without PII are left unchanged."""
    return docs.withColumn(
        "text", replace_spans(F.col("text"), detect_pii_spans(_text_or_empty(), model))
    )
