"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

    P(grade > k) = sigmoid(w . x - threshold_k),   threshold_0 < threshold_1 < ...

All thresholds share one weight vector, so the grade probabilities are always consistent.
``x`` holds ``1 + ln(count)`` for each word in a text and for its stems, which let the model
recognise word forms absent from the training data. Weights are constrained to be non-negative, so
padding a toxic text with harmless content cannot lower its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.llm.learning import AdamOptimizer, sample_labelled_docs, sigmoid
from basingrid.llm.texts import (
    SparseRows,
    count_hashed_terms,
    map_slices,
    text_or_empty,
)
from basingrid.workspace import materialize_as_parquet

STEM_LENGTHS = (4, 5, 6, 7)
N_DROPOUT_COPIES = 2
MIN_THRESHOLD_GAP = 1e-3
_INITIAL_WORKING_SET_SIZE = 256
_TEXTS_PER_BLOCK = 256
_TERMS_SCHEMA = "columns array<bigint>"


def _build_term_matrix(texts: pa.Array) -> SparseRows:
    text_indices, hashes, counts = count_hashed_terms(texts, STEM_LENGTHS)
    return SparseRows(len(texts), text_indices, hashes, 1 + np.log(counts))


def _select_terms(x: SparseRows, terms: np.ndarray) -> SparseRows:
    """Keep only the columns in the sorted ``terms`` array, reindexed by their position in it."""
    indices = (
        pc.index_in(x.columns, pa.array(terms, pa.int64())).fill_null(-1).to_numpy()
    )
    in_vocab = indices >= 0
    return SparseRows(
        x.n_rows,
        x.rows[in_vocab],
        indices[in_vocab].astype(np.int64),
        x.values[in_vocab],
    )


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model: sorted term hashes, their weights, and thresholds between adjacent grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k), with one row per text and one column per threshold."""
        margins = _select_terms(_build_term_matrix(texts), self.terms).times(
            self.weights
        )
        return sigmoid(margins[:, None] - self.thresholds)


def _compute_threshold_gradients(
    margins: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log-loss gradients with respect to its grade's lower and upper thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[grades], bounds[grades + 1]
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    return sigmoid(lower - margins) + gap_term, -sigmoid(margins - upper) - gap_term


def fit_cumulative_link(
    x: SparseRows,
    grades: np.ndarray,
    n_columns: int,
    penalty: float | np.ndarray,
    n_steps: int = 600,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and thresholds by minimising log-loss with an L1 ``penalty``."""
    # Parameterise as the first threshold plus successive gaps; a minimum gap keeps them ordered.
    gaps = np.ones(max(grades.max(initial=0), 1))
    weights = np.zeros(n_columns)
    optimizer = AdamOptimizer([weights, gaps])
    for learning_rate in np.linspace(0.2, 0.001, n_steps):
        grad_lower, grad_upper = _compute_threshold_gradients(
            x.times(weights), grades, np.cumsum(gaps)
        )
        grad_bounds = np.bincount(grades, grad_lower, len(gaps) + 2)
        grad_bounds = grad_bounds + np.bincount(grades + 1, grad_upper, len(gaps) + 2)
        grad_weights = penalty - x.transposed_times(grad_lower + grad_upper, n_columns)
        optimizer.step(
            [grad_weights, np.cumsum(grad_bounds[-2:0:-1])[::-1]], learning_rate
        )
        np.maximum(weights, 0, out=weights)
        np.maximum(gaps[1:], MIN_THRESHOLD_GAP, out=gaps[1:])
    return weights, np.cumsum(gaps)


def fit_working_set(
    iter_blocks: Callable[[], Iterable[SparseRows]],
    grades: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``fit_cumulative_link`` on a wide matrix that ``iter_blocks`` yields block by block.

    Most weights stay 0, so only a working set of columns is optimised. After each fit, the other
    columns are checked for KKT violations, where the loss reduction would exceed the penalty. The
    worst violators are added and the model is refitted until none remain, with no iteration limit.
    """
    working_set = np.zeros(0, np.int64)
    weights = np.zeros(len(penalties))
    while True:
        x = _gather_columns(iter_blocks(), working_set)
        weights[working_set], thresholds = fit_cumulative_link(
            x, grades, len(working_set), penalties[working_set]
        )
        residuals = np.add(
            *_compute_threshold_gradients(
                x.times(weights[working_set]), grades, thresholds
            )
        )
        gains = sum(
            block.transposed_times(residuals, len(penalties)) for block in iter_blocks()
        )
        violators = np.setdiff1d(np.flatnonzero(gains > penalties), working_set)
        if not len(violators):
            return weights, thresholds
        violators = violators[
            np.argsort(penalties[violators] / gains[violators], kind="stable")
        ]
        working_set = np.union1d(
            working_set, violators[: max(_INITIAL_WORKING_SET_SIZE, len(working_set))]
        )


def _gather_columns(blocks: Iterable[SparseRows], columns: np.ndarray) -> SparseRows:
    """Apply ``_select_terms`` to each block and merge the results into one matrix."""
    n_rows, *coo_arrays = zip(*(_select_terms(block, columns) for block in blocks))
    rows, column_indices, values = map(np.concatenate, coo_arrays)
    order = np.argsort(rows, kind="stable")
    return SparseRows(n_rows[0], rows[order], column_indices[order], values[order])


def _sample_distinct_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample up to ``max_labelled`` distinct texts, each with its duplicates' most frequent label."""
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    min_doc_id, min_label = (F.min(name).alias(name) for name in ("doc_id", "label"))
    # Deduplicate before sampling so that duplicates do not displace other texts.
    deduped_df = (
        texts_df.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
        .distinct()
        .join(labels.groupBy("doc_id").agg(min_label).hint("merge"), "doc_id")
        .groupBy("digest")
        .agg(min_doc_id, F.mode("label", deterministic=True).alias("label"))
    )
    sample_df = sample_labelled_docs(
        texts_df, materialize_as_parquet(deduped_df.drop("digest")), max_labelled
    )
    # A sampled ID may match multiple rows.
    return materialize_as_parquet(sample_df.groupBy("text").agg(min_doc_id, min_label))


def _select_toxic_terms(examples_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms overrepresented in toxic documents and their log-likelihood ratios."""
    is_toxic = F.col("label") > 0
    prior = examples_df.agg(F.avg(is_toxic.cast("int"))).first()[0]
    if prior in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    n_toxic, n_total = F.col("hits"), F.col("total")
    n_non_toxic = n_total - n_toxic
    llr = n_toxic * F.log(n_toxic / n_total / prior)
    llr += F.zeroifnull(n_non_toxic * F.log(n_non_toxic / n_total / (1 - prior)))
    doc_terms_df = map_slices(
        examples_df,
        lambda t: _build_term_matrix(t).to_lists(),
        [F.col("text")],
        _TERMS_SCHEMA,
        keep=["label"],
    )
    toxic_terms = (
        doc_terms_df.select("label", F.explode("columns").alias("term"))
        .groupBy("term")
        .agg(F.count_if(is_toxic).alias("hits"), F.count("*").alias("total"))
        .filter(n_toxic > prior * n_total)
        .select("term", llr.alias("evidence"))
        .filter("evidence > 0")
        .toArrow()
        .sort_by("term")
    )
    return toxic_terms["term"].to_numpy(), toxic_terms["evidence"].to_numpy()


def _augment_with_dropout(x: SparseRows, rng: np.random.Generator) -> SparseRows:
    """Append ``N_DROPOUT_COPIES`` copies of the rows, dropping each term with probability 0.5.

    Toxic terms tend to co-occur, so a plain fit relies on the most frequent ones and scores the
    others as harmless in isolation. Dropout (Wager et al., 2013) makes each predictive on its own.
    """
    keep_mask = rng.random((1 + N_DROPOUT_COPIES, len(x.rows))) < 0.5
    keep_mask[0] = True
    copy_indices, entry_indices = keep_mask.nonzero()
    rows = x.rows[entry_indices] + copy_indices * x.n_rows
    return SparseRows(
        len(keep_mask) * x.n_rows,
        rows,
        x.columns[entry_indices],
        x.values[entry_indices],
    )


def _blocks(table: pa.Table, thinned: bool) -> Iterator[SparseRows]:
    """Yield a table's ``columns`` and ``values`` as sparse matrix blocks.

    If ``thinned`` is true, blocks are augmented with dropout. The seed is fixed, so every call
    yields the same blocks.
    """
    rng = np.random.default_rng(1)
    for start in range(0, len(table), _TEXTS_PER_BLOCK):
        list_columns = (
            table.slice(start, _TEXTS_PER_BLOCK).select(["columns", "values"]).columns
        )
        x = SparseRows.from_lists(*(column.combine_chunks() for column in list_columns))
        x = x._replace(n_rows=len(table), rows=x.rows + start)
        yield _augment_with_dropout(x, rng) if thinned else x


def _bin_into_grades(
    scores: np.ndarray, is_toxic: np.ndarray, n_grades: int
) -> np.ndarray:
    """Bin toxic rows into grades from 1 up by score quantile; non-toxic rows get grade 0.

    Quantiles are computed on the original toxic documents, excluding the dropout copies.
    """
    originals = slice(len(scores) // (1 + N_DROPOUT_COPIES))
    bin_edges = np.quantile(
        scores[originals][is_toxic[originals]], np.arange(1, n_grades) / n_grades
    )
    return is_toxic * (1 + np.searchsorted(np.unique(bin_edges), scores))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    derived_grades: int = 3,
    penalty: float = 6.0,
    max_labelled: int = 20_000,
) -> OrdinalModel:
    """Fit a model to ``labels(doc_id, label)``, where 0 is non-toxic and higher is more severe.

    Binary labels carry no severity information, so in that case toxic documents are ranked by
    their score from an initial fit and binned into ``derived_grades`` grades. Training uses at
    most ``max_labelled`` deduplicated texts and every term overrepresented in the toxic ones. Each
    term's L1 penalty is ``penalty`` divided by its log-likelihood ratio (adaptive lasso, Zou 2006),
    and no further feature selection is applied. If no term separates the classes, for example
    when there are no labels, the model scores every text as non-toxic.
    """
    examples_df = _sample_distinct_examples(docs, labels, max_labelled)
    terms, llr = _select_toxic_terms(examples_df)
    if not len(terms):
        return OrdinalModel(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf]))

    features_df = map_slices(
        examples_df,
        lambda texts: _select_terms(_build_term_matrix(texts), terms).to_lists(),
        [F.col("text")],
        "columns array<int>, values array<float>",
        keep=["doc_id", "label"],
    )
    table = features_df.toArrow().sort_by("doc_id")
    grades = table["label"].to_numpy().clip(0)
    penalties = penalty / llr
    # Binary labels remain valid for dropout copies, but severity grades do not.
    if is_binary := grades.max() == 1:
        grades = np.tile(grades, 1 + N_DROPOUT_COPIES)
    weights, thresholds = fit_working_set(
        lambda: _blocks(table, is_binary), grades, penalties
    )
    if is_binary:
        # Refit using only the terms that have non-zero weights in the binary fit.
        selected = np.flatnonzero(weights)
        x, terms = (
            _gather_columns(_blocks(table, thinned=True), selected),
            terms[selected],
        )
        grades = _bin_into_grades(
            x.times(weights[selected]), grades > 0, derived_grades
        )
        weights, thresholds = fit_cumulative_link(
            x, grades, len(terms), penalties[selected]
        )
    return OrdinalModel(terms[weights > 0], weights[weights > 0], thresholds)


def score_toxicity(
    docs: DataFrame, model: OrdinalModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns plus toxicity scores for each full text.

    ``toxic_probability`` is P(grade > 0), and ``toxic`` is true when it exceeds 0.5. ``grade`` is
    the median grade and ``expected_severity`` the mean. Null and empty texts get the model's
    lowest severity, and duplicate rows get identical scores. Requires no shuffle.
    """

    def score_texts(texts: pa.Array) -> dict[str, np.ndarray]:
        exceedance_probs = model.exceedance(texts)
        return {
            "toxic": exceedance_probs[:, 0] > 0.5,
            "toxic_probability": exceedance_probs[:, 0],
            "grade": (exceedance_probs > 0.5).sum(axis=1),
            "expected_severity": exceedance_probs.sum(axis=1),
        }

    schema = (
        "toxic boolean, toxic_probability double, grade int, expected_severity double"
    )
    return map_slices(docs, score_texts, [text_or_empty()], schema, keep=keep)
