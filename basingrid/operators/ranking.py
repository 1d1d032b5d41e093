"""Exact areas under the ROC and precision-recall curves, for groups of any size.

Both need a group's scores in order, which a window function would sort in a single task. Instead,
each task builds a histogram of cell counts per distinct score. A small random sample of the scores
range-partitions each group into ranges of similar size, and each range is then integrated
independently, given the cell counts above it. Sampling affects only partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basingrid.kernels.batches import select_columns, coalesce_batches
from basingrid.operators.joins import salted_join
from basingrid.schemas import build_columns_ddl, build_schema_ddl
from basingrid.workspace import materialize

# Mean number of histogram entries per range, which one task sorts. To stay within PREFERRED_RANGES,
# ranges grow by a factor of up to MAX_GROWTH, or to about 250 MB.
SCORES_PER_RANGE = 250_000
PREFERRED_RANGES = 50_000
MAX_GROWTH = 64

# If there are still too many ranges, they are split recursively with this fan-out per level.
SUBRANGES = 1_000

# Maximum number of split points to broadcast (40 MB).
BROADCAST_CUTS = 5_000_000

_ROWS_PER_HISTOGRAM = 1_000_000
_SCORE_COLUMNS = ("probability", "label", "prediction")
_HISTOGRAM_DTYPE = np.dtype([("score", "f8"), ("wet", "i4"), ("dry", "i4")])

# ``tally`` is the serialized histogram of the scores above the lower bound ``range``, up to the
# next range. ``drawn`` holds those of its scores that were sampled as candidate split points.
_HISTOGRAM_SCHEMA = "range double, tally binary, drawn array<double>"


def _count_by_score(probability: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Count positive (wet) and negative (dry) cells per distinct score, in ascending order."""
    scores, n_cells = np.unique(probability, return_counts=True)
    n_pos = np.bincount(
        scores.searchsorted(probability[label == 1]), minlength=scores.size
    )
    return np.rec.fromarrays([scores, n_pos, n_cells - n_pos], dtype=_HISTOGRAM_DTYPE)


def _build_histograms(
    by: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a histogram, sampled split points and TP/FP counts per group and chunk of rows."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for chunk in coalesce_batches(batches, _ROWS_PER_HISTOGRAM):
        grouped = chunk.group_by(by, use_threads=False)
        for group in grouped.aggregate(
            [(name, "list") for name in _SCORE_COLUMNS]
        ).to_batches(1):
            probability, label, prediction = (
                group[f"{name}_list"].flatten().to_numpy() for name in _SCORE_COLUMNS
            )
            histogram = _count_by_score(probability, label)
            is_sampled = rng.random(histogram.size) < 1 / SCORES_PER_RANGE
            columns = {
                "range": [-np.inf],
                "tally": [histogram.tobytes()],
                "drawn": [histogram["score"][is_sampled]],
                "tp": [np.count_nonzero(prediction[label == 1])],
                "fp": [np.count_nonzero(prediction[label == 0])],
            }
            yield pa.record_batch({**select_columns(group, by), **columns})


def _split_histograms(
    by: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each histogram at the split points (``cuts``) of its range."""
    for batch in batches:
        for row, serialized in enumerate(batch["tally"]):
            histogram = np.frombuffer(serialized.as_buffer(), _HISTOGRAM_DTYPE)
            cuts, sampled = (
                batch[name][row].values.to_numpy() for name in ("cuts", "drawn")
            )
            range_ids, starts = np.unique(
                cuts.searchsorted(histogram["score"]), return_index=True
            )
            offsets = np.append(
                sampled.searchsorted(histogram["score"][starts]), sampled.size
            )
            keys = batch.select(by).take(np.full(range_ids.size, row))
            columns = {
                "range": np.append(batch["range"][row].as_py(), cuts)[range_ids],
                "tally": [piece.tobytes() for piece in np.split(histogram, starts[1:])],
                "drawn": pa.ListArray.from_arrays(offsets.astype(np.int32), sampled),
                "wet": np.add.reduceat(histogram["wet"], starts, dtype=np.int64),
                "dry": np.add.reduceat(histogram["dry"], starts, dtype=np.int64),
            }
            yield pa.record_batch({**select_columns(keys, by), **columns})


def _compute_partial_auc(by: list[str], pieces: pa.Table) -> pa.Table:
    """Compute one range's contribution to both AUCs, before normalizing by the class counts."""
    histogram = np.frombuffer(b"".join(pieces["tally"].to_pylist()), _HISTOGRAM_DTYPE)
    _, rank = np.unique(-histogram["score"], return_inverse=True)
    n_pos = np.bincount(rank, histogram["wet"])
    n_neg = np.bincount(rank, histogram["dry"])
    # Index 0 is the curve point just above the range; index k is the one at its k-th highest score.
    true_pos = pieces["wet_above"][0].as_py() + np.append(0, n_pos.cumsum())
    predicted_pos = (
        true_pos + pieces["dry_above"][0].as_py() + np.append(0, n_neg.cumsum())
    )
    precision = true_pos / np.maximum(predicted_pos, 1)
    if predicted_pos[0] == 0:
        precision[0] = precision[1]
    sums = {
        "wet": [n_pos.sum()],
        "dry": [n_neg.sum()],
        "roc": [n_neg @ (true_pos[1:] + true_pos[:-1]) / 2],
        "pr": [n_pos @ (precision[1:] + precision[:-1]) / 2],
    }
    return pa.table({**select_columns(pieces[:1], by), **sums})


def _with_cuts(
    pieces: DataFrame, by: list[str], stride: int, broadcast: bool
) -> DataFrame:
    """Join each histogram to its range's sorted ``cuts``: about 1 in ``stride`` sampled scores."""
    on = [*by, "range"]
    subsample = F.filter("drawn", lambda score: F.xxhash64(score) % stride == 0)
    cuts = pieces.groupBy(*on).agg(
        F.sort_array(F.flatten(F.collect_list(subsample))).alias("cuts")
    )
    pieces = pieces.select(*on, "tally", "drawn")
    if broadcast:
        return pieces.join(F.broadcast(cuts), on)
    return salted_join(pieces, cuts, on, "inner", spread_by=["tally"])


def _partition_by_score_range(histograms: DataFrame, by: list[str]) -> DataFrame:
    """Split histograms by score range, from coarse to fine so each ``cuts`` array stays bounded."""
    n_histograms, n_sampled = histograms.selectExpr(
        "count(*)", "zeroifnull(sum(size(drawn)))"
    ).first()
    schema = f"{build_schema_ddl(histograms, by)}, {_HISTOGRAM_SCHEMA}, wet bigint, dry bigint"

    def split(stride: int) -> DataFrame:
        n_cuts = n_sampled // stride
        coarse = (
            histograms
            if n_cuts <= PREFERRED_RANGES
            else materialize(split(stride * SUBRANGES))
        )
        # Groups with no split points also get a row; the histogram count bounds the group count.
        with_cuts = _with_cuts(
            coarse, by, stride, n_histograms + n_cuts <= BROADCAST_CUTS
        )
        return with_cuts.mapInArrow(partial(_split_histograms, by), schema)

    return split(min(n_sampled // PREFERRED_RANGES + 1, MAX_GROWTH))


def compute_ranking_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tn``, ``fn``, ``roc_auc`` and ``pr_auc`` for each group."""
    by, key_ddl = list(by), build_schema_ddl(scored, by)
    histograms = materialize(
        scored.select(*by, *_SCORE_COLUMNS).mapInArrow(
            partial(_build_histograms, by),
            f"{key_ddl}, {_HISTOGRAM_SCHEMA}, tp bigint, fp bigint",
        )
    )
    pieces = _partition_by_score_range(histograms, by)
    # The window runs after aggregation, so it sorts only one row per range.
    window = Window.partitionBy(*by).orderBy(F.desc("range"))
    counts_above = pieces.groupBy(*by, "range").agg(
        *(
            (F.sum(F.sum(c)).over(window) - F.sum(c)).alias(f"{c}_above")
            for c in ("wet", "dry")
        )
    )
    predicted_pos = histograms.groupBy(*by).agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp")
    )
    sum_cols = ("wet", "dry", "roc", "pr")
    return (
        pieces.join(counts_above.hint("shuffle_hash"), [*by, "range"])
        .groupBy(*by, "range")
        .applyInArrow(
            lambda group: _compute_partial_auc(by, group),
            f"{key_ddl}, {build_columns_ddl(sum_cols, 'double')}",
        )
        .groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .join(predicted_pos, by)
        .selectExpr(
            *by,
            "tp",
            "fp",
            "bigint(dry) - fp as tn",
            "bigint(wet) - tp as fn",
            "try_divide(roc, wet * dry) as roc_auc",
            "if(dry > 0, try_divide(pr, wet), null) as pr_auc",
        )
    )
