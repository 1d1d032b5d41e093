"""Tree aggregation of fixed-length statistics vectors, for iterative model fitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Approximate maximum number of partial sums sent to any one task or collected to the driver.
FAN_IN = 64

BatchVectorFunction = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


def _sum_per_partition(rows: DataFrame, vector_fn: BatchVectorFunction) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(vector for batch in batches for vector in vector_fn(batch))
        if np.ndim(total):
            yield pa.record_batch({"total": [total.astype(np.float64).tobytes()]})

    return rows.mapInArrow(sum_batches, "total binary")


def sum_vectors(
    rows: DataFrame, n_partitions: int, vector_fn: BatchVectorFunction, size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``vector_fn`` yields for each batch of ``rows``.

    Partial sums are combined by tree aggregation, with a depth based on the input's
    ``n_partitions``.
    """
    partial_sums = _sum_per_partition(rows, vector_fn)
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partial_sums = _sum_per_partition(
            partial_sums.repartition(n_partitions),
            lambda batch: map(np.frombuffer, batch[0].to_pylist()),
        )
    return sum(
        (np.frombuffer(row.total) for row in partial_sums.collect()), np.zeros(size)
    )
