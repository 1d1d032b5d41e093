"""Near-duplicate detection with SimHash (Charikar, 2002), using a grid index over bit counts.

Each fingerprint is split into segments, whose popcounts are the coordinates of a point. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints. A grid-based range join over the points
therefore finds every matching pair, and candidates are then verified by exact Hamming distance.

A single grid would require probing thousands of cells around each point. Instead, the axes are
distributed round-robin across enough grids that any two points within range fall in the same or
adjacent cells of at least one grid.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basingrid.functions.values import quoted
from basingrid.kernels.batches import concat_ranges
from basingrid.llm.components import connected_components, reduce_to_star_edges
from basingrid.llm.texts import (
    map_slices,
    iter_slices_by_size,
    split_words,
    text_or_empty,
)
from basingrid.operators.joins import adaptive_join
from basingrid.workspace import materialize

HASH_SEED = 42
PAIRS_PER_STEP = 1 << 18

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _build_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word shingles as bytes, and the index of each shingle's source text.

    A text with at least one but fewer than ``shingle_words`` words yields a single shingle.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(text_indices, minlength=len(texts))
    ends = np.cumsum(n_words)
    starts = concat_ranges(
        ends - n_words, np.maximum(n_words - shingle_words + 1, n_words > 0)
    )
    text_indices, words = text_indices[starts], words.cast(pa.binary())
    n_remaining = ends[text_indices] - starts
    parts = [
        words.take(pa.array(starts + n, mask=n_remaining <= n))
        for n in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
    return shingles.to_numpy(zero_copy_only=False), text_indices


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    shingles, text_indices = _build_shingles(texts, shingle_words)
    digests = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
    hash_bytes = (
        np.fromiter(digests, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)
    )
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hash_bytes.T
    ]
    is_set = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def add_simhash(
    docs: DataFrame, keep: Sequence[str] | None = None, *, shingle_words: int = 3
) -> DataFrame:
    """Return the ``keep`` columns plus a 64-bit SimHash ``fingerprint`` of each full text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. Null texts and texts without words have fingerprint 0.
    """
    return map_slices(
        docs,
        lambda texts: {"fingerprint": _compute_fingerprints(texts, shingle_words)},
        [text_or_empty()],
        "fingerprint bigint",
        keep=keep,
    )


def manhattan_distance(a: np.ndarray, b: np.ndarray, segment_bits: int) -> np.ndarray:
    """Return the Manhattan distance between the per-segment popcounts of each fingerprint pair."""
    masks = (2**segment_bits - 1) << np.arange(0, 8, segment_bits)
    popcounts = np.bitwise_count(np.arange(256)[:, None] & masks).astype(np.int8)
    distance_lookup = sum(np.abs(axis[:, None] - axis) for axis in popcounts.T).ravel()
    byte_distances = distance_lookup.take(
        a.view(np.uint8).astype(np.uint16) << 8 | b.view(np.uint8)
    )
    # The multiplication sums the eight bytes of each 64-bit word into its most significant byte.
    return byte_distances.view(np.uint64) * np.uint64(0x0101010101010101) >> np.uint64(
        56
    )


def _assign_grid_cells(
    grid_id: int, segments: range, segment_bits: int, probe_radius: int
) -> Column:
    """Build a struct with a point's home cell in one grid and the offsets of the cells it probes.

    A cell ID is the cell's bit-packed coordinates. Only neighbours one step higher on a single
    axis are probed, since the lower of two adjacent points finds the higher one. Step -1 indexes
    the point in its home cell, and step 0 probes that cell.
    """
    mask = 2**segment_bits - 1
    popcounts = {
        1
        << axis
        * segment_bits: f"bit_count(shiftright(fingerprint, {n * segment_bits}) & {mask})"
        for axis, n in enumerate(segments)
    }
    cell_sql = " + ".join(f"{step}L * {count}" for step, count in popcounts.items())
    steps = [
        f"if({count} < {segment_bits}, {step}L, null)"
        for step, count in popcounts.items()
    ]
    return F.expr(
        f"named_struct('grid', {grid_id}, 'home', {cell_sql}, "
        f"'steps', array({', '.join(['-1L', '0L', *steps * probe_radius])}))"
    )


def _assign_candidate_buckets(
    points: DataFrame, max_distance: int, segment_bits: int, block: int
) -> DataFrame:
    """Assign fingerprints to buckets so that any two points within range share a bucket.

    Returns ``(meeting, resides, fingerprint)``, where ``meeting`` is the bucket ID and ``resides``
    is true for indexed rows and false for probe rows. A bucket is normally one grid cell. Skewed
    cells are salted: indexed and probe rows are hashed into blocks, and each pair of blocks gets
    its own bucket, so that no single task processes the whole cell.
    """
    n_axes = 64 // segment_bits
    n_grids = max(2, max_distance // 2 + 1)
    if segment_bits not in (2, 4, 8) or not 0 <= max_distance < 2 * n_axes:
        raise ValueError(
            "Segments have 2, 4 or 8 bits, and the distance is under two per segment"
        )
    grids = [
        _assign_grid_cells(
            grid_id,
            range(grid_id, n_axes, n_grids),
            segment_bits,
            max_distance // n_grids,
        )
        for grid_id in range(n_grids)
    ]
    assignments_df = (
        points.select("fingerprint", F.inline(F.array(*grids)))
        .select("*", F.explode("steps").alias("step"))
        .filter("step is not null")
        .selectExpr(
            f"(home + greatest(step, 0)) * {n_grids} + grid as cell",
            "step < 0 as resides",
            "fingerprint",
        )
    )
    skewed_cells_df = (
        assignments_df.groupBy("cell")
        .agg(
            F.expr(f"ceil(count_if(resides) / {block}) as resident_blocks"),
            F.expr(f"ceil(count_if(not resides) / {block}) as visitor_blocks"),
        )
        .filter("greatest(resident_blocks, visitor_blocks) > 1")
    )
    return (
        adaptive_join(
            assignments_df, skewed_cells_df, ["cell"], "left", spread_by=["fingerprint"]
        )
        .fillna(1, ["resident_blocks", "visitor_blocks"])
        .filter("resident_blocks > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), if(resides, resident_blocks, visitor_blocks)) as own",
            "explode(sequence(0, if(resides, visitor_blocks, resident_blocks) - 1)) as other",
        )
        .selectExpr(
            "xxhash64(cell, if(resides, own, other), if(resides, other, own)) as meeting",
            "resides",
            "fingerprint",
        )
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Re-slice batches sorted by bucket so that no bucket spans two batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        bucket_ids = batch["meeting"].to_numpy()
        last_bucket_start = bucket_ids.searchsorted(bucket_ids[-1])
        yield batch[:last_bucket_start]
        carryover = [batch[last_bucket_start:]]
    yield from carryover


def _iter_verified_links(
    batch: pa.RecordBatch, max_distance: int, segment_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each bucket's (probe, indexed) pairs of distinct fingerprints within ``max_distance``."""
    bucket_ids, is_indexed, points = (
        column.to_numpy(zero_copy_only=False) for column in batch
    )
    indexed_buckets = bucket_ids[is_indexed]
    indexed = points[is_indexed]
    probes = points[~is_indexed]
    starts = indexed_buckets.searchsorted(bucket_ids[~is_indexed])
    n_pairs = indexed_buckets.searchsorted(bucket_ids[~is_indexed], "right") - starts
    for chunk in iter_slices_by_size(n_pairs, PAIRS_PER_STEP):
        a = probes[chunk].repeat(n_pairs[chunk])
        b = indexed[concat_ranges(starts[chunk], n_pairs[chunk])]
        in_range = manhattan_distance(a, b, segment_bits) <= max_distance
        a, b = a[in_range], b[in_range]
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
            a != b
        )
        yield a[is_match], b[is_match]


def link_fingerprints(
    points: DataFrame,
    max_distance: int = 3,
    *,
    segment_bits: int = 2,
    block: int = 1024,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct near-duplicate fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` would. Each
    task reduces its verified pairs to a spanning forest, so output grows linearly with the size of
    a near-duplicate group. Shorter segments give a finer grid and fewer candidates. A task
    compares about ``block`` indexed rows of a cell with the same number of probe rows.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            a, b = reduce(
                lambda forest, edges: reduce_to_star_edges(*np.hstack([forest, edges])),
                _iter_verified_links(batch, max_distance, segment_bits),
                np.zeros((2, 0), np.int64),
            )
            yield pa.record_batch({"a": a, "b": b})

    return (
        _assign_candidate_buckets(points, max_distance, segment_bits, block)
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicate rows.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the lowest ID in the connected component. Fingerprints are deduplicated
    before the search. Rows with a null ID are linked like any other; a component containing only
    such rows has a null ``component_id``.
    """
    fingerprints_df = materialize(
        add_simhash(docs, ["doc_id"], shingle_words=shingle_words)
    )
    points_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    components_df = connected_components(link_fingerprints(points_df, max_distance))
    members_df = components_df.withColumnRenamed("node", "fingerprint")
    duplicates_df = materialize(
        adaptive_join(
            points_df, members_df, ["fingerprint"], "left", spread_by=["first"]
        )
        .filter("n > 1 or root is not null")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    min_ids_df = duplicates_df.groupBy("root").agg(F.min("first").alias("lowest"))
    lookup_df = adaptive_join(
        duplicates_df, min_ids_df, ["root"], "inner", spread_by=["fingerprint"]
    )
    return adaptive_join(
        fingerprints_df,
        lookup_df.select("fingerprint", "lowest"),
        ["fingerprint"],
        "left",
        spread_by=["doc_id"],
    ).select(
        "doc_id", "fingerprint", F.coalesce("lowest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the lowest-ID document of each ``find_near_duplicate_groups`` group, unchanged.

    Rows that share an ID count as one document, and the row whose text sorts last is kept. Rows
    with a null ID cannot be distinguished, so all of them are kept.
    """
    groups_df = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    affected_ids_df = materialize(
        groups_df.groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) as stays"),
            F.count("*").alias("n_rows"),
        )
        .filter("not stays or n_rows > 1")
    )
    packed_df = docs.select("doc_id", F.struct(*map(quoted, docs.columns)).alias("row"))
    join_kwargs = {"on": ["doc_id"], "spread_by": ["row.text"]}
    deduped_df = adaptive_join(
        packed_df, affected_ids_df.select("doc_id"), how="left_anti", **join_kwargs
    )
    duplicate_ids_df = affected_ids_df.filter("stays").select("doc_id")
    if not duplicate_ids_df.isEmpty():
        rows_by_id = adaptive_join(
            packed_df, duplicate_ids_df, how="left_semi", **join_kwargs
        ).groupBy("doc_id")
        deduped_df = deduped_df.union(
            rows_by_id.agg(F.max_by("row", F.struct("row.text")))
        )
    return deduped_df.select("row.*")
