"""Skew-tolerant joins, for when one key, such as a large basin, holds a big share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from basingrid.functions.values import quoted, sql_string_literal
from basingrid.workspace import materialize

# Tables within both limits are broadcast.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32_000_000

# A lookup's scan filter covers at most FILTER_AREAS areas, in at most FILTER_TERMS OR clauses. An
# area is a basin or, if there are too many, a hydrologic unit with the next shorter code prefix.
FILTER_AREAS = 10_000
FILTER_TERMS = 32
_CODE_LENGTHS = (32, 8, 6, 4, 2, 0)

# Stored tables are partitioned by one of these columns, each of which holds a prefix of ``huc``.
_PARTITION_COLUMNS = ("unit", "region")

# A key gets one salt per ROWS_PER_SALT rows. Only the MAX_HOT_KEYS most frequent keys are salted;
# any other key holds less than 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
ROWS_PER_SALT = 256
MAX_SALTS = 4096
MAX_HOT_KEYS = 4096


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is within ``BROADCAST_ROWS`` and ``BROADCAST_BYTES``.

    Size is estimated as eight bytes per value, plus the string length of variable-length values.
    """
    length_exprs = [
        f"zeroifnull(octet_length(string({quoted(name)})))"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_size = " + ".join([f"{8 * len(df.columns)}L", *length_exprs])
    n_rows, n_bytes = df.selectExpr("count(*)", f"zeroifnull(sum({row_size}))").first()
    return n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    strategy: str = "merge",
) -> DataFrame:
    """Run an inner or left equi-join, salting the hot keys of ``rows`` to spread them over tasks.

    The salt is a hash of the ``spread_by`` columns, so partitioning is deterministic across task
    retries. Only the rows of ``other`` that match a hot key are replicated, once per salt. The
    ``strategy`` hint stops Spark from broadcasting a side based on an unreliable size estimate.
    """
    on = list(on)
    hot_keys = F.broadcast(
        rows.groupBy(*on)
        .count()
        .filter(f"count > {ROWS_PER_SALT}")
        .orderBy(F.desc("count"), *on)
        .limit(MAX_HOT_KEYS)
        .select(
            *on, F.expr(f"least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS}) as _salts")
        )
    )
    n_salts = F.expr("coalesce(_salts, 1)")
    # Null join keys never match, so their rows can take any salt.
    is_null = F.expr(" or ".join(f"{quoted(key)} is null" for key in on))
    salted = rows.join(hot_keys, on, "left").withColumn(
        "_salt",
        F.pmod(F.xxhash64(*spread_by), F.when(is_null, MAX_SALTS).otherwise(n_salts)),
    )
    replicated = other.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted = salted.drop("_salts")
    replicated = replicated.drop("_salts").hint(strategy)
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def adaptive_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join a narrow lookup table to a large table, such as basin sizes to tiles.

    ``lookup`` is materialized and measured first. If it is small enough it is broadcast, which
    avoids shuffling the large table; otherwise the join is salted. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(
        rows, lookup, on, how, spread_by=spread_by, strategy="shuffle_hash"
    )


def _prune_partitions(rows: DataFrame, codes: Sequence[str], digits: int) -> DataFrame:
    """Keep the partitions whose value, truncated to ``digits``, is a prefix of one of the codes."""
    code_list = F.lit("".join(f",{code}" for code in codes))
    for name in set(_PARTITION_COLUMNS) & set(rows.columns):
        rows = rows.filter(
            code_list.contains(F.expr(f"',' || left(ifnull({name}, ''), {digits})"))
        )
    return rows


def of_basin(rows: DataFrame, huc: str) -> DataFrame:
    """Filter to one basin, skipping the partitions and row groups of other basins."""
    return _prune_partitions(rows, [huc], len(huc)).filter(F.col("huc") == huc)


def _build_range_predicate(
    areas: Sequence[Row], digits: int, index_cols: Sequence[str]
) -> str:
    """Build a SQL predicate covering the sorted areas and the min/max of their index columns."""
    codes = [sql_string_literal(area.code) for area in areas]
    if all(len(area.code) < digits for area in areas):
        terms = [f"huc in ({', '.join(codes)})"]
    else:
        terms = [
            f"huc >= {codes[0]} and (huc <= {codes[-1]} or startswith(huc, {codes[-1]}))"
        ]
    for name in index_cols:
        bounds = [bound for area in areas for bound in area[name]]
        terms.append(
            f"{quoted(name)} >= {min(bounds):d} and {quoted(name)} <= {max(bounds):d}"
        )
    return " and ".join(terms)


def prune_scan(rows: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prune the partitions and row groups that cannot match ``keys_df`` on ``huc`` and any indexes.

    The predicate's size is bounded. It gets coarser with more keys, but never drops a matching row.
    """
    index_cols = [name for name in on if name != "huc"]
    ranges = [F.array(F.min(name), F.max(name)).alias(name) for name in index_cols]
    for digits in _CODE_LENGTHS:
        by_area = keys_df.dropna(subset=list(on)).groupBy(
            F.expr(f"left(huc, {digits}) as code")
        )
        areas = sorted(by_area.agg(F.count("*"), *ranges).take(FILTER_AREAS + 1))
        if len(areas) <= FILTER_AREAS:
            break
    chunks = batched(areas, math.ceil(len(areas) / FILTER_TERMS) or 1)
    predicate = " or ".join(
        f"({_build_range_predicate(c, digits, index_cols)})" for c in chunks
    )
    return _prune_partitions(rows, [area.code for area in areas], digits).filter(
        predicate or "false"
    )


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows that pass a Bloom filter on ``keys_df``, sized at ``BROADCAST_ROWS`` words."""
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    word = F.expr(f"pmod({key_hash}, {max(BROADCAST_ROWS, 1)}) as _word")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (40, 48, 56)
    )
    bloom = F.broadcast(keys_df.groupBy(word).agg(F.expr(f"bit_or({mask}) as _bits")))
    return (
        rows.select("*", word)
        .join(bloom, "_word")
        .filter(f"~_bits & ({mask}) = 0")[rows.columns]
    )


def pruned_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Inner-join like ``adaptive_join``, for a ``lookup`` that may match little of a basin table.

    The scan is always pruned. If ``lookup`` is too large to broadcast, a Bloom filter drops most
    unmatched rows before the shuffle.
    """
    lookup = materialize(lookup)
    rows = prune_scan(rows, lookup, on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on))
    rows = apply_bloom_filter(rows, lookup, on)
    return salted_join(
        rows, lookup, on, "inner", spread_by=spread_by, strategy="shuffle_hash"
    )
