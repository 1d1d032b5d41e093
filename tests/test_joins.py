"""Tests for joins and running totals on skewed data, where one key has a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basingrid.operators import joins
from basingrid.operators.running import add_running_totals
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = "case id % 3 when 0 then 'valley' when 1 then null else string(id % 500) end as huc"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def facts(spark):
    rows = [("valley", 1), ("2", 2), ("2", 3), ("unused", 4), (None, 5)]
    return create_df(spark, rows, "huc string, fact int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_adaptive_join_matches_plain_join_above_broadcast_limit(
    skewed, facts, how, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 4)
    joined = joins.adaptive_join(skewed, facts, ["huc"], how, spread_by=["id"])
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(facts, "huc", how)
    )


@pytest.mark.parametrize(("limit", "fits"), [(4, False), (5, True)])
def test_fits_broadcast_enforces_row_limit(facts, limit, fits, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    assert joins.fits_broadcast(facts) is fits


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, facts
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = joins.salted_join(skewed, facts, ["huc"], "left", spread_by=["id"])
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(partition_sizes) == 8 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_running_totals_match_window_sum(skewed):
    df = skewed.dropna()
    expected = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("huc").orderBy("id"))
    )
    totals = add_running_totals(df, ["huc"], F.col("id"), {"total": F.col("id")})
    assert collect_sorted_rows(totals, "id", "total") == collect_sorted_rows(
        expected, "id", "total"
    )


def test_fits_broadcast_enforces_byte_limit_for_long_strings(facts, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert joins.fits_broadcast(facts)
    assert not joins.fits_broadcast(facts.withColumn("huc", F.repeat("huc", 100)))


@pytest.mark.parametrize(("areas", "broadcast_rows"), [(99, 99), (5, 99), (1, 3)])
def test_pruned_join_returns_all_matches_at_any_filter_granularity(
    spark, monkeypatch, areas, broadcast_rows
):
    limits = {
        "FILTER_AREAS": areas,
        "FILTER_TERMS": 3,
        "BROADCAST_ROWS": broadcast_rows,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(joins, name, limit)
    # The malformed HUC codes are synthetic and simulate malicious input, such as SQL injection.
    hucs = ["", "0", "' or 1=1 --", "\\", "${env:HOME}", "é😀", "9" * 50, "9" * 51]
    hucs += [f"{region:02d}{basin:010d}" for region in range(4) for basin in range(9)]
    keys = [(huc, index) for huc in hucs for index in range(3)]
    schema = "huc string, idx_0 int"
    df = create_df(spark, keys, schema).selectExpr("*", "left(huc, 2) as unit")
    lookup_keys = create_df(
        spark, [*keys[::4], (None, 0), ("0", None), ("absent", 1)], schema
    )
    joined = joins.pruned_join(df, lookup_keys, ["huc", "idx_0"], spread_by=["idx_0"])
    assert collect_sorted_rows(joined, "huc", "idx_0") == sorted(keys[::4])
