"""Boundary tests for the validation rules, at and just beyond each threshold."""

from math import nan

import pytest

from basingrid.layers import TILE_LAYERS
from basingrid.operators import validation
from basingrid.operators.grid import explode_tiles
from basingrid.plans import publishing, quality
from basingrid.sources.tables import SCHEMAS, read_table
from basingrid.sources.versions import VersionedTable
from tests.support import (
    add_parquet_file,
    create_arrow_table,
    create_df,
    collect_sorted_rows,
    tile,
    write_tables,
)

# (layer, leading values of a 100-cell tile, expected layer severity, expected tile verdict)
CASES = [
    ("twi", [-1, 40], "ok", "ok"),
    ("twi", [-1.5] * 100, "warning", "warning"),
    ("twi", [nan], "error", "missing_values"),
    ("twi", [0] * 50, "ok", "ok"),
    ("twi", [0] * 51, "warning", "ok"),
    ("twi", [1] * 101, "ok", "bad_array"),
    ("geofloodindex_nonlocal", [20.5], "warning", "warning"),
    ("finalelevationstream_local", [-1], "warning", "warning"),
    ("finalelevationstream_local", [-1, -1], "error", "out_of_range"),
    ("distancestream_local", [10_001], "warning", "warning"),
    ("distancestream_nonlocal", [-1], "error", "out_of_range"),
    ("finalcontribarea_local", [20_000_002.0], "warning", "warning"),
    ("finalcontribarea_local", [-1], "error", "out_of_range"),
    ("heatmap_fluvial", [0] * 99 + [None], "warning", "ok"),
    ("heatmap_pluvial", [None] * 99, "ok", "ok"),
]


def test_rules_trigger_just_beyond_thresholds(spark):
    rows = [
        tile(
            str(i),
            dims=(10, 10),
            **{layer: leading_values + [1] * (100 - len(leading_values))},
        )
        for i, (layer, leading_values, *_) in enumerate(CASES)
    ]
    tiles_df = create_df(spark, rows, "terrain_tiles")
    severities = {
        row[:2]: row.severity for row in validation.check_layers(tiles_df).collect()
    }
    verdicts = dict(
        collect_sorted_rows(
            validation.compute_tile_verdicts(tiles_df, ["huc"]), "huc", "verdict"
        )
    )
    assert [
        (layer, leading_values, severities[str(i), layer], verdicts[str(i)])
        for i, (layer, leading_values, *_) in enumerate(CASES)
    ] == CASES


def test_buffer_cells_are_not_counted_as_missing(spark):
    tiles_df = create_df(
        spark,
        [tile("a", **dict.fromkeys(TILE_LAYERS, [1, None, nan, 1]))],
        "terrain_tiles",
    )
    assert set(
        collect_sorted_rows(validation.check_layers(tiles_df), "n_cells", "severity")
    ) == {(2, "ok")}


def test_strict_mode_fails_on_errors_but_only_logs_warnings(
    spark, tmp_path, output, caplog
):
    outliers_dir = write_tables(
        tmp_path / "unusual", terrain_tiles=[tile("a", twi=[50] * 4)]
    )
    quality.validate_feature_tiles(spark, outliers_dir, output, strict=True)
    assert "1 warnings" in caplog.text
    missing_values_dir = write_tables(
        tmp_path / "holed", terrain_tiles=[tile("a", twi=[1])]
    )
    with pytest.raises(validation.ValidationError, match='"layer":"twi"'):
        quality.validate_feature_tiles(spark, missing_values_dir, output, strict=True)
    assert VersionedTable(spark, f"{output}/report").versions() == [0, 1]


@pytest.mark.parametrize(
    "job", [quality.validate_feature_tiles, publishing.publish_tile_table]
)
def test_layer_type_mismatch_fails_fast(spark, tmp_path, job):
    schema = SCHEMAS["terrain_tiles"].replace("`twi` array<float>", "twi array<double>")
    add_parquet_file(tmp_path, "terrain_tiles", create_arrow_table([tile("a")], schema))
    with pytest.raises(TypeError, match="twi is array<double>, not array<float>"):
        job(spark, str(tmp_path))


def test_type_check_reports_column_types_and_invalid_values(spark):
    rows = [(1, "2", 0), (nan, "wet", 2), (None, None, 1)]
    expected_types = {"a": "float", "b": "float", "c": "float", "label": "int"}
    report_df = validation.check_types(
        create_df(spark, rows, "a float, b string, label int"), expected_types
    )
    assert collect_sorted_rows(report_df.drop("expected_type", "n_checked")) == [
        ("a", "float", 1, 1, "warning"),
        ("b", "string", 1, 1, "error"),
        ("c", "absent", 3, 0, "error"),
        ("label", "int", 0, 1, "warning"),
    ]


def test_string_label_fails_strict_type_check(spark, tiny_dir):
    with pytest.raises(validation.ValidationError, match="label"):
        quality.check_feature_types(spark, tiny_dir, strict=True)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    cells = explode_tiles(
        read_table(spark, data_dir, "terrain_tiles"), TILE_LAYERS
    ).toPandas()
    estimates = quality.layer_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == 9 * cells.huc.str[:2].nunique()
    for region, layer, n_values, *quantiles in estimates:
        values = cells[layer][cells.huc.str.startswith(region)].dropna()
        assert n_values == len(values)
        for rank, estimate in zip((0.01, 0.5, 0.99), quantiles):
            assert (values < estimate).sum() <= (rank + 0.002) * n_values + 1
            assert (values <= estimate).sum() >= (rank - 0.002) * n_values - 1
