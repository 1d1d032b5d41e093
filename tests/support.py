"""Test helpers for building small input tables and comparing job results with reference SQL."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from basingrid.layers import TILE_LAYERS
from basingrid.schemas import as_arrow
from basingrid.sources.tables import SCHEMAS, table_path
from basingrid.sources.versions import VersionedTable
from basingrid.statements import build_job_sql


def create_arrow_table(rows, schema):
    """Build an Arrow table from tuples or partial dicts, given a schema or a table name."""
    arrow_schema = as_arrow(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def add_parquet_file(data_dir, name, table):
    """Add one Parquet file to a table's directory, simulating a file arriving in a stream."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(data_dir, fallback_dir=None, **tables):
    """Write the given tables; copy the rest from ``fallback_dir`` if set, else write them empty."""
    for name in SCHEMAS:
        if name in tables or fallback_dir is None:
            add_parquet_file(
                data_dir, name, create_arrow_table(tables.get(name, []), name)
            )
        else:
            add_parquet_file(
                data_dir, name, pq.read_table(table_path(fallback_dir, name))
            )
    return str(data_dir)


def tile(huc, idx_0=0, idx_1=0, dims=(2, 2), fill=1.0, stride=None, **columns):
    """Build a tile row of 0.001-degree cells, with every layer set to ``fill`` unless overridden."""
    (height, width), (row_stride, col_stride) = dims, stride or dims
    north = 40 - idx_0 * row_stride / 1000
    west = -90 + idx_1 * col_stride / 1000
    return {
        "huc": huc,
        "idx_0": idx_0,
        "idx_1": idx_1,
        "dims": list(dims),
        "lat": [north - height / 1000, north],
        "lon": [west, west + width / 1000],
        "crs": "EPSG:4326",
        **dict.fromkeys(TILE_LAYERS, [fill] * (height * width)),
        **columns,
    }


def make_registry_row(name, version=1, **columns):
    """Build a registry row for a model whose margin equals the cell's ``twi`` value."""
    terms = [{"factors": ["twi"], "center": 0, "spread": 1, "weight": 1}]
    return (
        dict(name=name, version=version, intercept=0, threshold=0.5, terms=terms)
        | columns
    )


def _standardized_terms(model, cells):
    products = [
        cells[list(term.factors)].to_numpy(float).prod(axis=1) for term in model.terms
    ]
    return np.array(
        [(p - term.center) / term.spread for p, term in zip(products, model.terms)]
    )


def chances(model, cells):
    """Compute reference probabilities for a pandas DataFrame from the model's logistic formula."""
    weights = [term.weight for term in model.terms]
    margins = model.intercept + weights @ _standardized_terms(model, cells)
    return np.exp(-np.logaddexp(0, -margins))


def assert_is_optimal(model, cells, reg_param, elastic_net=0.8):
    """Assert that the coefficients meet the optimality conditions of the penalised log-loss."""
    residuals = chances(model, cells) - cells.label.to_numpy()
    weights = np.array([term.weight for term in model.terms])
    gradients = _standardized_terms(model, cells) @ residuals / len(cells)
    gradients += reg_param * (
        (1 - elastic_net) * weights + elastic_net * np.sign(weights)
    )
    assert abs(residuals.mean()) < 1e-5
    assert np.all(np.abs(gradients) < 1e-5 + reg_param * elastic_net * (weights == 0))


def reference_roc_auc(scores, labels):
    """Compute ROC AUC as the fraction of correctly ranked positive/negative pairs; ties count half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels, bool)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def reference_pr_auc(scores, labels):
    """Compute precision-recall AUC by the trapezoidal rule, thresholding at every distinct score."""
    scores = np.asarray(scores)
    labels = np.asarray(labels, bool)
    predictions = scores >= np.unique(scores)[::-1, None]
    true_positives = (predictions & labels).sum(axis=1)
    precision = true_positives / predictions.sum(axis=1)
    recall = true_positives / labels.sum()
    return np.trapezoid([precision[0], *precision], [0, *recall])


def stored(spark, output_dir, name):
    """Read the latest version of a table that a job wrote as a full snapshot."""
    return VersionedTable(spark, f"{output_dir}/{name}").read()


def query_tables(sql, data_dir):
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(str(data_dir), name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table):
    """Sort rows by non-float scalar columns, then floats, then each float list's first element."""
    exact_keys, float_keys, list_keys = [], [], []
    for column in table.columns:
        if pa.types.is_floating(column.type):
            float_keys.append(column.cast(pa.float32(), safe=False))
        elif not pa.types.is_list(column.type):
            exact_keys.append(column)
        elif pa.types.is_floating(column.type.value_type):
            first_elements = [
                values[0] if values else None
                for values in pc.list_slice(column, 0, 1).to_pylist()
            ]
            list_keys.append(pa.array(first_elements, pa.float32()))
    sort_keys = pa.table(
        {
            str(index): key
            for index, key in enumerate(exact_keys + float_keys + list_keys)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_values(name, actual, expected):
    if pa.types.is_timestamp(expected.type):
        actual = actual.cast(pa.int64())
        expected = expected.cast(pa.int64())
    assert (
        actual.type.id == expected.type.id
    ), f"{name} is {actual.type}, not {expected.type}"
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_list(expected.type):
        np.testing.assert_array_equal(
            actual.value_lengths(), expected.value_lengths(), name
        )
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(expected.type):
        tolerance = 1e-6 if expected.type == pa.float32() else 1e-7
        np.testing.assert_allclose(actual, expected, tolerance, 1e-11, err_msg=name)
    else:
        np.testing.assert_array_equal(actual, expected, name)


def assert_matches_sql(result_df, job, data_dir):
    """Assert that a job's result has the same columns, types and rows as its reference SQL."""
    actual = result_df.toArrow()
    expected = query_tables(build_job_sql(job), data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )
