"""Tests for parsing, routing and responding to scoring requests."""

import json

import pytest
from pyspark.sql import functions as F

from basingrid.functions.values import to_utc_date
from basingrid.operators.requests import deduplicate_requests, parse_requests
from basingrid.plans import publishing, serving
from basingrid.sources.tables import read_table
from basingrid.sources.versions import VersionedTable
from tests.support import (
    create_df,
    make_registry_row,
    collect_sorted_rows,
    tile,
    write_tables,
)


def body(runoff="2.3", huc='"007"', row="0", column="0"):
    return f'{{"Inputs": {{"runoff": {runoff}, "huc": {huc}, "row": {row}, "column": {column}}}}}'


def make_request_rows(bodies):
    return [
        {"request_id": request_id, "body": text}
        for request_id, text in enumerate(bodies)
    ]


def parsed(spark, bodies):
    requests_df = parse_requests(
        create_df(spark, make_request_rows(bodies), "score_requests")
    )
    return {
        text: row[4:]
        for text, row in zip(bodies, collect_sorted_rows(requests_df), strict=True)
    }


def test_parses_each_request_kind(spark):
    cases = {
        body(row="5", column="8"): ("score", 2.3, "007", 5, 8),
        body('"4.1"', row='"11"', column='"8"'): ("score", 4.1, "007", 11, 8),
        body("25e-1", '" "'): ("score", 2.5, " ", 0, 0),
        body("4", '""', row="-1"): ("basins", 4, "", -1, 0),
        body(row="-1", column="-1"): ("rows", 2.3, "007", -1, -1),
        body(column="-2147483648"): ("columns", 2.3, "007", 0, -(2**31)),
        json.dumps({"note": ["]"], **json.loads(body())}, indent=2): (
            "score",
            2.3,
            "007",
            0,
            0,
        ),
    }
    assert parsed(spark, cases) == cases


def test_flags_invalid_bodies_as_malformed(spark):
    # These request bodies are synthetic and deliberately malformed.
    bodies = [
        None,
        "null",
        "[]",
        f"[{body()}]",
        body() + " and more",
        body() + ", null] junk",
        body() + ",{}]",
        body() + ', {"Inputs": {"row": "0"}}]',
        body() + "," + body(),
        body().replace('"', "'"),
        body().lower(),
        '{"Inputs": 7}',
        '{"Inputs": [1]}',
        *(
            body(runoff=text)
            for text in ("NaN", '"NaN"', "1e999", '"heavy"', "true", "null", '"3f"')
        ),
        *(body(huc=text) for text in ("71200040505", "null", "true", '["007"]', "{}")),
        *(
            body(row=text)
            for text in ("1.0", "1e1", '"1.5"', "2147483648", '""', "[1]", "false")
        ),
        *(body()[:length] for length in range(len(body()))),
    ]
    assert parsed(spark, bodies) == dict.fromkeys(
        bodies, ("malformed", None, None, None, None)
    )


def test_routing_rounds_runoff_half_to_even_with_no_fallback_model(spark, tmp_path):
    runoffs = ["2.5", "3.5", "0.4", "3", "-2", "1e300"]
    models = [
        make_registry_row("Inundation_2_0", 9),
        make_registry_row("Inundation_2_0", 10),
        make_registry_row("Inundation_4_0"),
    ]
    input_dir = write_tables(
        tmp_path,
        score_requests=make_request_rows(map(body, runoffs)),
        model_registry=models,
    )
    routes = collect_sorted_rows(
        serving.route_requests(spark, input_dir), "request_id", "level", "model_version"
    )
    assert [route[1:] for route in routes] == [(2, 10), (4, 1), *[(None, None)] * 4]


def test_serves_requests_from_published_tile_store(spark, tmp_path, output):
    # The SQL injection attempt in the HUC code is synthetic test data.
    bodies = [
        body(),
        body(huc='""'),
        body(row="-1"),
        body(huc='"0 or 1=1"'),
        body("9"),
        "{",
    ]
    input_dir = write_tables(
        tmp_path,
        terrain_tiles=[tile("007", dims=(1, 2), twi=[0, 30]), tile("008", twi=None)],
        score_requests=make_request_rows(bodies) * 2,
        model_registry=[make_registry_row("Trial_2_0")],
    )
    publishing.publish_tile_table(spark, input_dir, output)
    responses_df = serving.answer_score_requests(
        spark, input_dir, output, prefix="Trial", tiles=f"{output}/tiles"
    )
    assert collect_sorted_rows(
        responses_df, "request_id", "answer", "n_choices", "prediction"
    ) == [
        (0, "score", None, [0, 1]),
        (1, "basins", 1, None),
        (2, "rows", 1, None),
        (3, "no_tile", None, None),
        (4, "no_model", None, None),
        (5, "malformed", None, None),
    ]
    assert collect_sorted_rows(
        VersionedTable(spark, f"{output}/responses", "json").read()
    ) == collect_sorted_rows(responses_df)
    assert collect_sorted_rows(
        VersionedTable(spark, f"{output}/basin_list", "json").read()
    ) == [("007",)]
    assert collect_sorted_rows(
        VersionedTable(spark, f"{output}/malformed_requests").read(), "body"
    ) == [("{",)]


def test_demand_estimates_are_close_to_exact_counts(spark, data_dir):
    requests_df = deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    distinct_keys = [["request_id"], ["huc", "idx_0", "idx_1"], ["huc"], ["caller_id"]]
    exact_counts_df = (
        requests_df.filter("kind = 'score'")
        .groupBy(to_utc_date("received_at"))
        .agg(*(F.count_distinct(*columns) for columns in distinct_keys))
    )
    assert collect_sorted_rows(serving.request_demand_approx(spark, data_dir)) == [
        (day, n_requests, *(pytest.approx(n, rel=0.03) for n in counts))
        for day, n_requests, *counts in collect_sorted_rows(exact_counts_df)
    ]
