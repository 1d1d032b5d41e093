"""Test point-in-time URL blocklist matching with fixed cases and a replay of random histories."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from basingrid.llm.url_lists import flag_blocked_captures, build_validity_intervals
from basingrid.operators import joins
from tests.llm.samples import assert_no_python_udfs
from tests.support import create_df, collect_sorted_rows

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"


def day(number):
    return (
        None if number is None else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(number)
    )


def to_epoch_days(column):
    return F.unix_seconds(column) / 86_400


def create_entries_df(spark, entries):
    return create_df(
        spark, [(*entry[:3], *map(day, entry[3:])) for entry in entries], ENTRIES_SCHEMA
    )


def create_captures_df(spark, captures):
    rows = [(n, url, day(fetch_day)) for n, (url, fetch_day, *_) in enumerate(captures)]
    return create_df(spark, rows, "n int, url string, fetched_at timestamp")


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "Example.com.", "block", 10, None),
        ("a", "http://example.com/", "remove", 20, None),
        ("a", "example.com", "allow", 100, 500),
        ("a", "example.com", "block", 100, 150),
        ("a", "example.com", "block", 100, 150),
        ("a", "example.com", "allow", 200, 900),
        ("a", "example.com", "block", 300, None),
        (None, "example.com", "block", 15, 15),
        (None, "example.com/x", "block", 15, None),
        *[("a", pattern, "block", 1, None) for pattern in (None, "", "/path")],
        *[("a", "example.com", action, 12, None) for action in (None, "other")],
        ("a", "example.com", "block", None, None),
    ]
    intervals_df = build_validity_intervals(create_entries_df(spark, entries))
    assert collect_sorted_rows(
        intervals_df,
        "list_name",
        "key",
        to_epoch_days("valid_from"),
        to_epoch_days("valid_to"),
        "action",
    ) == [
        ("", "example.com/x", 15, None, "block"),
        ("a", "example.com", 10, 20, "block"),
        ("a", "example.com", 100, 150, "block"),
        ("a", "example.com", 200, 300, "allow"),
        ("a", "example.com", 300, None, "block"),
    ]


def test_applies_most_specific_active_rule_to_edge_case_captures(spark):
    entries = [
        ("spam", "bad.example", "block", 10, None),
        ("spam", "bad.example", "remove", 90, None),
        ("appeals", "bad.example/Help", "allow", 50, None),
        ("spam", "[2001:db8::1]", "block", 0, None),
    ]
    cases = [
        ("http://bad.example", 9.999, False, None),
        ("http://bad.example", 10, True, "bad.example"),
        ("http://bad.example", 90, False, None),
        (" HTTPS://me:pw@WWW.Bad.Example.:8080?q=/Help", 60, True, "bad.example"),
        ("bad.example:81/Help/more#top", 60, False, "bad.example/Help"),
        ("http://bad.example//%48elp", 60, False, "bad.example/Help"),
        ("http://bad.example/Help", 40, True, "bad.example"),
        ("http://bad.example/Helper/100%", 60, True, "bad.example"),
        (
            "http://" + "a." * 5000 + "bad.example" + "/b" * 50_000,
            60,
            True,
            "bad.example",
        ),
        ("http://[2001:DB8::1]:80/", 60, True, "[2001:db8::1]"),
        ("http://notbad.example", 60, False, None),
        ("http://bad.example@good.example/bad.example", 60, False, None),
        ("http://bad.example", None, False, None),
        ("", 60, False, None),
        (None, 60, False, None),
    ]
    captures_df = create_captures_df(spark, cases).withColumns(
        {"key": F.lit("k"), "blocked": F.lit("theirs")}
    )
    flagged_df = flag_blocked_captures(
        captures_df.union(captures_df), create_entries_df(spark, entries)
    )
    actual = collect_sorted_rows(flagged_df, "n", "blocked", "rule", "key")
    assert (
        actual[::2] == actual[1::2] == [(n, *c[2:], "k") for n, c in enumerate(cases)]
    )
    assert_no_python_udfs(flagged_df)


def reference_is_blocked(url, fetched_at, entries):
    host, _, path = url.partition("/")
    latest_actions = {}
    for list_name, pattern, action, effective_at, expires_at in sorted(
        entries, key=lambda entry: entry[3]
    ):
        if effective_at <= fetched_at:
            latest_actions[list_name, pattern] = (
                action if expires_at is None or fetched_at < expires_at else "remove"
            )
    matching_rules = [
        (len(pattern.partition("/")[0]), len(pattern), action == "block")
        for (_, pattern), action in latest_actions.items()
        if action != "remove"
        and f".{host}".endswith("." + pattern.partition("/")[0])
        and pattern.partition("/")[2] in ("", path)
    ]
    return max(matching_rules, default=[False])[-1]


@pytest.mark.parametrize("era_days, broadcast_rows", [(30, 500_000), (3, 0)])
def test_random_histories_match_reference(spark, monkeypatch, era_days, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(era_days)
    urls = [
        host + path
        for host in ("a.example", "w.a.example", "b.example")
        for path in ("", "/p")
    ]
    actions = ("block", "allow", "remove")
    entries = [
        (
            rng.choice("xy"),
            rng.choice(urls),
            rng.choice(actions),
            n,
            rng.choice([None, n + 9]),
        )
        for n in rng.sample(range(-50, 400), 150)
    ]
    captures = [(rng.choice(urls), rng.randrange(-60, 420)) for _ in range(1500)]
    flagged_df = flag_blocked_captures(
        create_captures_df(spark, captures), create_entries_df(spark, entries), era_days
    )
    expected = [
        (n, reference_is_blocked(*capture, entries))
        for n, capture in enumerate(captures)
    ]
    assert collect_sorted_rows(flagged_df, "n", "blocked") == expected


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    single_capture_df = create_captures_df(spark, [("a.example", 1)])
    empty_df = create_captures_df(spark, [])
    assert collect_sorted_rows(
        flag_blocked_captures(single_capture_df, create_entries_df(spark, [])),
        "blocked",
    ) == [(False,)]
    assert flag_blocked_captures(
        empty_df, create_entries_df(spark, [("x", "a.example", "block", 0, None)])
    ).isEmpty()
