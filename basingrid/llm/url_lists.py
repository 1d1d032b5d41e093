"""Filter captures against the blocklists and allowlists in effect at fetch time.

Lists change as domains are sold, cleaned up or taken over. Applying today's list to an old crawl
drops good pages and keeps bad ones, so the lists are stored as effective-dated entries:

    (list_name, pattern, action, effective_at, expires_at)

An ``action`` is ``block``, ``allow`` or ``remove``. A ``pattern`` is a host, which also matches
its subdomains, and an optional path, which also matches its subpaths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basingrid.llm.expressions import unpack_row, pack_row
from basingrid.operators.joins import adaptive_join
from basingrid.workspace import materialize

# In ascending priority. Breaks ties between a rule's entries with the same timestamp, and between
# equally specific rules.
ACTIONS = ("remove", "allow", "block")

_RULE_KEY = ["key", "list_name"]
_CAPTURE_KEY = ["url", "fetched_at"]

# Optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = (
    r"(?is)^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"
)


def _parse_url(url_col: str) -> dict[str, Column]:
    """Split a URL into lowercase host labels and decoded path segments, dropping empty ones."""
    host, path = (
        F.regexp_extract(F.translate(url_col, "\\", "/"), _URL_PATTERN, group)
        for group in (1, 2)
    )
    decoded_path = F.coalesce(F.try_url_decode(path), path)
    return {
        "labels": F.array_remove(F.split(F.lower(host), r"\."), ""),
        "segments": F.array_remove(F.split(F.rtrim(decoded_path), "/"), ""),
    }


def _build_lookup_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame, era_days: float = 30) -> DataFrame:
    """Build the intervals during which each rule (a list's normalised pattern) blocks or allows.

    An entry is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is the
    earlier of its expiry and the rule's next entry, or null if there is neither. Entries without a
    host, a date or a known action are dropped. A null list name becomes the empty string.

    A rule's history is partitioned into eras. Each era starts at the rule's first entry in a time
    bucket of ``era_days`` and ends where the next era starts. An interval never extends beyond its
    ``era``, and no task sorts more than one era of a rule or the list of era start times.
    """
    action_rank = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    entry_priority = F.struct(
        action_rank, F.isnull("expires_at"), "expires_at", "action"
    )
    changes = materialize(
        entries.select(
            _build_lookup_key(**_parse_url("pattern")).alias("key"),
            F.coalesce("list_name", F.lit("")).alias("list_name"),
            F.col("effective_at").cast("timestamp").alias("valid_from"),
            F.col("expires_at").cast("timestamp"),
            "action",
        )
        .filter(
            (action_rank > 0)
            & F.col("valid_from").isNotNull()
            & F.col("key").rlike("^[^/]")
        )
        .groupBy(*_RULE_KEY, "valid_from")
        .agg(F.max(entry_priority).alias("entry"))
        .withColumn(
            "stretch", F.floor(F.unix_seconds("valid_from") / (86_400 * era_days))
        )
    )
    eras = (
        changes.groupBy(*_RULE_KEY, "stretch")
        .agg(F.min("valid_from").alias("era"))
        .withColumn(
            "next_era",
            F.lead("era").over(Window.partitionBy(*_RULE_KEY).orderBy("era")),
        )
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY, "stretch").orderBy("valid_from")
    )
    return (
        changes.join(eras.hint("merge"), [*_RULE_KEY, "stretch"])
        .withColumn(
            "valid_to", F.least(next_valid_from, "next_era", "entry.expires_at")
        )
        .filter("entry.action != 'remove' and (valid_to > valid_from) is not false")
        .select(*_RULE_KEY, "entry.action", "valid_from", "valid_to", "era")
    )


def _explode_lookup_keys(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into every ``key`` that could match it, up to the maximum rule depth."""
    return (
        captures.withColumns(_parse_url("url"))
        .filter("size(labels) > 0 and fetched_at is not null")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_labels}))) as n_labels"
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(size(segments), {max_segments}))) as depth"
        )
        .select(
            *_CAPTURE_KEY,
            "n_labels",
            "depth",
            _build_lookup_key(
                F.expr("slice(labels, -n_labels, n_labels)"),
                F.expr("slice(segments, 1, depth)"),
            ).alias("key"),
        )
    )


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, era_days: float = 30
) -> DataFrame:
    """Flag whether each capture's ``url`` was ``blocked`` at its ``fetched_at`` time.

    Among the rules in effect, precedence goes to the longest host, then the longest path, then
    block over allow. The selected rule is reported in ``rule``, ``list_name`` and ``listed_at``.
    Captures with no matching rule, no host or no timestamp are not blocked. All input rows are
    preserved, including duplicates.

    The as-of join runs in two steps: first find the era of each matching rule, then the interval
    within that era. This avoids joining a capture to a rule's full history.
    """
    intervals = materialize(build_validity_intervals(entries, era_days))
    max_depths = intervals.selectExpr(
        r"coalesce(max(size(split(substring_index(key, '/', 1), r'\.'))), 1)",
        "coalesce(max(size(split(key, '/'))) - 1, 0)",
    ).first()
    era_starts = intervals.groupBy(*_RULE_KEY).agg(F.collect_set("era").alias("eras"))
    lookup_keys = _explode_lookup_keys(captures.select(*_CAPTURE_KEY), *max_depths)
    era_matches = adaptive_join(
        lookup_keys, era_starts, ["key"], "inner", spread_by=_CAPTURE_KEY
    ).withColumn("era", F.expr("array_max(filter(eras, start -> start <= fetched_at))"))
    precedence = F.struct(
        "n_labels",
        "depth",
        F.expr("action = 'block' as blocked"),
        F.col("valid_from").alias("listed_at"),
        "list_name",
        F.col("key").alias("rule"),
    )
    best_matches = (
        adaptive_join(
            era_matches, intervals, [*_RULE_KEY, "era"], "inner", spread_by=_CAPTURE_KEY
        )
        .filter("valid_from <= fetched_at and (fetched_at < valid_to) is not false")
        .groupBy(*_CAPTURE_KEY)
        .agg(F.max(precedence).alias("verdict"))
    )
    # Cast the row to a string before hashing, because Spark cannot hash map columns.
    packed = captures.select(*_CAPTURE_KEY, pack_row(captures)).selectExpr(
        "*", "hash(string(row)) mark"
    )
    flagged = adaptive_join(
        packed, best_matches, _CAPTURE_KEY, "left", spread_by=["mark"]
    )
    flagged = flagged.select("row", "verdict.*").fillna({"blocked": False})
    return unpack_row(flagged, "blocked", "rule", "list_name", "listed_at")
