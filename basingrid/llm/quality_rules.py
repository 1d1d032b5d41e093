"""Quality filtering with a decision list learned from labelled documents.

Sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995) learns one rule at a time. A rule is a
conjunction of thresholds on text statistics, grown on two thirds of the examples and pruned on
the rest. The examples it covers are then removed. The final list compiles to a single SQL ``CASE``
expression, which can be inspected, stored and applied without this package.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.functions.values import quoted
from basingrid.llm.expressions import unpack_row, pack_row
from basingrid.llm.learning import sample_labelled_docs
from basingrid.llm.text_statistics import COUNT_COLUMNS, MEASURE_COLUMNS, describe_texts
from basingrid.llm.texts import map_slices, text_or_empty
from basingrid.schemas import build_columns_ddl

# Rejects texts that are too short or over 30% repeated passages, regardless of the learned rules.
BASE_RULE_SQL = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (statistics[self.statistic] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. The first match is the rejection reason."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def to_sql(self) -> str:
        """Return a SQL expression for the text of the first matching rule, or null if none match."""
        predicates = [" and ".join(map(str, rule)) for rule in self.rules]
        branches = " ".join(
            f"when {predicate} then '{predicate}'" for predicate in predicates
        )
        return f"case {branches} end" if branches else "cast(null as string)"


def _round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest digits near the midpoint, to keep rules readable."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 8),
        float(low),
    )


def _find_best_condition(
    statistics: Statistics, is_bad: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Return the condition with the highest information gain, breaking ties by the widest gap."""
    n_rows, n_bad = mask.sum(), is_bad[mask].sum()
    best_condition, best_score = None, (1e-9, 0.0)
    for name, column in statistics.items():
        values, value_indices = np.unique(column[mask], return_inverse=True)
        if len(values) < 2:
            continue
        n_below = np.cumsum(np.bincount(value_indices))[:-1]
        n_bad_below = np.cumsum(np.bincount(value_indices, is_bad[mask]))[:-1]
        gaps = np.diff(values) / column[mask].std()
        side_counts = {
            False: (n_bad_below, n_below),
            True: (n_bad - n_bad_below, n_rows - n_below),
        }
        for above, (n_bad_covered, n_covered) in side_counts.items():
            gains = n_bad_covered * np.log(
                np.maximum(n_bad_covered, 1) * n_rows / (n_covered * n_bad)
            )
            split = np.lexsort((gaps, gains))[-1]
            if (gains[split], gaps[split]) > best_score:
                best_score = gains[split], gaps[split]
                best_condition = Condition(
                    name, above, _round_threshold(values[split], values[split + 1])
                )
    return best_condition


def _grow_rule(
    statistics: Statistics, is_bad: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    rule = []
    while is_bad[mask].any() and (
        condition := _find_best_condition(statistics, is_bad, mask)
    ):
        rule.append(condition)
        mask = mask & condition.holds(statistics)
    return rule


def _prune_rule(
    rule: list[Condition], statistics: Statistics, is_bad: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Return the shortest prefix of the rule with the best precision on held-out examples."""
    precisions = []
    for condition in rule:
        mask = mask & condition.holds(statistics)
        precisions.append((is_bad[mask].sum() + 1) / (mask.sum() + 2))
    return rule[: np.argmax(precisions) + 1] if rule else rule


def learn_decision_list(
    statistics: Statistics,
    is_bad: np.ndarray,
    *,
    min_precision: float = 0.8,
    min_support: int = 2,
    patience: int = 3,
    seed: int = 1,
) -> DecisionList:
    """Learn rules that cover the examples flagged by ``is_bad``.

    Each rule must cover at least ``min_support`` bad examples that no earlier rule covers, with a
    precision of at least ``min_precision``. The search stops after ``patience`` consecutive
    grow/prune splits yield no such rule.
    """
    rng = np.random.default_rng(seed)
    rules = []
    remaining = np.ones(len(is_bad), bool)
    n_failures = 0
    while n_failures < patience and is_bad[remaining].sum() >= min_support:
        grow_mask = rng.random(len(is_bad)) < 2 / 3
        rule = _grow_rule(statistics, is_bad, remaining & grow_mask)
        rule = _prune_rule(rule, statistics, is_bad, remaining & ~grow_mask)
        covered = np.logical_and.reduce(
            [remaining, *(cond.holds(statistics) for cond in rule)]
        )
        passes_holdout = (
            2 * is_bad[covered & ~grow_mask].sum() > (covered & ~grow_mask).sum()
        )
        min_bad_covered = max(min_support, min_precision * covered.sum())
        if rule and passes_holdout and is_bad[covered].sum() >= min_bad_covered:
            rules.append(tuple(rule))
            remaining, n_failures = remaining & ~covered, 0
        else:
            n_failures += 1
    return DecisionList(tuple(rules))


def add_text_statistics(
    docs: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns plus statistics over each full text and a ``base_failed`` flag."""
    schema = f"{build_columns_ddl(COUNT_COLUMNS, 'bigint')}, {build_columns_ddl(MEASURE_COLUMNS, 'double')}"
    stats_df = map_slices(docs, describe_texts, [text_or_empty()], schema, keep=keep)
    return stats_df.withColumn("base_failed", F.expr(BASE_RULE_SQL))


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_labelled: int = 20_000
) -> DecisionList:
    """Learn rejection rules from ``labels(doc_id, label)``, where 0 marks a bad document.

    Samples at most ``max_labelled`` documents, then excludes those the base rule already rejects.
    The decision list is empty unless there are both good and bad examples.
    """
    sample_df = add_text_statistics(
        sample_labelled_docs(docs, labels, max_labelled), ["label"]
    )
    examples = (
        sample_df.filter("not base_failed").select("label", *MEASURE_COLUMNS).toArrow()
    )
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    statistics = {name: examples[name].to_numpy() for name in MEASURE_COLUMNS}
    return learn_decision_list(statistics, examples["label"].to_numpy() == 0)


def judge_quality(
    docs: DataFrame, rules: DecisionList, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return ``add_text_statistics`` output plus a ``kept`` flag and a ``rejected_by`` reason.

    The result depends only on each row's text, so duplicate rows get the same result. Null and
    empty texts have no words and therefore fail the base rule. Requires no shuffle.
    """
    reason = F.when(F.col("base_failed"), BASE_RULE_SQL).otherwise(
        F.expr(rules.to_sql())
    )
    return add_text_statistics(docs, keep).withColumns(
        {"kept": reason.isNull(), "rejected_by": reason}
    )


def drop_rejected(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all their columns unchanged."""
    evaluated_df = judge_quality(
        docs.select("text", pack_row(docs.drop("text"))), rules
    )
    return unpack_row(evaluated_df.filter("kept"), "text").select(
        *map(quoted, docs.columns)
    )
