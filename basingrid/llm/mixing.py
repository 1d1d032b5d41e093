"""Mix data sources to target weights over a hierarchy such as domain, language and source.

A node's token budget is split among its children by weight. A child that cannot supply its share
is capped at its capacity, and the shortfall is redistributed to its siblings. The shortfall only
propagates to the parent and its siblings once all children are exhausted. Each leaf then samples
its documents in seeded random order, over as many epochs as its budget requires.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basingrid.llm.expressions import unpack_row, pack_row
from basingrid.operators.joins import adaptive_join
from basingrid.workspace import materialize

UNKNOWN = "unknown"
WORD_COUNT_SQL = r"regexp_count(text, r'\S+')"

_SAMPLE_HASH_BITS = 62


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture.

    ``levels`` are SQL expressions that define a document's path in the hierarchy, top level first.
    ``weights`` maps node paths, such as ``web/en``, to weights relative to their siblings; ``*`` is
    a wildcard for leading path segments. Unlisted nodes default to weight 1, and weight 0 excludes
    a node. ``tokens`` is the SQL expression for a document's token count. The target size is
    ``total_tokens`` if set, otherwise ``share`` times the input token count. No document appears
    more than ``max_epochs`` times.
    """

    levels: Sequence[str]
    weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    tokens: str = WORD_COUNT_SQL
    seed: int = 1

    def __post_init__(self) -> None:
        amounts = [*self.weights.values(), self.total_tokens or 0, self.share]
        if (
            not self.levels
            or self.max_epochs < 1
            or not all(amount >= 0 for amount in amounts)
        ):
            raise ValueError(
                "A recipe needs a level, an epoch, and no negative weight or budget"
            )

    def placed(self) -> list[Column]:
        """Return the ``doc_id``, leaf ``path`` and ``n_tokens`` columns for a document."""
        segments = (
            F.coalesce(F.expr(level).cast("string"), F.lit(UNKNOWN))
            for level in self.levels
        )
        n_tokens = F.greatest(F.expr(self.tokens).cast("bigint"), F.lit(0))
        return [
            F.col("doc_id"),
            F.array(*segments).alias("path"),
            n_tokens.alias("n_tokens"),
        ]

    def weight(self, depth: int) -> Column:
        """Look up the weight of the node at ``path``, preferring the entry with fewest wildcards."""
        entries = {"": 1.0, **self.weights}.items()
        weight_map = F.create_map(
            *(F.lit(x) for path, weight in entries for x in (path, float(weight)))
        )
        lookup_keys = (
            F.concat(
                F.lit("*/" * n_wildcards),
                F.array_join(F.slice("path", n_wildcards + 1, depth), "/"),
            )
            for n_wildcards in range(depth)
        )
        return F.coalesce(
            *(F.try_element_at(weight_map, key) for key in lookup_keys), F.lit(1.0)
        )

    def draw(self, epoch: str) -> Column:
        """Return the seeded hash that determines a document's sampling order within an epoch."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), epoch, "doc_id"), 64 - _SAMPLE_HASH_BITS
        )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split ``to_share`` by water-filling: each node gets ``min(capacity, level * weight)``.

    Siblings saturate in order of capacity per weight. Each node yields a candidate level by
    assuming that exactly the preceding siblings are saturated; the true level is the maximum.
    Running totals are rounded instead of shares, so the integer budgets sum to the parent's.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = F.col("to_share") - F.zeroifnull(
        F.sum("capacity").over(preceding_window)
    )
    remaining_weight = F.sum("weight").over(sibling_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    return (
        nodes.withColumn(
            "level", remaining_budget / F.greatest(remaining_weight, "weight")
        )
        .withColumn(
            "exact",
            F.least("capacity", F.max("level").over(sibling_window) * F.col("weight")),
        )
        .withColumn(
            "so_far", F.round(F.sum("exact").over(cumulative_window)).cast("bigint")
        )
        .withColumn(
            "budget", F.col("so_far") - F.lag("so_far", default=0).over(ordered_window)
        )
        .select("path", F.least("budget", "capacity").alias("budget"))
    )


def plan_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute ``(path, n_docs, supply, budget)`` per leaf from the ``MixtureConfig.placed`` columns.

    The budgets sum to the target total, or to the leaves' combined capacity if that is smaller.
    """
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")
        )
    )
    total_tokens = config.total_tokens
    if total_tokens is None:
        total_tokens = round(
            config.share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )

    tiers = []
    nodes = leaves.select(
        "path", (F.col("supply") * config.max_epochs).alias("capacity")
    )
    for depth in range(len(config.levels), 0, -1):
        parent = F.slice("path", 1, depth - 1)
        tier = nodes.withColumns({"parent": parent, "weight": config.weight(depth)})
        tiers.append(tier := tier.filter("weight > 0"))
        nodes = tier.groupBy(parent.alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )

    budgets = _allocate_sibling_budgets(
        tiers.pop().withColumn("to_share", F.lit(total_tokens))
    )
    for tier in reversed(tiers):
        parent_budgets = budgets.toDF("parent", "to_share").hint("shuffle_hash")
        budgets = _allocate_sibling_budgets(tier.join(parent_budgets, "parent"))
    return leaves.join(budgets.hint("shuffle_hash"), "path", "left").fillna(
        {"budget": 0}
    )


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute ``last_draw``, the inclusive hash cutoff for each leaf's final partial epoch.

    To avoid sorting all n documents of a leaf, token counts are aggregated into about sqrt(n) hash
    range buckets, and only the bucket in which the budget runs out is sorted.
    """
    bucketed_docs = (
        adaptive_join(
            doc_sizes, plan.filter("rest > 0"), ["path"], "inner", spread_by=["doc_id"]
        )
        .withColumn("draw", config.draw("whole_epochs"))
        .withColumn(
            "part",
            F.expr(f"shiftright(draw, {_SAMPLE_HASH_BITS} - int(log2(n_docs) / 2))"),
        )
    )

    def sum_preceding_tokens(order_col: str) -> Column:
        window = Window.partitionBy("path").orderBy(order_col)
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    cutoff_buckets = (
        bucketed_docs.groupBy("path", "rest", "part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("unspent", F.col("rest") - sum_preceding_tokens("part"))
        .filter("unspent between 1 and n_tokens")
        .select("path", "part", "unspent")
    )
    midpoint_exceeds_budget = 2 * sum_preceding_tokens("draw") + F.col(
        "n_tokens"
    ) > 2 * F.col("unspent")
    return (
        adaptive_join(
            bucketed_docs,
            cutoff_buckets,
            ["path", "part"],
            "inner",
            spread_by=["doc_id"],
        )
        .groupBy("path", "unspent", "draw")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("refused", F.when(midpoint_exceeds_budget, F.col("draw")))
        .groupBy("path")
        .agg(F.coalesce(F.min("refused") - 1, F.max("draw")).alias("last_draw"))
    )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, epoch: str | None = "epoch"
) -> DataFrame:
    """Return one row per sampled document and epoch, with a zero-based index in column ``epoch``.

    Each leaf takes the prefix of its sampling order whose token count is closest to its budget, so
    the error is at most half a document. Sampling depends on IDs, token counts and the seed, not on
    row order. Null level values map to the ``unknown`` node. Documents with no tokens, such as null
    or empty texts, are never sampled. Rows in a leaf with the same ID, or a null ID, all count
    toward the budget and are sampled together. Only IDs and token counts are shuffled, unless there
    are too many leaves to broadcast.
    """
    doc_sizes = materialize(docs.select(*config.placed())).filter("n_tokens > 0")
    plan = materialize(
        plan_budgets(doc_sizes, config)
        .filter("budget > 0")
        .selectExpr(
            "path",
            "n_docs",
            "int(budget div supply) as whole_epochs",
            "budget % supply as rest",
        )
    )
    cutoffs = plan.join(
        _compute_sampling_cutoffs(doc_sizes, plan, config).hint("shuffle_hash"),
        "path",
        "left",
    )
    in_partial_epoch = F.zeroifnull(
        (config.draw("whole_epochs") <= F.col("last_draw")).cast("int")
    )
    n_copies = F.when(F.col("n_tokens") > 0, F.col("whole_epochs") + in_partial_epoch)
    packed_docs = docs.select(*config.placed(), pack_row(docs))
    sampled_docs = adaptive_join(
        packed_docs, cutoffs, ["path"], "inner", spread_by=["doc_id"]
    ).select("row", F.posexplode(F.array_repeat(F.lit(0), n_copies)))
    if epoch is None:
        return unpack_row(sampled_docs)
    return unpack_row(sampled_docs.withColumnRenamed("pos", epoch), epoch)
