"""Mix data sources to target weights using hierarchical token budgets.

Documents belong to the leaves of a hierarchy such as domain, language, source. The token budget is
allocated top-down in proportion to the weights. A node's shortfall is redistributed to its
siblings, and moves up a level only if the siblings cannot cover it. A small source is therefore
supplemented from the same language before any budget shifts to another language.

Each leaf then samples its documents in a seeded order, over as many epochs as its quota requires.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.scaling.lookup import Lookup
from tripyard.scaling.windows import with_running_sum
from tripyard.sources.scratch import materialize

# Each leaf's running sum is computed in parallel over 2**10 range buckets of the sort key.
_RANGE_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a label column and the relative weights of sibling labels.

    Unlisted and null labels use the ``default`` weight. A weight of 0 excludes the branch.
    """

    label: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, label: Column) -> Column:
        """Look up a label's weight, falling back to ``default``."""
        labels = F.lit(list(self.weights)).cast("array<string>")
        weights = F.lit(list(map(float, self.weights.values()))).cast("array<double>")
        configured_weight = F.try_element_at(F.map_from_arrays(labels, weights), label)
        return F.coalesce(configured_weight, F.lit(float(self.default)))


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words to approximate the token count without a tokenizer."""
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_sources(
    documents_df: DataFrame,
    levels: Sequence[MixtureLevel],
    token_count: Column,
    token_budget: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``epoch`` and ``n_tokens``.

    The budget is ``token_budget`` if set, otherwise ``corpus_share`` of the total ``token_count``.
    Each leaf is capped at ``max_epochs`` epochs, even if that leaves budget unused. The document
    that reaches a leaf's quota is included in full, so no text is truncated. Texts are not
    shuffled: each leaf's cutoff is computed on a narrow table and used to filter them in place.

    Null is treated as a regular label. Documents with a null or zero token count are never sampled.
    Rows with equal ``key_columns`` share a sort key and are sampled together. Existing ``epoch``
    and ``n_tokens`` columns are overwritten.
    """
    keyed_df = documents_df.select(
        F.array(*(_as_label(level.label) for level in levels)).alias("path"),
        F.xxhash64(F.lit(seed), *key_columns).alias("identity"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens"),
        F.struct("*").alias("row"),
    )
    token_counts_df = materialize(
        keyed_df.groupBy("path", "identity").agg(F.sum("tokens").alias("tokens"))
    )
    leaves_df = materialize(
        token_counts_df.groupBy("path").agg(F.sum("tokens").alias("supply"))
    )
    if token_budget is None:
        token_budget = round(
            corpus_share * (leaves_df.agg(F.sum("supply")).first()[0] or 0)
        )
    quotas_df = allocate_token_budget(leaves_df, levels, token_budget, max_epochs)
    plan_df = materialize(
        quotas_df.selectExpr(
            "path", "int(quota DIV supply) AS full_epochs", "quota % supply AS rest"
        )
    )

    sort_key = F.xxhash64("identity", "full_epochs")
    partial_epoch_df = (
        Lookup(plan_df.where("rest > 0"), ["path"])
        .join(token_counts_df)
        .withColumn("place", sort_key)
    )
    range_bucket = F.shiftright("place", 64 - _RANGE_BUCKET_BITS)
    running_sum_df = with_running_sum(
        partial_epoch_df, ["path"], "place", range_bucket, F.col("tokens"), "so_far"
    )
    cutoffs_df = (
        running_sum_df.where("so_far - tokens < rest")
        .groupBy("path")
        .agg(F.max("place").alias("stop"))
    )
    plan_df = materialize(plan_df.join(cutoffs_df, "path", "left"))

    joined_df = Lookup(plan_df, ["path"]).join(keyed_df, spread_by=["identity"])
    n_epochs = F.col("full_epochs") + F.when(sort_key <= F.col("stop"), 1).otherwise(0)
    epochs = F.when(
        (n_epochs > 0) & (F.col("tokens") > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    sampled_df = joined_df.withColumn("epoch", F.explode(epochs))
    output_row = (
        F.col("row")
        .withField("n_tokens", F.col("tokens"))
        .withField("epoch", F.col("epoch"))
    )
    return sampled_df.select(output_row.alias("row")).select("row.*")


def allocate_token_budget(
    leaves_df: DataFrame,
    levels: Sequence[MixtureLevel],
    token_budget: int,
    max_epochs: float,
) -> DataFrame:
    """Add an integer token ``quota`` to each leaf (``path``, ``supply``).

    Leaves with no capacity, or with a zero weight at any level, are dropped.
    """
    weights = [
        level.weight_of(F.get("path", depth)) for depth, level in enumerate(levels)
    ]
    leaves_df = leaves_df.withColumn(
        "capacity", F.floor(F.col("supply") * float(max_epochs))
    )
    leaves_df = leaves_df.where(F.least("capacity", *weights) > 0)
    quotas_df = None
    for depth, weight in enumerate(weights):
        children_df = (
            leaves_df.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum(F.col("capacity").cast("double")).alias("capacity"))
            .withColumns({"weight": weight, "parent": F.slice("path", 1, depth)})
        )
        if quotas_df is None:
            children_df = children_df.withColumn("budget", F.lit(float(token_budget)))
        else:
            children_df = children_df.join(quotas_df.toDF("parent", "budget"), "parent")
        quotas_df = _allocate_among_siblings(children_df)
    return leaves_df.join(quotas_df, "path").selectExpr(
        "path", "supply", "bigint(round(quota)) AS quota"
    )


def _allocate_among_siblings(children_df: DataFrame) -> DataFrame:
    """Split each parent's budget by weight, capping each child at its capacity (water-filling).

    Order the children by capacity per unit weight. For each prefix, assume it is saturated and
    divide the remaining budget among the rest. Every prefix gives a lower bound on the true quota
    per unit weight and the correct prefix gives it exactly, so take the maximum.
    """
    sibling_window = Window.partitionBy("parent")
    sort_keys = [F.col("capacity") / F.col("weight"), F.col("path")]
    prefix_window = sibling_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = sibling_window.orderBy(*map(F.desc, sort_keys)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_budget = F.col("budget") - F.zeroifnull(
        F.sum("capacity").over(prefix_window)
    )
    bounds_df = children_df.withColumn(
        "per_weight", remaining_budget / F.sum("weight").over(suffix_window)
    )
    fair_share = F.greatest(
        F.max("per_weight").over(sibling_window), F.lit(0.0)
    ) * F.col("weight")
    return bounds_df.select("path", F.least("capacity", fair_share).alias("quota"))


def _as_label(label: Column | str) -> Column:
    return (F.col(label) if isinstance(label, str) else label).cast("string")
