"""Node clustering by iterative graph contraction.

In each iteration, a cluster may select a neighbour as its merge target. Chains of targets are
resolved to their roots by pointer jumping, and edges are remapped to the merged clusters. Every
cluster with a target is merged, so the graph shrinks geometrically regardless of its diameter.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.scaling.lookup import Lookup
from tripyard.sources.scratch import materialize

_HOPS_PER_JOB = 5


def merge_nodes(
    nodes: DataFrame, edges: DataFrame, select_targets: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return ``nodes`` with each node's final cluster ``leader``, and the edges between leaders.

    ``edges`` has columns ``node, other, weight`` and must list every edge in both directions; it is
    read more than once. ``select_targets`` maps the current edges to ``node, target`` rows, in
    which the only cycles allowed are mutual pairs. Merging stops when it returns no rows.
    """
    clusters = nodes.withColumn("leader", F.col("node"))
    while not (
        targets := Lookup(materialize(select_targets(edges)), ["node"])
    ).is_empty():
        roots = _resolve_roots(targets)
        clusters = _remap_nodes(clusters, "leader", roots)
        edges = _remap_nodes(_remap_nodes(edges, "node", roots), "other", roots)
        edges = materialize(
            edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
        )
    return materialize(clusters), edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign nodes the same ``leader`` if and only if a path connects them."""

    def select_min_hash_neighbour(current_edges: DataFrame) -> DataFrame:
        # Ordering by hash keeps target chains short even when node ids increase along a path.
        target = F.expr("min_by(other, struct(xxhash64(other), other)) AS target")
        return current_edges.where("node != other").groupBy("node").agg(target)

    components, _ = merge_nodes(nodes, edges, select_min_hash_neighbour)
    return components


def _resolve_roots(targets: Lookup) -> Lookup:
    """Resolve each target to its root by pointer jumping. The smaller of a mutual pair is root."""
    hop_cols = [f"hop_{i}" for i in range(_HOPS_PER_JOB + 1)]
    while True:
        paths = targets.table.withColumnRenamed("target", hop_cols[0])
        for prev_col, next_col in pairwise(hop_cols):
            paths = _remap_nodes(
                paths.withColumn(next_col, F.col(prev_col)), next_col, targets
            )
        next_targets = materialize(
            paths.selectExpr(
                "node",
                f"{hop_cols[-1]} = {hop_cols[-3]} AS is_at_end",
                f"if(is_at_end, least({hop_cols[-1]}, {hop_cols[-2]}), {hop_cols[-1]}) AS target",
            )
        )
        targets = targets.narrowed_to(next_targets.drop("is_at_end"))
        if next_targets.where("NOT is_at_end").isEmpty():
            return targets


def _remap_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node id in ``column`` with its target in ``mapping``, if it has one."""
    keyed = df.selectExpr(f"{column} AS node", "struct(*) AS row")
    select_exprs = (
        f"ifnull(target, node) AS {c}" if c == column else f"row.{c}"
        for c in df.columns
    )
    return mapping.join(keyed, "left").selectExpr(*select_exprs)
