"""Find connected components within groups without materializing all pairs.

Connectivity is the same as with an all-pairs comparison in each group, but only enough edges to
preserve the components are returned, and pairs already known to be connected are skipped.

Groups too large for one task are split into blocks, and a few anchor members are replicated to
every block. Members connected to the best anchor form the core and need no further comparison with
each other, so only non-core members are compared across blocks. A group of near-duplicates thus
takes linear time, while any other group is still compared in full, across as many tasks as needed.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.arrays import union_sets, run_offsets
from tripyard.llm.salting import with_group_totals
from tripyard.sources.scratch import materialize
from tripyard.workers import ship_library

# Takes payloads and returns a predicate that tests which pairs from two index arrays are linked.
Comparer = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_EXPECTED_ANCHORS = 16


def link_within_groups(
    members: DataFrame, payloads: DataFrame, comparer: Comparer, block_weight: int
) -> DataFrame:
    """Return ``(id, root)`` edges that preserve the connected components within each group.

    ``members`` has columns ``group``, ``id`` and a positive ``weight``; ``payloads`` has one row
    per ``id`` with its ``payload``. A task holds a total weight of about ``2 * block_weight`` at
    a time.
    """
    ship_library(members.sparkSession)
    with_totals = with_group_totals(
        members,
        "group",
        "id",
        "n_members > 1",
        n_members=F.count("*"),
        total=F.sum("weight"),
    )
    n_blocks = F.ceil(F.col("total") / block_weight)
    with_payloads = with_totals.join(payloads, "id").select(
        *("group", "id", "weight", "total", "payload"),
        n_blocks.alias("blocks"),
        _hash_bucket(n_blocks, draw=0).alias("own_block"),
        (
            (n_blocks > 1) & (_hash_bucket("n_members", draw=1) < _EXPECTED_ANCHORS)
        ).alias("is_anchor"),
    )
    block_ids = F.when(F.col("is_anchor"), _all_buckets("blocks")).otherwise(
        F.array("own_block")
    )
    assigned = with_payloads.withColumn("block", F.explode(block_ids))
    assigned = assigned.withColumn("weight", F.expr("if(block = own_block, weight, 0)"))
    forest = _with_component_roots(assigned, F.xxhash64("group", "block"), comparer)
    forest = materialize(
        forest.withColumn("payload", F.expr("if(blocks > 1, payload, null)"))
    )

    edges = forest.select("id", "root")
    split_groups = forest.where("blocks > 1")
    if not split_groups.isEmpty():
        edges = edges.union(_link_across_blocks(split_groups, comparer, block_weight))
    return edges.where("id != root")


def find_component_roots(
    offsets: np.ndarray, are_linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each row's component root: the first row in its tile that it is connected to.

    Tiles are contiguous row ranges delimited by ``offsets``. They are processed together, comparing
    rows at distance 1, 2 and so on. A tile is skipped once it forms a single component.
    """
    tile_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    roots = rows = np.arange(offsets[-1])
    for distance in count(1):
        rows = rows[rows + distance < offsets[tile_ids[rows] + 1]]
        if not len(rows):
            return roots
        candidates = rows[roots[rows] != roots[rows + distance]]
        linked = candidates[are_linked(candidates, candidates + distance)]
        if len(linked):
            roots = union_sets(roots, linked, linked + distance)
            is_disconnected = np.maximum.reduceat(roots, offsets[:-1]) != offsets[:-1]
            rows = rows[is_disconnected[tile_ids[rows]]]


def _link_across_blocks(
    split_groups: DataFrame, comparer: Comparer, block_weight: int
) -> DataFrame:
    """Hash non-core members into buckets (``parties``) and compare each bucket with every block."""
    anchors = split_groups.where("is_anchor")
    anchor_weights = anchors.groupBy("group", "id").agg(
        F.sum("root_weight").alias("reach")
    )
    best_anchors = anchor_weights.groupBy("group").agg(
        F.max(F.struct("reach", "id")).alias("best")
    )
    cores = anchors.join(best_anchors.select("group", "best.*"), ["group", "id"])
    cores = cores.select("group", "block", "reach", F.col("root").alias("core"))

    members = split_groups.where("block = own_block").join(
        cores, ["group", "block"], "left"
    )
    n_buckets = F.ceil((F.col("total") - F.zeroifnull("reach")) / block_weight)
    members = members.withColumn("parties", n_buckets).where("parties > 0")
    own_bucket = _hash_bucket("parties", draw=2)
    block_tiles = F.transform(
        _all_buckets("parties"), lambda bucket: F.xxhash64("group", "block", bucket)
    )
    bucket_tiles = F.transform(
        _all_buckets("blocks"), lambda block: F.xxhash64("group", block, own_bucket)
    )
    tiles = F.when(F.expr("root = core"), block_tiles).otherwise(
        F.array_union(block_tiles, bucket_tiles)
    )
    replicated = members.select(
        "id", "weight", "payload", F.explode(tiles).alias("meeting")
    )
    return _with_component_roots(replicated, F.col("meeting"), comparer).select(
        "id", "root"
    )


def _with_component_roots(df: DataFrame, tile: Column, comparer: Comparer) -> DataFrame:
    """Add the smallest id and total weight of each row's connected component within its tile."""

    def add_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            offsets = run_offsets(batch["tile"].to_numpy())
            roots = find_component_roots(offsets, comparer(batch["payload"]))
            weights = np.bincount(roots, batch["weight"].to_numpy()).astype(np.int64)
            batch = batch.append_column("root", batch["id"].take(roots))
            yield batch.append_column("root_weight", pa.array(weights[roots]))

    tiled = (
        df.withColumn("tile", tile)
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )
    schema = tiled.selectExpr("*", "id AS root", "0L AS root_weight").schema
    return tiled.mapInArrow(add_roots, schema)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    last_tile = []
    for batch in batches:
        batch = pa.concat_batches([*last_tile, batch])
        last_start = run_offsets(batch["tile"].to_numpy())[-2]
        last_tile = [batch[last_start:]]
        if last_start:
            yield batch[:last_start]
    yield from last_tile


def _hash_bucket(n_buckets: Column | str, draw: int) -> Column:
    return F.pmod(F.xxhash64("group", "id", F.lit(draw)), n_buckets)


def _all_buckets(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)
