"""The map as a graph of cells: ranks, connected areas, districts and hotspots.

``flows`` is any table of ``origin_grid, destination_grid, trip_count``, such as the similar-trips
mart.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.geohash import (
    encode_geohash,
    pack_cell_id,
    neighbourhood_cell_ids,
)
from tripyard.operators.merging import connected_components, merge_nodes
from tripyard.operators.staging import with_cell_positions
from tripyard.scaling.lookup import Lookup
from tripyard.scaling.windows import with_group_aggregates
from tripyard.sources.scratch import materialize

# The links that leave one cell are joined in bundles of about this many.
LINKS_PER_BUNDLE = 1 << 16
_HOPS_PER_JOB = 5


def page_rank(
    flows: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """The PageRank ``score`` of each cell, with trips as weighted links.

    Each iteration hands all cells an equal amount: the restarts, plus the score of cells without
    departures. Waiting for that global sum would end the job every time. The scores are linear in
    it, so a unit amount is followed for every number of hops, and the sums are put in at the end.
    """
    routes = _aggregate_routes(flows)
    with_links = _build_edge_join(routes, damping)

    walks = [
        _distinct_cells(routes).selectExpr("node AS grid", "1D AS amount", "0 AS hops")
    ]
    reached, unsaved = walks[0], []
    for hops in range(1, iterations + 1):
        arriving = with_links(reached).groupBy(F.col("destination_grid").alias("grid"))
        reached = arriving.agg(
            F.expr("sum(amount * share) AS amount"), F.lit(hops).alias("hops")
        )
        unsaved.append(reached)
        if len(unsaved) == _HOPS_PER_JOB or hops == iterations:
            walks.append(materialize(reduce(DataFrame.union, unsaved)))
            reached = walks[-1].where(f"hops = {hops}")
            unsaved = []
    all_walks = reduce(DataFrame.union, walks)

    surviving = dict(all_walks.groupBy("hops").sum("amount").collect())
    handouts: list[float] = []
    for _ in range(iterations + 1):
        under_way = sum(
            h * surviving.get(age, 0) for age, h in enumerate(handouts, start=1)
        )
        handouts.insert(0, (1 - under_way) / surviving.get(0, 1))
    score = F.sum(F.col("amount") * F.get(F.lit(handouts), "hops"))
    return all_walks.groupBy("grid").agg(score.alias("score"))


def find_two_way_areas(flows: DataFrame) -> DataFrame:
    """Each cell's area: all cells it is joined to by links travelled in both directions."""
    routes = _aggregate_routes(flows)
    back = routes.selectExpr(
        "destination_grid AS origin_grid", "origin_grid AS destination_grid"
    )
    links = routes.join(back, ["origin_grid", "destination_grid"], "left_semi")
    cells = connected_components(
        _distinct_cells(routes), links.toDF("node", "other", "weight")
    )
    areas = with_group_aggregates(
        cells, ["leader"], "node", area_id=(F.min, "node"), cell_count=(F.sum, F.lit(1))
    )
    return areas.selectExpr("node AS grid", "area_id", "cell_count")


def find_travel_districts(
    flows: DataFrame, self_containment: float = 0.75
) -> DataFrame:
    """Group cells into districts that keep most of their travel to themselves.

    A district is self-contained if more than ``self_containment`` of the trips that start or end in
    it do both. Beginning with single cells, each district that is not joins the neighbour with
    which it exchanges the most trips, until all are. A district is named after its smallest cell,
    and each cell shows its district's size and trips inside and across its border.
    """
    if not 0 <= self_containment < 1:
        raise ValueError("self_containment must be at least 0 and below 1")
    routes = _aggregate_routes(flows)
    links = routes.selectExpr(
        "stack(2, origin_grid, destination_grid, destination_grid, origin_grid) AS (node, other)",
        "trips AS weight",
    )

    def describe_districts(current: DataFrame) -> DataFrame:
        # Both ends rank a link alike, so picks cannot go in circles. Inner trips are listed twice.
        rank = "if(node = other, NULL, struct(weight, least(node, other), greatest(node, other)))"
        return current.groupBy("node").agg(
            F.expr("sum(if(node = other, weight, 0)) div 2 AS inside"),
            F.expr("sum(if(node = other, 0, weight)) AS crossing"),
            F.expr(f"max_by(other, {rank}) AS target"),
        )

    def busiest_neighbour(current: DataFrame) -> DataFrame:
        is_open = f"inside <= {self_containment}D * (inside + crossing)"
        return describe_districts(current).where(is_open).select("node", "target")

    cells, between_districts = merge_nodes(
        _distinct_cells(routes), links, busiest_neighbour
    )
    districts = with_group_aggregates(
        cells.join(describe_districts(between_districts), "node", "left"),
        ["leader"],
        "node",
        district_id=(F.min, "node"),
        district_cells=(F.sum, F.lit(1)),
        inside_trips=(F.max, "inside"),
        crossing_trips=(F.max, "crossing"),
    )
    return districts.selectExpr(
        "node AS grid",
        "district_id",
        "district_cells",
        "inside_trips",
        "crossing_trips",
    )


def find_departure_hotspots(
    trips: DataFrame, length: int = 6, density: int = 2
) -> DataFrame:
    """Join touching cells that each have ``density`` times the mean number of departures."""
    counts = (
        with_cell_positions(trips, ["origin"], length)
        .groupBy("origin_x", "origin_y")
        .count()
    )
    cells = materialize(
        counts.select(
            pack_cell_id(F.col("origin_x"), F.col("origin_y"), length).alias("node"),
            encode_geohash("origin_x", "origin_y", length).alias("grid"),
            F.col("count").alias("trip_count"),
        )
    )
    threshold = cells.selectExpr(
        f"({density} * sum(trip_count) - 1) div nullif(count(*), 0)"
    )
    dense = materialize(cells.where(F.col("trip_count") > threshold.scalar()))

    around = dense.select(
        "node", F.explode(neighbourhood_cell_ids("node", length)).alias("other")
    )
    links = around.join(dense.selectExpr("node AS other"), "other", "left_semi")
    named = connected_components(dense, links.withColumn("weight", F.lit(1)))
    hotspots = with_group_aggregates(
        named,
        ["leader"],
        "node",
        hotspot_id=(F.min, "grid"),
        hotspot_trips=(F.sum, "trip_count"),
    )
    return hotspots.select("grid", "trip_count", "hotspot_id", "hotspot_trips")


def _aggregate_routes(flows: DataFrame) -> DataFrame:
    pairs = flows.groupBy("origin_grid", "destination_grid")
    return materialize(pairs.agg(F.sum("trip_count").alias("trips")))


def _build_edge_join(
    routes: DataFrame, damping: float
) -> Callable[[DataFrame], DataFrame]:
    """A join of cells to the links that leave them, each with its ``share`` of the cell's score.

    Links too many to broadcast are joined by bundle, which spreads a hub's over many tasks.
    """
    departures = routes.groupBy("origin_grid").agg(
        F.sum("trips").alias("departures"),
        F.expr(f"count(*) div {LINKS_PER_BUNDLE} + 1 AS bundles"),
    )
    links = Lookup(departures, ["origin_grid"]).join(routes)
    links = links.selectExpr(
        "origin_grid AS grid",
        "destination_grid",
        "pmod(xxhash64(destination_grid), bundles) AS bundle",
        f"{damping}D * trips / departures AS share",
    )
    # With the null check already in place, each hop is computed once for both of its uses.
    links = materialize(links).where("destination_grid IS NOT NULL")
    if Lookup(links, ["grid"]).can_broadcast():
        return lambda cells: cells.join(F.broadcast(links), "grid")
    bundles = materialize(links.select("grid", "bundle").distinct())
    return lambda cells: cells.join(bundles, "grid").join(links, ["grid", "bundle"])


def _distinct_cells(routes: DataFrame) -> DataFrame:
    return routes.selectExpr(
        "explode(array(origin_grid, destination_grid)) AS node"
    ).distinct()
