"""Spatiotemporal self-join of trips close in origin, destination and time, across grid cells.

The result is exact. Three optimizations avoid comparing all pairs:

* Trips with identical endpoints and time are deduplicated into one weighted *stop*.
* Each stop acts as a *probe* and is joined only to stops in the space-time buckets within
  tolerance. Dense buckets are counted a cell at a time, and very large ones are split into blocks
  that run as separate tasks.
* Many stops on nearly the same route form a *cluster* (the ``crowd`` column). For a probe within
  range of an entire cluster only time matters, so running totals replace pairwise comparisons.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.buckets import KM_PER_DEGREE, Buckets, ProximityTolerance
from tripyard.functions.ordering import pack_pair, unpack_second
from tripyard.functions.points import great_circle_km
from tripyard.operators.distances import has_plausible_ends
from tripyard.operators.staging import ENDS
from tripyard.operators.subcells import match_block
from tripyard.scaling.lookup import Lookup
from tripyard.scaling.windows import RunningAggregate, with_running_aggregates
from tripyard.sources.scratch import materialize
from tripyard.workers import ship_library

MIN_CROWD_STOPS = 64
MIN_DENSE_STOPS = 1024
MAX_BLOCK_STOPS = 1 << 18
MAX_BLOCK_SEEKERS = 1 << 15
_TASKS_PER_PARTITION = 4

# Sizes as multiples of the tolerance. A stop probes 3 buckets on average.
_BUCKET_SPAN = 8
_CLUSTER_SPAN = 1 / 8

_POSITION_COLUMNS = tuple(f"{end}_{axis}" for end in ENDS for axis in ("lon", "lat"))
_SPACETIME_COLUMNS = (*_POSITION_COLUMNS, "time")

# Stop id, partial count of similar trips, and the packed (time gap, id) of the nearest one.
_MATCH_COLUMNS = ("stop", "trips", "nearest")


def count_similar_trips(
    trips: DataFrame, tolerance: ProximityTolerance = ProximityTolerance()
) -> DataFrame:
    """Return ``similar_count`` and ``closest_id`` (nearest in time) for each trip with a match.

    Ties are broken by the smallest id. Trips without two plausible endpoints are excluded.
    """
    valid_trips = trips.where(has_plausible_ends()).selectExpr(
        "id",
        *(f"double({c}) AS {c}" for c in _POSITION_COLUMNS),
        "unix_micros(trip_datetime) AS time",
    )
    stops = valid_trips.groupBy(*_SPACETIME_COLUMNS).agg(
        F.min("id").alias("stop"), F.count("*").alias("weight")
    )
    stops = materialize(_assign_buckets(stops, Buckets(tolerance, _BUCKET_SPAN)))
    multi_trip_stops = Lookup(
        stops.where("weight > 1").select(*_SPACETIME_COLUMNS, "stop"),
        _SPACETIME_COLUMNS,
    )
    duplicates = materialize(
        multi_trip_stops.join(valid_trips).where("id != stop").select("stop", "id")
    )

    duplicate_matches = duplicates.select("stop", F.lit(1), pack_pair("0", "id")).toDF(
        *_MATCH_COLUMNS
    )
    matches = reduce(DataFrame.union, [*_matches(stops, tolerance), duplicate_matches])
    closest_id = unpack_second("min(nearest)").alias("closest_id")
    totals = materialize(
        matches.groupBy("stop").agg(F.sum("trips").alias("similar_count"), closest_id)
    )
    # A stop's id is its smallest trip id, and its duplicates match that trip with a zero time gap.
    duplicate_totals = Lookup(totals, ["stop"]).join(duplicates)
    duplicate_totals = duplicate_totals.select(
        "id", "similar_count", F.least("stop", "closest_id")
    )
    return totals.withColumnRenamed("stop", "id").union(duplicate_totals)


def _matches(stops: DataFrame, tolerance: ProximityTolerance) -> list[DataFrame]:
    """Return DataFrames that together count each match between distinct stops exactly once."""
    probes = _explode_candidate_buckets(
        stops.select("stop", *_SPACETIME_COLUMNS), Buckets(tolerance, _BUCKET_SPAN)
    )
    large_buckets = _bucket_sizes(stops, at_least=MIN_CROWD_STOPS)
    if large_buckets.is_empty():
        return [_match_within_buckets(probes, stops, tolerance)]

    stops = stops.withColumn("crowd", _cluster_key(tolerance))
    clusters = materialize(_find_clusters(large_buckets.join(stops, "left_semi")))
    cluster_keys = Lookup(clusters.select("crowd"), ["crowd"])
    matches = _match_by_density(
        probes, cluster_keys.join(stops, "left_anti"), tolerance
    )
    if not cluster_keys.is_empty():
        members = materialize(cluster_keys.join(stops, "left_semi"))
        cluster_probes = materialize(_join_nearby_clusters(probes, clusters, tolerance))
        boundary_probes = cluster_probes.where("NOT sees_all")
        by_cluster = (
            df.withColumn("bucket", F.col("crowd")) for df in (boundary_probes, members)
        )
        matches += _match_by_density(*by_cluster, tolerance)
        matches.append(
            _match_by_time_sweep(cluster_probes.where("sees_all"), members, tolerance)
        )
    return matches


def _assign_buckets(stops: DataFrame, buckets: Buckets) -> DataFrame:
    """Add each stop's ``bucket`` join key."""
    return stops.withColumn("bucket", F.xxhash64(*buckets.own()))


def _explode_candidate_buckets(stops: DataFrame, buckets: Buckets) -> DataFrame:
    """Explode each stop into one row per ``bucket`` that may contain a match."""
    axes = dict(zip(("origin_area", "destination_area", "period"), buckets.in_reach()))
    exploded = stops.withColumns(axes)
    for axis in axes:
        exploded = exploded.withColumn(axis, F.explode_outer(axis))
    return exploded.withColumn("bucket", F.xxhash64(*axes)).drop(*axes)


def _bucket_sizes(stops: DataFrame, at_least: int) -> Lookup:
    sizes = stops.groupBy("bucket").agg(F.count("*").alias("size"))
    return Lookup(materialize(sizes.where(f"size >= {at_least}")), ["bucket"])


def _distance(end: str, prefix: str) -> Column:
    return great_circle_km(
        f"{end}_lon", f"{end}_lat", f"{prefix}_{end}_lon", f"{prefix}_{end}_lat"
    )


def _match_within_buckets(
    probes: DataFrame, stops: DataFrame, tolerance: ProximityTolerance
) -> DataFrame:
    """Match probes to stops in the same bucket. Joined pairs are aggregated, never shuffled."""
    candidates = stops.selectExpr(
        "bucket",
        "weight",
        *(f"{c} AS other_{c}" for c in ("stop", *_SPACETIME_COLUMNS)),
    )
    time_gap = "abs(time - other_time)"
    # A latitude prefilter removes most pairs at a fraction of the cost of computing distances.
    lat_deltas = ", ".join(f"abs({end}_lat - other_{end}_lat)" for end in ENDS)
    pairs = (
        probes.select("bucket", "stop", *_SPACETIME_COLUMNS)
        .join(candidates, "bucket")
        .where(f"stop != other_stop AND {time_gap} <= {tolerance.micros}")
        .where(f"greatest({lat_deltas}) <= {tolerance.degrees * 1.001}D")
        .where(_distance("origin", "other") <= tolerance.km)
        .where(_distance("destination", "other") <= tolerance.km)
    )
    # Keep per-pair aggregation integer-only: pack the time gap with as many low id bits as fit.
    id_bits = 63 - tolerance.micros.bit_length()
    low_mask = f"{(1 << id_bits) - 1}L"
    aggregated = pairs.groupBy(
        "bucket", "stop", F.expr(f"other_stop & ~{low_mask}").alias("high")
    ).agg(
        F.sum("weight").alias("trips"),
        F.expr(f"min({time_gap} << {id_bits} | other_stop & {low_mask})").alias("best"),
    )
    nearest = pack_pair(f"best >> {id_bits}", f"(high | best & {low_mask})")
    return aggregated.select("stop", "trips", nearest.alias("nearest"))


def _match_by_density(
    probes: DataFrame, stops: DataFrame, tolerance: ProximityTolerance
) -> list[DataFrame]:
    """Match sparse buckets with :func:`_match_within_buckets` and count dense buckets by cell."""
    dense_buckets = _bucket_sizes(stops, at_least=MIN_DENSE_STOPS)
    if dense_buckets.is_empty():
        return [_match_within_buckets(probes, stops, tolerance)]
    sparse_inputs = (dense_buckets.join(df, "left_anti") for df in (probes, stops))
    columns = ("bucket", "stop", *_SPACETIME_COLUMNS)
    combined = stops.select(*columns, "weight").union(probes.select(*columns, F.lit(0)))
    return [
        _match_within_buckets(*sparse_inputs, tolerance),
        _count_by_cells(dense_buckets.join(combined, "left_semi"), tolerance),
    ]


def _count_by_cells(rows: DataFrame, tolerance: ProximityTolerance) -> DataFrame:
    """Match every block of probes (``weight`` 0) against every block of stops in its bucket."""
    ship_library(rows.sparkSession)
    rows = materialize(rows)
    block_counts = rows.groupBy("bucket").agg(
        F.expr(f"count_if(weight > 0) div {MAX_BLOCK_STOPS} + 1 AS stop_blocks"),
        F.expr(f"count_if(weight = 0) div {MAX_BLOCK_SEEKERS} + 1 AS seeker_blocks"),
    )
    salt = "pmod(xxhash64(stop), if(weight > 0, stop_blocks, seeker_blocks)) AS own"
    other_salts = (
        "explode(sequence(0L, if(weight > 0, seeker_blocks, stop_blocks) - 1)) AS each"
    )
    block_key = "if(weight > 0, xxhash64(bucket, own, each), xxhash64(bucket, each, own)) AS block"
    salted = (
        Lookup(block_counts, ["bucket"])
        .join(rows)
        .selectExpr("*", salt)
        .selectExpr("*", other_salts)
    )
    # Blocks are small but compute-heavy, so Spark must not coalesce their partitions by size.
    num_tasks = _TASKS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks = salted.selectExpr(
        block_key, "stop", "weight", *_SPACETIME_COLUMNS
    ).repartition(num_tasks, "block")
    matches = blocks.groupBy("block").applyInArrow(
        lambda table: match_block(table, tolerance),
        "stop long, trips long, gap long, other_stop long",
    )
    return matches.select(
        "stop", "trips", pack_pair("gap", "other_stop").alias("nearest")
    )


def _cluster_key(tolerance: ProximityTolerance) -> Column:
    """Return the key shared by stops in the same bucket with nearly identical endpoints."""
    grid_indices = (
        F.floor(F.col(c) / (_CLUSTER_SPAN * tolerance.degrees))
        for c in _POSITION_COLUMNS
    )
    return F.xxhash64(*Buckets(tolerance, _BUCKET_SPAN).own(), *grid_indices)


def _find_clusters(stops: DataFrame) -> DataFrame:
    """Return each cluster's centre and bounding radius at both endpoints."""

    def bounding_radius(end: str) -> Column:
        width_plus_height = sum(
            F.max(c) - F.min(c) for c in (f"{end}_lon", f"{end}_lat")
        )
        return (width_plus_height / 2 * KM_PER_DEGREE + 1e-9).alias(f"{end}_radius")

    clusters = stops.groupBy("bucket", "crowd").agg(
        F.count("*").alias("size"),
        *(((F.min(c) + F.max(c)) / 2).alias(f"centre_{c}") for c in _POSITION_COLUMNS),
        *map(bounding_radius, ENDS),
    )
    return clusters.where(F.col("size") >= MIN_CROWD_STOPS).drop("size")


def _join_nearby_clusters(
    probes: DataFrame, clusters: DataFrame, tolerance: ProximityTolerance
) -> DataFrame:
    """Join each probe to the clusters partly or fully within range, excluding its own."""
    min_distance = F.greatest(
        *(_distance(end, "centre") - F.col(f"{end}_radius") for end in ENDS)
    )
    max_distance = F.greatest(
        *(_distance(end, "centre") + F.col(f"{end}_radius") for end in ENDS)
    )
    return (
        Lookup(clusters, ["bucket"])
        .join(probes)
        .where(
            (F.col("crowd") != _cluster_key(tolerance)) & (min_distance <= tolerance.km)
        )
        .select(
            "crowd",
            "stop",
            *_SPACETIME_COLUMNS,
            (max_distance <= tolerance.km).alias("sees_all"),
        )
    )


def _match_by_time_sweep(
    probes: DataFrame, members: DataFrame, tolerance: ProximityTolerance
) -> DataFrame:
    """Match cluster members, and probes within range of the entire cluster, by time only.

    Each row emits three sweep-line events. The outer two read the running trip count at the start
    and end of its time window, and the middle one finds the previous and next members.
    """
    start_mark, centre_mark, end_mark = range(3)
    columns = ("crowd", "stop", "time")
    combined = members.select(*columns, "weight").union(
        probes.select(*columns, F.lit(0))
    )
    stack_args = f"time - {tolerance.micros}, {start_mark}, time, {centre_mark}, time + {tolerance.micros}, {end_mark}"
    events = combined.selectExpr(
        "crowd", "stop", "weight", f"stack(3, {stack_args}) AS (time, mark)"
    )

    def when_member(value: str) -> Column:
        return F.expr(f"if(mark = {centre_mark} AND weight > 0, {value}, NULL)")

    cumulative = with_running_aggregates(
        events,
        ["crowd", "time", "mark", "stop"],
        passed=RunningAggregate(sum, when_member("weight")),
        earlier=RunningAggregate(
            max, when_member("struct(crowd, time, ~stop AS smallest_last, stop)")
        ),
        later=RunningAggregate(
            min, when_member("struct(crowd, time, stop)"), after=True
        ),
    )
    neighbours = (
        F.when(
            F.expr(f"mark = {centre_mark} AND {side}.crowd = crowd"),
            pack_pair(f"abs(time - {side}.time)", f"{side}.stop"),
        )
        for side in ("earlier", "later")
    )
    trip_count = f"sum(CASE mark WHEN {start_mark} THEN -passed WHEN {end_mark} THEN passed ELSE -weight END)"
    return (
        cumulative.groupBy("stop")
        .agg(
            F.expr(trip_count).alias("trips"),
            F.min(F.least(*neighbours)).alias("nearest"),
        )
        .where("trips > 0")
    )
