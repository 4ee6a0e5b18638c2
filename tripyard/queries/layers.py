"""Queries that build, read and repair warehouse layers from previously ingested trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripyard.functions.times import month_start, utc
from tripyard.operators import corrections, marts
from tripyard.operators.staging import ENDS, POINT_COLUMNS, preview_staged_trips
from tripyard.plans import compaction, refresh, repairs
from tripyard.plans.warehouse import TRIP_GROUPS, WEEKLY_TRIPS, Mart, Warehouse
from tripyard.queries import sql_parts as sql
from tripyard.queries.inputs import create_empty_warehouse, raw_trips, read_staged_trips
from tripyard.sources.tables import read_table

# Ingestion timestamps that split the historical trips into three batches.
BATCH_CUTOFFS = (utc(2024, 12, 1), utc(2025, 2, 1))

_TRIPS_BY_BATCH = f"""(
    SELECT *, max(ingested_at) OVER (
        PARTITION BY {", ".join(f"ingested_at < TIMESTAMPTZ '{cutoff}'" for cutoff in BATCH_CUTOFFS)}
    ) AS max_ingested_at FROM raw_trips)"""

_UPDATES_AFTER_WATERMARK = """
    SELECT * FROM trip_updates WHERE ingested_at > ALL (SELECT ingested_at FROM raw_trips)"""

_CORRECTED_TRIPS = f"""(
    SELECT {sql.RAW_COLUMNS} FROM (SELECT * FROM raw_trips UNION ALL BY NAME {_UPDATES_AFTER_WATERMARK})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, update_id DESC) = 1)"""


def refresh_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append trips to the raw table in batches, incrementally staging after each batch."""
    warehouse = create_empty_warehouse(spark)
    for batch in refresh.split_by_load_time(raw_trips(spark, data_dir), BATCH_CUTOFFS):
        refresh.append_trips(warehouse, batch)
        refresh.refresh_staged(warehouse)
    return _drop_geometry_and_month(warehouse.table("staged"))


STAGED_TRIPS_SQL = f"SELECT * FROM {sql.staged()}"


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten staged trips by id."""
    return _drop_geometry_and_month(preview_staged_trips(raw_trips(spark, data_dir)))


FIRST_STAGED_TRIPS_SQL = f"{STAGED_TRIPS_SQL} ORDER BY id LIMIT 10"


def staged_trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip endpoint with its WGS84 point and grid cell, for GIS tools."""
    stack_args = ", ".join(f"'{end}', {end}_geom, {end}_grid" for end in ENDS)
    staged = read_staged_trips(spark, data_dir)
    points = staged.selectExpr("id", f"stack(2, {stack_args}) AS (kind, geom, grid)")
    return points.select("id", "kind", "geom.*", "grid")


TRIP_POINTS_SQL = " UNION ALL ".join(
    f"""SELECT id, '{end}' AS kind, {end}_lon::DOUBLE AS lon, {end}_lat::DOUBLE AS lat,
        4326 AS srid, {end}_grid AS grid FROM {sql.staged()}""" for end in ENDS
)


def refresh_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the trip groups mart after each batch and return it."""
    return _build_warehouse_in_batches(spark, data_dir, TRIP_GROUPS).table(
        "trip_groups"
    )


TRIP_GROUPS_SQL = sql.trip_groups()


def refresh_weekly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the weekly mart after each batch and return it."""
    return _build_warehouse_in_batches(spark, data_dir, WEEKLY_TRIPS).table(
        "weekly_trips"
    )


WEEKLY_TRIPS_SQL = sql.weekly_trips()


def trip_group_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's partial aggregates for trip groups, tagged with the batch's watermark."""
    return _build_warehouse_in_batches(spark, data_dir, TRIP_GROUPS).table(
        "group_partials"
    )


def _group_partials_sql(watermarked_trips: str) -> str:
    return f"""
    SELECT origin_grid, destination_grid, time_bucket, count(*) AS trip_count,
        min(trip_datetime) AS first_trip_at, max(trip_datetime) AS last_trip_at, max_ingested_at
    FROM {sql.staged(watermarked_trips)} GROUP BY ALL"""


GROUP_PARTIALS_SQL = _group_partials_sql(_TRIPS_BY_BATCH)


def weekly_trip_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's weekly partial aggregates. Late-arriving trips add to earlier weeks."""
    return _build_warehouse_in_batches(spark, data_dir, WEEKLY_TRIPS).table(
        "weekly_partials"
    )


WEEKLY_PARTIALS_SQL = f"""
SELECT region, week_start, origin_grid, count(*) AS trip_count, max_ingested_at
FROM {sql.staged(_TRIPS_BY_BATCH)} GROUP BY ALL"""


def compact_group_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trip group partials by ingestion month, then compact those before March 2025."""
    warehouse = create_empty_warehouse(spark)
    refresh.backfill_mart_by_month(
        warehouse, TRIP_GROUPS, read_staged_trips(spark, data_dir)
    )
    refresh.compact_partials(warehouse, TRIP_GROUPS, before=utc(2025, 3, 1))
    return warehouse.table("group_partials")


COMPACTED_PARTIALS_SQL = _group_partials_sql(f"""(
    SELECT *, max(ingested_at) OVER (
        PARTITION BY greatest(date_trunc('month', {sql.utc("ingested_at")}), TIMESTAMP '2025-02-01')
    ) AS max_ingested_at FROM raw_trips)""")


def compact_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a raw and a staged batch per ingestion month, compact them, and report file counts."""
    warehouse = create_empty_warehouse(spark)
    trips = raw_trips(spark, data_dir)
    # Safe to collect: one row per calendar month.
    months = sorted(trips.select(month_start("ingested_at")).distinct().collect())
    cutoffs = [utc(month.year, month.month, 1) for (month,) in months[1:]]
    for batch in refresh.split_by_load_time(trips, cutoffs):
        refresh.append_trips(warehouse, batch)
        refresh.refresh_staged(warehouse)
    snapshot_before = warehouse.store.snapshot()
    compaction.compact_trips(warehouse)
    return compaction.build_compaction_report(
        snapshot_before, warehouse.store.snapshot()
    )


# Excludes file counts, which depend on how Spark partitions the writes.
MONTHLY_BATCHES_SQL = f"""
SELECT layer, date_trunc('month', {sql.utc("trip_datetime")})::DATE AS trip_month,
    count(*) AS trip_count, max(ingested_at) AS max_ingested_at,
    count(DISTINCT date_trunc('month', {sql.utc("ingested_at")})) AS batch_count
FROM (SELECT *, unnest(['raw', 'staged']) AS layer FROM raw_trips) GROUP BY ALL"""


def trip_groups_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trip groups by descending trip count."""
    return marts.rank_groups(marts.group_trips(read_staged_trips(spark, data_dir)))


RANKED_GROUPS_SQL = f"""
SELECT row_number() OVER (ORDER BY trip_count DESC, origin_grid, destination_grid, time_bucket)
    AS position, *
FROM ({TRIP_GROUPS_SQL})"""


def weekly_trips_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all weekly mart rows by week, then by trip count, both descending."""
    return marts.rank_weekly(marts.count_weekly(read_staged_trips(spark, data_dir)))


RANKED_WEEKLY_SQL = f"""
SELECT row_number() OVER (ORDER BY week_start DESC, trip_count DESC, region, origin_grid)
    AS position, *
FROM ({WEEKLY_TRIPS_SQL})"""


def raw_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips partitioned by trip month, then read back mid-December to early February."""
    warehouse = create_empty_warehouse(spark)
    refresh.append_trips(warehouse, raw_trips(spark, data_dir))
    return warehouse.trips_between(utc(2024, 12, 15), utc(2025, 2, 10))


TRIPS_IN_RANGE_SQL = f"""
SELECT *, date_trunc('month', {sql.utc("trip_datetime")})::DATE AS trip_month FROM raw_trips
WHERE trip_datetime >= TIMESTAMPTZ '2024-12-15 00:00:00Z'
    AND trip_datetime < TIMESTAMPTZ '2025-02-10 00:00:00Z'"""

_LAYER_SIZES = """
SELECT 'raw' AS layer, count(*) AS row_count, count(*) AS trip_count FROM raw
UNION ALL SELECT 'staged', count(*), count(*) FROM staged
UNION ALL SELECT 'trip_groups', count(*), coalesce(sum(trip_count), 0)::BIGINT FROM trip_groups
UNION ALL SELECT 'weekly_trips', count(*), coalesce(sum(trip_count), 0)::BIGINT FROM weekly_trips"""


def query_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four layers and query their row and trip counts with SQL."""
    return _build_warehouse(spark, data_dir).sql(_LAYER_SIZES)


LAYER_SIZES_SQL = f"""
WITH raw AS (SELECT * FROM raw_trips), staged AS ({STAGED_TRIPS_SQL}),
    trip_groups AS ({TRIP_GROUPS_SQL}), weekly_trips AS ({WEEKLY_TRIPS_SQL})
{_LAYER_SIZES}"""


def roll_back_failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, remove trips from failed loads, and return the weekly mart."""
    warehouse = _build_warehouse(spark, data_dir)
    repairs.remove_failed_loads(warehouse, read_table(spark, data_dir, "ingestions"))
    return warehouse.table("weekly_trips")


WEEKLY_WITHOUT_FAILED_SQL = sql.weekly_trips("""(
    SELECT * FROM raw_trips
    WHERE ingestion_id NOT IN (SELECT id FROM ingestions WHERE status = 'failed'))""")


def merge_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all trips, upsert the corrections by id, and return the staged table."""
    warehouse = _build_staged_warehouse(spark, data_dir, [])
    repairs.merge_corrections(warehouse, read_table(spark, data_dir, "trip_updates"))
    return _drop_geometry_and_month(warehouse.table("staged"))


CORRECTED_STAGED_SQL = f"SELECT * FROM {sql.staged(_CORRECTED_TRIPS)}"


def restate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections and return the restated trip groups mart."""
    warehouse = _build_staged_warehouse(spark, data_dir, [TRIP_GROUPS])
    repairs.merge_corrections(warehouse, read_table(spark, data_dir, "trip_updates"))
    return warehouse.table("trip_groups")


CORRECTED_GROUPS_SQL = sql.trip_groups(_CORRECTED_TRIPS)


def restate_weekly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of published weekly counts changed by the corrections."""
    warehouse = _build_staged_warehouse(spark, data_dir, [WEEKLY_TRIPS])
    old_partials = warehouse.table("weekly_partials")
    repairs.merge_corrections(warehouse, read_table(spark, data_dir, "trip_updates"))
    return marts.diff_weekly_counts(old_partials, warehouse.table("weekly_partials"))


WEEKLY_CHANGES_SQL = f"""
SELECT region, week_start, origin_grid,
    coalesce(old.trip_count, 0) AS old_count, coalesce(new.trip_count, 0) AS new_count
FROM ({WEEKLY_TRIPS_SQL}) AS old
FULL JOIN ({sql.weekly_trips(_CORRECTED_TRIPS)}) AS new USING (region, week_start, origin_grid)
WHERE old_count <> new_count"""


def updates_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates after the watermark, which the next incremental refresh will process."""
    watermark = corrections.high_water_mark(raw_trips(spark, data_dir)).scalar()
    return corrections.filter_loaded_after(
        read_table(spark, data_dir, "trip_updates"), watermark
    )


UPDATES_AFTER_WATERMARK_SQL = _UPDATES_AFTER_WATERMARK


def updates_missed_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late updates at or before the watermark, which incremental refreshes never process."""
    updates = read_table(spark, data_dir, "trip_updates")
    return corrections.find_updates_behind_watermark(
        raw_trips(spark, data_dir), updates
    )


MISSED_UPDATES_SQL = """
WITH latest AS (
    SELECT id, update_id, ingested_at,
        (SELECT coalesce(max(ingested_at), to_timestamp(0)) FROM raw_trips) AS mark
    FROM trip_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, update_id DESC) = 1)
SELECT latest.*, if(kept.id IS NULL, 'missing', 'stale') AS problem
FROM latest LEFT JOIN raw_trips AS kept ON kept.id = latest.id
WHERE latest.ingested_at <= mark AND (kept.id IS NULL OR kept.ingested_at < latest.ingested_at)"""


def _drop_geometry_and_month(staged: DataFrame) -> DataFrame:
    return staged.drop(*POINT_COLUMNS, "trip_month")


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    refresh.append_trips(warehouse, raw_trips(spark, data_dir))
    refresh.refresh(warehouse)
    return warehouse


def _build_staged_warehouse(
    spark: SparkSession, data_dir: str, target_marts: Sequence[Mart]
) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    refresh.refresh_staged(warehouse, raw_trips(spark, data_dir))
    refresh.refresh_marts(warehouse, target_marts)
    return warehouse


def _build_warehouse_in_batches(
    spark: SparkSession, data_dir: str, mart: Mart
) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    for batch in refresh.split_by_load_time(
        read_staged_trips(spark, data_dir), BATCH_CUTOFFS
    ):
        refresh.refresh_marts(warehouse, [mart], batch)
    return warehouse
