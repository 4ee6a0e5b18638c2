"""Upsert and delete committed trips, updating all affected layers in one transaction.

Existing files are not rewritten. Old rows are soft-deleted by key and new rows are appended, so
write volume is roughly proportional to the change. Compaction purges the soft-deleted rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import timestamp_literal
from tripyard.operators.corrections import get_latest_versions, filter_loaded_after
from tripyard.operators.marts import GROUP_KEY, count_weekly, group_trips
from tripyard.operators.staging import stage_trips
from tripyard.plans import refresh
from tripyard.plans.warehouse import (
    MARTS,
    RAW,
    STAGED,
    TRIP_GROUPS,
    WEEKLY_ROUTES,
    WEEKLY_TRIPS,
    Warehouse,
    with_trip_month,
)
from tripyard.scaling.lookup import Lookup
from tripyard.sources.scratch import materialize, scratch_scope
from tripyard.sources.store import Transaction

_IDENTITY_COLUMNS = ("id", "ingestion_id", "ingested_at")
_MART_INPUT_COLUMNS = (*GROUP_KEY, "trip_datetime", "region", "week_start")


def merge_corrections(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert corrected and new trips into the staged table by id, and update the marts.

    Only updates loaded after the staged table's watermark are applied, so the merge is idempotent.
    The raw table is not modified.
    """
    with scratch_scope(warehouse.spark), warehouse.store.change() as txn:
        # Stage pending raw trips first; advancing the watermark would otherwise skip them.
        refresh.stage_new_trips(txn)
        new_updates = filter_loaded_after(updates, txn.marks.get(STAGED.name))
        bounds = refresh.get_load_bounds(new_updates)
        if bounds.newest is None:
            return
        previous_staged = txn.read(STAGED)
        ids = new_updates.select("id")
        txn.withdraw(STAGED, ids.distinct())
        txn.append(
            STAGED,
            with_trip_month(stage_trips(get_latest_versions(new_updates))),
            bounds.newest,
        )
        refresh.advance_watermark(txn, STAGED.name, bounds.newest)
        refresh.advance_watermark(txn, refresh.LAST_TRIP_ID, bounds.last_id)
        # Sketches do not support deletes, so the route mart must be reset.
        refresh.reset_mart(txn, WEEKLY_ROUTES)
        if built_marts := [mart for mart in MARTS if mart.name in txn.marks]:
            _retract_from_marts(
                txn, _get_matching_trips(previous_staged, Lookup(ids, ["id"]))
            )
            refresh.aggregate_new_trips(txn, built_marts)


def remove_loads(warehouse: Warehouse, loads: DataFrame) -> None:
    """Remove the trips of each ``ingestion_id`` in ``loads`` from raw, staged and the marts."""
    with scratch_scope(warehouse.spark), warehouse.store.change() as txn:
        soft_delete_loads(txn, loads)


def remove_failed_loads(warehouse: Warehouse, ledger: DataFrame | None = None) -> None:
    """Remove the trips of loads marked failed in ``ledger`` (default: the warehouse's ledger)."""
    ledger = warehouse.table("ledger") if ledger is None else ledger
    remove_loads(
        warehouse, ledger.where("status = 'failed'").selectExpr("id AS ingestion_id")
    )


def soft_delete_loads(txn: Transaction, loads: DataFrame) -> None:
    """Perform :func:`remove_loads` within an existing transaction.

    No layer is refreshed, so this still works when a refresh is failing.
    """
    load_ids = Lookup(loads.select("ingestion_id"), ["ingestion_id"])
    raw_load_ids = materialize(
        load_ids.matches_in(txn.read(RAW)).select("ingestion_id").distinct()
    )
    if not raw_load_ids.isEmpty():
        txn.withdraw(RAW, raw_load_ids)
    deleted_trips = _get_matching_trips(txn.read(STAGED), load_ids)
    if not deleted_trips.isEmpty():
        txn.withdraw(STAGED, deleted_trips.select("ingestion_id").distinct())
        refresh.reset_mart(txn, WEEKLY_ROUTES)
        _retract_from_marts(txn, deleted_trips)


def _get_matching_trips(staged: DataFrame, keys: Lookup) -> DataFrame:
    return materialize(
        keys.matches_in(staged.select(*_IDENTITY_COLUMNS, *_MART_INPUT_COLUMNS))
    )


def _retract_from_marts(txn: Transaction, deleted_trips: DataFrame) -> None:
    """Retract deleted staged trips from each mart that has already aggregated them."""
    for mart in MARTS:
        if (watermark := txn.marks.get(mart.name)) is None:
            continue
        is_counted = F.col("ingested_at") <= timestamp_literal(watermark)
        to_retract = deleted_trips.where(is_counted)
        if to_retract.isEmpty():
            continue
        if mart is WEEKLY_TRIPS:
            partials = count_weekly(to_retract).withColumn(
                "trip_count", -F.col("trip_count")
            )
        else:
            partials = _build_group_retractions(
                txn, to_retract, txn.read(STAGED).where(is_counted)
            )
        txn.append(mart.partials, refresh.with_max_ingested_at(partials, watermark))


def _build_group_retractions(
    txn: Transaction, deleted_trips: DataFrame, remaining_trips: DataFrame
) -> DataFrame:
    """Build the partial aggregates that retract deleted trips from their groups.

    Counts can be subtracted, but min and max timestamps cannot. Only groups whose first or last
    trip may have been deleted are soft-deleted and recomputed.
    """
    deleted_agg = materialize(group_trips(deleted_trips))
    stored_partials = Lookup(deleted_agg.select(*GROUP_KEY), GROUP_KEY).join(
        txn.read(TRIP_GROUPS.partials)
    )
    group_bounds = TRIP_GROUPS.merge(stored_partials).selectExpr(
        *GROUP_KEY, "first_trip_at AS first_of_all", "last_trip_at AS last_of_all"
    )
    affects_bounds = "first_trip_at <= first_of_all OR last_trip_at >= last_of_all"
    recompute_keys = materialize(
        deleted_agg.join(group_bounds, list(GROUP_KEY))
        .where(affects_bounds)
        .select(*GROUP_KEY)
    )
    recompute_lookup = Lookup(recompute_keys, GROUP_KEY)
    count_retractions = recompute_lookup.join(deleted_agg, "left_anti").selectExpr(
        *GROUP_KEY,
        "-trip_count AS trip_count",
        "NULL AS first_trip_at",
        "NULL AS last_trip_at",
    )
    if recompute_lookup.is_empty():
        return count_retractions
    txn.withdraw(TRIP_GROUPS.partials, recompute_keys)
    # Staged files are sorted by origin, so most data is skipped when few grid cells are affected.
    origin_lookup = Lookup(
        recompute_keys.select("origin_grid").distinct(), ["origin_grid"]
    )
    candidates = origin_lookup.matches_in(
        remaining_trips.select("id", *GROUP_KEY, "trip_datetime")
    )
    return group_trips(recompute_lookup.join(candidates, "left_semi")).union(
        count_retractions
    )
