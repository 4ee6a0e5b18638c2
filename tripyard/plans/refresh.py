"""Incremental refreshes: each layer processes only the rows loaded after its watermark.

New rows and the updated watermark are committed atomically, so refreshes are idempotent. The
watermark tracks load time, not trip time, so late-arriving trips still count in the correct week.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripyard.functions.times import (
    from_micros,
    timestamp_literal,
    month_start,
    to_micros,
)
from tripyard.operators.corrections import filter_loaded_after
from tripyard.operators.staging import stage_trips
from tripyard.plans.warehouse import (
    MARTS,
    RAW,
    STAGED,
    Mart,
    Warehouse,
    with_trip_month,
)
from tripyard.sources.store import Transaction, Part, Snapshot, Table

LAST_TRIP_ID = "last_trip_id"


class BehindWatermarkError(ValueError):
    """Trips have load times at or before the watermark, so a refresh would skip them."""


def append_trips(warehouse: Warehouse, trips: DataFrame) -> None:
    """Append trips that already have ids and load times, such as an export, to the raw table.

    They must be newer than all stored trips, which also prevents importing the same export twice.
    """
    with warehouse.store.change() as txn:
        bounds = get_load_bounds(trips)
        if bounds.newest is None:
            return
        watermark = newest_stored(txn)
        if watermark is not None and bounds.oldest <= watermark:
            raise BehindWatermarkError(
                f"{from_micros(bounds.oldest)} is not after {from_micros(watermark)}"
            )
        txn.append(RAW, with_trip_month(trips), bounds.newest)
        advance_watermark(txn, RAW.name, bounds.newest)
        advance_watermark(txn, LAST_TRIP_ID, bounds.last_id)


def refresh_staged(warehouse: Warehouse, raw: DataFrame | None = None) -> None:
    """Stage new trips from the warehouse's raw table, or from an external ``raw`` table."""
    with warehouse.store.change() as txn:
        stage_new_trips(txn, raw)


def refresh_marts(
    warehouse: Warehouse, marts: Sequence[Mart] = MARTS, staged: DataFrame | None = None
) -> None:
    """Append partial aggregates for new trips in the staged table, or in ``staged`` if given."""
    with warehouse.store.change() as txn:
        aggregate_new_trips(txn, marts, staged)


def refresh(warehouse: Warehouse) -> None:
    """Bring the staged table and both marts up to date with the raw table."""
    refresh_staged(warehouse)
    refresh_marts(warehouse)


def rebuild_marts(warehouse: Warehouse, marts: Sequence[Mart] = MARTS) -> None:
    """Fully rebuild marts from the staged table. Readers see the old data until the commit."""
    with warehouse.store.change() as txn:
        for mart in marts:
            reset_mart(txn, mart)
        aggregate_new_trips(txn, marts)


def backfill_mart_by_month(warehouse: Warehouse, mart: Mart, staged: DataFrame) -> None:
    """Backfill partial aggregates in one job, as if the mart were refreshed after each load month."""
    with warehouse.store.change() as txn:
        trips = filter_loaded_after(staged, txn.marks.get(mart.name))
        trips = trips.withColumn("load_month", month_start("ingested_at"))
        monthly_watermarks = trips.groupBy("load_month").agg(
            F.max("ingested_at").alias("max_ingested_at")
        )
        # Safe to broadcast: one row per calendar month.
        partials = mart.aggregate(trips, "load_month").join(
            F.broadcast(monthly_watermarks), "load_month"
        )
        partials = partials.withColumn("stamp", F.unix_micros("max_ingested_at"))
        for part in txn.append(mart.partials, partials).result():
            advance_watermark(txn, mart.name, int(part.partition))


def compact_partials(warehouse: Warehouse, mart: Mart, before: datetime) -> None:
    """Merge partial aggregates older than ``before`` into one partition with their max ``stamp``."""
    with warehouse.store.change() as txn:
        old_parts = [
            p for p in txn.parts(mart.partials) if int(p.partition) < to_micros(before)
        ]
        if len(old_parts) > 1:
            merged = mart.merge(txn.read(mart.partials, old_parts))
            txn.replace(
                mart.partials,
                old_parts,
                with_max_ingested_at(merged, max(int(p.partition) for p in old_parts)),
            )


def split_by_load_time(
    trips: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split trips at the given load times so a long history can be ingested in batches."""
    for cutoff in sorted(cutoffs):
        yield trips.where(F.col("ingested_at") < timestamp_literal(cutoff))
        trips = trips.where(F.col("ingested_at") >= timestamp_literal(cutoff))
    yield trips


def stage_new_trips(txn: Transaction, raw: DataFrame | None = None) -> None:
    """Perform :func:`refresh_staged` within an existing transaction."""
    increment = _read_new_trips(txn, STAGED.name, RAW if raw is None else raw)
    if increment:
        trips, max_ingested_at = increment
        txn.append(STAGED, with_trip_month(stage_trips(trips)), max_ingested_at)
        advance_watermark(txn, STAGED.name, max_ingested_at)


def aggregate_new_trips(
    txn: Transaction, marts: Sequence[Mart], staged: DataFrame | None = None
) -> None:
    """Perform :func:`refresh_marts` within an existing transaction."""
    for mart in marts:
        increment = _read_new_trips(
            txn, mart.name, STAGED if staged is None else staged
        )
        if increment:
            trips, max_ingested_at = increment
            txn.append(
                mart.partials,
                with_max_ingested_at(mart.aggregate(trips), max_ingested_at),
            )
            advance_watermark(txn, mart.name, max_ingested_at)


def is_current(snapshot: Snapshot, mart: Mart) -> bool:
    """Return whether a mart is up to date with the staged table."""
    return not _get_parts_after_watermark(
        snapshot, STAGED, snapshot.marks.get(mart.name)
    )


def reset_mart(txn: Transaction, mart: Mart) -> None:
    """Truncate a mart and clear its watermark so the next refresh processes all staged trips."""
    txn.drop(mart.partials, txn.parts(mart.partials))
    txn.marks.pop(mart.name, None)


def with_max_ingested_at(partials: DataFrame, max_ingested_at: int) -> DataFrame:
    """Set ``max_ingested_at`` and ``stamp`` on every row to the refresh's latest load time."""
    return partials.withColumns(
        {
            "max_ingested_at": timestamp_literal(max_ingested_at),
            "stamp": F.lit(max_ingested_at),
        }
    )


def get_load_bounds(trips: DataFrame) -> Row:
    """Return ``oldest`` and ``newest`` load times (epoch micros) and ``last_id``; null if empty."""
    return trips.selectExpr(
        "unix_micros(min(ingested_at)) AS oldest",
        "unix_micros(max(ingested_at)) AS newest",
        "max(id) AS last_id",
    ).collect()[0]


def newest_stored(snapshot: Snapshot) -> int | None:
    """Return the latest load time in raw or staged. New trips must have a later load time."""
    watermarks = [
        snapshot.marks[table.name]
        for table in (RAW, STAGED)
        if table.name in snapshot.marks
    ]
    return max(watermarks, default=None)


def advance_watermark(txn: Transaction, name: str, value: int) -> None:
    """Advance the named watermark to ``value``. Watermarks never decrease."""
    txn.marks[name] = max(value, txn.marks.get(name, value))


def _get_parts_after_watermark(
    snapshot: Snapshot, table: Table, watermark: int | None
) -> list[Part]:
    return [
        part
        for part in snapshot.parts(table)
        if watermark is None or part.newest > watermark
    ]


def _read_new_trips(
    txn: Transaction, layer: str, source: Table | DataFrame
) -> tuple[DataFrame, int] | None:
    """Return trips past the watermark of ``layer`` and their latest load time, or None if empty.

    Stored tables are pruned using the manifest, which avoids listing the files of older batches.
    """
    watermark = txn.marks.get(layer)
    if isinstance(source, Table):
        parts = _get_parts_after_watermark(txn, source, watermark)
        if not parts:
            return None
        return filter_loaded_after(txn.read(source, parts), watermark), max(
            part.newest for part in parts
        )
    trips = filter_loaded_after(source, watermark)
    bounds = get_load_bounds(trips)
    if bounds.newest is None:
        return None
    advance_watermark(txn, LAST_TRIP_ID, bounds.last_id)
    return trips, bounds.newest
