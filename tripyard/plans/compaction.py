"""Compact small ingestion batches into fewer, sorted files.

Rows and high-water marks are unchanged. Rewritten parts retain their latest ingestion time, so
incremental refreshes do not treat their trips as new.
"""

import math
from collections import Counter
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import from_micros
from tripyard.plans.refresh import compact_partials
from tripyard.plans.warehouse import MARTS, RAW, REJECTS, STAGED, TRIP_GROUPS, Warehouse
from tripyard.sources.store import Transaction, Snapshot, Table

TARGET_FILE_BYTES = 128 << 20

# Within a monthly partition, raw trips are sorted by time and staged trips by location.
_SORT_COLUMNS = {RAW: ("trip_datetime", "id"), STAGED: ("origin_grid", "id")}


def compact_trips(warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the raw and staged tables, and permanently remove all soft-deleted rows."""
    with warehouse.store.change() as txn:
        for table in _SORT_COLUMNS:
            stale_parts = txn.parts_with_withdrawn(table)
            months = {
                p.partition
                for p in txn.parts(table)
                if p.level == 0 or p in stale_parts
            }
            _rewrite_months(txn, table, months, file_bytes, stale_parts)
            txn.forget_withdrawals(table)
        txn.purge(REJECTS)
        txn.purge(TRIP_GROUPS.partials)


def compact_if_fragmented(warehouse: Warehouse, max_batches: int = 16) -> None:
    """Compact months and marts that exceed ``max_batches``. If none do, no Spark job runs."""
    with warehouse.store.change() as txn:
        for table in _SORT_COLUMNS:
            batch_counts = Counter(
                part.partition for part in txn.parts(table) if part.level == 0
            )
            fragmented_months = {
                month for month, count in batch_counts.items() if count > max_batches
            }
            _rewrite_months(txn, table, fragmented_months, TARGET_FILE_BYTES)
    snapshot = warehouse.store.snapshot()
    for mart in MARTS:
        if len(snapshot.parts(mart.partials)) > max_batches:
            compact_partials(
                warehouse, mart, before=from_micros(snapshot.marks[mart.name])
            )


def build_compaction_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Report trip, source batch and before/after file counts per layer and month."""

    def compute_monthly_stats(snapshot: Snapshot, table: Table) -> DataFrame:
        return (
            snapshot.read_with_origin(table)
            .groupBy("trip_month", "_batch", "_file")
            .agg(F.count("*").alias("trips"), F.max("ingested_at").alias("newest"))
            .groupBy("trip_month")
            .agg(
                F.sum("trips").alias("trip_count"),
                F.max("newest").alias("max_ingested_at"),
                F.count_distinct("_batch").alias("batch_count"),
                F.count("*").alias("files"),
            )
        )

    def build_layer_report(table: Table) -> DataFrame:
        stats_before = compute_monthly_stats(before, table).selectExpr(
            "trip_month", "batch_count", "files files_before"
        )
        stats_after = (
            compute_monthly_stats(after, table)
            .drop("batch_count")
            .withColumnRenamed("files", "files_after")
        )
        return stats_after.join(stats_before, "trip_month").select(
            F.lit(table.name).alias("layer"),
            *("trip_month", "trip_count", "max_ingested_at"),
            *("batch_count", "files_before", "files_after"),
        )

    return reduce(DataFrame.union, map(build_layer_report, _SORT_COLUMNS))


def _rewrite_months(
    txn: Transaction,
    table: Table,
    months: set[str],
    file_bytes: int,
    stale_parts: Collection = (),
) -> None:
    """Merge each month's new, small and stale parts, unless they are a single non-stale file."""
    selected_parts, total_bytes = [], 0
    for month in months:
        sizes = {
            p: txn.size_of(table, p) for p in txn.parts(table) if p.partition == month
        }
        candidates = [
            p
            for p in sizes
            if p.level == 0 or sizes[p].bytes < file_bytes or p in stale_parts
        ]
        if sum(sizes[part].files for part in candidates) > 1 or any(
            p in stale_parts for p in candidates
        ):
            selected_parts += candidates
            total_bytes += sum(sizes[part].bytes for part in candidates)
    if selected_parts:
        sort_columns = ("trip_month", *_SORT_COLUMNS[table])
        num_files = math.ceil(total_bytes / file_bytes)
        df = txn.read(table, selected_parts).repartitionByRange(
            num_files, *sort_columns
        )
        txn.replace(
            table, selected_parts, df.sortWithinPartitions(*sort_columns), level=1
        )
