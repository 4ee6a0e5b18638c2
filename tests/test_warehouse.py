"""Tests for refreshing, compacting and repairing the warehouse layers."""

from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    parse_utc,
    make_df,
    collect_sorted_rows,
    trip,
    make_trips_df,
    make_updates_df,
)
from tests.comparison import assert_same_rows
from tripyard import schemas
from tripyard.operators import marts
from tripyard.operators.staging import POINT_COLUMNS, stage_trips
from tripyard.plans import compaction, refresh, repairs
from tripyard.plans.warehouse import (
    RAW,
    STAGED,
    TRIP_GROUPS,
    WEEKLY_ROUTES,
    WEEKLY_TRIPS,
)

EARLY_TRIPS = [
    trip(1, made="2024-01-01 06:00", loaded="2024-02-01"),
    trip(2, made="2024-01-03 07:00", loaded="2024-02-02", ingestion_id="load-2"),
    trip(
        3,
        (7.68, 45.07),
        made="2023-11-30 23:59:59",
        loaded="2024-02-02",
        region="Birch",
    ),
]
LATE_TRIPS = [
    trip(4, made="2024-01-02 08:00", loaded="2024-06-01", ingestion_id="load-3")
]


def append_and_refresh(warehouse, *batches):
    for batch in batches:
        refresh.append_trips(warehouse, make_trips_df(warehouse.spark, *batch))
        refresh.refresh(warehouse)


def assert_matches_full_rebuild(warehouse, *expected):
    staged = stage_trips(make_trips_df(warehouse.spark, *expected)).drop(*POINT_COLUMNS)
    assert_same_rows(warehouse.table("staged").select(staged.columns), staged)
    assert_same_rows(warehouse.table("trip_groups"), marts.group_trips(staged))
    assert_same_rows(warehouse.table("weekly_trips"), marts.count_weekly(staged))


def test_empty_warehouse_can_be_read_and_refreshed(warehouse):
    append_and_refresh(warehouse, [])
    assert warehouse.store.version() == 0
    assert warehouse.high_water_mark("staged") == parse_utc("1970-01-01")
    rows = collect_sorted_rows(
        warehouse.sql("SELECT count(*) FROM weekly_trips WHERE region = :r", r="x")
    )
    assert rows == [(0,)]


def test_late_arriving_trip_is_counted_once_in_its_event_week(warehouse):
    append_and_refresh(warehouse, EARLY_TRIPS, LATE_TRIPS)
    version = warehouse.store.version()
    refresh.refresh(warehouse)
    assert warehouse.store.version() == version
    assert warehouse.high_water_mark("weekly_trips") == parse_utc("2024-06-01")
    assert collect_sorted_rows(
        warehouse.table("weekly_partials").drop("origin_grid")
    ) == [
        ("Alder", date(2024, 1, 1), 1, parse_utc("2024-06-01")),
        ("Alder", date(2024, 1, 1), 2, parse_utc("2024-02-02")),
        ("Birch", date(2023, 11, 27), 1, parse_utc("2024-02-02")),
    ]
    assert_matches_full_rebuild(warehouse, *EARLY_TRIPS, *LATE_TRIPS)


def test_watermark_is_enforced_only_after_first_refresh(warehouse):
    append_and_refresh(warehouse, [trip(1, loaded="1969-12-31")])
    assert warehouse.table("trip_groups").count() == 1
    with pytest.raises(refresh.BehindWatermarkError):
        append_and_refresh(warehouse, [trip(2, loaded="1969-12-31")])
    assert warehouse.table("raw").count() == 1


def test_reads_and_refreshes_prune_unneeded_files(warehouse, tmp_path):
    append_and_refresh(warehouse, EARLY_TRIPS)
    for file in tmp_path.glob("warehouse/*/*/trip_month=2023-11-01/*.parquet"):
        file.write_bytes(b"made-up damage that fails any read of this file")
    append_and_refresh(warehouse, LATE_TRIPS)
    result = warehouse.trips_between(
        parse_utc("2023-12-01"), parse_utc("2024-01-03 07:00")
    )
    assert collect_sorted_rows(result, "id", "trip_month") == [
        (1, date(2024, 1, 1)),
        (4, date(2024, 1, 1)),
    ]
    assert warehouse.trips_between(
        parse_utc("2023-01-01"), parse_utc("2023-11-01")
    ).isEmpty()


def test_compaction_preserves_results(warehouse):
    latest = trip(5, loaded="2024-08-01")
    unstaged = trip(6, loaded="2024-09-01")
    append_and_refresh(warehouse, EARLY_TRIPS, LATE_TRIPS, [latest])
    refresh.append_trips(warehouse, make_trips_df(warehouse.spark, unstaged))
    for _ in range(2):
        refresh.compact_partials(warehouse, TRIP_GROUPS, before=parse_utc("2024-08-01"))
        compaction.compact_trips(warehouse)
    assert collect_sorted_rows(
        warehouse.table("group_partials"), "max_ingested_at", "trip_count"
    ) == [
        (parse_utc("2024-06-01"), 1),
        (parse_utc("2024-06-01"), 3),
        (parse_utc("2024-08-01"), 1),
    ]
    assert [
        len(warehouse.store.snapshot().parts(table)) for table in (RAW, STAGED)
    ] == [2, 2]
    refresh.refresh(warehouse)
    refresh.rebuild_marts(warehouse, [WEEKLY_TRIPS])
    assert_matches_full_rebuild(warehouse, *EARLY_TRIPS, *LATE_TRIPS, latest, unstaged)


def test_corrections_upsert_trips_into_staged_table_and_marts(spark, warehouse):
    append_and_refresh(warehouse, EARLY_TRIPS)
    refresh.refresh_marts(warehouse, [WEEKLY_ROUTES])
    refresh.append_trips(warehouse, make_trips_df(spark, *LATE_TRIPS))
    updated = trip(
        1, (-5.6, 42.6), made="2024-03-05 20:00", loaded="2024-07-02", update_id=3
    )
    inserted = trip(9, made="2024-01-02 09:00", loaded="2024-07-01", update_id=5)
    updates = make_updates_df(
        spark,
        *(updated, updated, inserted),
        trip(1, loaded="2024-07-02", region="Loses the tie", update_id=2),
        trip(1, loaded="2024-07-01", region="Older", update_id=4),
        trip(2, loaded="2024-06-01", region="At the mark", update_id=6),
    )
    original_parts = set(warehouse.store.snapshot().parts(STAGED))
    repairs.merge_corrections(warehouse, updates)
    version = warehouse.store.version()
    repairs.merge_corrections(warehouse, updates)
    assert warehouse.store.version() == version
    assert original_parts < set(warehouse.store.snapshot().parts(STAGED))
    assert_matches_full_rebuild(
        warehouse, updated, inserted, *EARLY_TRIPS[1:], *LATE_TRIPS
    )
    refresh.refresh_marts(warehouse, [WEEKLY_ROUTES])
    assert collect_sorted_rows(
        warehouse.table("route_partials"), "sum(trip_count)"
    ) == [(5,)]


def test_sparse_corrections_write_only_changed_rows(spark, warehouse):
    history = [
        trip(n, made=f"2023-{n % 6 + 1:02}-{n // 6 + 1:02} 06:00") for n in range(120)
    ]
    append_and_refresh(warehouse, history)
    original_parts = warehouse.store.snapshot().parts(STAGED)
    # The first batch leaves the group's first and last trips unchanged; the second updates them.
    for day, ids in (("2024-03-01", (7, 50, 64)), ("2024-03-02", (0, 7, 119))):
        for n in ids:
            history[n] = trip(n, (-5.6, 42.6), made=day, loaded=day, update_id=n)
        repairs.merge_corrections(
            warehouse, make_updates_df(spark, *(history[n] for n in ids))
        )
        assert_matches_full_rebuild(warehouse, *history)
    snapshot = warehouse.store.snapshot()
    assert (
        snapshot.parts(STAGED)[: len(original_parts)] == original_parts
        and not warehouse.store.unused_folders()
    )
    assert (
        snapshot.read(STAGED, snapshot.parts(STAGED)[len(original_parts) :]).count()
        == 5
    )

    compaction.compact_trips(warehouse)
    assert not any(
        "withdrawn" in name for name in warehouse.store.snapshot().manifest()["tables"]
    )
    assert_matches_full_rebuild(warehouse, *history)


def test_compaction_clusters_by_origin_grid_and_is_idempotent(warehouse):
    for batch_index, day in enumerate(["2024-02-01", "2024-02-02"]):
        origins = [(-100 + n % 4 * 60, 10) for n in range(200)]
        append_and_refresh(
            warehouse,
            [
                trip(1000 * batch_index + n, p, loaded=day)
                for n, p in enumerate(origins)
            ],
        )
    version = warehouse.store.version()
    compaction.compact_if_fragmented(warehouse, max_batches=2)
    assert warehouse.store.version() == version
    for _ in range(2):
        compaction.compact_trips(warehouse, file_bytes=8_000)
        assert warehouse.store.version() == version + 1
    by_file = warehouse.store.snapshot().read_with_origin(STAGED).groupBy("_file")
    grid_ranges = collect_sorted_rows(
        by_file.agg(F.min("origin_grid"), F.max("origin_grid")).drop("_file")
    )
    assert len(grid_ranges) > 1 and all(
        prev[1] <= curr[0] for prev, curr in pairwise(grid_ranges)
    )


def test_rollback_is_atomic_and_idempotent(spark, warehouse, monkeypatch):
    append_and_refresh(warehouse, EARLY_TRIPS, LATE_TRIPS)
    ledger = make_df(
        spark, [("load-1", "a", "failed"), ("load-2", "b", "Failed")], schemas.LEDGER
    )

    def simulate_crash(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(repairs, "group_trips", simulate_crash)
        repairs.remove_failed_loads(warehouse, ledger)
    assert warehouse.table("raw").count() == warehouse.table("staged").count() == 4
    repairs.remove_failed_loads(warehouse, ledger)
    version = warehouse.store.version()
    repairs.remove_failed_loads(warehouse, ledger)
    assert warehouse.store.version() == version
    assert collect_sorted_rows(warehouse.table("raw"), "id") == [(2,), (4,)]
    assert_matches_full_rebuild(warehouse, EARLY_TRIPS[1], *LATE_TRIPS)


def test_small_month_partitions_do_not_skew_scan_tasks(spark, warehouse, configure):
    configure("spark.sql.files.openCostInBytes", "4m")
    cores = spark.sparkContext.defaultParallelism
    late_trips = make_trips_df(
        spark, *(trip(-n, made=f"{2020 - n}-01-01") for n in range(1, 2 * cores + 1))
    )
    random_coords = {
        name: (F.rand(seed) * 90).cast(schemas.RAW_TRIPS[name].dataType)
        for seed, name in enumerate(("origin_lat", "origin_lon", "destination_lat"))
    }
    template = F.broadcast(make_trips_df(spark, trip(0)).drop("id"))
    bulk_trips = (
        spark.range(0, 100_000 * cores, 1, cores)
        .crossJoin(template)
        .withColumns(random_coords)
    )
    refresh.append_trips(warehouse, bulk_trips.unionByName(late_trips))
    raw = warehouse.table("raw")
    rows_per_task = [
        count
        for _, count in collect_sorted_rows(raw.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == 100_002 * cores and max(rows_per_task) < 150_000
    assert raw.sparkSession is spark
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"
