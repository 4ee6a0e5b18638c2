"""Every query with an exact result, against its SQL statement in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.comparison import assert_same_rows, run_sql
from tripyard.queries import (
    audits,
    estimates,
    files,
    flows,
    layers,
    networks,
    records,
    reports,
    status,
    streams,
)

REFERENCE_SQL_BY_QUERY = {
    files.validate_trip_files: files.FILE_VALIDATION_SQL,
    files.read_trip_files: files.FILE_RECORDS_SQL,
    files.ingest_trip_files: files.LOAD_OUTCOMES_SQL,
    files.rejected_file_records: files.FILE_REJECTS_SQL,
    files.load_event_log: files.LOAD_EVENTS_SQL,
    files.files_to_weekly_average: files.LOADED_REGION_AVERAGES_SQL,
    files.resume_ingestion: files.LOADED_WEEKLY_TRIPS_SQL,
    files.lenient_ingest_trip_files: files.LENIENT_OUTCOMES_SQL,
    files.retry_failed_loads: files.OUTAGE_ATTEMPTS_SQL,
    files.diagnose_failed_loads: files.LOAD_ERRORS_SQL,
    records.parse_trip_records: records.PARSED_RECORDS_SQL,
    records.quarantine_trip_records: records.QUARANTINED_RECORDS_SQL,
    records.load_rule_counts: records.RULE_COUNTS_SQL,
    records.load_progress: records.PROGRESS_EVENTS_SQL,
    layers.refresh_staged_trips: layers.STAGED_TRIPS_SQL,
    layers.preview_trips: layers.FIRST_STAGED_TRIPS_SQL,
    layers.staged_trip_points: layers.TRIP_POINTS_SQL,
    layers.refresh_trip_groups: layers.TRIP_GROUPS_SQL,
    layers.refresh_weekly_trips: layers.WEEKLY_TRIPS_SQL,
    layers.trip_group_partials: layers.GROUP_PARTIALS_SQL,
    layers.weekly_trip_partials: layers.WEEKLY_PARTIALS_SQL,
    layers.compact_group_partials: layers.COMPACTED_PARTIALS_SQL,
    layers.trip_groups_ordered: layers.RANKED_GROUPS_SQL,
    layers.weekly_trips_ordered: layers.RANKED_WEEKLY_SQL,
    layers.raw_month_range: layers.TRIPS_IN_RANGE_SQL,
    layers.query_layers: layers.LAYER_SIZES_SQL,
    layers.roll_back_failed_loads: layers.WEEKLY_WITHOUT_FAILED_SQL,
    layers.merge_staged_trips: layers.CORRECTED_STAGED_SQL,
    layers.restate_trip_groups: layers.CORRECTED_GROUPS_SQL,
    layers.restate_weekly_trips: layers.WEEKLY_CHANGES_SQL,
    layers.updates_after_mark: layers.UPDATES_AFTER_WATERMARK_SQL,
    layers.updates_missed_by_mark: layers.MISSED_UPDATES_SQL,
    reports.weekly_average_bbox: reports.BOX_AVERAGES_SQL,
    reports.weekly_counts_bbox: reports.BOX_WEEKS_SQL,
    reports.weekly_average_bbox_cells: reports.BOX_CELL_AVERAGES_SQL,
    reports.trips_in_bbox: reports.TRIPS_IN_BOX_SQL,
    reports.weekly_average_region: reports.REGION_AVERAGES_SQL,
    reports.weekly_counts_region: reports.REGION_TRENDS_SQL,
    reports.top_regions: reports.BUSIEST_REGIONS_SQL,
    reports.trips_in_top_regions: reports.TRIPS_IN_BUSIEST_REGIONS_SQL,
    reports.latest_trip_per_datasource: reports.DATASOURCE_FRESHNESS_SQL,
    reports.latest_datasource_top_regions: reports.LATEST_DATASOURCE_SQL,
    reports.regions_for_datasource: reports.DATASOURCE_REGIONS_SQL,
    reports.demand_totals: reports.DEMAND_CUBE_SQL,
    status.update_run_ledger: status.UPDATED_LEDGER_SQL,
    status.run_outcomes: status.RUN_OUTCOMES_SQL,
    status.events_until_terminal: status.EVENTS_UNTIL_TERMINAL_SQL,
    status.encode_status_events: status.ENCODED_EVENTS_SQL,
    status.decode_status_messages: status.DECODED_MESSAGES_SQL,
    status.step_durations: status.STEP_STATISTICS_SQL,
    status.stalled_runs: status.STALLED_RUNS_SQL,
    status.overlapping_runs: status.OVERLAPPING_RUNS_SQL,
    status.daily_load_health: status.DAILY_HEALTH_SQL,
    audits.audit_keys: audits.KEY_VIOLATIONS_SQL,
    audits.orphan_trips: audits.ORPHAN_TRIPS_SQL,
    audits.reconcile_loads: audits.LEDGER_MISMATCHES_SQL,
    audits.repeated_trips: audits.DUPLICATE_TRIPS_SQL,
    audits.reloaded_files: audits.DUPLICATE_LOADS_SQL,
    audits.suspect_region_labels: audits.MISLABELLED_TRIPS_SQL,
    audits.late_trip_profile: audits.LATENESS_PROFILE_SQL,
    audits.datasource_coverage: audits.DATASOURCE_COVERAGE_SQL,
    audits.datasource_gaps: audits.ACTIVITY_GAPS_SQL,
    flows.top_destinations: flows.TOP_DESTINATIONS_SQL,
    flows.cell_flow_balance: flows.CELL_BALANCE_SQL,
    flows.commute_pairs: flows.COMMUTES_SQL,
    flows.region_flow_matrix: flows.REGION_FLOWS_SQL,
    flows.neighbour_trip_groups: flows.NEARBY_COUNTS_SQL,
    flows.trip_groups_by_precision: flows.GROUPING_BY_PRECISION_SQL,
    flows.trip_distance_stats: flows.LENGTH_STATISTICS_SQL,
    flows.similar_trip_counts: flows.SIMILAR_TRIP_COUNTS_SQL,
    networks.cell_rank: networks.PAGE_RANK_SQL,
    networks.connected_areas: networks.TWO_WAY_AREAS_SQL,
    networks.demand_hotspots: networks.DEPARTURE_HOTSPOTS_SQL,
    streams.stream_ingest_files: streams.FILE_TRIP_GROUPS_SQL,
    streams.watch_load_requests: files.LOAD_OUTCOMES_SQL,
    streams.stream_trip_groups: streams.RECORD_TRIP_GROUPS_SQL,
    streams.stream_weekly_trips: streams.WEEKLY_TRIPS_SQL,
    streams.stream_weekly_average_bbox: streams.BOX_TOTALS_SQL,
    streams.stream_merge_trips: streams.LATEST_VERSIONS_SQL,
    streams.stream_completed_trips: streams.COMPLETED_TRIPS_SQL,
    streams.stream_run_status: streams.RUN_BOARD_SQL,
    streams.follow_load_status: streams.DELIVERED_MESSAGES_SQL,
}
QUERIES_WITHOUT_REFERENCE_SQL = [
    networks.flow_communities,
    estimates.approx_distinct_routes,
    estimates.approx_distance_quantiles,
    estimates.approx_busiest_groups,
    estimates.forecast_weekly_trips,
    estimates.predict_destination,
    estimates.infer_region,
    estimates.origin_hubs,
    estimates.unusual_trip_scores,
]

# The awkward tables are also queried far from UTC and without any broadcast.
EDGE_CASE_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Tables(NamedTuple):
    kind: str
    spark: SparkSession
    folder: str


@pytest.fixture(scope="module", params=["given", "awkward", "empty"])
def tables(request, spark, data_dir, tmp_path_factory):
    if request.param == "given":
        return Tables(request.param, spark, data_dir("0.001"))
    session = spark.newSession()
    folder = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        write_empty_tables(folder)
    else:
        write_edge_case_tables(folder)
        for key, value in EDGE_CASE_SPARK_CONF.items():
            session.conf.set(key, value)
    return Tables(request.param, session, str(folder))


@pytest.fixture(scope="module")
def result_of(request, tables):
    """Runs the selected queries ahead of their tests and side by side; each leaves cores idle."""

    def run(query):
        return query(tables.spark, tables.folder).toArrow()

    calls = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected = [
        c["query"] for c in calls if c.get("tables") == tables.kind and "query" in c
    ]
    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        pools = {streams.__name__: stream_pool}
        results = {
            q: pools.get(q.__module__, batch_pool).submit(run, q) for q in selected
        }
        yield lambda query: results[query].result()
        for result in results.values():
            result.cancel()


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_its_sql(tables, result_of, query):
    assert_same_rows(
        result_of(query), run_sql(tables.folder, REFERENCE_SQL_BY_QUERY[query])
    )


def test_loaded_trips_match_their_sql_and_have_unique_ids(tables):
    raw = files.load_raw_trips(tables.spark, tables.folder)
    assert_same_rows(
        raw.drop("id", "ingested_at"), run_sql(tables.folder, files.LOADED_TRIPS_SQL)
    )
    assert raw.dropna().select("id").distinct().count() == raw.count()


def test_compacted_months_match_their_sql_and_are_one_file_each(tables):
    report = layers.compact_trip_tables(tables.spark, tables.folder).toArrow()
    expected = run_sql(tables.folder, layers.MONTHLY_BATCHES_SQL)
    assert_same_rows(report.drop(["files_before", "files_after"]), expected)
    for month in report.to_pylist():
        assert (
            month["files_before"] >= month["batch_count"] >= month["files_after"] == 1
        )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_REFERENCE_SQL)
def test_nothing_is_learnt_from_no_trips(spark, tmp_path, query):
    write_empty_tables(tmp_path)
    assert query(spark, str(tmp_path)).collect() == []
