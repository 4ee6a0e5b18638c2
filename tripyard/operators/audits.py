"""Data integrity audits for key violations, orphan records, duplicates and ledger mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.ordering import pack_pair, unpack_second
from tripyard.operators.flows import get_cell_regions
from tripyard.operators.ledger import LEDGER_STATUSES
from tripyard.scaling.lookup import Lookup
from tripyard.scaling.windows import with_group_aggregates
from tripyard.sources.scratch import materialize

# Trips that match on all of these columns are duplicates.
CONTENT_COLUMNS = tuple(schemas.TRIP.names)


def find_key_violations(
    trips: DataFrame, new_trips: DataFrame, ledger: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return duplicate trip keys and load IDs across existing and new rows, and invalid statuses."""
    row_count = F.count("*").alias("row_count")
    trip_key = ("id AS trip_id", "trip_datetime")
    trip_keys = trips.selectExpr(*trip_key).union(new_trips.selectExpr(*trip_key))
    load_ids = ledger.selectExpr("id AS ingestion_id").union(
        requests.select("ingestion_id")
    )

    def find_duplicate_keys(keys: DataFrame, rule: str) -> DataFrame:
        counts = keys.groupBy(*keys.columns).agg(row_count, F.lit(rule).alias("rule"))
        return counts.where("row_count > 1")

    invalid_statuses = ledger.where(
        f"status IS NULL OR status NOT IN {LEDGER_STATUSES}"
    ).selectExpr("'status' AS rule", "id AS ingestion_id", "1L AS row_count")
    return (
        find_duplicate_keys(trip_keys, "trip_key")
        .unionByName(find_duplicate_keys(load_ids, "load_id"), allowMissingColumns=True)
        .unionByName(invalid_statuses, allowMissingColumns=True)
        .select("rule", "trip_id", "trip_datetime", "ingestion_id", "row_count")
    )


def find_orphan_trips(trips: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return trips whose load has no ledger entry.

    Distinct load IDs are anti-joined to the ledger; only the few orphan IDs are joined to trips.
    """
    load_ids = trips.select("ingestion_id").distinct()
    orphan_ids = load_ids.join(
        ledger.selectExpr("id AS ingestion_id"), "ingestion_id", "left_anti"
    )
    orphan_trips = Lookup(materialize(orphan_ids), ["ingestion_id"]).join(
        trips, "left_semi"
    )
    return orphan_trips.select(*trips.columns)


def find_ledger_mismatches(ledger: DataFrame, trips: DataFrame) -> DataFrame:
    """Return loads whose ledger entry is missing or inconsistent with their stored trips."""
    stored_counts = trips.groupBy("ingestion_id").agg(F.count("*").alias("stored_rows"))
    entries = ledger.selectExpr(
        "id AS ingestion_id", "status", "rows_loaded", "true AS is_known"
    )
    problem_expr = """CASE
        WHEN is_known IS NULL THEN 'unknown_load'
        WHEN status = 'completed'
            THEN if(stored_rows != ifnull(rows_loaded, 0), 'count_mismatch', NULL)
        WHEN stored_rows > 0 THEN 'rows_left_behind'
    END AS problem"""
    return (
        entries.join(stored_counts, "ingestion_id", "full")
        .fillna({"stored_rows": 0})
        .selectExpr(
            "ingestion_id", problem_expr, "status", "rows_loaded", "stored_rows"
        )
        .where("problem IS NOT NULL")
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per group of duplicate trips, keyed by the ID of the first one loaded.

    Hashes are counted first, so only the few trips that share a hash are grouped by full content.
    """
    hashed = trips.withColumn("_hash", F.xxhash64(*CONTENT_COLUMNS))
    shared_hashes = materialize(
        hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    candidates = Lookup(shared_hashes, ["_hash"]).join(hashed, "left_semi")

    ingestion_order = pack_pair("unix_micros(ingested_at)", "id")
    per_load = candidates.groupBy(*CONTENT_COLUMNS, "ingestion_id").agg(
        F.count("*").alias("copy_count"), F.min(ingestion_order).alias("arrival")
    )
    content_groups = per_load.groupBy(*CONTENT_COLUMNS).agg(
        unpack_second("min(arrival)").alias("first_id"),
        F.sum("copy_count").alias("copy_count"),
        F.count("*").alias("load_count"),
    )
    return content_groups.where("copy_count > 1").select(
        "first_id", "region", "trip_datetime", "datasource", "copy_count", "load_count"
    )


def find_duplicate_loads(trips: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return loads that contain exactly the same trips as an earlier load, in any order.

    Each load is fingerprinted by its row count and the sums of two 64-bit row hashes, so only one
    row per load is shuffled and no pairwise comparison is needed.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *CONTENT_COLUMNS).cast("decimal(28, 0)")).alias(
            f"hash_{seed}"
        )
        for seed in (1, 2)
    ]
    fingerprints = trips.groupBy("ingestion_id").agg(
        F.count("*").alias("trip_count"),
        *hash_sums,
        F.min("ingested_at").alias("loaded_at"),
    )
    paths = ledger.selectExpr("id AS ingestion_id", "file_path")
    loads_with_original = with_group_aggregates(
        materialize(fingerprints.join(paths, "ingestion_id", "left")),
        ["trip_count", "hash_1", "hash_2"],
        spread_by="ingestion_id",
        original=(F.min, F.struct("loaded_at", "ingestion_id", "file_path")),
    )
    return loads_with_original.where(
        "ingestion_id != original.ingestion_id"
    ).selectExpr(
        "ingestion_id",
        "original.ingestion_id AS original_id",
        "trip_count",
        "file_path = original.file_path AS same_path",
    )


def find_mislabelled_trips(staged: DataFrame) -> DataFrame:
    """Return trips whose region differs from the majority region of their origin cell."""
    majority_cells = get_cell_regions(staged).where("2 * region_trips > cell_trips")
    cell_regions = materialize(
        majority_cells.selectExpr("origin_grid", "region AS usual_region")
    )
    trips = staged.select("id", "origin_grid", "region")
    mislabelled = (
        Lookup(cell_regions, ["origin_grid"])
        .join(trips)
        .where("region != usual_region")
    )
    return mislabelled.select("id", "origin_grid", "region", "usual_region")
