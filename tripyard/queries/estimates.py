"""Approximate queries and ML models. Their tests check error bounds and holdout accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import timestamp_literal, utc
from tripyard.models.anomalies import score_trips
from tripyard.models.destinations import (
    fit_destination_model,
    with_predicted_destination,
)
from tripyard.models.forecast import forecast_regions
from tripyard.models.hubs import find_hubs
from tripyard.models.regions import predict_regions
from tripyard.operators import sketches
from tripyard.operators.distances import estimate_length_quantiles
from tripyard.operators.marts import count_weekly
from tripyard.plans.refresh import refresh_marts
from tripyard.plans.warehouse import WEEKLY_ROUTES
from tripyard.queries.inputs import create_empty_warehouse, raw_trips, read_staged_trips
from tripyard.sources.tables import read_table

# Models are trained on trips before this Monday and evaluated on the rest.
HOLDOUT_START = utc(2025, 3, 3)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes per region, weekly and overall, from stored mergeable sketches."""
    warehouse = create_empty_warehouse(spark)
    refresh_marts(warehouse, [WEEKLY_ROUTES], read_staged_trips(spark, data_dir))
    return sketches.estimate_distinct_routes(warehouse.table("route_partials"))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of trip distance for each datasource."""
    return estimate_length_quantiles(raw_trips(spark, data_dir))


def approx_busiest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter trip groups (threshold: 0.1% of all trips) without building the mart."""
    return sketches.find_heavy_hitters(read_staged_trips(spark, data_dir))


def forecast_weekly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual trip counts per region for four holdout weeks."""
    return forecast_regions(
        count_weekly(read_staged_trips(spark, data_dir)), HOLDOUT_START.date()
    )


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual destination cell for each holdout trip."""
    staged = read_staged_trips(spark, data_dir)
    is_holdout = F.col("trip_datetime") >= timestamp_literal(HOLDOUT_START)
    model = fit_destination_model(staged.where(~is_holdout))
    predictions = with_predicted_destination(staged.where(is_holdout), model)
    return predictions.select("id", "destination_grid", "predicted_grid")


def infer_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a region for each incoming record so that missing labels can be imputed."""
    records = read_table(spark, data_dir, "trip_records")
    return predict_regions(read_staged_trips(spark, data_dir), records)


def origin_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five pickup hubs per region."""
    return find_hubs(raw_trips(spark, data_dir))


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's anomaly score within its region from its endpoints, distance and time."""
    return score_trips(read_staged_trips(spark, data_dir))
