"""Trip versioning for a corrections feed (``update_id`` plus the raw columns)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.times import EPOCH, timestamp_literal
from tripyard.scaling.lookup import Lookup
from tripyard.sources.scratch import materialize


def high_water_mark(trips: DataFrame) -> DataFrame:
    """Return one row with the latest ``ingested_at`` as ``mark``, defaulting to the epoch."""
    return trips.agg(
        F.coalesce(F.max("ingested_at"), timestamp_literal(EPOCH)).alias("mark")
    )


def filter_loaded_after(trips: DataFrame, watermark: Column | int | None) -> DataFrame:
    """Return the rows ingested strictly after ``watermark``, or all rows if it is None.

    The watermark is either a timestamp column or an integer of epoch microseconds.
    """
    if watermark is None:
        return trips
    return trips.where(
        F.col("ingested_at")
        > (timestamp_literal(watermark) if isinstance(watermark, int) else watermark)
    )


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Deduplicate by trip id, keeping the highest ``ingested_at``, then ``update_id`` (nulls last).

    Each task keeps only its top row per id before the shuffle, however many versions an id has.
    """
    latest_first_window = Window.partitionBy("id").orderBy(
        F.desc("ingested_at"), F.desc("update_id")
    )
    ranked = updates.withColumn("_rank", F.row_number().over(latest_first_window))
    return ranked.where("_rank = 1").drop("_rank")


def find_updates_behind_watermark(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Find latest versions at or before the watermark of ``raw``, which incremental refreshes skip.

    ``problem`` is ``missing`` if the trip is not in ``raw`` and ``stale`` if the stored version is
    older.
    """
    latest = get_latest_versions(updates.select("id", "update_id", "ingested_at"))
    with_watermark = latest.withColumn("mark", high_water_mark(raw).scalar())
    late_updates = materialize(with_watermark.where("ingested_at <= mark"))
    stored = raw.select("id", F.col("ingested_at").alias("stored_at"))
    return (
        late_updates.join(
            Lookup(late_updates.select("id"), ["id"]).join(stored, "left_semi"),
            "id",
            "left",
        )
        .where("stored_at IS NULL OR stored_at < ingested_at")
        .withColumn("problem", F.expr("if(stored_at IS NULL, 'missing', 'stale')"))
        .drop("stored_at")
    )
