"""Forecast weekly demand as total demand multiplied by each region's share.

Holidays affect all regions together, so they cancel out of the shares. The overall trend is fitted
with medians, which are robust to a few outlier weeks. All weeks are used, with exponential decay.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.reports import count_region_weekly_trips
from tripyard.sources.scratch import materialize

# Weekly exponential decay factors for the overall trend and the regional shares, respectively.
_TREND_DECAY = 0.96
_DECAY = 0.88
# Prior scale of a share's weekly drift. Larger estimates need support from the region's counts.
_TYPICAL_DRIFT = 0.01


def forecast_regions(weekly: DataFrame, first_week: date, weeks: int = 4) -> DataFrame:
    """Forecast each region's trips for ``weeks`` weeks from ``first_week``, which must be a Monday.

    The model is trained only on earlier weeks of the weekly mart. ``actual_count`` is the mart's
    count for each forecast week, so a past ``first_week`` produces a backtest.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    week_offset = (F.date_diff("week_start", F.lit(first_week)) / 7).cast("int")
    counts = materialize(
        count_region_weekly_trips(weekly).withColumn("week", week_offset)
    )
    history = counts.where("week < 0")

    # Safe to collect: one row per calendar week.
    totals = dict(history.groupBy("week").sum("trip_count").collect())
    intercept, slope = _fit_theil_sen(totals)
    latest_week = max(totals, default=0)
    exposure = {w: trips * _DECAY ** (latest_week - w) for w, trips in totals.items()}
    total_weight = sum(exposure.values()) or 1.0
    mean_week = sum(w * weight for w, weight in exposure.items()) / total_weight
    variance = (
        sum((w - mean_week) ** 2 * weight for w, weight in exposure.items())
        / total_weight
    )

    weighted_count = f"trip_count * pow({_DECAY}D, {latest_week} - week)"
    shares = history.groupBy("region").agg(
        F.expr(f"sum({weighted_count}) / {total_weight}D AS share"),
        F.expr(
            f"sum({weighted_count} * (week - {mean_week}D))"
            f" / (sum({weighted_count}) * {variance}D + {_TYPICAL_DRIFT**-2}D) AS drift"
        ),
    )
    trend = f"greatest({intercept}D + {slope}D * week, 0)"
    return (
        shares.withColumn("week", F.explode(F.lit(list(range(weeks)))))
        .join(counts.drop("week_start"), ["region", "week"], "left")
        .select(
            "region",
            F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
            F.expr(
                f"{trend} * share * greatest(1 + drift * (week - {mean_week}D), 0) AS forecast"
            ),
            F.zeroifnull("trip_count").alias("actual_count"),
        )
    )


def _fit_theil_sen(totals: Mapping[int, int]) -> tuple[float, float]:
    """Fit a recency-weighted Theil-Sen line to weekly totals and return its intercept and slope."""
    if not totals:
        return 0.0, 0.0
    weeks, values = np.array(sorted(totals.items()), float).T
    weights = _TREND_DECAY ** (weeks[-1] - weeks)
    earlier, later = np.triu_indices(len(weeks), 1)
    slopes = (values[later] - values[earlier]) / (weeks[later] - weeks[earlier])
    slope = _weighted_median(slopes, weights[earlier] * weights[later])
    return _weighted_median(values - slope * weeks, weights), slope


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    if not weights.any():
        return 0.0
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))
