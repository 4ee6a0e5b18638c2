"""Weekly average expression shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekly_average(
    trips_col: str = "trip_count", weeks_col: str = "week_count"
) -> Column:
    """Return trips per week rounded half up to two decimal places, or 0 if there are no weeks.

    Integer division avoids floating-point error: as a double, 201 / 200 is just below 1.005.
    """
    hundredths = f"(200 * {trips_col} + {weeks_col}) div (2 * {weeks_col})"
    return F.expr(f"if({weeks_col} > 0, {hundredths} / 100D, 0D)")
