"""Predict the region of incoming records from their origin coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.points import is_point, latitude_text, longitude_text
from tripyard.functions.text import null_if_empty, trim_whitespace
from tripyard.models.backoff import BackoffClassifier
from tripyard.operators.reports import get_busiest_regions
from tripyard.operators.staging import with_grid_cells
from tripyard.sources.scratch import materialize

_CELL_LENGTHS = (5, 4, 3, 2)
_CLASSIFIER = BackoffClassifier([(f"cell_{length}",) for length in _CELL_LENGTHS])


def predict_regions(staged: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``given_region`` and ``predicted_region`` for each raw record with a parseable origin.

    The prediction is the most frequent region among stored trips in the smallest non-empty cell
    containing the origin, falling back to the busiest region overall.
    """
    model = materialize(_CLASSIFIER.fit(_with_enclosing_cells(staged), "region"))
    origins = records.where(is_point(F.col("origin_coord"))).select(
        "ingestion_id",
        "record_no",
        null_if_empty(trim_whitespace("region")).alias("given_region"),
        _to_degrees(longitude_text("origin_coord")).alias("origin_lon"),
        _to_degrees(latitude_text("origin_coord")).alias("origin_lat"),
    )
    features = _with_enclosing_cells(with_grid_cells(origins, ["origin"]))
    busiest_region = get_busiest_regions(staged, k=1).select("region").scalar()
    predictions = _CLASSIFIER.predict(
        model, features, "predicted_region", busiest_region
    )
    return predictions.select(
        "ingestion_id", "record_no", "given_region", "predicted_region"
    )


def _with_enclosing_cells(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"cell_{n}": F.substring("origin_grid", 1, n) for n in _CELL_LENGTHS}
    )


def _to_degrees(text: Column) -> Column:
    """Parse and clamp an unvalidated coordinate so that a value of any size maps to some cell."""
    return F.least(F.greatest(text.try_cast("double"), F.lit(-1000.0)), F.lit(1000.0))
