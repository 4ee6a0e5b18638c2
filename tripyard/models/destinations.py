"""Predict a trip's destination from its origin and start time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.models.backoff import BackoffClassifier
from tripyard.operators.staging import with_grid_cells
from tripyard.sources.scratch import materialize

_CLASSIFIER = BackoffClassifier(
    contexts=(
        ("origin_block", "time_bucket"),
        ("origin_grid", "time_bucket"),
        ("origin_grid",),
        ("origin_zone", "region"),
    ),
    min_examples=8,
)


def fit_destination_model(staged: DataFrame) -> DataFrame:
    """Fit a lookup table of the most frequent destination cell by origin and time of day."""
    return materialize(_CLASSIFIER.fit(_with_features(staged), "destination_grid"))


def with_predicted_destination(staged: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_grid``, falling back to the origin cell when no context matches."""
    features = _with_features(staged)
    predictions = _CLASSIFIER.predict(
        model, features, "predicted_grid", F.col("origin_grid")
    )
    return predictions.drop("origin_block", "origin_zone")


def _with_features(staged: DataFrame) -> DataFrame:
    """Add a finer cell (about 1 km) and a coarser one (about 150 km) for the origin."""
    with_blocks = with_grid_cells(staged, ["origin"], length=6, suffix="block")
    return with_blocks.withColumn("origin_zone", F.substring("origin_grid", 1, 3))
