"""Predict the most frequent label of the most specific context with enough training examples."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.scaling.lookup import Lookup


@dataclass(frozen=True)
class BackoffClassifier:
    """Classifier over ``contexts``: sets of feature columns ordered from most to least specific.

    Backs off to the next context when one occurs in fewer than ``min_examples`` training rows.
    """

    contexts: Sequence[Sequence[str]]
    min_examples: int = 1

    def fit(self, examples: DataFrame, label_col: str) -> DataFrame:
        """Fit the model and return a ``context, label`` table. Ties go to the smallest label."""
        keys = F.array(*map(self._key, range(len(self.contexts))))
        pairs = examples.select(
            F.explode(keys).alias("context"), F.col(label_col).alias("label")
        )
        return (
            pairs.groupBy("context", "label")
            .count()
            .groupBy("context")
            .agg(
                F.expr("min(struct(-count, label)).label AS label"),
                F.sum("count").alias("seen"),
            )
            .where(F.col("seen") >= self.min_examples)
            .drop("seen")
        )

    def predict(
        self, model: DataFrame, df: DataFrame, output_col: str, default: Column
    ) -> DataFrame:
        """Add the prediction as ``output_col``, using ``default`` when no context matches."""
        lookup = Lookup(model, ["context"])
        label_cols = [f"_answer_{level}" for level in range(len(self.contexts))]
        for level, label_col in enumerate(label_cols):
            df = lookup.join(df.withColumn("context", self._key(level)), "left")
            df = df.withColumnRenamed("label", label_col).drop("context")
        return df.withColumn(output_col, F.coalesce(*label_cols, default)).drop(
            *label_cols
        )

    def _key(self, level: int) -> Column:
        return F.xxhash64(F.lit(level), *self.contexts[level])
