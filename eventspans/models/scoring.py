"""The result type shared by all models."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class ScoredPredictions(NamedTuple):
    """A model's predictions and its holdout metrics (`scores`). Metrics are None if the holdout set is empty."""

    predictions: DataFrame
    scores: dict[str, float | None]
