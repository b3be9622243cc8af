"""Collect row metrics during a write to avoid a second scan."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation


class WriteMetrics:
    """Named aggregates over the rows of a single write, available once that write has completed."""

    def __init__(self, **metrics: Column):
        self._figures = [metric.alias(name) for name, metric in metrics.items()]
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the metrics to ``df``.

        Call this right before the write: retried tasks are counted exactly once only in a job's final stage.
        """
        return df.observe(self._observation, *self._figures)

    def __getitem__(self, name: str) -> Any:
        return self._observation.get[name]
