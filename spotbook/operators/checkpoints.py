"""Reliable checkpoints, stored in the shared folder so they survive executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spotbook.sources.scratch import get_shared_folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: str | Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = [
        (F.expr(aggregate) if isinstance(aggregate, str) else aggregate).alias(name)
        for name, aggregate in metrics.items()
    ]
    return checkpoint(df.observe(observation, *aggregates)), observation.get
