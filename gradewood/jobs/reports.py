"""Write predictions and metrics for the jobs that score labelled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradewood.operators.metrics import score_summary
from gradewood.sources.tables import Tables, write_tables


def write_predictions(
    predictions: DataFrame,
    label: str,
    output: str,
    by: Sequence[str] = (),
    **extra_tables: DataFrame,
) -> Tables:
    """Write `predictions` and any extra tables, then `metrics` for the stored predictions."""
    spark = predictions.sparkSession
    tables = write_tables(spark, output, predictions=predictions, **extra_tables)
    metrics = score_summary(tables["predictions"], label, by)
    return tables | write_tables(spark, output, metrics=metrics)
