"""Measure data drift from a baseline, in units of the baseline's standard deviation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    transform,
    try_divide,
    when,
)

from gradewood.functions.values import finite_or_null
from gradewood.operators.profiling import moment_profile


def with_mean_shift(profiles_df: DataFrame, group_col: str, baseline: str) -> DataFrame:
    """Add `mean_shift`, (mean - baseline mean) / baseline std, to the profiles of a few groups."""
    column_window = Window.partitionBy("column_name")
    baseline_mean, baseline_std = (
        F.max(when(col(group_col) == baseline, col(stat))).over(column_window)
        for stat in ("mean", "std")
    )
    return profiles_df.withColumn(
        "mean_shift", try_divide(col("mean") - baseline_mean, baseline_std)
    )


def largest_mean_shift(
    df: DataFrame, baseline: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return the column with the largest absolute standardized mean shift in each group.

    Ties go to the first column listed. Columns with zero variance in the baseline are excluded.
    """
    baseline_stats = {
        row.column_name: row for row in moment_profile(baseline, columns).collect()
    }
    shifts = (
        try_divide(
            avg(finite_or_null(name)) - lit(baseline_stats[name].mean).cast("double"),
            lit(baseline_stats[name].std).cast("double"),
        )
        for name in columns
    )
    abs_shifts = transform("_shifts", lambda shift: F.abs(shift))
    max_index = array_position(abs_shifts, array_max(abs_shifts)).cast("int") - 1
    return (
        df.groupBy(key)
        .agg(count("*").alias("n_rows"), array(*shifts).alias("_shifts"))
        .select(
            key,
            "n_rows",
            get(lit(list(columns)), max_index).alias("column_name"),
            get("_shifts", max_index).alias("mean_shift"),
        )
    )
