"""Per-file evaluation results: metrics, or the reason the file was not scored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from gradewood.operators.metrics import is_correct, with_rates
from gradewood.operators.parsing import is_valid
from gradewood.operators.redelivery import (
    count_lines_from_bitmasks,
    build_line_bitmasks,
)

NO_NAME = "no_name"
NOT_CSV = "not_csv"
EMPTY = "empty"
FAULTY = "faulty"
SCORED = "scored"

COUNT_COLUMNS = ("n_rows", "n_rejected", "n_correct")


def line_count_conditions(label: str) -> dict[str, Column]:
    """Map each name in `COUNT_COLUMNS` to the predicate for the parsed, scored lines it counts."""
    return dict(
        zip(COUNT_COLUMNS, (is_valid(), ~is_valid(), is_valid() & is_correct(label)))
    )


def aggregate_line_counts(
    scored: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `COUNT_COLUMNS` and `first_bad_line`, per group or overall.

    `scored` must already be deduplicated.
    """
    return scored.groupBy(*by).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in line_count_conditions(label).items()
        ),
        F.min(when(~is_valid(), col("line_no"))).alias("first_bad_line"),
    )


def aggregate_distinct_line_counts(
    scored: DataFrame, label: str, by: Sequence[str]
) -> DataFrame:
    """Compute `COUNT_COLUMNS` per file, counting redelivered lines only once."""
    return count_lines_from_bitmasks(
        build_line_bitmasks(scored, by, line_count_conditions(label)), by, COUNT_COLUMNS
    )


def judge_files(
    files: DataFrame, line_counts: DataFrame, key: str, rejection_reason: Column
) -> DataFrame:
    """Assign each file a `status`, and add counts and rates to those that are `scored`.

    `rejection_reason` is the status of a file rejected without being read, otherwise null. Any
    other file is `empty` if it has no data lines, and `faulty` if any data line is invalid.
    """
    content_status = when(isnull("n_rows"), EMPTY).when(col("n_rejected") > 0, FAULTY)
    files_with_status = files.join(line_counts, key, "left").withColumn(
        "status", coalesce(rejection_reason, content_status, lit(SCORED))
    )
    counts = {name: when(is_scored(), col(name)) for name in ("n_rows", "n_correct")}
    error_columns = (
        name for name in line_counts.columns if name != key and name not in counts
    )
    error_details = {
        name: when(rejection_reason.isNull(), col(name)) for name in error_columns
    }
    return with_rates(files_with_status.withColumns(counts | error_details))


def is_scored() -> Column:
    """Return a predicate matching evaluated files that passed every check."""
    return col("status") == SCORED
