"""Validation rules for typed columns: missing values, row completeness and valid grades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, unix_seconds

from gradewood.schema import MAX_GRADE, SampleSchema

_SECONDS_PER_DAY = 86_400


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({quoted(name)})) < double('inf')"


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return expr(f"if({_is_finite_sql(name)}, double({quoted(name)}), NULL)")


def is_complete(features: Sequence[str]) -> Column:
    """True if no feature is null, NaN or infinite. Never null."""
    # Use one conjunct per feature: constraint propagation rewrites a predicate for every subset of
    # its aliased inputs, so a single predicate over 64 derived columns would never finish planning.
    return expr(" AND ".join(f"({_is_finite_sql(name)}) <=> true" for name in features))


def is_valid_grade(name: str) -> Column:
    """True for a whole number from 0 to `MAX_GRADE`, regardless of data type. Never null."""
    value = quoted(name)
    return expr(
        f"coalesce({value} >= 0 AND {value} <= {MAX_GRADE} AND {value} % 1 = 0, false)"
    )


def is_usable(schema: SampleSchema) -> Column:
    """True if a row can be used for training or evaluation.

    The row needs complete features and, if the schema has a label, a valid grade.
    """
    has_all_features = is_complete(schema.features)
    return (
        has_all_features
        if schema.label is None
        else has_all_features & is_valid_grade(schema.label)
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
