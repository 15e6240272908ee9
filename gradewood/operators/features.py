"""Validate typed rows as model input, report rejection reasons and assemble feature vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, when

from gradewood.functions.values import is_complete, is_usable, quoted
from gradewood.operators.parsing import BAD_GRADE, MISSING_FEATURE
from gradewood.schema import WINE, SampleSchema


def usable_rows(rows: DataFrame, schema: SampleSchema = WINE) -> DataFrame:
    """Return the rows with all features finite and, if the schema has a label, a valid grade."""
    return rows.filter(is_usable(schema))


def unusable_rows(rows: DataFrame, schema: SampleSchema = WINE) -> DataFrame:
    """Return the rows that `usable_rows` rejects, with the reason in `fault`."""
    reason = when(is_complete(schema.features), BAD_GRADE).otherwise(MISSING_FEATURE)
    # Select the rows with `explode` because a filter would be one predicate over all features,
    # which the optimizer handles poorly; see `is_complete`.
    return rows.withColumn("fault", explode(when(~is_usable(schema), array(reason))))


def feature_vector(schema: SampleSchema = WINE) -> Column:
    """Return the unscaled features as a dense array of doubles, in schema order."""
    features_sql = ", ".join(f"double({quoted(name)})" for name in schema.features)
    return expr(f"array({features_sql})")
