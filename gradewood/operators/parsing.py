"""Parse text lines into typed samples, recording a rejection reason for each invalid line.

A *lines* DataFrame has `line_no`, `line_text` and a file identifier column. Line 1 is always
treated as the header and blank lines are ignored; the rest are *data lines*. The `fault` column
holds the first rejection reason that applies to a data line:

- `wrong_width`: the field count does not match the schema;
- `bad_number`: a field is neither a number nor missing;
- `missing_feature`: a feature is empty or NaN;
- `bad_grade`: the label is missing or not an integer from 0 to 99.

A line is *parsable* if it passes the first two checks, and *valid* if it passes all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    replace,
    transform,
    when,
)

from gradewood.functions import fields
from gradewood.functions.values import is_valid_grade, quoted
from gradewood.schema import WINE, SampleSchema
from gradewood.session import repartition_small_scan

HEADER_LINE_NO = 1
WRONG_WIDTH = "wrong_width"
BAD_NUMBER = "bad_number"
MISSING_FEATURE = "missing_feature"
BAD_GRADE = "bad_grade"


def is_data_line() -> Column:
    """Return a predicate that excludes header and blank lines. Null `line_text` is not blank."""
    is_blank = fields.is_blank(col("line_text")).eqNullSafe(True)
    return (col("line_no") != HEADER_LINE_NO) & ~is_blank


def is_valid() -> Column:
    """Return a predicate for parsed lines with no rejection reason."""
    return col("fault").isNull()


def is_parsable() -> Column:
    """Return a predicate for parsed lines whose fields are all numeric or missing."""
    return is_valid() | col("fault").isin(MISSING_FEATURE, BAD_GRADE)


def parse_text(lines: DataFrame, schema: SampleSchema = WINE) -> DataFrame:
    """Add the schema's columns, as doubles, and `fault` to every row, without a shuffle."""
    text = col("line_text")
    # On a well-formed line quotes only surround values, and the cast ignores whitespace.
    castable_text = when(
        fields.has_only_numeric_chars(text, schema.delimiter), text
    ).when(fields.is_well_formed(text, schema), replace(text, lit(fields.QUOTE)))
    numbers = fields.split_fields(castable_text, schema.delimiter).try_cast(
        "array<double>"
    )
    typed_df = lines.withColumn("_numbers", numbers).selectExpr(
        "*",
        *(
            f"nanvl(get(_numbers, {position}), NULL) AS {quoted(name)}"
            for position, name in enumerate(schema.columns)
        ),
    )
    # The explode blocks predicate pushdown. Without it, a filter on `fault` would be rewritten
    # in terms of `line_text` and split each line again for every column it references.
    return typed_df.withColumn("fault", explode(array(_rejection_reason(schema)))).drop(
        "_numbers"
    )


def _rejection_reason(schema: SampleSchema) -> Column:
    text = col("line_text")
    n_fields = coalesce(
        array_size("_numbers"), fields.field_count(text, schema.delimiter)
    )
    has_overflow = _any_column_matches(schema.columns, "abs({}) = double('inf')")
    is_malformed = _any_column_matches(
        schema.columns, "isnull({})"
    ) & ~fields.is_well_formed(text, schema)
    reason = (
        when(n_fields != len(schema.columns), WRONG_WIDTH)
        .when(is_malformed | has_overflow, BAD_NUMBER)
        .when(_any_column_matches(schema.features, "isnull({})"), MISSING_FEATURE)
    )
    return (
        reason
        if schema.label is None
        else reason.when(~is_valid_grade(schema.label), BAD_GRADE)
    )


def _any_column_matches(columns: Sequence[str], condition_template: str) -> Column:
    return expr(
        " OR ".join(condition_template.format(quoted(name)) for name in columns)
    )


def parse_lines(lines: DataFrame, schema: SampleSchema = WINE) -> DataFrame:
    """Parse the data lines, skipping header and blank lines."""
    return parse_text(repartition_small_scan(lines).filter(is_data_line()), schema)


def drop_valid_text(parsed: DataFrame) -> DataFrame:
    """Keep `line_text` only for quarantined lines, making a stored copy several times smaller."""
    return parsed.withColumn("line_text", when(~is_valid(), col("line_text")))


def parsable_samples(parsed: DataFrame) -> DataFrame:
    """Return the parsable lines as doubles, null where missing. The label is not validated."""
    return parsed.filter(is_parsable()).drop("line_text", "fault")


def valid_samples(parsed: DataFrame, schema: SampleSchema = WINE) -> DataFrame:
    """Return the valid lines, with the label cast to an integer."""
    valid_df = parsed.filter(is_valid()).drop("line_text", "fault")
    if schema.label is None:
        return valid_df
    return valid_df.withColumn(schema.label, col(quoted(schema.label)).try_cast("int"))


def rejected_lines(parsed: DataFrame, schema: SampleSchema = WINE) -> DataFrame:
    """Return the invalid lines with their `fault`, first failing column and raw text."""
    text, reason = col("line_text"), col("fault")
    field_statuses = transform(
        fields.split_fields(text, schema.delimiter),
        lambda field: fields.classify_field(fields.strip(field)),
    )
    error_position = (
        when(reason == BAD_NUMBER, array_position(field_statuses, "bad"))
        .when(reason == MISSING_FEATURE, array_position(field_statuses, "missing"))
        .when(reason == BAD_GRADE, len(schema.columns))
    )
    excluded_columns = {*schema.columns, "line_text", "fault"}
    return parsed.filter(~is_valid()).select(
        *(quoted(name) for name in parsed.columns if name not in excluded_columns),
        reason,
        get(lit(list(schema.columns)), error_position.cast("int") - 1).alias(
            "column_name"
        ),
        fields.field_count(text, schema.delimiter).alias("n_fields"),
        text,
    )
