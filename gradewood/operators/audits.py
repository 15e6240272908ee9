"""Column-level data quality checks for raw text, typed tables and training labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from gradewood.functions import fields
from gradewood.functions.values import finite_or_null, is_valid_grade, quoted
from gradewood.operators import parsing
from gradewood.operators.redelivery import count_lines
from gradewood.schema import WINE, SampleSchema
from gradewood.session import create_local_df


def completeness_report(df: DataFrame) -> DataFrame:
    """Report each column's position, type, and null, non-finite and present counts in one scan."""
    summaries = []
    for position, column in enumerate(df.schema):
        n_non_null = count(quoted(column.name))
        is_float = isinstance(column.dataType, (DoubleType, FloatType))
        n_present = count(finite_or_null(column.name)) if is_float else n_non_null
        name = lit(column.name)
        data_type = lit(column.dataType.simpleString())
        summaries.append(struct(name, lit(position), data_type, n_non_null, n_present))
    metadata_cols = ("column_name", "column_no", "data_type")
    return (
        df.agg(count("*").alias("n_rows"), array(*summaries).alias("summaries"))
        .select(
            "n_rows", inline("summaries").alias(*metadata_cols, "n_filled", "n_present")
        )
        .selectExpr(
            *metadata_cols,
            "n_rows",
            "n_rows - n_filled AS n_null",
            "n_filled - n_present AS n_not_finite",
            "n_present",
        )
    )


def coercion_report(
    lines_df: DataFrame, key: str, schema: SampleSchema = WINE
) -> DataFrame:
    """Count numeric, missing and invalid fields per column and find the top invalid value.

    Only lines with the expected field count are included, each once. Valid lines are numeric in
    every column, so one placeholder line represents them and only invalid lines are split.
    """
    placeholder_line = schema.delimiter.join("0" * len(schema.columns))
    parsed_df = (
        parsing.parse_lines(lines_df, schema)
        .filter(~col("fault").eqNullSafe(parsing.WRONG_WIDTH))
        .transform(parsing.drop_valid_text)
    )
    zero_count_df = create_local_df(
        lines_df.sparkSession, [(None, 0)], "line_text string, n_lines bigint"
    )
    line_fields = fields.split_fields(
        coalesce("line_text", lit(placeholder_line)), schema.delimiter
    )
    stripped = fields.strip(col("field"))
    value_counts_df = (
        count_lines(parsed_df, [key, "line_text"])
        .drop(key)
        .unionByName(zero_count_df)
        .select("n_lines", posexplode(line_fields).alias("column_no", "field"))
        .withColumn("kind", fields.classify_field(stripped))
        .groupBy(
            "column_no", "kind", when(col("kind") == "bad", stripped).alias("text")
        )
        .agg(F.sum("n_lines").alias("n"))
    )
    column_stats_df = value_counts_df.groupBy("column_no").agg(
        expr("sum(if(kind = 'number', n, 0)) AS n_numbers"),
        expr("sum(if(kind = 'missing', n, 0)) AS n_missing"),
        expr("sum(if(kind = 'bad', n, 0)) AS n_bad"),
        expr("min(if(kind = 'bad', struct(-n, text), NULL)).text AS top_bad_text"),
        expr("max(if(kind = 'bad', n, 0)) AS top_bad_count"),
    )
    column_name = get(lit(list(schema.columns)), "column_no").alias("column_name")
    return column_stats_df.select(column_name, "*").drop("column_no")


def infer_column_types(
    parsed_df: DataFrame, key: str, schema: SampleSchema = WINE
) -> DataFrame:
    """Compute `n_rows`, `n_present` and `inferred_type` per file and column from parsable lines.

    A column is `int64` only if it is written as an integer on every line, otherwise `float64`.
    """
    positions = range(len(schema.columns))
    # A line's type signature has one code per column: m(issing), i(nteger) or f(loat).
    type_codes = (
        when(isnull(quoted(name)), "m")
        .when(expr(f"{quoted(name)} != rint({quoted(name)})"), "f")
        .when(fields.is_integer_text(col("_fields")[position]), "i")
        .otherwise("f")
        for position, name in enumerate(schema.columns)
    )
    signatures_df = (
        parsed_df.filter(parsing.is_parsable())
        .withColumn("_fields", fields.split_fields(col("line_text"), schema.delimiter))
        .withColumn("_shape", concat(*type_codes))
    )
    summaries_sql = ", ".join(
        f"struct(sum(if(substr(_shape, {position + 1}, 1) = 'm', 0, n_lines)) AS n_present, "
        f"bool_and(substr(_shape, {position + 1}, 1) = 'i') AS all_integers)"
        for position in positions
    )
    return (
        count_lines(signatures_df, [key, "_shape"])
        .groupBy(key)
        .agg(
            F.sum("n_lines").alias("n_rows"),
            expr(f"array({summaries_sql}) AS summaries"),
        )
        .select(
            key, "n_rows", posexplode_outer("summaries").alias("column_no", "summary")
        )
        .select(
            key,
            get(lit(list(schema.columns)), "column_no").alias("column_name"),
            "n_rows",
            "summary.n_present",
            expr("if(summary.all_integers, 'int64', 'float64') AS inferred_type"),
        )
    )


def label_distribution(
    df: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per label value. For valid grades, add their share and flag the majority."""
    label = col(quoted(label_col))
    is_grade = col("is_grade")
    n_rows = col("n_rows")
    counts_df = (
        df.filter(label.isNotNull())
        .groupBy(*by, label)
        .agg(count("*").alias("n_rows"))
        .withColumn("is_grade", is_valid_grade(label_col))
    )
    # A group's valid grades (at most 100) share a window partition. Every other value gets its own.
    window = Window.partitionBy(*by, when(~is_grade, label))
    rank = row_number().over(window.orderBy(n_rows.desc(), label))
    return counts_df.withColumns(
        {
            "share": when(is_grade, n_rows / F.sum(n_rows).over(window)),
            "is_majority": is_grade & (rank == 1),
        }
    )
