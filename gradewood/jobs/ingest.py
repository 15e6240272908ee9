"""Load raw input into typed tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewood.functions.values import quoted
from gradewood.jobs.inputs import parse_source, fail_if_rejected
from gradewood.operators import parsing
from gradewood.operators.features import feature_vector, unusable_rows, usable_rows
from gradewood.operators.uploads import parse_accepted_lines
from gradewood.schema import WINE, SampleSchema
from gradewood.sources.delimited import FILE_LINE_KEY
from gradewood.sources.scratch import ScratchDir
from gradewood.sources.tables import Tables, write_tables


def ingest_folder(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    schema: SampleSchema = WINE,
    strict: bool = False,
) -> Tables:
    """Read the `.csv` files at `source` into one table of doubles, mapping columns by position.

    Writes `samples` (the parsable lines with their file and line number) and `quarantine`.
    """
    with ScratchDir(spark) as scratch:
        parsed = parse_source(scratch, source, schema, csv_only=True)
        rejected = parsing.rejected_lines(parsed.filter(~parsing.is_parsable()), schema)
        if strict:
            fail_if_rejected(rejected, output)
        columns = map(quoted, (*FILE_LINE_KEY, *schema.columns))
        samples = parsing.parsable_samples(parsed).select(*columns)
        return write_tables(spark, output, samples=samples, quarantine=rejected)


def load_uploads(
    uploads: DataFrame, lines: DataFrame, output: str, *, schema: SampleSchema = WINE
) -> Tables:
    """Write every data line of each accepted upload to either `samples` or `quarantine`."""
    spark = lines.sparkSession
    with ScratchDir(spark) as scratch:
        parsed = scratch.keep(
            parsing.drop_valid_text(parse_accepted_lines(uploads, lines, schema))
        )
        return write_tables(
            spark,
            output,
            samples=parsing.valid_samples(parsed, schema),
            quarantine=parsing.rejected_lines(parsed, schema),
        )


def quarantine_lines(
    lines: DataFrame, output: str, *, schema: SampleSchema = WINE
) -> Tables:
    """Write deduplicated invalid data lines to `quarantine`. Only invalid lines are shuffled."""
    rejected = parsing.rejected_lines(parsing.parse_lines(lines, schema), schema)
    return write_tables(lines.sparkSession, output, quarantine=rejected.distinct())


def assemble_vectors(
    df: DataFrame, output: str, *, schema: SampleSchema = WINE, strict: bool = False
) -> DataFrame:
    """Return the usable rows with an assembled `features` vector, and quarantine the rest."""
    rejected = unusable_rows(df, schema)
    if strict:
        fail_if_rejected(rejected, output)
    write_tables(df.sparkSession, output, quarantine=rejected)
    assembled = usable_rows(df, schema).withColumn("features", feature_vector(schema))
    return assembled.drop(*schema.features)
