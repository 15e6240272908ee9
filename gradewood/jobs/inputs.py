"""Shared helpers for reading sample files and failing on invalid input in strict mode."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gradewood.errors import RejectedDataError
from gradewood.functions.fields import has_csv_suffix
from gradewood.operators import parsing
from gradewood.schema import WINE, SampleSchema
from gradewood.session import repartition_small_scan
from gradewood.sources.delimited import OBJECT_KEY, DelimitedFiles, is_metadata_file
from gradewood.sources.scratch import ScratchDir
from gradewood.sources.tables import Table

# A source of sample files: either a path to a file, folder or bucket prefix, or a DataFrame of
# file contents with the columns `object_key`, `line_no` and `line_text`.
Source = str | DataFrame

_MAX_EXAMPLE_CHARS = 300


def open_source(
    scratch: ScratchDir, source: Source, csv_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the `object_key` of every file in a source, and the lines of its sample files."""
    if isinstance(source, DataFrame):
        lines = source.filter(has_csv_suffix(OBJECT_KEY)) if csv_only else source
        return source.select(OBJECT_KEY).distinct(), repartition_small_scan(lines)
    files = DelimitedFiles(scratch.spark, source)
    listing = files.listing(scratch)
    is_sample_file = has_csv_suffix(OBJECT_KEY) if csv_only else ~is_metadata_file()
    return listing.select(OBJECT_KEY), files.lines(listing.filter(is_sample_file))


def parse_and_materialize(
    scratch: ScratchDir, lines: DataFrame, schema: SampleSchema = WINE
) -> DataFrame:
    """Parse the data lines and materialize them in `scratch` for reuse by all steps of a job."""
    parsed = parsing.parse_text(lines.filter(parsing.is_data_line()), schema)
    return scratch.keep(parsing.drop_valid_text(parsed))


def parse_source(
    scratch: ScratchDir,
    source: Source,
    schema: SampleSchema = WINE,
    csv_only: bool = False,
) -> DataFrame:
    """Open a source and parse its lines with `parse_and_materialize`."""
    _, lines = open_source(scratch, source, csv_only)
    return parse_and_materialize(scratch, lines, schema)


def fail_if_rejected(rejected: DataFrame, output: str) -> None:
    """If any rows were rejected, write only the quarantine table and raise `RejectedDataError`."""
    example = rejected.first()
    if example is None:
        return
    quarantine = Table(rejected.sparkSession, f"{output}/quarantine")
    count = quarantine.replace(rejected).count()
    raise RejectedDataError(
        f"{count} rows were rejected and written to {quarantine.location}, "
        f"for example {str(example.asDict())[:_MAX_EXAMPLE_CHARS]}"
    )
