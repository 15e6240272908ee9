"""Skew-resistant joins of lines to file metadata, where one file may hold a third of all lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, shiftright

from gradewood.session import can_broadcast

# A run is a block of 2**RUN_BITS consecutive line numbers in a file. Most files fit in one run.
RUN_BITS = 8
# A file's runs are assigned round-robin to this many salt values.
NUM_SALTS = 65_521


def run_number() -> Column:
    """Return the index of a line's run within its file."""
    return shiftright("line_no", RUN_BITS)


def join_lines(
    lines_df: DataFrame, files_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join distinct lines to at most one row per file, without shuffling a file into one task."""
    if can_broadcast(files_df):
        return lines_df.join(broadcast(files_df), key, how)
    return salted_join(lines_df, run_number(), files_df, key, how)


def salted_join(
    df: DataFrame, run_index: Column, files_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on the file key and a salt derived from each row's `run_index`.

    A file's row is replicated only for the salts that occur in that file: once for nearly all
    files, and at most `NUM_SALTS` times for a very large one.
    """
    salted_df = df.withColumn("_salt", run_index % NUM_SALTS)
    salted_files_df = salted_df.select(key, "_salt").distinct().join(files_df, key)
    return salted_df.join(salted_files_df, [key, "_salt"], how).drop("_salt")
