"""Deduplicate lines under at-least-once delivery.

Jobs that need the line text shuffle it once, as one set of distinct lines per *run* (a bounded
range of line numbers in a file). Jobs that only count lines shuffle no text. Each line sets one bit
in one of its file's 64-bit *bitmasks*. Setting a bit is idempotent, so bitmasks can be merged
map-side, across tasks and across micro-batches, in any order.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_set,
    expr,
    inline_outer,
    lit,
    struct,
    when,
)

from gradewood.operators.joins import run_number, salted_join
from gradewood.session import can_broadcast, repartition_small_scan


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Remove duplicate lines.

    Like `distinct`, this deduplicates map-side and distributes a large file evenly. It also keeps
    a small file's lines in one partition, so downstream steps can still aggregate them map-side.
    """
    return _explode_line_runs(_group_line_runs(lines))


def get_file_lines(
    files: DataFrame, lines: DataFrame, key: str, allow_duplicates: bool = False
) -> DataFrame:
    """Join `lines` to `files` and deduplicate them, shuffling the text at most once.

    Callers that count with bitmasks can set `allow_duplicates` to skip the deduplication shuffle
    when `files` is small enough to broadcast.
    """
    if can_broadcast(files):
        if allow_duplicates:
            return repartition_small_scan(lines).join(broadcast(files), key)
        return deduplicate_lines(lines.join(broadcast(files), key))
    runs_df = lines.select(key, run_number().alias("_run")).distinct()
    file_runs_df = salted_join(runs_df, col("_run"), files, key)
    # The grouped lines are already partitioned by the join keys, so only the small side shuffles.
    return _explode_line_runs(_group_line_runs(lines).join(file_runs_df, [key, "_run"]))


def _group_line_runs(lines: DataFrame) -> DataFrame:
    """Collect distinct lines into one row per file and run. The run length bounds each set."""
    file_columns = lines.drop("line_no", "line_text").columns
    return lines.groupBy(*file_columns, run_number().alias("_run")).agg(
        collect_set(struct("line_no", "line_text")).alias("_lines")
    )


def _explode_line_runs(grouped_df: DataFrame) -> DataFrame:
    return grouped_df.select("*", inline_outer("_lines")).drop("_run", "_lines")


def build_line_bitmasks(
    lines: DataFrame, by: Sequence[str], kinds: Mapping[str, Column]
) -> DataFrame:
    """Build a bitmask for each kind of line, per group and `word`. `by` must include the file key."""
    bit = expr("shiftleft(1L, int(line_no % 64))")
    masks = (
        when(condition, bit).otherwise(0).alias(name)
        for name, condition in kinds.items()
    )
    return merge_masks(lines.select(*by, expr("line_no DIV 64 AS word"), *masks), kinds)


def merge_masks(masks: DataFrame, kinds: Collection[str]) -> DataFrame:
    """Merge the bitmask columns in `kinds` with bitwise OR, grouping by all other columns."""
    group_keys = [name for name in masks.columns if name not in kinds]
    return masks.groupBy(*group_keys).agg(*(bit_or(name).alias(name) for name in kinds))


def new_masks(
    arrived: DataFrame, known: DataFrame, kinds: Collection[str]
) -> DataFrame:
    """Clear the bits in `arrived` that are already set in `known`. Both must be merged bitmasks."""
    join_keys = [name for name in arrived.columns if name not in kinds]
    joined_df = arrived.join(
        known.select(*join_keys, struct(*kinds).alias("_known")), join_keys, "left"
    )
    return joined_df.selectExpr(
        *join_keys, *(f"{k} & ~coalesce(_known.{k}, 0) AS {k}" for k in kinds)
    )


def count_lines_from_bitmasks(
    masks: DataFrame, by: Sequence[str], kinds: Collection[str]
) -> DataFrame:
    """Count the lines of each kind per group from merged bitmasks."""
    return masks.groupBy(*by).agg(
        *(F.sum(bit_count(name)).alias(name) for name in kinds)
    )


def count_lines(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return partial counts of distinct lines as `n_lines`. Sum them to get each group's total."""
    masks = build_line_bitmasks(lines, by, {"_seen": lit(True)})
    return masks.select(*by, bit_count("_seen").cast("bigint").alias("n_lines"))
