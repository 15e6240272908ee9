"""Summary statistics for numeric columns, with exact quartiles at any scale.

A profile has one row per column (and group) with `column_name` and the `STATISTICS`. Null, NaN
and infinite values are ignored per column. `std` is the sample standard deviation, and a
quartile is interpolated linearly at position p * (n - 1) of the sorted values.

Except for `approx_profile`, the functions give identical results but suit different workloads:

- `exact_profile`: a few groups of low-cardinality values, such as instrument readings;
- `continuous_profile`: a single group in which nearly every value is distinct;
- `profile_per_file`: many groups with skewed sizes, mostly tiny but some very large.

Spark's built-in exact `percentile` is avoided because it collects a column's values in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    posexplode_outer,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from gradewood.functions.draws import DEFAULT_SEED
from gradewood.functions.values import finite_or_null
from gradewood.operators.joins import join_lines
from gradewood.session import create_local_df
from gradewood.sources.scratch import ScratchDir, materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
STATISTICS = ("n_values", "mean", "std", "min_value", *QUARTILES, "max_value")

# A window partition sorts at most 2**SLICE_BITS distinct values of one column.
SLICE_BITS = 19
# Files with at most this many rows have each column collected and sorted as one array.
MAX_LISTED_ROWS = 50_000
# `continuous_profile` brackets a quartile by this many standard errors of its sampled rank.
BRACKET_ERRORS = 5
MAX_BRACKET_SAMPLE = 1_000_000
# `approx_profile` merges the per-task sketches into this many groups before the final merge.
MERGE_GROUPS = 256


def exact_profile(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Profile `columns` per `by` group in one scan. If ungrouped, always emit a row per column.

    The scan aggregates each column to value counts map-side, so skewed values or groups add no
    cost. Ranks are cumulative sums of these counts.
    """
    values = posexplode(array(*map(finite_or_null, columns)))
    group_keys = [*by, "_column_no"]
    with ScratchDir(rows.sparkSession) as scratch:
        counts_df = scratch.keep(
            (rows if by else _with_null_row(rows))
            .select(*by, values.alias("_column_no", "_value"))
            .groupBy(*group_keys, "_value")
            .agg(count("_value").alias("_weight"))
        )
        fits_in_window = counts_df.count() <= 2**SLICE_BITS
        ranked_df = (
            _rank_with_window(counts_df, group_keys)
            if fits_in_window
            else _rank_in_slices(scratch, counts_df, group_keys)
        )
        return materialize(
            _finalize_profile(_summarise_ranks(ranked_df, group_keys), columns, by)
        )


def _summarise_ranks(ranked_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return ranked_df.groupBy(*group_keys).agg(
        expr("max(_n) AS n_values"),
        expr("max(_mean) AS mean"),
        expr(
            "sqrt(try_divide(sum(_weight * pow(_value - _mean, 2)), max(_n) - 1)) AS std"
        ),
        expr("min(_value) AS min_value"),
        expr("max(_value) AS max_value"),
        *_interpolate_quartiles(
            "max(if(_rank <= {end}({p}D * (_n - 1)), _value, NULL))", "max(_n)"
        ),
    )


def _with_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so empty input still yields a profile. Statistics are unaffected."""
    single_row_df = rows.sparkSession.range(1, numPartitions=1).select()
    return rows.unionByName(single_row_df, allowMissingColumns=True)


def _rank_with_window(counts_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add each value's zero-based starting `_rank`, and its group's count `_n` and `_mean`."""
    return _with_cumulative_stats(
        counts_df, group_keys, "_value", col("_value") * col("_weight")
    )


def _rank_in_slices(
    scratch: ScratchDir, counts_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Rank values like `_rank_with_window`, for groups that may be too large for one task.

    The sorted values are split into slices of bounded size. A rank is the total weight of all
    preceding slices plus a cumulative sum within the slice. The slices are materialized because
    range partition boundaries are sampled and would change on recomputation.
    """
    sliced_df = scratch.keep(
        counts_df.repartitionByRange(*group_keys, "_value")
        .sortWithinPartitions(*group_keys, "_value")
        .withColumn("_slice", shiftright(monotonically_increasing_id(), SLICE_BITS))
    )
    slice_totals_df = sliced_df.groupBy(*group_keys, "_slice").agg(
        F.sum(col("_value") * col("_weight")).alias("_total"),
        F.sum("_weight").alias("_weight"),
    )
    # Wrapping the keys in a struct makes the join null-safe for groups with a null key.
    join_key = struct(*group_keys, "_slice").alias("_address")
    offsets_df = _with_cumulative_stats(
        slice_totals_df, group_keys, "_slice", col("_total")
    ).select(join_key, "_n", "_mean", col("_rank").alias("_start"))
    cumulative_weight = F.sum("_weight").over(
        Window.partitionBy("_address").orderBy("_value")
    )
    return (
        sliced_df.select("*", join_key)
        .join(offsets_df, "_address")
        .withColumn("_rank", col("_start") + cumulative_weight - col("_weight"))
    )


def _with_cumulative_stats(
    df: DataFrame, group_keys: Sequence[str], order: str, total: Column
) -> DataFrame:
    ordered_window = Window.partitionBy(*group_keys).orderBy(order)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum("_weight")
    return df.withColumns(
        {
            "_rank": weight_sum.over(cumulative_window) - col("_weight"),
            "_n": weight_sum.over(full_window),
            "_mean": try_divide(
                F.sum(total).over(full_window), weight_sum.over(full_window)
            ),
        }
    )


def approx_profile(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Profile in one scan with no row shuffle. Only quartiles are approximate, within `rank_error`.

    Quartiles come from KLL sketches, sized so that `rank_error` is about seven standard errors.
    Sketches are merged in two stages because one task could not merge them for a whole cluster.
    """
    sketch_size = math.ceil(8 / rank_error)
    merge_group = spark_partition_id() % MERGE_GROUPS
    partials_df = _summarise(
        _with_null_row(rows),
        columns,
        lambda _, v: kll_sketch_agg_double(v, sketch_size),
        merge_group,
    )
    n = col("n_values")
    column_window = Window.partitionBy("_column_no")
    mean = try_divide(
        F.sum(n * col("mean")).over(column_window), F.sum(n).over(column_window)
    )
    sum_squares_sql = (
        "(n_values - 1) * coalesce(std * std, 0) + n_values * pow(mean - _mean, 2)"
    )
    summary = (
        partials_df.withColumn("_mean", mean)
        .groupBy("_column_no")
        .agg(
            expr("sum(n_values) AS n_values"),
            expr("max(_mean) AS mean"),
            expr(f"sqrt(try_divide(sum({sum_squares_sql}), sum(n_values) - 1)) AS std"),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
            kll_merge_agg_double("_extra", sketch_size).alias("_sketch"),
        )
    )
    quartiles = {
        name: when(n > 0, kll_sketch_get_quantile_double("_sketch", lit(p)))
        for name, p in QUARTILES.items()
    }
    return _finalize_profile(summary.withColumns(quartiles), columns)


def moment_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile with `n_missing` and no quartiles, in a single streaming-compatible aggregation."""
    summary = _summarise(rows, columns, lambda _, v: count_if(isnull(v)))
    statistics = ("n_values", "n_missing", "mean", "std", "min_value", "max_value")
    return _finalize_profile(
        summary.withColumnRenamed("_extra", "n_missing"), columns, (), statistics
    )


def _summarise(
    rows: DataFrame,
    columns: Sequence[str],
    extra_agg: Callable[[int, Column], Column],
    *by: Column,
) -> DataFrame:
    """Compute exact moments, min and max per column, plus `extra_agg(index, value)` as `_extra`."""
    values_df = rows.select(
        *(finite_or_null(name).alias(f"v{i}") for i, name in enumerate(columns))
    )
    summaries = (
        struct(
            expr(
                f"struct(count({v}) AS n_values, avg({v}) AS mean, stddev_samp({v}) AS std, "
                f"min({v}) AS min_value, max({v}) AS max_value) AS moments"
            ),
            extra_agg(column_no, col(v)).alias("_extra"),
        )
        for column_no, v in enumerate(values_df.columns)
    )
    return (
        values_df.groupBy(*by)
        .agg(array(*summaries).alias("summaries"))
        .select(posexplode_outer("summaries").alias("_column_no", "summary"))
        .select("_column_no", "summary.moments.*", "summary._extra")
    )


def continuous_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns of mostly distinct values exactly, with scans in place of a large shuffle.

    As in Floyd and Rivest's selection, a sample puts a narrow bracket around each quartile. All
    other values are then moved to the edge of a bracket. That keeps their order, and so the
    quartiles, but leaves few distinct values to count and rank. The scan that takes the moments
    also checks the brackets; a column whose sample misled is ranked in full.
    """
    brackets = _estimate_quartile_brackets(rows, columns)

    def compute_bracket_ranks(column_no: int, value: Column) -> Column:
        rank_ranges = (
            array(count_if(value < low), count_if(value <= high))
            for low, high in brackets[column_no]
        )
        return array(*rank_ranges)

    summaries = sorted(_summarise(rows, columns, compute_bracket_ranks).collect())
    clamped_columns = []
    for name, column_brackets, summary in zip(columns, brackets, summaries):
        positions = (p * (summary.n_values - 1) for p in QUARTILES.values())
        brackets_valid = all(
            start <= pos <= end - 1
            for pos, (start, end) in zip(positions, summary["_extra"])
        )
        value = finite_or_null(name)
        clamped_columns.append(
            (
                _collapse_outside_brackets(value, column_brackets)
                if brackets_valid
                else value
            ).alias(name)
        )
    quartiles_df = exact_profile(rows.select(*clamped_columns), columns).select(
        "column_name", *QUARTILES
    )
    moments_df = create_local_df(
        rows.sparkSession,
        [(name, *summary[:-1]) for name, summary in zip(columns, summaries)],
        "column_name string, _column_no int, n_values bigint, mean double, std double, "
        "min_value double, max_value double",
    )
    return _finalize_profile(quartiles_df.join(moments_df, "column_name"), columns)


def _estimate_quartile_brackets(
    rows: DataFrame, columns: Sequence[str]
) -> list[list[tuple[float, float]]]:
    """Estimate lower and upper bounds for each quartile of each column from a sample."""
    n_rows = max(rows.count(), 1)
    n_sampled = min(n_rows, 8 * n_rows ** (2 / 3), MAX_BRACKET_SAMPLE)
    margin = min(BRACKET_ERRORS * 0.5 / math.sqrt(n_sampled), 0.125)
    probabilities = lit(
        [p + sign * margin for p in QUARTILES.values() for sign in (-1, 1)]
    )
    accuracy = math.ceil(4 * math.sqrt(n_sampled))
    percentiles = (
        percentile_approx(finite_or_null(name), probabilities, accuracy)
        for name in columns
    )
    sample_df = rows.sample(fraction=n_sampled / n_rows, seed=DEFAULT_SEED)
    unbounded_brackets = [(-math.inf, math.inf)] * len(QUARTILES)
    return [
        list(zip(bounds[::2], bounds[1::2])) if bounds else unbounded_brackets
        for bounds in sample_df.agg(*percentiles).first()
    ]


def _collapse_outside_brackets(
    value: Column, brackets: Sequence[tuple[float, float]]
) -> Column:
    upper_bound = brackets[-1][1]
    clamped = when(value > upper_bound, upper_bound)
    for low, high in brackets:
        clamped = clamped.when(value <= high, greatest(value, lit(low)))
    return clamped


def profile_per_file(samples: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Profile each file. `samples` must be unique on (`key`, `line_no`) and is scanned repeatedly.

    Value counts do not reduce a file of a few dozen lines, so small files are shuffled once,
    unaggregated, and sorted as arrays. Larger files use `exact_profile`.
    """
    file_sizes_df = samples.groupBy(key).agg(count("*").alias("_size"))
    large_files_df = file_sizes_df.filter(col("_size") > MAX_LISTED_ROWS).select(key)
    if large_files_df.isEmpty():
        return _profile_small_files(samples, columns, key)
    large_files_df = materialize(large_files_df)
    small_profiles_df = _profile_small_files(
        join_lines(samples, large_files_df, key, "left_anti"), columns, key
    )
    large_profiles_df = exact_profile(
        join_lines(samples, large_files_df, key, "left_semi"), columns, [key]
    )
    return small_profiles_df.unionByName(large_profiles_df)


def _profile_small_files(
    samples: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    sorted_arrays = array(
        *(sort_array(collect_list(finite_or_null(name))) for name in columns)
    )
    sum_squares_sql = (
        "aggregate(_sorted, 0D, (total, v) -> total + (v - mean) * (v - mean))"
    )
    summary = (
        samples.repartition(key)
        .groupBy(key)
        .agg(sorted_arrays.alias("_lists"))
        .select(key, posexplode_outer("_lists").alias("_column_no", "_sorted"))
        .selectExpr(
            "*",
            "bigint(size(_sorted)) AS n_values",
            "try_divide(aggregate(_sorted, 0D, (total, v) -> total + v), size(_sorted)) AS mean",
        )
        .select(
            "*",
            expr(f"sqrt(try_divide({sum_squares_sql}, n_values - 1)) AS std"),
            expr("get(_sorted, 0) AS min_value"),
            expr("get(_sorted, size(_sorted) - 1) AS max_value"),
            *_interpolate_quartiles(
                "get(_sorted, int({end}({p}D * (n_values - 1))))", "n_values"
            ),
        )
    )
    return _finalize_profile(summary, columns, [key])


def _interpolate_quartiles(value_template: str, count_sql: str) -> list[Column]:
    """Interpolate quartiles from a SQL template with quantile `p` and `end` (floor or ceil)."""
    quartiles = []
    for name, p in QUARTILES.items():
        lower, upper = (
            value_template.format(end=rounding, p=p) for rounding in ("floor", "ceil")
        )
        fraction = f"{p}D * ({count_sql} - 1) % 1"
        quartiles.append(
            expr(f"{lower} + ({upper} - {lower}) * ({fraction}) AS {name}")
        )
    return quartiles


def _finalize_profile(
    summary: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    statistics: Sequence[str] = STATISTICS,
) -> DataFrame:
    """Add `column_name` and remove rounding error from the mean and std of constant columns."""
    return summary.withColumns(
        {
            "column_name": get(lit(list(columns)), "_column_no"),
            "mean": expr("if(min_value = max_value, min_value, mean)"),
            "std": expr("if(n_values < 2, NULL, if(min_value = max_value, 0D, std))"),
        }
    ).select(*by, "column_name", *statistics)
