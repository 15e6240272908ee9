"""Deterministic sampling and oversampling that depend only on the input rows and the seed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from gradewood.functions.draws import DEFAULT_SEED, seeded_hash, uniform
from gradewood.functions.values import quoted
from gradewood.sources.scratch import materialize

DEFAULT_FRACTION = 0.4
PREVIEW_ROWS = 20

# Each counting pass narrows the search for the cutoff hash by this many bits,
# until the remaining hashes are few enough to sort in a single task.
BUCKET_BITS = 12
MAX_RANKED_TICKETS = 100_000
# Heavily duplicated rows are numbered in chunks of this size to spread the work across tasks.
COPIES_PER_RUN = 100_000


@dataclass(frozen=True)
class ExactSample:
    """An exact-size sample: `is_drawn` selects exactly `n_drawn` of the `n_rows` in `rows`."""

    rows: DataFrame
    n_rows: int
    n_drawn: int
    is_drawn: Column

    def sample(self) -> DataFrame:
        """Return the sampled rows."""
        return self.rows.filter(self.is_drawn)

    def oversample(self) -> DataFrame:
        """Return all rows with `copy_no` 0 and sampled rows again with `copy_no` 1, in one scan."""
        copy_numbers = when(self.is_drawn, lit([0, 1])).otherwise(lit([0]))
        return self.rows.withColumn("copy_no", explode(copy_numbers))


def draw_exact_sample(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> ExactSample:
    """Sample exactly `round(fraction * n)` rows without replacement; `key` must be unique.

    Each key is hashed to 128 bits and the rows with the lowest hashes are selected. The cutoff
    hash is found by counting hash prefixes: one counting pass for up to 400 million rows, two for
    a trillion. Sampling is then a plain filter that neither sorts nor shuffles the input rows.
    """
    _check_fraction(fraction)
    high = seeded_hash(key, seed, "draw")
    low = seeded_hash(key, seed, "tie-break")
    hashes_df = df.select(high.alias("high"), low.alias("low"))
    prefix_counts = _count_hash_prefixes(hashes_df, 64 - BUCKET_BITS)
    n_rows = sum(count for _, count in prefix_counts)
    n_drawn = round(fraction * n_rows)
    if n_drawn in (0, n_rows):
        return ExactSample(df, n_rows, n_drawn, lit(n_drawn > 0))
    cutoff_high, cutoff_low = _find_nth_hash(
        hashes_df, prefix_counts, 64 - BUCKET_BITS, n_drawn
    )
    return ExactSample(
        df,
        n_rows,
        n_drawn,
        (high < cutoff_high) | (high == cutoff_high) & (low <= cutoff_low),
    )


def _count_hash_prefixes(hashes_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    counts = hashes_df.groupBy(shiftright("high", shift)).count().collect()
    return sorted(map(tuple, counts))


def _find_nth_hash(
    hashes_df: DataFrame, prefix_counts: list[tuple[int, int]], shift: int, rank: int
) -> tuple[int, int]:
    """Return the `rank`-th smallest hash (one-based), given the hash counts per prefix."""
    for prefix, count in prefix_counts:
        if rank <= count:
            break
        rank -= count
    hashes_df = hashes_df.filter(shiftright("high", shift) == prefix)
    if count <= MAX_RANKED_TICKETS:
        nth_row, *next_rows = (
            hashes_df.orderBy("high", "low").offset(rank - 1).limit(2).collect()
        )
        if nth_row not in next_rows:
            return nth_row.high, nth_row.low
    elif shift >= BUCKET_BITS:
        shift -= BUCKET_BITS
        return _find_nth_hash(
            hashes_df, _count_hash_prefixes(hashes_df, shift), shift, rank
        )
    raise ValueError(
        "an exact draw needs a unique key; see number_copies for a table without one"
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Number duplicate rows in `occurrence`, which forms a unique key with all other columns.

    Duplicates are counted and then regenerated rather than ranked in a window. This avoids skew:
    even a row that makes up a third of the table is shuffled only once per task.
    """
    columns = [quoted(name) for name in df.columns]
    n_copies = col("_copies")
    start = col("_start")
    counts_df = df.groupBy(*columns, _negative_zero_flags(df)).agg(
        F.count("*").alias("_copies")
    )
    rare_df = counts_df.filter(n_copies <= COPIES_PER_RUN).withColumn(
        "_start", lit(0).cast("bigint")
    )
    frequent_df = (
        counts_df.filter(n_copies > COPIES_PER_RUN)
        .withColumn(
            "_start", explode(sequence(lit(0), n_copies - 1, lit(COPIES_PER_RUN)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *columns, "_start"
        )
    )
    occurrences = sequence(start, least(start + COPIES_PER_RUN, n_copies) - 1)
    signed_zero_exprs = {
        name: expr(f"if(_minus[{i}], {dtype}('-0.0'), {quoted(name)})")
        for i, (name, dtype) in enumerate(_float_columns(df))
    }
    restored_df = rare_df.unionByName(frequent_df).withColumns(signed_zero_exprs)
    return restored_df.select(*columns, explode(occurrences).alias("occurrence"))


def _float_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(name, dtype) for name, dtype in df.dtypes if dtype in ("float", "double")]


def _negative_zero_flags(df: DataFrame) -> Column:
    """Flag the floating-point values that are -0.0, which grouping and hashing normalize to 0.0."""
    names = (quoted(name) for name, _ in _float_columns(df))
    flags = (expr(f"{name} <=> 0 AND string({name}) = '-0.0'") for name in names)
    return array(*flags).cast("array<boolean>").alias("_minus")


def oversample_keyless(
    df: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append an exact sample to a table without a key. Duplicate rows are sampled independently."""
    numbered_df = materialize(
        number_duplicates(df).select("*", _negative_zero_flags(df))
    )
    exact_sample = draw_exact_sample(numbered_df, numbered_df.columns, fraction, seed)
    return exact_sample.oversample().drop("occurrence", "_minus", "copy_no")


def bernoulli_sample(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each key with probability `fraction` in one pass, regardless of the other rows."""
    _check_fraction(fraction)
    return df.filter(uniform(key, seed, "bernoulli") < fraction)


def preview(df: DataFrame, key: Sequence[str], limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the rows with the lowest keys as a deterministic preview, without a full sort."""
    return df.orderBy(*map(quoted, key)).limit(limit)


def preview_per_file(
    lines: DataFrame, key: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each file's first lines. Spark also limits map-side, so whole files aren't shuffled."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("line_no"))
    return (
        lines.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
