"""Shared helpers for document operators: text and word extraction, row keys and joins."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    xxhash64,
)

from gradewood.operators.joins import salted_join
from gradewood.session import can_broadcast

# Bitmap filter size in 64-bit words. Caps the broadcast size regardless of the number of keys.
SIEVE_WORDS = 2**20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def extract_words() -> Column:
    """Extract lowercase alphanumeric words from the `text` column."""
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def row_key(id_column: str = "doc_id") -> Column:
    """Return an (`id`, `text_hash`) struct that distinguishes texts with duplicate or null ids."""
    return struct(
        col(id_column).alias("id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name for n in itertools.count() if (name := f"_work{n}") not in existing_names
    )


def join_skewed_groups(
    skewed_df: DataFrame,
    salt_column: str,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
) -> DataFrame:
    """Join `skewed_df` to `lookup_df` when one `join_key` value may account for most rows.

    `lookup_df` must be materialized. If it is too large to broadcast, the join is salted with a
    hash of `salt_column`, which scans `skewed_df` twice.
    """
    if can_broadcast(lookup_df):
        return skewed_df.join(broadcast(lookup_df), join_key, how)
    return salted_join(skewed_df, xxhash64(salt_column), lookup_df, join_key, how)


def lookup_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join a wide DataFrame to a narrow, materialized lookup table.

    The first column of `lookup_df` is matched against `key` and dropped from the result. A small
    lookup table is broadcast to avoid shuffling `df`. Otherwise a shuffle hash join is used, which
    shuffles once without sorting.
    """
    key_name = unused_column_name(df, lookup_df)
    strategy = "broadcast" if can_broadcast(lookup_df) else "shuffle_hash"
    lookup_df = lookup_df.withColumnRenamed(lookup_df.columns[0], key_name).hint(
        strategy
    )
    return df.withColumn(key_name, key).join(lookup_df, key_name, how).drop(key_name)


def sparse_lookup_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Run a `lookup_join` optimized for a low match rate.

    If the lookup table is too large to broadcast, a bitmap of its hashed keys is broadcast instead,
    unless the keys would saturate it. This filter removes most unmatched rows before the shuffle,
    with no false negatives. Left and anti joins recover the filtered rows with a second scan.
    """

    def get_bitmap_position(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(hashed, 64).cast("int")
        )
        return pmod(shiftright(hashed, 6), SIEVE_WORDS), bit_mask

    if can_broadcast(lookup_df) or lookup_df.count() > 32 * SIEVE_WORDS:
        return lookup_join(df, key, lookup_df, how)
    word_index, bit_mask = get_bitmap_position(lookup_df[0])
    bitmap = broadcast(
        lookup_df.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    key_name = unused_column_name(df)
    word_index, bit_mask = get_bitmap_position(col(key_name))
    might_match = (bitmap["word"] == word_index) & (
        bitmap["bits"].bitwiseAND(bit_mask) != 0
    )
    candidates, unmatched = (
        df.withColumn(key_name, key).join(bitmap, might_match, join_type).drop(key_name)
        for join_type in ("left_semi", "left_anti")
    )
    joined = lookup_join(candidates, key, lookup_df, how)
    keeps_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )
