"""Helpers for array expressions whose cost must stay proportional to row size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

_SCAN_BLOCK_SIZE = 64


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    A plain expression is re-evaluated at every reference, and for every element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return `initial` followed by the cumulative result of `merge` over `values`.

    The result has one more element than `values`. Appending copies an array, so the values are
    scanned in small blocks.
    """

    def scan(
        items: Column, start: Column, step: Callable[[Column, Column], Column]
    ) -> Column:
        return aggregate(
            items,
            array(start),
            lambda acc, item: concat(acc, array(step(element_at(acc, -1), item))),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        block_prefixes = scan(
            blocks, initial, lambda acc, block: aggregate(block, acc, merge)
        )
        scanned = zip_with(
            blocks,
            F.slice(block_prefixes, 1, size(blocks)),
            lambda block, prefix: F.slice(
                scan(block, prefix, merge), 1, _SCAN_BLOCK_SIZE
            ),
        )
        return flatten(scanned)

    return bind(bind(values, split_into_blocks), scan_blocks)


def sort_by(items: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    """Sort an array by the keys from `key_fn`, breaking ties by item value."""

    def with_sort_keys(item: Column) -> Column:
        key_cols = [key.alias(f"key{index}") for index, key in enumerate(key_fn(item))]
        return struct(*key_cols, item.alias("item"))

    return sort_array(transform(items, with_sort_keys))["item"]
