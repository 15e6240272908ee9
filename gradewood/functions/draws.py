"""Deterministic pseudo-random values derived from a row's key and a seed.

`rand(seed)` depends on partitioning and row order, so its output changes when a task is retried
after a shuffle or the input layout changes. A hash of the key is stable in both cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, shiftrightunsigned, xxhash64

from gradewood.functions.values import quoted

DEFAULT_SEED = 42
_MANTISSA_BITS = 53


def seeded_hash(key: Sequence[str], seed: int, salt: str) -> Column:
    """Return a 64-bit hash of the key. Different salts give independent hashes for one seed."""
    key_cols = [quoted(name) for name in key]
    # The hash skips nulls, so without the flags (1, null) and (null, 1) would always collide.
    null_flags = expr(f"struct({', '.join(f'isnull({name})' for name in key_cols)})")
    return xxhash64(xxhash64(lit(f"{salt}:{seed}")), *key_cols, null_flags)


def uniform(key: Sequence[str], seed: int, salt: str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1) for each key."""
    bits = shiftrightunsigned(seeded_hash(key, seed, salt), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def assign_fold(key: Sequence[str], num_folds: int, seed: int) -> Column:
    """Assign each key to one of `num_folds` equally likely folds, numbered from 0."""
    return floor(uniform(key, seed, "fold") * num_folds).cast("int")
