"""Helpers for processing Arrow batches in chunks to keep a task's temporary arrays small."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 2 MB, unless the session already sets a limit.

    A batch of whole texts is otherwise tens of megabytes, and a task holds several copies of it.
    """
    was_unset = spark.conf.get(_BATCH_BYTES_SETTING, None) is None
    if was_unset:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_BYTES_SETTING)


def slice_by_size(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Return consecutive row slices, each totalling at most `target_size` plus one row's size."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))
