"""Range filters for data skipping, limiting scans of a sorted table to what a batch affects."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

MAX_RANGES = 64
MAX_BUCKETS = 10_000


def build_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a filter matching all values of a bigint column in a batch, with few false positives.

    The filter is a bounded number of ranges, split at the widest gaps, so a few late-arriving rows
    do not widen it to cover everything between them and the rest of the batch.
    """
    for shift in range(0, 64, 4):
        buckets_df = batch_df.groupBy(shiftright(column, shift)).agg(
            F.min(column), F.max(column)
        )
        bounds = sorted(row[1:] for row in buckets_df.limit(MAX_BUCKETS + 1).collect())
        if len(bounds) <= MAX_BUCKETS:
            break
    if not bounds:
        return lit(False)
    gaps = [
        (curr[0] - prev[1], i) for i, (prev, curr) in enumerate(pairwise(bounds), 1)
    ]
    split_indices = sorted(
        i for width, i in sorted(gaps, reverse=True)[: MAX_RANGES - 1] if width > 1
    )
    predicates = (
        f"{column} >= {bounds[start][0]}L AND {column} <= {bounds[end - 1][1]}L"
        for start, end in pairwise([0, *split_indices, len(bounds)])
    )
    return expr(" OR ".join(predicates))
